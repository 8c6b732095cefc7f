"""Column-level cleaning steps and row selection rules, all plain ``DataFrame -> DataFrame``."""

from replika.functions.cleaning import (
    dedupe_columns,
    fill_defaults,
    normalize_values,
    restore_blank_keys,
    shift_timestamps,
)
from replika.functions.latest import latest_per_key, preference_order

__all__ = [
    "normalize_values",
    "dedupe_columns",
    "restore_blank_keys",
    "shift_timestamps",
    "fill_defaults",
    "latest_per_key",
    "preference_order",
]
