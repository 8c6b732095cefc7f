"""Extract and load operators over a versioned snapshot store."""

from replika.operators.store import SnapshotStore
from replika.operators.loads import (
    EPOCH,
    bootstrap_load,
    high_watermark,
    high_watermark_frame,
    incremental_extract,
    merge_frames,
    refresh_with_lookback,
    replace_load,
    upsert,
)

__all__ = [
    "SnapshotStore",
    "EPOCH",
    "bootstrap_load",
    "high_watermark",
    "high_watermark_frame",
    "incremental_extract",
    "merge_frames",
    "refresh_with_lookback",
    "replace_load",
    "upsert",
]
