"""Cleaning applied to every fetched batch before it is loaded.

All steps are single projections, so Catalyst fuses them into the scan's code-generated stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _q(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def normalize_values(
    df: DataFrame, *, zero_as_null: bool = False, columns: Iterable[str] | None = None
) -> DataFrame:
    """Turn empty text into NULL; keep every other value and type.

    Only the exact value ``''`` changes: blanks such as ``' '`` and the text ``'0'`` stay. With
    ``zero_as_null`` numeric zeros become NULL too, as a loader that treats every falsy value
    as missing would do.
    """
    only = set(columns) if columns is not None else None
    out = []
    for field in df.schema.fields:
        c = _q(field.name)
        if only is None or field.name in only:
            if isinstance(field.dataType, T.StringType):
                c = F.when(c == F.lit(""), F.lit(None).cast(field.dataType)).otherwise(c)
            elif zero_as_null and isinstance(field.dataType, T.NumericType):
                c = F.when(c == F.lit(0), F.lit(None).cast(field.dataType)).otherwise(c)
        out.append(c.alias(field.name))
    return df.select(*out)


def _name_key(name: str) -> str:
    return name.strip().lower()


def dedupe_columns(df: DataFrame) -> DataFrame:
    """Drop columns whose trimmed, lower-cased name repeats an earlier column.

    The first column of each name group is kept, with its spelling, values and position.
    Columns are addressed by position, since duplicate names cannot be selected by name.
    """
    names = df.columns
    positional = df.toDF(*[f"_pos{i}" for i in range(len(names))])
    seen: set[str] = set()
    keep = []
    for i, name in enumerate(names):
        key = _name_key(name)
        if key in seen:
            continue
        seen.add(key)
        keep.append(F.col(f"_pos{i}").alias(name))
    return positional.select(*keep)


def restore_blank_keys(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Turn NULL back into ``''`` in key columns where a blank code is a valid key.

    Without it, a cleaned blank key would never match its replica row again and every run
    would insert it anew.
    """
    targets = set(columns) & set(df.columns)
    return df.select(
        *[
            (F.coalesce(_q(c), F.lit("")) if c in targets else _q(c)).alias(c)
            for c in df.columns
        ]
    )


def shift_timestamps(
    df: DataFrame,
    columns: Iterable[str],
    *,
    hours: int = 3,
    minutes: int = 0,
    zone: str | None = None,
) -> DataFrame:
    """Move the named time columns by a fixed offset (3 hours by default, all year).

    Timestamp columns are shifted as values; the epoch sentinel moves too and NULL stays NULL.
    Text columns are parsed; parsed values are written back as ISO text with milliseconds and
    a ``Z`` suffix, and text that does not parse passes unchanged. With ``zone`` (for example
    ``"Europe/Sofia"``) stored UTC wall times are converted to that zone's local time instead,
    following its daylight-saving rules; ``hours`` and ``minutes`` are then ignored.
    """
    targets = set(columns)
    shift = F.make_dt_interval(F.lit(0), F.lit(hours), F.lit(minutes), F.lit(0))
    out = []
    for field in df.schema.fields:
        c = _q(field.name)
        if field.name in targets:
            if zone is not None and isinstance(field.dataType, T.TimestampNTZType):
                c = F.convert_timezone(F.lit("UTC"), F.lit(zone), c)
            elif isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
                c = c + shift
            elif isinstance(field.dataType, T.StringType):
                parsed = F.try_to_timestamp(c)
                c = F.coalesce(F.date_format(parsed + shift, ISO_MILLIS), c)
            else:
                raise TypeError(f"cannot shift column {field.name!r} of type {field.dataType}")
        out.append(c.alias(field.name))
    return df.select(*out)


# Defaults the planning loader applies when a batch carries these columns.
LOAD_DEFAULTS = {"PlannedOrder": "0"}


def fill_defaults(df: DataFrame, defaults: Mapping[str, object] = LOAD_DEFAULTS) -> DataFrame:
    """Replace NULL with a default in the named columns that the batch has; never add one."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in df.columns:
        c = _q(name)
        if name in defaults:
            c = F.coalesce(c, F.lit(defaults[name]).cast(types[name]))
        out.append(c.alias(name))
    return df.select(*out)
