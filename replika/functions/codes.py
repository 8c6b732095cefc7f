"""Conventions of the ERP's codes and sentinels.

Item codes are segmented: characters 1-9 are a project segment (nine blanks for standard
items) and characters 10-49 hold the item number, which for a project item is its drawing.
The epoch stands for "no date".
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = dt.datetime(1970, 1, 1)
QTY = T.DecimalType(18, 4)


def part_no(code: Column) -> Column:
    """Item code as shown to planners: leading blanks removed."""
    return F.ltrim(code)


def drawing(code: Column) -> Column:
    """Characters 10-49 of an item code (``''`` for shorter codes)."""
    return F.substring(code, 10, 40)


def ts(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal (pushes down to Parquet when compared with a stored time).

    Built from text, because a literal of a Python time is read in the time zone of its process.
    """
    return F.lit(value.isoformat(sep=" ")).cast(T.TimestampNTZType())


def is_epoch(c: Column) -> Column:
    return c == ts(EPOCH)


def after_day(c: Column, day: dt.date) -> Column:
    """The calendar date of ``c`` is after ``day``: ``c`` at or after the next midnight.

    Written as a plain timestamp comparison so that it reaches the Parquet scan.
    """
    nxt = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    return c >= ts(nxt)


def dec(value: str) -> Column:
    """An exact decimal literal."""
    return F.lit(Decimal(value))


def qty(c: Column) -> Column:
    """Cast a quantity or amount to ``decimal(18,4)``."""
    return c.cast(QTY)
