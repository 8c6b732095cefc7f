"""Multiset comparison of a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return ("d", str(v.quantize(Decimal("0.0001"))) if v == v else "nan")
    if isinstance(v, float):
        return ("f", float(f"{v:.12g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", dt.datetime.combine(v, dt.time()).isoformat())
    return ("s", str(v))


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duckdb_rows(sql: str, folder: str, extra: dict | None = None):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    for name, rel in (extra or {}).items():
        con.execute(f"CREATE VIEW \"{name}\" AS {rel}")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    rows = [tuple(_norm(v) for v in r) for r in result.fetchall()]
    con.close()
    return cols, rows


def assert_same_rows(df, sql: str, folder: str, extra: dict | None = None, approx_cols=()):
    cols, expected = duckdb_rows(sql, folder, extra)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    got = rows_of_spark(df)
    ce, cg = Counter(expected), Counter(got)
    missing = list((ce - cg).elements())[:5]
    unexpected = list((cg - ce).elements())[:5]
    assert ce == cg, (
        f"rows differ: {len(got)} got vs {len(expected)} expected\n"
        f"missing {missing}\nunexpected {unexpected}"
    )
