"""Checks of source tables and replicas before and after loading.

All checks are aggregations: rows are first grouped into distinct rows with their copy counts,
so exact repeats cost one row each downstream, and no check gathers a whole key into one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replika.functions.codes import ts
from replika.operators.loads import bootstrap_load
from replika.operators.store import SnapshotStore

# Versioned source tables and their keys, as replicated incrementally.
VERSIONED_TABLES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("tdsls400", ("orno",)),
    ("tdsls401", ("orno", "pono")),
    ("tisfc001", ("pdno",)),
    ("tisfc010", ("pdno", "opno")),
    ("bptmm120", ("sequencenumber",)),
)

# Referential checks: child table and column, parent table and column.
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("tdsls401", "orno", "tdsls400", "orno"),
    ("tdsls401", "item", "tcibd001", "item"),
    ("tdsls400", "ofbp", "tccom100", "bpid"),
    ("tisfc001", "mitm", "tcibd001", "item"),
    ("ticst001", "pdno", "tisfc001", "pdno"),
    ("ticst001", "sitm", "tcibd001", "item"),
    ("tdpur401", "orno", "tdpur400", "orno"),
    ("tdpur401", "item", "tcibd001", "item"),
    ("tdpur400", "otbp", "tccom100", "bpid"),
    ("bptmm120", "orno", "tisfc001", "pdno"),
)


def _src(sources, name: str) -> DataFrame:
    return sources.table(name) if hasattr(sources, "table") else sources[name]


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows (NULL equal to NULL) with their number of ``copies``."""
    return df.groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str) -> DataFrame:
    renamed = right.select(*[_q(c).alias(f"_r_{c}") for c in cols], *[
        _q(c) for c in right.columns if c not in cols
    ])
    cond = None
    for c in cols:
        part = left[f"`{c}`"].eqNullSafe(renamed[f"_r_{c}"])
        cond = part if cond is None else cond & part
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"_r_{c}" for c in cols])


# Copies of one row are written out in series of this length, which different tasks may take.
COPIES_PER_SERIES = 10_000


def _per_copy(df: DataFrame, n: str) -> DataFrame:
    """Repeat each row as often as its column ``n`` says (one output row per stored copy)."""
    series = df.withColumn("_from", F.explode(F.expr(f"sequence(0L, {n} - 1, {COPIES_PER_SERIES}L)")))
    spread = series.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    length = F.least(F.lit(COPIES_PER_SERIES), F.col(n) - F.col("_from")).cast("int")
    return spread.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), length))).drop("_from", "_copy")


def with_faults(rows: DataFrame, keys: Sequence[str], order_column: str = "timestamp") -> DataFrame:
    """Add ``faults`` to distinct rows with their ``copies``.

    It holds each reason for quarantine (see :func:`quarantine`) and in how many copies it applies.
    """
    null_key = reduce(or_, [_q(k).isNull() for k in keys])
    time = _q(order_column)
    tied = (
        rows.where(time.isNotNull())
        .groupBy(*[_q(k) for k in keys], time)
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") > 1)
    )
    counts = {
        "null_key": F.when(null_key, F.col("copies")),
        "null_timestamp": F.when(time.isNull(), F.col("copies")),
        "repeat": F.col("copies") - 1,
        "tie": F.when(F.col("variants").isNotNull(), F.col("copies")),
    }
    faults = F.array(*[F.struct(F.lit(r).alias("reason"), n.alias("n")) for r, n in counts.items()])
    return (
        _null_safe_join(rows, tied, [*keys, order_column], "left")
        .withColumn("faults", F.filter(faults, lambda f: f["n"] > 0))
        .drop("variants")
    )


def _split_by_faults(
    checked: DataFrame, keys: Sequence[str], order_column: str
) -> tuple[DataFrame, DataFrame]:
    only_repeated = F.forall("faults", lambda f: f["reason"] == "repeat")
    found = checked.select(*[_q(k) for k in keys], _q(order_column), F.inline("faults"), "copies")
    return checked.where(only_repeated).drop("copies", "faults"), _per_copy(found, "n").drop("n")


def quarantine(
    df: DataFrame, keys: Sequence[str], order_column: str = "timestamp"
) -> tuple[DataFrame, DataFrame]:
    """Split a source table into loadable rows and quarantined rows with a reason each.

    A row is quarantined for a NULL key part (``null_key``), a NULL change time
    (``null_timestamp``, it could never be extracted), as an exact repeat (``repeat``, every
    copy after the first) or when another row has the same key and change time but differs
    elsewhere (``tie``). The quarantine has one row per (stored copy, reason) with ``keys``,
    the change time, the reason and the number of identical ``copies``. The loadable rows are
    one copy of every distinct row that has no reason other than being repeated.
    """
    return _split_by_faults(with_faults(distinct_rows(df), keys, order_column), keys, order_column)


def quarantine_load(
    store: SnapshotStore, name: str, source: DataFrame, keys: Sequence[str], order_column: str = "timestamp"
) -> None:
    """Load the sound rows of ``source`` into replica ``name`` and the rest into its quarantine.

    The quarantine table is ``<name>_quarantine`` (see :func:`quarantine`) and is replaced even
    when nothing is wrong. The source is read once; later steps use staged rows.
    """
    try:
        rows = store.stage(name, distinct_rows(source))
        checked = store.stage(name, with_faults(rows.frame, keys, order_column))
        clean, bad = _split_by_faults(checked.frame, keys, order_column)
        store.publish(f"{name}_quarantine", bad)
        bootstrap_load(store, name, clean, keys, order_by=order_column)
    finally:
        store.drop_staging()


def _table_stats(df: DataFrame, keys: Sequence[str], order_column: str) -> DataFrame:
    """Per key: distinct rows, stored rows, latest change time and variants at that time."""
    rows = distinct_rows(df)
    ts_col = _q(order_column)
    per_time = rows.groupBy(*[_q(k) for k in keys], ts_col).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("copies").alias("stored")
    )
    return per_time.groupBy(*[_q(k) for k in keys]).agg(
        F.sum("variants").alias("distinct_rows"),
        F.sum("stored").alias("stored_rows"),
        F.max(ts_col).alias("max_ts"),
        F.max(F.when(ts_col.isNotNull(), F.struct(ts_col.alias("t"), F.col("variants").alias("v")))).alias(
            "top"
        ),
    )


def key_version_report(
    sources: Mapping, tables: Sequence[tuple[str, Sequence[str]]] = VERSIONED_TABLES
) -> DataFrame:
    """Per versioned table: keys, keys with versions, exact repeats, ties and NULL-only keys."""
    frames = []
    for name, keys in tables:
        stats = _table_stats(_src(sources, name), keys, "timestamp")
        frames.append(
            stats.agg(
                F.count(F.lit(1)).alias("keys"),
                F.sum(F.when(F.col("distinct_rows") > 1, 1).otherwise(0)).alias("versioned_keys"),
                F.sum(F.col("stored_rows") - F.col("distinct_rows")).alias("repeat_rows"),
                F.sum(F.when(F.col("top.v") >= 2, 1).otherwise(0)).alias("tied_keys"),
                F.sum(F.when(F.col("max_ts").isNull(), 1).otherwise(0)).alias("null_only_keys"),
            ).select(
                F.lit(name).alias("table"),
                *[
                    F.coalesce(F.col(c), F.lit(0)).cast(T.LongType()).alias(c)
                    for c in ("keys", "versioned_keys", "repeat_rows", "tied_keys", "null_only_keys")
                ],
            )
        )
    return _union(frames)


def _hours_between(start: Column, as_of: dt.datetime) -> Column:
    micros = F.timestamp_diff("MICROSECOND", start, ts(as_of))
    return F.floor(micros / F.lit(3_600_000_000)).cast(T.LongType())


def feed_freshness(
    sources: Mapping,
    as_of: dt.datetime,
    tables: Sequence[tuple[str, Sequence[str]]] = VERSIONED_TABLES,
) -> DataFrame:
    """Per incrementally replicated table: rows, keys, NULL change times and lag behind as_of."""
    frames = []
    for name, keys in tables:
        df = _src(sources, name)
        per_key = df.groupBy(*[_q(k) for k in keys]).agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("timestamp").isNull()).alias("nulls"),
            F.max("timestamp").alias("mx"),
        )
        frames.append(
            per_key.agg(
                F.sum("n").alias("source_rows"),
                F.count(F.lit(1)).alias("keys"),
                F.sum("nulls").alias("null_timestamps"),
                F.max("mx").alias("max_timestamp"),
            ).select(
                F.lit(name).alias("table"),
                F.coalesce(F.col("source_rows"), F.lit(0)).cast(T.LongType()).alias("source_rows"),
                F.col("keys").cast(T.LongType()),
                F.coalesce(F.col("null_timestamps"), F.lit(0)).cast(T.LongType()).alias(
                    "null_timestamps"
                ),
                F.col("max_timestamp"),
                _hours_between(F.col("max_timestamp"), as_of).alias("hours_behind"),
            )
        )
    return _union(frames)


def orphan_references(
    sources: Mapping, checks: Sequence[tuple[str, str, str, str]] = REFERENCES
) -> DataFrame:
    """Codes that child rows refer to but that no parent row holds, with referencing rows.

    Child codes are counted before the anti join, so a code held by many rows (the hot order)
    is one row in the join.
    """
    frames = []
    for child, ccol, parent, pcol in checks:
        counts = (
            _src(sources, child)
            .where(F.col(ccol).isNotNull())
            .groupBy(F.col(ccol).alias("code"))
            .agg(F.count(F.lit(1)).alias("referencing_rows"))
        )
        parents = _src(sources, parent).select(F.col(pcol).alias("code"))
        frames.append(
            counts.join(parents, "code", "left_anti").select(
                F.lit(f"{child}.{ccol} -> {parent}.{pcol}").alias("check"),
                "code",
                "referencing_rows",
            )
        )
    return _union(frames)


def reconcile_replica(
    replica: DataFrame, truth: DataFrame, keys: Sequence[str], order_column: str = "timestamp"
) -> DataFrame:
    """Keys whose replica row is missing, stale or no longer expected, per the truth table.

    ``truth`` is what the replica should hold now (the feed's result over the current
    source). Rows are compared on all columns with NULL equal to NULL.
    """
    cols = [c for c in truth.columns if c not in keys]
    r = replica.select(*[_q(k) for k in keys], F.struct(*[_q(c) for c in cols]).alias("_r"))
    t = truth.select(*[_q(k).alias(f"_t_{k}") for k in keys], F.struct(*[_q(c) for c in cols]).alias("_t"))
    cond = None
    for k in keys:
        part = r[f"`{k}`"].eqNullSafe(t[f"_t_{k}"])
        cond = part if cond is None else cond & part
    joined = r.join(t, cond, "full_outer")
    same = None
    for c in cols:
        part = F.col(f"_r.`{c}`").eqNullSafe(F.col(f"_t.`{c}`"))
        same = part if same is None else same & part
    status = (
        F.when(F.col("_r").isNull(), F.lit("missing"))
        .when(F.col("_t").isNull(), F.lit("extra"))
        .when(~same, F.lit("stale"))
    )
    key_out = [F.coalesce(F.col(f"`{k}`"), F.col(f"_t_{k}")).alias(k) for k in keys]
    return (
        joined.select(
            *key_out,
            status.alias("status"),
            F.col(f"_r.`{order_column}`").alias("replica_timestamp"),
            F.col(f"_t.`{order_column}`").alias("source_timestamp"),
        )
        .where(F.col("status").isNotNull())
    )


def missing_unit_factors(sources: Mapping) -> DataFrame:
    """Open purchase lines whose purchase unit needs a conversion factor that is missing.

    These are the lines the purchase-supply dataset shows with a NULL quantity: the purchase
    unit differs from the item's stock unit (or either is unknown) and no factor exists for
    (item, unit). One row per (item, purchase unit) with the stock unit, the number of open
    lines (repeats included) and their open quantity in purchase units.
    """
    lines = _src(sources, "tdpur401").where(F.col("qoor") > F.col("qidl"))
    headers = _src(sources, "tdpur400").where(F.col("hdst") < 25).select("orno")
    items = _src(sources, "tcibd001").select("item", "cuni")
    factors = _src(sources, "tcibd003").where(F.col("conv").isNotNull()).select(
        F.col("item").alias("f_item"), F.col("unit").alias("f_unit")
    )
    needing = (
        lines.join(headers, "orno", "left_semi")
        .join(items, "item", "inner")
        .where(~F.col("cuqp").eqNullSafe(F.col("cuni")))
    )
    missing = needing.join(
        factors,
        (needing["item"] == factors["f_item"]) & (needing["cuqp"] == factors["f_unit"]),
        "left_anti",
    )
    return missing.groupBy("item", "cuqp", "cuni").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("qoor") - F.col("qidl")).cast(T.DecimalType(18, 4)).alias("open_quantity"),
    )


def item_code_variants(sources: Mapping) -> DataFrame:
    """Item numbers held under several raw codes that differ only in leading blanks.

    Joins on trimmed codes (open operations, planned materials) match all of them, while joins
    on raw codes match one. One row per trimmed code with more than one raw code: the number
    of raw codes and of distinct descriptions among them.
    """
    items = _src(sources, "tcibd001")
    return (
        items.groupBy(F.ltrim(F.col("item")).alias("code"))
        .agg(
            F.countDistinct("item").alias("variants"),
            F.countDistinct("dsca_bg_BG").alias("descriptions"),
        )
        .where(F.col("variants") > 1)
    )
