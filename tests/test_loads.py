import datetime as dt
import time
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from replika.functions import latest_per_key
from replika.operators import (
    bootstrap_load,
    high_watermark,
    incremental_extract,
    merge_frames,
    replace_load,
    upsert,
)
from replika.operators.loads import EPOCH
from replika.operators.store import SnapshotStore
from replika.sources import fs
from tests.helpers import T1, T2, T3

SCHEMA = "k string, v int, ts timestamp_ntz"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(v) for v in r))


def test_extract_is_strictly_after_watermark(spark):
    df = spark.createDataFrame([("a", 1, T1), ("b", 2, T2), ("c", 3, T3), ("d", 4, None)], SCHEMA)
    assert rows(incremental_extract(df, T2, column="ts")) == [("c", 3, T3)]
    assert rows(incremental_extract(df, T2, column="ts", lookback=dt.timedelta(days=1))) == [
        ("b", 2, T2),
        ("c", 3, T3),
    ]


def test_extract_watermark_reaches_parquet_scan(spark, small):
    from replika.sources import LakeSources

    lines = LakeSources(spark, small).table("tdsls401")
    plan = incremental_extract(lines, T1)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThan(timestamp" in plan


def test_high_watermark_of_empty_or_missing_replica(spark):
    empty = spark.createDataFrame([], SCHEMA)
    nulls = spark.createDataFrame([("a", 1, None)], SCHEMA)
    assert high_watermark(None) == EPOCH
    assert high_watermark(empty, "ts") == EPOCH
    assert high_watermark(nulls, "ts") == EPOCH


def test_upsert_batch_wins_and_keeps_other_rows(spark):
    target = spark.createDataFrame([("A", 1, T1), ("B", 2, T1)], SCHEMA)
    batch = spark.createDataFrame([("A", 5, T2), ("A", None, T3), ("C", 7, T2)], SCHEMA)
    got = rows(merge_frames(target, batch, ["k"], order_by="ts"))
    assert got == [("A", None, T3), ("B", 2, T1), ("C", 7, T2)]


def test_upsert_older_batch_row_still_wins_unless_newer_only(spark):
    target = spark.createDataFrame([("A", 1, T3)], SCHEMA)
    batch = spark.createDataFrame([("A", 2, T1)], SCHEMA)
    assert rows(merge_frames(target, batch, ["k"], order_by="ts")) == [("A", 2, T1)]
    assert rows(merge_frames(target, batch, ["k"], order_by="ts", newer_only=True)) == [("A", 1, T3)]


def test_null_keys_never_match_unless_null_safe(spark):
    target = spark.createDataFrame([(None, 1, T1)], SCHEMA)
    batch = spark.createDataFrame([(None, 1, T1)], SCHEMA)
    assert len(rows(merge_frames(target, batch, ["k"], order_by="ts"))) == 2
    assert len(rows(merge_frames(target, batch, ["k"], order_by="ts", null_safe=True))) == 1


def test_target_only_columns_keep_their_values(spark):
    target = spark.createDataFrame([("A", 1, T1, "keep"), ("B", 2, T1, "b")], SCHEMA + ", extra string")
    batch = spark.createDataFrame([("A", 9, T2), ("C", 3, T2)], SCHEMA)
    got = rows(merge_frames(target, batch, ["k"], order_by="ts", broadcast_batch=True))
    assert got == [("A", 9, T2, "keep"), ("B", 2, T1, "b"), ("C", 3, T2, None)]


def test_merge_plan_has_no_cartesian_product(spark):
    target = spark.createDataFrame([("A", 1, T1)], SCHEMA)
    batch = spark.createDataFrame([("A", 2, T2)], SCHEMA)
    plan = merge_frames(target, batch, ["k"], order_by="ts")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_newer_only_merge_shuffles_the_replica_once(spark, store):
    replace_load(store, "mt", spark.createDataFrame([("A", 1, T1), (None, 2, T1)], SCHEMA))
    replace_load(store, "mb", spark.createDataFrame([("A", 3, T2)], SCHEMA))
    settings_used = ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")
    keep = {k: spark.conf.get(k) for k in settings_used}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = merge_frames(store.read("mt"), store.read("mb"), ["k"], order_by="ts", newer_only=True)
        plan = merged._jdf.queryExecution().executedPlan().toString()
        # The batch keys and the replica are each shuffled once and read by both joins.
        assert plan.count("ReusedExchange") >= 2
        assert rows(merged) == [("A", 3, T2), (None, 2, T1)]
    finally:
        for k, v in keep.items():
            spark.conf.set(k, v)


def test_store_loads_and_empty_batches(spark, store):
    batch = spark.createDataFrame([("A", 1, T1), ("A", 2, T2), ("B", 1, T1)], SCHEMA)
    empty = spark.createDataFrame([], SCHEMA)
    assert bootstrap_load(store, "t", empty, ["k"], order_by="ts") is None
    assert not store.exists("t")
    bootstrap_load(store, "t", batch, ["k"], order_by="ts")
    assert rows(store.read("t")) == [("A", 2, T2), ("B", 1, T1)]
    assert upsert(store, "t", empty, ["k"], order_by="ts") == 0
    twice = spark.createDataFrame([("C", 3, T3), ("C", 2, T2)], SCHEMA)
    assert upsert(store, "t", twice, ["k"], order_by="ts") == 2
    assert rows(store.read("t")) == [("A", 2, T2), ("B", 1, T1), ("C", 3, T3)]


def test_replace_keeps_repeats_and_ignores_empty_batch(spark, store):
    batch = spark.createDataFrame([("A", 1, T1), ("A", 1, T1)], SCHEMA)
    replace_load(store, "r", batch)
    assert store.read("r").count() == 2
    assert replace_load(store, "r", spark.createDataFrame([], SCHEMA)) is None
    assert store.read("r").count() == 2


def test_snapshot_reads_back_with_its_recorded_schema(spark, store):
    batch = spark.createDataFrame(
        [("A", Decimal("1.5"), T1), ("B", None, None)], "k string, v decimal(18,4), ts timestamp_ntz"
    )
    replace_load(store, "s", batch)
    got = store.read("s")
    assert [(f.name, f.dataType) for f in got.schema] == [
        (f.name, f.dataType) for f in batch.schema
    ]
    assert rows(got) == rows(batch)
    # A snapshot committed without a schema is still read by inferring it.
    plain = f"{store.table_dir('p')}/v0000000001"
    batch.write.parquet(plain)
    fs.write_text(spark, f"{plain}/_COMMITTED", "")
    assert rows(store.read("p")) == rows(batch)


def test_store_drops_only_its_own_superseded_snapshots(spark, store):
    first = replace_load(store, "g", spark.createDataFrame([("A", 0, T1)], SCHEMA))
    run = SnapshotStore(spark, store.root)
    paths = [
        replace_load(run, "g", spark.createDataFrame([("A", i, T1)], SCHEMA)) for i in (1, 2, 3, 4)
    ]
    opened = run.read("g")
    replace_load(run, "g", spark.createDataFrame([("A", 4, T1)], SCHEMA))
    assert all(fs.exists(spark, p) for p in [first, *paths]) and rows(opened) == [("A", 4, T1)]
    run.remove_superseded("g", dt.timedelta(days=1))
    assert all(fs.exists(spark, p) for p in paths)
    run.remove_superseded("g", dt.timedelta(0))
    assert fs.exists(spark, first) and not any(fs.exists(spark, p) for p in paths)
    assert rows(run.read("g")) == [("A", 4, T1)]


def test_failed_write_leaves_previous_snapshot(spark, store):
    ok = spark.createDataFrame([("A", 1, T1)], SCHEMA)
    replace_load(store, "f", ok)
    failing = ok.withColumn("v", F.assert_true(F.lit(False)).cast("int"))
    with pytest.raises(Exception):
        replace_load(store, "f", failing)
    assert rows(store.read("f")) == [("A", 1, T1)]


keyed_row = st.tuples(
    st.sampled_from(["A", "B", "C"]),
    st.one_of(st.none(), st.integers(0, 5)),
    st.sampled_from([T1, T2, T3, dt.datetime(2024, 2, 1)]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(keyed_row, max_size=12), st.lists(keyed_row, min_size=1, max_size=12))
def test_upsert_is_idempotent_on_non_null_keys(spark, target_rows, batch_rows):
    target = latest_per_key(spark.createDataFrame(target_rows, SCHEMA), ["k"], "ts")
    batch = spark.createDataFrame(batch_rows, SCHEMA)
    once = merge_frames(target, batch, ["k"], order_by="ts")
    twice = merge_frames(once, batch, ["k"], order_by="ts")
    assert rows(once) == rows(twice)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(keyed_row, min_size=1, max_size=16), st.sampled_from([T1, T2, T3]))
def test_split_incremental_loads_equal_one_bootstrap(spark, all_rows, split):
    df = spark.createDataFrame(all_rows, SCHEMA)
    first = latest_per_key(df.where(F.col("ts") <= F.lit(split)), ["k"], "ts")
    wm = high_watermark(first, "ts") if first.count() else EPOCH
    rest = incremental_extract(df, wm, column="ts")
    merged = merge_frames(first, rest, ["k"], order_by="ts") if rest.count() else first
    assert rows(merged) == rows(latest_per_key(df, ["k"], "ts"))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(keyed_row, max_size=8),
    st.lists(keyed_row, min_size=1, max_size=8),
    st.lists(keyed_row, min_size=1, max_size=8),
)
def test_newer_only_merges_ignore_batch_order_and_replays(spark, t_rows, b1_rows, b2_rows):
    target = latest_per_key(spark.createDataFrame(t_rows, SCHEMA), ["k"], "ts")
    b1 = spark.createDataFrame(b1_rows, SCHEMA)
    b2 = spark.createDataFrame(b2_rows, SCHEMA)

    def merge(t, b):
        return merge_frames(t, b, ["k"], order_by="ts", newer_only=True, null_safe=True)

    one_two = merge(merge(target, b1), b2)
    two_one = merge(merge(target, b2), b1)
    assert rows(one_two) == rows(two_one)
    assert rows(merge(one_two, b1)) == rows(one_two)
    everything = spark.createDataFrame(t_rows + b1_rows + b2_rows, SCHEMA)
    assert rows(one_two) == rows(latest_per_key(everything, ["k"], "ts"))


@pytest.mark.parametrize("zone", ["America/New_York", "Europe/Sofia", "UTC"])
def test_extract_ignores_the_time_zone_of_the_process(spark, monkeypatch, zone):
    source = spark.createDataFrame([("old", 1, T1), ("new", 2, T1 + dt.timedelta(hours=2))], SCHEMA)
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        found = incremental_extract(source, T1 + dt.timedelta(hours=1), column="ts").select("k").collect()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert [r.k for r in found] == ["new"]
