import datetime as dt

from pyspark.sql import functions as F

from replika.functions import (
    dedupe_columns,
    fill_defaults,
    normalize_values,
    restore_blank_keys,
    shift_timestamps,
)
from tests.helpers import D, EPOCH


def test_normalize_values_only_empty_text_becomes_null(spark):
    df = spark.createDataFrame(
        [("", 0, D("0")), (" ", 1, D("1.5")), ("0", None, None)],
        "s string, i int, d decimal(18,4)",
    )
    got = normalize_values(df).collect()
    assert [tuple(r) for r in got] == [(None, 0, D("0")), (" ", 1, D("1.5")), ("0", None, None)]
    assert normalize_values(df).schema == df.schema


def test_normalize_values_zero_as_null(spark):
    df = spark.createDataFrame([("", 0, D("0")), ("a", 2, D("0.0001"))], "s string, i int, d decimal(18,4)")
    got = [tuple(r) for r in normalize_values(df, zero_as_null=True).collect()]
    assert got == [(None, None, None), ("a", 2, D("0.0001"))]


def test_dedupe_columns_keeps_first_spelling_and_order(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "item int, qty int, x int, y int").toDF(
        "item", "ITEM", " item ", "qty"
    )
    out = dedupe_columns(df)
    assert out.columns == ["item", "qty"]
    assert tuple(out.first()) == (1, 4)


def test_restore_blank_keys_is_idempotent(spark):
    df = spark.createDataFrame([(None, None, D(1)), ("A", "1", None)], "item string, cwar string, qhnd decimal(18,4)")
    once = restore_blank_keys(df, ["item", "cwar"])
    twice = restore_blank_keys(once, ["item", "cwar"])
    assert [tuple(r) for r in once.collect()] == [("", "", D(1)), ("A", "1", None)]
    assert once.collect() == twice.collect()


def test_shift_timestamps_moves_epoch_and_keeps_null(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 15, 22, 30), EPOCH, dt.datetime(2024, 1, 1)), (None, None, None)],
        "stdt timestamp_ntz, endt timestamp_ntz, timestamp timestamp_ntz",
    )
    got = [tuple(r) for r in shift_timestamps(df, ["stdt", "endt"]).collect()]
    assert got[0] == (dt.datetime(2024, 1, 16, 1, 30), dt.datetime(1970, 1, 1, 3, 0), dt.datetime(2024, 1, 1))
    assert got[1] == (None, None, None)


def test_shift_timestamps_on_text(spark):
    df = spark.createDataFrame(
        [("2024-01-15T22:30:00Z",), ("1970-01-01T00:00:00Z",), ("junk",), (None,)], "stdt string"
    )
    got = [r[0] for r in shift_timestamps(df, ["stdt"]).collect()]
    assert got == ["2024-01-16T01:30:00.000Z", "1970-01-01T03:00:00.000Z", "junk", None]


def test_fill_defaults_never_adds_columns(spark):
    df = spark.createDataFrame([(None, 1), (D(2), None)], "mvtm decimal(18,4), opno int")
    out = fill_defaults(df, {"PlannedOrder": "0", "mvtm": 0})
    assert out.columns == ["mvtm", "opno"]
    assert [tuple(r) for r in out.collect()] == [(D(0), 1), (D(2), None)]


def test_fill_defaults_planned_order_text_default(spark):
    df = spark.createDataFrame([(None,), (1,)], "PlannedOrder int")
    assert [r[0] for r in fill_defaults(df).collect()] == [0, 1]


def test_shift_timestamps_with_zone_follows_daylight_saving(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 15, 12, 0),), (dt.datetime(2024, 7, 15, 12, 0),)], "stdt timestamp_ntz"
    )
    got = [r[0] for r in shift_timestamps(df, ["stdt"], zone="Europe/Sofia").collect()]
    assert got == [dt.datetime(2024, 1, 15, 14, 0), dt.datetime(2024, 7, 15, 15, 0)]
