import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from replika.functions import latest_per_key
from tests.helpers import T1, T2, T3


def test_newest_wins_then_other_columns_null_lowest(spark):
    rows = [
        ("A", T1, 9, "z"),
        ("A", T3, 1, None),
        ("A", T3, 1, "b"),
        ("A", None, 99, "zz"),
        ("B", None, None, None),
        ("B", None, 5, None),
        (None, T2, 1, "x"),
        (None, T1, 2, "y"),
    ]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, n int, s string")
    got = sorted(
        (tuple(r) for r in latest_per_key(df, ["k"], "ts").collect()), key=lambda r: str(r[0])
    )
    assert got == [("A", T3, 1, "b"), ("B", None, 5, None), (None, T2, 1, "x")]


def test_without_order_column_compares_all_columns(spark):
    df = spark.createDataFrame([("A", 1, "b"), ("A", 2, "a"), ("A", 2, None)], "k string, n int, s string")
    assert [tuple(r) for r in latest_per_key(df, ["k"]).collect()] == [("A", 2, "a")]


def test_exact_repeats_collapse(spark):
    df = spark.createDataFrame([("A", T1, 1)] * 3, "k string, ts timestamp_ntz, n int")
    assert latest_per_key(df, ["k"], "ts").count() == 1


row = st.tuples(
    st.sampled_from(["A", "B", None]),
    st.one_of(st.none(), st.sampled_from([T1, T2, T3])),
    st.one_of(st.none(), st.integers(0, 3)),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25), st.randoms())
def test_result_ignores_input_order_and_partitioning(spark, rows, rnd):
    schema = "k string, ts timestamp_ntz, n int"
    a = latest_per_key(spark.createDataFrame(rows, schema).repartition(3), ["k"], "ts")
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    b = latest_per_key(spark.createDataFrame(shuffled, schema).coalesce(1), ["k"], "ts")
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.collect()), key=key)
    # brute force: the greatest row per key under (ts, n) with NULL lowest
    best = {}
    rank = lambda r: (r[1] is not None, r[1] or dt.datetime.min, r[2] is not None, r[2] or 0)
    for r in rows:
        if r[0] not in best or rank(r) > rank(best[r[0]]):
            best[r[0]] = r
    assert sorted(best.values(), key=key) == sorted(map(tuple, a.collect()), key=key)
