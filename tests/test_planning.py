"""Material planning, histories, periods and partner groups against plain versions on small made-up tables."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from replika.functions.slices import in_slices, running
from replika.plans import history, partners
from replika.streaming import sessions
from tests.helpers import EPOCH, D, T1, T2, T3, as_set, table

DAY = dt.timedelta(days=1)


def _lines(spark, rows):
    return spark.createDataFrame([(b, "R", s, Decimal(str(q))) for b, s, q in rows],
                                 "bmdl string, bmrv string, sitm string, qana decimal(18,4)")


def _plain_explosion(rows):
    below = defaultdict(list)
    for b, s, q in rows:
        if q > 0 and s < b:
            below[b].append((s, q))
    out = {}
    for top in list(below):
        todo = [(top, 0, 1.0)]
        while todo:
            item, level, quantity = todo.pop()
            for s, q in below[item]:
                levels, paths, total = out.get((top, s), (0, 0, 0.0))
                out[top, s] = (max(levels, level + 1), paths + 1, total + quantity * q)
                todo.append((s, level + 1, quantity * q))
    return {k: (*v, not below[k[1]]) for k, v in out.items()}


def test_running_values_of_a_hot_group_come_from_several_slices(spark, store):
    pick = random.Random(1)
    rows = [("hot" if pick.random() < 0.8 else None, i, pick.randint(-5, 9)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, i int, v int").repartition(5)
    order = [F.asc("i")]
    with spark_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        sliced = in_slices(store, df, ["k"], order)
        assert sliced.where("k = 'hot'").select("slice").distinct().count() > 3
        got = running(sliced, ["k"], order, {"total": ("sum", F.col("v")), "top": ("max", F.col("v"))}).collect()
        later = running(sliced, ["k"], [F.desc("i")], {"next": ("min", F.col("i"))}, reverse=True, with_own=False).collect()
    sums, tops = defaultdict(int), defaultdict(lambda: -99)
    for r in sorted(got, key=lambda r: r["i"]):
        sums[r["k"]] += r["v"]
        tops[r["k"]] = max(tops[r["k"]], r["v"])
        assert (r["total"], r["top"]) == (sums[r["k"]], tops[r["k"]])
    following = {}
    for r in sorted(later, key=lambda r: -r["i"]):
        assert r["next"] == following.get(r["k"])
        following[r["k"]] = r["i"]
    assert len(got) == len(later) == 3000


class spark_conf:
    def __init__(self, spark, key, value):
        self.spark, self.key, self.value = spark, key, value

    def __enter__(self):
        self.old = self.spark.conf.get(self.key)
        self.spark.conf.set(self.key, self.value)

    def __exit__(self, *_):
        self.spark.conf.set(self.key, self.old)


def test_history_is_the_same_for_any_split_and_order_of_loads(spark):
    from replika.operators.store import SnapshotStore
    from replika.session import work_root

    pick = random.Random(6)
    rows = [{"orno": pick.choice("ab"), "ccur": pick.choice(["EUR", "", None]), "hdst": pick.randint(1, 2),
             "timestamp": T1 + pick.randint(0, 12) * DAY if pick.random() < 0.95 else None} for _ in range(60)]
    results = []
    for parts in (1, 4):
        store = SnapshotStore(spark, work_root(spark, "history"))
        pick.shuffle(rows)
        for i in range(parts):
            history.load_history(store, "orders", table(spark, "tdsls400", rows[i::parts]), "orno")
        results.append(sorted(map(str, store.read("orders_history").collect())))
    assert results[0] == results[1]
    periods = defaultdict(list)
    for r in sorted(store.read("orders_history").collect(), key=lambda r: r["valid_from"]):
        periods[r["orno"]].append(r)
    for own in periods.values():
        assert [r["valid_to"] for r in own] == [*[r["valid_from"] for r in own[1:]], None]
        assert [r["is_current"] for r in own] == [False] * (len(own) - 1) + [True]


def _plain_periods(rows, gap):
    out = []
    for start, end in sorted(rows):
        if out and start <= out[-1][1] + gap:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [tuple(p) for p in out]


def test_work_periods_match_a_sweep(spark, store):
    pick = random.Random(9)
    rows = []
    for i in range(400):
        start = T1 + dt.timedelta(minutes=pick.randint(0, 20000))
        rows.append({"sequencenumber": i, "emno": "e1" if i % 4 else "e2", "hrea": D(1), "stdt": start,
                     "endt": start + dt.timedelta(minutes=pick.randint(-5, 60)), "timestamp": T3})
    rows += [{**rows[0], "endt": EPOCH, "sequencenumber": 900}, {**rows[0], "stdt": None, "sequencenumber": 901}]
    got = history.employee_work_periods({"bptmm120": table(spark, "bptmm120", rows)}, store).collect()
    for who in ("e1", "e2"):
        own = [(r["stdt"], r["endt"]) for r in rows if r["emno"] == who and r["stdt"] and r["endt"] > r["stdt"]]
        assert sorted((r[1], r[2]) for r in got if r[0] == who) == _plain_periods(own, dt.timedelta(0))
    assert sum(r["bookings"] for r in got) == sum(1 for r in rows if r["stdt"] and r["endt"] > r["stdt"])


def test_price_valid_when_ordered_with_ties_and_missing_prices(spark, store):
    buy = {"item": "i", "otbp": "s", "cuqp": "box"}
    sources = {
        "tdsls400": table(spark, "tdsls400", [{"orno": "a", "ccur": "EUR", "timestamp": T1}]),
        "tdsls401": table(spark, "tdsls401", [
            {"orno": "a", "pono": n, "item": item, "odat": at, "pric": D(9), "timestamp": T1}
            for n, item, at in ((1, "i", T1), (2, "i", T2), (3, "i", T3), (4, "j", T3), (5, "i", T3 + DAY))]),
        "tdpur400": table(spark, "tdpur400", [{"orno": o, "ccur": "USD"} for o in ("p", "q")]),
        "tdpur401": table(spark, "tdpur401", [
            {**buy, "orno": "p", "pono": 1, "pric": D(10), "ddta": T2}, {**buy, "orno": "q", "pono": 1, "pric": D(20), "ddta": T2},
            {**buy, "orno": "p", "pono": 2, "pric": D(5), "ddta": T1 - DAY, "ddtb": T3 + DAY, "cuqp": "pcs"},
            {**buy, "orno": "q", "pono": 9, "pric": D(1)}]),
        "tcibd001": table(spark, "tcibd001", [{"item": "i", "cuni": "pcs"}]),
        "tcibd003": table(spark, "tcibd003", [{"item": "i", "unit": "box", "conv": D(4)}]),
    }
    got = as_set(history.purchase_price_at_order(sources, store), "pono", "purchase_order", "purchase_currency", "purchase_price")
    assert got == [(1, None, None, None), (2, "q", "USD", 5.0), (3, "q", "USD", 5.0), (4, None, None, None), (5, "p", "USD", 5.0)]


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_no_pair_of_similar_names_is_missed(spark):
    pick = random.Random(8)
    names = {"abcd", "abce", "abcde", "abcdx", "abcdxy"}
    for size in (4, 6, 9, 10, 11, 25, 39, 40, 41, 42, 43, 44, 90):
        name = "".join(pick.choices("abc д", k=size)).replace(" ", "e")
        for _ in range(7):
            edited = list(name)
            for _ in range(pick.randint(0, 3)):
                at = pick.randrange(len(edited))
                edited[at : at + pick.randint(0, 1)] = pick.choice(["", "x", "д"])
            names.add("".join(edited))
    got = {tuple(r) for r in partners.matching_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()}
    want = {(a, b) for a in names for b in names
            if a.encode() < b.encode() and _distance(a, b) <= min(2, min(len(a), len(b)) // 5)}
    assert got == want


def test_chains_of_links_become_one_group(spark, store):
    nodes = spark.createDataFrame([(f"n{i:02}",) for i in range(40)], "node string")
    links = spark.createDataFrame([(f"n{i:02}", f"n{i + 1:02}") for i in range(38) if i != 20], "a string, b string")
    got = dict(map(tuple, partners.connected(store, nodes, links).collect()))
    assert got == {f"n{i:02}": "n00" if i <= 20 else "n21" if i < 39 else "n39" for i in range(40)}


def test_sessions_do_not_depend_on_batches_and_survive_a_stop(spark, store):
    from replika.schemas import SCHEMAS
    from replika.streaming import read_table_stream

    pick = random.Random(12)
    rows = []
    for i in range(300):
        start = T1 + dt.timedelta(minutes=pick.randint(0, 100_000))
        rows.append({"sequencenumber": i // 2, "emno": pick.choice("ab"), "orno": pick.choice("xyz"), "hrea": D(pick.randint(1, 5)),
                     "stdt": start, "endt": start + dt.timedelta(minutes=pick.randint(0, 300)),
                     "timestamp": start + dt.timedelta(days=pick.randint(0, 32)) if i % 50 else None})
    rows.sort(key=lambda r: r["timestamp"] or T1)
    results = []
    for parts in (1, 3):
        base = f"{store.root}/stream-{parts}"
        for i in range(parts):
            low, high = len(rows) * i // parts, len(rows) * (i + 1) // parts
            table(spark, "bptmm120", rows[low:high]).coalesce(1).write.mode("append").parquet(f"{base}/in")
            stream = read_table_stream(spark, f"{base}/in", SCHEMAS["bptmm120"])
            sessions.stream_work_sessions(stream, store, f"{base}/out", f"{base}/checkpoint").awaitTermination()
        results.append(as_set(sessions.finished_sessions(spark, f"{base}/out")))
    assert results[0] == results[1] and len(results[0]) > 20
