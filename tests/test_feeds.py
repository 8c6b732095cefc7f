import datetime as dt

from replika.operators.store import SnapshotStore
from replika.plans.feeds import FEEDS, FEEDS_BY_KEY, MIDDAY_FEEDS
from replika.plans.replication import Replicator
from replika.session import work_root
from replika.sources import LakeSources
from tests.helpers import D, T1, T2, table


def run(spark, tables, key, times=1):
    src = LakeSources(spark, "/nonexistent", overrides=tables)
    rep = Replicator(spark, src, SnapshotStore(spark, work_root(spark, "replika-tests")))
    results = [rep.sync(key) for _ in range(times)]
    return rep, results


def test_feed_registry_order_and_midday_set():
    assert [f.key for f in FEEDS][:5] == ["tdsls400", "tdsls401", "tisfc001", "tisfc010", "tcibd001"]
    assert len(FEEDS) == 20 and "tcibd001" not in MIDDAY_FEEDS and len(MIDDAY_FEEDS) == 19
    assert FEEDS_BY_KEY["tbptmm120"].source_table == "LN_bptmm120"


def test_sales_header_date_filter_excludes_the_cutoff_day(spark):
    h = table(spark, "tdsls400", [
        {"orno": "A", "ddat": dt.datetime(2020, 1, 1, 23, 59), "timestamp": T1, "hdst": 5},
        {"orno": "B", "ddat": dt.datetime(2020, 1, 2, 0, 0), "timestamp": T1, "hdst": 5},
    ])
    rep, res = run(spark, {"tdsls400": h}, "tdsls400")
    assert [r["orno"] for r in rep.replica("tdsls400").collect()] == ["B"]
    assert res[0].rows == 1


def test_invoice_key_without_currency_keeps_one_row(spark):
    inv = table(spark, "cisli305", [
        {"idat": T1, "brid": "I1", "ccur": "EUR", "amti": D(5), "itbp": "BP1"},
        {"idat": T1, "brid": "I1", "ccur": "BGN", "amti": D(9), "itbp": "BP1"},
    ])
    rep, _ = run(spark, {"cisli305": inv}, "cisli305")
    got = [tuple(r) for r in rep.replica("cisli305").collect()]
    assert got == [(T1, "I1", "EUR", D(5), "BP1")]


def test_purchase_line_copy_keeps_repeats(spark):
    line = {"orno": "PO1", "pono": 10, "item": " X", "otbp": "S", "pric": D(1)}
    rep, _ = run(spark, {"tdpur401": table(spark, "tdpur401", [line, line])}, "tdpur401")
    assert rep.replica("tdpur401").count() == 2


def test_sales_project_items_are_dropped_by_raw_or_trimmed_code(spark):
    sls = " " * 9 + "SLS1"
    bom = table(spark, "tibom300", [
        {"bmdl": "B1", "bmrv": "000001", "mitm": sls, "bmst": "20"},
        {"bmdl": "B2", "bmrv": "000001", "mitm": "SLS2", "bmst": "20"},
    ])
    rep, _ = run(spark, {"tibom300": bom}, "tibom300")
    assert [r["mitm"] for r in rep.replica("tibom300").collect()] == [sls]
    routing = table(spark, "tirou401", [
        {"mitm": sls, "opno": 10, "rorv": "0", "timestamp": T1},
        {"mitm": "X", "opno": 10, "rorv": "0", "timestamp": T1},
    ])
    names = table(spark, "tirou450", [])
    rep, _ = run(spark, {"tirou401": routing, "tirou450": names}, "tirou401")
    assert [r["mitm"] for r in rep.replica("tirou401").collect()] == ["X"]


def test_bom_lines_of_latest_active_revision(spark):
    heads = table(spark, "tibom300", [
        {"bmdl": "B", "bmrv": "000001", "mitm": "M", "bmst": "20"},
        {"bmdl": "B", "bmrv": "000002", "mitm": "M", "bmst": "20"},
        {"bmdl": "B", "bmrv": "000003", "mitm": "M", "bmst": "10"},
    ])
    lines = table(spark, "tibom310", [
        {"bmdl": "B", "bmrv": r, "pono": 10, "sitm": "C", "qana": D(q), "scpf": D(0)}
        for r, q in (("000001", 1), ("000002", 2), ("000003", 3))
    ])
    rep, _ = run(spark, {"tibom300": heads, "tibom310": lines}, "tibom310")
    assert [(r["bmrv"], r["qana"]) for r in rep.replica("tibom310").collect()] == [("000002", D(2))]


def test_cities_with_blank_codes_synced_twice(spark):
    cities = table(spark, "tccom139", [
        {"ccty": "BG", "cste": "", "city": "18"},
        {"ccty": "BG", "cste": "PL", "city": "18"},
        {"ccty": "BG", "cste": "VR", "city": "18"},
    ])
    rep, res = run(spark, {"tccom139": cities}, "tccom139", times=2)
    got = sorted(tuple(r) for r in rep.replica("tccom139").select("ccty", "cste", "city").collect())
    assert got == [("BG", "", "18"), ("BG", "PL", "18"), ("BG", "VR", "18")]
    assert [r.rows for r in res] == [3, 3]


def test_bookings_feed_shifts_booking_times_only(spark):
    b = table(spark, "bptmm120", [
        {"sequencenumber": 1, "orno": "SFC1", "stdt": T1, "endt": dt.datetime(1970, 1, 1), "timestamp": T2},
    ])
    rep, _ = run(spark, {"bptmm120": b}, "tbptmm120")
    r = rep.replica("tbptmm120").first()
    assert r["stdt"] == T1 + dt.timedelta(hours=3)
    assert r["endt"] == dt.datetime(1970, 1, 1, 3)
    assert r["timestamp"] == T2
