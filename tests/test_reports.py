import datetime as dt
from collections import Counter

from replika.plans import quality, reports
from replika.sources import LakeSources
from tests.helpers import D, EPOCH, T1, T2, T3, as_set, table


def test_quantiles_are_values_within_rank_tolerance(spark, small):
    src = LakeSources(spark, small)
    got = reports.approx_hours_quantiles(src).collect()
    b = reports.latest_bookings(src.table("bptmm120")).where("hrea is not null")
    groups = {}
    for r in b.select("cwoc", "hrea").collect():
        groups.setdefault(r["cwoc"], []).append(r["hrea"])
    for r in got:
        values = sorted(groups[r["cwoc"]])
        n = len(values)
        assert r["bookings"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            tol = max(1, 0.01 * n)
            assert ranks and any(abs(k - q * n) <= tol + 1 for k in ranks), (r["cwoc"], q, v)


def test_distinct_employee_estimate_close_to_exact(spark, small):
    src = LakeSources(spark, small)
    got = {(r["cwoc"], r["month"]): r["employees"] for r in reports.approx_distinct_employees(src).collect()}
    b = reports.latest_bookings(src.table("bptmm120")).selectExpr("cwoc", "trunc(trdt, 'month') m", "emno")
    exact = {}
    for r in b.collect():
        exact.setdefault((r["cwoc"], r["m"]), set()).add(r["emno"])
    ok = 0
    for k, names in exact.items():
        n = len(names)
        est = got[k]
        ok += abs(est - n) <= (0.05 * n if n >= 100 else 5)
    assert ok >= 0.95 * len(exact)


def test_quarantine_reasons(spark):
    rows = [
        {"orno": "A", "pono": 10, "timestamp": T1, "qoor": D(1)},
        {"orno": "A", "pono": 10, "timestamp": T1, "qoor": D(1)},
        {"orno": "A", "pono": 10, "timestamp": T1, "qoor": D(2)},
        {"orno": None, "pono": 10, "timestamp": T2},
        {"orno": "B", "pono": 10, "timestamp": None},
        {"orno": "C", "pono": 10, "timestamp": T2},
    ]
    df = table(spark, "tdsls401", rows)
    clean, bad = quality.quarantine(df, ["orno", "pono"])
    reasons = Counter((r["orno"], r["reason"], r["copies"]) for r in bad.collect())
    assert reasons == Counter({
        ("A", "repeat", 2): 1, ("A", "tie", 2): 2, ("A", "tie", 1): 1,
        (None, "null_key", 1): 1, ("B", "null_timestamp", 1): 1,
    })
    assert [r["orno"] for r in clean.collect()] == ["C"]


def test_quarantine_load_writes_both_tables(spark, store):
    rows = [
        {"orno": "A", "pono": 10, "timestamp": T1},
        {"orno": "A", "pono": 10, "timestamp": T1},
        {"orno": "A", "pono": 10, "timestamp": T2},
        {"orno": None, "pono": None, "timestamp": None},
    ]
    quality.quarantine_load(store, "lines", table(spark, "tdsls401", rows), ["orno", "pono"])
    assert as_set(store.read("lines"), "orno", "timestamp") == [("A", T2)]
    bad = store.read("lines_quarantine").select("orno", "reason", "copies").collect()
    assert Counter(map(tuple, bad)) == Counter(
        [("A", "repeat", 2), (None, "null_key", 1), (None, "null_timestamp", 1)]
    )


def test_quarantine_lists_every_copy_of_a_row_repeated_very_often(spark):
    n = quality.COPIES_PER_SERIES * 2 + 5
    df = spark.range(n).selectExpr("'A' AS orno", "timestamp_ntz'2024-01-01 08:00:00' AS timestamp")
    clean, bad = quality.quarantine(df, ["orno"])
    assert clean.count() == 1
    assert [tuple(r) for r in bad.groupBy("reason", "copies").count().collect()] == [("repeat", n, n - 1)]


def test_reconcile_statuses(spark):
    schema = "orno string, v int, timestamp timestamp_ntz"
    replica = spark.createDataFrame([("A", 1, T1), ("B", 1, T1), ("X", 1, T1), ("N", None, T1)], schema)
    truth = spark.createDataFrame([("A", 1, T1), ("B", 2, T2), ("C", 1, T2), ("N", None, T1)], schema)
    got = sorted(tuple(r) for r in quality.reconcile_replica(replica, truth, ["orno"]).collect())
    assert got == [("B", "stale", T1, T2), ("C", "missing", None, T2), ("X", "extra", T1, None)]


def test_report_plans_avoid_python_and_cartesian_products(spark, small):
    src = LakeSources(spark, small)
    for df in (
        reports.operation_progress(src),
        reports.material_shortage(src),
        quality.orphan_references(src),
        quality.key_version_report(src),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan


BOOKINGS = [
    # A correction moved booking 1 from order P1 to P2; booking 2 is stored twice.
    {"sequencenumber": 1, "orno": "P1", "opno": 10, "cwoc": "W1", "emno": "E1", "hrea": D(9), "hrma": D(1),
     "trdt": T1, "stdt": T1, "endt": T2, "timestamp": T1},
    {"sequencenumber": 1, "orno": "P2", "opno": 10, "cwoc": "W1", "emno": "E1", "hrea": D(4), "hrma": D(1),
     "trdt": T1, "stdt": EPOCH, "endt": T2, "timestamp": T2},
    *[{"sequencenumber": 2, "orno": "P1", "opno": 10, "cwoc": "W1", "emno": "E2", "hrea": D(3), "hrma": None,
       "trdt": T1, "stdt": T2, "endt": T3, "timestamp": T1}] * 2,
    # At equal times the greater hours win; a missing time loses against any.
    {"sequencenumber": 3, "orno": "P1", "opno": 10, "cwoc": "W1", "emno": "E2", "hrea": D(1), "trdt": T2,
     "timestamp": T1},
    {"sequencenumber": 3, "orno": "P1", "opno": 10, "cwoc": "W1", "emno": "E2", "hrea": D(2), "trdt": T2,
     "timestamp": T1},
    {"sequencenumber": 3, "orno": "P1", "opno": 10, "cwoc": "W1", "emno": "E2", "hrea": D(8), "trdt": T2},
]


def test_hours_count_each_booking_once_in_its_latest_version(spark):
    src = {"bptmm120": table(spark, "bptmm120", BOOKINGS)}
    assert as_set(reports.reported_hours(src)) == [
        ("P1", 10, D(5), None, 2, T2, T3),
        ("P2", 10, D(4), D(1), 1, None, T2),
    ]
    assert as_set(reports.labour_hours_daily(src)) == [
        (T1.date(), "W1", D(7), D(1), 2, 2),
        (T2.date(), "W1", D(2), D(0), 1, 1),
    ]
    assert as_set(reports.employee_hours_monthly(src)) == [
        ("E1", dt.date(2024, 1, 1), D(4), 1, 1, 1),
        ("E2", dt.date(2024, 1, 1), D(5), 2, 1, 1),
    ]


def test_hours_read_only_the_columns_they_need(spark, small):
    plan = reports.reported_hours(LakeSources(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert "hrea" in plan and "username" not in plan and "cwoc" not in plan


def test_open_operations_use_latest_versions(spark):
    src = {
        "tisfc001": table(spark, "tisfc001", [
            {"pdno": "P1", "osta": 50, "timestamp": T1},
            {"pdno": "P2", "osta": 50, "timestamp": T1},
            {"pdno": "P2", "osta": 90, "timestamp": T2},
        ]),
        "tisfc010": table(spark, "tisfc010", [
            {"pdno": "P1", "opno": 10, "opst": 5, "cwoc": "W1", "rutm": D(2), "qpli": D(9), "qcmp": D(4),
             "timestamp": T1},
            {"pdno": "P1", "opno": 20, "opst": 5, "cwoc": "W1", "rutm": D(7), "qpli": D(9), "timestamp": T1},
            {"pdno": "P1", "opno": 20, "opst": 7, "cwoc": "W1", "rutm": D(7), "qpli": D(9), "timestamp": T2},
            {"pdno": "P2", "opno": 10, "opst": 1, "cwoc": "W1", "rutm": D(5), "qpli": D(1), "qcmp": D(0),
             "timestamp": T1},
        ]),
        "bptmm120": table(spark, "bptmm120", BOOKINGS),
    }
    assert as_set(reports.work_centre_load(src)) == [("W1", 1, 1, D(2), D(9))]
    progress = reports.operation_progress(src)
    assert as_set(progress, "pdno", "opno", "remaining_quantity", "booked_hours", "bookings") == [
        ("P1", 10, D(5), D(5), 2),
        ("P2", 10, D(1), D(4), 1),
    ]


def test_sales_reports_use_latest_open_lines(spark):
    src = {
        "tdsls400": table(spark, "tdsls400", [
            {"orno": "S1", "ofbp": "C1", "ccur": "EUR", "hdst": 10, "timestamp": T1},
            {"orno": "S2", "ofbp": "C1", "ccur": "EUR", "hdst": 10, "timestamp": T1},
            {"orno": "S2", "ofbp": "C1", "ccur": "EUR", "hdst": 30, "timestamp": T2},
        ]),
        "tdsls401": table(spark, "tdsls401", [
            {"orno": "S1", "pono": 10, "item": "I", "qoor": D(5), "qidl": D(1), "pric": D(2), "ddta": T1,
             "timestamp": T1},
            {"orno": "S1", "pono": 20, "item": "I", "qoor": D(5), "qidl": D(1), "pric": D(2), "ddta": T1,
             "timestamp": T1},
            {"orno": "S1", "pono": 20, "item": "I", "qoor": D(5), "qidl": D(5), "pric": D(2), "ddta": T1,
             "timestamp": T2},
            {"orno": "S2", "pono": 10, "item": "I", "qoor": D(5), "qidl": D(1), "ddta": T1, "timestamp": T1},
        ]),
        "tccom100": table(spark, "tccom100", [{"bpid": "C1", "nama_bg_BG": "One"}]),
    }
    assert as_set(reports.sales_backlog_by_customer(src)) == [("C1", "One", "EUR", 1, 1, D(4), D(8))]
    assert as_set(reports.overdue_sales_lines(src, T3)) == [("S1", 10, "I", "C1", T1, D(4), 2)]
    assert reports.overdue_sales_lines(src, T1).count() == 0


def test_purchase_reports(spark):
    line = {"orno": "B1", "pono": 10, "item": "I", "otbp": "V", "cuqp": "box", "qoor": D(5), "qidl": D(1), "ddta": T1}
    src = {
        "tdpur400": table(spark, "tdpur400", [{"orno": "B1", "hdst": 10}, {"orno": "B2", "hdst": 25}]),
        "tdpur401": table(spark, "tdpur401", [line, line, {**line, "orno": "B2"}, {**line, "pono": 20, "ddtb": T3}]),
        "tcibd001": table(spark, "tcibd001", [{"item": "I", "cuni": "pcs"}]),
        "tcibd003": table(spark, "tcibd003", [{"item": "I", "unit": "box", "conv": None}]),
    }
    assert as_set(reports.overdue_purchase_lines(src, T3)) == [("B1", 10, "I", "V", T1, D(4), 2)]
    # Repeats count here, and a factor without a value is as good as none.
    assert as_set(quality.missing_unit_factors(src)) == [("I", "box", "pcs", 3, D(12))]


def test_stock_and_item_codes(spark):
    stock = table(spark, "whinr140", [
        {"item": "I", "cwar": "1", "qhnd": D(2)}, {"item": "I", "cwar": "1", "qhnd": D(-5)},
        {"item": " I", "cwar": "1", "qhnd": D(1)}, {"item": "", "cwar": None, "qhnd": None},
    ])
    assert as_set(reports.stock_by_warehouse({"whinr140": stock})) == [
        ("", None, None, 1, False), (" I", "1", D(1), 1, False), ("I", "1", D(-3), 2, True),
    ]
    items = table(spark, "tcibd001", [
        {"item": "I", "dsca_bg_BG": "a"}, {"item": "  I", "dsca_bg_BG": "b"}, {"item": "J"}, {"item": "J"},
    ])
    assert as_set(quality.item_code_variants({"tcibd001": items})) == [("I", 2, 2)]


def test_table_reports_count_versions_and_lag(spark):
    lines = table(spark, "tdsls401", [
        {"orno": "A", "pono": 10, "timestamp": T1},
        {"orno": "A", "pono": 10, "timestamp": T1},
        {"orno": "A", "pono": 10, "timestamp": T2, "qoor": D(1)},
        {"orno": "A", "pono": 10, "timestamp": T2, "qoor": D(2)},
        {"orno": "B", "pono": 10, "timestamp": None},
    ])
    tables = [("tdsls401", ("orno", "pono"))]
    assert as_set(quality.key_version_report({"tdsls401": lines}, tables)) == [("tdsls401", 2, 1, 1, 1, 1)]
    assert as_set(quality.feed_freshness({"tdsls401": lines}, T3, tables)) == [("tdsls401", 5, 2, 1, T2, 24)]
    orders = table(spark, "tdsls400", [{"orno": "B"}, {"orno": " A"}])
    check = [("tdsls401", "orno", "tdsls400", "orno")]
    found = quality.orphan_references({"tdsls401": lines, "tdsls400": orders}, check)
    assert as_set(found) == [("tdsls401.orno -> tdsls400.orno", "A", 4)]
