import datetime as dt

from replika.plans import datasets
from replika.sources import LakeSources
from tests.helpers import EPOCH, T1, T2, T3, D, table

STD = " " * 9


def src(spark, **tables):
    return LakeSources(spark, "/nonexistent", overrides={k: table(spark, k, v) for k, v in tables.items()})


def item(code, **kw):
    return {"item": code, "dsca_bg_BG": f"d-{code.strip()}", **kw}


def test_production_orders_use_the_latest_versions_only(spark):
    s = src(
        spark,
        tisfc001=[{"pdno": "OPEN", "mitm": STD + "100", "osta": 20, "cdld": EPOCH, "rdld": T2, "timestamp": T1},
                  {"pdno": "OPEN", "mitm": STD + "100", "osta": 30, "cdld": EPOCH, "rdld": T3, "timestamp": T2},
                  {"pdno": "CLOSED", "mitm": "X", "osta": 20, "timestamp": T1},
                  {"pdno": "CLOSED", "mitm": "X", "osta": 90, "timestamp": T2}],
        tisfc010=[{"pdno": "OPEN", "opno": 10, "opst": 3, "timestamp": T1},
                  {"pdno": "OPEN", "opno": 10, "opst": 7, "timestamp": T2},
                  {"pdno": "OPEN", "opno": 20, "opst": 3, "qpli": D(5), "qcmp": D(1), "timestamp": T2},
                  {"pdno": "OPEN", "opno": 20, "opst": 3, "qpli": D(5), "qcmp": D(1), "timestamp": T2},
                  {"pdno": "CLOSED", "opno": 10, "opst": 3, "timestamp": T1}],
        tcibd001=[], ticst001=[],
    )
    rows = datasets.production_orders(s).collect()
    assert [(r.order_no, r.operation_no, r.due, r["item"], r.item_name, r.remaining_quantity) for r in rows] == [
        ("OPEN", 20, T3, "100", None, D(4))
    ]


def test_material_requirements_threshold_and_self_component(spark):
    s = src(
        spark,
        ticst001=[
            {"pdno": "SFC1", "pono": 10, "opno": 0, "sitm": "A", "ques": D("1.01"), "qucs": D(1)},
            {"pdno": "SFC1", "pono": 20, "opno": 20, "sitm": "B", "ques": D("1.0101"), "qucs": D(1)},
            {"pdno": "SFC1", "pono": 30, "opno": 20, "sitm": STD + "P", "ques": D(9), "qucs": D(1)},
        ],
        tisfc001=[{"pdno": "SFC1", "mitm": "P", "osta": 20}],
        tcibd001=[item("P", cdf_adal_bg_BG="AD")],
    )
    rows = datasets.material_requirements(s).collect()
    assert [(r["RequiredItem"], r["RequiredQuantity"], r["RequiredMaterial"]) for r in rows] == [
        ("B", D("0.0101"), "d-P")
    ]


def test_sales_backlog_split_lines_and_standard_item_stock(spark):
    s = src(
        spark,
        tdsls400=[{"orno": "SO1", "ofbp": "BP1", "hdst": 10, "ccur": "EUR"}],
        tccom100=[{"bpid": "BP1", "nama_bg_BG": "Cust"}],
        tdsls401=[
            {"orno": "SO1", "pono": 10, "item": STD + "100", "pric": D(2), "qoor": D(10), "qidl": D(3)},
            {"orno": "SO1", "pono": 10, "item": STD + "100", "pric": D(2), "qoor": D(10), "qidl": D(4)},
        ],
        tcibd001=[item(STD + "100")],
        whinr140=[{"item": STD + "100", "cwar": "1", "qhnd": D(50)}],
    )
    rows = datasets.sales_backlog(s).collect()
    assert [(r["Quantity"], r["Stock"], r["Amount"], r["PartNo"]) for r in rows] == [
        (D(3), None, D(2), "100")
    ]


def _needed_sources(spark, opst, stock=(), lines=(), factors=(), unit="pcs"):
    return src(
        spark,
        ticst001=[{"pdno": "SFC1", "pono": 10, "opno": 10, "sitm": "C", "ques": D(5), "qucs": D(0)}],
        tisfc010=[{"pdno": "SFC1", "opno": 10, "opst": opst}],
        whinr140=list(stock),
        tcibd001=[item("C", cuni="kg")],
        tdpur401=list(lines),
        tdpur400=[{"orno": "PO1", "hdst": 10, "ccur": "EUR", "otbp": "S"}],
        tcibd003=list(factors),
    )


def test_required_stock_counts_positive_balances_with_lenient_status(spark):
    s = _needed_sources(spark, 6, stock=[
        {"item": "C", "cwar": "1", "qhnd": D(5)}, {"item": "C", "cwar": "1", "qhnd": D(-2)},
    ])
    assert [(r["PartNo"], r["Quantity"]) for r in datasets.required_stock(s).collect()] == [("C", D(5))]


def test_purchase_supply_needs_status_five_units_and_dates(spark):
    as_of = dt.datetime(2024, 1, 1)
    lines = [
        {"orno": "PO1", "pono": 10, "item": "C", "cuqp": "pcs", "qoor": D(4), "qidl": D(0),
         "ddtb": dt.datetime(2023, 6, 1), "oamt": D(1)},
        {"orno": "PO1", "pono": 20, "item": "C", "cuqp": "box", "qoor": D(4), "qidl": D(1),
         "ddtb": None, "oamt": D(1)},
    ]
    factors = [{"item": "C", "unit": "pcs", "conv": D("2.5")}]
    assert datasets.purchase_supply(_needed_sources(spark, 6, lines=lines), as_of).count() == 0
    rows = sorted(
        datasets.purchase_supply(_needed_sources(spark, 5, lines=lines, factors=factors), as_of).collect(),
        key=lambda r: r["OrderNo"],
    )
    assert [(r["OrderNo"], r["Quantity"], r["DeliveryDate"]) for r in rows] == [
        ("PO1_10", D(10), as_of),
        ("PO1_20", None, None),
    ]


def test_invoices_keep_unknown_partners(spark):
    s = src(
        spark,
        tfacr200=[{"ninv": 1, "itbp": "NOPE", "vaty": 2021}, {"ninv": 2, "itbp": "BP1", "vaty": 2019}],
        tccom100=[{"bpid": "BP1", "nama_bg_BG": "x"}],
        tfacp256=[{"idoc": 1, "ityp": "F02", "apry": 2022, "item": "Z", "orno": "PO9"}],
        tcibd001=[], tdpur400=[],
    )
    inv = datasets.sales_invoices(s).collect()
    assert [(r["inv_number"], r["business_partner"]) for r in inv] == [(1, None)]
    pinv = datasets.purchase_invoices(s).collect()
    assert [(r["idoc"], r["bp_id"], r["item_desc"]) for r in pinv] == [(1, None, None)]


def test_open_sales_operations_partner_codes_and_references(spark):
    mitm = "PRJ000003" + "2"
    s = src(
        spark,
        tisfc001=[{"pdno": "SFC1", "mitm": mitm, "cdld": EPOCH, "rdld": T1, "qoor": D(1)}],
        tisfc010=[{"pdno": "SFC1", "opno": 10, "opst": 3}, {"pdno": "SFC1", "opno": 20, "opst": 7}],
        tcibd001=[item(mitm), item(STD + "2")],
        tcibd004=[{"item": STD + "2", "bpid": "BP0", "aitc_bg_BG": "A1"},
                  {"item": STD + "2", "bpid": "BP1", "aitc_bg_BG": "A2"}],
        tdsls401=[{"orno": "SO1", "pono": 10, "item": mitm, "corn_bg_BG": "X"},
                  {"orno": "SO2", "pono": 10, "item": " " + mitm, "corn_bg_BG": "Y"}],
    )
    rows = sorted(datasets.open_sales_operations(s).collect(), key=lambda r: r["aitc_bg_BG"])
    assert [(r["OpNo"], r["aitc_bg_BG"], r["corn_bg_BG"], r["DueDate"]) for r in rows] == [
        (10, "A1", "Y", T1), (10, "A2", "Y", T1)
    ]


def test_production_orders_name_their_codes(spark):
    s = src(
        spark,
        tisfc001=[{"pdno": "SFC1", "mitm": "X", "osta": 20, "cprj": "P1", "cdld": T1, "rdld": T2}],
        tisfc010=[{"pdno": "SFC1", "opno": 10, "opst": 3, "tano": "T1", "cwoc": "W1"}],
        tcibd001=[item("X", cpln="L1"), item("M"), item("N")],
        ticst001=[{"pdno": "SFC1", "pono": 20, "opno": 10, "sitm": "N"}, {"pdno": "SFC1", "pono": 10, "opno": 10, "sitm": "M"}],
        tirou003=[{"tano": "T1", "dsca_bg_BG": "cut"}],
        tirou001=[{"cwoc": "W1", "dsca_bg_BG": "saw"}],
        tcmcs052=[{"cprj": "P1", "dsca_bg_BG": "proj", "seab": "s"}],
        tcmcs061=[{"cpln": "L1", "dsca_bg_BG": "cover"}],
    )
    r = datasets.production_orders(s).first()
    assert (r.task_name, r.work_centre_name, r.project_name, r.cover_type_name) == ("cut", "saw", "proj", "cover")
    assert (r.material, r.material_name, r.due) == ("M", "d-M", T1)
