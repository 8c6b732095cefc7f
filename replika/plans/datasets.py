"""Planning and finance datasets, rebuilt in full from the source tables on each run.

Each function takes the source tables (a mapping such as :class:`replika.sources.LakeSources`)
and returns a lazy DataFrame with the dataset's columns. Empty text becomes NULL in every
output. Codes are compared exactly unless a step says it trims them.

Some rules are kept exactly as the planning system expects them even where they look odd:
``material_requirements`` shows the parent's description on component rows, ``required_stock``
treats operations with status up to 50 as open while ``purchase_supply`` uses 5, and the sales
backlog shows the unit price as its amount.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replika.functions.cleaning import normalize_values
from replika.functions.codes import dec, drawing, is_epoch, part_no, qty, ts
from replika.functions.latest import latest_per_key

# Minimum outstanding quantity of a component line: exactly 0.01 is treated as issued.
OUTSTANDING = "0.01"


def _src(sources, name: str) -> DataFrame:
    return sources.table(name) if hasattr(sources, "table") else sources[name]


def _optional(sources, name: str) -> DataFrame | None:
    if hasattr(sources, "optional"):
        return sources.optional(name)
    return sources.get(name)


def needed_components(sources, max_operation_status: int) -> DataFrame:
    """Raw component codes still outstanding on orders with an operation at or below a status."""
    materials = _src(sources, "ticst001")
    operations = _src(sources, "tisfc010")
    open_orders = operations.where(F.col("opst") <= max_operation_status).select("pdno")
    return (
        materials.where((F.col("ques") - F.col("qucs")) > dec(OUTSTANDING))
        .join(open_orders, "pdno", "left_semi")
        .select(F.col("sitm").alias("needed_item"))
    )


def required_stock(sources: Mapping) -> DataFrame:
    """Positive stock per warehouse of components that open production orders still need."""
    stock = _src(sources, "whinr140")
    items = _src(sources, "tcibd001").select("item", "dsca_bg_BG")
    needed = needed_components(sources, 50)
    out = (
        stock.where(F.col("qhnd") > 0)
        .join(needed, stock["item"] == needed["needed_item"], "left_semi")
        .join(items, "item", "inner")
        .groupBy("item", "dsca_bg_BG", "cwar")
        .agg(F.sum("qhnd").alias("quantity"))
        .select(
            part_no(F.col("item")).alias("PartNo"),
            F.col("dsca_bg_BG").alias("Product"),
            qty(F.col("quantity")).alias("Quantity"),
            F.col("cwar").alias("Warehouse"),
        )
    )
    return normalize_values(out)


MATERIAL_COLUMNS = [
    "OrderNo",
    "MainItem",
    "RequiredItem",
    "RequiredMaterial",
    "OpNo",
    "RequiredQuantity",
    "AdalCode",
    "ItemSquare",
]


def material_requirements(sources: Mapping) -> DataFrame:
    """Outstanding components of open production orders and of planned orders, repeats kept."""
    materials = _src(sources, "ticst001")
    orders = _src(sources, "tisfc001").where(F.col("osta") <= 70).select("pdno", "mitm")
    parent = _src(sources, "tcibd001").select(
        F.col("item").alias("p_item"),
        F.col("dsca_bg_BG").alias("p_dsca"),
        F.col("cdf_adal_bg_BG").alias("p_adal"),
        F.col("cdf_quad").alias("p_quad"),
    )
    remaining = F.col("ques") - F.col("qucs")
    actual = (
        materials.where(remaining > dec(OUTSTANDING))
        .join(orders, "pdno", "inner")
        .where(part_no(F.col("mitm")) != part_no(F.col("sitm")))
        .join(parent, F.col("mitm") == F.col("p_item"), "inner")
        .select(
            F.col("pdno").alias("OrderNo"),
            part_no(F.col("mitm")).alias("MainItem"),
            part_no(F.col("sitm")).alias("RequiredItem"),
            F.col("p_dsca").alias("RequiredMaterial"),
            F.when(F.col("opno") == 0, F.lit(10)).otherwise(F.col("opno")).alias("OpNo"),
            qty(remaining).alias("RequiredQuantity"),
            F.col("p_adal").alias("AdalCode"),
            F.col("p_quad").alias("ItemSquare"),
        )
    )
    planned_src = _optional(sources, "cprrp010")
    if planned_src is not None:
        component = _src(sources, "tcibd001").select(
            part_no(F.col("item")).alias("c_key"),
            F.col("dsca_bg_BG").alias("c_dsca"),
            F.col("cdf_adal").alias("c_adal"),
            F.col("cdf_quad").alias("c_quad"),
        )
        planned = (
            planned_src.where(F.col("kotr") == 2)
            .join(component, part_no(F.col("sitm")) == F.col("c_key"), "inner")
            .select(
                F.col("orno").alias("OrderNo"),
                part_no(F.col("mitm")).alias("MainItem"),
                part_no(F.col("sitm")).alias("RequiredItem"),
                F.col("c_dsca").alias("RequiredMaterial"),
                F.col("opno").alias("OpNo"),
                qty(F.col("qana")).alias("RequiredQuantity"),
                F.col("c_adal").alias("AdalCode"),
                F.col("c_quad").alias("ItemSquare"),
            )
        )
        actual = actual.unionByName(planned)
    return normalize_values(actual)


def sales_backlog(sources: Mapping) -> DataFrame:
    """Undelivered sales order lines with customer, product and main-warehouse stock.

    Lines are first reduced per (order, position, item, price); stock counts only the main
    warehouse ``'1'`` and item codes whose first character is not a blank.
    """
    headers = _src(sources, "tdsls400").where(F.col("hdst") < 30)
    partners = _src(sources, "tccom100").select(F.col("bpid"), F.col("nama_bg_BG"))
    lines = (
        _src(sources, "tdsls401")
        .groupBy("orno", "pono", "item", "pric")
        .agg(
            F.min("ddta").alias("l_ddta"),
            F.min("qoor").alias("l_qoor"),
            F.sum("qidl").alias("l_qidl"),
        )
        .where(F.col("l_qoor") > F.col("l_qidl"))
        .where(~part_no(F.col("item")).startswith("3") & ~part_no(F.col("item")).startswith("6"))
    )
    items = _src(sources, "tcibd001").select("item", "dsca_bg_BG")
    stock = (
        _src(sources, "whinr140")
        .where((F.col("cwar") == "1") & ~F.col("item").startswith(" "))
        .groupBy("item")
        .agg(F.sum("qhnd").alias("stock"))
    )
    out = (
        headers.join(partners, headers["ofbp"] == partners["bpid"], "inner")
        .join(lines, "orno", "inner")
        .join(items, "item", "inner")
        .join(stock, "item", "left")
        .select(
            F.col("orno").alias("OrderNo"),
            F.col("pono").alias("PoNo"),
            F.col("nama_bg_BG").alias("Customer"),
            F.col("ddat").alias("SalesDueDate"),
            F.col("l_ddta").alias("DueDate"),
            part_no(F.col("item")).alias("PartNo"),
            qty(F.col("l_qoor") - F.col("l_qidl")).alias("Quantity"),
            qty(F.col("stock")).alias("Stock"),
            F.col("dsca_bg_BG").alias("Product"),
            F.col("hdst").alias("Status"),
            F.col("ccur").alias("Currency"),
            qty(F.col("pric")).alias("Amount"),
        )
    )
    return normalize_values(out)


def purchase_supply(sources: Mapping, as_of: dt.datetime) -> DataFrame:
    """Open purchase lines of components that open orders need, quantities in stock units.

    A delivery date already in the past shows as ``as_of``; a line in another unit without a
    conversion factor gets a NULL quantity.
    """
    lines = _src(sources, "tdpur401").where(F.col("qoor") > F.col("qidl"))
    headers = _src(sources, "tdpur400").where(F.col("hdst") < 25).select(
        "orno", F.col("ccur").alias("h_ccur"), "hdst"
    )
    items = _src(sources, "tcibd001").select("item", "dsca_bg_BG", "cuni")
    factors = _src(sources, "tcibd003").select(
        F.col("item").alias("f_item"), F.col("unit").alias("f_unit"), "conv"
    )
    needed = needed_components(sources, 5)
    now = ts(as_of)
    open_qty = F.col("qoor") - F.col("qidl")
    joined = (
        lines.join(needed, lines["item"] == needed["needed_item"], "left_semi")
        .join(headers, "orno", "inner")
        .join(items, "item", "inner")
        .join(
            factors,
            (F.col("item") == F.col("f_item")) & (F.col("cuqp") == F.col("f_unit")),
            "left",
        )
    )
    out = joined.select(
        F.concat(
            F.substring(F.col("orno"), 1, 10), F.lit("_"), F.col("pono").cast("string")
        ).alias("OrderNo"),
        part_no(F.col("item")).alias("PartNo"),
        F.col("dsca_bg_BG").alias("Product"),
        qty(
            F.when(F.col("cuqp") == F.col("cuni"), open_qty).otherwise(open_qty * F.col("conv"))
        ).alias("Quantity"),
        F.when(F.col("ddtb") < now, now).otherwise(F.col("ddtb")).alias("DeliveryDate"),
        qty(F.col("oamt")).alias("Amount"),
        F.col("h_ccur").alias("Currency"),
        F.col("hdst").alias("Status"),
    )
    return normalize_values(out)


def sales_invoices(sources: Mapping, first_year: int = 2020) -> DataFrame:
    """Receivable invoices from ``first_year`` on, with the partner name when known."""
    invoices = _src(sources, "tfacr200").where(F.col("vaty") >= first_year)
    partners = _src(sources, "tccom100").select("bpid", "nama_bg_BG")
    out = invoices.join(partners, invoices["itbp"] == partners["bpid"], "left").select(
        F.col("ttyp").alias("inv_type"),
        F.col("ninv").alias("inv_number"),
        F.col("nama_bg_BG").alias("business_partner"),
        F.col("docd").alias("inv_date"),
        F.col("ccur").alias("currency"),
        F.col("amnt").alias("amount"),
        F.col("vata").alias("tax"),
        F.col("dued").alias("maturity_date"),
        F.col("balc").alias("inv_balance"),
        F.col("orno").alias("order_num"),
        F.col("vaty").alias("fiscal_year"),
    )
    return normalize_values(out)


def purchase_invoices(
    sources: Mapping, invoice_type: str = "F02", first_year: int = 2021
) -> DataFrame:
    """Approved supplier invoice lines of one type, with item and purchase-order supplier."""
    lines = _src(sources, "tfacp256").where(
        (F.col("ityp") == invoice_type) & (F.col("apry") >= first_year)
    )
    items = _src(sources, "tcibd001").select(F.col("item").alias("i_item"), "dsca_bg_BG")
    orders = _src(sources, "tdpur400").select(F.col("orno").alias("o_orno"), "otbp")
    partners = _src(sources, "tccom100").select("bpid", "nama_bg_BG")
    out = (
        lines.join(items, F.col("item") == F.col("i_item"), "left")
        .join(orders, F.col("orno") == F.col("o_orno"), "left")
        .join(partners, F.col("otbp") == F.col("bpid"), "left")
        .select(
            F.col("idoc"),
            F.col("iamt").alias("amount"),
            F.col("icur").alias("currency"),
            F.col("ityp").alias("inv_type"),
            F.col("item"),
            F.col("dsca_bg_BG").alias("item_desc"),
            F.col("orno").alias("order_num"),
            F.col("iqan").alias("quantity"),
            F.col("data").alias("approval_date"),
            F.col("apry").alias("fiscal_year"),
            F.col("bpid").alias("bp_id"),
            F.col("nama_bg_BG").alias("bp_name"),
        )
    )
    return normalize_values(out)


def due_date(cdld: F.Column, rdld: F.Column) -> F.Column:
    """Confirmed delivery, or the requested one when the confirmation is the epoch."""
    return F.when(is_epoch(cdld), rdld).otherwise(cdld)


def open_sales_operations(sources: Mapping) -> DataFrame:
    """Unfinished operations (status below 7) with customer reference and drawing partner code.

    Sales lines are reduced to the greatest customer reference per trimmed item before the
    join, and partner codes to the distinct codes per trimmed drawing, so neither join fans out
    beyond what the grouping keeps.
    """
    orders = _src(sources, "tisfc001").select("pdno", "cprj", "mitm", "cdld", "rdld", "qoor")
    operations = _src(sources, "tisfc010").where(F.col("opst") < 7).select(
        "pdno", "opno", "opst", "refo"
    )
    items = _src(sources, "tcibd001")
    main = items.select(F.trim(F.col("item")).alias("m_key"), F.col("dsca_bg_BG").alias("m_dsca"))
    sales = (
        _src(sources, "tdsls401")
        .groupBy(F.trim(F.col("item")).alias("s_key"))
        .agg(F.max("corn_bg_BG").alias("s_corn"))
    )
    base = (
        orders.join(operations, "pdno", "inner")
        .join(main, F.trim(F.col("mitm")) == F.col("m_key"), "left")
        .join(sales, F.trim(F.col("mitm")) == F.col("s_key"), "left")
    )
    codes_src = _optional(sources, "tcibd004")
    if codes_src is not None:
        drawings = items.select(F.trim(F.col("item")).alias("d_key"), F.col("item").alias("d_item"))
        codes = codes_src.select(F.col("item").alias("d_item"), "aitc_bg_BG")
        drawing_codes = drawings.join(codes, "d_item", "left").select("d_key", "aitc_bg_BG").distinct()
        base = base.join(
            drawing_codes, F.trim(drawing(F.col("mitm"))) == F.col("d_key"), "left"
        )
    else:
        base = base.withColumn("aitc_bg_BG", F.lit(None).cast(T.StringType()))
    grouped = base.groupBy(
        "pdno", "cprj", "mitm", "cdld", "rdld", "opno", "opst", "qoor", "m_dsca", "aitc_bg_BG", "refo"
    ).agg(F.max("s_corn").alias("corn_bg_BG"))
    out = grouped.select(
        F.col("pdno").alias("OrderNo"),
        F.coalesce(F.col("opno"), F.lit(10)).alias("OpNo"),
        F.col("refo"),
        F.col("opst").alias("Status"),
        F.col("cprj").alias("Project"),
        due_date(F.col("cdld"), F.col("rdld")).alias("DueDate"),
        drawing(F.col("mitm")).alias("Drawing"),
        part_no(F.col("mitm")).alias("PartNo"),
        F.col("qoor").alias("OrderedQuantity"),
        F.col("m_dsca").alias("Product"),
        F.col("corn_bg_BG"),
        F.col("aitc_bg_BG"),
    )
    return normalize_values(out)


def _join_lookup(
    df: DataFrame, sources, name: str, on: str, key: str, values: dict[str, str]
) -> DataFrame:
    """Left-join lookup table ``name`` on ``df[on] == name.key``, adding ``values``
    (source column -> output alias). An absent lookup adds NULL columns without a join."""
    lookup = _optional(sources, name)
    if lookup is None:
        for alias in values.values():
            df = df.withColumn(alias, F.lit(None).cast(T.StringType()))
        return df
    right = lookup.select(
        F.col(key).alias(f"_{name}_key"), *[F.col(c).alias(a) for c, a in values.items()]
    )
    return df.join(right, df[on] == right[f"_{name}_key"], "left").drop(f"_{name}_key")


def production_orders(sources: Mapping) -> DataFrame:
    """The shop floor's open work: one row per open operation of each open production order.

    Only the latest version of an order and of an operation counts, so work that has since been
    closed is gone. An order is due at its confirmed delivery, or at the requested one while none
    is confirmed. The main material is the component at the order's lowest position. Codes without
    a master row keep their row and have no name.
    """
    orders = latest_per_key(_src(sources, "tisfc001"), ["pdno"], "timestamp").where("osta <= 70")
    operations = latest_per_key(_src(sources, "tisfc010"), ["pdno", "opno"], "timestamp").where("opst <= 5")
    materials = _src(sources, "ticst001").groupBy("pdno").agg(F.min(F.struct("pono", "sitm"))["sitm"].alias("material"))
    items = _src(sources, "tcibd001")
    made = items.select(F.col("item").alias("mitm"), F.col("dsca_bg_BG").alias("item_name"), "cpln")
    used = items.select(F.col("item").alias("material"), F.col("dsca_bg_BG").alias("material_name"))
    work = operations.select("pdno", "opno", "cwoc", "tano", "qpli", "qcmp", "rutm", "prdt")
    work = work.join(orders.select("pdno", "mitm", "cprj", "cdld", "rdld"), "pdno")
    work = work.join(materials, "pdno", "left").join(made, "mitm", "left").join(used, "material", "left")
    for table, code, name in (("tirou001", "cwoc", "work_centre_name"), ("tirou003", "tano", "task_name"),
                              ("tcmcs052", "cprj", "project_name"), ("tcmcs061", "cpln", "cover_type_name")):
        work = _join_lookup(work, sources, table, code, code, {"dsca_bg_BG": name})
    confirmed = F.when(~is_epoch(F.col("cdld")), F.col("cdld"))
    left = F.col("qpli") - F.coalesce("qcmp", dec("0"))
    return normalize_values(work.select(
        F.col("pdno").alias("order_no"), F.col("opno").alias("operation_no"),
        F.coalesce(confirmed, "rdld").alias("due"), F.col("prdt").alias("planned"),
        F.col("cwoc").alias("work_centre"), "work_centre_name", F.col("tano").alias("task"), "task_name",
        part_no(F.col("mitm")).alias("item"), "item_name", F.col("cprj").alias("project"), "project_name",
        F.col("cpln").alias("cover_type"), "cover_type_name", part_no(F.col("material")).alias("material"), "material_name",
        qty(F.col("qpli")).alias("planned_quantity"),
        qty(F.when(left < 0, dec("0")).otherwise(left)).alias("remaining_quantity"),
        F.col("rutm").alias("remaining_time"),
    ))


# Orders whose requested delivery lies after this time belong on the fixed planning board.
FIXED_FROM = dt.datetime(2023, 1, 1)


def production_orders_fixed(sources: Mapping) -> DataFrame:
    """Open production orders by open operation, in the 29 columns that the planning system imports.

    An order without open operations has one row with stand-in values for the operation's columns. Every stored
    version of an order and of an operation counts; equal rows are shown once.
    """
    orders = _src(sources, "tisfc001").where((F.col("osta") <= 70) & (F.col("rdld") > ts(FIXED_FROM)))
    operations = _src(sources, "tisfc010").where(F.col("opst") <= 5).drop("timestamp")
    items, work = _src(sources, "tcibd001"), _src(sources, "ticst001").where(F.col("pono") == 10)
    raw = items.where(F.col("citg") == "301").select(
        F.col("item").alias("sitm"), F.lit(True).alias("is_raw"), F.col("seab_bg_BG").alias("thickness"),
        F.col("dscb_bg_BG").alias("dscb"),
    )
    made = items.select(F.col("item").alias("mitm"), F.col("dsca_bg_BG").alias("product"), "cpln", "wght")
    rows = orders.join(made, "mitm").join(operations, "pdno", "left")
    rows = rows.join(work.select("pdno", "sitm"), "pdno", "left").join(raw, "sitm", "left")
    for table, code, values in (
        ("tirou003", "tano", {"dsca_bg_BG": "task_name"}),
        ("tirou001", "cwoc", {"dsca_bg_BG": "centre_name"}),
        ("tcmcs052", "cprj", {"dsca_bg_BG": "project_name", "seab": "project_key"}),
        ("tcmcs061", "cpln", {"dsca_bg_BG": "cover_name"}),
    ):
        rows = _join_lookup(rows, sources, table, code, code, values)
    unconfirmed = is_epoch(F.col("cdld"))
    left = F.when(F.col("qpli").isNull(), F.col("qrdr") - F.col("qdlv")).otherwise(F.col("qpli") - F.col("qcmp"))
    columns = {
        "OrderNo": F.col("pdno"),
        "Project": F.col("cprj"),
        "ProjectDescription": F.col("project_name"),
        "PartNo": part_no(F.col("mitm")),
        "Product": F.col("product"),
        "DueDate": F.when(unconfirmed, F.col("rdld")).otherwise(F.col("cdld")),
        "OpNo": F.coalesce("opno", F.lit(10)),
        "TaskNo": F.coalesce("tano", F.lit("10")),
        "Operation": F.coalesce("task_name", F.lit("Поръчка без операции")),
        "ResourceGroup": F.coalesce("cwoc", F.lit("999")),
        "OrderedQuantity": qty(F.coalesce("qpli", "qrdr")),
        "RemainingQuantity": qty(left),
        "RemainingTime": F.col("rutm"),
        "MoveTime": F.coalesce(F.col("mvtm").cast("double") / 24, F.lit(0.0)),
        "ResourceGroupName": F.coalesce("centre_name", F.lit("Поръчки без операции")),
        "TimeType": F.lit("Време за Партида"),
        "Drawing": drawing(F.col("mitm")),
        "NumOfOp": qty(F.coalesce("mopr", dec("0"))),
        "Weight": F.col("wght"),
        "CoverType": F.col("cover_name"),
        "MaterialType": F.when(F.col("is_raw"), F.col("sitm")),
        "Thickness": F.col("thickness"),
        "ConfirmedDeliveryDate": F.col("cdld"),
        "ConfirmedDeliveryDateFromLN": F.when(unconfirmed, 0).otherwise(1),
        "RoutingGroup": F.col("rgrp"),
        "PlannedOrder": F.lit(0),
        "Dscb": F.col("dscb"),
        "Seab": F.col("project_key"),
        "Status": F.col("opst"),
    }
    return normalize_values(rows.select(*[c.alias(name) for name, c in columns.items()]).distinct())
