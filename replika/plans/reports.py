"""Reports over the source tables: hours, operation progress, capacity, stock and backlog.

Every report first reduces versioned tables to their latest rows with
:func:`replika.functions.latest_per_key`, then aggregates. Aggregations run with map-side
partial aggregation, so the hot production order and the few employees holding a large share
of bookings are combined inside each task before any shuffle. Joins to bookings happen only
after bookings are aggregated to one row per operation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replika.functions.codes import EPOCH, dec, is_epoch, qty, ts
from replika.functions.latest import latest_per_key

# Columns of a booking that hours per operation need.
HOURS_COLUMNS = ("orno", "opno", "hrea", "hrma", "stdt", "endt")


def _src(sources, name: str) -> DataFrame:
    return sources.table(name) if hasattr(sources, "table") else sources[name]


def booking_columns(bookings: DataFrame, *columns: str) -> DataFrame:
    """The named columns and those that tell a booking's latest version."""
    needed = {"sequencenumber", "timestamp", "hrea", *columns}
    return bookings.select(*[c for c in bookings.columns if c in needed])


def latest_bookings(bookings: DataFrame, *columns: str) -> DataFrame:
    """One booking per sequence number: latest change time, then greatest hours.

    With ``columns`` only those are read and shuffled, besides the ones that decide.
    """
    if columns:
        bookings = booking_columns(bookings, *columns)
    return latest_per_key(bookings, ["sequencenumber"], ["timestamp", "hrea"])


def latest_versions(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: latest ``timestamp``, ties to the row greatest in the other columns."""
    return latest_per_key(df, keys, "timestamp")


def _sum0(c: Column) -> Column:
    return qty(F.coalesce(F.sum(c), dec("0")))


def _real_time(c: Column) -> Column:
    return F.when(~is_epoch(c), c)


def hours_per_operation(bookings: DataFrame) -> DataFrame:
    """Totals of latest bookings per (orno, opno)."""
    return bookings.groupBy("orno", "opno").agg(
        qty(F.sum("hrea")).alias("reported_hours"),
        qty(F.sum("hrma")).alias("machine_hours"),
        F.count(F.lit(1)).alias("bookings"),
        F.min(_real_time(F.col("stdt"))).alias("first_start"),
        F.max(_real_time(F.col("endt"))).alias("last_end"),
    )


def reported_hours(sources: Mapping) -> DataFrame:
    """Hours booked per production order operation, each booking once in its latest version."""
    return hours_per_operation(latest_bookings(_src(sources, "bptmm120"), *HOURS_COLUMNS))


def operation_progress(sources: Mapping) -> DataFrame:
    """Open operations (status <= 5) with planned, completed and booked quantities."""
    ops = latest_versions(_src(sources, "tisfc010"), ["pdno", "opno"]).where(F.col("opst") <= 5)
    booked = (
        latest_bookings(_src(sources, "bptmm120"), "orno", "opno")
        .groupBy(F.col("orno").alias("b_orno"), F.col("opno").alias("b_opno"))
        .agg(F.sum("hrea").alias("b_hours"), F.count(F.lit(1)).alias("b_count"))
    )
    joined = ops.join(
        booked, (ops["pdno"] == booked["b_orno"]) & (ops["opno"] == booked["b_opno"]), "left"
    )
    return joined.select(
        "pdno",
        "opno",
        "cwoc",
        "opst",
        "rutm",
        "qpli",
        "qcmp",
        qty(F.col("qpli") - F.col("qcmp")).alias("remaining_quantity"),
        qty(F.coalesce(F.col("b_hours"), dec("0"))).alias("booked_hours"),
        F.coalesce(F.col("b_count"), F.lit(0)).cast(T.LongType()).alias("bookings"),
    )


def open_operations(sources: Mapping) -> DataFrame:
    """Latest operations with status <= 5 of orders whose latest version has status <= 70."""
    orders = latest_versions(_src(sources, "tisfc001"), ["pdno"]).where(F.col("osta") <= 70)
    ops = latest_versions(_src(sources, "tisfc010"), ["pdno", "opno"]).where(F.col("opst") <= 5)
    return ops.join(orders.select("pdno"), "pdno", "left_semi")


def work_centre_load(sources: Mapping) -> DataFrame:
    """Remaining planned work per work centre over open operations of open orders."""
    return open_operations(sources).groupBy("cwoc").agg(
        F.count(F.lit(1)).alias("operations"),
        F.countDistinct("pdno").alias("orders"),
        _sum0(F.col("rutm")).alias("remaining_time"),
        _sum0(F.col("qpli")).alias("planned_quantity"),
    )


def labour_hours_daily(sources: Mapping) -> DataFrame:
    """Labour and machine hours per transaction day and work centre, latest bookings only."""
    b = latest_bookings(_src(sources, "bptmm120"), "trdt", "cwoc", "hrma", "emno")
    return b.groupBy(F.to_date("trdt").alias("day"), "cwoc").agg(
        _sum0(F.col("hrea")).alias("hours"),
        _sum0(F.col("hrma")).alias("machine_hours"),
        F.count(F.lit(1)).alias("bookings"),
        F.countDistinct("emno").alias("employees"),
    )


def employee_hours_monthly(sources: Mapping) -> DataFrame:
    """Hours per employee and calendar month, with orders and work centres worked on."""
    b = latest_bookings(_src(sources, "bptmm120"), "emno", "trdt", "orno", "cwoc")
    return b.groupBy("emno", F.trunc("trdt", "month").alias("month")).agg(
        _sum0(F.col("hrea")).alias("hours"),
        F.count(F.lit(1)).alias("bookings"),
        F.countDistinct("orno").alias("orders"),
        F.countDistinct("cwoc").alias("work_centres"),
    )


def approx_hours_quantiles(sources: Mapping, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hours per booking per work centre.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so it needs no sort of
    a whole group and returns values that occur in the data; rank error is ``1/accuracy``.
    """
    b = latest_bookings(_src(sources, "bptmm120"), "cwoc").where(F.col("hrea").isNotNull())
    q = F.percentile_approx("hrea", [0.5, 0.9, 0.99], accuracy)
    return b.groupBy("cwoc").agg(F.count(F.lit(1)).alias("bookings"), q.alias("q")).select(
        "cwoc",
        "bookings",
        qty(F.col("q")[0]).alias("p50"),
        qty(F.col("q")[1]).alias("p90"),
        qty(F.col("q")[2]).alias("p99"),
    )


def approx_distinct_employees(sources: Mapping, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct employees per work centre and month (HyperLogLog++), exact counts."""
    b = latest_bookings(_src(sources, "bptmm120"), "cwoc", "trdt", "emno")
    return b.groupBy("cwoc", F.trunc("trdt", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.approx_count_distinct("emno", rsd).cast(T.DoubleType()).alias("employees"),
    )


def stock_by_warehouse(sources: Mapping) -> DataFrame:
    """Stock on hand per raw (item, warehouse), with a flag for a negative total."""
    return (
        _src(sources, "whinr140")
        .groupBy("item", "cwar")
        .agg(qty(F.sum("qhnd")).alias("quantity"), F.count(F.lit(1)).alias("balance_rows"))
        .withColumn("negative", F.coalesce(F.col("quantity") < 0, F.lit(False)))
    )


def open_order_items(sources: Mapping) -> DataFrame:
    """Production orders whose latest version is open (status <= 70)."""
    return (
        latest_versions(_src(sources, "tisfc001"), ["pdno"])
        .where(F.col("osta") <= 70)
        .select("pdno")
    )


def open_purchase_supplies(sources: Mapping) -> DataFrame:
    """Distinct open purchase lines: item, expected delivery and open quantity in stock units.

    The quantity is NULL where a needed conversion factor is missing.
    """
    headers = _src(sources, "tdpur400").where(F.col("hdst") < 25).select("orno")
    units = _src(sources, "tcibd001").select(F.col("item").alias("u_item"), "cuni")
    factors = _src(sources, "tcibd003").select(
        F.col("item").alias("f_item"), F.col("unit").alias("f_unit"), "conv"
    )
    open_qty = F.col("qoor") - F.col("qidl")
    lines = (
        _src(sources, "tdpur401")
        .distinct()
        .where(F.col("qoor") > F.col("qidl"))
        .join(headers, "orno", "left_semi")
    )
    with_units = lines.join(units, lines["item"] == units["u_item"], "left").join(
        factors,
        (lines["item"] == factors["f_item"]) & (lines["cuqp"] == factors["f_unit"]),
        "left",
    )
    supply_qty = F.when(F.col("cuqp") == F.col("cuni"), open_qty).otherwise(
        open_qty * F.col("conv")
    )
    return with_units.select(
        "item", F.coalesce("ddtb", "ddta").alias("expected"), supply_qty.alias("quantity")
    )


def _material_supply(sources: Mapping) -> DataFrame:
    return open_purchase_supplies(sources).groupBy("item").agg(F.sum("quantity").alias("supply"))


def material_shortage(sources: Mapping) -> DataFrame:
    """Per component: outstanding need of open orders against stock and open purchase supply.

    Stock counts every warehouse and negative balances. Supply counts distinct open purchase
    lines of open headers, converted to stock units; lines without a needed factor are left
    out. A positive shortage means the item is short.
    """
    remaining = F.col("ques") - F.col("qucs")
    need = (
        _src(sources, "ticst001")
        .where(remaining > dec("0.01"))
        .join(open_order_items(sources), "pdno", "left_semi")
        .groupBy(F.col("sitm").alias("item"))
        .agg(F.sum(remaining).alias("need"))
    )
    stock = _src(sources, "whinr140").groupBy("item").agg(F.sum("qhnd").alias("stock"))
    out = need.join(stock, "item", "left").join(_material_supply(sources), "item", "left")
    s = F.coalesce(F.col("stock"), dec("0"))
    p = F.coalesce(F.col("supply"), dec("0"))
    return out.select(
        "item",
        qty(F.col("need")).alias("need"),
        qty(s).alias("stock"),
        qty(p).alias("supply"),
        qty(F.col("need") - s - p).alias("shortage"),
    )


def _open_sales_lines(sources: Mapping) -> DataFrame:
    headers = latest_versions(_src(sources, "tdsls400"), ["orno"]).where(F.col("hdst") < 30)
    lines = latest_versions(_src(sources, "tdsls401"), ["orno", "pono"]).where(
        F.col("qoor") > F.col("qidl")
    )
    return lines.join(
        headers.select("orno", F.col("ofbp").alias("h_ofbp"), F.col("ccur").alias("h_ccur")),
        "orno",
        "inner",
    )


def sales_backlog_by_customer(sources: Mapping) -> DataFrame:
    """Open sales value and quantity per customer and currency, latest versions only."""
    open_qty = F.col("qoor") - F.col("qidl")
    totals = (
        _open_sales_lines(sources)
        .groupBy(F.col("h_ofbp").alias("ofbp"), F.col("h_ccur").alias("ccur"))
        .agg(
            F.countDistinct("orno").alias("orders"),
            F.count(F.lit(1)).alias("open_lines"),
            qty(F.sum(open_qty)).alias("open_quantity"),
            F.coalesce(F.sum(open_qty * F.col("pric")), dec("0")).cast(T.DecimalType(38, 8)).alias(
                "open_value"
            ),
        )
    )
    partners = _src(sources, "tccom100").select(
        F.col("bpid"), F.col("nama_bg_BG").alias("customer")
    )
    return totals.join(partners, totals["ofbp"] == partners["bpid"], "left").select(
        "ofbp", "customer", "ccur", "orders", "open_lines", "open_quantity", "open_value"
    )


def _days_between(start: Column, as_of: dt.datetime) -> Column:
    return F.datediff(F.to_date(ts(as_of)), F.to_date(start)).cast(T.IntegerType())


def overdue_sales_lines(sources: Mapping, as_of: dt.datetime) -> DataFrame:
    """Open sales lines (latest versions) whose planned delivery lies before ``as_of``."""
    lines = _open_sales_lines(sources).where(F.col("ddta") < ts(as_of))
    return lines.select(
        "orno",
        "pono",
        "item",
        F.col("h_ofbp").alias("ofbp"),
        "ddta",
        qty(F.col("qoor") - F.col("qidl")).alias("open_quantity"),
        _days_between(F.col("ddta"), as_of).alias("days_late"),
    )


def overdue_purchase_lines(sources: Mapping, as_of: dt.datetime) -> DataFrame:
    """Distinct open purchase lines whose expected delivery lies before ``as_of``."""
    headers = _src(sources, "tdpur400").where(F.col("hdst") < 25).select("orno")
    expected = F.coalesce(F.col("ddtb"), F.col("ddta"))
    lines = (
        _src(sources, "tdpur401")
        .distinct()
        .where(F.col("qoor") > F.col("qidl"))
        .join(headers, "orno", "left_semi")
        .where(expected < ts(as_of))
    )
    return lines.select(
        "orno",
        "pono",
        "item",
        "otbp",
        expected.alias("expected"),
        qty(F.col("qoor") - F.col("qidl")).alias("open_quantity"),
        _days_between(expected, as_of).alias("days_late"),
    )


def _monthly_states(versions: DataFrame, keys: list[str], first_after: Column) -> DataFrame:
    """The state of each key at the start of every month, as ranges of months ``since`` to ``until``.

    Months are counted from year 0. Only the last version within a month can be the state at the next one's start, so
    a key keeps one row a month at most, however often it changed.
    """
    month = (F.year("timestamp") * 12 + F.month("timestamp") - 1).alias("month")
    known = versions.where(F.col("timestamp").isNotNull()).select("*", month)
    last = latest_per_key(known, [*keys, "month"], "timestamp")
    following = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    return last.withColumns({"since": F.col("month") + 1, "until": F.coalesce(following, first_after)}).drop("month")


def backlog_history(sources: Mapping) -> DataFrame:
    """The open sales backlog per currency at the start of every month.

    A line belongs to it when, by the versions known before that time, quantity was still to be delivered and the order was
    open. The last month is the first one to begin after the latest change.
    """
    orders, lines = _src(sources, "tdsls400"), _src(sources, "tdsls401")
    latest = orders.select("timestamp").unionByName(lines.select("timestamp")).agg(F.max("timestamp")).first()[0]
    end = F.lit(latest.year * 12 + latest.month if latest else 0)
    open_lines = _monthly_states(lines, ["orno", "pono"], end).where(F.col("qoor") > F.col("qidl"))
    open_orders = _monthly_states(orders, ["orno"], end).where(F.col("hdst") < 30).select(
        "orno", "ccur", F.col("since").alias("o_since"), F.col("until").alias("o_until"))
    left = F.col("qoor") - F.col("qidl")
    since, until = F.greatest("since", "o_since"), F.least("until", "o_until")
    months = open_lines.join(open_orders, "orno").where(since <= until).select(
        "orno", "ccur", F.explode(F.sequence(since, until)).alias("month"), left.alias("left"),
        (left * F.coalesce("pric", dec("0"))).alias("worth"))
    per_order = months.groupBy("month", "ccur", "orno").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("left").alias("left"), F.sum("worth").alias("worth"))
    day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return per_order.groupBy("month", "ccur").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").alias("open_lines"),
        qty(F.sum("left")).alias("open_quantity"),
        F.sum("worth").cast(T.DecimalType(38, 8)).alias("open_value"),
    ).withColumn("month", day)


def capacity_plan(sources: Mapping, as_of: dt.datetime) -> DataFrame:
    """Weekly load of each work centre against its usual capacity, with the work that is carried over.

    Each operation starts as late as its order's due date and the operations after it allow. What is
    overdue, or has no date, loads the week of ``as_of``. Capacity is the average week of the past year.
    """
    this_week = F.date_trunc("week", ts(as_of)).cast("date")
    due = F.when(is_epoch(F.col("cdld")), F.col("rdld")).otherwise(F.col("cdld"))
    orders = latest_versions(_src(sources, "tisfc001"), ["pdno"]).where(F.col("osta") <= 70)
    operations = latest_versions(_src(sources, "tisfc010"), ["pdno", "opno"]).where(F.col("opst") <= 5)
    zero = dec("0")
    minutes = F.coalesce("rutm", zero) + F.coalesce("mvtm", zero) * 60
    from_here = Window.partitionBy("pdno").orderBy(F.desc("opno"))
    start = F.timestamp_micros(
        F.unix_micros(F.col("due").cast("timestamp")) - F.round(F.sum(minutes).over(from_here) * 60_000_000).cast("long"))
    dated = operations.join(orders.select("pdno", due.alias("due")), "pdno").withColumn("start", start)
    week = F.greatest(F.date_trunc("week", "start").cast("date"), this_week)
    load = dated.groupBy("cwoc", week.alias("week")).agg(
        F.count(F.lit(1)).alias("operations"), F.sum(F.coalesce("rutm", zero)).alias("minutes"))
    last = load.groupBy("cwoc").agg(F.max("week").alias("last"))
    every_week = F.sequence(this_week, F.col("last"), F.expr("interval 7 days"))
    weeks = last.select("cwoc", F.explode(every_week).alias("week"))
    day = F.to_date(ts(as_of))
    capacity = labour_hours_daily(sources).where((F.col("day") < day) & (F.col("day") >= F.date_sub(day, 364)))
    capacity = capacity.groupBy("cwoc").agg(F.sum("hours").alias("hours"))
    plan = _same_centre(_same_centre(weeks, load, "week"), capacity)
    plan = plan.withColumns({"minutes": F.coalesce("minutes", zero), "hours": F.coalesce("hours", zero)})
    # In minutes of a year's 52 weeks, which keeps the sums exact.
    so_far = Window.partitionBy("cwoc").orderBy("week")
    plan = plan.withColumn("excess", F.sum(F.col("minutes") * 52 - F.col("hours") * 60).over(so_far))
    backlog = F.col("excess") - F.least(F.min("excess").over(so_far), zero)
    return plan.select(
        "cwoc", "week", F.coalesce("operations", F.lit(0)).cast("long").alias("operations"),
        (F.col("minutes").cast("double") / 60).alias("load_hours"),
        (F.col("hours").cast("double") / 52).alias("capacity_hours"),
        (backlog.cast("double") / (60 * 52)).alias("backlog_hours"),
    )


def _same_centre(left: DataFrame, right: DataFrame, *others: str) -> DataFrame:
    """Left join by work centre, where NULL is a work centre too, and ``others``."""
    keys = ["cwoc", *others]
    renamed = right.withColumnsRenamed({k: f"r_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"r_{k}")) for k in keys])
    return left.join(renamed, same, "left").drop(*[f"r_{k}" for k in keys])
