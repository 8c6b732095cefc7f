"""Tables over time: versions with validity periods, work periods, and prices valid at a date."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replika.functions.cleaning import normalize_values
from replika.functions.codes import dec, qty
from replika.functions.latest import latest_per_key
from replika.functions.slices import in_slices, running
from replika.operators.store import SnapshotStore
from replika.plans.reports import _src, latest_versions

VERSIONS = "{}_versions"
HISTORY = "{}_history"


def _periods(versions: DataFrame, store: SnapshotStore, key: str) -> DataFrame:
    """Versions that changed anything, with the period in which each was valid."""
    values = [c for c in versions.columns if c not in (key, "timestamp")]
    rows = in_slices(store, versions, [key], [F.asc("timestamp")])
    content = F.struct(*values)
    rows = running(rows, [key], [F.asc("timestamp")],
                   {"previous": ("max", F.struct("timestamp", content.alias("content")))}, with_own=False)
    changed = rows.where(F.col("previous").isNull() | ~F.col("previous.content").eqNullSafe(content))
    dated = running(changed, [key], [F.desc("timestamp")], {"valid_to": ("min", F.col("timestamp"))},
                    reverse=True, with_own=False)
    return dated.select(key, *values, F.col("timestamp").alias("valid_from"), "valid_to",
                        F.col("valid_to").isNull().alias("is_current"))


def load_history(store: SnapshotStore, name: str, batch: DataFrame, key: str) -> None:
    """Merge versions into the history table of ``name``, in whatever order they arrive.

    A late version may split a period, and a row that once changed nothing may then become a change.
    All versions are therefore kept beside the history, and the periods of the keys in the batch are
    computed anew from them; other keys keep theirs. Rows without a change time are left out.
    """
    batch = store.stage(name, normalize_values(batch.where(F.col("timestamp").isNotNull())))
    if not batch.rows:
        return
    known, history = store.read(VERSIONS.format(name)), store.read(HISTORY.format(name))
    versions = batch.frame if known is None else known.unionByName(batch.frame)
    store.publish(VERSIONS.format(name), latest_per_key(versions, [key, "timestamp"]))
    versions = store.read(VERSIONS.format(name))
    touched = batch.frame.select(key).distinct()
    if history is None:
        store.publish(HISTORY.format(name), _periods(versions, store, key))
    else:
        anew = _periods(versions.join(touched, key, "left_semi"), store, key)
        store.publish(HISTORY.format(name), history.join(touched, key, "left_anti").unionByName(anew))
    store.drop_staging()


def merged_periods(rows: DataFrame, store: SnapshotStore, group: str, gap: str = "0 seconds") -> DataFrame:
    """``rows`` (stdt, endt, ...) with the start of the period that each belongs to.

    Rows of a group share a period when they overlap or lie at most ``gap`` apart, directly or through
    others. A row opens a period when it starts after all earlier rows have ended.
    """
    order = [F.asc("stdt"), F.asc("endt")]
    rows = running(in_slices(store, rows, [group], order), [group], order,
                   {"ended": ("max", F.col("endt"))}, with_own=False)
    opens = F.col("ended").isNull() | (F.col("stdt") > F.col("ended") + F.expr(f"interval {gap}"))
    rows = rows.withColumn("opens", F.when(opens, F.col("stdt")))
    return running(rows, [group], order, {"period_start": ("max", F.col("opens"))}).drop("slice", "ended", "opens")


def employee_work_periods(sources: Mapping, store: SnapshotStore) -> DataFrame:
    """Continuous periods of work per employee: hours booked against time present."""
    bookings = latest_per_key(_src(sources, "bptmm120"), ["sequencenumber"], "timestamp")
    bookings = bookings.where(F.col("endt") > F.col("stdt")).select("emno", "stdt", "endt", "hrea")
    seconds = F.unix_micros(F.max("endt").cast("timestamp")) - F.unix_micros(F.col("period_start").cast("timestamp"))
    return merged_periods(bookings, store, "emno").groupBy("emno", "period_start").agg(
        F.max("endt").alias("period_end"),
        F.count(F.lit(1)).alias("bookings"),
        qty(F.coalesce(F.sum("hrea"), dec("0"))).alias("booked_hours"),
        (seconds / 3.6e9).alias("present_hours"),
    )


def purchase_price_at_order(sources: Mapping, store: SnapshotStore) -> DataFrame:
    """For each sales line the newest purchase price of its item that was valid when it was ordered.

    Sales lines and prices are sorted into one timeline per item, along which the last price is carried forward.
    """
    bought, headers = _src(sources, "tdpur401"), _src(sources, "tdpur400").select("orno", F.col("ccur").alias("purchase_currency"))
    units = _src(sources, "tcibd001").select("item", "cuni")
    factors = _src(sources, "tcibd003").select("item", F.col("unit").alias("cuqp"), "conv")
    per_unit = F.when(F.col("cuqp") == F.col("cuni"), F.col("pric").cast("double")).when(
        F.col("conv") > 0, F.col("pric").cast("double") / F.col("conv").cast("double"))
    valid_from = F.coalesce("ddtb", "ddta")
    price = F.struct(
        valid_from.alias("valid_from"), F.col("orno").alias("purchase_order"), F.col("pono").alias("purchase_line"),
        F.col("otbp").alias("supplier"), *[c for c in bought.columns if c not in ("orno", "pono", "item", "otbp")],
        "purchase_currency", per_unit.alias("purchase_price"),
    )
    prices = (
        bought.where(valid_from.isNotNull())
        .join(headers, "orno", "left").join(units, "item", "left").join(factors, ["item", "cuqp"], "left")
        .select("item", valid_from.alias("at"), F.lit(0).alias("kind"), price.alias("price"))
    )
    sold = latest_versions(_src(sources, "tdsls401"), ["orno", "pono"]).select(
        "item", F.col("odat").alias("at"), F.lit(1).alias("kind"), F.struct("orno", "pono", "pric").alias("line"))
    order = [F.asc("at"), F.asc("kind")]
    timeline = in_slices(store, sold.unionByName(prices, allowMissingColumns=True), ["item"], order)
    found = running(timeline, ["item"], order, {"last": ("max", F.col("price"))}).where("kind = 1")
    currency = latest_versions(_src(sources, "tdsls400"), ["orno"]).select("orno", F.col("ccur").alias("sales_currency"))
    return found.select("line.*", "item", "at", "last").join(currency, "orno", "left").select(
        "orno", "pono", "item", F.col("at").alias("odat"), F.col("pric").alias("sales_price"), "sales_currency",
        *[F.col(f"last.{c}") for c in ("purchase_order", "purchase_line", "supplier", "valid_from",
                                        "purchase_currency", "purchase_price")],
    )
