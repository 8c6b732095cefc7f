"""Ready-to-run jobs over a lake folder of source tables.

Each job takes a session and the folder holding the source tables (``<name>.parquet``) and
returns a DataFrame. Jobs that load replicas write them below a fresh folder under the
cluster's shared ``spark.checkpoint.dir`` and return the loaded table read back, so the result
is what a reader of the replica sees.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replika.functions import cleaning, latest
from replika.functions.codes import after_day, ts
from replika.operators.loads import (
    EPOCH,
    bootstrap_load,
    incremental_extract,
    replace_load,
)
from replika.operators.store import SnapshotStore
from replika.plans import history, material, partners, quality, reports
from replika.plans.feeds import ALL_FEEDS, FEEDS_BY_KEY, MIDDAY_FEEDS, SALES_FROM
from replika.plans.replication import ALL_DATASETS, DATASETS_BY_KEY, Replicator, result_frame
from replika.schemas import SCHEMAS
from replika.session import work_root
from replika.sources.lake import LakeSources, scan_table, table_path
from replika.streaming import sessions
from replika.streaming import sync as streams

# Reporting time used by jobs that compare against "now" when none is given.
DEFAULT_AS_OF = dt.datetime(2024, 1, 1)
# Watermark used by the stand-alone extract job.
DEFAULT_WATERMARK = dt.datetime(2023, 1, 1)
# The history job loads what changed up to this time first, then merges the rest.
HISTORY_SPLIT = dt.datetime(2023, 1, 1)
# Run times of the run-log job, in order.
LOG_RUN_TIMES = (
    dt.datetime(2024, 1, 1, 5, 0),
    dt.datetime(2024, 1, 1, 12, 0),
    dt.datetime(2024, 1, 2, 5, 0),
)


def sources(spark: SparkSession, root: str) -> LakeSources:
    return LakeSources(spark, root)


def new_replicator(spark: SparkSession, root: str, src=None, own_sources=None) -> Replicator:
    """A replicator over the lake folder ``root`` with a fresh, empty store.

    ``own_sources`` maps feeds and datasets that read from elsewhere to their sources.
    """
    store = SnapshotStore(spark, work_root(spark))
    return Replicator(spark, src if src is not None else sources(spark, root), store, own_sources)


# -- cleaning and selection steps ------------------------------------------------------------

def normalize_values(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.normalize_values(sources(spark, root).table("tdsls400"))


def restore_blank_keys(spark: SparkSession, root: str) -> DataFrame:
    stock = cleaning.normalize_values(sources(spark, root).table("whinr140"))
    return cleaning.restore_blank_keys(stock, ["item", "cwar"])


def shift_timestamps(spark: SparkSession, root: str) -> DataFrame:
    bookings = sources(spark, root).table("bptmm120").select(
        "sequencenumber", "endt", "rgdt", "stdt", "trdt", "timestamp"
    )
    return cleaning.shift_timestamps(bookings, ["endt", "rgdt", "stdt", "trdt"], hours=3)


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    ops = sources(spark, root).table("tisfc010")
    return cleaning.fill_defaults(ops, {**cleaning.LOAD_DEFAULTS, "mvtm": 0, "mopr": 0})


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    lines = sources(spark, root).table("tdsls401")
    return latest.latest_per_key(lines, ["orno", "pono"], "timestamp")


def incremental_extract_lines(
    spark: SparkSession, root: str, watermark: dt.datetime = DEFAULT_WATERMARK
) -> DataFrame:
    """Sales lines changed after ``watermark`` with the sales-line feed's filter, not deduplicated."""
    feed = FEEDS_BY_KEY["tdsls401"]
    lines = sources(spark, root).table("tdsls401")
    return incremental_extract(
        lines,
        watermark,
        column="timestamp",
        where=after_day(F.col("ddta"), SALES_FROM),
        columns=feed.columns,
    )


def source_scan(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, table_path(root, "bptmm120"), SCHEMAS["bptmm120"], "bptmm120")


# -- loads -------------------------------------------------------------------------------------

def bootstrap_orders(spark: SparkSession, root: str) -> DataFrame:
    """Bootstrap an empty replica of production orders (one row per order) and read it back."""
    store = SnapshotStore(spark, work_root(spark))
    batch = sources(spark, root).table("tisfc001")
    bootstrap_load(store, "tisfc001", batch, ["pdno"], order_by="timestamp")
    return store.read("tisfc001")


def replace_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    """Replace a copy of purchase lines with the source as is and read it back."""
    store = SnapshotStore(spark, work_root(spark))
    replace_load(store, "tdpur401", sources(spark, root).table("tdpur401"))
    return store.read("tdpur401")


# -- feeds and replication runs -------------------------------------------------------------------

def run_feed_once(spark: SparkSession, root: str, key: str, src=None) -> DataFrame:
    """Run feed ``key`` once against an empty replica and return the replica."""
    rep = new_replicator(spark, root, src)
    rep.sync(key)
    out = rep.replica(key)
    if out is None:
        feed = FEEDS_BY_KEY[key]
        return feed.clean(feed.extract(rep.sources, EPOCH)).limit(0)
    return out


def feed_tdsls400(spark, root):
    return run_feed_once(spark, root, "tdsls400")


def feed_tdsls401(spark, root):
    return run_feed_once(spark, root, "tdsls401")


def feed_tisfc001(spark, root):
    return run_feed_once(spark, root, "tisfc001")


def feed_tisfc010(spark, root):
    return run_feed_once(spark, root, "tisfc010")


def feed_tcibd001(spark, root):
    return run_feed_once(spark, root, "tcibd001")


def feed_tccom100(spark, root):
    return run_feed_once(spark, root, "tccom100")


def feed_tdpur400(spark, root):
    return run_feed_once(spark, root, "tdpur400")


def feed_tdpur401(spark, root):
    return run_feed_once(spark, root, "tdpur401")


def feed_tbptmm120(spark, root):
    return run_feed_once(spark, root, "tbptmm120")


def sync_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sync the sales-line feed against an empty replica; one row with table, rows, status."""
    return result_frame(spark, new_replicator(spark, root).sync("tdsls401"))


def sync_log(spark: SparkSession, root: str) -> DataFrame:
    """Run log after four runs at fixed times: headers, lines, purchase lines, headers again."""
    rep = new_replicator(spark, root)
    r1, r2, r3 = LOG_RUN_TIMES
    rep.sync("tdsls400", run_time=r1)
    rep.sync("tdsls401", run_time=r2)
    rep.sync("tdpur401", run_time=r3)
    rep.sync("tdsls400", run_time=r3)
    return rep.log()


def refresh_all_feeds(spark: SparkSession, root: str, own_sources=None) -> DataFrame:
    return new_replicator(spark, root, own_sources=own_sources).run_batch(ALL_FEEDS)


def refresh_midday_feeds(spark: SparkSession, root: str, own_sources=None) -> DataFrame:
    """The midday batch, run after a full early-morning batch on the same sources."""
    rep = new_replicator(spark, root, own_sources=own_sources)
    rep.run_batch(ALL_FEEDS).collect()
    return rep.run_batch(MIDDAY_FEEDS)


def refresh_datasets(
    spark: SparkSession, root: str, own_sources=None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    return new_replicator(spark, root, own_sources=own_sources).run_batch(ALL_DATASETS, as_of=as_of)


def table_status(
    spark: SparkSession, root: str, own_sources=None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Status report after the early-morning feed batch and the dataset batch."""
    rep = new_replicator(spark, root, own_sources=own_sources)
    rep.run_batch(ALL_FEEDS).collect()
    rep.run_batch(ALL_DATASETS, as_of=as_of).collect()
    return rep.status()


def backfill_in_slices(spark: SparkSession, root: str) -> DataFrame:
    return new_replicator(spark, root).backfill_in_slices("tdsls401")


# -- datasets ----------------------------------------------------------------------------------

def run_dataset_once(
    spark: SparkSession, root: str, key: str, as_of: dt.datetime = DEFAULT_AS_OF, src=None
) -> DataFrame:
    """Refresh dataset ``key`` into an empty target, log the run and return the target."""
    rep = new_replicator(spark, root, src)
    rep.sync(key, as_of=as_of)
    out = rep.replica(key)
    return DATASETS_BY_KEY[key].compute(rep.sources, as_of).limit(0) if out is None else out


def production_orders(spark, root):
    return run_dataset_once(spark, root, "production_orders")


def material_requirements(spark, root):
    return run_dataset_once(spark, root, "material_requirements")


def sales_backlog(spark, root):
    return run_dataset_once(spark, root, "sales_backlog")


def required_stock(spark, root):
    return run_dataset_once(spark, root, "required_stock")


def purchase_supply(spark, root, as_of: dt.datetime = DEFAULT_AS_OF):
    return run_dataset_once(spark, root, "purchase_supply", as_of)


def open_sales_operations(spark, root):
    return run_dataset_once(spark, root, "open_sales_operations")


def production_orders_fixed(spark, root):
    return run_dataset_once(spark, root, "production_orders_fixed")


# -- reports -----------------------------------------------------------------------------------

def reported_hours(spark, root):
    return reports.reported_hours(sources(spark, root))


def operation_progress(spark, root):
    return reports.operation_progress(sources(spark, root))


def work_centre_load(spark, root):
    return reports.work_centre_load(sources(spark, root))


def labour_hours_daily(spark, root):
    return reports.labour_hours_daily(sources(spark, root))


def employee_hours_monthly(spark, root):
    return reports.employee_hours_monthly(sources(spark, root))


def approx_hours_quantiles(spark, root):
    return reports.approx_hours_quantiles(sources(spark, root))


def approx_distinct_employees(spark, root):
    return reports.approx_distinct_employees(sources(spark, root))


def material_shortage(spark, root):
    return reports.material_shortage(sources(spark, root))


def stock_by_warehouse(spark, root):
    return reports.stock_by_warehouse(sources(spark, root))


def sales_backlog_by_customer(spark, root):
    return reports.sales_backlog_by_customer(sources(spark, root))


def overdue_sales_lines(spark, root, as_of: dt.datetime = DEFAULT_AS_OF):
    return reports.overdue_sales_lines(sources(spark, root), as_of)


def overdue_purchase_lines(spark, root, as_of: dt.datetime = DEFAULT_AS_OF):
    return reports.overdue_purchase_lines(sources(spark, root), as_of)


def stock_allocation(spark, root):
    return material.stock_allocation(sources(spark, root), SnapshotStore(spark, work_root(spark)))


def projected_stock(spark, root, as_of: dt.datetime = DEFAULT_AS_OF):
    return material.projected_stock(sources(spark, root), as_of)


def employee_work_periods(spark, root):
    return history.employee_work_periods(sources(spark, root), SnapshotStore(spark, work_root(spark)))


def purchase_price_at_order(spark, root):
    return history.purchase_price_at_order(sources(spark, root), SnapshotStore(spark, work_root(spark)))


def sales_order_history(spark: SparkSession, root: str) -> DataFrame:
    """Load the sales order headers into their history table, the older half first, and return it."""
    store = SnapshotStore(spark, work_root(spark))
    orders = sources(spark, root).table("tdsls400")
    later = F.col("timestamp") > ts(HISTORY_SPLIT)
    history.load_history(store, "tdsls400", orders.where(~later), "orno")
    history.load_history(store, "tdsls400", orders.where(later), "orno")
    return store.read(history.HISTORY.format("tdsls400"))


def partner_groups(spark, root):
    return partners.partner_groups(sources(spark, root), SnapshotStore(spark, work_root(spark)))


def backlog_history(spark, root):
    return reports.backlog_history(sources(spark, root))


def capacity_plan(spark, root, as_of: dt.datetime = DEFAULT_AS_OF):
    return reports.capacity_plan(sources(spark, root), as_of)


def source_quality_check(spark: SparkSession, root: str) -> DataFrame:
    """Load the sound sales lines and return the quarantine table of the others."""
    store = SnapshotStore(spark, work_root(spark))
    quality.quarantine_load(store, "tdsls401", sources(spark, root).table("tdsls401"), ["orno", "pono"])
    return store.read("tdsls401_quarantine")


def key_version_report(spark, root):
    return quality.key_version_report(sources(spark, root))


def feed_freshness(spark, root, as_of: dt.datetime = DEFAULT_AS_OF):
    return quality.feed_freshness(sources(spark, root), as_of)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Write the report of codes without a master or header row and return it."""
    store = SnapshotStore(spark, work_root(spark))
    store.publish("orphan_references", quality.orphan_references(sources(spark, root)))
    return store.read("orphan_references")


# -- streams -----------------------------------------------------------------------------------

# Source files merged at a time. Every merge rewrites the replica, so batches should be large.
FILES_PER_BATCH = 1_000


def _stream_store(spark: SparkSession) -> tuple[SnapshotStore, str]:
    base = work_root(spark)
    return SnapshotStore(spark, f"{base}/store"), f"{base}/checkpoints"


def stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the bookings table into a replica by sequence number and return the replica."""
    store, checkpoints = _stream_store(spark)
    stream = streams.read_source_stream(spark, root, "bptmm120", max_files_per_trigger=FILES_PER_BATCH)
    q = streams.stream_upsert(
        stream, store, "bookings", ["sequencenumber"], f"{checkpoints}/bookings"
    )
    q.awaitTermination()
    return store.read("bookings")


def stream_reported_hours(spark: SparkSession, root: str) -> DataFrame:
    store, checkpoints = _stream_store(spark)
    stream = streams.read_source_stream(spark, root, "bptmm120", max_files_per_trigger=FILES_PER_BATCH)
    q = streams.stream_reported_hours(stream, store, f"{checkpoints}/hours")
    q.awaitTermination()
    return store.read(streams.HOURS_TABLE)


def stream_feed_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    store, checkpoints = _stream_store(spark)
    stream = streams.read_source_stream(spark, root, "tdsls401", max_files_per_trigger=FILES_PER_BATCH)
    feed = FEEDS_BY_KEY["tdsls401"]
    q = streams.stream_feed(stream, feed, store, f"{checkpoints}/tdsls401")
    q.awaitTermination()
    return store.read(feed.local_table)


def stream_work_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Report finished work sessions from the stream of bookings; all files come in one batch, in whatever order."""
    store, checkpoints = _stream_store(spark)
    bookings = streams.read_source_stream(spark, root, "bptmm120")
    path = f"{store.root}/work_sessions"
    sessions.stream_work_sessions(bookings, store, path, f"{checkpoints}/sessions").awaitTermination()
    return sessions.finished_sessions(spark, path)


# -- added checks ------------------------------------------------------------------------------

def missing_unit_factors(spark, root):
    return quality.missing_unit_factors(sources(spark, root))


def item_code_variants(spark, root):
    return quality.item_code_variants(sources(spark, root))
