"""Run one table end to end, batches of tables, the run log and the status report.

A run of a feed: read the replica's high watermark, extract newer rows, clean them, stage the
batch once (which fixes the fetched row count), then bootstrap an empty replica, upsert a
filled one or replace the copy, and record the outcome in the run log. A dataset run computes
the dataset from the source tables and replaces its target unless the result is empty.

Every replica, the run log and staging live in one :class:`SnapshotStore`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replika.functions.cleaning import fill_defaults
from replika.functions.codes import ts as time_literal
from replika.operators.loads import EPOCH, bootstrap_load, high_watermark, merge_frames, upsert
from replika.operators.store import UNKNOWN, SnapshotStore
from replika.plans import datasets as ds
from replika.plans.feeds import FEEDS, FEEDS_BY_KEY, Feed
from replika.schemas import SYNC_LOG_SCHEMA
from replika.sources.lake import SourceMissing

SUCCESS = "SUCCESS"
FAILED = "FAILED"
LOG_TABLE = "sync_log"

# Source label shown in the status report for every planning dataset.
DATASET_SOURCE_LABEL = "Preactor SQL Query"


@dataclass(frozen=True)
class Dataset:
    key: str
    local_table: str
    compute: Callable[[Mapping, dt.datetime], DataFrame]
    reads: tuple[str, ...]


def _no_as_of(fn):
    return lambda sources, as_of: fn(sources)


DATASETS: tuple[Dataset, ...] = (
    Dataset(
        "production_orders", "LNProductionOrders", _no_as_of(ds.production_orders),
        ("tisfc001", "tisfc010", "tcibd001", "ticst001"),
    ),
    Dataset(
        "material_requirements", "LNBOM", _no_as_of(ds.material_requirements),
        ("ticst001", "tisfc001", "tcibd001"),
    ),
    Dataset(
        "sales_backlog", "LNSalesOrders", _no_as_of(ds.sales_backlog),
        ("tdsls400", "tccom100", "tdsls401", "tcibd001", "whinr140"),
    ),
    Dataset(
        "required_stock", "LNStock", _no_as_of(ds.required_stock),
        ("ticst001", "tisfc010", "whinr140", "tcibd001"),
    ),
    Dataset(
        "purchase_supply", "LNPurchaseOrders", ds.purchase_supply,
        ("ticst001", "tisfc010", "tdpur401", "tdpur400", "tcibd001", "tcibd003"),
    ),
    Dataset(
        "sales_invoices", "LNInvoices", _no_as_of(ds.sales_invoices), ("tfacr200", "tccom100"),
    ),
    Dataset(
        "purchase_invoices", "LNPurchaseInvoices", _no_as_of(ds.purchase_invoices),
        ("tfacp256", "tcibd001", "tdpur400", "tccom100"),
    ),
    Dataset(
        "open_sales_operations", "ProdOrderWithOpenSls", _no_as_of(ds.open_sales_operations),
        ("tisfc001", "tisfc010", "tcibd001", "tdsls401"),
    ),
)

# Rebuilt on demand only: neither the night batch nor the status report has it.
FIXED_ORDERS = Dataset(
    "production_orders_fixed", "LNProductionOrdersFixed", _no_as_of(ds.production_orders_fixed),
    ("tisfc001", "tisfc010", "tcibd001", "ticst001", "tirou001", "tirou003", "tcmcs052", "tcmcs061"),
)

DATASETS_BY_KEY: dict[str, Dataset] = {d.key: d for d in (*DATASETS, FIXED_ORDERS)}
ALL_DATASETS: tuple[str, ...] = tuple(d.key for d in DATASETS)

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)
BATCH_SCHEMA = T.StructType(
    [*RESULT_SCHEMA.fields, T.StructField("error", T.StringType())]
)


@dataclass(frozen=True)
class SyncResult:
    table: str
    rows: int
    status: str


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _later(a: dt.datetime | None, b: dt.datetime | None) -> dt.datetime | None:
    if a is None:
        return b
    if b is None:
        return a
    return max(a, b)


def _require(sources, names: Sequence[str]) -> None:
    for name in names:
        has = sources.has(name) if hasattr(sources, "has") else name in sources
        if not has:
            raise SourceMissing(f"source table {name} is not available")


class Replicator:
    """Runs feeds and datasets from ``sources`` into ``store`` and keeps the run log.

    ``own_sources`` names the feeds and datasets that read from elsewhere, with their sources.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Mapping,
        store: SnapshotStore,
        own_sources: Mapping[str, Mapping] | None = None,
    ):
        self.spark = spark
        self.sources = sources
        self.store = store
        self.own_sources = dict(own_sources or {})

    # -- one table -------------------------------------------------------------------------

    def sync(
        self,
        key: str,
        *,
        as_of: dt.datetime | None = None,
        run_time: dt.datetime | None = None,
        extra_log: Sequence[str] = (),
        lookback: dt.timedelta | None = None,
    ) -> SyncResult:
        """Refresh feed or dataset ``key`` end to end; unknown keys raise ``KeyError``.

        With ``lookback`` an incremental feed re-reads that window below its watermark, so
        rows that arrived late are not lost, and merges newer-only, so re-read rows do no harm.
        """
        run_time = run_time or utc_now()
        if key in FEEDS_BY_KEY:
            rows = self._sync_feed(FEEDS_BY_KEY[key], lookback)
        elif key in DATASETS_BY_KEY:
            rows = self._sync_dataset(DATASETS_BY_KEY[key], as_of or run_time)
        else:
            raise KeyError(f"no feed or dataset named {key!r}")
        self.record([key, *extra_log], SUCCESS, rows, run_time)
        return SyncResult(key, rows, SUCCESS)

    def _sync_feed(self, feed: Feed, lookback: dt.timedelta | None = None) -> int:
        sources = self.own_sources.get(feed.key, self.sources)
        _require(sources, feed.source_tables)
        replica = self.store.read(feed.local_table)
        watermark = None
        current = None
        if feed.incremental:
            current = self._watermark(feed, replica)
            watermark = current if current is not None else EPOCH
            if lookback and replica is not None:
                watermark = watermark - lookback
        batch = feed.clean(feed.extract(sources, watermark))
        try:
            staged = self.store.stage(feed.key, batch, max_of=feed.incremental)
            if staged.rows == 0:
                return 0
            after = _later(current, staged.max_value) if feed.incremental else UNKNOWN
            if feed.replace:
                self.store.publish_staged(
                    feed.local_table, staged.path, schema=staged.frame.schema
                )
            elif replica is None:
                bootstrap_load(
                    self.store,
                    feed.local_table,
                    staged.frame,
                    feed.keys,
                    order_by=feed.order_by,
                    known_nonempty=True,
                    watermark=after,
                )
            else:
                upsert(
                    self.store,
                    feed.local_table,
                    staged.frame,
                    feed.keys,
                    order_by=feed.order_by,
                    null_safe=not feed.incremental,
                    rows=staged.rows,
                    newer_only=bool(lookback),
                    watermark=after,
                )
            return staged.rows
        finally:
            self.store.drop_staging()

    def _watermark(self, feed: Feed, replica: DataFrame | None) -> dt.datetime | None:
        """Greatest change time in the replica: from its commit marker, else by a scan."""
        if replica is None:
            return None
        recorded = self.store.recorded_watermark(feed.local_table)
        if recorded is not UNKNOWN:
            return recorded
        found = high_watermark(replica, feed.incremental)
        return None if found == EPOCH else found

    def _sync_dataset(self, dataset: Dataset, as_of: dt.datetime) -> int:
        sources = self.own_sources.get(dataset.key, self.sources)
        _require(sources, dataset.reads)
        result = fill_defaults(dataset.compute(sources, as_of))
        try:
            staged = self.store.stage(dataset.key, result)
            if staged.rows > 0:
                self.store.publish_staged(
                    dataset.local_table, staged.path, schema=staged.frame.schema
                )
            return staged.rows
        finally:
            self.store.drop_staging()

    def replica(self, key: str) -> DataFrame | None:
        """Current replica (feeds) or target (datasets) of ``key``."""
        if key in FEEDS_BY_KEY:
            return self.store.read(FEEDS_BY_KEY[key].local_table)
        return self.store.read(DATASETS_BY_KEY[key].local_table)

    # -- run log ---------------------------------------------------------------------------

    def record(
        self, keys: str | Sequence[str], status: str, rows: int | None, at: dt.datetime
    ) -> None:
        """Upsert the log rows of ``keys``: time, status and fetched rows (0 when unknown).

        The log holds one small row per table key (its size is bounded by the definitions and
        backfilled months), so the new rows are broadcast into the merge and the log is
        written as a single file.
        """
        names = [keys] if isinstance(keys, str) else list(keys)
        entry = self.spark.range(1).select(
            F.explode(F.array(*[F.lit(k) for k in names])).alias("table_name"),
            time_literal(at).alias("last_sync"),
            F.lit(status).alias("status"),
            F.lit(int(rows or 0)).cast(T.LongType()).alias("rows_affected"),
        )
        current = self.store.read(LOG_TABLE)
        if current is None:
            merged = entry
        else:
            merged = merge_frames(current, entry, ["table_name"], broadcast_batch=True)
        self.store.publish(LOG_TABLE, merged.coalesce(1))

    def log(self) -> DataFrame:
        """The run log; empty when nothing has been logged yet."""
        current = self.store.read(LOG_TABLE)
        if current is None:
            return self.spark.createDataFrame([], SYNC_LOG_SCHEMA)
        return current

    # -- batches ---------------------------------------------------------------------------

    def run_batch(
        self,
        keys: Sequence[str],
        *,
        as_of: dt.datetime | None = None,
        run_time: dt.datetime | None = None,
    ) -> DataFrame:
        """Run ``keys`` in order; a failure is reported and does not stop the others.

        One ``as_of`` is taken for the whole batch. The result has one row per key with the
        fetched rows (NULL on failure), the status and the error message.
        """
        run_time = run_time or utc_now()
        as_of = as_of or run_time
        outcomes = []
        for key in keys:
            try:
                res = self.sync(key, as_of=as_of, run_time=run_time)
                outcomes.append((key, res.rows, res.status, None))
            except Exception as exc:  # reported per table, the batch goes on
                outcomes.append((key, None, FAILED, f"{type(exc).__name__}: {exc}"))
        return self.spark.createDataFrame(outcomes, BATCH_SCHEMA)

    def status(self) -> DataFrame:
        """Status report: every defined feed and dataset with its last logged refresh."""
        return table_status(self.spark, self.store.read(LOG_TABLE))

    # -- backfill --------------------------------------------------------------------------

    def backfill_in_slices(self, key: str, *, run_time: dt.datetime | None = None) -> DataFrame:
        """Fill the replica of incremental feed ``key`` by one run per calendar month.

        Each run sees the source up to the end of its month, so the replica's watermark
        advances month by month. Each completed month is logged as ``key@YYYY-MM``; a restart
        resumes after the last completed month. Returns the final replica.
        """
        feed = FEEDS_BY_KEY[key]
        if not feed.incremental or feed.compose is not None:
            raise ValueError(f"feed {key} is not a plain incremental feed")
        _require(self.sources, feed.source_tables)
        source = self.sources.table(feed.source)
        ts = F.col(feed.incremental)
        months = [
            r["m"]
            for r in source.where(ts.isNotNull())
            .select(F.trunc(ts, "month").alias("m"))
            .distinct()
            .orderBy("m")
            .collect()
        ]
        done = self._completed_months(key)
        for month in months:
            label = f"{key}@{month:%Y-%m}"
            if label in done:
                continue
            nxt = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
            end = dt.datetime.combine(nxt, dt.time())
            sliced = self.sources.with_tables(**{feed.source: source.where(ts < time_literal(end))})
            runner = Replicator(self.spark, sliced, self.store)
            runner.sync(key, run_time=run_time, extra_log=[label])
        return self.replica(key)

    def _completed_months(self, key: str) -> set[str]:
        log = self.store.read(LOG_TABLE)
        if log is None:
            return set()
        rows = (
            log.where(F.col("table_name").startswith(f"{key}@") & (F.col("status") == SUCCESS))
            .select("table_name")
            .collect()
        )
        return {r["table_name"] for r in rows}


def definitions(spark: SparkSession) -> DataFrame:
    """The 28 defined feeds and datasets with their target and source names."""
    rows = [(f.key, f.local_table, f.source_table) for f in FEEDS]
    rows += [(d.key, d.local_table, DATASET_SOURCE_LABEL) for d in DATASETS]
    return spark.createDataFrame(rows, "key string, local_table string, source_table string")


def table_status(spark: SparkSession, log: DataFrame | None) -> DataFrame:
    """Left-join the definitions to the run log; never-synced tables show NULL and 0."""
    defs = definitions(spark)
    if log is None:
        log = spark.createDataFrame([], SYNC_LOG_SCHEMA)
    last = log.select(
        F.col("table_name").alias("key"),
        F.col("last_sync"),
        F.col("rows_affected").alias("rows_affected"),
    )
    return defs.join(F.broadcast(last), "key", "left").select(
        "key",
        "local_table",
        "source_table",
        "last_sync",
        F.coalesce(F.col("rows_affected"), F.lit(0)).cast("bigint").alias("last_rows"),
    )


def result_frame(spark: SparkSession, result: SyncResult) -> DataFrame:
    return spark.createDataFrame([(result.table, result.rows, result.status)], RESULT_SCHEMA)
