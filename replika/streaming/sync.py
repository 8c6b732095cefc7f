"""Streams of source changes merged into replicas.

Each micro-batch is reduced to its latest row per key and merged newer-only into a replica in a
:class:`replika.operators.SnapshotStore`. Because a row replaces another only when it wins the
latest-row rule, the final replica does not depend on arrival order or batch sizes, and a batch
replayed after a restart (``foreachBatch`` is at-least-once) changes nothing. Progress is kept
in the stream's checkpoint folder, so a stopped job resumes where it left off.

The change time is not used as an event-time watermark: a late row is still merged, and no
state needs to expire.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from replika.functions.latest import latest_per_key
from replika.operators.loads import merge_frames
from replika.operators.store import SnapshotStore
from replika.plans.feeds import Feed
from replika.plans.quality import _null_safe_join
from replika.plans.reports import HOURS_COLUMNS, booking_columns, hours_per_operation
from replika.schemas import SCHEMAS
from replika.sources import fs
from replika.sources.lake import table_path


def read_table_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files of ``folder`` as a stream; each new file is new input.

    ``file_glob`` keeps only matching file names, so one lake folder can feed several
    streams (for example ``"bptmm120.parquet"`` or ``"bptmm120-*.parquet"``).
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_source_stream(
    spark: SparkSession, root: str, name: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read source table ``name`` of lake folder ``root`` as a stream.

    The table is one Parquet file or a folder of them, in which each new file is new input.
    """
    path = table_path(root, name)
    if fs.is_dir(spark, path):
        return read_table_stream(spark, path, SCHEMAS[name], max_files_per_trigger=max_files_per_trigger)
    return read_table_stream(
        spark, root, SCHEMAS[name], file_glob=f"{name}.parquet", max_files_per_trigger=max_files_per_trigger
    )


def _merged(
    previous: DataFrame | None, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """The replica after merging one micro-batch newer-only."""
    if previous is None:
        return latest_per_key(batch, keys, order_by)
    return merge_frames(previous, batch, keys, order_by=order_by, newer_only=True, null_safe=True)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, name: str | None):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_upsert(
    stream: DataFrame,
    store: SnapshotStore,
    name: str,
    keys: Sequence[str],
    checkpoint: str,
    *,
    order_by: Sequence[str] = ("timestamp",),
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Merge every micro-batch of ``stream`` into replica ``name`` by ``keys``, newer-only."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        incoming = store.stage(name, batch)
        try:
            if incoming.rows:
                store.publish(name, _merged(store.read(name), incoming.frame, keys, order_by))
        finally:
            store.drop_staged(incoming)

    return _start(stream, handle, checkpoint, available_now, query_name)


def stream_feed(
    stream: DataFrame,
    feed: Feed,
    store: SnapshotStore,
    checkpoint: str,
    *,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Replicate a plain feed from a change stream: its filter and cleaning, then a merge.

    Rows without a change time are dropped, as an incremental extract would never fetch them.
    """
    if feed.compose is not None or not feed.incremental:
        raise ValueError(f"feed {feed.key} cannot be streamed")
    filtered = stream.where(F.col(feed.incremental).isNotNull())
    if feed.where is not None:
        filtered = filtered.where(feed.where(stream))
    cleaned = feed.clean(filtered.select(*feed.columns))
    return stream_upsert(
        cleaned,
        store,
        feed.local_table,
        list(feed.keys),
        checkpoint,
        order_by=feed.order_by,
        available_now=available_now,
        query_name=query_name,
    )


HOURS_TABLE = "reported_hours"


def stream_reported_hours(
    stream: DataFrame,
    store: SnapshotStore,
    checkpoint: str,
    *,
    bookings_table: str = "bookings",
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Keep hours per production order operation current as bookings stream in.

    Each micro-batch merges into a bookings replica (one row per sequence number, latest
    version), then only the operations touched by the batch -- those of the incoming rows and
    of the versions they replace -- are recomputed and merged into the totals table. A
    correction that moves a booking to another operation therefore leaves the old one too.

    Totals are published before the bookings they come from. A job stopped between the two
    finds the old bookings when it replays the batch, and so the same touched operations.
    """
    keys = ["sequencenumber"]
    order_by = ["timestamp", "hrea"]
    group = ["orno", "opno"]

    def handle(batch: DataFrame, epoch_id: int) -> None:
        incoming = store.stage(bookings_table, booking_columns(batch, *HOURS_COLUMNS))
        try:
            if incoming.rows:
                update(incoming.frame)
        finally:
            store.drop_staged(incoming)

    def update(incoming: DataFrame) -> None:
        previous = store.read(bookings_table)
        touched = incoming.select(*group)
        if previous is not None:
            replaced = _null_safe_join(previous, incoming.select(*keys), keys, "left_semi")
            touched = touched.unionByName(replaced.select(*group))
        touched = touched.distinct()
        bookings = store.stage(bookings_table, _merged(previous, incoming, keys, order_by))
        try:
            updated = hours_per_operation(_null_safe_join(bookings.frame, touched, group, "left_semi"))
            totals = store.read(HOURS_TABLE)
            if totals is not None:
                updated = _null_safe_join(totals, touched, group, "left_anti").unionByName(updated)
            store.publish(HOURS_TABLE, updated)
            store.publish_staged(bookings_table, bookings.path, schema=bookings.frame.schema)
        finally:
            store.drop_staged(bookings)

    return _start(stream, handle, checkpoint, available_now, query_name)
