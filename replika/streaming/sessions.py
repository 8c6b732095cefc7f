"""Work sessions from a stream of hour bookings, reported once they can no longer change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from replika.functions.codes import dec, qty, ts
from replika.operators.store import SnapshotStore
from replika.plans.history import merged_periods

# Bookings this close together belong to one session.
GAP = "30 minutes"
# Bookings that arrive later than this after their start do not count.
LATEST_ARRIVAL = dt.timedelta(days=30)
# A session that ended longer ago than this cannot change any more.
FINISHED_AFTER = dt.timedelta(days=31)
BOOKING = ("sequencenumber", "emno", "orno", "hrea", "stdt", "endt", "timestamp")
SESSION = "emno string, session_start timestamp_ntz, session_end timestamp_ntz, bookings long, orders long, hours decimal(18,4)"


def work_sessions(bookings: DataFrame) -> DataFrame:
    """One row per session of bookings that carry their ``period_start``; each booking counts in its latest version."""
    session = ["emno", "period_start"]
    latest = bookings.groupBy(*session, "sequencenumber").agg(F.max(F.struct("timestamp", "hrea"))["hrea"].alias("hrea"))
    hours = latest.groupBy(*session).agg(
        F.count(F.lit(1)).alias("bookings"), qty(F.coalesce(F.sum("hrea"), dec("0"))).alias("hours"))
    spans = bookings.groupBy(*session).agg(F.max("endt").alias("session_end"), F.countDistinct("orno").alias("orders"))
    return spans.join(hours, session).select(
        "emno", F.col("period_start").alias("session_start"), "session_end", "bookings", "orders", "hours")


def stream_work_sessions(stream: DataFrame, store: SnapshotStore, path: str, checkpoint: str) -> StreamingQuery:
    """Append finished sessions below ``path`` while bookings stream in by change time.

    Every batch takes the bookings of unfinished sessions that the batch before it left, adds its own, writes the sessions that are
    now finished and leaves the rest to the next batch. Both are written to folders of the batch, so one that
    is repeated after a stop writes the same again. Bookings without a time, or that end before they start, do not count.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, number: int) -> None:
        incoming = store.stage("bookings", batch.select(*BOOKING), max_of="timestamp")
        in_time = F.col("timestamp") <= F.col("stdt") + F.lit(LATEST_ARRIVAL)
        rows = incoming.frame.where((F.col("endt") > F.col("stdt")) & in_time)
        if number:
            rows = rows.unionByName(spark.read.schema(rows.schema).parquet(f"{path}/open/{number - 1}"))
        rows = store.stage("sessions", merged_periods(rows, store, "emno", GAP)).frame
        newest = incoming.max_value or dt.datetime(1, 2, 1)
        ended = rows.groupBy("emno", "period_start").agg(F.max("endt").alias("ended"))
        ended = ended.where(F.col("ended") < ts(newest - FINISHED_AFTER)).drop("ended")
        finished = rows.join(ended, ["emno", "period_start"], "left_semi")
        work_sessions(finished).write.mode("overwrite").parquet(f"{path}/finished/batch={number}")
        left = rows.join(ended, ["emno", "period_start"], "left_anti").select(*BOOKING)
        left.write.mode("overwrite").parquet(f"{path}/open/{number}")
        store.drop_staging()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def finished_sessions(spark, path: str) -> DataFrame:
    """All sessions reported below ``path`` so far."""
    return spark.read.schema(SESSION).parquet(f"{path}/finished").drop("batch")
