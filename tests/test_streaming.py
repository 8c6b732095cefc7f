import datetime as dt
import random
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from replika import jobs
from replika.functions import latest_per_key
from replika.operators.store import SnapshotStore
from replika.plans.feeds import FEEDS_BY_KEY
from replika.plans.reports import reported_hours
from replika.schemas import SCHEMAS
from replika.session import work_root
from replika.sources import LakeSources
from replika.streaming import read_table_stream, stream_feed, stream_reported_hours, stream_upsert
from tests.helpers import D, T1, T2, table


def _split_into_files(spark, df, parts, seed):
    """Write ``df`` as ``parts`` files in a shuffled row order; return the folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = df.collect()
    random.Random(seed).shuffle(rows)
    size = max(1, len(rows) // parts + 1)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return folder


def _stream(spark, folder, name, max_files=1):
    return read_table_stream(
        spark, folder, SCHEMAS[name], file_glob="*.parquet", max_files_per_trigger=max_files
    ).select(*SCHEMAS[name].fieldNames())


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(v) for v in r))


def test_stream_upsert_survives_restart_and_replay(spark, small):
    bookings = LakeSources(spark, small).table("bptmm120")
    # repeat a slice so that one batch replays rows already merged
    replayed = bookings.unionByName(bookings.limit(200))
    folder = _split_into_files(spark, replayed, 4, seed=7)
    files = f"{folder}/*"
    store = SnapshotStore(spark, work_root(spark, "replika-tests"))
    checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream = read_table_stream(
        spark, files, SCHEMAS["bptmm120"], file_glob="*.parquet", max_files_per_trigger=1
    )
    q = stream_upsert(stream, store, "bookings", ["sequencenumber"], checkpoint)
    q.awaitTermination()
    first = _rows(store.read("bookings"))
    # a restart from the same checkpoint finds nothing new and changes nothing
    q = stream_upsert(stream, store, "bookings", ["sequencenumber"], checkpoint)
    q.awaitTermination()
    assert _rows(store.read("bookings")) == first
    assert first == _rows(latest_per_key(bookings, ["sequencenumber"], "timestamp"))


def test_stream_reported_hours_matches_batch(spark, small):
    bookings = LakeSources(spark, small).table("bptmm120")
    folder = _split_into_files(spark, bookings, 3, seed=3)
    store = SnapshotStore(spark, work_root(spark, "replika-tests"))
    stream = read_table_stream(
        spark, f"{folder}/*", SCHEMAS["bptmm120"], file_glob="*.parquet", max_files_per_trigger=1
    )
    q = stream_reported_hours(stream, store, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    q.awaitTermination()
    got = _rows(store.read("reported_hours"))
    assert got == _rows(reported_hours({"bptmm120": bookings}))


def test_stream_feed_matches_single_run(spark, small):
    from replika.plans.replication import Replicator

    lines = LakeSources(spark, small).table("tdsls401")
    folder = _split_into_files(spark, lines, 3, seed=11)
    store = SnapshotStore(spark, work_root(spark, "replika-tests"))
    stream = read_table_stream(
        spark, f"{folder}/*", SCHEMAS["tdsls401"], file_glob="*.parquet", max_files_per_trigger=2
    )
    feed = FEEDS_BY_KEY["tdsls401"]
    stream_feed(stream, feed, store, tempfile.mkdtemp(prefix="run-", dir="/tmp")).awaitTermination()
    rep = Replicator(spark, LakeSources(spark, small), SnapshotStore(spark, work_root(spark, "replika-tests")))
    rep.sync("tdsls401")
    assert _rows(store.read(feed.local_table)) == _rows(rep.replica("tdsls401"))


def test_stream_resumes_with_files_arriving_after_a_stop(spark, small):
    bookings = LakeSources(spark, small).table("bptmm120")
    early = bookings.where("sequencenumber % 2 = 0")
    late = bookings.where("sequencenumber % 2 = 1")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    early.write.parquet(f"{folder}/part-a")
    store = SnapshotStore(spark, work_root(spark, "replika-tests"))
    checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def run():
        stream = read_table_stream(spark, f"{folder}/*", SCHEMAS["bptmm120"], file_glob="*.parquet")
        stream_upsert(stream, store, "bookings", ["sequencenumber"], checkpoint).awaitTermination()

    run()
    assert _rows(store.read("bookings")) == _rows(latest_per_key(early, ["sequencenumber"], "timestamp"))
    late.write.parquet(f"{folder}/part-b")
    run()
    assert _rows(store.read("bookings")) == _rows(latest_per_key(bookings, ["sequencenumber"], "timestamp"))


class StopsBeforeBookings(SnapshotStore):
    """Fails where a job may be stopped: with the totals published and the bookings not yet."""

    def publish_staged(self, name, staged_path, **kwargs):
        raise RuntimeError("stopped")


def test_reported_hours_survive_a_stop_between_totals_and_bookings(spark):
    first = table(spark, "bptmm120", [
        {"sequencenumber": 1, "orno": "A", "opno": 10, "hrea": D(2), "timestamp": T1},
        {"sequencenumber": 2, "orno": "A", "opno": 10, "hrea": D(3), "timestamp": T1},
    ])
    moved = table(spark, "bptmm120", [
        {"sequencenumber": 1, "orno": "B", "opno": 20, "hrea": D(2), "timestamp": T2},
    ])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = work_root(spark, "replika-tests")

    def run(store):
        stream = read_table_stream(spark, f"{folder}/*", SCHEMAS["bptmm120"], file_glob="*.parquet")
        stream_reported_hours(stream, store, checkpoint).awaitTermination()

    first.write.parquet(f"{folder}/part-a")
    run(SnapshotStore(spark, root))
    moved.write.parquet(f"{folder}/part-b")
    with pytest.raises(StreamingQueryException):
        run(StopsBeforeBookings(spark, root))
    store = SnapshotStore(spark, root)
    run(store)
    totals = store.read("reported_hours").select("orno", "opno", "reported_hours", "bookings")
    assert _rows(totals) == [("A", 10, D("3.0000"), 1), ("B", 20, D("2.0000"), 1)]


def _lake(spark, name, *parts):
    """A lake folder whose table ``name`` is a folder with a file per list of rows."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for rows in parts:
        table(spark, name, rows).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
    return root


def test_sales_lines_stream_from_a_table_of_several_files(spark):
    line = {"orno": "S1", "pono": 10, "ddta": T1}
    root = _lake(spark, "tdsls401", [line | {"item": "new", "timestamp": T2}],
                 [line | {"item": "old", "timestamp": T1}, line | {"pono": 20, "item": "x", "timestamp": T1}])
    got = jobs.stream_feed_sales_lines(spark, root)
    assert _rows(got.select("orno", "pono", "item")) == [("S1", 10, "new"), ("S1", 20, "x")]


def test_hours_stream_from_a_table_of_several_files(spark):
    booking = {"sequencenumber": 1, "orno": "A", "opno": 10}
    root = _lake(spark, "bptmm120", [booking | {"hrea": D(5), "timestamp": T2}],
                 [booking | {"hrea": D(2), "timestamp": T1}, booking | {"sequencenumber": 2, "hrea": D(3), "timestamp": T1}])
    got = jobs.stream_reported_hours(spark, root)
    assert _rows(got.select("orno", "opno", "reported_hours", "bookings")) == [("A", 10, D("8.0000"), 2)]


def test_bookings_stream_from_a_table_of_several_files(spark):
    root = _lake(spark, "bptmm120", [{"sequencenumber": 1, "orno": "new", "timestamp": T2}],
                 [{"sequencenumber": 1, "orno": "old", "timestamp": T1}, {"sequencenumber": 2, "orno": "x", "timestamp": T1}])
    got = jobs.stream_upsert(spark, root)
    assert _rows(got.select("sequencenumber", "orno")) == [(1, "new"), (2, "x")]


def test_work_sessions_stream_from_a_table_of_several_files(spark):
    def booking(number, start, minutes):
        end = start + dt.timedelta(minutes=minutes)
        return {"sequencenumber": number, "emno": "E", "orno": "A", "hrea": D(1), "stdt": start, "endt": end, "timestamp": end}

    root = _lake(spark, "bptmm120", [booking(1, T1, 60), booking(3, T1 + dt.timedelta(days=90), 60)],
                 [booking(2, T1 + dt.timedelta(minutes=80), 60)])
    got = jobs.stream_work_sessions(spark, root)
    assert _rows(got) == [("E", T1, T1 + dt.timedelta(minutes=140), 2, 1, D("2.0000"))]
