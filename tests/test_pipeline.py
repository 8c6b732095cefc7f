import datetime as dt

import pytest

from replika import jobs
from replika.operators.store import SnapshotStore
from replika.plans.replication import Replicator, table_status
from replika.session import work_root
from replika.sources import LakeSources
from tests.helpers import D, T1, T2, table


def replicator(spark, tables):
    src = LakeSources(spark, "/nonexistent", overrides=tables)
    return Replicator(spark, src, SnapshotStore(spark, work_root(spark, "replika-tests")))


def lines(spark, rows):
    return table(spark, "tdsls401", rows)


def test_second_run_fetches_nothing_and_keeps_the_replica(spark):
    rep = replicator(spark, {"tdsls401": lines(spark, [
        {"orno": "A", "pono": 10, "ddta": T1, "timestamp": T1},
        {"orno": "A", "pono": 10, "ddta": T1, "timestamp": T2, "qoor": D(3)},
    ])})
    first = rep.sync("tdsls401")
    before = sorted(tuple(r) for r in rep.replica("tdsls401").collect())
    second = rep.sync("tdsls401")
    assert (first.rows, second.rows, second.status) == (2, 0, "SUCCESS")
    assert sorted(tuple(r) for r in rep.replica("tdsls401").collect()) == before
    log = {r["table_name"]: r["rows_affected"] for r in rep.log().collect()}
    assert log == {"tdsls401": 0}


def test_unknown_key_raises_and_logs_nothing(spark):
    rep = replicator(spark, {})
    with pytest.raises(KeyError):
        rep.sync("nope")
    assert rep.log().count() == 0


def test_batch_continues_after_failure(spark):
    rep = replicator(spark, {"tdpur400": table(spark, "tdpur400", [{"orno": "P", "hdst": 5, "otbp": "S"}])})
    out = {r["table"]: (r["rows"], r["status"]) for r in rep.run_batch(["tdpur400", "nope", "tdpur400"]).collect()}
    assert out["nope"] == (None, "FAILED") and out["tdpur400"] == (1, "SUCCESS")
    assert rep.log().count() == 1


def test_replace_with_empty_batch_keeps_copy_and_logs_zero(spark):
    full = table(spark, "tdpur401", [{"orno": "P", "pono": 1, "item": "X", "otbp": "S", "pric": D(1)}] * 2)
    rep = replicator(spark, {"tdpur401": full})
    rep.sync("tdpur401")
    empty_rep = Replicator(
        spark,
        LakeSources(spark, "/nonexistent", overrides={"tdpur401": full.limit(0)}),
        rep.store,
    )
    assert empty_rep.sync("tdpur401").rows == 0
    assert rep.replica("tdpur401").count() == 2
    assert [r["rows_affected"] for r in rep.log().collect()] == [0]


def test_status_without_log_lists_every_definition(spark):
    rows = table_status(spark, None).collect()
    assert len(rows) == 28
    assert all(r["last_sync"] is None and r["last_rows"] == 0 for r in rows)
    by_key = {r["key"]: r for r in rows}
    assert by_key["tbptmm120"]["source_table"] == "LN_bptmm120"
    assert by_key["production_orders"]["local_table"] == "LNProductionOrders"


def test_backfill_equals_single_run(spark):
    rows = [
        {"orno": f"S{i % 7}", "pono": 10 * (i % 3), "ddta": T1, "qoor": D(i),
         "timestamp": dt.datetime(2024, 1 + i % 4, 1 + i % 27, 3)}
        for i in range(40)
    ]
    rep = replicator(spark, {"tdsls401": lines(spark, rows)})
    sliced = sorted(tuple(r) for r in rep.backfill_in_slices("tdsls401").collect())
    once = replicator(spark, {"tdsls401": lines(spark, rows)})
    once.sync("tdsls401")
    assert sliced == sorted(tuple(r) for r in once.replica("tdsls401").collect())
    months = sorted(r["table_name"] for r in rep.log().collect() if "@" in r["table_name"])
    assert months == ["tdsls401@2024-01", "tdsls401@2024-02", "tdsls401@2024-03", "tdsls401@2024-04"]
    # a restart resumes after the last completed month and changes nothing
    assert sorted(tuple(r) for r in rep.backfill_in_slices("tdsls401").collect()) == sliced


def test_lookback_picks_up_late_rows_without_harm(spark):
    base = [{"orno": "A", "pono": 10, "ddta": T1, "timestamp": T2, "qoor": D(1)}]
    rep = replicator(spark, {"tdsls401": lines(spark, base)})
    rep.sync("tdsls401")
    late = base + [
        # arrived after the first run, with a change time below the watermark
        {"orno": "B", "pono": 10, "ddta": T1, "timestamp": T1, "qoor": D(2)},
        {"orno": "A", "pono": 10, "ddta": T1, "timestamp": T1, "qoor": D(9)},
    ]
    later = Replicator(
        spark, LakeSources(spark, "/nonexistent", overrides={"tdsls401": lines(spark, late)}), rep.store
    )
    assert later.sync("tdsls401").rows == 0
    later.sync("tdsls401", lookback=dt.timedelta(days=2))
    got = sorted((r["orno"], r["qoor"]) for r in later.replica("tdsls401").collect())
    assert got == [("A", D(1)), ("B", D(2))]


def test_watermark_is_recorded_with_the_snapshot(spark):
    rep = replicator(spark, {"tdsls401": lines(spark, [
        {"orno": "A", "pono": 10, "ddta": T1, "timestamp": T1},
        {"orno": "B", "pono": 10, "ddta": T1, "timestamp": T2},
    ])})
    rep.sync("tdsls401")
    assert rep.store.recorded_watermark("original_tdsls401") == T2
    newer = Replicator(
        spark,
        LakeSources(spark, "/nonexistent", overrides={"tdsls401": lines(spark, [
            {"orno": "A", "pono": 10, "ddta": T1, "timestamp": T1},
            {"orno": "C", "pono": 10, "ddta": T1, "timestamp": dt.datetime(2024, 3, 1)},
        ])}),
        rep.store,
    )
    assert newer.sync("tdsls401").rows == 1
    assert rep.store.recorded_watermark("original_tdsls401") == dt.datetime(2024, 3, 1)


def test_full_feed_with_a_null_key_repeats_without_growing(spark):
    partners = table(spark, "tccom100", [{"bpid": None, "nama_bg_BG": "A", "bprl": "2"}, {"bpid": "B", "nama_bg_BG": "B", "bprl": "2"}])
    rep = replicator(spark, {"tccom100": partners})
    counts = []
    for _ in range(3):
        rep.sync("tccom100")
        counts.append(rep.replica("tccom100").count())
    assert counts == [2, 2, 2]


def test_batch_reports_a_whole_error_message(spark, monkeypatch):
    rep = replicator(spark, {})

    def fail(*args, **kwargs):
        raise ValueError("x" * 5000)

    monkeypatch.setattr(rep, "sync", fail)
    assert rep.run_batch(["tccom100"]).first()["error"].endswith("x" * 5000)


def test_dataset_job_publishes_its_target_and_logs_the_run(spark, small, monkeypatch):
    made = []

    def remember(*args):
        made.append(new_replicator(*args))
        return made[0]

    new_replicator = jobs.new_replicator
    monkeypatch.setattr(jobs, "new_replicator", remember)
    out = jobs.sales_backlog(spark, small)
    assert out.count() == made[0].store.read("LNSalesOrders").count() > 0
    log = made[0].log().collect()
    assert [(r["table_name"], r["status"], r["rows_affected"]) for r in log] == [
        ("sales_backlog", "SUCCESS", out.count())
    ]
