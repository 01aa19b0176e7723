"""Loads of the history store, on small made-up histories."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from jobwatch import schemas
from jobwatch.operators import series
from jobwatch.plans import mart_jobs
from jobwatch.plans.series import capture_poll_batch
from jobwatch.session import checkpointed
from jobwatch.sources import history_store
from jobwatch.sources.history_store import HistoryStore
from jobwatch.sources.mart import Mart
from jobwatch.sources.tables import SchedulerTables
from jobwatch.streaming import polls


def row(instance, job, step, status, time, seconds, day=20261130):
    return (instance, job, step, "s", 0, 0, None, status, day, time, seconds, 0, "x")


ROWS = [row(1, "AA", 1, 1, 10000, 30), row(2, "AA", 0, 1, 10000, 40), row(2, "AA", 0, 1, 10000, 40),
        row(3, "BB", 1, 0, 10100, 10), row(4, "BB", 1, 1, 15900, 130), row(5, "AA", 1, 1, 15900, 10),  # 4 ends at 02:00:30
        row(6, "AA", 1, 1, 20000, 20, day=0), row(7, "AA", 1, 1, 15000, 50)]  # 7 was logged late


def totals(store, load):
    return {(r.job_id, r.job_step_id): (r.execution_count, r.total_duration, r.added_count) for r in store.totals(load).collect()}


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(ROWS, schemas.JOB_HISTORY)


def test_loads_add_each_row_once(spark, raw, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "store"))
    first = store.load(raw, until="2026-11-30 02:00:00")
    assert totals(store, first) == {("aa", 1): (3, 90, 3), ("aa", 0): (1, 40, 1)}
    assert first.next_id == 4  # the row left for later
    second = store.load(raw)
    assert totals(store, second) == {("aa", 1): (3, 90, 0), ("aa", 0): (1, 40, 0), ("bb", 1): (1, 90, 1)}
    again = store.load(raw)
    assert {k: v[:2] for k, v in totals(store, again).items()} == {k: v[:2] for k, v in totals(store, second).items()}
    later = store.load(raw.unionByName(spark.createDataFrame([row(8, "BB", 1, 1, 30000, 10)], schemas.JOB_HISTORY)))
    assert totals(store, later)[("bb", 1)] == (2, 100, 1)


def test_job_ids_logged_in_several_cases_are_one_job(spark, tmp_path):
    rows = [row(1, "AA", 0, 1, 10000, 30), row(2, "aa", 0, 1, 10100, 40), row(2, "aa", 0, 1, 10100, 40), row(3, "Aa", 0, 1, 10200, 50)]
    store = HistoryStore(spark, str(tmp_path / "store"))
    raw = spark.createDataFrame(rows, schemas.JOB_HISTORY)
    load = store.load(raw, followed=spark.createDataFrame([("aa",)], "job_id string"), visible_key=lambda end: F.lit(1).cast("long"))
    assert totals(store, load) == {("aa", 0): (3, 120, 3)}
    assert sorted((r.job_id, r.job_instance_id) for r in store.finished("rows").collect()) == [("aa", 1), ("aa", 2), ("aa", 3)]
    assert {r.job_id for r in store.fresh(raw, None).collect()} == {"AA", "aa", "Aa"}  # conformed once summed up or chosen


def test_a_load_reads_no_row_below_the_first_it_left(spark, raw, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "store"))
    store.load(raw, until="2026-11-30 02:00:00")
    changed = raw.withColumn("run_duration", F.when(F.col("instance_id") < 4, F.raise_error(F.lit("read again"))).otherwise(F.col("run_duration")))
    assert totals(store, store.load(changed))[("bb", 1)] == (1, 90, 1)


def test_an_unfinished_load_is_replaced(spark, raw, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "store"))
    first = store.load(raw, until="2026-11-30 02:00:00")
    second = store.load(raw)
    expected = totals(store, second)
    shutil.rmtree(tmp_path / "store" / "loads" / "load_key=2")  # as if it had stopped before its last step
    assert store.latest().load_key == first.load_key
    assert totals(store, store.load(raw)) == expected


def t(minute, second=0):
    return dt.datetime(2026, 11, 30, 2, minute, second)


@pytest.fixture()
def extract(spark, tmp_path):
    """Job AA runs from 02:00 to 02:03, job BB in two of the minutes."""
    root = str(tmp_path / "extract")
    tables = {"agent_sessions": [(1, t(0))], "job_catalog": [("AA", "a", 1, None, "General", "me", t(0), None, 1)], "excluded_jobs": [],
              "job_dim": [], "job_steps": [], "job_activity": [],
              "job_history": [*ROWS, row(8, "BB", 1, 1, 20100, 20), row(9, "BB", 0, 1, 20100, 30)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.SOURCE_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def poll(minute, *jobs):
    return [(t(minute), t(minute, 5), 1, job, None, "1", None, t(0), None, None, None, None, None) for job in jobs]


def test_snapshots_read_back_their_history(spark, extract, tmp_path):
    """Batch by batch or at once, each snapshot holds the rows of its jobs that had ended, and none is stored twice."""
    seen = [poll(1, "aa"), poll(2, "aa", "bb"), poll(3, "aa"), poll(4, "bb")]
    results = []
    for name, batches in (("one", [sum(seen, [])]), ("each", seen)):
        mart = Mart(spark, str(tmp_path / name))
        for rows in batches:
            capture_poll_batch(SchedulerTables(spark, extract), mart, spark.createDataFrame(rows, schemas.ACTIVITY_POLLS))
        held = {k: sorted(r.job_instance_id for r in mart_jobs.snapshot_history(spark, mart.root, k).collect()) for k in (1, 2, 3, 4)}
        assert held == {1: [1, 2, 5, 7], 2: [1, 2, 4, 5, 7, 8, 9], 3: [1, 2, 5, 7], 4: [4, 8, 9]}
        ranges = sorted((r.job_instance_id, r.first_snapshot_key, r.last_snapshot_key) for r in mart_jobs.mart_history_compact(spark, mart.root).collect())
        assert ranges == [(1, 1, 3), (2, 1, 3), (4, 2, 2), (4, 4, 4), (5, 1, 3), (7, 1, 3), (8, 2, 2), (8, 4, 4), (9, 2, 2), (9, 4, 4)]
        ids = [r[0] for r in mart.history_store().finished("rows").select("job_instance_id").collect()]
        assert len(ids) == len(set(ids))
        results.append(sorted(map(str, mart.read("job_baseline").collect())))
    assert results[0] == results[1]


def test_a_capture_stores_no_history_of_other_jobs(spark, extract, tmp_path, monkeypatch):
    """The history of jobs that no snapshot shows is counted, but its rows are not copied."""
    others = [row(i, "CC", 1, 1, 10000, 10) for i in range(100, 400)]
    spark.createDataFrame(others, schemas.JOB_HISTORY).write.mode("append").parquet(f"{extract}/job_history.parquet")
    copied = []

    def counted(df):
        copied.append((kept := checkpointed(df)).count())
        return kept

    for module in (series, history_store):
        monkeypatch.setattr(module, "checkpointed", counted)
    mart = Mart(spark, str(tmp_path / "mart"))
    capture_poll_batch(SchedulerTables(spark, extract), mart, spark.createDataFrame(poll(1, "aa"), schemas.ACTIVITY_POLLS))
    store = mart.history_store()
    assert totals(store, store.latest())[("cc", 1)] == (300, 3000, 300)
    assert {r.job_id for r in store.finished("rows").collect()} == {"aa"}
    assert copied and max(copied) < 20


def test_alert_memory_holds_running_jobs_only(spark, extract, tmp_path):
    """Across restarts a run is alerted once, and forgotten when it stops."""
    feed, sink = tmp_path / "feed", str(tmp_path / "sink")
    feed.mkdir()
    memory = []
    for minute, jobs in ((1, "aa"), (2, "aa"), (3, "bb")):
        spark.createDataFrame(poll(minute, jobs), schemas.ACTIVITY_POLLS).write.parquet(str(feed / f"activity_polls_{minute}.parquet"))
        polls.start_long_running_alerts(spark, str(feed), SchedulerTables(spark, extract), sink, f"{sink}/_checkpoint", available_now=True).awaitTermination()
        memory.append([r.job_id for r in spark.read.parquet(f"{sink}/alerted/seq={minute}").dropna("all").collect()])
    alerts = polls.read_output(spark, f"{sink}/alerts", polls.ALERT_SCHEMA).collect()
    assert sorted((r.job_id, r.alert_at.minute, r.overrun_seconds) for r in alerts) == [("aa", 1, 20), ("bb", 3, 150)]
    assert memory == [["aa"], ["aa"], ["bb"]]
