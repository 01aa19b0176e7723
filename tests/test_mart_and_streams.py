"""Commit order, retries and restarts of the stored mart and the streams, on small made-up extracts."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jobwatch import schemas
from jobwatch.plans import jobs, mart_jobs
from jobwatch.plans.series import capture_poll_batch
from jobwatch.sources.mart import Mart
from jobwatch.sources.tables import SchedulerTables
from jobwatch.streaming import history as stream_history
from jobwatch.streaming import polls
from jobwatch.streaming.deliveries import accept_deliveries


def t(m, s=0, ms=0):
    return dt.datetime(2026, 11, 30, 2, m, s, ms * 1000)


def write_poll_file(path, rows):
    """One poll delivery as a single Parquet file, as the feed delivers them."""
    names = [f.name for f in schemas.ACTIVITY_POLLS.fields]
    types = {"captured_at": pa.timestamp("us"), "received_at": pa.timestamp("us"), "session_id": pa.int32(),
             "job_id": pa.string(), "run_requested_date": pa.timestamp("us"), "run_requested_source": pa.string(),
             "queued_date": pa.timestamp("us"), "start_execution_date": pa.timestamp("us"),
             "last_executed_step_id": pa.int32(), "last_executed_step_date": pa.timestamp("us"),
             "stop_execution_date": pa.timestamp("us"), "job_history_id": pa.int64(),
             "next_scheduled_run_date": pa.timestamp("us")}
    columns = {n: pa.array([r[i] for r in rows], types[n]) for i, n in enumerate(names)}
    pq.write_table(pa.table(columns), path)


def test_accept_deliveries_skips_late_and_repeated_polls():
    # Arrival order: 02:01, 02:02, a repeat of 02:02, 02:04, then a late 02:03.
    arrived = [(t(1), t(1, 5)), (t(2), t(2, 5)), (t(2), t(2, 30)), (t(4), t(4, 5)), (t(3), t(4, 50))]
    got = accept_deliveries(arrived, None, 1)
    assert [k for _, _, k in got] == [1, 2, None, 3, None]
    assert [k for _, _, k in accept_deliveries(arrived, t(2), 7)] == [None, None, None, 7, None]


@pytest.fixture()
def extract(spark, tmp_path):
    """A made-up extract: one job with a 60 s step history and polls while it runs again."""
    root = tmp_path / "extract"
    w = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(str(root / f"{name}.parquet"))
    w([(1, t(0))], schemas.AGENT_SESSIONS, "agent_sessions")
    w([("AA", "job a", 1, None, "General", "me", t(0), None, 1)], schemas.JOB_CATALOG, "job_catalog")
    w([], schemas.EXCLUDED_JOBS, "excluded_jobs")
    w([], schemas.JOB_DIM, "job_dim")
    w([], schemas.JOB_STEPS, "job_steps")
    w([(1, "AA", 1, "s1", 0, 0, None, 1, 20261129, 10000, 100, 0, "x"),
       (2, "AA", 2, "s2", 0, 0, None, 1, 20261129, 10100, 100, 0, "x"),
       (3, "AA", 0, "(Job outcome)", 0, 0, None, 1, 20261129, 10000, 200, 0, "x"),
       (3, "AA", 0, "(Job outcome)", 0, 0, None, 1, 20261129, 10000, 200, 0, "x"),
       (4, "AA", 1, "s1", 0, 0, None, 1, 0, 10000, 100, 0, "x")], schemas.JOB_HISTORY, "job_history")
    w([(1, "AA", None, "1", None, t(0), None, None, None, None, None)], schemas.JOB_ACTIVITY, "job_activity")
    polls_dir = tmp_path / "polls"
    polls_dir.mkdir()
    for i, (cap, rec, step) in enumerate([(t(1), t(1, 5), None), (t(2), t(2, 5), 1), (t(2), t(2, 40), 1)]):
        write_poll_file(str(polls_dir / f"activity_polls_{i}.parquet"),
                        [(cap, rec, 1, "aa", None, "1", None, t(0), step, None, None, None, None)])
    return str(root), str(polls_dir), tmp_path


def test_replayed_poll_batch_adds_nothing(spark, extract):
    root, polls_dir, tmp = extract
    mart = Mart(spark, str(tmp / "mart"))
    tables = SchedulerTables(spark, root)
    batch = spark.read.schema(schemas.ACTIVITY_POLLS).parquet(polls_dir)
    capture_poll_batch(tables, mart, batch)
    first = sorted(tuple(r) for r in mart.read("active_jobs").select("snapshot_key", "job_duration").collect())
    capture_poll_batch(tables, mart, batch)
    again = sorted(tuple(r) for r in mart.read("active_jobs").select("snapshot_key", "job_duration").collect())
    assert first == again == [(1, 60), (2, 120)]
    assert mart.read("snapshots").count() == 2
    skipped = spark.read.parquet(mart.path("poll_deliveries")).filter(~F.col("accepted")).count()
    assert skipped == 1


def test_snapshot_stream_restarts_without_loss_or_repeat(spark, extract):
    root, polls_dir, tmp = extract
    mart_root, ck = str(tmp / "mart2"), str(tmp / "ck")
    tables = SchedulerTables(spark, root)
    from jobwatch.plans.series import start_snapshot_stream

    start_snapshot_stream(tables, Mart(spark, mart_root), polls_dir, ck, available_now=True).awaitTermination()
    write_poll_file(os.path.join(polls_dir, "activity_polls_9.parquet"),
                    [(t(3), t(3, 5), 1, "aa", None, "1", None, t(0), 2, None, None, None, None)])
    start_snapshot_stream(tables, Mart(spark, mart_root), polls_dir, ck, available_now=True).awaitTermination()
    rows = mart_jobs.mart_scan(spark, mart_root).select("snapshot_key").collect()
    assert sorted(r[0] for r in rows) == [1, 2, 3]


def test_half_written_capture_is_invisible(spark, tmp_path):
    mart = Mart(spark, str(tmp_path / "mart"))
    facts = spark.createDataFrame([(1, "a")], "snapshot_key bigint, job_id string")
    for name in [f.name for f in schemas.ACTIVE_JOBS.fields if f.name not in ("snapshot_key", "job_id")]:
        facts = facts.withColumn(name, F.lit(None))
    mart.write_facts("active_jobs", facts)
    assert mart.read("active_jobs").count() == 0
    mart.write_headers(spark.createDataFrame([(1, t(0))], schemas.SNAPSHOTS))
    assert mart.read("active_jobs").count() == 1
    assert mart.highest_key() == 1


def test_history_stream_drops_copies_and_quarantines_corrupt_rows(spark, extract):
    root, _, tmp = extract
    target = str(tmp / "hist")
    raw = spark.read.parquet(os.path.join(root, "job_history.parquet"))
    stream_history.ingest_history_batch(raw, target)
    stream_history.ingest_history_batch(raw, target)
    clean = spark.read.parquet(f"{target}/history")
    assert sorted(r[0] for r in clean.select("instance_id").collect()) == [1, 2, 3]
    assert [r[0] for r in spark.read.parquet(f"{target}/quarantine").select("instance_id").collect()] == [4]


def test_state_changes_compare_with_previous_delivery(spark):
    cols = "seq bigint, job_id string, captured_at timestamp_ntz, start_execution_date timestamp_ntz, " \
           "last_executed_step_id int, stop_execution_date timestamp_ntz"
    rows = spark.createDataFrame([
        (1, "a", t(1), t(0), None, None), (2, "a", t(2), t(0), 1, None), (3, "a", t(3), t(0), 1, t(2, 59)),
        (3, "b", t(3), t(3), None, None)], cols)
    events = polls.state_changes(rows, rows.drop("captured_at"), 1)
    got = sorted((r["job_id"], r["captured_at"].minute, r["event"]) for r in events.collect())
    assert got == [("a", 2, "step"), ("a", 3, "stopped"), ("b", 3, "started")]


@pytest.mark.parametrize("job", [jobs.snapshot_stream_capture, jobs.poll_running_counts_stream, jobs.long_running_alert_stream,
                                 jobs.job_state_change_stream, jobs.history_stream_ingest])
def test_streams_lose_nothing_when_tables_span_files(spark, data_root, tmp_path, job):
    """One file, a folder of part files, and deliveries whose second half arrives in a later run give equal results."""
    source = os.path.join(data_root, "sf0.001")
    # Surrogate keys follow the order in which jobs were first seen, so they are left out.
    rows_of = lambda df: sorted(map(str, df.drop("job_key").collect()))
    whole = rows_of(job(spark, source))
    split = tmp_path / "split"
    split.mkdir()
    fed = "job_history" if job is jobs.history_stream_ingest else "activity_polls"
    for name in os.listdir(source):
        if name != f"{fed}.parquet":
            os.symlink(os.path.join(source, name), split / name)
    rows = spark.read.parquet(os.path.join(source, f"{fed}.parquet"))
    half = F.crc32(F.concat("job_id", F.lit("half"))) % 2
    rows.where(half == 0).repartition(2).write.parquet(str(split / f"{fed}.parquet"))
    job(spark, str(split), str(tmp_path / "sink"))
    rows.where(half == 1).repartition(2).write.parquet(str(split / f"{fed}_later.parquet"))
    assert whole and rows_of(job(spark, str(split), str(tmp_path / "sink"))) == whole


def test_retry_with_nothing_running_leaves_no_rows(spark, tmp_path):
    mart = Mart(spark, str(tmp_path / "mart"))
    first = spark.createDataFrame([(1, 5, "a"), (2, 6, "b")], "snapshot_key bigint, job_key bigint, job_id string")
    for column in ("job_execution_count", "total_duration", "average_duration"):
        first = first.withColumn(column, F.lit(1))
    mart.write_facts("job_baseline", first, [1, 2])
    mart.write_facts("job_baseline", first.limit(0), [2])
    assert [r.snapshot_key for r in mart.raw("job_baseline").collect()] == [1]


def test_stored_exclusions_and_dimension_survive_a_second_run(spark, data_root, tmp_path):
    source, root = os.path.join(data_root, "sf0.001"), str(tmp_path / "mart")
    rows = jobs.capture_with_stored_exclusions(spark, source, mart_root=root).collect()
    added = {r.job_id for r in jobs.exclusion_add(spark, source, mart_root=root).collect()}
    first, second = ({r.job_id for r in rows if r.snapshot_key == key} for key in (1, 2))
    assert first and second == first - added
    assert len(added) == jobs.exclusion_add(spark, source, mart_root=root).count()
    loaded = sorted(jobs.job_dim_load(spark, source, mart_root=root).collect())
    assert loaded == sorted(jobs.job_dim_load(spark, source, mart_root=root).collect())
    shown = lambda: sorted(map(str, mart_jobs.active_jobs_report(spark, root).collect()))
    before = shown()
    alerts = [jobs.long_running_jobs(spark, source, mart_root=root).count() for _ in range(2)]
    assert alerts[0] == alerts[1] == Mart(spark, root).read("long_running_alerts").count()
    assert shown() == before and Mart(spark, root).highest_key() == 2
