"""Query jobs over a scheduler extract folder.

Each job takes ``(spark, source_dir)`` plus keyword parameters and returns a
lazy DataFrame; nothing is collected. ``source_dir`` holds one Parquet file
per scheduler table (``job_history.parquet`` and so on).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch import schemas
from jobwatch.functions import add_seconds, norm_id, seconds_between, ts_lit
from jobwatch.operators import activity, audit, dimension, feed, forecast, history, models, profiles, reliability, runs
from jobwatch.operators import series as series_ops
from jobwatch.plans import capture, ingest, mart_jobs
from jobwatch.plans import series as plans_series
from jobwatch.plans.capture import EXTRACT_AS_OF, CaptureFrames
from jobwatch.session import checkpointed, fresh_location
from jobwatch.sources.history_store import HistoryStore
from jobwatch.sources.mart import Mart
from jobwatch.sources.tables import SchedulerTables, instances_once
from jobwatch.streaming import history as stream_history
from jobwatch.streaming import polls


def _frames(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF) -> CaptureFrames:
    return CaptureFrames(SchedulerTables(spark, source_dir), as_of)


def _select(df: DataFrame, spec: str) -> DataFrame:
    """Project and cast to ``"name type, name type, ..."``."""
    cols = []
    for item in spec.split(","):
        name, dtype = item.split()
        cols.append(F.col(name).cast(dtype).alias(name))
    return df.select(*cols)


# Activity ---------------------------------------------------------------------

def current_session(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scheduler's current session: the highest session id and when it started."""
    return activity.current_session(SchedulerTables(spark, source_dir).sessions)


def running_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Jobs running in the current session; exclusions not applied."""
    t = SchedulerTables(spark, source_dir)
    return activity.running_jobs(t.activity, t.sessions)


def job_elapsed(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF) -> DataFrame:
    """Seconds each running job has run by ``as_of``."""
    t = SchedulerTables(spark, source_dir)
    rows = activity.job_elapsed(activity.running_jobs(t.activity, t.sessions), as_of)
    return rows.select("job_id", "start_execution_date", "job_duration")


def exclude_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running jobs minus the do-not-monitor list."""
    t = SchedulerTables(spark, source_dir)
    rows = activity.exclude_jobs(activity.running_jobs(t.activity, t.sessions), t.excluded)
    return rows.select("job_id", "start_execution_date")


def orphaned_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs left unfinished by a service restart, with the time the next session started."""
    t = SchedulerTables(spark, source_dir)
    return activity.orphaned_runs(t.activity, t.sessions)


# Dimension ----------------------------------------------------------------------

def new_jobs(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF) -> DataFrame:
    """Catalog rows of running, monitored jobs that the job dimension lacks."""
    return _frames(spark, source_dir, as_of).new_jobs


def job_dim_load(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF, mart_root: str | None = None) -> DataFrame:
    """The mart's job dimension after appending the running jobs it lacks; loading again appends nothing."""
    mart, tables = _fresh_mart(spark, mart_root, "dimension-mart"), SchedulerTables(spark, source_dir)
    mart.seed_dimension(tables.job_dim)
    mart.append_dimension(CaptureFrames(tables, as_of, dim=mart.dimension()).dim_additions)
    return mart.dimension().select(*dimension.DIM_COLUMNS)


def job_key_lookup(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF) -> DataFrame:
    """Each running, monitored job with its surrogate key (NULL when uncatalogued)."""
    return _frames(spark, source_dir, as_of).active.select("job_id", "start_execution_date", "job_key")


def job_catalog_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current catalog name and version of each running job beside the dimension's name."""
    t = SchedulerTables(spark, source_dir)
    return dimension.job_catalog_snapshot(activity.running_jobs(t.activity, t.sessions), t.catalog,
                                          t.job_dim)


def job_rename_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension jobs renamed in, or deleted from, the catalog."""
    t = SchedulerTables(spark, source_dir)
    return dimension.job_rename_audit(t.job_dim, t.catalog)


def exclusion_add(spark: SparkSession, source_dir: str,
                  category: str = "Database Maintenance", mart_root: str | None = None) -> DataFrame:
    """The mart's do-not-monitor list after adding every job of a catalog category to it and to the extract's list."""
    mart, t = _fresh_mart(spark, mart_root, "exclusion-mart"), SchedulerTables(spark, source_dir)
    listed = t.excluded.select("job_id").unionByName(mart.raw("excluded_jobs"))
    mart.store_exclusions(dimension.exclusion_add(listed, dimension.maintenance_jobs(t.catalog, category)))
    return mart.raw("excluded_jobs")


def capture_with_stored_exclusions(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF,
                                   later: str = "2026-11-30 02:41:00", category: str = "Database Maintenance",
                                   mart_root: str | None = None) -> DataFrame:
    """Running jobs of two captures, between which a catalog category joins the mart's do-not-monitor list."""
    mart, t = _fresh_mart(spark, mart_root, "monitored-mart"), SchedulerTables(spark, source_dir)
    capture.capture_snapshot(t, mart, as_of, copy_history=False)
    exclusion_add(spark, source_dir, category, mart.root)
    capture.capture_snapshot(t, mart, later, copy_history=False)
    return mart.read("active_jobs").select("snapshot_key", "job_id", "start_execution_date", "job_duration")


# History copies and baselines ---------------------------------------------------------

def active_step_history(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF) -> DataFrame:
    """Every succeeded step row of every running, monitored job."""
    return _frames(spark, source_dir, as_of).step_history.select(
        "job_instance_id", "job_id", "job_step_id", "job_step_name", "run_status", "start_date",
        "end_date", "run_duration")


def active_job_history(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF) -> DataFrame:
    """Every succeeded run-outcome row of every running, monitored job."""
    return _frames(spark, source_dir, as_of).job_history.select(
        "job_instance_id", "job_id", "run_status", "start_date", "duration", "end_date")


def active_history_all(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF) -> DataFrame:
    """Succeeded step and outcome rows of every running job, exclusions not applied."""
    return _frames(spark, source_dir, as_of).history_all.select(
        "job_instance_id", "job_id", "job_step_id", "job_step_name", "run_status", "start_date",
        "run_duration", "end_date")


def job_baseline(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF) -> DataFrame:
    """Per running job and precision: count, total and integer mean of succeeded runs."""
    base = _frames(spark, source_dir, as_of).job_base
    return history.precision_rows(base, history.BASELINE_COLUMNS, ["job_id", "job_execution_count"]).select(
        "job_id", "duration_precision", "job_execution_count", "total_duration", "average_duration")


def step_baseline(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF) -> DataFrame:
    """Per running job, step and precision: count, total and integer mean of succeeded steps."""
    base = _frames(spark, source_dir, as_of).step_base
    rows = history.precision_rows(base, history.BASELINE_COLUMNS,
                                  ["job_id", "job_step_id", "job_execution_count"])
    return rows.select("job_id", "job_step_id", "duration_precision", "job_execution_count",
                       "total_duration", "average_duration")


def baseline_incremental_load(spark: SparkSession, source_dir: str, first_until: str = "2026-11-29 00:00:00",
                              store_root: str | None = None) -> DataFrame:
    """Stored duration baselines of all jobs and steps after two loads, the second adding only what the first left.

    The first load takes the history that ended by ``first_until``, the second
    all there is. Step 0 is the whole run. ``added_count`` tells how many rows
    the last load added.
    """
    store = HistoryStore(spark, store_root or fresh_location(spark, "baselines"))
    raw = SchedulerTables(spark, source_dir).raw_history
    store.load(raw, until=first_until)
    return history.stored_baseline(store.totals(store.load(raw)))


def history_today(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF) -> DataFrame:
    """Succeeded history rows of running jobs that started after midnight of the snapshot day."""
    return history.history_today(_frames(spark, source_dir, as_of).history_all, as_of)


def step_duration_audit(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF) -> DataFrame:
    """Step rows of running jobs, newest first, stored duration beside recomputed seconds."""
    return history.step_duration_audit(_frames(spark, source_dir, as_of).step_history)


def history_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Packed history decoded into typed intervals, one row per instance and precision."""
    clean = SchedulerTables(spark, source_dir).history
    rows = history.precision_rows(
        clean, {"run_duration": ("run_duration", "run_duration_minute")},
        ["instance_id", "job_id", "step_id", "step_name", "run_status", "start_date", "end_date"])
    return rows.select("instance_id", "duration_precision", "job_id", "step_id", "step_name",
                       "run_status", "start_date", "run_duration", "end_date")


# Forecasts ----------------------------------------------------------------------

def completed_steps(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF) -> DataFrame:
    """Per running job and precision: summed duration and last step of the current run's successes."""
    done = _frames(spark, source_dir, as_of).completed
    rows = history.precision_rows(
        done, {"steps_completed_duration": ("completed_second", "completed_minute")},
        ["job_id", "last_step_completed"])
    return rows.select("job_id", "duration_precision", "steps_completed_duration", "last_step_completed")


def remaining_duration(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF) -> DataFrame:
    """Per running job and precision: summed step means above the last executed step."""
    left = _frames(spark, source_dir, as_of).remaining
    rows = history.precision_rows(
        left, {"average_remaining_duration": ("remaining_second", "remaining_minute")}, ["job_id"])
    return rows.select("job_id", "duration_precision", "average_remaining_duration")


def completion_estimate(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF) -> DataFrame:
    """Every running, monitored job with elapsed time, progress, remaining time and estimated end."""
    est = _frames(spark, source_dir, as_of).estimate.withColumn(
        "job_average_duration", F.lit(None).cast("long"))
    rows = history.precision_rows(
        est, forecast.ESTIMATE_COLUMNS,
        ["job_id", "job_key", "start_execution_date", "last_executed_step_id", "job_duration",
         "job_average_duration", "last_step_completed"])
    return _select(rows, "job_id string, duration_precision string, job_key bigint, "
                         "start_execution_date timestamp_ntz, last_executed_step_id int, job_duration bigint, "
                         "job_average_duration bigint, steps_completed_duration bigint, "
                         "last_step_completed int, average_remaining_duration bigint, "
                         "estimated_completion_date timestamp_ntz")


def job_average_attach(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF) -> DataFrame:
    """Each running job with its mean succeeded run duration, NULL without any."""
    f = _frames(spark, source_dir, as_of)
    rows = forecast.job_average_attach(f.active, f.job_base)
    return rows.select("job_id", "start_execution_date", "job_duration", "job_average_duration",
                       "job_execution_count")


def long_running_jobs(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF, factor: float = 1.0,
                      min_runs: int = 1, mart_root: str | None = None) -> DataFrame:
    """Stored alerts for running jobs that have run longer than ``factor`` times their mean succeeded run.

    They are stored under the key of the mart's snapshot of ``as_of``, which is captured if the mart lacks it.
    """
    mart = _fresh_mart(spark, mart_root, "alert-mart")
    key = mart.key_at(as_of)
    if key is None:
        key = capture.capture_snapshot(SchedulerTables(spark, source_dir), mart, as_of, copy_history=False)
    mart_jobs.store_overrun_alerts(mart, key, key, factor, min_runs)
    return mart.read("long_running_alerts", key, key).select("job_id", "start_execution_date", "job_duration", "average_duration",
                       "job_execution_count", "overrun_seconds")


def step_completion_estimate(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF) -> DataFrame:
    """Predicted end of each remaining step of every running, monitored job."""
    return _frames(spark, source_dir, as_of).step_estimates.select(
        "job_id", "job_step_id", "average_duration", "predicted_end")


def step_overrun_alerts(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF) -> DataFrame:
    """Running, monitored jobs whose current step has run longer than it usually does."""
    f = _frames(spark, source_dir, as_of)
    return forecast.step_overrun_alerts(f.active, f.run_steps, f.step_base, as_of).select(
        "job_id", "job_step_id", "step_started", "step_elapsed", "average_duration", "overrun_seconds")


def completion_estimate_adjusted(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF) -> DataFrame:
    """Job estimate that counts time already spent in the current step."""
    f = _frames(spark, source_dir, as_of)
    return forecast.completion_estimate_adjusted(f.active, f.step_estimates).select(
        "job_id", "adjusted_completion_date")


# Catalog and schedule -----------------------------------------------------------

# Name prefixes of the business-unit jobs the lookup lists by default.
LOOKUP_PREFIXES = ("Finance - ", "Sales - ", "Billing - ", "Payroll - ")


def job_lookup(spark: SparkSession, source_dir: str, prefixes=LOOKUP_PREFIXES,
               name: str | None = None) -> DataFrame:
    """Catalog jobs whose name equals ``name`` or starts with one of ``prefixes``, compared exactly.

    Without a name and without prefixes, every job.
    """
    catalog = dimension.catalog_ids(SchedulerTables(spark, source_dir).catalog)
    if name is not None:
        cond = F.col("name") == name
    else:
        cond = F.lit(not prefixes)
        for p in prefixes:
            cond = cond | F.col("name").startswith(p)
    return catalog.filter(cond).select("job_id", "name", "enabled", "date_created", "date_modified",
                                       "version_number")


def job_step_list(spark: SparkSession, source_dir: str, job_id: str | None = None) -> DataFrame:
    """Step definitions of one job, or of the jobs running now."""
    t = SchedulerTables(spark, source_dir)
    steps = t.steps.withColumn("job_id", norm_id("job_id"))
    if job_id is not None:
        steps = steps.filter(F.col("job_id") == job_id.lower())
    else:
        steps = steps.join(activity.running_jobs(t.activity, t.sessions).select("job_id").distinct(), "job_id", "left_semi")
    return steps.select(
        "job_id", "step_id", "step_name", "subsystem", "database_name", "on_success_action",
        "on_fail_action", "retry_attempts")


def upcoming_runs(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF,
                  horizon_seconds: int = 3600) -> DataFrame:
    """Jobs of the current session due to start within the horizon, with their typical length."""
    t = SchedulerTables(spark, source_dir)
    now = ts_lit(as_of)
    top = t.sessions.agg(F.max("session_id").alias("session_id"))
    due = (t.activity.join(F.broadcast(top), "session_id")
           .filter((F.col("next_scheduled_run_date") > now)
                   & (F.col("next_scheduled_run_date") <= add_seconds(now, horizon_seconds)))
           .withColumn("job_id", norm_id("job_id")))
    runs = history.active_job_history(t.typed_history, due)
    base = history.job_baseline(runs).select("job_id", F.col("average_second").alias("average_duration"))
    names = dimension.catalog_ids(t.catalog).select("job_id", "name")
    rows = due.join(names, "job_id", "left").join(base, "job_id", "left")
    return rows.select("job_id", "name", "next_scheduled_run_date", "average_duration",
                       add_seconds("next_scheduled_run_date", "average_duration").alias("expected_end"))


# History analytics ----------------------------------------------------------------

def job_run_reconstruction(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per finished run with the counts and outcome of its step rows."""
    return runs.reconstruct_runs(SchedulerTables(spark, source_dir).history)


def historical_overrun_runs(spark: SparkSession, source_dir: str, factor: float = 2.0,
                            min_prior: int = 5) -> DataFrame:
    """Succeeded runs far longer than the mean of the job's earlier succeeded runs."""
    history = SchedulerTables(spark, source_dir).history_where((F.col("step_id") == 0) & (F.col("run_status") == 1))
    return runs.historical_overruns(history, factor, min_prior)


def slow_run_causes(spark: SparkSession, source_dir: str, factor: float = 2.0, min_prior: int = 5) -> DataFrame:
    """For each run that took far longer than usual, the step that lost the most time."""
    steps = instances_once(SchedulerTables(spark, source_dir).raw_history.filter(F.col("step_id") > 0))
    return runs.slow_run_causes(steps, checkpointed(historical_overrun_runs(spark, source_dir, factor, min_prior)))


def baseline_by_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duration baselines of all jobs and steps, split by the job's version at the time."""
    t = SchedulerTables(spark, source_dir)
    return profiles.baseline_by_version(t.history_where(F.col("run_status") == 1), t.read("job_versions"), t.catalog)


def job_step_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every catalogued job's steps in their definition, with how long each usually takes."""
    t = SchedulerTables(spark, source_dir)
    steps = t.history_where((F.col("step_id") > 0) & (F.col("run_status") == 1)).withColumnRenamed("step_id", "job_step_id")
    return profiles.job_step_profile(t.catalog, t.steps, history.step_baseline(steps))


def missed_start_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scheduled starts that fell due while the feed was watching, with their delay, and those that never happened."""
    return feed.missed_starts(SchedulerTables(spark, source_dir).polls)


def snapshot_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per hour: extracts that the poll feed skipped, delivered late or delivered twice."""
    return feed.snapshot_gaps(SchedulerTables(spark, source_dir).read("poll_deliveries"))


def job_concurrency_by_minute(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF,
                              first_minute: str | None = None) -> DataFrame:
    """Distinct jobs running at each minute from midnight of the day before ``as_of`` up to it."""
    t = SchedulerTables(spark, source_dir)
    now = ts_lit(as_of)
    if first_minute is None:
        first = F.timestamp_add("DAY", F.lit(-1), now.cast("date").cast("timestamp_ntz"))
    else:
        first = ts_lit(first_minute)
    last = F.timestamp_add("MINUTE", F.lit(-1), now)
    finished = runs.outcome_runs(t.history_where(F.col("step_id") == 0)).select(
        "job_id", F.col("run_start").alias("start"), F.col("run_end").alias("end"))
    running = activity.running_jobs(t.activity, t.sessions).select(
        "job_id", F.col("start_execution_date").alias("start"), now.alias("end"))
    return runs.concurrency_by_minute(finished.unionByName(running), first, last)


def job_failure_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per job: runs, successes, failures, cancellations, failure rate and last failure."""
    return reliability.job_failure_summary(SchedulerTables(spark, source_dir).history_where(F.col("step_id") == 0))


def daily_duration_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per job and day: count, mean and longest succeeded run."""
    return reliability.daily_duration_trend(SchedulerTables(spark, source_dir).history_where((F.col("step_id") == 0) & (F.col("run_status") == 1)))


def baseline_trailing_window(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF,
                             days: int = 30) -> DataFrame:
    """Per running, monitored job: the recent run baseline beside the all-history one."""
    t = SchedulerTables(spark, source_dir)
    monitored = activity.monitored_jobs(t.activity, t.sessions, t.excluded)
    return reliability.trailing_baseline(t.history_where((F.col("step_id") == 0) & (F.col("run_status") == 1)), monitored, as_of, days)


def step_rename_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Step names in history that differ from the current step definitions."""
    t = SchedulerTables(spark, source_dir)
    return reliability.step_rename_audit(t.history_where(F.col("step_id") > 0), t.steps)


def uncatalogued_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Jobs in history or activity that the catalog lacks."""
    t = SchedulerTables(spark, source_dir)
    return reliability.uncatalogued_jobs(t.history, t.activity, t.sessions, t.catalog)


def step_failure_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per job step: attempts, failures, retries and the latest failure with its error."""
    return reliability.step_failure_hotspots(SchedulerTables(spark, source_dir).history_where(F.col("step_id") > 0))


def job_duration_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per job: approximate median and tail succeeded run durations."""
    return reliability.job_duration_percentiles(SchedulerTables(spark, source_dir).history_where((F.col("step_id") == 0) & (F.col("run_status") == 1)))


def step_duration_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per job step: approximate median and tail succeeded step durations."""
    return reliability.step_duration_percentiles(
        SchedulerTables(spark, source_dir).history_where((F.col("step_id") > 0) & (F.col("run_status") == 1)))


# Snapshot series ------------------------------------------------------------------

def _fresh_mart(spark: SparkSession, mart_root: str | None, label: str) -> Mart:
    return Mart(spark, mart_root or fresh_location(spark, label))


def snapshot_stream_capture(spark: SparkSession, source_dir: str, mart_root: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Capture every accepted poll of the feed into a mart and return the stored running jobs.

    Runs the poll stream until the polls present now are processed. Without
    ``mart_root`` a new mart is made under the shared folder.
    """
    mart = _fresh_mart(spark, mart_root, "poll-mart")
    query = plans_series.start_snapshot_stream(SchedulerTables(spark, source_dir), mart, source_dir,
                                               checkpoint or f"{mart.root}/_stream_checkpoint",
                                               available_now=True)
    query.awaitTermination()
    return plans_series.stored_series(mart)


def snapshot_backfill_series(spark: SparkSession, source_dir: str, first: str = "2026-11-30 01:41:00",
                             count: int = 60, every_seconds: int = 60,
                             mart_root: str | None = None) -> DataFrame:
    """Rebuild and store the snapshots of a once-a-minute capture over a past hour."""
    mart = _fresh_mart(spark, mart_root, "backfill-mart")
    ticks = plans_series.backfill_series(SchedulerTables(spark, source_dir), mart, first, count, every_seconds)
    keys = [k for k, _ in ticks]
    heads = mart.read("snapshots", keys[0], keys[-1]).select("snapshot_key", F.col("created_date").alias("as_of"))
    return mart.read("active_jobs", keys[0], keys[-1]).join(heads, "snapshot_key").select(
        "snapshot_key", "as_of", "job_id", "job_key", "start_execution_date", "last_executed_step_id",
        "job_duration", "steps_completed_duration", "last_step_completed", "average_remaining_duration",
        "estimated_completion_date")


def estimate_backtest(spark: SparkSession, source_dir: str, first: str = "2026-11-30 01:41:00",
                      count: int = 60, every_seconds: int = 60) -> DataFrame:
    """Backfilled estimates scored against the actual end of each run that has finished."""
    rows = snapshot_backfill_series(spark, source_dir, first, count, every_seconds)
    finished = runs.outcome_runs(SchedulerTables(spark, source_dir).history_where(F.col("step_id") == 0)).select(
        "job_id", F.col("run_start").alias("start_execution_date"), F.col("run_end").alias("actual_end"))
    scored = rows.join(finished, ["job_id", "start_execution_date"])
    return scored.select("snapshot_key", "job_id", "estimated_completion_date", "actual_end",
                         seconds_between("actual_end", "estimated_completion_date").alias("error_seconds"))


# Stored captures --------------------------------------------------------------------

def capture_snapshot(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF,
                     mart_root: str | None = None) -> DataFrame:
    """Run one full capture into a mart (new under the shared folder by default); return its running jobs."""
    mart = _fresh_mart(spark, mart_root, "capture-mart")
    key = capture.capture_snapshot(SchedulerTables(spark, source_dir), mart, as_of)
    return mart.read("active_jobs", key, key).select(*schemas.ACTIVE_JOBS.fieldNames())


def capture_snapshot_basic(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF,
                           mart_root: str | None = None) -> DataFrame:
    """Run the simple capture; return its running rows with their current catalog name and version."""
    mart = _fresh_mart(spark, mart_root, "basic-mart")
    key = capture.capture_snapshot_basic(SchedulerTables(spark, source_dir), mart, as_of)
    names = mart.read("basic_job_catalog", key, key).select("snapshot_key", "job_id", "job_name",
                                                            "version_number")
    return (mart.read("basic_active_jobs", key, key).join(names, ["snapshot_key", "job_id"], "left")
            .select("snapshot_key", "job_id", "start_execution_date", "last_executed_step_id",
                    "stop_execution_date", "job_name", "version_number"))


def snapshot_append(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF,
                    mart_root: str | None = None) -> DataFrame:
    """Store one capture's facts under key 1, store them again as a retry would, and count what is stored."""
    mart = _fresh_mart(spark, mart_root, "append-mart")
    tables = SchedulerTables(spark, source_dir)
    mart.seed_dimension(tables.job_dim)
    key = mart.highest_key() + 1
    capture.write_capture_facts(tables, mart, as_of, key)
    capture.write_capture_facts(tables, mart, as_of, key)
    return mart.row_counts(schemas.FACT_TABLES, key)


def constraint_audit(spark: SparkSession, source_dir: str, as_of=EXTRACT_AS_OF,
                     mart_root: str | None = None) -> DataFrame:
    """Capture once, then count violations of the mart's keys and of the source keys."""
    mart = _fresh_mart(spark, mart_root, "audit-mart")
    tables = SchedulerTables(spark, source_dir)
    key = capture.capture_snapshot(tables, mart, as_of)
    return audit.constraint_audit(mart.read("active_jobs", key, key), mart.dimension(), tables.excluded,
                                  tables.raw_history)


# Ingest ---------------------------------------------------------------------------------

def _target(spark: SparkSession, target: str | None, label: str) -> str:
    return target or fresh_location(spark, label)


def history_ingest(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load raw history into a clean table and a quarantine; return the clean table."""
    return ingest.history_ingest(spark, source_dir, _target(spark, target, "history-ingest"))


def activity_ingest(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load activity with each row's run state; return the stored table."""
    return ingest.activity_ingest(spark, source_dir, _target(spark, target, "activity-ingest"))


def catalog_ingest(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load catalog and step definitions; return the catalog with step counts."""
    return ingest.catalog_ingest(spark, source_dir, _target(spark, target, "catalog-ingest"))


# Streams ---------------------------------------------------------------------------------

def _stream_until_caught_up(query) -> None:
    query.awaitTermination()


def poll_running_counts_stream(spark: SparkSession, source_dir: str, sink: str | None = None) -> DataFrame:
    """Per accepted poll: monitored running jobs and the longest elapsed time."""
    sink = _target(spark, sink, "poll-counts")
    tables = SchedulerTables(spark, source_dir)
    _stream_until_caught_up(polls.start_running_counts(spark, source_dir, tables.excluded, sink,
                                                       f"{sink}/_checkpoint", available_now=True))
    return polls.read_output(spark, f"{sink}/counts",
                             "captured_at timestamp_ntz, running_jobs bigint, longest_duration bigint")


def long_running_alert_stream(spark: SparkSession, source_dir: str, sink: str | None = None) -> DataFrame:
    """One alert per run, when a polled running job first runs longer than its mean succeeded run."""
    sink = _target(spark, sink, "overrun-alerts")
    tables = SchedulerTables(spark, source_dir)
    _stream_until_caught_up(polls.start_long_running_alerts(spark, source_dir, tables, sink,
                                                            f"{sink}/_checkpoint", available_now=True))
    return polls.read_output(spark, f"{sink}/alerts", polls.ALERT_SCHEMA)


def job_state_change_stream(spark: SparkSession, source_dir: str, sink: str | None = None) -> DataFrame:
    """Run started, step advanced and run stopped events from the poll feed."""
    sink = _target(spark, sink, "state-changes")
    _stream_until_caught_up(polls.start_state_changes(spark, source_dir, sink, f"{sink}/_checkpoint",
                                                      available_now=True))
    return polls.read_output(spark, f"{sink}/events", polls.EVENT_SCHEMA)


def history_stream_ingest(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Ingest history files as a stream into a clean table and a quarantine; return the clean table."""
    target = _target(spark, target, "history-stream")
    _stream_until_caught_up(stream_history.start_history_stream(spark, source_dir, target,
                                                                f"{target}/_checkpoint", available_now=True))
    return spark.read.parquet(f"{target}/history")


# Learned predictors ------------------------------------------------------------------------

def _succeeded_runs(tables: SchedulerTables) -> DataFrame:
    return (runs.outcome_runs(tables.history_where((F.col("step_id") == 0) & (F.col("run_status") == 1)))
            .select("run_instance_id", "job_id", "run_start", "duration"))


def run_duration_model(spark: SparkSession, source_dir: str, split: str = "2026-11-16 00:00:00") -> DataFrame:
    """Learn per-job run lengths from runs before ``split``; predict each succeeded run from then on."""
    all_runs = _succeeded_runs(SchedulerTables(spark, source_dir))
    train = all_runs.filter(F.col("run_start") < ts_lit(split))
    test = all_runs.filter(F.col("run_start") >= ts_lit(split))
    return models.predict_run_duration(models.fit_run_duration(train), test, train)


def _finished_series(tables: SchedulerTables, history: DataFrame, ticks, every_seconds: int) -> DataFrame:
    """Backfilled series rows at ``ticks`` for runs that have an outcome row, with their actual end."""
    active, seen = plans_series.backfill_frames(tables, ticks, every_seconds, history)
    active = checkpointed(active)
    rows = series_ops.series_estimates(active, history, ticks, seen)
    finished = runs.outcome_runs(tables.history_where(F.col("step_id") == 0)).select(
        "job_id", F.col("run_start").alias("start_execution_date"), F.col("run_end").alias("actual_end"))
    return rows.join(finished, ["job_id", "start_execution_date"])


def completion_time_model(spark: SparkSession, source_dir: str, train_first: str = "2026-11-01 00:00:00",
                          train_last: str = "2026-11-29 23:30:00", train_every: int = 1800,
                          test_first: str = "2026-11-30 01:41:00", test_count: int = 60,
                          test_every: int = 60) -> DataFrame:
    """Learn completion times from a half-hourly backfill and predict the ends of the test series' finished runs."""
    tables = SchedulerTables(spark, source_dir)
    history = tables.typed_history
    span = _dt.datetime.fromisoformat(train_last) - _dt.datetime.fromisoformat(train_first)
    train_ticks = plans_series.regular_ticks(train_first, int(span.total_seconds()) // train_every + 1,
                                             train_every, 1)
    model = models.fit_completion(_finished_series(tables, history, train_ticks, train_every))
    test_ticks = plans_series.regular_ticks(test_first, test_count, test_every, 1)
    test = _finished_series(tables, history, test_ticks, test_every)
    return models.predict_completion(model, test).select("snapshot_key", "job_id", "predicted_end")
