"""How jobs and steps behave over all of history: failures, durations, renames, strays.

Every aggregate here is a plain ``groupBy`` whose partial aggregation runs
before the shuffle, so a job that owns a large share of the history only
sends one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.functions import norm_id, ts_lit
from jobwatch.operators.activity import current_session_id

# Relative accuracy of the approximate percentiles: rank error at most runs / accuracy.
PERCENTILE_ACCURACY = 10000


def _div(a: str, b: str):
    return F.call_function("div", F.col(a), F.col(b))


def job_failure_summary(history: DataFrame) -> DataFrame:
    """Per job: outcome rows by status, the failure rate and the start of the latest failed run."""
    runs = history.filter(F.col("step_id") == 0)
    status = F.col("run_status")
    agg = runs.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(status == 1, 1)).alias("succeeded"),
        F.count(F.when(status == 0, 1)).alias("failed"),
        F.count(F.when(status == 3, 1)).alias("canceled"),
        F.max(F.when(status == 0, F.col("start_date"))).alias("last_failure_start"))
    return agg.select("job_id", "runs", "succeeded", "failed", "canceled",
                      (F.col("failed") / F.col("runs")).cast("double").alias("failure_rate"),
                      "last_failure_start")


def daily_duration_trend(history: DataFrame) -> DataFrame:
    """Per job and start day: count, total, integer mean and longest of succeeded run durations."""
    runs = history.filter((F.col("step_id") == 0) & (F.col("run_status") == 1))
    agg = runs.groupBy("job_id", F.col("start_date").cast("date").alias("run_day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("run_duration").cast("long").alias("total_duration"),
        F.max("run_duration").cast("long").alias("max_duration"))
    return agg.select("job_id", "run_day", "runs", "total_duration",
                      _div("total_duration", "runs").alias("average_duration"), "max_duration")


def trailing_baseline(history: DataFrame, jobs: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per job in ``jobs``: all-history succeeded-run count and mean beside those of the last ``days`` days."""
    runs = (history.filter((F.col("step_id") == 0) & (F.col("run_status") == 1))
            .join(jobs.select("job_id").distinct(), "job_id", "left_semi"))
    since = F.timestamp_add("DAY", F.lit(-days), ts_lit(as_of))
    recent = F.col("start_date") >= since
    agg = runs.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("all_count"),
        F.sum("run_duration").cast("long").alias("_all_total"),
        F.count(F.when(recent, 1)).alias("recent_count"),
        F.sum(F.when(recent, F.col("run_duration"))).cast("long").alias("_recent_total"))
    return agg.select(
        "job_id", "all_count", _div("_all_total", "all_count").alias("all_average"), "recent_count",
        F.when(F.col("recent_count") > 0, _div("_recent_total", "recent_count")).alias("recent_average"))


def step_failure_hotspots(history: DataFrame) -> DataFrame:
    """Per job step with a failed or retried attempt: attempts, failures, retries and the latest failure."""
    steps = history.filter(F.col("step_id") > 0)
    status = F.col("run_status")
    latest_failure = F.max(F.when(status == 0, F.struct(
        F.col("start_date").alias("start"), F.col("instance_id").alias("instance"),
        F.col("sql_message_id").alias("error"))))
    agg = steps.groupBy("job_id", "step_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(status == 0, 1)).alias("failed"),
        F.count(F.when(status == 2, 1)).alias("retried"),
        latest_failure.alias("_last"))
    return (agg.filter((F.col("failed") > 0) | (F.col("retried") > 0))
            .select("job_id", "step_id", "attempts", "failed", "retried",
                    F.col("_last.start").alias("last_failure_start"),
                    F.col("_last.error").alias("last_error")))


def _percentiles(rows: DataFrame, keys: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    probs = list(quantiles.values())
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx(value, probs, PERCENTILE_ACCURACY).alias("_p"))
    return agg.select(*keys, "runs",
                      *[F.col("_p")[i].cast("long").alias(name) for i, name in enumerate(quantiles)])


def job_duration_percentiles(history: DataFrame) -> DataFrame:
    """Per job: approximate p50, p90 and p95 of succeeded run durations, each an observed duration."""
    runs = history.filter((F.col("step_id") == 0) & (F.col("run_status") == 1))
    return _percentiles(runs, ["job_id"], "run_duration", {"p50": 0.5, "p90": 0.9, "p95": 0.95})


def step_duration_percentiles(history: DataFrame) -> DataFrame:
    """Per job step: approximate p50 and p95 of succeeded step durations."""
    steps = history.filter((F.col("step_id") > 0) & (F.col("run_status") == 1))
    return _percentiles(steps, ["job_id", "step_id"], "run_duration", {"p50": 0.5, "p95": 0.95})


def step_definitions(steps: DataFrame) -> DataFrame:
    """Step definitions with lower-case ids, one row per (job, step): repeated rows are copies."""
    return (steps.withColumn("job_id", norm_id("job_id")).dropDuplicates(["job_id", "step_id"]))


def step_rename_audit(history: DataFrame, steps: DataFrame) -> DataFrame:
    """Step names in history that differ from the current definition, or whose step is no longer defined."""
    seen = history.filter(F.col("step_id") > 0).groupBy(
        "job_id", "step_id", F.col("step_name").alias("history_name")).agg(
        F.count(F.lit(1)).alias("history_rows"), F.max("start_date").alias("last_seen"))
    current = step_definitions(steps).select("job_id", "step_id", F.col("step_name").alias("current_name"))
    rows = seen.join(current, ["job_id", "step_id"], "left")
    differs = F.col("current_name").isNull() | ~F.col("history_name").eqNullSafe(F.col("current_name"))
    return rows.filter(differs).select("job_id", "step_id", "history_name", "current_name",
                                       "history_rows", "last_seen")


def uncatalogued_jobs(history: DataFrame, activity: DataFrame, sessions: DataFrame,
                      catalog: DataFrame) -> DataFrame:
    """Jobs in history or activity that the catalog lacks, with their history and current state."""
    hist = history.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("history_rows"), F.max("start_date").alias("last_history_start"))
    acts = activity.select("session_id", norm_id("job_id").alias("job_id"),
                           "start_execution_date", "stop_execution_date")
    current = (acts.join(F.broadcast(current_session_id(sessions)), "session_id")
               .groupBy("job_id").agg(
                   F.lit(True).alias("in_current_session"),
                   F.max(F.col("start_execution_date").isNotNull()
                         & F.col("stop_execution_date").isNull()).alias("running_now")))
    ids = hist.select("job_id").unionByName(acts.select("job_id")).distinct()
    known = catalog.select(norm_id("job_id").alias("job_id"))
    rows = (ids.join(known, "job_id", "left_anti").join(hist, "job_id", "left")
            .join(current, "job_id", "left"))
    return rows.select(
        "job_id", F.coalesce("history_rows", F.lit(0)).cast("long").alias("history_rows"),
        "last_history_start",
        F.coalesce("in_current_session", F.lit(False)).alias("in_current_session"),
        F.coalesce("running_now", F.lit(False)).alias("running_now"))
