"""Copies of the run history of running jobs, and the duration baselines built on them.

Each frame keeps both duration precisions side by side: ``*_second`` uses the
full packed seconds, ``*_minute`` drops the seconds term as the mart always
stored it. ``precision_rows`` turns such a frame into one row per precision.
Means are integer means (``total div count``), as the mart keeps them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobwatch.functions import number_rows, seconds_between, ts_lit
from jobwatch.sources.tables import distinct_instances

PRECISIONS = ("second", "minute")


def _div(a: str | Column, b: str | Column) -> Column:
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.call_function("div", a, b)


def precision_rows(df: DataFrame, columns: dict[str, tuple[str, str]], keep: list[str]) -> DataFrame:
    """One row per precision: ``columns`` maps an output name to its (second, minute) inputs."""
    variants = [
        F.struct(F.lit(p).alias("duration_precision"),
                 *[F.col(pair[i]).alias(name) for name, pair in columns.items()])
        for i, p in enumerate(PRECISIONS)
    ]
    return (df.select(*keep, F.explode(F.array(*variants)).alias("_p"))
            .select(*keep, "_p.*"))


def history_of(history: DataFrame, jobs: DataFrame, condition: str) -> DataFrame:
    """Chosen history rows of the jobs in ``jobs`` (lower-case ``job_id``); each instance once.

    ``history`` may still hold repeated copies. Rows are chosen before copies
    are removed, so the condition reaches the scan and only chosen rows are shuffled.
    """
    return distinct_instances(history.filter(condition).join(jobs.select("job_id").distinct(), "job_id", "left_semi"))


def active_step_history(history: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every succeeded step row of the given jobs, with no time bound."""
    rows = history_of(history, jobs, "step_id > 0 AND run_status = 1")
    return rows.select(
        "job_id", F.col("instance_id").alias("job_instance_id"), F.col("step_id").alias("job_step_id"),
        F.col("step_name").alias("job_step_name"), "run_status", "start_date", "end_date",
        "run_duration", "run_duration_minute")


def active_job_history(history: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every succeeded run-outcome row of the given jobs."""
    rows = history_of(history, jobs, "step_id = 0 AND run_status = 1")
    return rows.select(
        "job_id", F.col("instance_id").alias("job_instance_id"), "run_status", "start_date",
        F.col("run_duration").alias("duration"), F.col("run_duration_minute").alias("duration_minute"),
        "end_date")


def active_history_all(history: DataFrame, jobs: DataFrame) -> DataFrame:
    """Succeeded step and outcome rows together, as the simple capture copies them."""
    rows = history_of(history, jobs, "run_status = 1")
    return rows.select(
        "job_id", F.col("instance_id").alias("job_instance_id"), F.col("step_id").alias("job_step_id"),
        F.col("step_name").alias("job_step_name"), "run_status", "start_date", "run_duration",
        "end_date")


def _baseline(df: DataFrame, keys: list[str], second: str, minute: str) -> DataFrame:
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("job_execution_count"),
        F.sum(second).cast("long").alias("total_second"),
        F.sum(minute).cast("long").alias("total_minute"))
    return (agg.withColumn("average_second", _div("total_second", "job_execution_count"))
            .withColumn("average_minute", _div("total_minute", "job_execution_count")))


def job_baseline(job_history: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per job: count, totals and integer means of succeeded run durations, both precisions."""
    return _baseline(job_history, keys or ["job_id"], "duration", "duration_minute")


def step_baseline(step_history: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per job and step number: the same over succeeded step rows of every run."""
    return _baseline(step_history, (keys or ["job_id"]) + ["job_step_id"], "run_duration",
                     "run_duration_minute")


BASELINE_COLUMNS = {
    "total_duration": ("total_second", "total_minute"),
    "average_duration": ("average_second", "average_minute"),
}


def stored_baseline(totals: DataFrame) -> DataFrame:
    """Totals of a history store with their integer mean."""
    return totals.select("job_id", "job_step_id", "execution_count", "total_duration",
                         _div("total_duration", "execution_count").alias("average_duration"), "added_count")


def history_today(history_all: DataFrame, as_of) -> DataFrame:
    """Rows that started strictly after midnight of the snapshot day; no upper bound."""
    midnight = ts_lit(as_of).cast("date").cast("timestamp_ntz")
    return history_all.filter(F.col("start_date") > midnight).select(
        "job_instance_id", "job_id", "job_step_id", "start_date", "run_duration")


def step_duration_audit(step_history: DataFrame) -> DataFrame:
    """Step rows with the stored (minute) duration beside seconds recomputed from start and end."""
    rows = step_history.select(
        "job_instance_id", "job_id", "job_step_id", "start_date", "end_date",
        F.col("run_duration_minute").alias("stored_duration"),
        seconds_between("start_date", "end_date").alias("seconds_duration"))
    rows = rows.withColumn("lost_seconds", F.col("seconds_duration") - F.col("stored_duration"))
    ordered = number_rows(rows, [F.col("start_date").desc(), F.col("job_instance_id").desc()],
                          "row_order")
    return ordered.select("row_order", "job_instance_id", "job_id", "job_step_id", "start_date",
                          "end_date", "stored_duration", "seconds_duration", "lost_seconds")
