"""Reports over the stored mart: latest snapshot, per-snapshot summary, slices, timelines.

Fact tables are partitioned by ``snapshot_key``; every report filters on it
first, so only the needed ``snapshot_key=`` folders are listed and read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The header with the highest key, whatever its time: a top-1 report."""
    return snapshots.orderBy(F.col("snapshot_key").desc()).limit(1).select("snapshot_key", "created_date")


def snapshot_summary(snapshots: DataFrame, active_jobs: DataFrame) -> DataFrame:
    """Per header: running jobs (0 when idle), longest elapsed time and latest estimate."""
    per = active_jobs.groupBy("snapshot_key").agg(
        F.count(F.lit(1)).alias("running_jobs"), F.max("job_duration").alias("longest_duration"),
        F.max("estimated_completion_date").alias("latest_estimate"))
    return (snapshots.join(per, "snapshot_key", "left")
            .select("snapshot_key", "created_date",
                    F.coalesce("running_jobs", F.lit(0)).cast("long").alias("running_jobs"),
                    "longest_duration", "latest_estimate"))


def snapshot_slice(fact: DataFrame, first_key: int, last_key: int | None = None, job_key=None,
                   label: str | None = None) -> DataFrame:
    """Rows of a fact table for one snapshot or an inclusive key range, optionally one job, with a label."""
    last_key = first_key if last_key is None else last_key
    rows = fact.filter(F.col("snapshot_key").between(first_key, last_key))
    if job_key is not None:
        key = job_key if isinstance(job_key, F.Column) else F.lit(job_key)
        rows = rows.filter(F.col("job_key") == key)
    if label is not None:
        rows = rows.withColumn("label", F.lit(label))
    return rows


def active_jobs_report(active_jobs: DataFrame, jobs: DataFrame, snapshot_key) -> DataFrame:
    """One snapshot's running jobs that the dimension knows, with their stored name."""
    rows = active_jobs.filter(F.col("snapshot_key") == snapshot_key)
    return rows.join(jobs.select("job_key", "job_name"), "job_key").select(
        "snapshot_key", "job_key", "job_name", "start_execution_date", "last_executed_step_id",
        "last_executed_step_date", "next_scheduled_run_date", "job_duration")


def job_progress_timeline(active_jobs: DataFrame, snapshots: DataFrame, jobs: DataFrame, job_key,
                          first_key: int | None = None, last_key: int | None = None) -> DataFrame:
    """One job across a snapshot range: elapsed, progress, remaining time and estimate as stored."""
    rows = active_jobs.filter(F.col("job_key") == job_key)
    if first_key is not None:
        rows = rows.filter(F.col("snapshot_key") >= first_key)
    if last_key is not None:
        rows = rows.filter(F.col("snapshot_key") <= last_key)
    return (rows.join(snapshots.select("snapshot_key", "created_date"), "snapshot_key")
            .join(jobs.select("job_key", "job_name"), "job_key", "left")
            .select("snapshot_key", "created_date", "job_name", "last_executed_step_id", "job_duration",
                    "steps_completed_duration", "average_remaining_duration", "estimated_completion_date"))


def most_followed_job(active_jobs: DataFrame) -> DataFrame:
    """One row: the job key present in the most snapshots, ties to the smallest key."""
    per = (active_jobs.filter(F.col("job_key").isNotNull()).select("snapshot_key", "job_key").distinct()
           .groupBy("job_key").agg(F.count(F.lit(1)).alias("_n")))
    return per.orderBy(F.col("_n").desc(), F.col("job_key")).limit(1).select("job_key")


def overrun_alert_report(alerts: DataFrame, latest: DataFrame, jobs: DataFrame) -> DataFrame:
    """One row per run with alerts; ``latest`` has the running jobs of the newest snapshot."""
    run = ["job_id", "start_execution_date"]
    runs = alerts.groupBy(*run).agg(
        F.min("snapshot_key").alias("first_alert_key"), F.max("snapshot_key").alias("last_alert_key"),
        F.count(F.lit(1)).alias("alert_count"), F.max("overrun_seconds").alias("max_overrun_seconds"))
    still = latest.select(*run).distinct().withColumn("still_running", F.lit(True))
    return (runs.join(jobs.select("job_id", "job_name"), "job_id", "left").join(still, run, "left")
            .select(*run, "job_name", "first_alert_key", "last_alert_key", "alert_count", "max_overrun_seconds",
                    F.coalesce("still_running", F.lit(False)).alias("still_running")))


def history_ranges(rows: DataFrame, active_jobs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each stored history row with the ranges of snapshots that hold it.

    A snapshot holds the rows of its jobs that had ended when it was taken. A
    job's snapshots fall into unbroken ranges; of each, a row is held from the
    first snapshot that could see it.
    """
    in_order = Window.partitionBy("job_id").orderBy("snapshot_key")
    listed = active_jobs.select("snapshot_key", "job_id", "job_key").join(snapshots, "snapshot_key")
    ranges = (listed.withColumn("_range", F.col("snapshot_key") - F.row_number().over(in_order)).groupBy("job_id", "_range").agg(
        F.min("snapshot_key").alias("_first"), F.max("snapshot_key").alias("last_snapshot_key"), F.max("job_key").alias("job_key"),
        F.min("created_date").alias("_from"), F.max("created_date").alias("_until")))
    held = rows.join(ranges, "job_id").filter(F.col("end_date") <= F.col("_until"))
    return held.select(
        "job_instance_id", F.when(F.col("end_date") <= F.col("_from"), F.col("_first")).otherwise(F.col("visible_key")).alias("first_snapshot_key"),
        "last_snapshot_key", "job_id", "job_key", "job_step_id", "job_step_name", "run_status", "start_date", "run_duration", "end_date")
