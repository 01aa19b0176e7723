"""Usual durations by job version and by defined step."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.functions import norm_id


def version_periods(versions: DataFrame) -> DataFrame:
    """Per job: from when until when which version was the highest saved one."""
    saved = versions.groupBy(norm_id("job_id").alias("job_id"), "valid_from").agg(F.max("version_number").alias("version_number"))
    in_order = Window.partitionBy("job_id").orderBy("valid_from")
    return saved.select("job_id", "valid_from", F.lead("valid_from").over(in_order).alias("valid_until"),
                        F.max("version_number").over(in_order).alias("version_number"))


def baseline_by_version(history: DataFrame, versions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count, total and integer mean of succeeded durations per job, step and the version in force at the row's start.

    Rows from before a job's first logged version have none. Step 0 is the whole
    run. Equal starts are totalled before versions are joined, as busy jobs log
    many rows a second.
    """
    starts = history.groupBy("job_id", F.col("step_id").alias("job_step_id"), "start_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("run_duration").alias("_s"))
    periods = version_periods(versions).withColumnRenamed("job_id", "_job")
    inside = (F.col("start_date") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("start_date") < F.col("valid_until")))
    totals = (starts.join(periods, (F.col("job_id") == F.col("_job")) & inside, "left").groupBy("job_id", "job_step_id", "version_number")
              .agg(F.sum("_n").alias("execution_count"), F.sum("_s").alias("total_duration")))
    current = catalog.select(norm_id("job_id").alias("job_id"), F.col("version_number").alias("_current"))
    return totals.join(current, "job_id", "left").select(
        "job_id", "job_step_id", "version_number", "execution_count", "total_duration",
        F.expr("total_duration div execution_count").alias("average_duration"),
        F.coalesce(F.col("version_number") == F.col("_current"), F.lit(False)).alias("is_current"))


def job_step_profile(catalog: DataFrame, steps: DataFrame, baseline: DataFrame) -> DataFrame:
    """Every defined step with its usual duration and its share of the job's; jobs without steps have one row.

    ``baseline`` has the count and total second of succeeded rows per job and step.
    """
    defined = steps.select(norm_id("job_id").alias("job_id"), F.col("step_id").alias("job_step_id"), "step_name", "subsystem",
                           "database_name").dropDuplicates(["job_id", "job_step_id"])
    names = catalog.select(norm_id("job_id").alias("job_id"), F.col("name").alias("job_name"))
    base = baseline.select("job_id", "job_step_id", F.col("job_execution_count").alias("execution_count"), F.col("average_second").alias("average_duration"))
    rows = names.join(defined, "job_id", "full").join(base, ["job_id", "job_step_id"], "left")
    of_job = F.sum("average_duration").over(Window.partitionBy("job_id"))
    return rows.select(
        "job_id", "job_name", "job_step_id", "step_name", "subsystem", "database_name",
        F.coalesce("execution_count", F.lit(0).cast("long")).alias("execution_count"), "average_duration",
        F.when(of_job > 0, F.col("average_duration") / of_job).alias("duration_share"))
