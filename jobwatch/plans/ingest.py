"""Batch loads of the scheduler tables into conformed, stored tables.

Each load reads with the table's explicit schema, conforms ids and types,
writes the result to the given location and returns the stored table as
read back, so what a caller sees is exactly what was committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch.operators import activity
from jobwatch.operators.reliability import step_definitions
from jobwatch.sources.tables import SchedulerTables, instances_once, quarantined_history

CLEAN_HISTORY_COLUMNS = ["instance_id", "job_id", "step_id", "step_name", "run_status", "start_date",
                         "run_duration", "end_date", "message"]


def history_ingest(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Store the clean history (``<target>/history``) and the corrupt rows (``<target>/quarantine``).

    Clean: one row per instance with a valid packed date and time. Quarantine:
    each other instance once, as read.
    """
    tables = SchedulerTables(spark, source_dir)
    raw = tables.raw_history
    clean = instances_once(raw).select(*CLEAN_HISTORY_COLUMNS)
    clean.write.mode("overwrite").parquet(f"{target}/history")
    quarantined_history(raw).write.mode("overwrite").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/history")


def activity_ingest(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Store every activity row with its run state (``<target>/activity``)."""
    tables = SchedulerTables(spark, source_dir)
    states = activity.activity_states(tables.activity, tables.sessions)
    states.write.mode("overwrite").parquet(f"{target}/activity")
    return spark.read.parquet(f"{target}/activity")


def catalog_ingest(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Store the conformed catalog with each job's step count, and the step definitions."""
    tables = SchedulerTables(spark, source_dir)
    steps = step_definitions(tables.steps)
    steps.write.mode("overwrite").parquet(f"{target}/steps")
    stored_steps = spark.read.parquet(f"{target}/steps")
    counts = stored_steps.groupBy("job_id").agg(F.count(F.lit(1)).alias("step_count"),
                                                F.max("step_id").alias("max_step_id"))
    catalog = (tables.catalog.withColumn("job_id", F.lower("job_id")).join(counts, "job_id", "left")
               .select("job_id", "name", "enabled", "category_name", "date_created", "date_modified",
                       "version_number", F.coalesce("step_count", F.lit(0)).cast("long").alias("step_count"),
                       "max_step_id"))
    catalog.write.mode("overwrite").parquet(f"{target}/catalog")
    return spark.read.parquet(f"{target}/catalog")
