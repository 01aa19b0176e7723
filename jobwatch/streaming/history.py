"""Incremental ingest of run history as a stream.

Each micro-batch conforms its rows, removes copies inside the batch and the
instances already stored, and appends the rest: valid rows to the clean
table, rows with an invalid packed date or time to the quarantine. Instance
ids rise in the order rows are logged, so the stored ids a batch is checked
against are read from the batch's id range only, which Parquet statistics
prune. Because every append skips what is stored, a batch replayed after a
restart adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch import schemas
from jobwatch.session import exists
from jobwatch.sources.tables import distinct_instances, quarantined_history, valid_history
from jobwatch.streaming.deliveries import table_files

CLEAN_COLUMNS = ["instance_id", "job_id", "step_id", "step_name", "run_status", "start_date", "run_duration",
                 "end_date"]


def _append_new(rows: DataFrame, path: str, low, high) -> None:
    spark = rows.sparkSession
    if exists(spark, path):
        stored = (spark.read.parquet(path).select("instance_id")
                  .filter(F.col("instance_id").between(low, high)))
        rows = rows.join(stored, "instance_id", "left_anti")
    rows.write.mode("append").parquet(path)


def ingest_history_batch(batch: DataFrame, target: str) -> None:
    bounds = batch.agg(F.min("instance_id"), F.max("instance_id")).first()
    if bounds[0] is None:
        return
    clean = distinct_instances(valid_history(batch)).select(*CLEAN_COLUMNS)
    _append_new(clean, f"{target}/history", bounds[0], bounds[1])
    _append_new(quarantined_history(batch), f"{target}/quarantine", bounds[0], bounds[1])


def start_history_stream(spark: SparkSession, history_dir: str, target: str, checkpoint: str,
                         available_now: bool = False, every: str = "1 minute"):
    """Ingest history files as they arrive in ``history_dir``."""
    stream = spark.readStream.schema(schemas.JOB_HISTORY).parquet(table_files(history_dir, "job_history"))
    writer = (stream.writeStream.foreachBatch(lambda df, _: ingest_history_batch(df, target))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()
