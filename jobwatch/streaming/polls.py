"""Streams over the poll feed: running counts, overrun alerts and job state changes.

The feed is a folder of poll files read with the poll schema. Its deliveries
are received by ``deliveries.DeliveryLog``, which numbers the accepted ones. All
output is stored by that number, so the output of a delivery whose rows arrive
in parts, or again after a restart, is replaced and never doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch import schemas
from jobwatch.functions import seconds_between
from jobwatch.operators import activity, series
from jobwatch.session import checkpointed
from jobwatch.sources.history_store import HistoryStore
from jobwatch.sources.tables import SchedulerTables
from jobwatch.streaming.deliveries import DeliveryLog, read_or_empty, table_files

def poll_stream(spark: SparkSession, polls_dir: str) -> DataFrame:
    return spark.readStream.schema(schemas.ACTIVITY_POLLS).parquet(table_files(polls_dir, "activity_polls"))


def _delivery_log(spark: SparkSession, sink: str) -> DeliveryLog:
    return DeliveryLog(spark, f"{sink}/deliveries", f"{sink}/polled_rows")


def write_by_seq(df: DataFrame, path: str, numbers: list[int]) -> None:
    """Replace the output of the deliveries ``numbers`` with the rows of ``df``, leaving the others.

    Only partitions that get rows are replaced, so each number also gets a row
    of nulls, which ``read_output`` leaves out.
    """
    marks = df.sparkSession.createDataFrame([(n,) for n in numbers], "seq bigint")
    (df.unionByName(marks, allowMissingColumns=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("seq").parquet(path))


def _output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    df = read_or_empty(spark, path, f"{schema}, seq bigint")
    return df.dropna("all", subset=[c for c in df.columns if c != "seq"])


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stream's stored output without its partition column."""
    return _output(spark, path, schema).drop("seq")


def _run(stream: DataFrame, process, checkpoint: str, available_now: bool, every: str):
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


# Running counts ---------------------------------------------------------------------

def start_running_counts(spark: SparkSession, polls_dir: str, excluded: DataFrame, sink: str,
                         checkpoint: str, available_now: bool = False, every: str = "1 minute"):
    """Per accepted delivery: monitored running jobs and the longest elapsed time, appended to ``<sink>/counts``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        log = _delivery_log(batch.sparkSession, sink)
        accepted = log.receive(batch)
        if not accepted:
            return
        rows = log.rows(accepted)
        heads = batch.sparkSession.createDataFrame([(c, k) for c, _, k in accepted],
                                                   "captured_at timestamp_ntz, seq bigint")
        running = activity.exclude_jobs(rows.filter(activity.is_running(rows)), excluded)
        per = running.groupBy("seq").agg(
            F.count(F.lit(1)).alias("running_jobs"),
            F.max(seconds_between("start_execution_date", "captured_at")).alias("longest_duration"))
        out = heads.join(per, "seq", "left").select(
            "captured_at", F.coalesce("running_jobs", F.lit(0)).cast("long").alias("running_jobs"),
            F.col("longest_duration").cast("long").alias("longest_duration"), "seq")
        write_by_seq(out, f"{sink}/counts", [k for _, _, k in accepted])

    return _run(poll_stream(spark, polls_dir), process, checkpoint, available_now, every)


# Overrun alerts --------------------------------------------------------------------

ALERT_SCHEMA = ("job_id string, start_execution_date timestamp_ntz, alert_at timestamp_ntz, "
                "job_duration bigint, average_duration bigint, overrun_seconds bigint")
OPEN_SCHEMA = "job_id string, start_execution_date timestamp_ntz"


def start_long_running_alerts(spark: SparkSession, polls_dir: str, tables: SchedulerTables, sink: str,
                              checkpoint: str, available_now: bool = False, every: str = "1 minute"):
    """Alert once per run, at the first accepted delivery where it has run longer than its mean succeeded run.

    The mean uses the job's succeeded outcome rows that ended by the delivery's
    capture time; those counted by earlier batches are not read again. The
    memory of a delivery is the list of its running jobs that have been alerted.
    The next one reads that list alone, so a run is forgotten once it stops.
    """
    run = ["job_id", "start_execution_date"]

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = _delivery_log(spark, sink)
        due = log.receive(batch)
        if not due:
            return
        accepted = log.numbered(due[0][2])  # a run's first alert can move to an earlier delivery
        rows = log.rows(accepted)
        running = activity.exclude_jobs(rows.filter(activity.is_running(rows)), tables.excluded)
        active = checkpointed(running.select(F.col("seq").alias("snapshot_key"), F.col("captured_at").alias("as_of"),
                                             "job_id", "start_execution_date", "last_executed_step_id"))
        seen, keep = series.history_since_stored(HistoryStore(spark, f"{sink}/history_store"), tables, active, [(k, c) for c, _, k in accepted])
        hits = (active.join(seen.job_baseline(), ["snapshot_key", "job_id"])
                .withColumn("job_duration", seconds_between("start_execution_date", "as_of"))
                .filter(F.col("job_duration") > F.col("average_duration"))
                .withColumn("overrun_seconds", F.col("job_duration") - F.col("average_duration")))
        first = hits.groupBy(*run).agg(F.min_by(F.struct(F.col("as_of").alias("alert_at"), "job_duration", "average_duration",
                                                         "overrun_seconds", F.col("snapshot_key").alias("seq")), "snapshot_key").alias("_f"))
        before = read_or_empty(spark, f"{sink}/alerted/seq={accepted[0][2] - 1}", OPEN_SCHEMA).dropna("all")
        fresh = checkpointed(first.select(*run, "_f.*").join(before, run, "left_anti"))
        numbers = [k for _, _, k in accepted]
        write_by_seq(fresh, f"{sink}/alerts", numbers)
        alerted = fresh.select(*run, "seq").unionByName(before.withColumn("seq", F.lit(0).cast("long")))
        still = active.join(alerted.withColumnRenamed("seq", "_since"), run).filter(F.col("snapshot_key") >= F.col("_since"))
        write_by_seq(still.select(*run, F.col("snapshot_key").alias("seq")), f"{sink}/alerted", numbers)
        keep(accepted[-1][0])

    return _run(poll_stream(spark, polls_dir), process, checkpoint, available_now, every)


# State changes --------------------------------------------------------------------------

EVENT_SCHEMA = ("job_id string, captured_at timestamp_ntz, event string, start_execution_date timestamp_ntz, "
                "last_executed_step_id int")


def state_changes(rows: DataFrame, previous: DataFrame, first_seq: int | None) -> DataFrame:
    """Events of each row against the same job's row in the previous accepted delivery.

    ``rows`` and ``previous`` have ``seq``, ``job_id`` and the three state
    columns; the match is the equi-join ``seq = previous seq + 1``. A job
    missing from the previous delivery compares with an all-NULL row; the
    first delivery of the stream (``first_seq``) yields nothing.
    """
    old = previous.select((F.col("seq") + 1).alias("seq"), "job_id",
                          F.col("start_execution_date").alias("_old_start"),
                          F.col("last_executed_step_id").alias("_old_step"),
                          F.col("stop_execution_date").alias("_old_stop"))
    joined = rows.join(old, ["seq", "job_id"], "left")
    if first_seq is not None:
        joined = joined.filter(F.col("seq") != first_seq)
    start, step, stop = F.col("start_execution_date"), F.col("last_executed_step_id"), F.col("stop_execution_date")
    started = start.isNotNull() & ~start.eqNullSafe(F.col("_old_start"))
    stepped = (start.isNotNull() & start.eqNullSafe(F.col("_old_start")) & step.isNotNull()
               & ~step.eqNullSafe(F.col("_old_step")))
    stopped = stop.isNotNull() & ~stop.eqNullSafe(F.col("_old_stop"))
    events = F.filter(F.array(F.when(started, F.lit("started")), F.when(stepped, F.lit("step")),
                              F.when(stopped, F.lit("stopped"))), lambda e: e.isNotNull())
    return joined.select("job_id", "captured_at", F.explode(events).alias("event"), "start_execution_date",
                         "last_executed_step_id")


def start_state_changes(spark: SparkSession, polls_dir: str, sink: str, checkpoint: str,
                        available_now: bool = False, every: str = "1 minute"):
    """Turn accepted deliveries into started / step / stopped events, appended to ``<sink>/events``.

    A delivery's events come from its landed rows and those of the delivery
    before it. When rows are added to a delivery, its own events and those of
    the next one are made anew.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        log = _delivery_log(batch.sparkSession, sink)
        due = log.receive(batch)
        if not due:
            return
        numbers = {n for _, _, k in due for n in (k, k + 1)}
        around = log.numbered(due[0][2] - 1, due[-1][2] + 1)
        numbers &= {k for _, _, k in around}
        state = log.rows(around).select("seq", "job_id", "captured_at", "start_execution_date", "last_executed_step_id",
                                        "stop_execution_date")
        events = state_changes(state.where(F.col("seq").isin(numbers)), state.drop("captured_at"), 1 if 1 in numbers else None)
        write_by_seq(events.join(state.select("seq", "job_id", "captured_at"), ["job_id", "captured_at"]),
                     f"{sink}/events", sorted(numbers))

    return _run(poll_stream(spark, polls_dir), process, checkpoint, available_now, every)
