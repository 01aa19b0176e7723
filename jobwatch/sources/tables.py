"""Scans of the scheduler's tables, and the conformed run history.

``source_scan`` reads one table in any Spark format with its explicit schema
and casts every column to it. ``clean_history`` turns the packed history rows
into typed intervals, which every later job builds on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobwatch import schemas
from jobwatch.functions import norm_id, packed_seconds, packed_seconds_minute, packed_start, packed_valid
from jobwatch.functions.timecols import add_seconds
from jobwatch.session import checkpointed


def source_scan(spark: SparkSession, table: str, path: str | None = None, fmt: str = "parquet",
                options: dict[str, str] | None = None,
                schema: T.StructType | None = None) -> DataFrame:
    """Read one scheduler table and conform its columns to the table's schema.

    ``fmt`` is any Spark source: parquet, orc, json and csv are read with the
    explicit schema (absent columns become NULL); ``jdbc`` reads through
    ``options`` (url, dbtable, user, ...) and is cast afterwards.
    """
    schema = schema or schemas.SOURCE_SCHEMAS[table]
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt in ("parquet", "orc", "json", "csv"):
        if fmt == "csv":
            reader = reader.option("header", "true")
        df = reader.schema(schema).load(path)
    else:
        df = reader.load() if path is None else reader.load(path)
    present = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


class SchedulerTables:
    """The scheduler extract found in one folder: ``<root>/<table>.parquet`` by default."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 suffix: str | None = None, options: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.suffix = f".{fmt}" if suffix is None else suffix
        self.options = options or {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table}{self.suffix}"

    def read(self, table: str) -> DataFrame:
        return source_scan(self.spark, table, self.path(table), self.fmt, self.options)

    @property
    def sessions(self) -> DataFrame:
        return self.read("agent_sessions")

    @property
    def activity(self) -> DataFrame:
        return self.read("job_activity")

    @property
    def catalog(self) -> DataFrame:
        return self.read("job_catalog")

    @property
    def steps(self) -> DataFrame:
        return self.read("job_steps")

    @property
    def raw_history(self) -> DataFrame:
        return self.read("job_history")

    @property
    def history(self) -> DataFrame:
        return clean_history(self.raw_history)

    def history_where(self, condition) -> DataFrame:
        """Clean history restricted by a condition on raw columns (``step_id``, ``run_status``, ...).

        Repeated rows are exact copies, so the condition is applied before
        they are removed: it reaches the Parquet scan, and only the selected
        rows are shuffled to drop copies.
        """
        return distinct_instances(valid_history(self.raw_history.filter(condition)))

    @property
    def typed_history(self) -> DataFrame:
        """Valid rows, typed, repeats not yet removed: narrow it first, then ``distinct_instances``."""
        return valid_history(self.raw_history)

    def steps_since(self, runs: DataFrame) -> DataFrame:
        """Step rows of any status that started no earlier than their job's first run in ``runs``.

        ``runs`` has ``job_id`` and ``start_execution_date``. The earliest day
        among them reaches the scan, so the history before it is not read.
        """
        since = runs.groupBy("job_id").agg(F.min("start_execution_date").alias("_since"))
        earliest = since.agg(F.min("_since")).first()[0]
        first_day = int(f"{earliest:%Y%m%d}") if earliest else 0
        rows = valid_history(self.raw_history.filter((F.col("step_id") > 0) & (F.col("run_date") >= first_day)))
        return distinct_instances(rows.join(since, "job_id").filter(F.col("start_date") >= F.col("_since")).drop("_since"))

    @property
    def polls(self) -> DataFrame:
        return self.read("activity_polls")

    @property
    def excluded(self) -> DataFrame:
        return self.read("excluded_jobs")

    @property
    def job_dim(self) -> DataFrame:
        return self.read("job_dim")


def conform_history(raw: DataFrame, ids_as_logged: bool = False) -> DataFrame:
    """Every raw history row, typed: NULL ``start_date`` marks an invalid packed date or time."""
    start = packed_start("run_date", "run_time")
    return raw.select(
        F.col("instance_id").cast("long").alias("instance_id"),
        "job_id" if ids_as_logged else norm_id("job_id").alias("job_id"),
        F.col("step_id").cast("int").alias("step_id"),
        "step_name",
        F.col("run_status").cast("int").alias("run_status"),
        F.col("sql_message_id").cast("int").alias("sql_message_id"),
        "message",
        start.alias("start_date"),
        packed_seconds("run_duration").alias("run_duration"),
        packed_seconds_minute("run_duration").alias("run_duration_minute"),
    ).withColumn("end_date", add_seconds("start_date", "run_duration"))


def valid_history(raw: DataFrame, ids_as_logged: bool = False) -> DataFrame:
    """Typed rows with a valid start, still holding repeated copies of an instance.

    ``ids_as_logged`` leaves the job ids in any case, for a caller that has fewer of them to conform later.
    """
    return conform_history(raw.filter(packed_valid("run_date", "run_time")), ids_as_logged).select(*schemas.CLEAN_HISTORY.fieldNames())


def distinct_instances(rows: DataFrame) -> DataFrame:
    """One row per instance: repeated rows are exact copies, so any copy stands for it."""
    return rows.dropDuplicates(["instance_id"])


# The most repeated ids that are sent to every task, at some 16 bytes each.
MAX_REPEATED_IDS = 2_000_000


def instances_once(raw: DataFrame, conform: Callable[[DataFrame], DataFrame] = valid_history) -> DataFrame:
    """``distinct_instances(conform(raw))`` for large loads: a row stays where it is unless its id is repeated.

    ``conform`` types and selects raw rows one by one. Only the ids are shuffled
    to find the repeated ones, and then the rows that have one, which are stored
    once. With too many repeated ids to send to every task, all rows are shuffled.
    """
    repeated = checkpointed(raw.groupBy("instance_id").count().filter("count > 1").select("instance_id", F.lit(True).alias("_again")))
    if repeated.count() > MAX_REPEATED_IDS:
        return distinct_instances(conform(raw))
    marked = raw.join(F.broadcast(repeated), "instance_id", "left")
    again = F.col("_again").isNotNull() | F.col("instance_id").isNull()
    return conform(marked.filter(~again)).unionByName(checkpointed(distinct_instances(conform(marked.filter(again)))))


def clean_history(raw: DataFrame) -> DataFrame:
    """One row per distinct instance with a valid start, in ``schemas.CLEAN_HISTORY`` order.

    Repeated rows are exact copies, so any copy may stand for its instance.
    The deduplication is keyed by ``instance_id`` alone, whose values are all
    but unique, so this shuffle stays even when one job owns most rows.
    """
    typed = conform_history(raw).filter(F.col("start_date").isNotNull())
    return typed.dropDuplicates(["instance_id"]).select(*schemas.CLEAN_HISTORY.fieldNames())


def quarantined_history(raw: DataFrame) -> DataFrame:
    """The raw rows whose packed date or time is invalid, once per instance."""
    typed = raw.withColumn("_start", packed_start("run_date", "run_time"))
    return (typed.filter(F.col("_start").isNull()).drop("_start")
            .dropDuplicates(["instance_id"]))
