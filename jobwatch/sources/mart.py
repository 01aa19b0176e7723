"""The stored snapshot mart: a folder of Parquet tables.

Layout: ``<root>/<table>/`` per table. The header table ``snapshots`` and the
fact tables are partitioned by ``snapshot_key``; the job dimension and the
do-not-monitor list are plain tables.

Commit protocol. A capture writes the dimension additions, then each fact
table, then the header. Fact partitions are written with dynamic partition
overwrite, so a retried capture replaces its own key's rows and nothing else.
Readers only see facts whose key has a header, so a capture that stopped half
way is invisible. One writer per mart is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch import schemas
from jobwatch.functions import norm_id, ts_lit
from jobwatch.operators.dimension import conform_dim
from jobwatch.session import checkpointed, exists
from jobwatch.sources.history_store import HistoryStore


class Mart:
    """A snapshot mart rooted at one folder; reads use the current schemas, writes follow the commit order."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def has(self, table: str) -> bool:
        return exists(self.spark, self.path(table))

    def _empty(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], schemas.MART_SCHEMAS[table])

    def raw(self, table: str) -> DataFrame:
        """Every stored row of a table under the current schema, committed or not."""
        schema = schemas.MART_SCHEMAS[table]
        if not self.has(table):
            return self._empty(table)
        df = (self.spark.read.schema(schema).option("basePath", self.path(table))
              .parquet(self.path(table)))
        return df.select(*schema.fieldNames())

    def snapshots(self) -> DataFrame:
        return self.raw("snapshots")

    def read(self, table: str, first_key: int | None = None, last_key: int | None = None) -> DataFrame:
        """Committed rows: facts of snapshots that have a header, optionally for a key range.

        The range is a filter on the partition column, so only those
        ``snapshot_key=`` folders are listed and read.
        """
        df = self.raw(table)
        if "snapshot_key" not in df.columns:
            return df
        headers = self.snapshots().select("snapshot_key")
        if first_key is not None:
            df = df.filter(F.col("snapshot_key") >= first_key)
            headers = headers.filter(F.col("snapshot_key") >= first_key)
        if last_key is not None:
            df = df.filter(F.col("snapshot_key") <= last_key)
            headers = headers.filter(F.col("snapshot_key") <= last_key)
        if table == "snapshots":
            return df
        return df.join(headers, "snapshot_key", "left_semi")

    def highest_key(self) -> int:
        value = self.snapshots().agg(F.max("snapshot_key")).first()[0]
        return int(value or 0)

    def last_capture_time(self):
        return self.snapshots().agg(F.max("created_date")).first()[0]

    # Writes -----------------------------------------------------------------

    def write_facts(self, table: str, df: DataFrame, keys: list[int] | None = None) -> None:
        """Store rows of one fact table, replacing those of the snapshots ``keys`` and of all keys in ``df``.

        The rows of a listed key that has none in ``df`` are replaced with an
        empty file, so a retry leaves nothing of the attempt before it.
        """
        schema = schemas.MART_SCHEMAS[table]
        replaced = [k for k in keys or [] if exists(self.spark, f"{self.path(table)}/snapshot_key={k}")]
        (df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_key").parquet(self.path(table)))
        if replaced:
            filled = {r[0] for r in df.select("snapshot_key").distinct().collect()}
            for key in set(replaced) - filled:
                self._empty(table).drop("snapshot_key").write.mode("overwrite").parquet(f"{self.path(table)}/snapshot_key={key}")

    def write_headers(self, headers: DataFrame) -> None:
        """Commit snapshots: ``headers`` has ``snapshot_key`` and ``created_date``."""
        self.write_facts("snapshots", headers)

    def register(self, created_date) -> int:
        """Append one header with the next key and return that key."""
        key = self.highest_key() + 1
        header = self.spark.range(1).select(F.lit(key).cast("long").alias("snapshot_key"),
                                            ts_lit(created_date).alias("created_date"))
        self.write_headers(header)
        return key

    def dimension(self) -> DataFrame:
        return self.raw("jobs")

    def seed_dimension(self, dim: DataFrame) -> None:
        """Start the mart's dimension from one loaded elsewhere, if it has none yet."""
        if not self.has("jobs"):
            conform_dim(dim).write.mode("errorifexists").parquet(self.path("jobs"))

    def append_dimension(self, additions: DataFrame) -> int:
        """Append dimension rows whose job is not stored yet; a rerun adds nothing.

        The additions are checkpointed before the append, because their plan
        reads the table being appended to.
        """
        stored = self.dimension().select(norm_id("job_id").alias("job_id"))
        fresh = checkpointed(additions.join(stored, "job_id", "left_anti").select(*schemas.JOBS.fieldNames()))
        count = fresh.count()
        if count:
            fresh.write.mode("append").parquet(self.path("jobs"))
        return count

    def overwrite_dimension(self, dim: DataFrame) -> None:
        staged = checkpointed(dim.select(*schemas.JOBS.fieldNames()))
        staged.write.mode("overwrite").parquet(self.path("jobs"))

    def key_at(self, created_date) -> int | None:
        """Key of the snapshot taken at an instant, the highest of several."""
        return self.snapshots().filter(F.col("created_date") == ts_lit(created_date)).agg(F.max("snapshot_key")).first()[0]

    def history_store(self) -> HistoryStore:
        """The history that the poll stream's snapshots hold, each row stored once."""
        return HistoryStore(self.spark, self.path("history_store"))

    def exclusions(self, source: DataFrame) -> DataFrame:
        """The do-not-monitor list that captures obey: the extract's and the mart's own."""
        return source.select("job_id").unionByName(self.raw("excluded_jobs").select("job_id"))

    def store_exclusions(self, excluded: DataFrame) -> None:
        staged = checkpointed(excluded.select("job_id"))
        staged.write.mode("overwrite").parquet(self.path("excluded_jobs"))

    def row_counts(self, tables: tuple[str, ...], snapshot_key: int) -> DataFrame:
        """Rows stored per table for one key, read back from storage."""
        frames = [self.raw(t).filter(F.col("snapshot_key") == snapshot_key)
                  .agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit(t).alias("table_name"), F.lit(snapshot_key).cast("long").alias("snapshot_key"),
                          "row_count") for t in tables]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
