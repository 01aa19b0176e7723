"""Run history taken over load by load, so that no load reads what an earlier one counted.

Each load counts the succeeded history rows that ended by its instant and that
no load before it counted. It stores the new totals of every job and step and,
if asked for, the rows themselves. All parts of a load lie in folders of its number, and its
entry in the load log is written last. A load that stopped half way is thus not
seen, and the next one replaces it. One writer is assumed.

The scheduler numbers history rows in the order it logs them. A load therefore
notes the lowest number it had to leave for later, and the next one reads no row
below it. Of the rows from there on, the ids of those counted are stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from jobwatch.functions import norm_id, packed_ended, packed_valid, ts_lit
from jobwatch.session import checkpointed, exists
from jobwatch.sources.tables import instances_once, valid_history

TABLES = {
    "loads": "until timestamp_ntz, next_id bigint",
    "counted": "instance_id bigint",
    "totals": "job_id string, job_step_id int, execution_count bigint, total_duration bigint, added_count bigint",
    "followed": "job_id string",
    "rows": ("job_instance_id bigint, job_id string, job_step_id int, job_step_name string, run_status int, "
             "start_date timestamp_ntz, run_duration bigint, end_date timestamp_ntz, visible_key bigint"),
}
KEY = "load_key"

# The most followed jobs whose ids are sent to every task, at some 50 bytes each.
MAX_SENT_JOBS = 500_000


def rows_of_jobs(rows: DataFrame, jobs: DataFrame) -> DataFrame:
    """``rows``, whose job ids may be in any case, of the distinct ``jobs``. They stay where they are, as one job can own much of the history."""
    rows = rows.withColumn("job_id", norm_id("job_id"))
    return rows.join(F.broadcast(jobs) if jobs.count() <= MAX_SENT_JOBS else jobs, "job_id", "left_semi")


def duration_totals(rows: DataFrame, *more: str) -> DataFrame:
    """Count and total duration of typed history rows per job and step, and per further columns.

    Job ids may be in any case. They are conformed after the rows are summed up, as doing so row by row costs more than the sums.
    """
    logged = rows.groupBy("job_id", F.col("step_id").alias("job_step_id"), *more).agg(
        F.count(F.lit(1)).alias("execution_count"), F.sum("run_duration").alias("total_duration"))
    return logged.groupBy(norm_id("job_id").alias("job_id"), "job_step_id", *more).agg(
        *[F.sum(c).alias(c) for c in ("execution_count", "total_duration")])


def _ended(until) -> Column:
    """Whether a raw history row had ended by an instant."""
    return packed_ended(until, "run_date", "run_time", "run_duration")


@dataclass
class HistoryStore:
    """The loads stored in one folder that this class alone writes."""

    spark: SparkSession
    root: str

    def _path(self, table: str, load: int | None = None) -> str:
        return f"{self.root}/{table}" + ("" if load is None else f"/{KEY}={load}")

    def read(self, table: str, up_to: int) -> DataFrame:
        """Rows of all loads up to a number."""
        schema = f"{TABLES[table]}, {KEY} bigint"
        if not exists(self.spark, self._path(table)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(table)).where(F.col(KEY) <= up_to)

    def latest(self, by=None) -> Row | None:
        """The last finished load (``load_key, until, next_id``), or the last of those whose rows had all ended at ``by``."""
        log = self.read("loads", 1 << 62)
        log = log if by is None else log.where(F.col("until") <= ts_lit(by))
        return log.orderBy(F.desc(KEY)).first()

    def finished(self, table: str) -> DataFrame:
        """Rows of all finished loads."""
        last = self.latest()
        return self.read(table, last[KEY] if last else 0).drop(KEY)

    def totals(self, load: Row | None) -> DataFrame:
        """Count and total duration of all succeeded runs (step 0) and steps, as a load left them."""
        if load is None:
            return self.spark.createDataFrame([], TABLES["totals"])
        return self.spark.read.schema(TABLES["totals"]).parquet(self._path("totals", load[KEY]))

    def fresh(self, raw: DataFrame, load: Row | None, until=None) -> DataFrame:
        """Succeeded rows of the raw history that ended by ``until`` and that ``load`` and those before it did not count.

        Their job ids are as logged, in any case.
        """
        rows = raw.where("run_status = 1")
        if load is not None:
            rows = rows.where(F.col("instance_id") >= load.next_id)

        def ended(raw_rows: DataFrame) -> DataFrame:
            raw_rows = raw_rows if until is None else raw_rows.where(_ended(until))
            return valid_history(raw_rows, ids_as_logged=True).select("instance_id", "job_id", "step_id", "step_name", "run_status", "start_date", "run_duration", "end_date")

        rows = instances_once(rows, ended)
        if load is None:
            return rows
        counted = self.read("counted", load[KEY]).where(F.col("instance_id") >= load.next_id)
        return rows.join(counted, "instance_id", "left_anti")

    def _next_id(self, raw: DataFrame, load: Row | None, until) -> int:
        """The lowest id that a later load has to look at."""
        first = load.next_id if load else 0
        rows = raw.where((F.col("run_status") == 1) & (F.col("instance_id") >= first) & packed_valid("run_date", "run_time"))
        left = F.when(~_ended(until), F.col("instance_id")) if until is not None else F.lit(None).cast("long")
        lowest, highest = rows.agg(F.min(left), F.max("instance_id")).first()
        return lowest if lowest is not None else first if highest is None else highest + 1

    def load(self, raw: DataFrame, until=None, fresh: DataFrame | None = None, added: DataFrame | None = None,
             followed: DataFrame | None = None, visible_key=None) -> Row:
        """Add what is new in the raw history and return the finished load.

        ``until`` leaves rows that ended later to the next load. ``fresh`` may give the rows of
        ``fresh()`` and ``added`` their ``duration_totals``, if they are at hand. The rows of the jobs in ``followed``, and of
        all jobs followed by earlier loads, are kept as well, each once;
        ``visible_key`` makes the first snapshot that sees a row from its end.
        """
        last = self.latest()
        number = last[KEY] + 1 if last else 1
        fresh = self.fresh(raw, last, until) if fresh is None else fresh
        added = duration_totals(fresh) if added is None else added
        totals = (self.totals(last).withColumn("added_count", F.lit(0).cast("long"))
                  .unionByName(added.withColumn("added_count", F.col("execution_count")))
                  .groupBy("job_id", "job_step_id").agg(*[F.sum(c).alias(c) for c in ("execution_count", "total_duration", "added_count")]))
        self._write("totals", number, totals)
        next_id = self._next_id(raw, last, until)
        self._write("counted", number, fresh.where(F.col("instance_id") >= next_id).select("instance_id"))
        if followed is not None:
            before = self.read("followed", number - 1).select("job_id").distinct()
            new = checkpointed(followed.select("job_id").distinct().join(before, "job_id", "left_anti"))
            kept = rows_of_jobs(fresh, before if last else new)
            if last and not new.isEmpty():  # only jobs not followed yet need their old history
                kept = kept.unionByName(rows_of_jobs(self.fresh(raw, None, until), new))
            self._write("followed", number, new)
            self._write("rows", number, kept.select(
                F.col("instance_id").alias("job_instance_id"), "job_id", F.col("step_id").alias("job_step_id"),
                F.when(F.col("step_id") > 0, F.col("step_name")).alias("job_step_name"), "run_status", "start_date", "run_duration",
                "end_date", visible_key(F.col("end_date")).alias("visible_key")))
        entry = self.spark.range(1).select((ts_lit(until) if until is not None else F.lit(None).cast("timestamp_ntz")).alias("until"),
                                           F.lit(next_id).cast("long").alias("next_id"))
        self._write("loads", number, entry)
        return Row(load_key=number, until=until, next_id=next_id)

    def _write(self, table: str, load: int, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(self._path(table, load))
