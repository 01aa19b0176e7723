"""One capture: which jobs run at ``as_of``, how long they usually take, when each will finish.

``CaptureFrames`` declares every intermediate frame of a capture lazily, so a
query that needs only one of them plans only what that one reads.
``capture_snapshot`` writes a capture into a ``Mart``; ``capture_snapshot_basic``
is the simpler capture with no exclusions, keys or estimates.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch import schemas
from jobwatch.functions import seconds_between, ts_lit
from jobwatch.operators import activity, dimension, forecast, history
from jobwatch.session import checkpointed
from jobwatch.sources.mart import Mart
from jobwatch.sources.tables import SchedulerTables

# Default snapshot instant of the capture-time jobs: the moment the scheduler
# extract they are usually run on was taken. Pass ``as_of`` for any other extract.
EXTRACT_AS_OF = "2026-11-30 02:40:00"


class CaptureFrames:
    """The frames of one capture over a scheduler extract."""

    def __init__(self, tables: SchedulerTables, as_of=EXTRACT_AS_OF, dim: DataFrame | None = None,
                 snapshot_key: int = 1, excluded: DataFrame | None = None):
        self.tables = tables
        self.as_of = as_of
        self.snapshot_key = snapshot_key
        self._dim = dim
        self._excluded = excluded

    def with_dimension(self, dim: DataFrame) -> CaptureFrames:
        """The same capture, its activity read already, with the keys of another job dimension."""
        frames = CaptureFrames(self.tables, self.as_of, dim, self.snapshot_key, self._excluded)
        frames.running = self.running
        return frames

    @cached_property
    def dim(self) -> DataFrame:
        return dimension.conform_dim(self._dim if self._dim is not None else self.tables.job_dim)

    @cached_property
    def excluded(self) -> DataFrame:
        return self._excluded if self._excluded is not None else self.tables.excluded

    @cached_property
    def running(self) -> DataFrame:
        """Running rows of the current session, exclusions not applied (stored once: every frame reads it)."""
        return checkpointed(activity.running_jobs(self.tables.activity, self.tables.sessions, keep_stop=True))

    @cached_property
    def monitored(self) -> DataFrame:
        return activity.exclude_jobs(self.running, self.excluded)

    @cached_property
    def new_jobs(self) -> DataFrame:
        return dimension.new_jobs(self.tables.catalog, self.monitored, self.dim)

    @cached_property
    def dim_additions(self) -> DataFrame:
        return dimension.job_dim_additions(self.dim, self.new_jobs)

    @cached_property
    def dim_loaded(self) -> DataFrame:
        return self.dim.unionByName(self.dim_additions)

    @cached_property
    def active(self) -> DataFrame:
        """Monitored rows with snapshot key, snapshot time, elapsed seconds and job key."""
        rows = self.monitored.select(
            F.lit(self.snapshot_key).cast("long").alias("snapshot_key"), "*",
            ts_lit(self.as_of).alias("as_of"))
        rows = rows.withColumn("job_duration", seconds_between("start_execution_date", "as_of"))
        return checkpointed(dimension.job_key_lookup(rows, self.dim_loaded))

    def _stamp(self, df: DataFrame) -> DataFrame:
        return df.withColumn("snapshot_key", F.lit(self.snapshot_key).cast("long"))

    @cached_property
    def step_history(self) -> DataFrame:
        return self._stamp(history.active_step_history(self.tables.typed_history, self.monitored))

    @cached_property
    def job_history(self) -> DataFrame:
        return self._stamp(history.active_job_history(self.tables.typed_history, self.monitored))

    @cached_property
    def history_all(self) -> DataFrame:
        """Succeeded rows of every running job, exclusions not applied."""
        return history.active_history_all(self.tables.typed_history, self.running)

    @cached_property
    def step_base(self) -> DataFrame:
        return history.step_baseline(self.step_history, ["snapshot_key", "job_id"])

    @cached_property
    def job_base(self) -> DataFrame:
        return history.job_baseline(self.job_history, ["snapshot_key", "job_id"])

    @cached_property
    def completed(self) -> DataFrame:
        succeeded = self.run_steps.filter(F.col("run_status") == 1)
        return forecast.completed_steps(self.active, succeeded.withColumnRenamed("step_id", "job_step_id"))

    @cached_property
    def remaining(self) -> DataFrame:
        return forecast.remaining_duration(self.active, self.step_base)

    @cached_property
    def estimate(self) -> DataFrame:
        return forecast.completion_estimate(self.active, self.completed, self.remaining)

    @cached_property
    def run_steps(self) -> DataFrame:
        """Step rows of any status that started since the job's current run did."""
        return self._stamp(self.tables.steps_since(self.active))

    @cached_property
    def step_estimates(self) -> DataFrame:
        return forecast.step_completion_estimate(self.active, self.run_steps, self.step_base, self.as_of)

    def active_jobs_rows(self) -> DataFrame:
        """The ``active_jobs`` fact rows in seconds precision."""
        rows = self.estimate.select(
            "*", F.lit(None).cast("long").alias("job_average_duration"),
            F.col("completed_second").alias("steps_completed_duration"),
            F.col("remaining_second").alias("average_remaining_duration"),
            F.col("estimate_second").alias("estimated_completion_date"))
        return rows.select(*schemas.ACTIVE_JOBS.fieldNames())


def _keyed(df: DataFrame, dim: DataFrame) -> DataFrame:
    """Attach stored job keys; a job that the dimension lacks keeps its rows, with a NULL key."""
    return df.join(dim.select("job_id", "job_key"), "job_id", "left")


def capture_snapshot(tables: SchedulerTables, mart: Mart, as_of=EXTRACT_AS_OF,
                     copy_history: bool = True, seed_dim: DataFrame | None = None) -> int:
    """Run one full capture into ``mart`` and return its snapshot key.

    Order of writes: new dimension rows, the fact tables, and the header last,
    so readers never see a half-written snapshot. A retry after a failure
    takes the same key, because the key only advances when a header is
    written, and overwrites that key's partitions. A header is written even
    when nothing is running. ``copy_history=False`` stores baselines and
    running jobs only, which keeps the mart from growing by a copy of the
    history on every capture.
    """
    spark = mart.spark
    mart.seed_dimension(seed_dim if seed_dim is not None else tables.job_dim)
    key = mart.highest_key() + 1
    write_capture_facts(tables, mart, as_of, key, copy_history)
    header = spark.range(1).select(F.lit(key).cast("long").alias("snapshot_key"),
                                   ts_lit(as_of).alias("created_date"))
    mart.write_headers(header)
    return key


def write_capture_facts(tables: SchedulerTables, mart: Mart, as_of, key: int,
                        copy_history: bool = True) -> None:
    """Load new jobs into the dimension and store the five fact tables of one capture under ``key``.

    Each table's ``snapshot_key=key`` partition is replaced, so calling this
    again for the same key leaves the same rows.
    """
    excluded = mart.exclusions(tables.excluded)
    frames = CaptureFrames(tables, as_of, dim=mart.dimension(), snapshot_key=key, excluded=excluded)
    mart.append_dimension(frames.dim_additions)
    stored_dim = dimension.conform_dim(mart.dimension())
    frames = frames.with_dimension(stored_dim)
    if copy_history:
        mart.write_facts("active_step_history", _keyed(frames.step_history, stored_dim), [key])
        mart.write_facts("active_job_history", _keyed(frames.job_history, stored_dim), [key])
    # One row per step and job; the estimates read them again.
    frames.step_base = checkpointed(frames.step_base)
    for table, base in (("step_baseline", frames.step_base), ("job_baseline", frames.job_base)):
        seconds = base.withColumnsRenamed({"total_second": "total_duration", "average_second": "average_duration"})
        mart.write_facts(table, _keyed(seconds, stored_dim), [key])
    mart.write_facts("active_jobs", frames.active_jobs_rows(), [key])


def capture_snapshot_basic(tables: SchedulerTables, mart: Mart, as_of=EXTRACT_AS_OF) -> int:
    """The simple capture: running rows, their current catalog rows and succeeded history.

    No exclusions, keys or estimates. The header is written last here too.
    """
    spark = mart.spark
    key = mart.highest_key() + 1
    frames = CaptureFrames(tables, as_of, snapshot_key=key)
    running = frames._stamp(frames.running)
    mart.write_facts("basic_active_jobs", running)
    catalog = dimension.catalog_ids(tables.catalog).join(
        running.select("job_id").distinct(), "job_id", "left_semi")
    mart.write_facts("basic_job_catalog", frames._stamp(catalog.withColumnRenamed("name", "job_name")))
    mart.write_facts("basic_history", frames._stamp(frames.history_all))
    header = spark.range(1).select(F.lit(key).cast("long").alias("snapshot_key"),
                                   ts_lit(as_of).alias("created_date"))
    mart.write_headers(header)
    return key
