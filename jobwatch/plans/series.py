"""Storing many snapshots in one job: the poll-driven capture and the historical backfill.

Both build the ``active`` rows of every snapshot first, then compute all
estimates in one plan (``operators.series``) and commit them to the mart in
the order dimension, facts, headers.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch import schemas
from jobwatch.functions import ts_lit, whole_seconds
from jobwatch.operators import activity, dimension, series
from jobwatch.operators.runs import outcome_runs
from jobwatch.session import checkpointed
from jobwatch.sources.mart import Mart
from jobwatch.sources.tables import SchedulerTables, distinct_instances
from jobwatch.streaming.deliveries import DeliveryLog, table_files

ACTIVITY_COLUMNS = [f.name for f in schemas.JOB_ACTIVITY.fields]


def store_series(tables: SchedulerTables, mart: Mart, active: DataFrame, ticks: list[tuple[int, object]],
                 history: DataFrame | None = None, seen: series.SeriesHistory | None = None) -> None:
    """Compute and commit the snapshots of ``ticks`` from their ``active`` rows.

    ``active`` has ``snapshot_key``, ``as_of`` and the activity columns, one
    row per (snapshot, running monitored job). It is read often and should be checkpointed. Jobs first seen in the series
    join the dimension keyed in (first snapshot, job id) order, as loading the
    snapshots one after the other would key them.
    """
    spark = mart.spark
    history = tables.typed_history if history is None else history
    mart.seed_dimension(tables.job_dim)
    stored = dimension.conform_dim(mart.dimension())
    additions = dimension.job_dim_additions_first_seen(stored, tables.catalog, active.select("snapshot_key", "job_id"))
    mart.append_dimension(additions.drop("first_snapshot_key"))
    dim = dimension.conform_dim(mart.dimension())
    if ticks:
        seen = seen or series.SeriesHistory(history, active, ticks, materialize=True)
        estimates = series.series_estimates(active, history, ticks, seen)
        keyed = estimates.join(dim.select("job_id", "job_key"), "job_id", "left")
        rows = keyed.withColumn("job_average_duration", F.lit(None).cast("long"))
        keys = [k for k, _ in ticks]
        mart.write_facts("active_jobs", rows, keys)
        with_keys = dim.select("job_id", "job_key")
        mart.write_facts("step_baseline", seen.step_baseline().join(with_keys, "job_id", "left"), keys)
        mart.write_facts("job_baseline", seen.job_baseline().join(with_keys, "job_id", "left"), keys)
    headers = spark.createDataFrame(
        [(int(k), _as_datetime(t)) for k, t in ticks], schemas.SNAPSHOTS) if ticks else None
    if headers is not None:
        mart.write_headers(headers)


def _as_datetime(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(str(value))


# Poll-driven capture -------------------------------------------------------------------

def capture_poll_batch(tables: SchedulerTables, mart: Mart, polls: DataFrame) -> list[tuple]:
    """Store a snapshot for every accepted delivery in one micro-batch of polls; returns those stored.

    The mart's ``poll_deliveries`` table has each delivery once, with the
    skipped ones. History is read from where the last batch left it, and each row that a
    snapshot holds is stored once. Rows of a delivery that arrive later rebuild its snapshot
    under its key, and a replayed batch stores the same snapshots again.
    """
    log = DeliveryLog(mart.spark, mart.path("poll_deliveries"), mart.path("polled_rows"))
    store = mart.history_store()
    due = log.receive(polls, mart.last_capture_time(), mart.highest_key())
    if not due:
        return due
    rows = log.rows(due).withColumnRenamed("seq", "snapshot_key")
    monitored = activity.exclude_jobs(rows.filter(activity.is_running(rows)), mart.exclusions(tables.excluded))
    active = monitored.select("snapshot_key", F.col("captured_at").alias("as_of"), *ACTIVITY_COLUMNS)
    active = checkpointed(active)
    ticks = [(k, c) for c, _, k in due]
    seen, keep = series.history_since_stored(store, tables, active, ticks)
    # Kept before the headers, so that a snapshot never lacks its history. Jobs first seen in a
    # delivery that was completed late may have ended runs since.
    since = [(k, c) for c, _, k in log.numbered(ticks[0][0])]
    keep(since[-1][1], followed=active, visible_key=lambda end: series.first_visible_key(end, since))
    store_series(tables, mart, active, ticks, seen=seen)
    return due


def start_snapshot_stream(tables: SchedulerTables, mart: Mart, polls_dir: str, checkpoint: str,
                          available_now: bool = False, every: str = "1 minute"):
    """Run the capture for every polled activity extract as files arrive in ``polls_dir``.

    Each poll file is read with the poll schema. The checkpoint records which
    files were processed and the mart records which deliveries were
    accepted, so a restart resumes without losing or repeating a snapshot.
    """
    stream = mart.spark.readStream.schema(schemas.ACTIVITY_POLLS).parquet(table_files(polls_dir, "activity_polls"))

    def process(batch: DataFrame, batch_id: int) -> None:
        capture_poll_batch(tables, mart, batch)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def stored_series(mart: Mart) -> DataFrame:
    """Committed ``active_jobs`` rows with their capture time."""
    heads = mart.read("snapshots").select("snapshot_key", F.col("created_date").alias("captured_at"))
    return mart.read("active_jobs").join(heads, "snapshot_key").select(
        "snapshot_key", "captured_at", "job_id", "job_key", "start_execution_date", "last_executed_step_id",
        "job_duration", "steps_completed_duration", "last_step_completed", "average_remaining_duration",
        "estimated_completion_date")


# Historical backfill --------------------------------------------------------------------

def regular_ticks(first, count: int, every_seconds: int, first_key: int) -> list[tuple[int, _dt.datetime]]:
    start = _as_datetime(first)
    return [(first_key + i, start + _dt.timedelta(seconds=i * every_seconds)) for i in range(count)]


def backfill_frames(tables: SchedulerTables, ticks: list[tuple[int, object]], every_seconds: int,
                    history: DataFrame | None = None) -> tuple[DataFrame, series.SeriesHistory]:
    """The active rows a capture at each tick would have seen, rebuilt from history and activity.

    A run is active at tick ``t`` when ``start <= t < end``: finished runs come
    from outcome rows of any status, open runs from the current session and
    have no end. Each run is expanded only over the ticks it covers. The last
    executed step is the run's latest-ending step row visible at the tick.
    """
    spark = tables.spark

    history = tables.typed_history if history is None else history
    first_key, first = ticks[0][0], ts_lit(ticks[0][1])
    last_index = len(ticks) - 1
    overlapping = history.filter((F.col("step_id") == 0) & (F.col("start_date") <= ts_lit(ticks[-1][1])) & (F.col("end_date") > first))
    finished = outcome_runs(distinct_instances(overlapping)).select(
        "job_id", F.col("run_start").alias("start"), F.col("run_end").alias("end"))
    open_runs = activity.running_jobs(tables.activity, tables.sessions).select(
        "job_id", F.col("start_execution_date").alias("start"), F.lit(None).cast("timestamp_ntz").alias("end"))
    runs = activity.exclude_jobs(finished.unionByName(open_runs), tables.excluded)
    base = whole_seconds(first)
    frac = lambda c: whole_seconds(c) + F.when(
        F.date_part(F.lit("SECOND"), F.col(c)) - F.second(c) > 0, 0.5).otherwise(0.0)
    lo = F.greatest(F.lit(0).cast("long"), F.ceil((frac("start") - base) / every_seconds).cast("long"))
    hi = F.least(F.lit(last_index).cast("long"),
                 F.coalesce(F.ceil((frac("end") - base) / every_seconds).cast("long") - 1,
                            F.lit(last_index).cast("long")))
    covered = (runs.select("job_id", "start", lo.alias("_lo"), hi.alias("_hi"))
               .filter(F.col("_lo") <= F.col("_hi"))
               .select("job_id", F.col("start").alias("start_execution_date"),
                       F.explode(F.sequence("_lo", "_hi")).alias("_i")))
    runs_at_ticks = checkpointed(covered.select(
        (F.col("_i") + first_key).cast("long").alias("snapshot_key"),
        F.timestamp_add("SECOND", F.col("_i") * every_seconds, first).alias("as_of"),
        "job_id", "start_execution_date"))
    # The history of these jobs, stamped and stored once, serves the last-step
    # lookup here and every estimate and baseline built on the result.
    seen = series.SeriesHistory(history, runs_at_ticks, ticks, materialize=True)
    last = series.last_visible_step(runs_at_ticks, history, ticks, seen)
    rows = runs_at_ticks.join(last, ["snapshot_key", "job_id"], "left")
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.JOB_ACTIVITY.fields
              if f.name not in ("job_id", "start_execution_date", "last_executed_step_id")]
    active = rows.select("snapshot_key", "as_of", "job_id", "start_execution_date", "last_executed_step_id",
                         *others)
    return active, seen


def backfill_series(tables: SchedulerTables, mart: Mart, first, count: int = 60,
                    every_seconds: int = 60) -> list[tuple[int, _dt.datetime]]:
    """Store the snapshots a capture every ``every_seconds`` from ``first`` would have stored.

    Keys continue after the mart's highest key. Returns the ticks written.
    """
    ticks = regular_ticks(first, count, every_seconds, mart.highest_key() + 1)
    history = tables.typed_history
    active, seen = backfill_frames(tables, ticks, every_seconds, history)
    store_series(tables, mart, checkpointed(active), ticks, history, seen)
    return ticks
