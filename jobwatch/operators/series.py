"""Completion estimates for many snapshots at once (seconds precision).

A capture at instant ``t`` sees the history rows that ended by ``t``. Over a
series of snapshots that visibility only grows, so instead of copying the
history once per snapshot each row is stamped with the first snapshot that
sees it, aggregated once per (job, step, first snapshot), and turned into
running totals at those snapshots that show the job. The per-step tables then hold one
row per running job, step and snapshot, however long the history or the series is.

``active`` frames hold ``snapshot_key``, ``as_of``, ``job_id``,
``start_execution_date`` and ``last_executed_step_id``. ``ticks`` is the
list of ``(snapshot_key, as_of)`` of the series, keys consecutive and rising
with time; it is metadata of the series (one entry per snapshot), not data.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from jobwatch.functions import add_seconds, seconds_between, ts_lit, whole_seconds
from jobwatch.operators import history as hist_ops
from jobwatch.session import checkpointed
from jobwatch.sources.history_store import HistoryStore, duration_totals
from jobwatch.sources.tables import SchedulerTables, distinct_instances


def _regular_step(ticks: list[tuple[int, object]]) -> int | None:
    """The spacing in whole seconds when the ticks are evenly spaced on whole seconds, else None."""
    times = [t if isinstance(t, _dt.datetime) else _dt.datetime.fromisoformat(str(t)) for _, t in ticks]
    if len(times) < 2 or any(t.microsecond for t in times):
        return None
    steps = {int((b - a).total_seconds()) for a, b in zip(times, times[1:])}
    return steps.pop() if len(steps) == 1 and min((b - a).total_seconds() for a, b in zip(times, times[1:])) > 0 \
        else None


def first_visible_key(end: Column, ticks: list[tuple[int, object]]) -> Column:
    """Key of the first snapshot whose instant is at or after ``end``; NULL when none is.

    Evenly spaced ticks use arithmetic on the end instant; others count the
    ticks before it, unless the first one sees the row, as it does most history.
    """
    first_key = F.lit(int(ticks[0][0])).cast("long")
    step = _regular_step(ticks)
    if step is not None:
        first = ts_lit(ticks[0][1])
        has_fraction = (F.date_part(F.lit("SECOND"), end) - F.second(end)) > 0
        offset = whole_seconds(end) - whole_seconds(first) + F.when(has_fraction, 1).otherwise(0)
        before = F.greatest(F.lit(0).cast("long"), F.ceil(offset / step).cast("long"))
        return F.when(before < len(ticks), first_key + before)
    instants = F.array(*[ts_lit(t) for _, t in ticks])
    before = F.size(F.filter(instants, lambda t: t < end))
    return F.when(end <= instants[0], first_key).when(before < len(ticks), first_key + before)


def _running_totals(partial: DataFrame, keys: list[str], asked: DataFrame) -> DataFrame:
    """Per row of ``asked`` (``keys`` and ``snapshot_key``): count and total duration of the history visible by then.

    ``partial`` has the counts and totals of rows by ``_k``, the first snapshot
    that sees them. Only the snapshots asked for get a row, and those that see
    nothing are left out.
    """
    upto = _upto_snapshot(keys)
    totals = _with_asked(partial, asked, keys).select(
        *keys, "snapshot_key", F.sum("execution_count").over(upto).cast("long").alias("job_execution_count"),
        F.sum("total_duration").over(upto).cast("long").alias("total_duration"))
    return (totals.filter(F.col("snapshot_key").isNotNull() & F.col("job_execution_count").isNotNull())
            .withColumn("average_duration", F.call_function("div", F.col("total_duration"), F.col("job_execution_count"))))


def _with_asked(partial: DataFrame, asked: DataFrame, keys: list[str]) -> DataFrame:
    """``partial`` rows, and a row with ``snapshot_key`` for each snapshot whose running total is asked for."""
    return partial.unionByName(asked.select(*keys, "snapshot_key", F.col("snapshot_key").alias("_k")), allowMissingColumns=True)


def _upto_snapshot(keys: list[str]) -> WindowSpec:
    """All rows of ``keys`` that a snapshot sees, those it sees first included."""
    return Window.partitionBy(*keys).orderBy("_k").rangeBetween(Window.unboundedPreceding, Window.currentRow)


def succeeded_totals(rows: DataFrame) -> DataFrame:
    """Count and total duration of the succeeded rows per job, step and first snapshot that sees them."""
    return duration_totals(rows.filter("run_status = 1"), "_k")


# Width of the time buckets in which steps meet the runs they may belong to, in seconds.
STEP_BUCKET_SECONDS = 900


class SeriesHistory:
    """The history of the jobs active anywhere in a series, stamped with first visibility.

    ``history`` may still hold repeated copies of an instance: it is narrowed
    to the series' jobs first and only that subset is deduplicated. If the history was counted
    before, ``totals`` has its ``succeeded_totals``, and ``history`` need only
    hold the steps of the series' runs, without copies.
    """

    def __init__(self, history: DataFrame, active: DataFrame, ticks: list[tuple[int, object]],
                 materialize: bool = False, totals: DataFrame | None = None):
        self.active = active
        self.ticks = ticks
        self.rows = self._stamped(history if totals is not None else distinct_instances(self._narrowed(history)))
        if materialize:
            self.rows = checkpointed(self.rows)
        self.totals = succeeded_totals(self.rows) if totals is None else totals

    def _narrowed(self, history: DataFrame) -> DataFrame:
        history = history.select("job_id", "instance_id", "step_id", "run_status", "start_date", "end_date", "run_duration")
        return history.join(self.active.select("job_id").distinct(), "job_id", "left_semi")

    def _stamped(self, history: DataFrame) -> DataFrame:
        return (self._narrowed(history).withColumn("_k", first_visible_key(F.col("end_date"), self.ticks))
                .filter(F.col("_k").isNotNull()))

    def _baseline(self, of_steps: bool) -> DataFrame:
        keys = ["job_id", "job_step_id"] if of_steps else ["job_id"]
        totals = self.totals.filter(F.col("job_step_id") > 0 if of_steps else F.col("job_step_id") == 0)
        totals = totals.join(self.active.select("job_id").distinct(), "job_id", "left_semi").select(*keys, "_k", "execution_count", "total_duration")
        asked = self.active.select("snapshot_key", "job_id").distinct()
        if of_steps:
            asked = asked.join(totals.select(*keys).distinct(), "job_id")
        return _running_totals(totals, keys, asked)

    def step_baseline(self) -> DataFrame:
        return self._baseline(True)

    def job_baseline(self) -> DataFrame:
        return self._baseline(False)

    def run_progress(self) -> DataFrame:
        """Per active row: the succeeded steps of its run that its snapshot can see, and the latest-ending step of any status.

        Each step is matched once with its run, not with every snapshot of it.
        A run reaches from its start to the last snapshot that shows it, and
        meets the steps that start in the same stretch of time. What a run has
        done by each snapshot is then a running total over its steps.
        """
        run = ["job_id", "start_execution_date"]

        def bucket(time: Column) -> Column:
            return F.call_function("div", whole_seconds(time), F.lit(STEP_BUCKET_SECONDS))

        runs = self.active.groupBy(*run).agg(F.max("as_of").alias("_last"))
        runs = runs.withColumn("_b", F.explode(F.sequence(bucket(F.col("start_execution_date")), bucket(F.col("_last")))))
        steps = self.rows.filter("step_id > 0").withColumn("_b", bucket(F.col("start_date")))
        inside = (F.col("start_date") >= F.col("start_execution_date")) & (F.col("start_date") <= F.col("_last"))
        done = F.col("run_status") == 1
        partial = (steps.join(runs, ["job_id", "_b"]).filter(inside).groupBy(*run, "_k").agg(
            F.sum(F.when(done, F.col("run_duration"))).alias("_s"), F.max(F.when(done, F.col("step_id"))).alias("_m"),
            F.max(F.struct("end_date", "instance_id", "step_id")).alias("_l")))
        upto = _upto_snapshot(run)
        progress = _with_asked(partial, self.active.select("snapshot_key", *run).distinct(), run).select(
            *run, "snapshot_key", F.sum("_s").over(upto).cast("long").alias("steps_completed_duration"),
            F.max("_m").over(upto).alias("last_step_completed"), F.max("_l").over(upto)["step_id"].alias("latest_step"))
        return progress.filter(F.col("snapshot_key").isNotNull() & F.col("latest_step").isNotNull())


def history_since_stored(store: HistoryStore, tables: SchedulerTables, active: DataFrame,
                         ticks: list[tuple[int, object]]) -> tuple[SeriesHistory, Callable[..., None]]:
    """What each snapshot of a series sees, reading only the history that earlier ones left; and how to store the rest.

    Snapshots made anew, after others, start from the load that their first
    instant can see. The second result adds the history up to an instant to the
    store; its arguments are those of ``HistoryStore.load``. The new rows are
    counted once, for the snapshots and for the store.
    """
    raw = tables.raw_history
    known, latest = store.latest(by=ticks[0][1]), store.latest()
    fresh = store.fresh(raw, known, ticks[-1][1])
    # All of it had ended by the last instant, so some snapshot sees each row.
    added = checkpointed(succeeded_totals(fresh.withColumn("_k", first_visible_key(F.col("end_date"), ticks))))
    counted = store.totals(known).drop("added_count").withColumn("_k", F.lit(int(ticks[0][0])).cast("long"))
    seen = SeriesHistory(tables.steps_since(active), active, ticks, totals=counted.unionByName(added))

    def keep(until, **options) -> None:
        if known == latest and until == ticks[-1][1]:
            per_step = added.groupBy("job_id", "job_step_id").agg(*[F.sum(c).alias(c) for c in ("execution_count", "total_duration")])
            options |= {"fresh": fresh, "added": per_step}
        store.load(raw, until, **options)

    return seen, keep


def series_estimates(active: DataFrame, history: DataFrame, ticks: list[tuple[int, object]],
                     seen: SeriesHistory | None = None) -> DataFrame:
    """Every active row with elapsed time, progress, remaining time and estimated end at its own instant."""
    seen = seen or SeriesHistory(history, active, ticks)
    keys = ["snapshot_key", "job_id"]
    completed = seen.run_progress().select(*keys, "steps_completed_duration", "last_step_completed")
    base = seen.step_baseline()
    remaining = (active.select(*keys, "last_executed_step_id").join(base, keys)
                 .filter(F.col("job_step_id") > F.coalesce(F.col("last_executed_step_id"), F.lit(0)))
                 .groupBy(*keys).agg(F.sum("average_duration").cast("long").alias("average_remaining_duration")))
    rows = (active.withColumn("job_duration", seconds_between("start_execution_date", "as_of"))
            .join(completed, keys, "left").join(remaining, keys, "left"))
    spent = F.coalesce(F.col("steps_completed_duration"), F.col("job_duration"))
    return rows.withColumn(
        "estimated_completion_date",
        add_seconds(add_seconds("start_execution_date", spent), "average_remaining_duration"))


def last_visible_step(active: DataFrame, history: DataFrame, ticks: list[tuple[int, object]],
                      seen: SeriesHistory | None = None) -> DataFrame:
    """Per active row: the step of its run's latest-ending step row visible at its instant, any status."""
    progress = (seen or SeriesHistory(history, active, ticks)).run_progress()
    return progress.select("snapshot_key", "job_id", F.col("latest_step").alias("last_executed_step_id"))
