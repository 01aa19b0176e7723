"""Progress of each running job, its remaining time and its predicted end.

``active`` frames hold one row per running job with ``job_id``,
``start_execution_date`` and ``last_executed_step_id``; when they also carry
``snapshot_key`` every join and aggregate includes it, so the same functions
serve one snapshot or many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.functions import add_seconds, seconds_between, ts_lit


def _keys(active: DataFrame) -> list[str]:
    return (["snapshot_key"] if "snapshot_key" in active.columns else []) + ["job_id"]


def completed_steps(active: DataFrame, step_history: DataFrame) -> DataFrame:
    """Summed duration and highest step of succeeded steps that started at or after the run start.

    Run membership is by start time, compared exactly: a step logged in whole
    seconds before a run started at a fraction of that second is outside it.
    A step that succeeded twice counts twice.
    """
    keys = _keys(active)
    history_keys = [k for k in keys if k in step_history.columns]
    runs = active.select(*keys, "start_execution_date")
    joined = runs.join(step_history, history_keys).filter(
        F.col("start_date") >= F.col("start_execution_date"))
    return joined.groupBy(*keys).agg(
        F.sum("run_duration").cast("long").alias("completed_second"),
        F.sum("run_duration_minute").cast("long").alias("completed_minute"),
        F.max("job_step_id").alias("last_step_completed"))


def remaining_duration(active: DataFrame, step_base: DataFrame) -> DataFrame:
    """Sum of step means over the steps numbered above the last executed step.

    Steps are taken to run in numeric order; one that never succeeded has no
    mean and adds nothing. With no such step there is no row.
    """
    keys = _keys(active)
    base_keys = [k for k in keys if k in step_base.columns]
    joined = active.select(*keys, "last_executed_step_id").join(step_base, base_keys).filter(
        F.col("job_step_id") > F.coalesce(F.col("last_executed_step_id"), F.lit(0)))
    return joined.groupBy(*keys).agg(
        F.sum("average_second").cast("long").alias("remaining_second"),
        F.sum("average_minute").cast("long").alias("remaining_minute"))


def completion_estimate(active: DataFrame, completed: DataFrame, remaining: DataFrame) -> DataFrame:
    """Every running row with progress, remaining time and the estimate, both precisions side by side.

    estimate = start + coalesce(completed, elapsed) + remaining; NULL while no
    remaining step has a mean. No row is dropped.
    """
    keys = _keys(active)
    rows = active.join(completed, keys, "left").join(remaining, keys, "left")
    for p in ("second", "minute"):
        spent = F.coalesce(F.col(f"completed_{p}"), F.col("job_duration"))
        rows = rows.withColumn(
            f"estimate_{p}", add_seconds(add_seconds("start_execution_date", spent), f"remaining_{p}"))
    return rows


ESTIMATE_COLUMNS = {
    "steps_completed_duration": ("completed_second", "completed_minute"),
    "average_remaining_duration": ("remaining_second", "remaining_minute"),
    "estimated_completion_date": ("estimate_second", "estimate_minute"),
}


def job_average_attach(active: DataFrame, job_base: DataFrame) -> DataFrame:
    """Adds ``job_average_duration`` and ``job_execution_count`` (seconds); NULL without succeeded runs."""
    keys = _keys(active)
    base = job_base.select(*[k for k in keys if k in job_base.columns],
                           F.col("average_second").alias("job_average_duration"),
                           "job_execution_count")
    return active.join(base, [k for k in keys if k in job_base.columns], "left")


def long_running_jobs(active: DataFrame, job_base: DataFrame, factor: float = 1.0, min_runs: int = 1) -> DataFrame:
    """Alert rows: running longer than ``factor`` times the mean of at least ``min_runs`` succeeded runs.

    Both frames are stored facts and are compared within each snapshot.
    """
    base = job_base.select("snapshot_key", "job_id", "job_execution_count", "average_duration")
    return (active.join(base, ["snapshot_key", "job_id"])
            .filter((F.col("job_execution_count") >= min_runs) & (F.col("job_duration") > F.lit(float(factor)) * F.col("average_duration")))
            .withColumn("overrun_seconds", F.col("job_duration") - F.col("average_duration")))


def step_overrun_alerts(active: DataFrame, run_steps: DataFrame, step_base: DataFrame, as_of) -> DataFrame:
    """Running jobs whose current step has run longer than its mean succeeded duration.

    The current step follows the last executed one, unless all rows of that one
    in this run are retries: then it is being tried again.
    """
    run = ["job_id", "start_execution_date"]
    last = F.coalesce("last_executed_step_id", F.lit(0))
    own = (active.select(*run, "last_executed_step_id").join(run_steps.select("job_id", "step_id", "run_status", "start_date", "end_date"), "job_id")
           .filter(F.col("start_date") >= F.col("start_execution_date")))
    of_last = F.when(F.col("step_id") == F.col("last_executed_step_id"), F.col("run_status") == 2)
    progress = own.groupBy(*run).agg(F.max("end_date").alias("_ended"), F.coalesce(F.every(of_last), F.lit(False)).alias("_retried"))
    rows = active.select(*run, "last_executed_step_id").join(progress, run, "left").select(
        "job_id", (last + F.when(F.col("_retried"), 0).otherwise(1)).alias("job_step_id"),
        F.coalesce("_ended", "start_execution_date").alias("step_started"))
    rows = (rows.withColumn("step_elapsed", seconds_between("step_started", ts_lit(as_of)))
            .join(step_base.select("job_id", "job_step_id", F.col("average_second").alias("average_duration")), ["job_id", "job_step_id"]))
    return rows.filter("step_elapsed > average_duration").withColumn("overrun_seconds", F.col("step_elapsed") - F.col("average_duration"))


def step_completion_estimate(active: DataFrame, run_steps: DataFrame, step_base: DataFrame,
                             as_of) -> DataFrame:
    """A predicted end for every remaining step of each running job (seconds precision).

    The current step began at the latest end among this run's step rows of any
    status, or at the run start. It ends at ``greatest(as_of, began + mean)``;
    each later step adds its own mean. ``run_steps`` holds step rows of any
    status with ``job_id``, ``start_date`` and ``end_date``. With ``as_of``
    None, each active row's own ``as_of`` column is used.
    """
    keys = _keys(active)
    hist_keys = [k for k in keys if k in run_steps.columns]
    base_keys = [k for k in keys if k in step_base.columns]
    runs = active.select(*keys, "start_execution_date", "last_executed_step_id",
                         *(["as_of"] if as_of is None else []))
    began = (runs.join(run_steps.select(*hist_keys, "start_date", "end_date"), hist_keys)
             .filter(F.col("start_date") >= F.col("start_execution_date"))
             .groupBy(*keys).agg(F.max("end_date").alias("_last_end")))
    steps = (runs.join(began, keys, "left")
             .join(step_base.select(*base_keys, "job_step_id", F.col("average_second").alias("average_duration")),
                   base_keys)
             .filter(F.col("job_step_id") > F.coalesce(F.col("last_executed_step_id"), F.lit(0))))
    order = Window.partitionBy(*keys).orderBy("job_step_id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.coalesce(F.col("_last_end"), F.col("start_execution_date"))
    first_mean = F.first("average_duration").over(upto)
    now = F.col("as_of") if as_of is None else ts_lit(as_of)
    first_end = F.greatest(now, add_seconds(start, first_mean))
    later = F.sum("average_duration").over(upto) - first_mean
    return steps.withColumn("predicted_end", add_seconds(first_end, later.cast("long")))


def completion_estimate_adjusted(active: DataFrame, step_estimates: DataFrame) -> DataFrame:
    """Job estimate that counts time already spent in the current step: the last step's predicted end."""
    keys = _keys(active)
    last = step_estimates.groupBy(*keys).agg(F.max("predicted_end").alias("adjusted_completion_date"))
    return active.join(last, keys, "left")
