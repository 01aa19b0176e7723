"""Learned duration and completion-time predictors, fitted and applied as grouped aggregates.

Both learn per-job medians from training examples with ``percentile_approx``:
the median minimises mean absolute error among constant predictions. Fitting is a ``groupBy`` with partial aggregation, so a
job with a third of all examples still sends one sketch per task, and
applying is a join with one row per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.functions import add_seconds, seconds_between

MEDIAN_ACCURACY = 10000


def _median(col: str):
    return F.percentile_approx(col, 0.5, MEDIAN_ACCURACY)


def fit_run_duration(train_runs: DataFrame) -> DataFrame:
    """Per job: the median succeeded run duration of the training runs (``median_duration``)."""
    return train_runs.groupBy("job_id").agg(_median("duration").cast("double").alias("median_duration"),
                                            F.count(F.lit(1)).alias("training_runs"))


def predict_run_duration(model: DataFrame, runs: DataFrame, train_runs: DataFrame) -> DataFrame:
    """``predicted_duration`` for each run: its job's median, else the median of all training runs."""
    overall = train_runs.agg(_median("duration").cast("double").alias("_overall")).withColumn("_one", F.lit(1))
    rows = (runs.join(model, "job_id", "left").withColumn("_one", F.lit(1))
            .join(F.broadcast(overall), "_one", "left"))
    return rows.select("run_instance_id", "job_id",
                       F.coalesce("median_duration", "_overall").alias("predicted_duration"))


# Fewest training examples a job needs before its learned shift is applied.
MIN_SHIFT_EXAMPLES = 3


def fit_completion(examples: DataFrame) -> DataFrame:
    """Per job: the median error of the rule estimate on finished training examples, and the typical run length.

    ``shift`` is the median of (actual end - rule estimate), the constant
    correction with the least absolute error on the training examples;
    ``typical`` is the median run length, used only when the rule gives no
    estimate. Jobs with fewer than ``MIN_SHIFT_EXAMPLES`` scored examples get
    no shift.
    """
    rows = (examples.withColumn("_residual", seconds_between("estimated_completion_date", "actual_end"))
            .withColumn("_length", seconds_between("start_execution_date", "actual_end")))
    return rows.groupBy("job_id").agg(
        F.when(F.count("_residual") >= MIN_SHIFT_EXAMPLES, _median("_residual")).cast("long").alias("shift"),
        _median("_length").cast("long").alias("typical"))


def predict_completion(model: DataFrame, rows: DataFrame) -> DataFrame:
    """``predicted_end`` for series rows: the rule estimate plus the job's shift, never before the tick.

    A row is only in the series while its run is active, so the run ends after
    the tick; raising a prediction to the tick can only bring it closer.
    Without a rule estimate the run start plus the typical length is used.
    """
    joined = rows.join(model, "job_id", "left")
    shifted = add_seconds("estimated_completion_date", F.coalesce("shift", F.lit(0).cast("long")))
    typical = add_seconds("start_execution_date", "typical")
    end = F.coalesce(shifted, typical, F.col("as_of"))
    return joined.select("snapshot_key", "job_id", "as_of", F.greatest(F.col("as_of"), end).alias("predicted_end"))
