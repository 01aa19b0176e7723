"""Held-out accuracy of the learned predictors."""

import datetime as dt
import os

from pyspark.sql import functions as F

from jobwatch.operators import models
from jobwatch.plans import jobs
from jobwatch.sources.tables import SchedulerTables


def test_run_duration_model_beats_the_training_mean(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    predicted = jobs.run_duration_model(spark, source)
    runs = jobs._succeeded_runs(SchedulerTables(spark, source))
    train = runs.filter(F.col("run_start") < F.lit("2026-11-16 00:00:00").cast("timestamp_ntz"))
    mean = train.groupBy("job_id").agg(F.call_function("div", F.sum("duration"), F.count(F.lit(1))).alias("mean"))
    scored = predicted.join(runs.select("run_instance_id", "duration"), "run_instance_id").join(mean, "job_id")
    ours, baseline, n = scored.agg(F.avg(F.abs(F.col("duration") - F.col("predicted_duration"))),
                                   F.avg(F.abs(F.col("duration") - F.col("mean"))), F.count(F.lit(1))).first()
    assert n > 0 and ours <= baseline
    assert predicted.count() == runs.filter(F.col("run_start") >= F.lit("2026-11-16 00:00:00").cast("timestamp_ntz")).count()


def test_completion_model_learns_the_rule_error_and_never_predicts_the_past(spark):
    t = lambda m: dt.datetime(2026, 11, 1) + dt.timedelta(minutes=m)
    cols = "snapshot_key bigint, job_id string, as_of timestamp_ntz, start_execution_date timestamp_ntz, " \
           "estimated_completion_date timestamp_ntz, actual_end timestamp_ntz"
    # Job a always ends 10 minutes after the rule says; job b has too few examples to learn from.
    train = spark.createDataFrame([(k, "a", t(k), t(0), t(20), t(30)) for k in range(1, 6)]
                                  + [(1, "b", t(1), t(0), t(5), t(9))], cols)
    test = spark.createDataFrame([(1, "a", t(40), t(35), t(50), t(60)), (2, "b", t(40), t(30), t(35), t(45)),
                                  (3, "c", t(40), t(30), None, None)], cols)
    got = {r["job_id"]: r["predicted_end"]
           for r in models.predict_completion(models.fit_completion(train), test).collect()}
    assert got == {"a": t(60), "b": t(40), "c": t(40)}
