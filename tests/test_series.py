"""Running totals of a series of snapshots, on small made-up histories."""

import datetime as dt

from jobwatch.operators.series import SeriesHistory

T = dt.datetime(2026, 11, 1)
HISTORY = ("job_id string, instance_id bigint, step_id int, run_status int, start_date timestamp_ntz, "
           "end_date timestamp_ntz, run_duration bigint")


def series(spark, ticks=1000):
    """Job a runs from minute 5 on and is shown by snapshots 6 and 900 of a snapshot a minute."""
    at = lambda minute: T + dt.timedelta(minutes=minute)
    rows = [("a", 1, 1, 1, at(-9), at(-8), 60), ("a", 2, 1, 1, at(6), at(7), 20), ("a", 3, 2, 1, at(700), at(701), 40),
            ("a", 4, 0, 1, at(-9), at(-6), 180), ("b", 5, 1, 1, at(0), at(1), 60)]
    active = spark.createDataFrame([(k, at(k - 1), "a", at(5), 1) for k in (6, 900)],
                                   "snapshot_key bigint, as_of timestamp_ntz, job_id string, start_execution_date timestamp_ntz, last_executed_step_id int")
    return SeriesHistory(spark.createDataFrame(rows, HISTORY), active, [(k + 1, at(k)) for k in range(ticks)])


def test_totals_at_the_snapshots_that_show_a_job(spark):
    seen = series(spark)
    steps = {(r.snapshot_key, r.job_step_id): (r.job_execution_count, r.average_duration) for r in seen.step_baseline().collect()}
    assert steps == {(6, 1): (1, 60), (900, 1): (2, 40), (900, 2): (1, 40)}
    assert {(r.snapshot_key, r.total_duration) for r in seen.job_baseline().collect()} == {(6, 180), (900, 180)}
    assert [(r.snapshot_key, r.steps_completed_duration, r.last_step_completed, r.latest_step)
            for r in seen.run_progress().collect()] == [(900, 60, 2, 2)]


def test_totals_are_not_spread_over_the_snapshots_between(spark):
    seen = series(spark)
    for totals in (seen.step_baseline(), seen.job_baseline()):
        assert "explode" not in totals._jdf.queryExecution().optimizedPlan().toString()
