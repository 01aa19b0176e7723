"""A small hand-worked scheduler extract that exercises every edge of the estimate.

Jobs are named by letter. At 09:03 on 2021-03-23: A is mid-run, B is still in
its first step, C has no history, D's last step failed, E is past its last
known step, F's estimate lies in the past, G is excluded, H is left over from
an older session, I has finished, J has not started and K is not catalogued.
"""

import datetime as dt

import pytest

from jobwatch.plans import jobs

AS_OF = "2021-03-23 09:03:00"
LETTERS = "ABCDEFGHIJK"


def t(h, m, s=0, day=23):
    return dt.datetime(2021, 3, day, h, m, s)


@pytest.fixture(scope="module")
def extract(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("extract")
    sessions = [(1, t(7, 0)), (2, t(8, 30))]
    activity = [
        (2, "A", t(9, 0), 1, None), (2, "B", t(9, 0), None, None), (2, "C", t(9, 0), None, None),
        (2, "D", t(9, 0), 1, None), (2, "E", t(9, 0), 1, None), (2, "F", t(9, 0), 1, None),
        (2, "G", t(9, 0), None, None), (1, "H", t(8, 0), None, None), (2, "I", t(8, 0), 1, t(8, 1)),
        (2, "J", None, None, None), (2, "K", t(9, 0), None, None),
    ]
    history = [
        (1, "A", 1, 1, 20210321, 90000, 130), (2, "A", 2, 1, 20210321, 90130, 245),
        (3, "A", 0, 1, 20210321, 90000, 415), (4, "A", 1, 1, 20210322, 90000, 101),
        (5, "A", 2, 1, 20210322, 90101, 300), (6, "A", 0, 1, 20210322, 90000, 401),
        (7, "A", 1, 1, 20210323, 90000, 210), (8, "B", 1, 1, 20210323, 0, 45),
        (9, "B", 2, 1, 20210323, 45, 100), (10, "B", 0, 1, 20210323, 0, 145),
        (11, "D", 1, 1, 20210321, 233000, 10203), (12, "D", 2, 1, 20210322, 3203, 1000),
        (13, "D", 0, 1, 20210321, 233000, 11203), (14, "D", 1, 0, 20210323, 90000, 20),
        (15, "E", 1, 1, 20210322, 90000, 100), (16, "E", 0, 1, 20210322, 90000, 100),
        (17, "E", 1, 1, 20210323, 90000, 100), (18, "F", 1, 1, 20210322, 90000, 100),
        (19, "F", 2, 1, 20210322, 90100, 100), (20, "F", 0, 1, 20210322, 90000, 200),
        (21, "F", 1, 1, 20210323, 90000, 100),
    ]
    catalog = [(j, f"job {j}", 1, None, "General", "owner", t(0, 0, day=1), None, 1)
               for j in LETTERS if j != "K"]
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(str(root / f"{name}.parquet"))
    write(sessions, "session_id int, agent_start_date timestamp_ntz", "agent_sessions")
    write([(s, j, None, "1", None, start, last, None, stop, None, None) for s, j, start, last, stop in activity],
          "session_id int, job_id string, run_requested_date timestamp_ntz, run_requested_source string, "
          "queued_date timestamp_ntz, start_execution_date timestamp_ntz, last_executed_step_id int, "
          "last_executed_step_date timestamp_ntz, stop_execution_date timestamp_ntz, job_history_id bigint, "
          "next_scheduled_run_date timestamp_ntz", "job_activity")
    write([(i, j, s, "(Job outcome)" if s == 0 else f"step {s}", 0, 0, None, st, d, tm, du, 0, "srv")
           for i, j, s, st, d, tm, du in history],
          "instance_id bigint, job_id string, step_id int, step_name string, sql_message_id int, "
          "sql_severity int, message string, run_status int, run_date int, run_time int, run_duration int, "
          "retries_attempted int, server string", "job_history")
    write(catalog, "job_id string, name string, enabled int, description string, category_name string, "
                   "owner_login string, date_created timestamp_ntz, date_modified timestamp_ntz, version_number int",
          "job_catalog")
    write([("g",)], "job_id string", "excluded_jobs")
    write([], "job_key bigint, job_id string, job_name string, created_date timestamp_ntz, "
              "modified_date timestamp_ntz, version_number int", "job_dim")
    return str(root)


def by_job(df, *cols):
    return {r["job_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_running_and_monitored_counts(spark, extract):
    assert jobs.running_jobs(spark, extract).count() == 8
    assert jobs.exclude_jobs(spark, extract).count() == 7


def test_completion_estimate_matches_the_worked_values(spark, extract):
    df = jobs.completion_estimate(spark, extract, as_of=AS_OF)
    cols = ("job_key", "job_duration", "steps_completed_duration", "last_step_completed",
            "average_remaining_duration", "estimated_completion_date")
    minute = by_job(df.filter("duration_precision = 'minute'"), *cols)
    second = by_job(df.filter("duration_precision = 'second'"), *cols)
    assert minute == {
        "a": (1, 180, 120, 1, 150, t(9, 4, 30)), "b": (2, 180, None, None, 60, t(9, 4)),
        "c": (3, 180, None, None, None, None), "d": (4, 180, None, None, 600, t(9, 13)),
        "e": (5, 180, 60, 1, None, None), "f": (6, 180, 60, 1, 60, t(9, 2)),
        "k": (None, 180, None, None, None, None)}
    assert second == {
        "a": (1, 180, 130, 1, 172, t(9, 5, 2)), "b": (2, 180, None, None, 105, t(9, 4, 45)),
        "c": (3, 180, None, None, None, None), "d": (4, 180, None, None, 600, t(9, 13)),
        "e": (5, 180, 60, 1, None, None), "f": (6, 180, 60, 1, 60, t(9, 2)),
        "k": (None, 180, None, None, None, None)}


def test_step_baseline_truncates_means(spark, extract):
    df = jobs.step_baseline(spark, extract, as_of=AS_OF).filter("job_id = 'a'")
    got = {(r["duration_precision"], r["job_step_id"]): (r["job_execution_count"], r["total_duration"],
                                                         r["average_duration"]) for r in df.collect()}
    assert got == {("minute", 1): (3, 240, 80), ("second", 1): (3, 281, 93),
                   ("minute", 2): (2, 300, 150), ("second", 2): (2, 345, 172)}


def test_overrun_alerts_and_adjusted_estimate(spark, extract):
    over = by_job(jobs.long_running_jobs(spark, extract, as_of=AS_OF), "overrun_seconds")
    assert over == {"b": (75,), "e": (120,), "f": (60,)}
    adjusted = by_job(jobs.completion_estimate_adjusted(spark, extract, as_of=AS_OF), "adjusted_completion_date")
    assert adjusted == {"a": (t(9, 5, 2),), "b": (t(9, 4),), "c": (None,), "d": (t(9, 10, 20),),
                        "e": (None,), "f": (t(9, 3),), "k": (None,)}
    steps = jobs.step_completion_estimate(spark, extract, as_of=AS_OF).filter("job_id = 'b'")
    assert {r["job_step_id"]: r["predicted_end"] for r in steps.collect()} == {1: t(9, 3), 2: t(9, 4)}


def test_history_copies_and_today_filter(spark, extract):
    assert jobs.active_step_history(spark, extract, as_of=AS_OF).count() == 14
    assert jobs.active_job_history(spark, extract, as_of=AS_OF).count() == 6
    assert jobs.active_history_all(spark, extract, as_of=AS_OF).count() == 20
    today = jobs.history_today(spark, extract, as_of=AS_OF)
    assert sorted(r["job_instance_id"] for r in today.collect()) == [7, 9, 17, 21]
