"""The scheduler's activity: current session, running jobs, elapsed time, exclusions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.functions import norm_id, seconds_between, ts_lit

RUNNING_COLUMNS = [
    "job_id", "session_id", "run_requested_date", "run_requested_source", "queued_date",
    "start_execution_date", "last_executed_step_id", "last_executed_step_date",
    "job_history_id", "next_scheduled_run_date",
]


def current_session(sessions: DataFrame) -> DataFrame:
    """The highest session and its start: one row, or none when there are no sessions."""
    top = sessions.agg(F.max("session_id").alias("session_id"))
    return (sessions.join(F.broadcast(top), "session_id")
            .select("session_id", "agent_start_date").dropDuplicates(["session_id"]))


def current_session_id(sessions: DataFrame) -> DataFrame:
    """One row holding the highest ``session_id``: a single scalar, safe to broadcast."""
    return sessions.agg(F.max("session_id").alias("session_id"))


def _in_current_session(activity: DataFrame, sessions: DataFrame) -> DataFrame:
    return activity.join(F.broadcast(current_session_id(sessions)), "session_id")


def is_running(df: DataFrame) -> F.Column:
    return F.col("start_execution_date").isNotNull() & F.col("stop_execution_date").isNull()


def running_jobs(activity: DataFrame, sessions: DataFrame, keep_stop: bool = False) -> DataFrame:
    """Activity rows of the current session that have started and not stopped.

    Unfinished rows of older sessions were left over by a service restart and
    drop out here. Job ids come out lower-cased.
    """
    rows = (_in_current_session(activity, sessions).filter(is_running(activity))
            .withColumn("job_id", norm_id("job_id")))
    columns = RUNNING_COLUMNS + (["stop_execution_date"] if keep_stop else [])
    return rows.select(*columns)


def job_elapsed(running: DataFrame, as_of) -> DataFrame:
    """Adds ``job_duration``: second boundaries crossed from the run's start to ``as_of``."""
    return running.withColumn("job_duration", seconds_between("start_execution_date", ts_lit(as_of)))


def exclusion_ids(excluded: DataFrame) -> DataFrame:
    """The do-not-monitor list as distinct lower-case ids."""
    return excluded.select(norm_id("job_id").alias("job_id")).filter(F.col("job_id").isNotNull()).distinct()


def exclude_jobs(running: DataFrame, excluded: DataFrame) -> DataFrame:
    """Running rows whose job is not on the list; repeats and case variants in the list are harmless."""
    return running.join(exclusion_ids(excluded), "job_id", "left_anti")


def monitored_jobs(activity: DataFrame, sessions: DataFrame, excluded: DataFrame,
                   keep_stop: bool = False) -> DataFrame:
    """Running, non-excluded jobs: the set a capture follows."""
    return exclude_jobs(running_jobs(activity, sessions, keep_stop), excluded)


def activity_states(activity: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every activity row with its run state.

    ``not_started`` (no start), ``finished`` (start and stop), ``running``
    (started, not stopped, current session) or ``left_over`` (started, not
    stopped, an older session).
    """
    flag = (sessions.agg(F.max("session_id").alias("session_id"))
            .withColumn("_current", F.lit(True)))
    rows = activity.join(F.broadcast(flag), "session_id", "left")
    is_current = F.coalesce(F.col("_current"), F.lit(False))
    start, stop = F.col("start_execution_date"), F.col("stop_execution_date")
    state = (F.when(start.isNull(), "not_started")
             .when(stop.isNotNull(), "finished")
             .when(is_current, "running")
             .otherwise("left_over"))
    return rows.select(
        "session_id", norm_id("job_id").alias("job_id"), is_current.alias("is_current"),
        "start_execution_date", "stop_execution_date", state.alias("state"))


def orphaned_runs(activity: DataFrame, sessions: DataFrame) -> DataFrame:
    """Runs left unfinished in older sessions, with the start of the session that ended them.

    The session table holds one row per service start, so it is small; the
    next session is found with ``lead`` over it.
    """
    following = Window.orderBy("session_id")
    ends = sessions.select(
        "session_id", F.lead("agent_start_date").over(following).alias("session_ended_at"))
    top = sessions.agg(F.max("session_id").alias("session_id"))
    older = activity.join(F.broadcast(top), "session_id", "left_anti").filter(is_running(activity))
    return (older.join(F.broadcast(ends), "session_id", "left")
            .select("session_id", norm_id("job_id").alias("job_id"), "start_execution_date",
                    "last_executed_step_id", "session_ended_at"))
