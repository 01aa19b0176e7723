"""Explicit schemas of the scheduler tables and of the snapshot mart.

Every read names its schema, so a missing column reads as NULL instead of
failing, and no read ever infers types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, TS, D, B, DT = (T.StringType(), T.IntegerType(), T.LongType(), T.TimestampNTZType(),
                         T.DoubleType(), T.BooleanType(), T.DateType())


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Scheduler tables, as extracted.
AGENT_SESSIONS = struct(("session_id", I), ("agent_start_date", TS))

JOB_CATALOG = struct(
    ("job_id", S), ("name", S), ("enabled", I), ("description", S), ("category_name", S),
    ("owner_login", S), ("date_created", TS), ("date_modified", TS), ("version_number", I))

JOB_STEPS = struct(
    ("job_id", S), ("step_id", I), ("step_name", S), ("subsystem", S), ("command", S),
    ("database_name", S), ("on_success_action", I), ("on_fail_action", I), ("retry_attempts", I))

JOB_HISTORY = struct(
    ("instance_id", L), ("job_id", S), ("step_id", I), ("step_name", S), ("sql_message_id", I),
    ("sql_severity", I), ("message", S), ("run_status", I), ("run_date", I), ("run_time", I),
    ("run_duration", I), ("retries_attempted", I), ("server", S))

ACTIVITY_FIELDS = (
    ("session_id", I), ("job_id", S), ("run_requested_date", TS), ("run_requested_source", S),
    ("queued_date", TS), ("start_execution_date", TS), ("last_executed_step_id", I),
    ("last_executed_step_date", TS), ("stop_execution_date", TS), ("job_history_id", L),
    ("next_scheduled_run_date", TS))

JOB_ACTIVITY = struct(*ACTIVITY_FIELDS)

ACTIVITY_POLLS = struct(("captured_at", TS), ("received_at", TS), *ACTIVITY_FIELDS)

EXCLUDED_JOBS = struct(("job_id", S))

JOB_DIM = struct(
    ("job_key", L), ("job_id", S), ("job_name", S), ("created_date", TS), ("modified_date", TS),
    ("version_number", I))

JOB_VERSIONS = struct(("job_id", S), ("version_number", I), ("valid_from", TS), ("changed_by", S))

POLL_DELIVERIES = struct(("captured_at", TS), ("received_at", TS))

SOURCE_SCHEMAS = {
    "agent_sessions": AGENT_SESSIONS,
    "job_catalog": JOB_CATALOG,
    "job_steps": JOB_STEPS,
    "job_history": JOB_HISTORY,
    "job_activity": JOB_ACTIVITY,
    "activity_polls": ACTIVITY_POLLS,
    "excluded_jobs": EXCLUDED_JOBS,
    "job_dim": JOB_DIM,
    "job_versions": JOB_VERSIONS,
    "poll_deliveries": POLL_DELIVERIES,
}

# Conformed history: one row per distinct, valid instance.
CLEAN_HISTORY = struct(
    ("instance_id", L), ("job_id", S), ("step_id", I), ("step_name", S), ("run_status", I),
    ("sql_message_id", I), ("message", S), ("start_date", TS), ("run_duration", L),
    ("run_duration_minute", L), ("end_date", TS))

# Mart tables. Keys, instance ids, counts and seconds are all bigint.
SNAPSHOTS = struct(("snapshot_key", L), ("created_date", TS))

JOBS = JOB_DIM

ACTIVE_JOBS = struct(
    ("snapshot_key", L), ("job_id", S), ("session_id", I), ("run_requested_date", TS),
    ("run_requested_source", S), ("queued_date", TS), ("start_execution_date", TS),
    ("last_executed_step_id", I), ("last_executed_step_date", TS), ("stop_execution_date", TS),
    ("job_history_id", L), ("next_scheduled_run_date", TS), ("job_key", L), ("job_duration", L),
    ("job_average_duration", L), ("estimated_completion_date", TS), ("steps_completed_duration", L),
    ("last_step_completed", I), ("average_remaining_duration", L))

ACTIVE_STEP_HISTORY = struct(
    ("snapshot_key", L), ("job_id", S), ("job_instance_id", L), ("job_step_id", I),
    ("job_step_name", S), ("run_status", I), ("start_date", TS), ("run_duration", L),
    ("end_date", TS), ("job_key", L))

ACTIVE_JOB_HISTORY = struct(
    ("snapshot_key", L), ("job_key", L), ("job_id", S), ("job_instance_id", L), ("run_status", I),
    ("start_date", TS), ("duration", L), ("end_date", TS))

JOB_BASELINE = struct(
    ("snapshot_key", L), ("job_key", L), ("job_id", S), ("job_execution_count", L), ("total_duration", L),
    ("average_duration", L))

STEP_BASELINE = struct(
    ("snapshot_key", L), ("job_key", L), ("job_id", S), ("job_step_id", I), ("job_execution_count", L),
    ("total_duration", L), ("average_duration", L))

LONG_RUNNING_ALERTS = struct(
    ("snapshot_key", L), ("job_id", S), ("job_key", L), ("start_execution_date", TS),
    ("job_duration", L), ("average_duration", L), ("job_execution_count", L), ("overrun_seconds", L))

# Tables of the simple capture, which keeps current catalog attributes and has no keys.
BASIC_ACTIVE_JOBS = struct(
    ("snapshot_key", L), ("job_id", S), ("session_id", I), ("start_execution_date", TS),
    ("last_executed_step_id", I), ("stop_execution_date", TS))

BASIC_JOB_CATALOG = struct(
    ("snapshot_key", L), ("job_id", S), ("job_name", S), ("version_number", I),
    ("date_created", TS), ("date_modified", TS))

BASIC_HISTORY = struct(
    ("snapshot_key", L), ("job_id", S), ("job_instance_id", L), ("job_step_id", I),
    ("job_step_name", S), ("run_status", I), ("start_date", TS), ("run_duration", L),
    ("end_date", TS))

MART_SCHEMAS = {
    "snapshots": SNAPSHOTS,
    "jobs": JOBS,
    "excluded_jobs": EXCLUDED_JOBS,
    "active_jobs": ACTIVE_JOBS,
    "active_step_history": ACTIVE_STEP_HISTORY,
    "active_job_history": ACTIVE_JOB_HISTORY,
    "job_baseline": JOB_BASELINE,
    "step_baseline": STEP_BASELINE,
    "long_running_alerts": LONG_RUNNING_ALERTS,
    "alerted_snapshots": SNAPSHOTS,
    "basic_active_jobs": BASIC_ACTIVE_JOBS,
    "basic_job_catalog": BASIC_JOB_CATALOG,
    "basic_history": BASIC_HISTORY,
}

# Fact tables stored once per snapshot key.
FACT_TABLES = ("active_jobs", "active_step_history", "active_job_history", "job_baseline",
               "step_baseline")
