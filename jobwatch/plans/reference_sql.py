"""Reference SQL (DuckDB dialect) stating what the capture-time query jobs return.

The tables are the scheduler extract, registered as views under their file
names. The tests run each statement beside the Spark job and compare results.
The snapshot instant is the extract instant used by the jobs' defaults.
"""

AS_OF = "TIMESTAMP '2026-11-30 02:40:00'"

# Shared common table expressions: conformed history, current session, running
# and monitored jobs, the loaded dimension and the monitored jobs with keys.
COMMON_CTES = f"""
raw_hist AS (
  SELECT * FROM job_history QUALIFY row_number() OVER (PARTITION BY instance_id) = 1
),
typed_hist AS (
  SELECT instance_id, lower(job_id) AS job_id, step_id, step_name, run_status, sql_message_id, message,
         CASE WHEN run_date BETWEEN 10101 AND 99991231 AND run_time BETWEEN 0 AND 235959
                   AND (run_time // 100) % 100 < 60 AND run_time % 100 < 60
                   AND try_cast(printf('%04d-%02d-%02d', run_date // 10000, (run_date // 100) % 100,
                                       run_date % 100) AS DATE) IS NOT NULL
              THEN make_timestamp(run_date // 10000, (run_date // 100) % 100, run_date % 100,
                                  run_time // 10000, (run_time // 100) % 100, run_time % 100) END AS start_date,
         (run_duration::BIGINT // 10000) * 3600 + ((run_duration::BIGINT // 100) % 100) * 60
           + run_duration::BIGINT % 100 AS dur_s,
         (run_duration::BIGINT // 10000) * 3600 + ((run_duration::BIGINT // 100) % 100) * 60 AS dur_m
  FROM raw_hist
),
hist AS (
  SELECT *, start_date + to_seconds(dur_s) AS end_date FROM typed_hist WHERE start_date IS NOT NULL
),
cur AS (SELECT max(session_id) AS session_id FROM agent_sessions),
running AS (
  SELECT lower(a.job_id) AS job_id, a.session_id, a.run_requested_date, a.run_requested_source,
         a.queued_date, a.start_execution_date, a.last_executed_step_id, a.last_executed_step_date,
         a.stop_execution_date, a.job_history_id, a.next_scheduled_run_date
  FROM job_activity a JOIN cur ON a.session_id = cur.session_id
  WHERE a.start_execution_date IS NOT NULL AND a.stop_execution_date IS NULL
),
excl AS (SELECT DISTINCT lower(job_id) AS job_id FROM excluded_jobs),
mon AS (SELECT * FROM running r WHERE NOT EXISTS (SELECT 1 FROM excl e WHERE e.job_id = r.job_id)),
dim AS (
  SELECT job_key, lower(job_id) AS job_id, job_name, created_date, modified_date, version_number FROM job_dim
),
newj AS (
  SELECT lower(c.job_id) AS job_id, c.name, c.date_created, c.date_modified, c.version_number
  FROM job_catalog c
  WHERE lower(c.job_id) IN (SELECT job_id FROM mon) AND lower(c.job_id) NOT IN (SELECT job_id FROM dim)
),
dimall AS (
  SELECT * FROM dim
  UNION ALL
  SELECT (SELECT coalesce(max(job_key), 0) FROM dim) + row_number() OVER (ORDER BY job_id),
         job_id, name, date_created, date_modified, version_number
  FROM newj
),
act AS (
  SELECT m.*, epoch_us({AS_OF}) // 1000000 - epoch_us(m.start_execution_date) // 1000000 AS job_duration,
         d.job_key
  FROM mon m LEFT JOIN dimall d ON d.job_id = m.job_id
),
sh AS (SELECT * FROM hist WHERE step_id > 0 AND run_status = 1 AND job_id IN (SELECT job_id FROM act)),
jh AS (SELECT * FROM hist WHERE step_id = 0 AND run_status = 1 AND job_id IN (SELECT job_id FROM act)),
sb AS (
  SELECT job_id, step_id, count(*)::BIGINT AS c, sum(dur_s)::BIGINT AS ts, sum(dur_m)::BIGINT AS tm
  FROM sh GROUP BY job_id, step_id
),
jb AS (
  SELECT job_id, count(*)::BIGINT AS c, sum(dur_s)::BIGINT AS ts, sum(dur_m)::BIGINT AS tm
  FROM jh GROUP BY job_id
),
cs AS (
  SELECT a.job_id, sum(h.dur_s)::BIGINT AS cs, sum(h.dur_m)::BIGINT AS cm, max(h.step_id) AS ls
  FROM act a JOIN sh h ON h.job_id = a.job_id AND h.start_date >= a.start_execution_date
  GROUP BY a.job_id
),
rd AS (
  SELECT a.job_id, sum(b.ts // b.c)::BIGINT AS rs, sum(b.tm // b.c)::BIGINT AS rm
  FROM act a JOIN sb b ON b.job_id = a.job_id AND b.step_id > coalesce(a.last_executed_step_id, 0)
  GROUP BY a.job_id
),
est AS (
  SELECT a.*, cs.cs, cs.cm, cs.ls, rd.rs, rd.rm,
         a.start_execution_date + to_seconds(coalesce(cs.cs, a.job_duration)) + to_seconds(rd.rs) AS es,
         a.start_execution_date + to_seconds(coalesce(cs.cm, a.job_duration)) + to_seconds(rd.rm) AS em
  FROM act a LEFT JOIN cs ON cs.job_id = a.job_id LEFT JOIN rd ON rd.job_id = a.job_id
)
"""


def _with(body: str) -> str:
    return f"WITH {COMMON_CTES}\n{body}"


CURRENT_SESSION_SQL = _with("""
SELECT s.session_id, s.agent_start_date FROM agent_sessions s JOIN cur ON s.session_id = cur.session_id
""")

RUNNING_JOBS_SQL = _with("""
SELECT job_id, session_id, run_requested_date, run_requested_source, queued_date, start_execution_date,
       last_executed_step_id, last_executed_step_date, job_history_id, next_scheduled_run_date
FROM running
""")

JOB_ELAPSED_SQL = _with(f"""
SELECT job_id, start_execution_date,
       epoch_us({AS_OF}) // 1000000 - epoch_us(start_execution_date) // 1000000 AS job_duration
FROM running
""")

EXCLUDE_JOBS_SQL = _with("SELECT job_id, start_execution_date FROM mon")

NEW_JOBS_SQL = _with("SELECT job_id, name, date_created, date_modified, version_number FROM newj")

JOB_DIM_LOAD_SQL = _with("""
SELECT job_key::BIGINT AS job_key, job_id, job_name, created_date, modified_date, version_number FROM dimall
""")

JOB_KEY_LOOKUP_SQL = _with("SELECT job_id, start_execution_date, job_key::BIGINT AS job_key FROM act")

ACTIVE_STEP_HISTORY_SQL = _with("""
SELECT instance_id AS job_instance_id, job_id, step_id AS job_step_id, step_name AS job_step_name,
       run_status, start_date, end_date, dur_s AS run_duration
FROM sh
""")

ACTIVE_JOB_HISTORY_SQL = _with("""
SELECT instance_id AS job_instance_id, job_id, run_status, start_date, dur_s AS duration, end_date FROM jh
""")

ACTIVE_HISTORY_ALL_SQL = _with("""
SELECT instance_id AS job_instance_id, job_id, step_id AS job_step_id, step_name AS job_step_name,
       run_status, start_date, dur_s AS run_duration, end_date
FROM hist WHERE run_status = 1 AND job_id IN (SELECT job_id FROM running)
""")

JOB_BASELINE_SQL = _with("""
SELECT job_id, 'second' AS duration_precision, c AS job_execution_count, ts AS total_duration,
       ts // c AS average_duration FROM jb
UNION ALL
SELECT job_id, 'minute', c, tm, tm // c FROM jb
""")

STEP_BASELINE_SQL = _with("""
SELECT job_id, step_id AS job_step_id, 'second' AS duration_precision, c AS job_execution_count,
       ts AS total_duration, ts // c AS average_duration FROM sb
UNION ALL
SELECT job_id, step_id, 'minute', c, tm, tm // c FROM sb
""")

COMPLETED_STEPS_SQL = _with("""
SELECT job_id, 'second' AS duration_precision, cs AS steps_completed_duration, ls AS last_step_completed FROM cs
UNION ALL
SELECT job_id, 'minute', cm, ls FROM cs
""")

REMAINING_DURATION_SQL = _with("""
SELECT job_id, 'second' AS duration_precision, rs AS average_remaining_duration FROM rd
UNION ALL
SELECT job_id, 'minute', rm FROM rd
""")

COMPLETION_ESTIMATE_SQL = _with("""
SELECT job_id, 'second' AS duration_precision, job_key::BIGINT AS job_key, start_execution_date,
       last_executed_step_id, job_duration, NULL::BIGINT AS job_average_duration,
       cs AS steps_completed_duration, ls AS last_step_completed, rs AS average_remaining_duration,
       es AS estimated_completion_date
FROM est
UNION ALL
SELECT job_id, 'minute', job_key::BIGINT, start_execution_date, last_executed_step_id, job_duration,
       NULL::BIGINT, cm, ls, rm, em
FROM est
""")

JOB_AVERAGE_ATTACH_SQL = _with("""
SELECT a.job_id, a.start_execution_date, a.job_duration, jb.ts // jb.c AS job_average_duration,
       jb.c AS job_execution_count
FROM act a LEFT JOIN jb ON jb.job_id = a.job_id
""")

LONG_RUNNING_JOBS_SQL = _with("""
SELECT a.job_id, a.start_execution_date, a.job_duration, jb.ts // jb.c AS average_duration,
       jb.c AS job_execution_count, a.job_duration - jb.ts // jb.c AS overrun_seconds
FROM act a JOIN jb ON jb.job_id = a.job_id
WHERE jb.c >= 1 AND a.job_duration > 1.0 * (jb.ts // jb.c)
""")

STEP_COMPLETION_ESTIMATE_SQL = _with(f"""
, began AS (
  SELECT a.job_id, max(h.end_date) AS last_end
  FROM act a JOIN hist h ON h.job_id = a.job_id AND h.step_id > 0 AND h.start_date >= a.start_execution_date
  GROUP BY a.job_id
), steps AS (
  SELECT a.job_id, b.step_id AS job_step_id, b.ts // b.c AS average_duration,
         coalesce(g.last_end, a.start_execution_date) AS began
  FROM act a LEFT JOIN began g ON g.job_id = a.job_id
  JOIN sb b ON b.job_id = a.job_id AND b.step_id > coalesce(a.last_executed_step_id, 0)
), ordered AS (
  SELECT *, first_value(average_duration) OVER w AS first_mean, sum(average_duration) OVER w AS cum
  FROM steps WINDOW w AS (PARTITION BY job_id ORDER BY job_step_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT job_id, job_step_id, average_duration,
       greatest({AS_OF}, began + to_seconds(first_mean)) + to_seconds((cum - first_mean)::BIGINT) AS predicted_end
FROM ordered
""")

COMPLETION_ESTIMATE_ADJUSTED_SQL = STEP_COMPLETION_ESTIMATE_SQL.replace(
    """SELECT job_id, job_step_id, average_duration,
       greatest(""", """, pe AS (SELECT job_id, job_step_id, average_duration,
       greatest(""") + """)
SELECT a.job_id, max(pe.predicted_end) AS adjusted_completion_date
FROM act a LEFT JOIN pe ON pe.job_id = a.job_id GROUP BY a.job_id
"""

HISTORY_TODAY_SQL = _with(f"""
SELECT instance_id AS job_instance_id, job_id, step_id AS job_step_id, start_date, dur_s AS run_duration
FROM hist
WHERE run_status = 1 AND job_id IN (SELECT job_id FROM running)
  AND start_date > CAST(CAST({AS_OF} AS DATE) AS TIMESTAMP)
""")

STEP_DURATION_AUDIT_SQL = _with("""
SELECT row_number() OVER (ORDER BY start_date DESC, instance_id DESC)::BIGINT AS row_order,
       instance_id AS job_instance_id, job_id, step_id AS job_step_id, start_date, end_date,
       dur_m AS stored_duration, epoch_us(end_date) // 1000000 - epoch_us(start_date) // 1000000 AS seconds_duration,
       epoch_us(end_date) // 1000000 - epoch_us(start_date) // 1000000 - dur_m AS lost_seconds
FROM sh
""")

HISTORY_NORMALIZE_SQL = _with("""
SELECT instance_id, 'second' AS duration_precision, job_id, step_id, step_name, run_status, start_date,
       dur_s AS run_duration, end_date FROM hist
UNION ALL
SELECT instance_id, 'minute', job_id, step_id, step_name, run_status, start_date, dur_m, end_date FROM hist
""")

ORPHANED_RUNS_SQL = _with("""
SELECT a.session_id, lower(a.job_id) AS job_id, a.start_execution_date, a.last_executed_step_id,
       (SELECT s.agent_start_date FROM agent_sessions s WHERE s.session_id > a.session_id
        ORDER BY s.session_id LIMIT 1) AS session_ended_at
FROM job_activity a
WHERE a.session_id <> (SELECT session_id FROM cur)
  AND a.start_execution_date IS NOT NULL AND a.stop_execution_date IS NULL
""")

JOB_CATALOG_SNAPSHOT_SQL = _with("""
SELECT lower(c.job_id) AS job_id, c.name AS job_name, c.version_number, c.date_modified,
       d.job_name AS dim_job_name, coalesce(d.job_name IS NOT NULL AND d.job_name <> c.name, false) AS renamed
FROM job_catalog c LEFT JOIN dim d ON d.job_id = lower(c.job_id)
WHERE lower(c.job_id) IN (SELECT job_id FROM running)
""")

JOB_RENAME_AUDIT_SQL = _with("""
SELECT d.job_key::BIGINT AS job_key, d.job_id, d.job_name AS dim_name, c.name AS catalog_name,
       c.version_number AS catalog_version,
       CASE WHEN c.job_id IS NULL THEN 'deleted' ELSE 'renamed' END AS status
FROM dim d LEFT JOIN job_catalog c ON lower(c.job_id) = d.job_id
WHERE c.job_id IS NULL OR d.job_name <> c.name
""")

EXCLUSION_ADD_SQL = """
SELECT DISTINCT lower(job_id) AS job_id FROM (
  SELECT job_id FROM excluded_jobs
  UNION ALL
  SELECT job_id FROM job_catalog WHERE category_name = 'Database Maintenance'
) WHERE job_id IS NOT NULL
"""

JOB_LOOKUP_SQL = """
SELECT lower(job_id) AS job_id, name, enabled, date_created, date_modified, version_number
FROM job_catalog
WHERE starts_with(name, 'Finance - ') OR starts_with(name, 'Sales - ')
   OR starts_with(name, 'Billing - ') OR starts_with(name, 'Payroll - ')
"""

JOB_STEP_LIST_SQL = _with("""
SELECT lower(s.job_id) AS job_id, s.step_id, s.step_name, s.subsystem, s.database_name, s.on_success_action,
       s.on_fail_action, s.retry_attempts
FROM job_steps s WHERE lower(s.job_id) IN (SELECT job_id FROM running)
""")

UPCOMING_RUNS_SQL = _with(f"""
, due AS (
  SELECT lower(a.job_id) AS job_id, a.next_scheduled_run_date
  FROM job_activity a JOIN cur ON a.session_id = cur.session_id
  WHERE a.next_scheduled_run_date > {AS_OF} AND a.next_scheduled_run_date <= {AS_OF} + INTERVAL 1 HOUR
), base AS (
  SELECT job_id, (sum(dur_s) // count(*))::BIGINT AS average_duration
  FROM hist WHERE step_id = 0 AND run_status = 1 GROUP BY job_id
)
SELECT d.job_id, c.name, d.next_scheduled_run_date, b.average_duration,
       d.next_scheduled_run_date + to_seconds(b.average_duration) AS expected_end
FROM due d LEFT JOIN job_catalog c ON lower(c.job_id) = d.job_id LEFT JOIN base b ON b.job_id = d.job_id
""")


# History analytics. ``hist`` is the conformed history of COMMON_CTES.

JOB_RUN_RECONSTRUCTION_SQL = _with("""
, runs AS (SELECT instance_id, job_id, start_date, end_date, dur_s, run_status FROM hist WHERE step_id = 0)
, steps AS (SELECT * FROM hist WHERE step_id > 0)
SELECT r.instance_id AS run_instance_id, r.job_id, r.start_date AS run_start, r.end_date AS run_end,
       r.dur_s AS duration, r.run_status,
       count(s.instance_id)::BIGINT AS step_rows,
       count(s.instance_id) FILTER (WHERE s.run_status = 0)::BIGINT AS failed_steps,
       count(s.instance_id) FILTER (WHERE s.run_status = 2)::BIGINT AS retried_steps,
       max(s.step_id) AS last_step_id
FROM runs r LEFT JOIN steps s
  ON s.job_id = r.job_id AND s.start_date >= r.start_date AND s.end_date <= r.end_date
GROUP BY ALL
""")

HISTORICAL_OVERRUN_RUNS_SQL = _with("""
, runs AS (SELECT instance_id, job_id, start_date, dur_s FROM hist WHERE step_id = 0 AND run_status = 1)
, prior AS (
  SELECT r.instance_id, r.job_id, r.start_date, r.dur_s,
         (SELECT count(*) FROM runs p WHERE p.job_id = r.job_id AND p.start_date < r.start_date)::BIGINT AS n,
         (SELECT sum(p.dur_s) FROM runs p WHERE p.job_id = r.job_id AND p.start_date < r.start_date)::BIGINT AS t
  FROM runs r
)
SELECT instance_id AS run_instance_id, job_id, start_date AS run_start, dur_s AS duration,
       n AS prior_runs, t // n AS prior_mean, dur_s - t // n AS overrun_seconds
FROM prior WHERE n >= 5 AND dur_s > 2 * (t // n)
""")

JOB_CONCURRENCY_BY_MINUTE_SQL = _with(f"""
, spans AS (
  SELECT job_id, start_date AS s, end_date AS e FROM hist WHERE step_id = 0
  UNION ALL
  SELECT job_id, start_execution_date, {AS_OF} FROM running
)
, minutes AS (
  SELECT unnest(generate_series(TIMESTAMP '2026-11-29 00:00:00', TIMESTAMP '2026-11-30 02:39:00',
                                INTERVAL 1 MINUTE)) AS minute
)
SELECT m.minute, count(DISTINCT s.job_id)::BIGINT AS running_jobs
FROM minutes m LEFT JOIN spans s ON s.s <= m.minute AND m.minute < s.e
GROUP BY m.minute
""")

JOB_FAILURE_SUMMARY_SQL = _with("""
SELECT job_id, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE run_status = 1)::BIGINT AS succeeded,
       count(*) FILTER (WHERE run_status = 0)::BIGINT AS failed,
       count(*) FILTER (WHERE run_status = 3)::BIGINT AS canceled,
       (count(*) FILTER (WHERE run_status = 0))::DOUBLE / count(*) AS failure_rate,
       max(start_date) FILTER (WHERE run_status = 0) AS last_failure_start
FROM hist WHERE step_id = 0 GROUP BY job_id
""")

DAILY_DURATION_TREND_SQL = _with("""
SELECT job_id, start_date::DATE AS run_day, count(*)::BIGINT AS runs, sum(dur_s)::BIGINT AS total_duration,
       (sum(dur_s) // count(*))::BIGINT AS average_duration, max(dur_s)::BIGINT AS max_duration
FROM hist WHERE step_id = 0 AND run_status = 1 GROUP BY ALL
""")

BASELINE_TRAILING_WINDOW_SQL = _with(f"""
, r AS (SELECT * FROM hist WHERE step_id = 0 AND run_status = 1 AND job_id IN (SELECT job_id FROM mon))
SELECT job_id, count(*)::BIGINT AS all_count, (sum(dur_s) // count(*))::BIGINT AS all_average,
       count(*) FILTER (WHERE start_date >= {AS_OF} - INTERVAL 30 DAY)::BIGINT AS recent_count,
       (sum(dur_s) FILTER (WHERE start_date >= {AS_OF} - INTERVAL 30 DAY)
        // count(*) FILTER (WHERE start_date >= {AS_OF} - INTERVAL 30 DAY))::BIGINT AS recent_average
FROM r GROUP BY job_id
""")

STEP_RENAME_AUDIT_SQL = _with("""
, defs AS (SELECT DISTINCT ON (lower(job_id), step_id) lower(job_id) AS job_id, step_id, step_name FROM job_steps)
, seen AS (
  SELECT job_id, step_id, step_name AS history_name, count(*)::BIGINT AS history_rows, max(start_date) AS last_seen
  FROM hist WHERE step_id > 0 GROUP BY ALL
)
SELECT s.job_id, s.step_id, s.history_name, d.step_name AS current_name, s.history_rows, s.last_seen
FROM seen s LEFT JOIN defs d ON d.job_id = s.job_id AND d.step_id = s.step_id
WHERE d.step_name IS NULL OR s.history_name IS DISTINCT FROM d.step_name
""")

UNCATALOGUED_JOBS_SQL = _with("""
, ids AS (SELECT job_id FROM hist UNION SELECT lower(job_id) FROM job_activity)
, h AS (SELECT job_id, count(*)::BIGINT AS n, max(start_date) AS last FROM hist GROUP BY job_id)
, c AS (
  SELECT lower(a.job_id) AS job_id,
         bool_or(a.start_execution_date IS NOT NULL AND a.stop_execution_date IS NULL) AS running_now
  FROM job_activity a JOIN cur ON a.session_id = cur.session_id GROUP BY 1
)
SELECT i.job_id, coalesce(h.n, 0)::BIGINT AS history_rows, h.last AS last_history_start,
       c.job_id IS NOT NULL AS in_current_session, coalesce(c.running_now, false) AS running_now
FROM ids i LEFT JOIN h ON h.job_id = i.job_id LEFT JOIN c ON c.job_id = i.job_id
WHERE i.job_id NOT IN (SELECT lower(job_id) FROM job_catalog)
""")

STEP_FAILURE_HOTSPOTS_SQL = _with("""
, s AS (SELECT * FROM hist WHERE step_id > 0)
SELECT job_id, step_id, count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE run_status = 0)::BIGINT AS failed,
       count(*) FILTER (WHERE run_status = 2)::BIGINT AS retried,
       max(start_date) FILTER (WHERE run_status = 0) AS last_failure_start,
       arg_max(sql_message_id, (start_date, instance_id)) FILTER (WHERE run_status = 0) AS last_error
FROM s GROUP BY job_id, step_id
HAVING count(*) FILTER (WHERE run_status IN (0, 2)) > 0
""")


# Snapshot series. ``prow`` holds one row per (snapshot_key, job_id) with as_of,
# start_execution_date and last_executed_step_id; every statistic is recomputed
# per snapshot from the history visible at its instant.

def _series(prow_ctes: str, time_name: str) -> str:
    return _with(f"""
{prow_ctes}
, firstseen AS (SELECT job_id, min(snapshot_key) AS fk FROM prow GROUP BY job_id)
, addj AS (
  SELECT lower(c.job_id) AS job_id, f.fk FROM job_catalog c JOIN firstseen f ON lower(c.job_id) = f.job_id
  WHERE lower(c.job_id) NOT IN (SELECT job_id FROM dim)
)
, dim2 AS (
  SELECT job_id, job_key FROM dim
  UNION ALL
  SELECT job_id, (SELECT coalesce(max(job_key), 0) FROM dim) + row_number() OVER (ORDER BY fk, job_id) FROM addj
)
, vis AS (
  SELECT p.snapshot_key, h.* FROM prow p JOIN hist h ON h.job_id = p.job_id AND h.end_date <= p.as_of
)
, sb2 AS (
  SELECT snapshot_key, job_id, step_id, count(*) AS c, sum(dur_s) AS ts FROM vis
  WHERE step_id > 0 AND run_status = 1 GROUP BY ALL
)
, cs2 AS (
  SELECT p.snapshot_key, p.job_id, sum(v.dur_s)::BIGINT AS cs, max(v.step_id) AS ls
  FROM prow p JOIN vis v ON v.snapshot_key = p.snapshot_key AND v.job_id = p.job_id AND v.step_id > 0
   AND v.run_status = 1 AND v.start_date >= p.start_execution_date
  GROUP BY ALL
)
, rd2 AS (
  SELECT p.snapshot_key, p.job_id, sum(b.ts // b.c)::BIGINT AS rs
  FROM prow p JOIN sb2 b ON b.snapshot_key = p.snapshot_key AND b.job_id = p.job_id
   AND b.step_id > coalesce(p.last_executed_step_id, 0)
  GROUP BY ALL
)
, out AS (
  SELECT p.snapshot_key, p.as_of, p.job_id, d.job_key::BIGINT AS job_key, p.start_execution_date,
         p.last_executed_step_id,
         epoch_us(p.as_of) // 1000000 - epoch_us(p.start_execution_date) // 1000000 AS job_duration,
         cs2.cs AS steps_completed_duration, cs2.ls AS last_step_completed, rd2.rs AS average_remaining_duration
  FROM prow p LEFT JOIN dim2 d ON d.job_id = p.job_id
  LEFT JOIN cs2 ON cs2.snapshot_key = p.snapshot_key AND cs2.job_id = p.job_id
  LEFT JOIN rd2 ON rd2.snapshot_key = p.snapshot_key AND rd2.job_id = p.job_id
)
SELECT snapshot_key, as_of AS {time_name}, job_id, job_key, start_execution_date, last_executed_step_id,
       job_duration, steps_completed_duration, last_step_completed, average_remaining_duration,
       start_execution_date + to_seconds(coalesce(steps_completed_duration, job_duration))
         + to_seconds(average_remaining_duration) AS estimated_completion_date
FROM out
""")


POLL_SNAPSHOT_ROWS = """
, deliv AS (SELECT DISTINCT captured_at, received_at FROM activity_polls)
, ordered AS (
  SELECT *, max(captured_at) OVER (ORDER BY received_at, captured_at
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM deliv
)
, acc AS (
  SELECT captured_at, received_at, row_number() OVER (ORDER BY received_at, captured_at) AS snapshot_key
  FROM ordered WHERE prev_max IS NULL OR captured_at > prev_max
)
, prow AS (
  SELECT DISTINCT ON (a.snapshot_key, lower(p.job_id)) a.snapshot_key, p.captured_at AS as_of,
         lower(p.job_id) AS job_id, p.start_execution_date, p.last_executed_step_id
  FROM activity_polls p JOIN acc a ON a.captured_at = p.captured_at AND a.received_at = p.received_at
  WHERE p.start_execution_date IS NOT NULL AND p.stop_execution_date IS NULL
    AND lower(p.job_id) NOT IN (SELECT job_id FROM excl)
)
"""

SNAPSHOT_STREAM_CAPTURE_SQL = _series(POLL_SNAPSHOT_ROWS, "captured_at")

BACKFILL_SNAPSHOT_ROWS = """
, ticks AS (
  SELECT k + 1 AS snapshot_key, TIMESTAMP '2026-11-30 01:41:00' + to_minutes(k) AS as_of FROM range(60) t(k)
)
, bruns AS (
  SELECT job_id, start_date AS s, end_date AS e FROM hist WHERE step_id = 0
  UNION ALL
  SELECT job_id, start_execution_date, NULL FROM running
)
, brow AS (
  SELECT t.snapshot_key, t.as_of, r.job_id, r.s AS start_execution_date
  FROM ticks t JOIN bruns r ON r.s <= t.as_of AND (r.e IS NULL OR t.as_of < r.e)
  WHERE r.job_id NOT IN (SELECT job_id FROM excl)
)
, lastst AS (
  SELECT b.snapshot_key, b.job_id, arg_max(h.step_id, (h.end_date, h.instance_id)) AS last_executed_step_id
  FROM brow b JOIN hist h ON h.job_id = b.job_id AND h.step_id > 0
   AND h.start_date >= b.start_execution_date AND h.end_date <= b.as_of
  GROUP BY ALL
)
, prow AS (
  SELECT b.*, l.last_executed_step_id FROM brow b
  LEFT JOIN lastst l ON l.snapshot_key = b.snapshot_key AND l.job_id = b.job_id
)
"""

SNAPSHOT_BACKFILL_SERIES_SQL = _series(BACKFILL_SNAPSHOT_ROWS, "as_of")

ESTIMATE_BACKTEST_SQL = f"""
WITH series AS ({SNAPSHOT_BACKFILL_SERIES_SQL}),
{COMMON_CTES}
SELECT s.snapshot_key, s.job_id, s.estimated_completion_date, h.end_date AS actual_end,
       epoch_us(s.estimated_completion_date) // 1000000 - epoch_us(h.end_date) // 1000000 AS error_seconds
FROM series s JOIN hist h ON h.job_id = s.job_id AND h.step_id = 0 AND h.start_date = s.start_execution_date
"""


# Stored captures.

CAPTURE_SNAPSHOT_SQL = _with("""
SELECT 1::BIGINT AS snapshot_key, job_id, session_id, run_requested_date, run_requested_source, queued_date,
       start_execution_date, last_executed_step_id, last_executed_step_date, stop_execution_date,
       job_history_id, next_scheduled_run_date, job_key::BIGINT AS job_key, job_duration,
       NULL::BIGINT AS job_average_duration, es AS estimated_completion_date, cs AS steps_completed_duration,
       ls AS last_step_completed, rs AS average_remaining_duration
FROM est
""")

CAPTURE_SNAPSHOT_BASIC_SQL = _with("""
SELECT 1::BIGINT AS snapshot_key, r.job_id, r.start_execution_date, r.last_executed_step_id,
       r.stop_execution_date, c.name AS job_name, c.version_number
FROM running r LEFT JOIN job_catalog c ON lower(c.job_id) = r.job_id
""")

SNAPSHOT_APPEND_SQL = _with("""
SELECT 'active_jobs' AS table_name, 1::BIGINT AS snapshot_key, count(*)::BIGINT AS row_count FROM act
UNION ALL SELECT 'active_step_history', 1, count(*) FROM sh
UNION ALL SELECT 'active_job_history', 1, count(*) FROM jh
UNION ALL SELECT 'job_baseline', 1, count(*) FROM jb
UNION ALL SELECT 'step_baseline', 1, count(*) FROM sb
""")

CONSTRAINT_AUDIT_SQL = _with("""
SELECT 'active_jobs' AS table_name, 'missing_job_key' AS rule,
       count(*) FILTER (WHERE job_key IS NULL)::BIGINT AS violations FROM act
UNION ALL SELECT 'active_jobs', 'duplicate_key', (count(*) - count(DISTINCT job_id))::BIGINT FROM act
UNION ALL SELECT 'jobs', 'duplicate_job_id', (count(*) - count(DISTINCT job_id))::BIGINT FROM dimall
UNION ALL SELECT 'jobs', 'duplicate_job_key', (count(*) - count(DISTINCT job_key))::BIGINT FROM dimall
UNION ALL SELECT 'excluded_jobs', 'duplicate_job_id',
                 (count(*) - count(DISTINCT lower(job_id)))::BIGINT FROM excluded_jobs
UNION ALL SELECT 'job_history', 'duplicate_instance_id',
                 (count(*) - count(DISTINCT instance_id))::BIGINT FROM job_history
UNION ALL SELECT 'job_history', 'invalid_start', count(DISTINCT instance_id)::BIGINT
          FROM typed_hist WHERE start_date IS NULL
""")


# Ingest.

HISTORY_INGEST_SQL = _with("""
SELECT instance_id, job_id, step_id, step_name, run_status, start_date, dur_s AS run_duration, end_date, message
FROM hist
""")

ACTIVITY_INGEST_SQL = _with("""
SELECT a.session_id, lower(a.job_id) AS job_id, a.session_id = cur.session_id AS is_current,
       a.start_execution_date, a.stop_execution_date,
       CASE WHEN a.start_execution_date IS NULL THEN 'not_started'
            WHEN a.stop_execution_date IS NOT NULL THEN 'finished'
            WHEN a.session_id = cur.session_id THEN 'running' ELSE 'left_over' END AS state
FROM job_activity a, cur
""")

CATALOG_INGEST_SQL = """
WITH s AS (SELECT DISTINCT ON (lower(job_id), step_id) lower(job_id) AS job_id, step_id FROM job_steps),
n AS (SELECT job_id, count(*)::BIGINT AS step_count, max(step_id) AS max_step_id FROM s GROUP BY job_id)
SELECT lower(c.job_id) AS job_id, c.name, c.enabled, c.category_name, c.date_created, c.date_modified,
       c.version_number, coalesce(n.step_count, 0)::BIGINT AS step_count, n.max_step_id
FROM job_catalog c LEFT JOIN n ON n.job_id = lower(c.job_id)
"""


# Poll streams. ``acc`` numbers the accepted deliveries in arrival order.

ACCEPTED_DELIVERIES = """
, deliv AS (SELECT DISTINCT captured_at, received_at FROM activity_polls)
, ordered AS (
  SELECT *, max(captured_at) OVER (ORDER BY received_at, captured_at
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM deliv
)
, acc AS (
  SELECT captured_at, received_at, row_number() OVER (ORDER BY received_at, captured_at) AS seq
  FROM ordered WHERE prev_max IS NULL OR captured_at > prev_max
)
, prows AS (
  SELECT DISTINCT ON (a.seq, lower(p.job_id)) a.seq, p.captured_at, lower(p.job_id) AS job_id,
         p.start_execution_date, p.last_executed_step_id, p.stop_execution_date
  FROM activity_polls p JOIN acc a ON a.captured_at = p.captured_at AND a.received_at = p.received_at
)
, prun AS (
  SELECT * FROM prows WHERE start_execution_date IS NOT NULL AND stop_execution_date IS NULL
    AND job_id NOT IN (SELECT job_id FROM excl)
)
"""

POLL_RUNNING_COUNTS_STREAM_SQL = _with(f"""
{ACCEPTED_DELIVERIES}
SELECT a.captured_at, count(r.job_id)::BIGINT AS running_jobs,
       max(epoch_us(a.captured_at) // 1000000 - epoch_us(r.start_execution_date) // 1000000) AS longest_duration
FROM acc a LEFT JOIN prun r ON r.seq = a.seq GROUP BY a.seq, a.captured_at
""")

LONG_RUNNING_ALERT_STREAM_SQL = _with(f"""
{ACCEPTED_DELIVERIES}
, scored AS (
  SELECT r.seq, r.job_id, r.start_execution_date, r.captured_at,
         epoch_us(r.captured_at) // 1000000 - epoch_us(r.start_execution_date) // 1000000 AS job_duration,
         (SELECT sum(h.dur_s) // count(*) FROM hist h WHERE h.job_id = r.job_id AND h.step_id = 0
            AND h.run_status = 1 AND h.end_date <= r.captured_at) AS mean
  FROM prun r
)
SELECT job_id, start_execution_date, arg_min(captured_at, seq) AS alert_at,
       arg_min(job_duration, seq) AS job_duration, arg_min(mean, seq)::BIGINT AS average_duration,
       arg_min(job_duration - mean, seq)::BIGINT AS overrun_seconds
FROM scored WHERE mean IS NOT NULL AND job_duration > mean
GROUP BY job_id, start_execution_date
""")

JOB_STATE_CHANGE_STREAM_SQL = _with(f"""
{ACCEPTED_DELIVERIES}
, pairs AS (
  SELECT n.*, o.start_execution_date AS os, o.last_executed_step_id AS ol, o.stop_execution_date AS ot
  FROM prows n LEFT JOIN prows o ON o.job_id = n.job_id AND o.seq = n.seq - 1
  WHERE n.seq > 1
)
SELECT job_id, captured_at, 'started' AS event, start_execution_date, last_executed_step_id FROM pairs
WHERE start_execution_date IS NOT NULL AND start_execution_date IS DISTINCT FROM os
UNION ALL
SELECT job_id, captured_at, 'step', start_execution_date, last_executed_step_id FROM pairs
WHERE start_execution_date IS NOT NULL AND start_execution_date IS NOT DISTINCT FROM os
  AND last_executed_step_id IS NOT NULL AND last_executed_step_id IS DISTINCT FROM ol
UNION ALL
SELECT job_id, captured_at, 'stopped', start_execution_date, last_executed_step_id FROM pairs
WHERE stop_execution_date IS NOT NULL AND stop_execution_date IS DISTINCT FROM ot
""")

HISTORY_STREAM_INGEST_SQL = _with("""
SELECT instance_id, job_id, step_id, step_name, run_status, start_date, dur_s AS run_duration, end_date FROM hist
""")


# Incremental baselines and reports on versions, steps and the poll feed.

BASELINE_INCREMENTAL_LOAD_SQL = _with("""
SELECT job_id, step_id AS job_step_id, count(*)::BIGINT AS execution_count, sum(dur_s)::BIGINT AS total_duration,
       (sum(dur_s) // count(*))::BIGINT AS average_duration,
       count(*) FILTER (WHERE end_date > TIMESTAMP '2026-11-29 00:00:00')::BIGINT AS added_count
FROM hist WHERE run_status = 1 GROUP BY ALL
""")

BASELINE_BY_VERSION_SQL = _with("""
, saved AS (SELECT DISTINCT lower(job_id) AS job_id, version_number, valid_from FROM job_versions)
, ok AS (SELECT instance_id, job_id, step_id, dur_s, start_date FROM hist WHERE run_status = 1)
, v AS (SELECT o.instance_id, max(s.version_number) AS version_number
        FROM ok o JOIN saved s ON s.job_id = o.job_id AND s.valid_from <= o.start_date GROUP BY o.instance_id)
SELECT o.job_id, o.step_id AS job_step_id, v.version_number, count(*)::BIGINT AS execution_count,
       sum(o.dur_s)::BIGINT AS total_duration, (sum(o.dur_s) // count(*))::BIGINT AS average_duration,
       coalesce(v.version_number = any_value(c.version_number), false) AS is_current
FROM ok o LEFT JOIN v ON v.instance_id = o.instance_id LEFT JOIN job_catalog c ON lower(c.job_id) = o.job_id
GROUP BY o.job_id, o.step_id, v.version_number
""")

SLOW_RUN_CAUSES_SQL = f"""
WITH over AS ({HISTORICAL_OVERRUN_RUNS_SQL}),
steps AS ({_with("SELECT job_id, step_id, run_status, start_date, end_date, dur_s FROM hist WHERE step_id > 0")}),
spent AS (
  SELECT o.run_instance_id, o.job_id, o.run_start, s.step_id, sum(s.dur_s)::BIGINT AS step_duration
  FROM over o JOIN steps s ON s.job_id = o.job_id AND s.start_date >= o.run_start
   AND s.end_date <= o.run_start + to_seconds(o.duration)
  GROUP BY ALL
),
normal AS (
  SELECT p.*, coalesce((SELECT sum(s.dur_s) // count(*) FROM steps s WHERE s.job_id = p.job_id AND s.step_id = p.step_id
                          AND s.run_status = 1 AND s.start_date < p.run_start), 0)::BIGINT AS normal_duration
  FROM spent p
),
worst AS (
  SELECT *, step_duration - normal_duration AS excess_seconds FROM normal
  QUALIFY row_number() OVER (PARTITION BY run_instance_id ORDER BY step_duration - normal_duration DESC, step_id) = 1
)
SELECT o.run_instance_id, o.job_id, o.run_start, o.overrun_seconds, w.step_id AS job_step_id, w.step_duration, w.normal_duration,
       w.excess_seconds
FROM over o LEFT JOIN worst w ON w.run_instance_id = o.run_instance_id
"""

STEP_OVERRUN_ALERTS_SQL = _with(f"""
, own AS (
  SELECT a.job_id, max(h.end_date) AS ended,
         coalesce(bool_and(h.run_status = 2) FILTER (WHERE h.step_id = a.last_executed_step_id), false) AS retried
  FROM act a JOIN hist h ON h.job_id = a.job_id AND h.step_id > 0 AND h.start_date >= a.start_execution_date
  GROUP BY a.job_id
)
, now_in AS (
  SELECT a.job_id, CASE WHEN o.retried THEN a.last_executed_step_id ELSE coalesce(a.last_executed_step_id, 0) + 1 END AS job_step_id,
         coalesce(o.ended, a.start_execution_date) AS step_started
  FROM act a LEFT JOIN own o ON o.job_id = a.job_id
)
, timed AS (
  SELECT n.*, epoch_us({AS_OF}) // 1000000 - epoch_us(n.step_started) // 1000000 AS step_elapsed,
         (b.ts // b.c)::BIGINT AS average_duration
  FROM now_in n JOIN sb b ON b.job_id = n.job_id AND b.step_id = n.job_step_id
)
SELECT *, step_elapsed - average_duration AS overrun_seconds FROM timed WHERE step_elapsed > average_duration
""")

JOB_STEP_PROFILE_SQL = _with("""
, defined AS (SELECT DISTINCT ON (lower(job_id), step_id) lower(job_id) AS job_id, step_id, step_name, subsystem, database_name FROM job_steps)
, named AS (SELECT lower(job_id) AS job_id, name FROM job_catalog)
, usual AS (SELECT job_id, step_id, count(*)::BIGINT AS n, (sum(dur_s) // count(*))::BIGINT AS mean
            FROM hist WHERE step_id > 0 AND run_status = 1 GROUP BY ALL)
, listed AS (
  SELECT coalesce(n.job_id, d.job_id) AS job_id, n.name AS job_name, d.step_id AS job_step_id, d.step_name, d.subsystem, d.database_name
  FROM named n FULL JOIN defined d ON d.job_id = n.job_id
)
SELECT l.*, coalesce(u.n, 0)::BIGINT AS execution_count, u.mean AS average_duration,
       CASE WHEN sum(u.mean) OVER (PARTITION BY l.job_id) > 0 THEN u.mean / sum(u.mean) OVER (PARTITION BY l.job_id) END AS duration_share
FROM listed l LEFT JOIN usual u ON u.job_id = l.job_id AND u.step_id = l.job_step_id
""")

MISSED_START_REPORT_SQL = """
WITH taken AS (SELECT captured_at, lead(captured_at) OVER (ORDER BY captured_at) AS following FROM (SELECT DISTINCT captured_at FROM activity_polls)),
due AS (
  SELECT DISTINCT lower(p.job_id) AS job_id, p.next_scheduled_run_date AS due_at FROM activity_polls p JOIN taken t ON t.captured_at = p.captured_at
  WHERE p.next_scheduled_run_date > p.captured_at AND t.following >= p.next_scheduled_run_date
    AND p.next_scheduled_run_date <= (SELECT max(captured_at) FROM activity_polls) - INTERVAL 60 SECOND
),
ranged AS (SELECT *, lead(due_at) OVER (PARTITION BY job_id ORDER BY due_at) AS until FROM due)
SELECT r.job_id, r.due_at, min(p.start_execution_date) AS started_at,
       epoch_us(min(p.start_execution_date)) // 1000000 - epoch_us(r.due_at) // 1000000 AS delay_seconds,
       min(p.start_execution_date) IS NULL AS missed
FROM ranged r LEFT JOIN activity_polls p ON lower(p.job_id) = r.job_id AND p.start_execution_date >= r.due_at
 AND (r.until IS NULL OR p.start_execution_date < r.until)
GROUP BY r.job_id, r.due_at
"""

SNAPSHOT_GAP_REPORT_SQL = """
WITH d AS (SELECT DISTINCT captured_at, received_at FROM poll_deliveries),
seen AS (SELECT *, max(captured_at) OVER w AS before, min(received_at) OVER (PARTITION BY captured_at) AS first_arrival FROM d
         WINDOW w AS (ORDER BY received_at, captured_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
kinds AS (SELECT *, CASE WHEN before IS NULL OR captured_at > before THEN 'accepted' WHEN received_at > first_arrival THEN 'repeated'
                         ELSE 'late' END AS kind FROM seen),
minutes AS (SELECT unnest(generate_series((SELECT date_trunc('minute', min(captured_at)) FROM d),
                                          (SELECT date_trunc('minute', max(captured_at)) FROM d), INTERVAL 1 MINUTE)) AS m),
due AS (SELECT date_trunc('hour', m) AS hour, count(*) AS n,
               count(*) FILTER (WHERE m NOT IN (SELECT date_trunc('minute', captured_at) FROM d)) AS missing FROM minutes GROUP BY 1)
SELECT u.hour, any_value(u.n)::BIGINT AS due_minutes, any_value(u.missing)::BIGINT AS missing_minutes,
       count(*) FILTER (WHERE kind = 'accepted')::BIGINT AS accepted, count(*) FILTER (WHERE kind = 'late')::BIGINT AS late,
       count(*) FILTER (WHERE kind = 'repeated')::BIGINT AS repeated,
       max(epoch_us(received_at) - epoch_us(captured_at)) // 1000000 AS longest_delay
FROM due u LEFT JOIN kinds k ON date_trunc('hour', k.captured_at) = u.hour GROUP BY u.hour
"""
