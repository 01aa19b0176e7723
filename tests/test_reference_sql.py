"""Each query job against its reference SQL, run in DuckDB over the same Parquet tables."""

import math
import os

import pytest

from jobwatch.plans import jobs
from jobwatch.plans import reference_sql
from jobwatch.testing import compare, duckdb_result

PAIRS = sorted(name for name in dir(jobs)
               if callable(getattr(jobs, name)) and hasattr(reference_sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", PAIRS)
def test_query_matches_reference_sql(spark, data_root, folder, name):
    table_dir = os.path.join(data_root, folder)
    if not os.path.isdir(table_dir):
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, table_dir)
    assert compare(df, getattr(reference_sql, name.upper() + "_SQL"), table_dir) == []


def _check_ranks(rows, exact_sql, table_dir, quantiles):
    """Every returned value is a duration of its group whose rank is within 1% (at least 1) of q * n."""
    _, durations = duckdb_result(exact_sql, table_dir)
    groups = {}
    for *key, value in durations:
        groups.setdefault(tuple(key), []).append(value)
    for key, values in groups.items():
        values.sort()
        row = rows[key]
        n = len(values)
        assert row["runs"] == n
        slack = max(1, math.ceil(0.01 * n))
        previous = None
        for name, q in quantiles.items():
            got = row[name]
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (key, name, got)
            target = q * n
            assert any(abs(r - target) <= slack for r in ranks), (key, name, got, target)
            assert previous is None or previous <= got
            previous = got
    assert len(rows) == len(groups)


def test_job_duration_percentiles_within_rank_tolerance(spark, data_root):
    table_dir = os.path.join(data_root, "sf0.001")
    rows = {(r["job_id"],): r for r in jobs.job_duration_percentiles(spark, table_dir).collect()}
    sql = reference_sql._with("SELECT job_id, dur_s FROM hist WHERE step_id = 0 AND run_status = 1")
    _check_ranks(rows, sql, table_dir, {"p50": 0.5, "p90": 0.9, "p95": 0.95})


def test_step_duration_percentiles_within_rank_tolerance(spark, data_root):
    table_dir = os.path.join(data_root, "sf0.001")
    rows = {(r["job_id"], r["step_id"]): r for r in jobs.step_duration_percentiles(spark, table_dir).collect()}
    sql = reference_sql._with("SELECT job_id, step_id, dur_s FROM hist WHERE step_id > 0 AND run_status = 1")
    _check_ranks(rows, sql, table_dir, {"p50": 0.5, "p95": 0.95})


@pytest.mark.parametrize("name", ["historical_overrun_runs", "job_concurrency_by_minute", "job_run_reconstruction",
                                  "daily_duration_trend", "completion_estimate"])
def test_results_do_not_depend_on_the_session_time_zone(spark, data_root, name):
    table_dir = os.path.join(data_root, "sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = getattr(jobs, name)(spark, table_dir)
        assert compare(df, getattr(reference_sql, name.upper() + "_SQL"), table_dir) == []
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
