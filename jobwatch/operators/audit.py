"""Rule checks that Parquet files cannot enforce: keys, required columns and source keys.

Each rule is one global aggregate, so the whole audit is a handful of
partially aggregated scans and a union of one-row frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.functions import norm_id, packed_valid


def _rule(table: str, rule: str, violations) -> DataFrame:
    return violations.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                             F.col("v").cast("long").alias("violations"))


def _surplus(df: DataFrame, *cols) -> DataFrame:
    """Rows beyond one per distinct value of ``cols``."""
    return df.agg((F.count(F.lit(1)) - F.count_distinct(*cols)).alias("v"))


def constraint_audit(active_jobs: DataFrame, jobs: DataFrame, excluded: DataFrame,
                     raw_history: DataFrame) -> DataFrame:
    """Seven ``(table_name, rule, violations)`` rows, zeros included."""
    missing_key = active_jobs.agg(F.count(F.when(F.col("job_key").isNull(), 1)).alias("v"))
    invalid = (raw_history.filter(~F.coalesce(packed_valid("run_date", "run_time"), F.lit(False)))
               .agg(F.count_distinct("instance_id").alias("v")))
    parts = [
        _rule("active_jobs", "missing_job_key", missing_key),
        _rule("active_jobs", "duplicate_key", _surplus(active_jobs, "snapshot_key", "job_id")),
        _rule("jobs", "duplicate_job_id", _surplus(jobs.select(norm_id("job_id").alias("job_id")), "job_id")),
        _rule("jobs", "duplicate_job_key", _surplus(jobs, "job_key")),
        _rule("excluded_jobs", "duplicate_job_id",
              _surplus(excluded.select(norm_id("job_id").alias("job_id")), "job_id")),
        _rule("job_history", "duplicate_instance_id", _surplus(raw_history, "instance_id")),
        _rule("job_history", "invalid_start", invalid),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
