"""Comparing a Spark result with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import glob
import math
import os
from collections import Counter


def duckdb_result(sql: str, table_dir: str):
    """Run ``sql`` in an in-process DuckDB with every ``<table>.parquet`` of ``table_dir`` as a view."""
    import duckdb

    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(table_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (0, "")
        return (1, round(value, 6))
    if isinstance(value, _dt.datetime):
        return (1, value.replace(tzinfo=None).isoformat(sep=" "))
    if isinstance(value, _dt.date):
        return (1, value.isoformat())
    if isinstance(value, bool):
        return (1, int(value))
    return (1, value)


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def compare(df, sql: str, table_dir: str) -> list[str]:
    """Differences between a DataFrame and the SQL result, ignoring row order; empty when equal."""
    problems = []
    columns, expected = duckdb_result(sql, table_dir)
    if list(df.columns) != columns:
        problems.append(f"columns differ: spark {df.columns} sql {columns}")
        return problems
    actual = normalise([tuple(r) for r in df.collect()])
    wanted = normalise(expected)
    if len(actual) != len(wanted):
        problems.append(f"row count: spark {len(actual)} sql {len(wanted)}")
    have, want = Counter(actual), Counter(wanted)
    missing = list((want - have).elements())[:3]
    extra = list((have - want).elements())[:3]
    if missing or extra:
        problems.append(f"sql-only rows {missing}; spark-only rows {extra}")
    return problems
