"""The scheduler scan conforms any file format to the table's schema."""

import os

import pytest

from jobwatch import schemas
from jobwatch.sources import tables
from jobwatch.sources.tables import SchedulerTables, instances_once, source_scan


@pytest.mark.parametrize("fmt", ["csv", "json", "orc"])
def test_other_formats_read_like_parquet(spark, data_root, tmp_path, fmt):
    source = os.path.join(data_root, "sf0.001")
    catalog = SchedulerTables(spark, source).catalog
    target = str(tmp_path / f"job_catalog.{fmt}")
    writer = catalog.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.format(fmt).save(target)
    again = source_scan(spark, "job_catalog", target, fmt)
    assert again.schema == catalog.schema
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, catalog.collect()))


def test_missing_columns_read_as_null(spark, tmp_path):
    path = str(tmp_path / "sessions.parquet")
    spark.createDataFrame([(1,)], "session_id int").write.parquet(path)
    rows = source_scan(spark, "agent_sessions", path).collect()
    assert [tuple(r) for r in rows] == [(1, None)]


@pytest.mark.parametrize("most", [0, 10])
def test_repeated_instances_are_kept_once_and_the_rest_stays_in_place(spark, monkeypatch, most):
    monkeypatch.setattr(tables, "MAX_REPEATED_IDS", most)
    ids = [1, 2, 2, 2, 3, None, None, 4]
    raw = spark.createDataFrame([(i, "AA", 1, "s", 0, 0, None, 1, 0 if i == 3 else 20261130, 10000, 30, 0, "x") for i in ids], schemas.JOB_HISTORY)
    once = instances_once(raw)
    assert sorted((r[0] or 0) for r in once.select("instance_id").collect()) == [0, 1, 2, 4]  # 3 has no valid date
    shuffles_all = once._jdf.queryExecution().optimizedPlan().toString().startswith("Aggregate")
    assert shuffles_all == (most == 0)
