"""Distributed row numbering against a sort done in Python."""

import random

from pyspark.sql import functions as F

from jobwatch.functions import number_rows
from jobwatch.functions.ranking import number_rows_by_prefix


def test_prefix_numbering_follows_leading_key_then_id(spark):
    rng = random.Random(7)
    ids = [f"{rng.choice('0123456789abcdef')}{rng.choice('0123456789abcdef')}-{i:05d}" for i in range(400)]
    ids += ["z", "zz-short", "00"]
    rows = [(rng.randint(1, 5), job_id) for job_id in ids]
    df = spark.createDataFrame(rows, "first bigint, job_id string")
    got = {r["job_id"]: r["job_key"]
           for r in number_rows_by_prefix(df, [F.col("first")], "job_id", "job_key", offset=10).collect()}
    expected = {job_id: 11 + i for i, (_, job_id) in enumerate(sorted(rows))}
    assert got == expected


def test_range_numbering_is_a_total_order(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 20), i) for i in range(500)]
    df = spark.createDataFrame(rows, "t int, id int")
    got = {r["id"]: r["n"] for r in number_rows(df, [F.col("t").desc(), F.col("id").desc()], "n").collect()}
    order = sorted(rows, key=lambda r: (-r[0], -r[1]))
    assert got == {row[1]: i + 1 for i, row in enumerate(order)}
