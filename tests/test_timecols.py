"""Packed history values and zone-less second arithmetic, including corrupt values."""

import contextlib
import datetime as dt
import io
import re

from pyspark.sql import functions as F

from jobwatch import schemas
from jobwatch.functions import (
    add_seconds, packed_ended, packed_seconds, packed_seconds_minute, packed_start, packed_valid, seconds_between, ts_lit)
from jobwatch.sources.tables import valid_history


def test_packed_start_accepts_real_instants_and_rejects_corrupt_ones(spark):
    rows = [(20261130, 24000), (20261130, 0), (0, 0), (20240230, 100), (20240229, 235959),
            (20261130, 240000), (20261130, 6000), (20261130, 60), (None, 100)]
    df = spark.createDataFrame(rows, "d int, t int")
    got = [r[0] for r in df.select(packed_start("d", "t")).collect()]
    assert got == [dt.datetime(2026, 11, 30, 2, 40), dt.datetime(2026, 11, 30), None, None,
                   dt.datetime(2024, 2, 29, 23, 59, 59), None, None, None, None]


def test_packed_values_tell_validity_and_end_as_their_instants_do(spark):
    until = dt.datetime(2024, 3, 1, 0, 0, 30)
    days = [20240228, 20240229, 20240230, 20240301, 20240302, 20240200, 20241301, 20240001, 10101, 0, -20240228, None]
    rows = [(d, t, r) for d in days for t in (0, 29, 31, 235959, 240000, 6000, None)
            for r in (0, 1, 235959, 240000, 480031, 10000000, -10000000, None)]
    df = spark.createDataFrame(rows, "d int, t int, r int").withColumn("start", packed_start("d", "t"))
    end = add_seconds("start", packed_seconds("r"))
    assert df.filter(packed_valid("d", "t") != F.col("start").isNotNull()).count() == 0
    assert df.filter(F.col("start").isNotNull() & ~packed_ended(until, "d", "t", "r").eqNullSafe(end <= ts_lit(until))).count() == 0


def test_packed_duration_keeps_uncapped_hours_and_both_precisions(spark):
    df = spark.createDataFrame([(130,), (0,), (1000000,), (1234559,)], "d int")
    got = df.select(packed_seconds("d"), packed_seconds_minute("d")).collect()
    assert [tuple(r) for r in got] == [(90, 60), (0, 0), (360000, 360000), (123 * 3600 + 45 * 60 + 59, 123 * 3600 + 45 * 60)]


def test_seconds_between_counts_boundaries_crossed(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 1, 0, 0, 0, 997000), dt.datetime(2021, 1, 1, 0, 0, 1, 3000))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(seconds_between("a", "b")).first()[0] == 1


def test_add_seconds_stays_zone_less_in_a_daylight_saving_gap(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2021, 3, 14, 2, 0, 0),)], "a timestamp_ntz")
        got = df.select(add_seconds("a", F.lit(1800))).first()[0]
        assert got == dt.datetime(2021, 3, 14, 2, 30, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_filter_on_a_history_row_s_end_compiles_to_short_methods(spark):
    raw = spark.range(10).selectExpr(*[f"cast(id as {f.dataType.simpleString()}) {f.name}" for f in schemas.JOB_HISTORY.fields])
    ended = valid_history(raw).filter(F.col("end_date") <= ts_lit("2026-11-30 02:40:00")).select("instance_id", "start_date", "end_date")
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        ended.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", text.getvalue())]
    assert sizes and max(sizes) < 8000  # longer ones are never compiled by the Java virtual machine
