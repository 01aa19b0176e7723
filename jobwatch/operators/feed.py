"""What the poll feed delivered, and which scheduled starts it saw missed.

The feed has one extract a minute for as long as it runs. Orders over the whole
feed are therefore computed in two levels: inside each hour, and over a table with
one row for each hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.functions import norm_id, seconds_between, ts_lit, whole_seconds

_EPOCH = "1970-01-01 00:00:00"


def _unit(column: str | Column, seconds: int) -> Column:
    """Number of the hour or minute that holds an instant."""
    return F.call_function("div", whole_seconds(column), F.lit(seconds))


def _exact_seconds(column: str) -> Column:
    """Seconds since 1970 with their fraction, as a decimal number."""
    return whole_seconds(column) + F.date_part(F.lit("SECOND"), F.col(column)) - F.second(column)


def classified_deliveries(deliveries: DataFrame) -> DataFrame:
    """Each distinct delivery with ``kind``: ``accepted``, ``repeated`` or ``late``.

    Deliveries are taken in order of arrival. One is accepted if its extract is
    newer than all before it, repeated if the same extract came before, else late.
    """
    rows = deliveries.select("captured_at", "received_at").distinct().withColumn("_h", _unit("received_at", 3600))
    inside = Window.partitionBy("_h").orderBy("received_at", "captured_at").rowsBetween(Window.unboundedPreceding, -1)
    by_hour = rows.groupBy("_h").agg(F.max("captured_at").alias("_newest"))
    earlier = by_hour.select("_h", F.max("_newest").over(Window.orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"))
    newest = F.greatest(F.max("captured_at").over(inside), F.col("_earlier"))
    first = F.min("received_at").over(Window.partitionBy("captured_at"))
    kind = (F.when(F.col("_before").isNull() | (F.col("captured_at") > F.col("_before")), "accepted")
            .when(F.col("received_at") > F.col("_first"), "repeated").otherwise("late"))
    return (rows.join(earlier, "_h").withColumn("_before", newest).withColumn("_first", first)
            .select("captured_at", "received_at", kind.alias("kind")))


def snapshot_gaps(deliveries: DataFrame) -> DataFrame:
    """Per clock hour of the feed: minutes without an extract, and deliveries by kind.

    One extract is due in every minute from the first to the last.
    """
    rows = classified_deliveries(deliveries).withColumn("_h", _unit("captured_at", 3600)).withColumn("_m", _unit("captured_at", 60))
    delay = F.floor(F.max(_exact_seconds("received_at") - _exact_seconds("captured_at"))).cast("long")
    counts = [F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in ("accepted", "late", "repeated")]
    per_hour = rows.groupBy("_h").agg(F.count_distinct("_m").alias("_captured"), *counts, delay.alias("longest_delay"))
    span = rows.agg(F.min("_m").alias("_first"), F.max("_m").alias("_last")).filter("_first is not null")
    hours = span.select("*", F.explode(F.expr("sequence(_first div 60, _last div 60)")).alias("_h"))
    due = F.least(F.col("_last"), F.col("_h") * 60 + 59) - F.greatest(F.col("_first"), F.col("_h") * 60) + 1
    none = F.lit(0).cast("long")
    return hours.join(per_hour, "_h", "left").select(
        F.timestamp_add("SECOND", F.col("_h") * 3600, ts_lit(_EPOCH)).alias("hour"), due.cast("long").alias("due_minutes"),
        (due - F.coalesce("_captured", none)).cast("long").alias("missing_minutes"),
        *[F.coalesce(k, none).alias(k) for k in ("accepted", "late", "repeated")], "longest_delay")


def _next_extracts(polls: DataFrame) -> DataFrame:
    """Each extract's instant with that of the next one and of the last."""
    taken = polls.select("captured_at").distinct().withColumn("_h", _unit("captured_at", 3600))
    by_hour = taken.groupBy("_h").agg(F.min("captured_at").alias("_min"), F.max("captured_at").alias("_max"))
    hours = by_hour.select("_h", F.lead("_min").over(Window.orderBy("_h")).alias("_following"),
                           F.max("_max").over(Window.partitionBy()).alias("last_extract"))
    following = F.lead("captured_at").over(Window.partitionBy("_h").orderBy("captured_at"))
    return taken.join(hours, "_h").select("captured_at", F.coalesce(following, "_following").alias("next_extract"), "last_extract")


def missed_starts(polls: DataFrame, grace_seconds: int = 60) -> DataFrame:
    """Scheduled starts that fell due between two extracts, with the start that answered each.

    A schedule that changed before its time is not due. A start answers the
    latest due time at or before it. Due times in the last ``grace_seconds`` of the feed are left out, as
    their start may not show yet.
    """
    polls = polls.withColumn("job_id", norm_id("job_id"))
    due_at = F.col("next_scheduled_run_date")
    due = (polls.filter(due_at > F.col("captured_at")).join(_next_extracts(polls), "captured_at")
           .filter((F.col("next_extract") >= due_at) & (due_at <= F.timestamp_add("SECOND", F.lit(-grace_seconds), F.col("last_extract"))))
           .select("job_id", due_at.alias("due_at")).distinct())
    started = polls.filter("start_execution_date is not null").select("job_id", F.col("start_execution_date").alias("started_at")).distinct()
    events = due.withColumn("started_at", F.lit(None).cast("timestamp_ntz")).unionByName(started, allowMissingColumns=True)
    in_order = (Window.partitionBy("job_id").orderBy(F.coalesce("due_at", "started_at"), F.col("due_at").isNull())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    answered = (events.withColumn("due_at", F.last("due_at", ignorenulls=True).over(in_order)).filter("due_at is not null")
                .groupBy("job_id", "due_at").agg(F.min("started_at").alias("started_at")))
    return answered.select("job_id", "due_at", "started_at", seconds_between("due_at", "started_at").alias("delay_seconds"),
                           F.col("started_at").isNull().alias("missed"))
