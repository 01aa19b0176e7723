"""Receiving the poll feed delivery by delivery.

A delivery is the rows that share ``(captured_at, received_at)``. Its rows may
lie in several files and reach the stream in several batches, so every batch is
first landed in storage. A delivery is accepted or skipped once, when its first
rows arrive, and that decision is logged before any output is written. Later
rows of an accepted delivery make its output due again, from all rows landed so
far, under the same sequence number. A replayed batch finds its decisions in the
log and rewrites the same output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch import schemas
from jobwatch.functions import norm_id
from jobwatch.session import exists

DELIVERY_SCHEMA = "captured_at timestamp_ntz, received_at timestamp_ntz, seq bigint, accepted boolean"
CHOSEN_SCHEMA = "captured_at timestamp_ntz, received_at timestamp_ntz, seq bigint"


def table_files(folder: str, table: str) -> str:
    """Path pattern of an extract's table, stored as one file, several files or a folder of part files."""
    return f"{folder.rstrip('/')}/{table}*.parquet"


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def accept_deliveries(deliveries: list[tuple], last_accepted, first_key: int) -> list[tuple]:
    """Decide, in arrival order, which deliveries are taken.

    ``deliveries`` holds ``(captured_at, received_at)`` pairs. One whose
    ``captured_at`` is not later than the last accepted one (a late or a
    repeated delivery) is skipped. Returns ``(captured_at, received_at,
    number or None)`` in arrival order.
    """
    out = []
    key = first_key
    for captured, received in sorted(deliveries, key=lambda d: (d[1], d[0])):
        if last_accepted is None or captured > last_accepted:
            out.append((captured, received, key))
            last_accepted = captured
            key += 1
        else:
            out.append((captured, received, None))
    return out


@dataclass
class DeliveryLog:
    """Landed rows and decisions of one stream, in two folders that it alone writes."""

    spark: SparkSession
    log: str
    landed: str

    def decisions(self) -> DataFrame:
        return read_or_empty(self.spark, self.log, DELIVERY_SCHEMA)

    def receive(self, batch: DataFrame, last_accepted=None, last_number: int = 0) -> list[tuple]:
        """Land a batch and log its new deliveries; returns ``(captured_at, received_at, number)`` whose output is due.

        ``last_accepted`` and ``last_number`` raise the stream's own memory, for
        a sink that others write as well. Only the batch's own deliveries are
        looked up in the log.
        """
        pairs = [(r[0], r[1]) for r in batch.select("captured_at", "received_at").distinct().collect()]
        if not pairs:
            return []
        batch.withColumn("day", F.to_date("captured_at")).write.mode("append").partitionBy("day").parquet(self.landed)
        log = self.decisions()
        mine = self.spark.createDataFrame(pairs, "captured_at timestamp_ntz, received_at timestamp_ntz")
        known = {(r[0], r[1]): r[2] for r in log.join(F.broadcast(mine), ["captured_at", "received_at"])
                 .select("captured_at", "received_at", "seq").collect()}
        captured, number = log.where("accepted").agg(F.max("captured_at"), F.max("seq")).first()
        captured = max((t for t in (captured, last_accepted) if t is not None), default=None)
        new = accept_deliveries([p for p in pairs if p not in known], captured, max(number or 0, last_number) + 1)
        if new:
            (self.spark.createDataFrame([(c, r, k, k is not None) for c, r, k in new], DELIVERY_SCHEMA).coalesce(1)
             .write.mode("append").parquet(self.log))
        due = [d for d in new if d[2] is not None] + [(*p, k) for p, k in known.items() if k is not None]
        return sorted(due, key=lambda d: d[2])

    def numbered(self, first: int, last: int | None = None) -> list[tuple]:
        """Accepted deliveries in a range of numbers."""
        rows = self.decisions().where(F.col("accepted") & (F.col("seq") >= first))
        rows = rows if last is None else rows.where(F.col("seq") <= last)
        return sorted(((r[0], r[1], r[2]) for r in rows.select("captured_at", "received_at", "seq").collect()), key=lambda d: d[2])

    def rows(self, deliveries: list[tuple]) -> DataFrame:
        """All landed rows of some accepted deliveries, one for each (``seq``, job)."""
        chosen = self.spark.createDataFrame(deliveries, CHOSEN_SCHEMA)
        landed = self.spark.read.schema(schemas.ACTIVITY_POLLS).parquet(self.landed)
        if deliveries:
            landed = landed.where(F.col("captured_at").between(F.lit(min(d[0] for d in deliveries)), F.lit(max(d[0] for d in deliveries))))
        return (landed.join(F.broadcast(chosen), ["captured_at", "received_at"])
                .withColumn("job_id", norm_id("job_id")).dropDuplicates(["seq", "job_id"]))
