"""Numbering rows in a total order without gathering them into one task.

``row_number()`` over a window with no partition moves every row to a single
task. Here the rows are range-partitioned on the order, numbered inside each
partition, and shifted by the row counts of the partitions before them. The
per-partition counts form a frame with one row per partition, which is the
only thing that is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.session import checkpointed

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def number_rows(df: DataFrame, order: list[Column], name: str, offset: Column | int = 0,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = offset + 1, 2, ... following ``order``, which must be a total order.

    The range partitioner samples its bounds from its input, whose order
    after a shuffle is not fixed, so two evaluations could cut the ranges
    differently. The partitioned rows are therefore checkpointed to the shared
    folder once and both the per-partition counts and the numbering read that
    copy; a lost executor then recomputes nothing that could change the numbers.
    """
    spark = df.sparkSession
    count = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = checkpointed(df.repartitionByRange(count, *order)
              .sortWithinPartitions(*order)
              .withColumn("_nr_part", F.spark_partition_id())
              .withColumn("_nr_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_nr_part").cast("long"), _POSITION_BITS)))
    before = Window.orderBy("_nr_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("_nr_part").agg(F.count(F.lit(1)).alias("_nr_rows"))
              .withColumn("_nr_start", F.coalesce(F.sum("_nr_rows").over(before), F.lit(0)))
              .select("_nr_part", "_nr_start"))
    base = F.lit(offset) if isinstance(offset, int) else offset
    return (ranged.join(F.broadcast(starts), "_nr_part")
            .withColumn(name, (base + F.col("_nr_start") + F.col("_nr_pos") + 1).cast("long"))
            .drop("_nr_part", "_nr_pos", "_nr_start"))


def number_rows_by_prefix(df: DataFrame, leading: list[Column], id_column: str, name: str,
                          offset: Column | int = 0, prefix_chars: int = 2) -> DataFrame:
    """Add ``name`` = offset + 1, 2, ... in (``leading``..., ``id_column``) order, for unique string ids.

    Rows are grouped by the leading columns and the first ``prefix_chars``
    characters of the id, which follow the same order. Each group is numbered
    by its own window, and groups are shifted by the row counts of the groups
    before them, taken from a table with one row per group. For GUID ids that
    table has at most 256 rows per leading value, so its broadcast is bounded;
    numbering needs no sampling pass and gives the same numbers on any rerun.
    """
    prefix = F.substring(F.col(id_column), 1, prefix_chars)
    keyed = df.withColumn("_nb_prefix", prefix)
    group = [*leading, F.col("_nb_prefix")]
    group_names = [f"_nb_g{i}" for i in range(len(group))]
    keyed = keyed.select("*", *[g.alias(n) for g, n in zip(group, group_names)])
    inside = Window.partitionBy(*group_names).orderBy(F.col(id_column))
    counts = keyed.groupBy(*group_names).agg(F.count(F.lit(1)).alias("_nb_rows"))
    before = Window.orderBy(*group_names).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*group_names, F.coalesce(F.sum("_nb_rows").over(before), F.lit(0)).alias("_nb_start"))
    base = F.lit(offset) if isinstance(offset, int) else offset
    numbered = (keyed.withColumn("_nb_pos", F.row_number().over(inside))
                .join(F.broadcast(starts), group_names)
                .withColumn(name, (base + F.col("_nb_start") + F.col("_nb_pos")).cast("long")))
    return numbered.drop("_nb_prefix", "_nb_pos", "_nb_start", *group_names)
