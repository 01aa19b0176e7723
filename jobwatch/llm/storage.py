"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobwatch.session import fresh_location

_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    This cuts the lineage: a lost executor costs no more than the tasks that
    read the table. The shuffle files of the write are released as soon as it
    ends, so a job of several steps needs disk for one step at a time. Python
    workers get rows in batches of a few megabytes, however long the texts are.
    """
    spark = df.sparkSession
    path = fresh_location(spark, label)
    before = {name: spark.conf.get(name) for name in _WRITING}
    try:
        for name, value in _WRITING.items():
            spark.conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def with_row_key(docs: DataFrame, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, str]:
    """``docs``, and the name of a column that tells all its rows apart and ascends with ``key``.

    That is ``key`` itself unless it has repeats or nulls. Then the rows are
    numbered in its order, nulls first, and stored with their numbers.
    """
    rows, keys = docs.agg(F.count(F.lit(1)), F.count_distinct(F.col(key))).first()
    if rows == keys:
        return docs, key
    order = [F.col(key), F.xxhash64(text)]  # one key's texts may be too many for a task
    ordered = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    name = "_row"
    while name in map(str.lower, docs.columns):
        name += "_"
    return stored(ordered.withColumn(name, F.monotonically_increasing_id()), "numbered-rows"), name


def extended(schema: StructType, more: str) -> StructType:
    """A schema followed by the columns of a DDL string."""
    return StructType([*schema.fields, *StructType.fromDDL(more).fields])
