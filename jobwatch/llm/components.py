"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component: columns ``id`` and ``component``.

    ``links`` has whole-number columns ``a`` and ``b``; their order, repeats and
    loops don't matter. Links are replaced by links to ever smaller nodes, in
    alternating steps around each node's larger and smaller neighbours, until
    every node is linked to its component's smallest. A step is two joins; the
    number of steps grows with the logarithm of the number of nodes.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        links = stored(smaller.union(least).distinct(), "links")
