"""Nearest vectors by cosine, searched along shifted space-filling curves.

Each ordering rotates the vectors, projects them to a few dimensions, shifts
them and ranks them along a Hilbert curve. The ranking is cut into blocks that
Spark spreads over the cluster. A query meets the blocks that its window of the
curve touches; the candidates of all orderings merge and are ranked by the
exact cosine. How many orderings and how wide a window the data need is
measured on a bounded sample, against brute force. Vectors without any
structure need the whole curve: one ordering, all blocks, an exact answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobwatch.llm.words import mix

SAMPLE_ROWS = 8000
SAMPLE_QUERIES = 200
TARGET_RECALL = 0.97
ROWS_PER_BLOCK = 8192
COPIES_PER_BATCH = 16384
CURVE_DIMENSIONS = 8
CURVE_BITS = 7
SETTINGS = sorted(((r, w) for r in (2, 4, 8) for w in (0.01, 0.02, 0.05, 0.1) if r * w < 1), key=lambda s: s[0] * s[1])


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Position along the Hilbert curve of each row of ``cells``, whole numbers below ``2**bits``."""
    axes = cells.T.astype(np.int64).copy()
    top = 1 << (bits - 1)
    level = top
    while level > 1:  # undo the turns of each sub-cube, from the largest down
        below = level - 1
        for i in range(len(axes)):
            inverted = (axes[i] & level) > 0
            swap = np.where(inverted, 0, (axes[0] ^ axes[i]) & below)
            axes[0] = np.where(inverted, axes[0] ^ below, axes[0] ^ swap)
            axes[i] ^= swap
        level >>= 1
    for i in range(1, len(axes)):  # Gray code
        axes[i] ^= axes[i - 1]
    turn = np.zeros(len(cells), np.int64)
    level = top
    while level > 1:
        turn = np.where(axes[-1] & level, turn ^ (level - 1), turn)
        level >>= 1
    keys = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes ^ turn:
            keys = keys << 1 | (axis >> bit & 1)
    return keys


@dataclass
class Curves:
    """The orderings, fitted to a sample, and the share of a curve that a query's window spans."""

    rotations: np.ndarray
    low: np.ndarray
    width: np.ndarray
    shifts: np.ndarray
    ranks: list[np.ndarray]
    window: float

    def keys(self, unit: np.ndarray, ordering: int) -> np.ndarray:
        places = (unit @ self.rotations[ordering] - self.low[ordering]) / self.width[ordering]
        cells = (places * 0.5 + self.shifts[ordering] * 0.5) * (1 << CURVE_BITS)
        return hilbert_keys(np.clip(cells, 0, (1 << CURVE_BITS) - 1).astype(np.int64))

    def places(self, unit: np.ndarray, ordering: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last rank (0 to 1) that vectors with the same key have on the curve."""
        keys, ranked = self.keys(unit, ordering), self.ranks[ordering]
        return (np.searchsorted(ranked, keys, "left") / len(ranked), np.searchsorted(ranked, keys, "right") / len(ranked))


def fit_curves(sample: np.ndarray, neighbours: int, seed: int = 7) -> Curves:
    """Choose the cheapest setting that finds the target share of the sample's true neighbours."""
    rng = np.random.default_rng(seed)
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    most, size = max(r for r, _ in SETTINGS), unit.shape[1]
    kept = min(CURVE_DIMENSIONS, size)
    rotations = np.stack([np.linalg.qr(rng.normal(size=(size, size)))[0][:, :kept] for _ in range(most)])
    placed = np.einsum("nd,rdk->rnk", unit, rotations)
    low = placed.min(axis=1)
    curves = Curves(rotations, low, np.maximum(placed.max(axis=1) - low, 1e-9), rng.random((most, kept)), [], 1.0)
    keys = [curves.keys(unit, r) for r in range(most)]
    curves.ranks = [np.sort(k) for k in keys]
    queries = np.arange(0, len(unit), max(1, len(unit) // SAMPLE_QUERIES))
    cosines = unit[queries] @ unit.T
    cosines[np.arange(len(queries)), queries] = -2
    true = np.argsort(-cosines, axis=1)[:, :neighbours]
    apart = np.stack([np.abs(r[true] - r[queries][:, None]) for r in (np.argsort(np.argsort(k)) / len(k) for k in keys)])
    for orderings, window in SETTINGS:
        if (apart[:orderings].min(axis=0) <= window / 2).mean() >= TARGET_RECALL:
            curves.rotations, curves.ranks, curves.window = rotations[:orderings], curves.ranks[:orderings], window
            return curves
    curves.rotations, curves.ranks = rotations[:1], curves.ranks[:1]
    return curves


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null or empty, only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
          neighbours: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest rows of one block for each query: exact cosines, ties to the smaller id."""
    norms, lengths = np.sqrt((vectors * vectors).sum(axis=1)), np.sqrt((queries * queries).sum(axis=1))
    rough = (queries / lengths[:, None]) @ (vectors / norms[:, None]).T
    rough[query_ids[:, None] == ids[None, :]] = -2
    cut = np.partition(rough, -min(neighbours, len(ids)), axis=1)[:, -min(neighbours, len(ids))] - 1e-12
    found = []
    for i in range(len(queries)):
        near = np.flatnonzero((rough[i] >= cut[i]) & (rough[i] > -2))
        exact = (vectors[near] * queries[i]).sum(axis=1) / (norms[near] * lengths[i])
        order = np.lexsort((ids[near], -exact))[:neighbours]
        found.append((np.full(len(order), query_ids[i]), ids[near][order], exact[order]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def nearest(vectors: DataFrame, is_query: Column, neighbours: int = 5, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``neighbours`` rows most similar to each query row, itself excepted.

    ``key`` is a unique whole number. Returns ``query_id, rank, vec_id, score``;
    ties go to the smaller id. Vectors that are null, zero, or hold a null or
    non-finite component take no part, nor do those with another number of
    components than most have (of equally frequent ones, the smallest). Equal
    keys on a curve are spread over all blocks they span, so a frequent vector
    fills no single block.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(usable("vector"))
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"), F.count_if("asks"))
    length, total, asking = lengths.orderBy(F.desc("n"), "length").first() or (0, 0, 0)
    rows = rows.where(F.size("vector") == length)
    share = min(1.0, SAMPLE_ROWS / max(total, 1))
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30)).select("vector").toArrow()
    result = "query_id long, vec_id long, score double"
    if total < 2 or drawn.num_rows < 2:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    curves = fit_curves(_matrix(drawn["vector"].combine_chunks()), neighbours)
    blocks, chunks = -(-total // ROWS_PER_BLOCK), -(-max(asking, 1) // ROWS_PER_BLOCK)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, asks = batch.column("id").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            data = _matrix(batch.column("vector"))
            unit = data / np.linalg.norm(data, axis=1, keepdims=True)
            for ordering in range(len(curves.ranks)):
                first, last = curves.places(unit, ordering)
                spread = (ids * 0x9E3779B1 % 1000003) / 1000003
                block = np.minimum(((first + (last - first) * spread) * blocks).astype(int), blocks - 1)
                every = np.arange(len(ids))
                for chunk in range(chunks):
                    yield _rows(batch, every, ordering, block, np.full(len(ids), chunk), False)
                low = np.clip(((first - curves.window / 2) * blocks).astype(int), 0, blocks - 1)
                high = np.clip(((last + curves.window / 2) * blocks).astype(int), 0, blocks - 1)
                if curves.window >= 1:
                    low, high = np.zeros_like(low), np.full_like(high, blocks - 1)
                asked = np.flatnonzero(asks)
                copies = int((high - low + 1)[asked].sum())
                for some in np.array_split(asked, copies // COPIES_PER_BATCH + 1):
                    times = (high - low + 1)[some]
                    who = np.repeat(some, times)
                    offset = np.arange(len(who)) - np.repeat(np.cumsum(times) - times, times)
                    yield _rows(batch, who, ordering, low[who] + offset, _dealt(ids[who], chunks), True)

    def compare(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, data = table["id"].to_numpy(), _matrix(table["vector"].combine_chunks())
        out = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        if asks.any() and not asks.all():
            parts = [_best(ids[asks][i:i + 512], data[asks][i:i + 512], ids[~asks], data[~asks], neighbours)
                     for i in range(0, int(asks.sum()), 512)]
            out = tuple(np.concatenate(x) for x in zip(*parts, strict=True))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), out, strict=True)))

    kind = rows.schema["vector"].dataType.simpleString()
    placed = rows.mapInArrow(place, f"ordering int, block long, chunk long, id long, vector {kind}, asks boolean")
    found = placed.groupBy("ordering", "block", "chunk").applyInArrow(compare, result)
    if len(curves.ranks) > 1:
        found = found.distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def _dealt(ids: np.ndarray, chunks: int) -> np.ndarray:
    """A chunk for each id, by a hash: queries are often chosen by a pattern in their ids."""
    return (mix(ids.astype(np.uint64)) % np.uint64(chunks)).astype(np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix in double precision."""
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _rows(batch: pa.RecordBatch, who: np.ndarray, ordering: int, block: np.ndarray, chunk: np.ndarray,
          asks: bool) -> pa.RecordBatch:
    taken = pa.array(who)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(who), ordering, np.int32)), pa.array(block.astype(np.int64)),
         pa.array(chunk.astype(np.int64)), batch.column("id").take(taken),
         batch.column("vector").take(taken), pa.array(np.full(len(who), asks))],
        ["ordering", "block", "chunk", "id", "vector", "asks"])


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows to every fiftieth row of the embeddings."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(rows, F.col("vec_id") % 50 == 0)
