"""Groups of texts whose word shingles have a high Jaccard similarity.

Each text is the set of its word n-grams. N-grams are ranked from rare to
frequent; two sets that are similar enough share one of their first few n-grams
(the prefix). Texts that share a prefix n-gram are compared only if their sizes,
the places of the shared n-gram and the spread of the remaining n-grams allow
the similarity: first over a few parts of the n-grams, then, once for each pair,
over many. Each remaining pair is verified once, on the texts themselves.
Equal sets count as one. Members of a large group are first compared with one
of them; only texts not yet joined by that meet each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch.llm.components import connected_components
from jobwatch.llm.storage import stored, with_row_key
from jobwatch.llm.words import batch_words, mix, sequence_hashes

COUNT_BITS = 17
PARTS = 8
FINE_PARTS = 64
MARK_BITS = 22


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct hashes) of every text's runs of ``width`` words, A-Z taken as a-z.

    A text with fewer words has the run of all its words; one without words, nothing.
    """
    for words in batch_words(column, lower=True):
        hashes, _, bounds = words.windows(width)
        for text in range(len(bounds) - 1):
            own = hashes[bounds[text]:bounds[text + 1]]
            first, last = words.bounds[text], words.bounds[text + 1]
            if len(own) == 0 and last > first:
                own = sequence_hashes(words.hashes[first:last], np.array([0]), np.array([last - first]))
            yield words.first + text, np.unique(own)


def _counts(docs: DataFrame, width: int) -> np.ndarray:
    """How often n-grams occur in the corpus, by the leading bits of their hash: a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for words in batch_words(batch.column("text"), lower=True):
                hashes = words.windows(width)[0]
                total += np.bincount((hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(total[slots])], ["slot", "n"])

    sums = (docs.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))).toArrow()
    table = np.zeros(1 << COUNT_BITS, np.int64)
    table[sums["slot"].to_numpy()] = sums["n"].to_numpy()
    return table


def _spread(own: np.ndarray, parts: int) -> np.ndarray:
    """How many n-grams fall in each part of the hash, as bytes (modulo 256) packed into whole numbers."""
    return np.bincount((own & np.uint64(parts - 1)).astype(np.int64), minlength=parts).astype(np.uint8).view(np.int64)


def _sketches(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One row for each text: set size, a 128-bit signature of the set, n-grams by hash part, prefix n-grams."""
    counts = _counts(docs, width)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second = (np.zeros(len(batch), t) for t in (np.int64, np.uint64, np.uint64))
            parts, fine = np.zeros(len(batch), np.int64), np.zeros((len(batch), FINE_PARTS // 8), np.int64)
            prefixes = [np.zeros(0, np.int64)] * len(batch)
            for row, own in shingle_sets(batch.column("text"), width):
                if len(own):
                    sizes[row], first[row], second[row] = len(own), own.sum(), mix(own ^ np.uint64(0x5BD1E995)).sum()
                    parts[row], fine[row] = _spread(own, PARTS)[0], _spread(own, FINE_PARTS)
                    rare = np.argsort(counts[(own >> np.uint64(64 - COUNT_BITS)).astype(np.int64)], kind="stable")
                    prefixes[row] = own[rare[:len(own) - -(-percent * len(own) // 100) + 1]].view(np.int64)
            ends = np.concatenate(([0], np.cumsum([len(p) for p in prefixes]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes), pa.array(first.view(np.int64)), pa.array(second.view(np.int64)),
                 pa.array(parts), pa.FixedSizeListArray.from_arrays(pa.array(fine.ravel()), FINE_PARTS // 8).cast(pa.list_(pa.int64())),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(prefixes)))],
                ["id", "size", "first", "second", "parts", "fine", "prefix"])

    return docs.mapInArrow(sketch, "id long, size long, first long, second long, parts long, fine array<long>, prefix array<long>")


def _common(percent: int) -> Column:
    """How many n-grams sets ``x`` and ``y`` must share to be similar enough."""
    return F.ceil(percent * (F.col("x.size") + F.col("y.size")) / (100 + percent) - 1e-9)


def _apart(x: Column, y: Column) -> Column:
    """The least number of n-grams that only one of two sets has, by eight counts packed into a whole number."""
    apart = F.lit(0)
    for part in range(8):
        in_x, in_y = (F.shiftright(side, 8 * part).bitwiseAND(255) for side in (x, y))
        gap = (in_x - in_y).bitwiseAND(255)
        apart = apart + F.least(gap, 256 - gap)
    return apart


def _possible(percent: int) -> Column:
    """Whether rows ``x`` and ``y`` of one n-gram can be similar enough, this being their first common n-gram."""
    size_x, size_y, common = F.col("x.size"), F.col("y.size"), _common(percent)
    return ((percent * F.greatest(size_x, size_y) <= 100 * F.least(size_x, size_y))
            & (F.least(size_x - F.col("x.place"), size_y - F.col("y.place")) >= common)
            & (_apart(F.col("x.parts"), F.col("y.parts")) <= size_x + size_y - 2 * common))


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose texts have the similarity, each compared once.

    Pairs whose n-grams spread too differently go before any text moves. Most
    texts are in no remaining pair. A bit table of fixed size, by the last bits
    of the ids, keeps nearly all of those out of the exchange of texts.
    """
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    spreads = sets.select("id", "size", "fine")
    apart = F.aggregate(F.zip_with("x.fine", "y.fine", _apart), F.lit(0).cast("long"), lambda total, part: total + part)
    pairs = pairs.join(spreads.alias("x"), F.col("a") == F.col("x.id")).join(spreads.alias("y"), F.col("b") == F.col("y.id"))
    pairs = stored(pairs.where(apart <= F.col("x.size") + F.col("y.size") - 2 * _common(percent)).select("a", "b"), "pairs")
    involved = pairs.select(F.col("a").alias("id")).union(pairs.select("b"))
    marks = np.zeros(1 << MARK_BITS, bool)
    marks[involved.select(F.col("id").bitwiseAND(len(marks) - 1).alias("mark")).distinct().toArrow()["mark"].to_numpy()] = True

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(marks[batch.column("id").to_numpy() & (len(marks) - 1)]))

    texts = stored(docs.mapInArrow(marked, docs.schema), "paired-texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = (s for _, s in shingle_sets(batch.column("text_a"), width))
            right = (s for _, s in shingle_sets(batch.column("text_b"), width))
            linked = []
            for x, y in zip(left, right, strict=True):
                common = len(x) + len(y) - len(np.union1d(x, y))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    return stored(both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"), "similar")


def similar_texts(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text",
                  key: str = "doc_id") -> DataFrame:
    """The group of every text: ``doc_id, n_shingles, component_id``.

    Two texts are linked if their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100. ``component_id`` is the smallest
    key reachable over links. ``key`` is a whole number. Rows that share a key
    or have none are texts of their own, linked only by what they say; the
    smallest key of a group leaves out nulls. Null texts and texts without words
    have no shingles and are linked with nothing.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows, row_key = with_row_key(docs)
    groups = _groups(rows.select(F.col(row_key).alias("id"), "text"), width, percent)
    if row_key == "doc_id":
        return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
    groups = stored(groups.join(rows.select(F.col(row_key).alias("id"), "doc_id"), "id"), "groups")
    smallest = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return groups.join(smallest, "component").select("doc_id", "n_shingles", "component_id")


def _groups(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``id, n_shingles, component`` of texts with unique ids."""
    sketches = stored(_sketches(docs, width, percent), "sketches")
    equal = ["first", "second", "size"]
    sets = (sketches.where("size > 0").groupBy(*equal)
            .agg(F.min("id").alias("id"), *[F.min_by(c, "id").alias(c) for c in ("parts", "fine", "prefix")]))
    # Dealt once by n-gram: counting and joining then need no further exchange.
    grams = (sets.select("id", "size", "parts", F.posexplode("prefix").alias("place", "gram")).repartition("gram"))
    frequent = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("centre")).where("n > 1")
    shared = stored(grams.join(frequent.drop("n"), "gram"), "shared-ngrams")

    centres = shared.where("id = centre")
    near = shared.where("id != centre").alias("x").join(centres.alias("y"), "gram").where(_possible(percent))
    links = _verified(near.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")), sets, docs, width, percent)
    joined = connected_components(links)

    labelled = shared.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = labelled.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    labelled = stored(labelled.join(mixed.select("gram"), "gram", "left_semi"), "labelled-ngrams")
    apart = (F.col("x.id") < F.col("y.id")) & (F.col("x.component") != F.col("y.component"))
    rest = labelled.alias("x").join(labelled.alias("y"), "gram").where(apart & _possible(percent))
    rest = rest.where(F.col("x.centre") != F.col("x.id"))
    more = _verified(rest.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")), sets, docs, width, percent)
    joined = connected_components(links.union(more))

    members = sets.join(joined, "id", "left").select(*equal, F.coalesce("component", "id").alias("component"))
    return (sketches.join(members, equal, "left")
            .select("id", F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_texts(spark.read.parquet(f"{folder}/documents.parquet"), width=3, percent=90)
