"""Packing documents into training sequences of several permitted lengths.

Best fit, longest first: a document goes to the open bin with the least room
that still holds it. If there is none, a bin opens whose length costs least for
each token it can expect to hold, given what is left to pack. At the end every
bin shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch.llm.token_files import vocabulary_path, word_encoder

LENGTHS = (512, 1024, 2048, 4096, 8192)
DOCUMENTS_PER_GROUP = 50_000


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: a fixed part, one for each token, and attention."""
    return 64 + length + length * length / 65536


def pack(sizes: list[int], lengths: tuple[int, ...] = LENGTHS) -> tuple[list[int], list[int], list[int]]:
    """Bin and offset of each size, and each bin's final length; no size exceeds the longest length."""
    lengths = tuple(sorted(lengths))
    left, bins, offsets = sum(sizes), [0] * len(sizes), [0] * len(sizes)
    used: list[int] = []
    rooms: list[int] = []  # distinct free room of open bins, ascending
    open_bins: dict[int, list[int]] = {}
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[item]
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms.pop(at)
        else:
            room = min((n for n in lengths if n >= size), key=lambda n: (sequence_cost(n) / max(1, min(n, left)), n))
            chosen = len(used)
            used.append(0)
        bins[item], offsets[item] = chosen, used[chosen]
        used[chosen] += size
        left -= size
        if room > size:
            if not open_bins.setdefault(room - size, []):
                insort(rooms, room - size)
            open_bins[room - size].append(chosen)
    return bins, offsets, [next(n for n in lengths if n >= u) for u in used]


def pack_documents(docs: DataFrame, vocabulary: str, lengths: tuple[int, ...] = LENGTHS, text: str = "text",
                   key: str = "doc_id") -> DataFrame:
    """Where each piece of each document lies in the training sequences.

    Columns: ``doc_id``; ``piece`` (from 0) and ``piece_start``, as documents
    longer than the longest length are cut; ``n_tokens``; ``sequence_id``,
    ``offset`` in it and its final ``sequence_length``. Token counts are those
    of whole texts plus one end token, so null and empty texts take one token.
    Documents are dealt to groups of about 50,000 by a hash of ``key`` and each
    group is packed by itself, so no task grows with the data. Repeated keys
    are packed as separate documents.
    """
    longest = max(lengths)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes: list[int] = []
            for start in range(0, len(batch), 500):
                texts = batch.column("text").slice(start, 500).to_pylist()
                sizes.extend(len(ids) // 4 + 1 for ids in word_encoder(vocabulary).encode(texts))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64())], ["doc_id", "size"])

    def fill(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("size", "ascending")])
        ids, sizes = group["doc_id"], group["size"].to_numpy()
        pieces = -(-sizes // longest)
        row = np.repeat(np.arange(len(ids)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        held = np.minimum(longest, sizes[row] - piece * longest)
        bins, offsets, final = pack(held.tolist(), lengths)
        bins = np.array(bins, np.int64)
        return pa.table({"doc_id": ids.take(pa.array(row)), "piece": piece.astype(np.int32), "piece_start": piece * longest, "n_tokens": held,
                         "sequence_id": (group["part"][0].as_py() << 32) + bins, "offset": np.array(offsets, np.int64),
                         "sequence_length": np.array(final, np.int64)[bins]})

    groups = docs.select(F.count(F.lit(1))).first()[0] // DOCUMENTS_PER_GROUP + 1
    sized = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(count, "doc_id long, size long")
    return (sized.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(groups))).groupBy("part")
            .applyInArrow(fill, "doc_id long, piece int, piece_start long, n_tokens long, sequence_id long, offset long, "
                                "sequence_length long"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Training sequences that hold every document."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary_path(tokenizer_dir))
