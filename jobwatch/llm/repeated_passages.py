"""Removal of passages that an earlier document, or an earlier place, already holds.

A passage repeats if a window of 20 words occurs twice. Each window is
represented by one short phrase, the one with the smallest hash, so equal windows
share their phrase. Phrases that occur only once in the corpus are dropped. The
recurring ones are sent to the blocks of documents that hold them; each block
compiles its own Aho-Corasick automaton and streams its documents through it.
Only windows around a phrase found that way are compared across blocks, to keep
the first occurrence of each and remove the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobwatch.llm.storage import extended, stored, with_row_key
from jobwatch.llm.words import batch_words, mix, single_spaced, slices

WINDOW = 20
PHRASE = 5
TEXT_BYTES_PER_BLOCK = 4 << 20


def _phrases(docs: DataFrame, width: int, with_text: bool) -> DataFrame:
    """The phrase with the smallest hash of every window: ``key``, and its words and block if asked for."""
    span = width - PHRASE + 1

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            for words in batch_words(single_spaced(batch.column("text"))):
                hashes, first, bounds = words.windows(PHRASE)
                if len(hashes) < span:
                    continue
                lowest = np.lib.stride_tricks.sliding_window_view(hashes, span).argmin(axis=1)
                text = np.searchsorted(bounds, np.arange(len(lowest)), "right") - 1
                inside = np.arange(len(lowest)) + span <= bounds[text + 1]
                at = np.unique((lowest + np.arange(len(lowest)))[inside])
                keys = pa.array(hashes[at].view(np.int64))
                if not with_text:
                    yield pa.RecordBatch.from_arrays([keys], ["key"])
                    continue
                owner = np.searchsorted(bounds, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(blocks[words.first + owner]),
                     slices(words.data, words.starts[first[at]], words.ends[first[at] + PHRASE - 1])], ["key", "block", "phrase"])

    return docs.mapInArrow(choose, "key long, block long, phrase string" if with_text else "key long")


def _automaton(phrases: pa.ChunkedArray) -> ahocorasick.Automaton:
    """Finds the phrases at word boundaries; each byte of the text is one character."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for phrase in phrases.cast(pa.binary()).to_pylist():
        automaton.add_word(f" {phrase.decode('latin-1')} ")
    automaton.make_automaton()
    return automaton


def _locate(docs: pa.Table, phrases: pa.Table, width: int) -> pa.Table:
    """Windows around recurring phrases in one block of documents.

    The first occurrence of a window in the block has its hash as ``key``; later
    ones are certain to be repeats, are joined to runs and get a key of their own.
    """
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(phrases) and len(docs):
        docs = docs.sort_by("id")
        automaton, ids = _automaton(phrases["phrase"]), docs["id"].to_numpy()
        for words in batch_words(single_spaced(docs["text"].combine_chunks())):
            hashes, first, bounds = words.windows(width)
            near = np.zeros(len(words.starts) + 1, np.int32)
            for text in np.flatnonzero(np.diff(bounds)):
                begin = words.starts[words.bounds[text]]
                own = words.data[begin:words.ends[words.bounds[text + 1] - 1]].tobytes().decode("latin-1")
                ends = np.fromiter((end for end, _ in automaton.iter(f" {own} ")), np.int64)
                last = np.searchsorted(words.starts, begin + ends - 2, "right") - 1  # the phrase's last word
                np.add.at(near, np.maximum(last - width + 1, words.bounds[text]), 1)
                np.add.at(near, last - PHRASE + 2, -1)
            at = np.flatnonzero(np.cumsum(near)[first])
            owner = np.searchsorted(bounds, at, "right") - 1
            found.append((hashes[at], ids[words.first + owner], first[at] - words.bounds[owner]))
    keys, owners, places = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
    new = np.zeros(len(keys), bool)
    new[np.unique(keys, return_index=True)[1]] = True
    again = np.flatnonzero(~new)
    start = np.ones(len(again), bool)
    start[1:] = (np.diff(places[again]) != 1) | (np.diff(owners[again]) != 0)
    runs = np.diff(np.append(np.flatnonzero(start), len(again)))
    again = again[start]
    own = mix(owners[again].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + places[again].astype(np.uint64))
    return pa.table({
        "key": np.concatenate((keys[new].astype(np.uint64), own)).view(np.int64),
        "id": np.concatenate((owners[new], owners[again])),
        "place": np.concatenate((places[new], places[again])).astype(np.int32),
        "run": np.concatenate((np.ones(new.sum(), np.int32), runs.astype(np.int32))),
        "again": np.concatenate((np.zeros(new.sum(), bool), np.ones(len(again), bool)))})


def repeated_windows(docs: DataFrame, width: int = WINDOW, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For each document with repeats, where they start: ``id`` and ``repeats`` (place, run) in words.

    A run of n at place p means that the windows starting at words p to p+n-1
    all start earlier as well: in a smaller key, or before in the same text.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(size // TEXT_BYTES_PER_BLOCK + 1)))
    recurring = stored(_phrases(rows, width, False).groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"),
                       "recurring-phrases")
    phrases = stored(_phrases(rows, width, True).join(recurring, "key").select("block", "phrase").distinct(), "block-phrases")
    located = rows.groupBy("block").cogroup(phrases.groupBy("block")).applyInArrow(
        lambda left, right: _locate(left, right, width), "key long, id long, place int, run int, again boolean")
    first = F.min(F.struct("id", "place")).over(Window.partitionBy("key"))
    repeats = located.withColumn("first", first).where(F.col("again") | (F.struct("id", "place") > F.col("first")))
    return stored(repeats.groupBy("id").agg(F.collect_list(F.struct("place", "run")).alias("repeats")), "repeats")


def remove_repeats(docs: DataFrame, width: int = WINDOW, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without the words of repeated passages, plus ``n_words`` and ``n_removed``.

    Words are runs of characters other than ASCII white space. A word goes if a
    window of ``width`` words that covers it starts earlier too, judged on the
    given texts. Rows are taken in ascending order of ``key``, a whole number;
    those with the same key follow each other in any order, so one of several
    equal rows keeps its text, and null keys come first. Texts without repeats
    stay as they are, null ones and those shorter than a window included; in
    others, the white space that followed a removed word goes with it. Columns
    named like the two new ones are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    rows, row_key = with_row_key(docs, key, text)
    repeats = repeated_windows(rows, width, text, row_key).withColumnsRenamed({"id": "_repeats_of", "repeats": "_repeats"})
    joined = rows.join(repeats.hint("merge"), F.col(row_key).cast("long") == F.col("_repeats_of"), "left").drop("_repeats_of")
    names, place = docs.columns, docs.columns.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, repeats = batch.column(text), batch.column("_repeats")
            counts, removed, texts = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64), []
            for words in batch_words(column):
                counts[words.first:words.first + len(words.bounds) - 1] = np.diff(words.bounds)
                for own in range(len(words.bounds) - 1):
                    row = words.first + own
                    if not repeats[row].is_valid:
                        texts.append(column[row].as_py())
                        continue
                    spans = repeats[row].values
                    start, run = spans.field("place").to_numpy(), spans.field("run").to_numpy()
                    covered = np.zeros(counts[row] + 1, np.int64)
                    np.add.at(covered, start, 1)
                    np.add.at(covered, start + run + width - 1, -1)
                    gone = np.flatnonzero(np.cumsum(covered[:-1]))
                    removed[row] = len(gone)
                    begins = np.append(words.starts[words.bounds[own]:words.bounds[own + 1]], words.ends[words.bounds[own + 1] - 1])
                    marks = np.zeros(begins[-1] - begins[0] + 1, np.int64)
                    marks[begins[gone] - begins[0]] += 1
                    marks[begins[gone + 1] - begins[0]] -= 1
                    kept = words.data[begins[0]:begins[-1]][np.cumsum(marks[:-1]) == 0]
                    texts.append(kept.tobytes().decode())
            columns = [pa.array(texts, pa.string()) if i == place else batch.column(i) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts), pa.array(removed)], [*names, "n_words", "n_removed"])

    return joined.select(*[rows[n] for n in names], "_repeats").mapInArrow(cut, extended(docs.schema, "n_words long, n_removed long"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document, and a digest of the words left after removing repeated passages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        for batch in batches:
            kept = single_spaced(batch.column("text")).cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "n_words", "n_removed")),
                 pa.array([sha256(k).hexdigest() for k in kept])], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return remove_repeats(docs).mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")
