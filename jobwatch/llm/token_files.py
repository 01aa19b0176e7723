"""Token ids of a corpus in compressed files, ordered by document.

A token file is a Parquet folder in which each row is one stretch of whole
documents: its place in the order, a frequency table, and the blocks that share
this table. A block holds some documents' ids and lengths, and their tokens
coded by ``rans``. A row has all that decoding it takes.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobwatch.llm.rans import Coder, FrequencyTable
from jobwatch.llm.storage import stored

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 1
TOKENS_PER_TABLE = 1 << 22
TOKENS_PER_BLOCK = 1 << 18
TEXT_BYTES_PER_PARTITION = 48 << 20

_SCHEMA = ("part int, first long, n_tokens long, frequencies binary, "
           "blocks array<struct<doc_ids: array<long>, lengths: array<int>, block: binary>>")
_ARROW = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()), ("frequencies", pa.binary()),
                    ("blocks", pa.list_(pa.struct([("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
                                                   ("block", pa.binary())])))])
_CACHED_PIECES, _CACHED_STEMS = 300_000, 600_000
_LETTERS_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch
_workers: dict[str, WordEncoder] = {}


class WordEncoder:
    """Token ids of whole texts, remembering the ids of each word.

    The vocabulary never joins characters across white space, nor a letter with
    a punctuation mark, so a text's ids are those of its parts in a row. A new
    piece of Latin letters with marks behind it needs only its lower-case
    letters looked up or encoded, without the steps that conform a text; any
    other new piece goes through the whole tokenizer.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.normalizers import Sequence
        from tokenizers.pre_tokenizers import ByteLevel

        self.whole, self.letters = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.letters.normalizer = Sequence([])
        self.letters.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        vocabulary = self.whole.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)  # pieces that end a word
        self.closing[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {"": b""}

    def _learn(self, new: list[str]) -> None:
        """Remember the ids of pieces not seen before."""
        split = [(piece, m[1].lower(), m[2]) if (m := _LETTERS_AND_MARKS(piece)) else (piece, "", piece) for piece in new]
        stems = list({stem for _, stem, _ in split if stem not in self.stems})
        if stems:
            coded = self.letters.encode_batch_fast([stems], is_pretokenized=True, add_special_tokens=False)[0]
            ids = np.array(coded.ids, np.uint32)
            ends = np.flatnonzero(self.closing[ids]) + 1
            for stem, start, end in zip(stems, [0, *ends[:-1]], ends, strict=True):
                self.stems[stem] = ids[start:end].tobytes()
        rest = list({marks for _, _, marks in split if marks and marks not in self.known})
        for marks, coded in zip(rest, self.whole.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            self.known[marks] = array("I", coded.ids).tobytes()
        for piece, stem, marks in split:
            if stem:
                self.known[piece] = self.stems[stem] + (self.known[marks] if marks else b"")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as native unsigned 32-bit integers; a null text has none."""
        pieces = [(t or "").replace("\n", " ").split(" ") for t in texts]
        for cache, most in ((self.known, _CACHED_PIECES), (self.stems, _CACHED_STEMS)):
            if len(cache) > most:
                cache.clear()
        self.known[""] = self.stems[""] = b""
        new = set().union(*pieces).difference(self.known)
        if new:
            self._learn(list(new))
        return [b"".join(map(self.known.__getitem__, text)) for text in pieces]


def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker for a vocabulary file."""
    if path not in _workers:
        _workers[path] = WordEncoder(path)
    return _workers[path]


def release_encoders() -> None:
    """Free what encoding tasks left in this Python worker."""
    _workers.clear()


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _coded(part: int, before: int, docs: list[int | None], ids: list[bytes]) -> pa.RecordBatch:
    """The row of one stretch of documents, which has ``before`` tokens of its partition before it."""
    lengths = [len(i) // 4 for i in ids]
    tokens = np.frombuffer(b"".join(ids), np.uint32)
    table = FrequencyTable.of(tokens)
    coder, blocks = Coder(table), []
    start = first = size = 0
    for i, length in enumerate(lengths):
        size += length
        if size >= TOKENS_PER_BLOCK or i == len(lengths) - 1:
            blocks.append({"doc_ids": docs[first:i + 1], "lengths": lengths[first:i + 1],
                           "block": coder.encode(tokens[start:start + size])})
            start, first, size = start + size, i + 1, 0
    return pa.RecordBatch.from_pylist([{"part": part, "first": before, "n_tokens": len(tokens), "frequencies": table.to_bytes(),
                                        "blocks": blocks}], _ARROW)


def write_tokens(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode whole texts, each followed by the end id, and store them in ascending order of ``key``.

    ``key`` is a whole number; documents without one come first. Null and empty
    texts hold the end id alone. Returns the stored stretches. Each partition
    codes its documents in stretches of about four million ids, so memory does
    not grow with the data.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // TEXT_BYTES_PER_PARTITION)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, before = TaskContext.get().partitionId(), 0
        held: tuple[list[int | None], list[bytes]] = ([], [])
        tokens = 0
        end = array("I", [END_ID]).tobytes()
        for batch in batches:
            for start in range(0, len(batch), 500):
                piece = batch.slice(start, 500)
                ids = [i + end for i in word_encoder(vocabulary).encode(piece.column("text").to_pylist())]
                held[0].extend(piece.column("doc").to_pylist())
                held[1].extend(ids)
                tokens += sum(map(len, ids)) // 4
                if tokens >= TOKENS_PER_TABLE:
                    yield _coded(part, before, *held)
                    held, tokens, before = ([], []), 0, before + tokens
        if held[0]:
            yield _coded(part, before, *held)

    ordered = rows.repartitionByRange(partitions, "doc").sortWithinPartitions("doc")
    return stored(ordered.mapInArrow(encode, _SCHEMA), "token-files")


def read_tokens(stretches: DataFrame, with_ids: bool = True) -> DataFrame:
    """Decode stored stretches: one row for each document.

    Columns: ``doc_id``; ``start``, the number of ids of all documents before
    it; ``n_tokens``; ``ids_crc32``, the checksum of its ids as little-endian
    unsigned 32-bit integers; and ``ids`` unless left out. Stretches decode in
    parallel where they are read; only the sizes of the partitions that wrote
    them are gathered, two numbers for about 48 MB of text.
    """
    names = ["doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids]
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (stretches.groupBy("part").agg(F.sum("n_tokens").alias("size"))
             .select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoders()
        for batch in batches:
            for row in range(len(batch)):
                coder = Coder(FrequencyTable.from_bytes(batch.column("frequencies")[row].as_py()))
                start = batch.column("start")[row].as_py()
                for block in batch.column("blocks")[row]:
                    tokens = coder.decode(block["block"].as_py())
                    sizes = block["lengths"].values.to_numpy().astype(np.int64)
                    ends = np.cumsum(sizes)
                    data = tokens.astype("<u4").tobytes()
                    sums = [crc32(data[4 * (end - size):4 * end]) for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)]
                    columns = [block["doc_ids"].values, pa.array(start + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())]
                    if with_ids:
                        columns.append(pa.ListArray.from_arrays(np.concatenate(([0], ends)).astype(np.int32), pa.array(tokens.astype(np.int32))))
                    yield pa.RecordBatch.from_arrays(columns, names)
                    start += len(tokens)

    return (stretches.join(F.broadcast(parts), "part").select((F.col("before") + F.col("first")).alias("start"), "frequencies", "blocks")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids))


def document_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's ids to token files, read them back, and digest each document's ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return read_tokens(write_tokens(docs, vocabulary_path(tokenizer_dir)), with_ids=False)
