"""SentencePiece encoding with merge dropout: several segmentations, one text.

The encoder merges neighbouring symbols, best vocabulary score first, from an
agenda of candidates. Each candidate is dropped with the same chance, whatever
happens to the others, so a word is split anew wherever it occurs. The seed, the
document's key and the place in its text decide, so a rerun splits it the same
way. Any segmentation decodes to the text it came from.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise, repeat
from math import inf
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch.llm.storage import extended
from jobwatch.llm.words import mix

MODEL_FILE = "piece_bpe_32k.model"
DROPOUT = 0.1

_SPACE = "▁"
_UNITS = re.compile(" +[^ ]*")
_CACHED_UNITS = 1_000_000  # about 300 bytes each
_SHORT_UNIT = 40
_NEVER = 1 << 62
_workers: dict[tuple, DropoutEncoder] = {}


class DropoutEncoder:
    """Encodes texts with the pieces of a SentencePiece BPE model.

    Pieces never join characters across a space, so each run of spaces with the
    word after it is a unit of its own. Which candidates are dropped is drawn for
    each occurrence; what a unit becomes by given drops is remembered. Characters
    without a piece, and a literal space mark, become byte pieces.
    """

    def __init__(self, path: str, dropout: float) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
        self.ids = {model.id_to_piece(i): i for i in range(size) if i not in special}
        self.scores = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self.pieces = [b"" if i in special else model.id_to_piece(i).replace(_SPACE, " ").encode() for i in range(size)]
        for value, piece in enumerate(self.bytes):
            self.pieces[piece] = bytes([value])
        self.dropout = dropout
        self.known: dict[str, tuple[bytes, int]] = {}
        self.splits: dict[str, dict[int, tuple[bytes, int]]] = {}
        self.remembered = 0

    def gaps(self, key: int) -> Iterator[int]:
        """How many candidates of a text are kept before each dropped one, drawn by a hash of ``key`` and a counter."""
        if not 0 < self.dropout < 1:
            yield from repeat(0 if self.dropout else _NEVER)
        start, count = mix(np.array([key & 0xFFFFFFFFFFFFFFFF], np.uint64)), 64
        while True:
            drawn = mix(start + np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            share = ((drawn >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)
            yield from (np.log(share) / np.log1p(-self.dropout)).astype(np.int64).tolist()
            start, count = drawn[-1:], 1024

    def segment(self, unit: str, drop: int, gaps: Iterator[int]) -> tuple[bytes, int, int]:
        """Piece ids of one unit, in which spaces are still spaces, and its number of candidates.

        The candidate numbered ``drop`` is dropped, and so is the one after each
        further gap. The last result is the number of the next one to drop.
        """
        if _SPACE in unit:
            symbols = [_SPACE if c == " " else "\0" + c if c == _SPACE else c for c in unit]
        else:
            symbols = list(unit.replace(" ", _SPACE))
        merge = self._merge_short if len(symbols) <= _SHORT_UNIT else self._merge_long
        symbols, candidates, drop = merge(symbols, drop, gaps)
        ids = list(map(self.ids.get, symbols))
        if None in ids:
            ids = []
            for symbol in symbols:
                found = self.ids.get(symbol)
                ids.extend([found] if found is not None else [self.bytes[b] for b in symbol.removeprefix("\0").encode()] or [self.bytes[0]])
        return array("i", ids).tobytes(), candidates, drop

    def _merge_short(self, symbols: list[str], drop: int, gaps: Iterator[int]) -> tuple[list[str], int, int]:
        """The merges of ``segment``, looking through all neighbours for the best: quicker than an agenda for a few."""
        score, candidates = self.scores.get, 0
        scores = [*map(score, map(add, symbols, symbols[1:]), repeat(inf)), inf]
        while (best := min(scores)) < inf:
            left = scores.index(best)
            if candidates == drop:
                candidates += 1
                drop += 1 + next(gaps)
                scores[left] = inf
                continue
            candidates += 1
            piece = symbols[left] = symbols[left] + symbols.pop(left + 1)
            del scores[left]
            if left < len(symbols) - 1:
                scores[left] = score(piece + symbols[left + 1], inf)
            if left:
                scores[left - 1] = score(symbols[left - 1] + piece, inf)
        return symbols, candidates, drop

    def _merge_long(self, symbols: list[str | None], drop: int, gaps: Iterator[int]) -> tuple[list[str], int, int]:
        """The merges of ``segment`` from an agenda, for units of any length."""
        size, scores, candidates = len(symbols), self.scores, 0
        following, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(scores[pair], i, pair) for i in range(size - 1) if (pair := symbols[i] + symbols[i + 1]) in scores]
        heapify(agenda)
        while agenda:
            _, left, piece = heappop(agenda)
            right = following[left]
            if right >= size or symbols[left] is None or symbols[left] + symbols[right] != piece:
                continue
            candidates += 1
            if candidates > drop:
                drop += 1 + next(gaps)
                continue
            symbols[left], symbols[right] = piece, None
            after = following[left] = following[right]
            if after < size:
                before[after] = left
                if (pair := piece + symbols[after]) in scores:
                    heappush(agenda, (scores[pair], left, pair))
            if (previous := before[left]) >= 0 and (pair := symbols[previous] + piece) in scores:
                heappush(agenda, (scores[pair], previous, pair))
        return [s for s in symbols if s is not None], candidates, drop

    def _split(self, unit: str, drop: int, gaps: Iterator[int]) -> tuple[bytes, int, int]:
        """Like ``segment``, remembering what a short unit becomes by the drops that it had.

        The splits of a unit lie in a table of its own, under the gaps before its drops, a byte each.
        """
        if unit not in self.known:
            ids, candidates, end = self.segment(unit, drop, gaps)
            if end == drop and len(unit) <= _SHORT_UNIT:
                self._remember(self.known, unit, (ids, candidates))
            return ids, candidates, end
        splits = self.splits.get(unit)
        if splits is None:
            splits = self.splits[unit] = {}
        had, gap = drop + 1, next(gaps)
        following = drop + 1 + gap
        while found := splits.get(had):
            if following >= found[1]:
                return *found, following
            had, gap = had << 8 | gap + 1, next(gaps)
            following += 1 + gap
        first, *others = had.to_bytes((had.bit_length() + 7) // 8)
        ids, candidates, end = self.segment(unit, first - 1, chain([byte - 1 for byte in others], (gap,), gaps))
        if end == following:
            self._remember(splits, had, (ids, candidates))
        return ids, candidates, end

    def _remember(self, table: dict, key: str | int, found: tuple[bytes, int]) -> None:
        if self.remembered >= _CACHED_UNITS:
            self.known.clear()
            self.splits.clear()
            self.remembered = 0
        table[key] = found
        self.remembered += 1

    def encode(self, text: str | None, key: int = 0) -> array:
        """Piece ids of a whole text, which starts with an added space; a null or empty text has none.

        ``key`` stands for the document: another one has its candidates dropped elsewhere.
        """
        if not text:
            return array("i")
        known, unknown, parts, gaps = self.known, (b"", _NEVER + 1), [], self.gaps(key)
        drop = next(gaps)
        for unit in _UNITS.findall(" " + text):
            ids, candidates = known.get(unit, unknown)
            if drop < candidates:
                ids, candidates, drop = self._split(unit, drop, gaps)
            drop -= candidates
            parts.append(ids)
        return array("i", b"".join(parts))

    def decode(self, ids: array | list[int]) -> str:
        """The text that any segmentation came from."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode()[1:]

    def decode_all(self, ids: pa.Array, ends: array) -> Iterator[bytes]:
        """The texts, in UTF-8, of many documents, whose piece ids lie between neighbours of ``ends``."""
        _, starts, text = pa.array(self.pieces, pa.large_binary()).take(ids).buffers()
        bounds = np.frombuffer(starts, np.int64)[np.asarray(ends)].tolist() if len(ids) else [0] * len(ends)
        return (bytes(text[start + 1:end]) if end > start else b"" for start, end in pairwise(bounds))


def dropout_encoder(path: str, dropout: float) -> DropoutEncoder:
    """The encoder of this Python worker."""
    if (path, dropout) not in _workers:
        _workers[path, dropout] = DropoutEncoder(path, dropout)
    return _workers[path, dropout]


def encode_with_dropout(docs: DataFrame, model: str, dropout: float = DROPOUT, seed: int = 0, text: str = "text",
                        key: str = "doc_id", verify: bool = False) -> DataFrame:
    """``docs`` with ``ids``, the piece ids of each whole text.

    ``seed``, ``key`` and the place in the text decide how each word is split, so
    the same seed gives the same ids on every run. Null and empty texts have no
    ids. ``verify`` adds ``lossless``: whether the ids decode to the text, null
    for a null text. Columns named like the new ones are replaced.
    """
    added = ["ids", *["lossless"] * verify]
    docs = docs.drop(*added)
    rows = docs.withColumn("_drawn_by", F.xxhash64(F.col(key).cast("string"), F.lit(seed)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = dropout_encoder(model, dropout)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                texts = part.column(text).to_pylist()
                ids = [encoder.encode(t, k) for t, k in zip(texts, part.column("_drawn_by").to_pylist(), strict=True)]
                ends = array("i", [0])
                for own in ids:
                    ends.append(ends[-1] + len(own))
                flat = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(i.tobytes() for i in ids))])
                columns = [*part.columns[:-1], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)]
                if verify:
                    columns.append(pa.array([None if t is None else t.encode() == d for t, d in zip(texts, encoder.decode_all(flat, ends), strict=True)], pa.bool_()))
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names[:-1], *added])

    return rows.mapInArrow(encode, extended(docs.schema, "ids array<int>" + ", lossless boolean" * verify))


def decode_pieces(encoded: DataFrame, model: str, column: str = "ids", name: str = "decoded") -> DataFrame:
    """``encoded`` with the text that each row's piece ids stand for; null ids give null."""
    encoded = encoded.drop(name)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = dropout_encoder(model, 0.0)
        for batch in batches:
            texts = [encoder.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in batch.column(column)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, name])

    return encoded.mapInArrow(decode, extended(encoded.schema, f"`{name}` string"))


def document_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's piece ids under merge dropout, and whether they decode to its text."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return encode_with_dropout(docs, model, verify=True).select("doc_id", F.size("ids").alias("n_pieces"), "ids", "lossless")
