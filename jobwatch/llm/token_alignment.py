"""How the tokens of two vocabularies line up on the same texts.

Both encodings cut a text's bytes into tokens. Bytes at which both cut divide
the text into groups, the smallest stretches that both write in whole tokens.
Two tokens are linked where their bytes overlap. How many documents link a pair
of ids tells which ids stand for each other across the vocabularies.

Equal texts are brought together first, so that each distinct text is encoded
and aligned once, and its pairs count for as many documents as have it.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch.llm.storage import stored
from jobwatch.llm.token_files import release_encoders

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
COMMON_PAIRS = 1 << 18
CHARACTERS_AT_ONCE = 1 << 18
KNOWN_WORDS, LONG_WORD = 300_000, 64  # bound what a task remembers
PAIR_BITS = 16  # an id of the second vocabulary fits into these


class _Vocabulary:
    """Encodes whole texts, remembering the ids of each word.

    Neither vocabulary joins a letter, digit or sign to a space after it, so a
    text's ids are those of its words in a row, each with the space before it.
    Texts in which a word begins otherwise, as after two spaces, are encoded at
    once.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], pieces: list[bytes]) -> None:
        self.encode, self.pieces = encode, pieces
        self.sizes = np.array([len(p) for p in pieces], np.int64)
        self.known: dict[str, bytes | None] = {}

    def _exact(self, texts: list[str]) -> list[bytes | None]:
        """Ids of each text as 32-bit integers; none if their bytes are not the text with a space before it."""
        return [array("I", ids).tobytes() if b"".join(map(self.pieces.__getitem__, ids)) == f" {text}".encode() else None
                for ids, text in zip(self.encode(texts), texts, strict=True)]

    def whole(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, none for texts that the vocabulary can't write exactly."""
        words = [text.split(" ") for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list(set().union(*words).difference(self.known))
        for word, ids in zip(new, self._exact(new), strict=True):
            self.known[word] = ids if word[:1].isalnum() or "!" <= word[:1] <= "~" else None
        out = []
        for text, own in zip(texts, words, strict=True):
            ids = list(map(self.known.__getitem__, own))
            out.append(self._exact([text])[0] or b"" if None in ids else b"".join(ids))
        for word in new:
            if len(word) > LONG_WORD:
                del self.known[word]
        return out


def _byte_vocabulary(path: str) -> _Vocabulary:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Byte-level vocabularies write the printable bytes as themselves and the others as characters from 256 on.
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    pieces = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    plain = [bytes(map(byte_of.__getitem__, p)) if all(c in byte_of for c in p) else p.encode() for p in pieces]
    return _Vocabulary(lambda texts: [e.ids for e in tokenizer.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)], plain)


def _piece_vocabulary(path: str) -> _Vocabulary:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
              for i in range(model.get_piece_size())]
    return _Vocabulary(lambda texts: model.encode(texts, num_threads=1), pieces)


def _in_groups(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> np.ndarray:
    """All ids in the order ``a1,a2|b1;a3|b2,b3``: three times the id, plus the number of the sign after it."""
    more_a, more_b = (np.append(g[1:] == g[:-1], False) for g in (group_a, group_b))
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = 3 * a + np.where(more_a, 0, 1)
    codes[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = 3 * b + np.where(more_b, 0, 2)
    return codes


def align_texts(texts: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """The rows of ``texts`` with their column ``text`` replaced by its alignment.

    ``n_a``, ``n_b``: tokens in each vocabulary; ``n_groups``; ``n_links``;
    ``groups``: the ids of each group, as in ``a1,a2|b1;a3|b2,b3``; ``pairs``:
    the distinct linked pairs of ids, packed into whole numbers; ``times``: how
    often each is linked. Null and empty texts, and those that a vocabulary
    can't write exactly, have no tokens.
    """
    others = [c for c in texts.columns if c != "text"]
    names = ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoders()
        first, second = _byte_vocabulary(byte_vocabulary), _piece_vocabulary(piece_vocabulary)
        spelled = [f"{i}{s}" for i in range(max(len(first.pieces), len(second.pieces))) for s in ",|;"]
        for batch in batches:
            column = batch.column("text").fill_null("")
            sizes = np.cumsum(pa.compute.utf8_length(column).to_numpy())
            start = 0
            while start < len(batch):
                before = sizes[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(sizes, before + CHARACTERS_AT_ONCE, "right")))
                piece = batch.slice(start, stop - start)
                own = _aligned(column.slice(start, stop - start).to_pylist(), first, second, spelled)
                yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in others), *own], [*others, *names])
                start = stop

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "text")
    return texts.mapInArrow(align, f"{schema}, n_a long, n_b long, n_groups long, n_links long, groups string, "
                                   "pairs array<long>, times array<int>")


def _aligned(texts: list[str], first: _Vocabulary, second: _Vocabulary, spelled: list[str]) -> list[pa.Array]:
    """The alignment of some texts at once: their bytes follow each other, and both vocabularies cut between texts."""
    ids_a, ids_b = first.whole(texts), second.whole(texts)
    for i, (x, y) in enumerate(zip(ids_a, ids_b, strict=True)):
        if not (texts[i] and x and y):
            ids_a[i] = ids_b[i] = b""
    bounds_a, bounds_b = (np.cumsum([0, *(len(i) // 4 for i in ids)]) for ids in (ids_a, ids_b))
    a, b = (np.frombuffer(b"".join(ids), np.uint32).astype(np.int64) for ids in (ids_a, ids_b))
    ends_a, ends_b = np.cumsum(first.sizes[a]), np.cumsum(second.sizes[b])
    ends = np.sort(np.concatenate((ends_a, ends_b)), kind="stable")
    twice = np.append(ends[1:] == ends[:-1], False)[:len(ends)]
    shared = ends[twice]
    # Between two neighbouring cuts of either vocabulary lies exactly one overlap.
    cuts = ends[~twice]
    pairs = a[np.searchsorted(ends_a, cuts)] << PAIR_BITS | b[np.searchsorted(ends_b, cuts)]
    text_ends = np.concatenate(([0], ends_a))[bounds_a]  # where each text's bytes begin and end
    link_bounds, group_bounds = np.searchsorted(cuts, text_ends, "right"), np.searchsorted(shared, text_ends, "right")

    codes = _in_groups(a, b, np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b))
    code_bounds = bounds_a + bounds_b
    words = list(map(spelled.__getitem__, codes.tolist()))
    groups = ["".join(words[i:j])[:-1] for i, j in zip(code_bounds[:-1].tolist(), code_bounds[1:].tolist(), strict=True)]

    owners = np.repeat(np.arange(len(texts)), np.diff(link_bounds))
    owned = np.sort(owners << 2 * PAIR_BITS | pairs)
    firsts = np.flatnonzero(np.append(True, owned[1:] != owned[:-1])[:len(owned)])
    distinct, times = owned[firsts], np.diff(np.append(firsts, len(owned)))
    pair_bounds = pa.array(np.searchsorted(distinct >> 2 * PAIR_BITS, np.arange(len(texts) + 1)).astype(np.int32))
    return [pa.array(np.diff(x)) for x in (bounds_a, bounds_b, group_bounds, link_bounds)] + [
        pa.array(groups, pa.string()),
        pa.ListArray.from_arrays(pair_bounds, pa.array(distinct & (1 << 2 * PAIR_BITS) - 1)),
        pa.ListArray.from_arrays(pair_bounds, pa.array(times.astype(np.int32)))]


def _common_from(scores: DataFrame) -> int:
    """The least power of two so that at most ``COMMON_PAIRS`` pairs are in that many documents."""
    level = F.length(F.bin("n")) - 1
    sizes = dict(scores.groupBy(level.alias("level")).agg(F.count(F.lit(1))).collect())
    lowest, total = max(sizes, default=0) + 1, 0
    for level in sorted(sizes, reverse=True):
        total += sizes[level]
        if total > COMMON_PAIRS:
            break
        lowest = level
    return 1 << lowest


def _pair_sums(texts: DataFrame, scores: DataFrame) -> DataFrame:
    """For each text's ``digest``: links to the best partner, and document counts summed over links.

    The pairs that most documents have are looked up in a table of bounded size
    that every task gets; only the others are exchanged. So no task receives
    all links of a frequent pair.
    """
    least = _common_from(scores)
    common = scores.where(F.col("n") >= least).toArrow().sort_by("pair")
    keys, counts, best = (np.append(common[c].to_numpy(), 0) for c in ("pair", "n", "best"))
    keys[-1] = -1  # where a search beyond the last pair ends

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times = batch.column("pairs"), batch.column("times")
            bounds = np.concatenate(([0], np.cumsum(pairs.value_lengths().to_numpy())))
            pairs, times = pairs.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
            at = np.searchsorted(keys[:-1], pairs)
            known = keys[at] == pairs
            sums = [np.diff(np.concatenate(([0], np.cumsum(v[at] * times * known)))[bounds]) for v in (best, counts)]
            rest = pa.array(np.concatenate(([0], np.cumsum(~known)))[bounds].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), *map(pa.array, sums),
                 *(pa.ListArray.from_arrays(rest, pa.array(v[~known])) for v in (pairs, times))],
                ["digest", "n_best", "count_sum", "pairs", "times"])

    looked_up = stored(texts.select("digest", "pairs", "times").mapInArrow(
        look_up, "digest binary, n_best long, count_sum long, pairs array<long>, times array<long>"), "common-pairs")
    rare = (looked_up.select("digest", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("digest", "link.*")
            .join(scores.where(F.col("n") < least).withColumnRenamed("pair", "pairs"), "pairs")
            .select("digest", (F.col("best") * F.col("times")).alias("n_best"), (F.col("n") * F.col("times")).alias("count_sum")))
    return (looked_up.select("digest", "n_best", "count_sum").unionByName(rare)
            .groupBy("digest").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


def align_documents(docs: DataFrame, tokenizer_dir: str | None = None, text: str = "text", key: str = "doc_id",
                    kept_groups: Callable[[Column], Column] | None = None) -> DataFrame:
    """How the two vocabularies' tokens line up in every document, and how common its links are.

    Columns: ``doc_id``; ``n_a, n_b, n_groups, n_links, groups`` as in
    ``align_texts``; ``n_best``, the links whose pair is in as many documents as
    any pair of its first id; and ``count_sum``, the number of documents with
    the same pair, summed over links. ``kept_groups`` says what to keep of
    ``groups``, such as a digest. Documents without tokens have zeros and an
    empty ``groups``. Every row counts as a document, whatever its key.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    texts = rows.where("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies")).select("text", digest, "copies")
    aligned = align_texts(texts, os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_VOCABULARY)).where("n_a > 0")
    if kept_groups:
        aligned = aligned.withColumn("groups", kept_groups(F.col("groups")))
    aligned = stored(aligned, "aligned-texts")

    counts = stored(aligned.select(F.explode("pairs").alias("pair"), "copies").groupBy("pair").agg(F.sum("copies").alias("n")), "pair-counts")
    first_id = F.shiftright("pair", PAIR_BITS)
    highest = counts.groupBy(first_id.alias("first_id")).agg(F.max("n").alias("highest"))  # a row for each id of the vocabulary
    scores = (counts.withColumn("first_id", first_id).join(F.broadcast(highest), "first_id")
              .select("pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("best")))

    measures = aligned.drop("copies", "pairs", "times").join(_pair_sums(aligned, scores), "digest")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return rows.select("doc_id", digest).join(measures, "digest", "left").select(
        "doc_id", *[F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in numbers], F.coalesce("groups", F.lit("")).alias("groups"))


def aligned_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment measures of every document, with a digest of its groups."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return align_documents(docs, tokenizer_dir, kept_groups=lambda groups: F.sha2(groups, 256)).withColumnRenamed("groups", "groups_sha256")
