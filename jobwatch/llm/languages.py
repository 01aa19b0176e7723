"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound
to one vector: the letters' vectors, permuted by their place, multiplied
component by component. A text's profile is the sum of its trigram vectors, a
language's profile is the sum over its training texts, and a text gets the
language whose profile has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch.llm.storage import extended

DIMENSIONS = 1024
ROWS_PER_LANGUAGE = 4000
UNKNOWN = "und"
REJECT_BELOW = 0.05

_LETTERS = 40  # 0 for a gap, 1-26 for a-z, 27-39 shared by all other letters
_GROUP = 64  # texts whose trigram counts are held together
_BOUND = 2048  # trigram vectors held together


def _letter_table() -> np.ndarray:
    codes = np.zeros(0x110000, np.uint8)
    for code in range(0x80, 0x110000):
        if chr(code).isalpha():
            codes[code] = 27 + code * 7 % 13
    for i in range(26):
        codes[ord("a") + i] = codes[ord("A") + i] = i + 1
    return codes


def _letter_vectors() -> np.ndarray:
    """``vectors[place, letter]``: the letter's vector, rotated once for each place after the first."""
    vectors = np.random.default_rng(10000).choice(np.float32([-1, 1]), (_LETTERS, DIMENSIONS))
    return np.stack([np.roll(vectors, place, axis=1) for place in range(3)])


class Profiler:
    """Turns texts into profiles; holds the letter tables of one Python worker."""

    def __init__(self) -> None:
        self.codes, self.vectors = _letter_table(), _letter_vectors()

    def trigram_counts(self, text: str) -> np.ndarray | None:
        """How often each trigram occurs, runs of other characters being one gap; None without letters."""
        letters = self.codes[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
        letters = np.concatenate(([0], letters, [0]))
        letters = letters[1:][(letters[1:] > 0) | (letters[:-1] > 0)].astype(np.int32)
        if not letters.any():
            return None
        letters = np.concatenate(([0], letters)) if len(letters) > 1 else np.array([0, letters[0], 0])
        grams = (letters[:-2] * _LETTERS + letters[1:-1]) * _LETTERS + letters[2:]
        return np.bincount(grams, minlength=_LETTERS ** 3)

    def profiles(self, counts: np.ndarray) -> np.ndarray:
        """Sums of trigram vectors, one row for each row of trigram counts."""
        found = np.flatnonzero(counts.any(axis=0))
        sums = np.zeros((len(counts), DIMENSIONS), np.float32)
        for start in range(0, len(found), _BOUND):
            used = found[start:start + _BOUND]
            bound = self.vectors[0][used % _LETTERS] * self.vectors[1][used // _LETTERS % _LETTERS]
            bound *= self.vectors[2][used // _LETTERS ** 2]
            sums += counts[:, used].astype(np.float32) @ bound
        return sums

    def text_profiles(self, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
        """(row, profile of length 1) of each text with letters."""
        for start in range(0, len(texts), _GROUP):
            rows = [(start + i, c) for i, t in enumerate(texts[start:start + _GROUP])
                    if t and (c := self.trigram_counts(t)) is not None]
            if rows:
                profiles = self.profiles(np.stack([c for _, c in rows]))
                norms = np.linalg.norm(profiles, axis=1, keepdims=True)
                yield from zip([r for r, _ in rows], profiles / np.maximum(norms, 1e-9), strict=True)


_worker: dict[str, Profiler] = {}


def profiler() -> Profiler:
    if "profiler" not in _worker:
        _worker["profiler"] = Profiler()
    return _worker["profiler"]


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                   rows_per_language: int = ROWS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """One profile of length 1 for each language of the labelled rows.

    At most about ``rows_per_language`` texts of each language take part,
    chosen by a hash of their key. Rows without a language or without letters
    teach nothing. The result has one short vector for each language.
    """
    rows = labelled.where(F.col(lang).isNotNull()).select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = rows.groupBy("lang").agg((F.lit(float(rows_per_language)) / F.count(F.lit(1))).alias("share"))
    chance = F.pmod(F.xxhash64(F.col("key").cast("string"), F.lit("language sample")), F.lit(1 << 30)) / (1 << 30)
    sample = rows.join(counts, "lang").where(chance < F.col("share")).select("lang", "text")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for row, profile in profiler().text_profiles(batch.column("text").to_pylist()):
                sums.setdefault(langs[row], np.zeros(DIMENSIONS))
                sums[langs[row]] += profile
        for name, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()),
                                              pa.array(total)], ["lang", "place", "total"])

    sums = (sample.mapInArrow(bundle, "lang string, place int, total double")
            .groupBy("lang", "place").agg(F.sum("total").alias("total")).collect())
    profiles: dict[str, np.ndarray] = {}
    for row in sums:
        profiles.setdefault(row["lang"], np.zeros(DIMENSIONS, np.float32))[row["place"]] = row["total"]
    return {name: p / max(np.linalg.norm(p), 1e-9) for name, p in sorted(profiles.items())}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with that language (0 to 1).

    Whole texts count. Null and empty texts, texts without a letter, and all
    texts if no language was learned get ``und`` and 0. Ties go to the first
    language in alphabetical order. Columns named like the two new ones are
    replaced.
    """
    docs = docs.drop("lang_pred", "score")
    names = sorted(profiles)
    prototypes = np.stack([profiles[n] for n in names]).astype(np.float32) if names else None
    schema = extended(docs.schema, "lang_pred string, score double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = [UNKNOWN] * len(batch), np.zeros(len(batch))
            if prototypes is not None:
                for row, profile in profiler().text_profiles(batch.column(text).to_pylist()):
                    cosines = prototypes @ profile
                    best[row] = names[int(cosines.argmax())]
                    score[row] = min(max(float(cosines.max()), 0.0), 1.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.string()), pa.array(score)],
                                             [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predict, schema)


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether the checksum of a row's key puts it in the fold that no model learns from."""
    return F.pmod(F.crc32(key.cast("string")), F.lit(folds)) == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"), 5, 0)))
    return (identify(docs.select("doc_id", "text", held_out(F.col("doc_id"), 5, 0).alias("held_out")), profiles)
            .select("doc_id", "held_out", "lang_pred", "score"))
