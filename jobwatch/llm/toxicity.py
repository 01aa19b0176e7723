"""A toxicity score from character n-grams scaled by naive Bayes log-count ratios.

Texts are sets of hashed five-letter sequences. For each sequence the training
rows give the logarithm of how much more often toxic texts hold it than others.
A logistic regression then learns one weight for each sequence, its inputs being
these ratios instead of ones, so that it starts from the naive Bayes solution.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch.llm.languages import held_out
from jobwatch.llm.storage import extended, stored

LENGTH = 5
SLOT_BITS = 22
ROWS_PER_LABEL = 4000
MIN_TEXTS = 4
KEPT_NGRAMS = 60_000
THRESHOLD = 0.7

_codes: dict[str, np.ndarray] = {}


def _letter_codes() -> np.ndarray:
    """A small odd number for each letter, the same for upper and lower case; 0 for all else."""
    if "codes" not in _codes:
        letters = [(c, ord(chr(c).lower()[0])) for c in range(0x110000) if chr(c).isalpha()]
        table = np.zeros(0x110000, np.uint32)
        table[[c for c, _ in letters]] = np.array([low * 2 + 1 for _, low in letters], np.uint32)
        _codes["codes"] = table
    return _codes["codes"]


def ngram_slots(text: str | None) -> np.ndarray:
    """Hashed n-grams of the whole text, in order and with repeats; other characters form one gap."""
    if not text:
        return np.zeros(0, np.int64)
    codes = _letter_codes()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = np.concatenate((np.zeros(1, np.uint32), codes, np.zeros(LENGTH - 1, np.uint32)))
    keep = codes > 0
    keep[1:] |= codes[:-1] > 0
    keep[0] = keep[-(LENGTH - 2):] = True
    codes = codes[keep]
    size = len(codes) - LENGTH + 1
    hashed = np.zeros(size, np.uint32)
    for i in range(LENGTH):
        hashed = hashed * np.uint32(0x01000193) + codes[i:i + size]
    hashed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return (hashed >> np.uint32(32 - SLOT_BITS)).astype(np.int64)


@dataclass
class ToxicityModel:
    """Weights of the kept n-grams by slot, and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float

    def table(self) -> np.ndarray:
        table = np.zeros(1 << SLOT_BITS, np.float32)
        table[self.slots] = self.weights
        return table


def _fit_logistic(owner: np.ndarray, column: np.ndarray, labels: np.ndarray, ratios: np.ndarray,
                  steps: int = 150, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Minimise the mean log loss of ``sum(ratio * weight)`` by Adam; entry i puts n-gram column[i] in text owner[i]."""
    texts, size = len(labels), len(ratios)
    share = labels.mean()
    balance = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share))
    weights, first, second = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        scaled = ratios * weights[:-1]
        margin = np.bincount(owner, scaled[column], texts) + weights[-1]
        error = balance * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / texts
        slope = np.append(np.bincount(column, error[owner], size) * ratios + penalty * weights[:-1], error.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope ** 2
        weights -= 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return ratios * weights[:-1], float(weights[-1])


def drawn(labelled: DataFrame, label: str, key: str, rows_per_label: int) -> DataFrame:
    """At most about ``rows_per_label`` rows of each of the labels 0 and 1, chosen by a hash of the key."""
    rows = labelled.where(F.col(label).isin(0, 1))
    counts = dict(rows.groupBy(F.col(label).cast("int")).agg(F.count(F.lit(1))).collect())
    share = F.when(F.col(label) == 1, rows_per_label / counts.get(1, 1)).otherwise(rows_per_label / counts.get(0, 1))
    chance = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("toxicity sample")), F.lit(1 << 30)) / (1 << 30)
    return rows.where(chance < share)


def learn_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
                   rows_per_label: int = ROWS_PER_LABEL) -> ToxicityModel:
    """Fit the classifier on the rows ``drawn`` from the labelled texts.

    Rows with a null label teach nothing. If one of the labels 0 and 1 is
    missing, every text scores 0 (no toxic row) or 1 (only toxic rows).
    """
    rows = drawn(labelled, label, key, rows_per_label).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(ngram_slots(t)).astype(np.int32) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.int32()))], ["label", "slots"])

    sample = stored(rows.mapInArrow(features, "label int, slots array<int>"), "labelled-ngrams")
    texts = dict(sample.groupBy("label").agg(F.count(F.lit(1))).collect())
    if len(texts) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 30.0 if texts.get(1) else -30.0)
    # N-grams are counted and chosen in Spark; only the chosen ones of each text are collected.
    counts = (sample.select("label", F.explode("slots").alias("slot")).groupBy("slot")
              .agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_TEXTS))
    ratio = F.log((F.col("toxic") + 1) / (texts[1] + 2)) - F.log((F.col("n") - F.col("toxic") + 1) / (texts[0] + 2))
    chosen = (counts.select("slot", ratio.alias("ratio"), (F.abs(ratio) * F.sqrt("n")).alias("strength"))
              .orderBy(F.desc("strength"), "slot").limit(KEPT_NGRAMS).toArrow().sort_by("slot"))
    kept, ratios = chosen["slot"].to_numpy(), chosen["ratio"].to_numpy()

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for slots in batch.column("slots"):
                at = np.searchsorted(kept, slots.values.to_numpy())
                at = at[at < len(kept)]
                found.append(at[kept[at] == slots.values.to_numpy()[:len(at)]].astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.binary())], ["label", "places"])

    known = sample.mapInArrow(places, "label int, places binary").toArrow()
    sets = [np.frombuffer(s, np.int32) for s in known["places"].to_pylist()]
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])
    weights, intercept = _fit_logistic(owner, np.concatenate(sets), known["label"].to_numpy().astype(float), ratios)
    return ToxicityModel(kept.astype(np.int64), weights, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher for toxic) and ``predicted`` (1 from the threshold on).

    Whole texts count. Null and empty texts get the score of a text without
    any known n-gram. Columns named like the two new ones are replaced.
    """
    docs = docs.drop("score", "predicted")
    shared: dict[str, np.ndarray] = {}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.setdefault("table", model.table())
        for batch in batches:
            margins = np.full(len(batch), model.intercept)
            for row, value in enumerate(batch.column(text)):
                slots = ngram_slots(value.as_py())
                margins[row] += table[np.unique(slots[table[slots] != 0])].sum()
            scores = 1 / (1 + np.exp(-np.clip(margins, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                                             [*batch.schema.names, "score", "predicted"])

    return docs.mapInArrow(score, extended(docs.schema, "score double, predicted int"))


def labelled_documents(docs: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> DataFrame:
    """Texts with their toxicity label, drawn from the labels outside the held-out third.

    Only the drawn labels are sent to the documents, so that no text moves but theirs.
    """
    known = drawn(labels.where(~held_out(F.col("doc_id"), 3, 1)), "toxic", "doc_id", rows_per_label).select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from labels outside the held-out third."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = learn_toxicity(labelled_documents(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return (score_toxicity(docs.withColumn("held_out", held_out(F.col("doc_id"), 3, 1)), model)
            .select("doc_id", "held_out", "score", "predicted"))
