"""From raw documents to training sequences, in stages that each write a table.

Every stage takes all documents that the one before it kept. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch.llm.languages import REJECT_BELOW, UNKNOWN, identify, learn_profiles
from jobwatch.llm.packing import pack_documents
from jobwatch.llm.repeated_passages import remove_repeats
from jobwatch.llm.similar_texts import similar_texts
from jobwatch.llm.storage import stored, with_row_key
from jobwatch.llm.token_files import vocabulary_path
from jobwatch.llm.toxicity import labelled_documents, learn_toxicity, score_toxicity


def judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], *added: str) -> DataFrame:
    """The rows that ``judge`` returns, with the columns of ``docs``, also those named like the columns it adds."""
    own = {c: f"_own_{c}" for c in docs.columns if c.lower() in added}
    return judge(docs.withColumnsRenamed(own)).select(*[F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; texts without letters or unlike all profiles go."""
    profiles = learn_profiles(docs)
    accepted = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= REJECT_BELOW)
    return judged(docs, lambda rows: identify(rows, profiles).where(accepted), "lang_pred", "score")


def civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, learned from the labelled ones, accepts."""
    model = learn_toxicity(labelled_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return judged(docs, lambda rows: score_toxicity(rows, model).where("predicted = 0"), "score", "predicted")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; rows that share an id are judged one by one."""
    rows, key = with_row_key(docs)
    first = similar_texts(rows, key=key).where("doc_id = component_id").select(F.col("doc_id").alias(key))
    return rows.join(first.hint("merge"), key, "left_semi").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; ``n_chars`` follows the text."""
    rows = judged(docs, remove_repeats, "n_words", "n_removed")
    return rows.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else rows


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document lies in the packed training sequences."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("language identification", known_language),
    ("toxicity", civil),
    ("near duplicates", distinct_texts),
    ("repeated passages", without_repeats),
    ("sequence packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result and reading it back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
