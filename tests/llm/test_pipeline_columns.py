"""The pipeline's filtering stages leave columns alone that are named like their own. Texts are made up for the tests."""

import numpy as np
import pytest

import corpus_pipeline

NAMES = ["score", "predicted", "lang_pred", "repeats", "n_words", "n_removed", "_row"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_named_like_their_own(spark, folder):
    rng = np.random.default_rng(7)
    words = ["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(300)]
    passage = " ".join(rng.choice(words, 30))
    texts = [" ".join([*rng.choice(words, 25), *(["vile", "filthy", "rotten"] * 4 if i % 5 == 0 else [])]) for i in range(60)]
    texts[1] += " " + passage
    texts[2] += " " + passage
    rows = [(None if i == 59 else i // 2 * 2 if i > 50 else i, t, "en", *[i + n for n in range(len(NAMES))]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, {', '.join(f'{n} long' for n in NAMES)}")
    given = {r[3:] for r in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        found = [tuple(r)[3:] for r in kept.collect()]
        assert found and set(found) <= given and len(set(found)) == len(found), name
