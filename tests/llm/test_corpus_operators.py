"""Corpus operators against brute force, exact round trips and worked values. All texts are made up for the tests."""

import os
import re
from array import array
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from jobwatch.llm import languages, merge_dropout, nearest, packing, spot_signatures, token_files, toxicity, url_lists
from jobwatch.llm.rans import LANES, STEPS_PER_CHECKPOINT, Coder, FrequencyTable
from jobwatch.llm.repeated_passages import remove_repeats
from jobwatch.llm.similar_texts import similar_texts
from jobwatch.llm.words import single_spaced

WORD = re.compile(r"[^\x20\x09-\x0D]+")
rng = np.random.default_rng(5)
VOCABULARY = ["".join(rng.choice(list("abcdefgéß"), rng.integers(2, 7))) for _ in range(400)]


def prose(words: int) -> list[str]:
    return list(rng.choice(VOCABULARY, words))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, and odd rows."""
    base, passage = prose(150), prose(35)
    rows = [" ".join(prose(int(n))) for n in rng.integers(5, 200, 25)]
    rows += [" ".join(base)] * 3 + [" ".join([*base[:k], "edit", *base[k + 1:]]) for k in (3, 70, 149)]
    rows += [" ".join([*prose(20), *passage, *prose(10)]) for _ in range(4)] + ["\n ".join(passage)]
    long = prose(12000)
    rows += [None, "", " \t\n ", "one", "One", "two words", "na " * 60, " ".join(long), " lead  and\x0btrail ", " ".join([*long[:-1], "edit"])]
    return dict(enumerate(rows, start=100))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "x", 1) for k, t in texts.items()], "doc_id long, text string, block string, size int").repartition(3)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_texts_equal_brute_force(docs, texts, width, percent):
    sets, parent = {}, {k: k for k in texts}
    for key, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    root = lambda k: k if parent[k] == k else root(parent[k])
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(docs, width, percent).collect()}
    assert found == {k: (len(sets[k]), root(k)) for k in texts}


def test_similar_texts_tell_rows_with_one_key_apart(spark):
    one, other = " ".join(prose(40)), " ".join(prose(40))
    rows = [(5, one), (5, other), (6, one), (7, other), (None, other), (8, None), (8, "")]
    found = similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles > 0, r.component_id) for r in found) == [
        (0, True, 5), (5, True, 5), (5, True, 5), (6, True, 5), (7, True, 5), (8, False, 8), (8, False, 8)]


def test_repeats_equal_brute_force(docs, texts):
    seen, expected = set(), {}
    for key, text in sorted(texts.items()):
        words, gone = WORD.findall(text or ""), set()
        for place in range(len(words) - 19):
            window = tuple(words[place:place + 20])
            gone.update(range(place, place + 20) if window in seen else ())
            seen.add(window)
        expected[key] = (len(words), len(gone), [w for i, w in enumerate(words) if i not in gone])
    rows = remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in rows} == expected
    assert all(r.text == texts[r.doc_id] and r.block == "x" for r in rows if r.n_removed == 0)


def test_repeated_rows_keep_one_text(spark):
    a, b, c, d = (" ".join(prose(40)) for _ in range(4))
    rows = [(7, a), (7, a), (9, a), (8, b), (8, c), (None, d), (None, d), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    order = lambda row: (row[0] or 0, row[1] or "", row[1] is None)
    found = remove_repeats(docs).collect()
    assert sorted(((r.doc_id, r.text) for r in found), key=order) == sorted(
        [(7, a), (7, ""), (9, ""), (8, b), (8, c), (None, d), (None, ""), (None, None)], key=order)
    kept = corpus_pipeline.distinct_texts(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=order) == sorted([(7, a), (8, b), (8, c), (None, d), (None, None)], key=order)
    packed = packing.pack_documents(corpus_pipeline.without_repeats(spark, kept, ""), token_files.vocabulary_path()).collect()
    assert sorted(r.doc_id or 0 for r in packed) == [0, 0, 7, 8, 8]


def test_single_spaced():
    import pyarrow as pa

    odd = ["a  b\n c ", None, "", " ", "é \t ü", "x"]
    assert single_spaced(pa.array(odd, pa.string())).to_pylist() == [" ".join(WORD.findall(t or "")) for t in odd]


def test_range_coder_round_trip_and_checkpoints():
    tokens = rng.zipf(1.3, 3 * LANES * STEPS_PER_CHECKPOINT + 77).clip(0, 49407).astype(np.uint32)
    coder = Coder(FrequencyTable.from_bytes(FrequencyTable.of(tokens).to_bytes()))
    block = coder.encode(tokens)
    assert np.array_equal(coder.decode(block), tokens)
    start = 2 * LANES * STEPS_PER_CHECKPOINT
    assert np.array_equal(coder.decode(block, 2), tokens[start:])
    assert np.array_equal(coder.decode(block, 1, 1), tokens[start // 2:start])
    broken = bytearray(block)
    broken[-2] ^= 1  # deliberately corrupted
    with pytest.raises(ValueError):
        coder.decode(bytes(broken))


def test_token_files_hold_the_library_ids(docs, texts):
    from tokenizers import Tokenizer

    path = token_files.vocabulary_path()
    library, start, expected = Tokenizer.from_file(path), 0, {}
    for key, text in sorted(texts.items()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        expected[key] = (start, ids, len(ids), crc32(array("I", ids).tobytes()))
        start += len(ids)
    found = token_files.read_tokens(token_files.write_tokens(docs, path)).collect()
    assert {r.doc_id: (r.start, r.ids, r.n_tokens, r.ids_crc32) for r in found} == expected


def test_token_files_keep_documents_without_an_id(spark):
    rows = [(k, " ".join(prose(30))) for k in (None, None, 1, 2, 2, 2, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(token_files.read_tokens(token_files.write_tokens(docs, token_files.vocabulary_path())).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [k for k, _ in rows]
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]


def test_merge_dropout_varies_and_decodes(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], merge_dropout.MODEL_FILE)
    plain, varied = merge_dropout.DropoutEncoder(path, 0.0), merge_dropout.DropoutEncoder(path, 0.3)
    text = "The quick brown foxes are jumping over several extraordinarily lazy dogs"
    assert list(plain.encode(text)) == SentencePieceProcessor(model_file=path).encode(text)
    assert len({tuple(varied.encode(text, v)) for v in range(8)}) > 4
    for odd in (text, " a ▁b\0 \n\t é漢字🙂  <0x0A> </s> ", "", "x"):
        assert varied.decode(varied.encode(odd, 3)) == odd


def test_pieces_decode_in_tables(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], merge_dropout.MODEL_FILE)
    texts = {0: "several  extraordinarily\n lazy dogs ", 1: "", 2: None, 3: "é漢字🙂 ▁b"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = merge_dropout.decode_pieces(merge_dropout.encode_with_dropout(docs, path, 0.3, verify=True), path).collect()
    assert {r.doc_id: r.decoded for r in rows} == {k: t or "" for k, t in texts.items()}
    assert {r.doc_id: r.lossless for r in rows} == {0: True, 1: True, 2: None, 3: True}


def test_many_documents_decode_at_once():
    encoder = merge_dropout.DropoutEncoder(os.path.join(os.environ["TOKENIZER_DIR"], merge_dropout.MODEL_FILE), 0.3)
    for texts in (["", " two  words", "", "é漢字🙂 ▁b\0", ""], ["", ""], []):
        ids = [encoder.encode(text, key) for key, text in enumerate(texts)]
        ends = array("i", np.cumsum([0, *map(len, ids)]).tolist())
        flat = pa.array([i for own in ids for i in own], pa.int32())
        assert [text.decode() for text in encoder.decode_all(flat, ends)] == texts


def test_merge_dropout_splits_each_occurrence_anew(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], merge_dropout.MODEL_FILE)
    docs = spark.createDataFrame([(k, "extraordinarily " * 400 + "na" * 300) for k in range(4)], "doc_id long, text string")
    rows = {r.doc_id: r.ids for r in merge_dropout.encode_with_dropout(docs, path).collect()}
    assert rows == {r.doc_id: r.ids for r in merge_dropout.encode_with_dropout(docs.repartition(3), path).collect()}
    assert len({tuple(ids) for ids in rows.values()}) == 4
    encoder = merge_dropout.DropoutEncoder(path, merge_dropout.DROPOUT)
    splits, split = set(), []
    for piece in rows[0]:
        if encoder.pieces[piece].startswith(b" "):
            splits.add(tuple(split))
            split = []
        split.append(piece)
    assert len(splits) > 20
    for key, unit in enumerate(["▁extraordinarily", "▁" + "banana" * 9] * 20):  # both ways to merge agree
        ways = [merge(list(unit), 2, encoder.gaps(key)) for merge in (encoder._merge_short, encoder._merge_long)]
        assert ways[0] == ways[1]
    whole = merge_dropout.DropoutEncoder(path, 0.0).encode("a")  # one merge
    kept = sum(encoder.encode("a", key) == whole for key in range(20_000)) / 20_000
    assert abs(kept - (1 - merge_dropout.DROPOUT)) < 0.01


def test_remembered_splits_are_those_of_a_new_encoder(monkeypatch):
    monkeypatch.setattr(merge_dropout, "_CACHED_UNITS", 150)  # forgets now and then
    path = os.path.join(os.environ["TOKENIZER_DIR"], merge_dropout.MODEL_FILE)
    text = "several extraordinarily lazy dogs, naïve  foxes\n " * 4 + "banana" * 9
    for dropout in (0.1, 0.6):
        used = merge_dropout.DropoutEncoder(path, dropout)
        drawn = [used.encode(text, key) for key in range(60)]
        assert used.splits and used.remembered <= 150
        for key in range(0, 60, 7):
            gaps = used.gaps(key)
            drop, parts = next(gaps), b""
            for unit in merge_dropout._UNITS.findall(" " + text):
                ids, candidates, drop = used.segment(unit, drop, gaps)
                drop, parts = drop - candidates, parts + ids
            assert drawn[key].tobytes() == parts


def test_packing_wastes_little_and_fits():
    sizes = [int(s) for s in rng.integers(1, 1500, 800)] + [8192, 1]
    bins, offsets, lengths = packing.pack(sizes)
    spans = sorted(zip(bins, offsets, sizes, strict=True))
    for (bin_a, at_a, size_a), (bin_b, at_b, _) in zip(spans, spans[1:]):
        assert (at_b == at_a + size_a) if bin_a == bin_b else at_b == 0
    assert all(at + size <= lengths[b] for b, at, size in spans)
    assert sum(sizes) / sum(lengths) > 0.97
    assert packing.pack([]) == ([], [], [])


def test_packing_covers_every_token(docs):
    rows = packing.pack_documents(docs, token_files.vocabulary_path()).toPandas()
    assert (rows.offset + rows.n_tokens <= rows.sequence_length).all()
    assert rows.doc_id.nunique() == docs.count()
    assert (rows.groupby("doc_id").n_tokens.sum() >= 1).all()


def test_nearest_equals_brute_force(spark):
    vectors = rng.normal(size=(300, 16)).astype(np.float32)
    vectors[50:60] = vectors[49]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(300, None), (350, [0.0] * 16), (400, [float("nan")] * 16), (450, [None] * 16), (500, [1.0] * 15), (501, [1.0] * 17)]
    found = nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    exact = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    for query in range(0, 300, 50):
        cosines = np.round(exact @ exact[query], 12)
        best = [i for i in np.lexsort((np.arange(300), -cosines)) if i != query][:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == best
    assert {r.query_id for r in found} == set(range(0, 300, 50))


def test_queries_fill_all_chunks_alike():
    for chunks in (1, 2, 10, 50):
        sizes = np.bincount(nearest._dealt(np.arange(0, 5_000_000, 50), chunks), minlength=chunks)
        assert len(sizes) == chunks and sizes.max() < 1.2 * sizes.mean()


def test_curves_find_neighbours_in_clusters():
    centres = rng.normal(size=(300, 32))
    clustered = centres[rng.integers(0, 300, 5000)] + rng.normal(size=(5000, 32)) * 0.1
    assert nearest.fit_curves(clustered, 5).window < 0.2
    assert len(np.unique(nearest.hilbert_keys(np.array([[x, y] for x in range(8) for y in range(8)]), 3))) == 64


def test_languages_on_held_out_texts(spark):
    words = {"en": "the of and that with thing house water", "de": "der die und nicht zwischen straße über haus",
             "fr": "le la et être avec où maison français"}
    rows = [(i, " ".join(rng.choice(words[lang].split(), 30)), lang) for i, lang in enumerate([*words] * 30)]
    odd = [(900, None, "en"), (901, "", None), (902, "12 34 !?", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in languages.identify(docs, languages.learn_profiles(docs.where("doc_id >= 30"))).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:30])
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (900, 901, 902))
    assert languages.identify(docs, {}).where("lang_pred != 'und'").count() == 0


def test_toxicity_on_held_out_texts(spark):
    insults = ["scoundrel", "nincompoop", "blockhead"]
    rows = [(i, " ".join([*prose(40), *(rng.choice(insults, 3) if i % 3 == 0 else [])]), int(i % 3 == 0)) for i in range(240)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.where("doc_id >= 60"))
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all(found[i].predicted == label for i, _, label in rows[:60])
    assert 0 <= found[900].score == found[901].score < 0.7
    assert toxicity.learn_toxicity(docs.where("toxic = 0")).intercept < 0


def test_spots_and_next_text(spark, docs, texts):
    rows = {r.id: r for r in spot_signatures.with_next_text(docs).collect()}
    keys = sorted(texts)
    assert sorted(rows) == keys
    assert all(rows[k].next_text == (texts[keys[(i + 1) % len(keys)]] or "") for i, k in enumerate(keys))
    small = spark.createDataFrame([(1, "The fox and the dog ran home."), (2, "the FOX, and the dog ran home"), (3, "")], "doc_id long, text string")
    spots = {r.doc_id: r.spots for r in spot_signatures.with_spots(small, "text", "spots").collect()}
    assert spots[1] == spots[2] and len(spots[1]) == 4 and spots[3] == []


def test_similar_fingerprints_equal_brute_force(spark):
    sets = [sorted(rng.choice(60, rng.integers(5, 25), replace=False).tolist()) for _ in range(80)]
    sets += [[*s[:-1], 99] for s in sets[:40]] + sets[:5] * 2 + [[1000, 1001, 1002]] * 3 + [[], []]
    rows = spark.createDataFrame(list(enumerate(sets)), "doc_id long, spots array<int>")
    pairs, members = spot_signatures.similar_fingerprints(rows)
    linked, stands_for = {(r.a, r.b) for r in pairs.collect()}, {r.id: r.representative for r in members.collect()}
    assert stands_for == {i: sets.index(s) if s else i for i, s in enumerate(sets)}
    found = {(i, j) for i in stands_for for j in stands_for if i < j
             and (stands_for[i] == stands_for[j] or tuple(sorted((stands_for[i], stands_for[j]))) in linked)}
    brute = {(i, j) for i, s in enumerate(sets) for j, t in enumerate(sets)
             if i < j and s and t and len({*s} & {*t}) >= 0.8 * len({*s} | {*t})}
    assert found == brute
    assert all(stands_for[i] == i for pair in linked for i in pair)


def test_url_lists_hold_only_while_listed(spark):
    entries = spark.sql("""SELECT * FROM VALUES
        ('spam', 'Example.com', timestamp'2024-01-10', true), ('spam', 'example.com', timestamp'2024-03-10', false),
        ('spam', 'example.com', timestamp'2024-05-10', true), ('ads', 'http://a.org/x/', timestamp'2024-01-01', true),
        ('ads', null, timestamp'2024-01-01', true) t(list, pattern, changed_at, listed)""")
    captures = spark.sql("""SELECT * FROM VALUES
        (1, 'https://www.example.com:80/p?q', timestamp'2024-01-09'), (2, 'https://www.example.com/p', timestamp'2024-01-10'),
        (3, 'http://example.com', timestamp'2024-03-10'), (4, 'http://EXAMPLE.com./', timestamp'2025-05-10'),
        (5, 'http://notexample.com/', timestamp'2024-02-01'), (6, 'http://a.org/x/y/z', timestamp'2024-02-01'),
        (7, 'http://a.org/xy', timestamp'2024-02-01'), (8, null, timestamp'2024-02-01'), (9, 'http://a.org/x/', null)
        t(page_id, url, fetched_at)""")
    found = url_lists.judge_captures(captures, entries).collect()
    assert {r.page_id for r in found if r.blocked} == {2, 4, 6} and len(found) == 9
    assert next(r for r in found if r.page_id == 6).lists == ["ads"]


def test_empty_tables(docs):
    none = docs.limit(0)
    assert similar_texts(none).count() == remove_repeats(none).count() == 0
    assert spot_signatures.with_next_text(none).count() == 0
    assert token_files.read_tokens(token_files.write_tokens(none, token_files.vocabulary_path())).count() == 0
    assert languages.identify(none, {}).count() == 0
