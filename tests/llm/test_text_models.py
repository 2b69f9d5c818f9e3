"""Classifiers, the language model and nearest neighbours on small made-up data."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from league_olap.llm import language_id, nearest, recurrent_lm, toxicity
from league_olap.llm.frames import hashed_sample

SYLLABLES = {"en": ["the", "ing", "wh", "ed"], "de": ["sch", "ung", "ü", "ein"], "fr": ["eau", "é", "que", "oi"], "es": ["ción", "ñ", "ll", "os"]}


def made_up(lang: str, r: random.Random, words: int = 40) -> str:
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 3))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    r = random.Random(1)
    rows = [(i, made_up(lang, r), lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 120"))
    odd = spark.createDataFrame([(900, None, "en"), (901, "123 --", "en"), (902, "", None), (903, "½ ① 12 Ⅳ", "en")], docs.schema)
    got = {x.doc_id: x for x in language_id.identify(docs.where("doc_id >= 120").union(odd), model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[120:])
    assert all((got[i].lang_pred, got[i].score) == ("und", 0) for i in (900, 901, 902, 903))
    assert all(0 <= x.score <= 1 for x in got.values())


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert language_id.identify(docs, language_id.fit(docs)).first().lang_pred == "und"


def test_documents_stay_where_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "123 --", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [tuple(x) for x in corpus_pipeline.keep_languages(spark, docs, "").collect()] == [(1, "some text", None)]


def test_samples_have_their_share_of_missing_and_copied_texts(spark):
    rows = spark.range(6000).select(F.col("id").alias("key"), F.when(F.col("id") % 3 == 1, "copy").when(F.col("id") % 3 == 2, F.col("id").cast("string")).alias("text"))
    picked = hashed_sample(rows, 0.1).collect()
    kinds = Counter(x.key % 3 for x in picked)
    assert all(150 < kinds[k] < 250 for k in range(3))
    assert picked == hashed_sample(rows.repartition(5), 0.1).collect()


def test_missing_texts_leave_the_learned_texts_alone(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(recurrent_lm, "fit_network", lambda network, texts, **_: learned.extend(texts) or network)
    monkeypatch.setattr(recurrent_lm, "learn_everywhere", lambda model, texts: None)
    texts = spark.range(4000).select(F.col("id").alias("key"), F.when(F.col("id") >= 2000, "some words").alias("text")).coalesce(1)
    recurrent_lm.fit(texts, recurrent_lm.word_counts(texts), sample=400)
    assert 150 < sum(len(t) > 1 for t in learned) < 250 and 300 < len(learned) < 500


def test_toxicity_of_held_out_texts(spark):
    r = random.Random(2)
    rows = [(i, made_up("en", r, 60) + (" rotten" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]  # the marked word is made up
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.where("doc_id < 300"), docs)
    odd = spark.createDataFrame([(900, None, None), (901, "", None)], docs.schema)
    got = {x.doc_id: x.score for x in toxicity.score(docs.where("doc_id >= 300").union(odd), model).collect()}
    assert all((got[i] >= 0.3) == bool(toxic) for i, _, toxic in rows[300:])
    assert 0 <= got[900] == got[901] <= 1
    assert toxicity.score(docs, toxicity.fit(docs, docs.where("toxic = 0"))).agg(F.max("score")).first()[0] < 1e-6


def test_likelihoods_against_counting(spark):
    r = random.Random(3)
    rows = [(i, made_up(r.choice(list(SYLLABLES)), r)) for i in range(60)] + [(60, None), (61, ""), (62, "Unseen\tWORDS here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {x.doc_id: x for x in recurrent_lm.score(docs, F.col("doc_id") < 50).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in rows}
    count = Counter(w for i in range(50) for w in tokens[i])
    total = sum(count.values())
    for i, words in tokens.items():
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(count[w] > 0 for w in words), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and got[i].score < 0


def test_symbol_probabilities_sum_to_one():
    network = recurrent_lm.Network.fresh(np.full(recurrent_lm.CLASSES, 1 / recurrent_lm.CLASSES), np.full((recurrent_lm.WORD_CLASSES, recurrent_lm.CLASS_WORDS), 1 / recurrent_lm.CLASS_WORDS))
    symbols = np.arange(recurrent_lm.FREQUENT + recurrent_lm.ENDINGS)
    state = np.repeat(np.random.default_rng(0).normal(size=(1, recurrent_lm.STATE)).astype(np.float32), len(symbols), axis=0)
    assert math.isclose(np.exp(network.log_probability(state, symbols).astype(float)).sum(), 1, rel_tol=1e-4)


def test_places_without_a_symbol_score_nothing_among_many_rows():
    r = np.random.default_rng(4)
    class_share, word_share = (r.dirichlet(np.full(n, 0.1), size) + 1e-9 for n, size in ((recurrent_lm.CLASSES, 1), (recurrent_lm.CLASS_WORDS, recurrent_lm.WORD_CLASSES)))
    network = recurrent_lm.Network.fresh(class_share[0], word_share)
    states = r.normal(size=(1500, recurrent_lm.STATE)).astype(np.float32)
    target = np.where(np.arange(1500) % 3, r.integers(0, recurrent_lm.CLASS_WORDS, 1500), r.integers(-1, recurrent_lm.FREQUENT + recurrent_lm.ENDINGS, 1500))
    target[::7] = -1

    def plain(state: np.ndarray, symbol: int) -> float:
        def log_share(weights: np.ndarray, bias: np.ndarray, choice: int) -> float:
            logits = state.astype(float) @ weights + bias
            return logits[choice] - np.log(np.exp(logits).sum())

        if symbol < 0:
            return 0.0
        if symbol >= recurrent_lm.FREQUENT:
            return log_share(network.p["c"], network.p["cb"], symbol - recurrent_lm.FREQUENT + recurrent_lm.WORD_CLASSES)
        k, word = divmod(symbol, recurrent_lm.CLASS_WORDS)
        return log_share(network.p["c"], network.p["cb"], k) + log_share(network.p["w"][k], network.p["wb"][k], word)

    assert np.allclose(network.log_probability(states, target), [plain(*x) for x in zip(states, target.tolist(), strict=True)], atol=1e-4)


def test_gradients_match_differences():
    r = np.random.default_rng(5)
    network = recurrent_lm.Network.fresh(np.full(recurrent_lm.CLASSES, 1 / recurrent_lm.CLASSES), np.full((recurrent_lm.WORD_CLASSES, recurrent_lm.CLASS_WORDS), 1 / recurrent_lm.CLASS_WORDS))
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    target = r.integers(0, 4160, (5, 3))
    given, fresh = recurrent_lm._given(target, np.eye(5, 3, dtype=bool)), np.eye(5, 3, dtype=bool)
    start = np.zeros((3, recurrent_lm.STATE))

    def loss() -> float:
        state, total = start, 0.0
        for t in range(5):
            state = network.step(given[t], np.where(fresh[t][:, None], 0, state))[0]
            total -= network.log_probability(state.astype(np.float64), target[t]).astype(float).sum()
        return total / 15

    found, _ = network.gradients(given, target, fresh, start)
    for name, at in (("u", (3, 70)), ("b", (5,)), ("c", (2, 9)), ("x", (int(given[1, 1]), 40))):
        step = 0.05
        network.p[name][at] += step
        up = loss()
        network.p[name][at] -= 2 * step
        down = loss()
        network.p[name][at] += step
        assert abs((up - down) / (2 * step) - found[name][at]) < 1e-3, name


def test_places_after_the_last_text_teach_nothing():
    network = recurrent_lm.Network.fresh(np.full(recurrent_lm.CLASSES, 1 / recurrent_lm.CLASSES), np.full((recurrent_lm.WORD_CLASSES, recurrent_lm.CLASS_WORDS), 1 / recurrent_lm.CLASS_WORDS))
    target, fresh = np.array([[5, 900], [70, -1], [4100, -1]]), np.array([[True, True], [False, False], [False, False]])
    found, _ = network.gradients(recurrent_lm._given(target, fresh), target, fresh, np.zeros((2, recurrent_lm.STATE), np.float32))
    one, _ = network.gradients(recurrent_lm._given(target[:, :1], fresh[:, :1]), target[:, :1], fresh[:, :1], np.zeros((1, recurrent_lm.STATE), np.float32))
    two, _ = network.gradients(np.array([[0]]), np.array([[900]]), np.array([[True]]), np.zeros((1, recurrent_lm.STATE), np.float32))
    assert all(np.allclose(4 * found[k], 3 * one[k] + two[k], atol=1e-5) for k in found)


def test_long_texts_fill_all_lanes():
    texts = [np.arange(1, 20_001) % 4000, np.array([0])]
    target, given, fresh = recurrent_lm.in_stretches(texts, 8)
    assert (target >= 0).sum() == 20_001 and len(target) < 20_002 / 8 + recurrent_lm.STRETCH
    follows = (target >= 0) & (given > 0)
    assert ((given[follows] + 1) % 4000 == target[follows]).all() and fresh.sum() == 41


def test_the_network_learns_from_texts_outside_the_first_sample(spark, monkeypatch):
    r = random.Random(8)
    rows = [(i, " ".join(["left right"] * 150 if i % 2 else r.choices(["left", "right"], k=300))) for i in range(400)]
    texts = spark.createDataFrame(rows, "key long, text string").repartition(3)
    counts = recurrent_lm.word_counts(texts).cache()
    whole = recurrent_lm.fit(texts, counts, sample=4)
    monkeypatch.setattr(recurrent_lm, "learn_everywhere", lambda model, texts: None)
    start = recurrent_lm.fit(texts, counts, sample=4)
    held = start.symbols()(pa.array([text for _, text in rows[:100]]))
    tokens = sum(map(len, held))
    assert recurrent_lm.log_likelihoods(whole.network, held).sum() / tokens > recurrent_lm.log_likelihoods(start.network, held).sum() / tokens + 0.01


def test_nearest_vectors_against_all(spark):
    r = np.random.default_rng(6)
    vectors = r.normal(size=(400, 12)).astype(np.float32)
    vectors[50:80] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, []), (1040, [0.0] * 12), (1060, [float("nan")] * 12), (1080, [None] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = nearest.nearest(table, F.col("vec_id") % 20 == 0, k=5, windows=4).collect()
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for i in range(0, 400, 20):
        best = [j for j in np.lexsort([np.arange(400), -exact[i]]) if j != i][:5]
        mine = sorted((x.rank, x.vec_id, x.score) for x in got if x.query_id == i)
        assert [m[0] for m in mine] == [1, 2, 3, 4, 5]
        assert np.allclose([m[2] for m in mine], [exact[i, m[1]] for m in mine])
        hits += len({m[1] for m in mine} & set(best))
    assert hits >= 90 and {x.query_id for x in got} == set(range(0, 400, 20))
    assert [x.vec_id for x in sorted(got, key=lambda x: x.rank) if x.query_id == 60] == [50, 51, 52, 53, 54]


def test_hilbert_keys_walk_the_grid():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = nearest.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
