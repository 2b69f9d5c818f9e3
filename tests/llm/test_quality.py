"""Quality from trusted and unlabelled texts; all texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from league_olap.llm import quality


def texts(n: int, good_share: float) -> list[tuple[int, str, int]]:
    r = random.Random(4)
    syllables = ["the", "ing", "wh", "ed", "or", "an"]
    rows = []
    for i in range(n):
        good = int(r.random() < good_share)
        plain = ["".join(r.choices(syllables, k=r.randint(1, 3))) for _ in range(r.randint(30, 80))]
        rows.append((i, " ".join(plain) if good else r.choice([" $$ ".join(plain).upper(), " ".join(plain[:2] * 30)]), good))
    return rows


@pytest.mark.parametrize("good_share", [0.3, 0.8])
def test_held_out_quality_from_good_labels_only(spark, good_share):
    rows = texts(1500, good_share)
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    trusted = docs.where("score = 1 AND doc_id < 1200 AND doc_id % 2 = 0").union(docs.where("doc_id = 0")).withColumn("doc_id", F.when(F.col("doc_id") > 0, F.col("doc_id")))
    model = quality.fit(docs.where("doc_id < 1200"), trusted)
    got = {x.doc_id: x.score for x in quality.score(docs.where("doc_id >= 1200"), model).collect()}
    right = [(got[i] >= 0.5) == bool(good) for i, _, good in rows[1200:]]
    assert len(right) == 300 and np.mean(right) > 0.97


def test_prior_is_the_good_share_of_the_mixture():
    r = np.random.default_rng(2)
    good = np.bincount(np.minimum(r.beta(6, 2, 20_000) * 100, 99).astype(int), minlength=100)
    bad = np.bincount(np.minimum(r.beta(1, 9, 20_000) * 100, 99).astype(int), minlength=100)
    for share in (0.2, 0.5, 0.9):
        assert abs(quality.estimate_prior(good, good * share + bad * (1 - share)) - share) < 0.05


def test_odd_texts_and_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some text"), (None, "x")], "doc_id long, text string")
    model = quality.fit(docs, docs.where("doc_id = 3"))
    got = {x.doc_id: x.score for x in quality.score(docs, model).collect()}
    assert len(got) == 4 and got[1] == got[2] and all(0 <= s <= 1 for s in got.values())
    for trusted in (docs.limit(0), docs.where("doc_id IS NULL")):
        assert quality.score(docs, quality.fit(docs, trusted)).agg(F.max("score")).first()[0] < 1e-6
    assert quality.score(docs.limit(0), quality.fit(docs.limit(0), docs)).count() == 0


def test_long_texts_count_as_a_whole():
    text = "The ing or, an! " * 9
    whole = quality.profile(text * 9000)
    assert np.allclose(whole[: 1 << quality.BITS], quality.profile(text * 200)[: 1 << quality.BITS], atol=0.02)
