"""Ranked search against scoring every document, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from league_olap.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in TERM.findall(text or "")]


def brute(docs: list, items: list, k: int) -> list:
    counts = {i: Counter(words(t)) for i, t in docs if words(t)}
    held = Counter(w for c in counts.values() for w in c)
    total, n_terms = len(counts), sum(sum(c.values()) for c in counts.values())
    weight = {w: math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for w, df in held.items()}
    rows = []
    for item, text in items:
        scores = {}
        for i, c in counts.items():
            m = 75 + 25 * sum(c.values()) * total // n_terms
            scores[i] = sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in words(text) if w in c)
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return rows


@pytest.mark.parametrize("block", [40, 1 << 16])
def test_search_against_scoring_all(spark, monkeypatch, block):
    r = random.Random(block)
    vocabulary = [f"w{int(r.paretovariate(0.6)) % 300}" for _ in range(400)] + ["ÉTÉ", "Éa", "X1"]
    docs = [(i, r.choice([" ", "\n", "--", "_"]).join(r.choices(vocabulary, k=r.choice([1, 3, 20, 200])))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "?! ..")]
    r.shuffle(docs)
    items = [(i, " ".join(r.choices(vocabulary, k=r.choice([1, 2, 12])))) for i in range(12)]
    items += [(50, None), (51, "..."), (52, "nowhere"), (53, docs[3][1]), (54, "W1 w1 W1 w2")]
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", block)
    got = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string"), k=7)
    assert sorted(map(tuple, got.collect())) == sorted(brute(docs, items, 7))


def test_queries_in_several_blocks(spark, monkeypatch):
    docs = [(i, f"a{i % 5} b{i % 3} c") for i in range(40)]
    items = [(None, "a1 b1"), (2, "a2"), (2, "a2")]
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 1)
    got = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string"), k=3)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, brute(docs, items, 3)))


def test_empty_tables_have_no_results(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], "doc_id long, text string, rank string")
    items = spark.createDataFrame([(1, "a b", "x")], "item_id int, text string, score string")
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
    assert ranked_search.search(docs, items).count() == 1


def test_search_stops_before_the_end_of_long_lists():
    n = 20_000
    value = np.where(np.arange(n) < 5, 1000, 10) + np.arange(n) % 3
    block = ranked_search.Block(np.tile(np.arange(n), 2), np.repeat([0, 1], n), np.tile(value, 2), n, 2)
    reads = []
    best_positions = block.best_positions
    block.best_positions = lambda seen, *rest: (reads.append(int(seen.sum())), best_positions(seen, *rest))[1]
    docs, _ = block.search(np.array([0, 1]), np.array([1, 2]), 5)
    assert sorted(docs) == [0, 1, 2, 3, 4] and reads[-1] < 100
