"""Whitening against exact fractions and plain numpy, on small made-up vectors."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from league_olap.llm import whitening


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_components_against_plain_covariances(spark, scale):
    r = np.random.default_rng(1)
    vectors = (r.normal(size=(300, 6)) @ r.normal(size=(6, 6)) + 3) * scale
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] * 6, [1.0, 2.0], [1e30] * 6]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(900 + i, v, 0) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, deviation int")
    model = whitening.fit(frame, components=4)
    got = {x.vec_id: x for x in whitening.whiten(frame, model).collect()}
    assert sorted(got) == list(range(300))

    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    sums = x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    expected = (x - sums / 300) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([got[i].whitened for i in range(300)])
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-6)
    assert all(got[i].deviation == sum((300 * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums, strict=True)) for i in range(300))
    assert whitening.identity_error(frame, model) < 1e-9


def test_covariances_far_from_zero_are_exact(spark):
    # Deviations of one step beside a mean of millions vanish if squares are taken before centring.
    vectors = [[2.0**24 + (i % 2) / 64, 2.0**24 + (i % 3) / 64] for i in range(30)]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").repartition(7)
    model = whitening.fit(frame)
    variances = [Fraction(1, 4), Fraction(2, 3)]
    assert np.allclose(model.explained, [float(v / sum(variances)) for v in variances[::-1]], rtol=1e-12)


def test_vectors_without_variance_have_no_components(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    model = whitening.fit(frame)
    assert [tuple(x) for x in whitening.whiten(frame, model).orderBy("vec_id").collect()] == [(1, [], 0), (2, [], 0)]
    assert whitening.identity_error(frame, model) == 0
    empty = frame.limit(0)
    assert whitening.whiten(empty, whitening.fit(empty)).count() == 0
