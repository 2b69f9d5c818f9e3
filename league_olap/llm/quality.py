"""Text quality learned from trusted examples and unlabelled text.

Only good texts are labelled; the rest of the corpus is a mixture of good and bad. The class
prior, the good share of that mixture, comes from all texts: where the scores of a first
classifier are high, the mixture holds (almost) only good texts, so the least ratio of the
mixture's share to the good texts' share above any score estimates the prior. Then a linear
classifier minimises the non-negative unbiased risk: good texts count as positives by the
prior, the mixture counts as negatives, and the positives' part of that is taken off again,
never below zero.

Features are the frequencies of hashed byte strings, in their case, and how far the text
compresses. Classifiers are fitted on at most about ``sample`` texts of either kind, chosen by
a hash of key and text; the prior is counted over all.

Defined results: null and empty texts get the score of a text without features; without trusted
texts every score is 0.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from league_olap.llm.frames import hashed_sample, map_column, small_or_shuffled

LONGEST, BITS, RATIOS = 3, 10, 24
FEATURES = (1 << BITS) + RATIOS
SLICE = 1 << 20
BINS = 1000


def profile(text: str | None) -> np.ndarray:
    """Feature values of one whole text: square roots of the frequencies of its hashed strings
    of 1 to LONGEST bytes, and steps of the share of its size that remains when compressed."""
    data = (text or "").encode("utf-8")
    found = np.zeros(FEATURES, np.float32)
    if not data:
        return found
    counts = np.zeros(1 << BITS, np.int64)
    packer, packed = zlib.compressobj(1), 0
    for start in range(0, len(data), SLICE):
        packed += len(packer.compress(data[start : start + SLICE]))
        part = np.frombuffer(data, np.uint8, min(SLICE + LONGEST - 1, len(data) - start), start)
        code = np.zeros(len(part), np.uint32)
        for n in range(1, LONGEST + 1):
            code = code[: len(part) - n + 1] * np.uint32(0x01000193) + part[n - 1 :] + np.uint32(n)
            counts += np.bincount((code[:SLICE] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS), minlength=1 << BITS)
    packed += len(packer.flush())
    found[: 1 << BITS] = np.sqrt(counts / len(data))
    found[1 << BITS :] = packed / len(data) * RATIOS > np.arange(RATIOS)
    return found


def profiles(texts: list[str | None]) -> np.ndarray:
    return np.stack([profile(t) for t in texts])


@dataclass(frozen=True)
class Linear:
    """A linear classifier over profiles."""

    weight: np.ndarray
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weight + self.bias, -30, 30)))


def minimise_risk(good: np.ndarray, mixed: np.ndarray, prior: float, *, penalty: float = 0.05, steps: int = 400) -> Linear:
    """The classifier of least non-negative unbiased risk, by gradient steps with momentum.

    Where the mixture's risk as negatives falls below the good texts' part in it, the step goes
    back up on that difference alone, as it is over-fitted there."""
    centre = mixed.mean(axis=0)
    spread = np.sqrt(mixed.var(axis=0) + 1e-6)
    p, u = (good - centre) / spread, (mixed - centre) / spread
    w, bias = np.zeros(p.shape[1], np.float32), np.float32(0)
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        zp, zu = np.clip(p @ w + bias, -30, 30), np.clip(u @ w + bias, -30, 30)
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        negative = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        gp, gu = -prior * sp / len(p), su / len(u)
        if negative < 0:
            gp, gu = -gp, -gu
        else:
            gp = gp + prior * (sp - 1) / len(p)
        gradient = np.append(gp.astype(np.float32) @ p + gu.astype(np.float32) @ u + penalty * w, gp.sum() + gu.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient * gradient
        move = 0.02 / (1 + step / 100) * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1].astype(np.float32), np.float32(bias - move[-1])
    w = w / spread
    return Linear(w.astype(np.float32), float(bias - centre @ w))


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """The good share of the mixture, from counts by rising score of trusted and of all texts.

    Above each score, the mixture's share over the good texts' share is at least the prior. The
    score with the least upper confidence bound of that ratio decides."""
    p, u = good[::-1].cumsum() / good.sum(), mixed[::-1].cumsum() / mixed.sum()
    slack = np.sqrt(np.log(40) / 2 / mixed.sum()) + np.sqrt(np.log(40) / 2 / good.sum())
    ratio, some = u / np.maximum(p, 1e-12), p > 0
    return float(np.clip(ratio[np.argmin(np.where(some, ratio + slack / np.maximum(p, 1e-12), np.inf))], 0.01, 0.99))


def _sampled_profiles(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Profiles of (key, text, side), and their sides."""

    def kernel():
        def run(texts: list) -> list[pa.Array]:
            x = profiles(texts)
            return [pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * FEATURES, x.ravel())]

        return run

    found = map_column(rows, "text", kernel, "profile array<float>", ("side",)).toArrow()
    values = found.column("profile").combine_chunks().flatten().to_numpy()
    return values.reshape(-1, FEATURES), found.column("side").to_numpy()


def fit(docs: DataFrame, trusted: DataFrame, *, key: str = "doc_id", sample: int = 3000) -> Linear:
    """Fit on the texts of ``docs``, of which those whose key is in ``trusted`` are known to be
    good. Keys should be unique in ``docs``; null keys are never trusted.

    Texts aren't shuffled: the sampled keys, about ``sample``, are sent to them, and only scores
    are joined to all trusted keys. For the prior, each half of the keys is scored by a
    classifier that has seen the other half only."""
    good = trusted.select(F.col(key).alias("key")).where("key IS NOT NULL").distinct()
    side: Column = F.pmod(F.xxhash64("key", F.lit("side")), F.lit(2)).cast("int").alias("side")
    rows = docs.select(F.col(key).alias("key"), "text").select("key", "text", side)
    n_good, n_rows = good.count(), docs.count()
    if not n_good or not n_rows:
        return Linear(np.zeros(FEATURES, np.float32), -30.0)
    picked = F.broadcast(hashed_sample(good, min(1.0, sample / n_good)))
    p, p_side = _sampled_profiles(rows.join(picked, "key", "left_semi"))
    u, u_side = _sampled_profiles(hashed_sample(rows, min(1.0, sample / n_rows)))
    if not len(p) or not len(u):
        return Linear(np.zeros(FEATURES, np.float32), -30.0)
    prior = 0.5
    if all((s == k).any() for s in (p_side, u_side) for k in (0, 1)):
        halves = [minimise_risk(p[p_side != k], u[u_side != k], prior) for k in (0, 1)]

        def kernel():
            def run(texts: list, sides: list) -> list[pa.Array]:
                x = profiles(texts)
                found = np.where(np.array(sides) == 0, halves[0].score(x), halves[1].score(x))
                return [pa.array(np.minimum(found * BINS, BINS - 1).astype(np.int32))]

            return run

        scored = map_column(rows, ("text", "side"), kernel, "bin int", ("key",))
        known = small_or_shuffled(good.withColumn("good", F.lit(1)), 16, n_good)
        counts = scored.join(known, "key", "left").groupBy("bin").agg(F.count(F.lit(1)).alias("mixed"), F.count("good").alias("good")).collect()
        tally = np.zeros((2, BINS))
        for r in counts:
            tally[:, r["bin"]] = r["good"], r["mixed"]
        if tally[0].any():
            prior = estimate_prior(*tally)
    return minimise_risk(p, u, prior)


def score(docs: DataFrame, model: Linear, *, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``score``: how likely each whole text is good, 0 to 1."""
    return map_column(docs, text, lambda: lambda texts: [pa.array(model.score(profiles(texts)), pa.float64())], "score double", keep)
