"""Toxicity scores from a linear classifier over character n-grams, whose features are
scaled by naive Bayes log-count ratios.

For every hashed n-gram, the labelled texts of either class that hold it are counted over
all labelled rows. The n-grams whose log ratio stands out most become features: present,
a feature has the value of its ratio. Logistic regression then weighs them on a bounded
sample: at most about ``sample`` labelled texts of each class, chosen by a hash of the key and
weighted back to all.

Defined results: null and empty texts get the score of a text without features; with
labels of one class only, or none, every score is that class's share (0 if none).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from league_olap.llm.frames import hashed_sample, map_column, ship_modules, small_or_shuffled
from league_olap.llm.ngrams import Grams

SHORTEST, LONGEST, BITS = 4, 6, 20
#: Features, and how many labelled texts must hold one.
FEATURES, LEAST_TEXTS = 4096, 3


def present(texts: list[str | None], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of each n-gram that a text holds, once each, if ``wanted`` has it."""
    grams = Grams(texts, SHORTEST, LONGEST, BITS)
    found = []
    for codes in grams:
        at = np.flatnonzero(wanted[codes])
        found.append(grams.text_of(at) << BITS | codes[at])
    pairs = np.unique(np.concatenate(found))
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def fit_weights(row: np.ndarray, column: np.ndarray, value: np.ndarray, y: np.ndarray, weight: np.ndarray, size: int) -> np.ndarray:
    """Weights and, last, the bias of an L2-regularised logistic regression, by
    accelerated gradient steps over sparse rows."""
    w = np.zeros(size + 1)
    ahead, momentum = w.copy(), 1.0
    squares = np.bincount(row, value * value, len(y)) + 1
    step = 4 * weight.sum() / (weight @ squares) / 4
    penalty = 1e-3
    for _ in range(400):
        z = np.bincount(row, value * ahead[column], len(y)) + ahead[-1]
        error = weight * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / weight.sum()
        gradient = np.append(np.bincount(column, value * error[row], size), error.sum())
        gradient[:-1] += penalty * ahead[:-1]
        new = ahead - step * gradient
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / faster * (new - w)
        w, momentum = new, faster
    return w


@dataclass(frozen=True)
class ToxicityModel:
    """``weight`` by hashed n-gram: ratio times learned weight; mostly zero."""

    weight: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        row, code = present(texts, self.weight != 0)
        return 1 / (1 + np.exp(-np.clip(np.bincount(row, self.weight[code], len(texts)) + self.bias, -30, 30)))


def gram_counts(labelled: DataFrame) -> DataFrame:
    """(code, toxic, clean): labelled texts of each class that hold each hashed n-gram."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, 1 << BITS), np.int64)
        everything = np.ones(1 << BITS, bool)
        for batch in batches:
            toxic = np.array(batch.column("toxic").to_pylist(), np.int64)
            for start in range(0, len(toxic), 200):
                part = toxic[start : start + 200]
                row, code = present(batch.column("text").slice(start, 200).to_pylist(), everything)
                for label in (0, 1):
                    found[label] += np.bincount(code[part[row] == label], minlength=1 << BITS)
        code = np.flatnonzero(found.any(axis=0))
        for start in range(0, len(code), 100_000):
            part = code[start : start + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(found[1][part]), pa.array(found[0][part])], ["code", "toxic", "clean"])

    ship_modules(labelled.sparkSession.sparkContext)
    parts = labelled.select("text", "toxic").mapInArrow(count, "code long, toxic long, clean long")
    return parts.groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", sample: int = 4000) -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``labels`` calls toxic (1) or not (0); other labels take
    no part. Keys should be unique in ``docs``.

    Texts are shuffled once at most: the labels are sent to them while they are few, and the keys
    of the sample always are."""
    known = labels.select(F.col(key).alias("key"), F.col("toxic").cast("int").alias("toxic")).where("toxic IN (0, 1)").distinct()
    texts = docs.select(F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.join(small_or_shuffled(known, 16), "key")
    sizes = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 30.0 if 1 in sizes else -30.0)
    ratio = F.log((F.col("toxic") + 0.5) / (sizes[1] + 1)) - F.log((F.col("clean") + 0.5) / (sizes[0] + 1))
    spread = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    chosen = (
        gram_counts(rows)
        .where(F.col("toxic") + F.col("clean") >= LEAST_TEXTS)
        .select("code", ratio.alias("ratio"), F.abs(ratio / spread).alias("strength"))
        .orderBy(F.desc("strength"), "code")
        .limit(FEATURES)
        .collect()
    )
    codes, ratios = np.array([r["code"] for r in chosen], np.int64), np.array([r["ratio"] for r in chosen])
    slot = np.full(1 << BITS, -1, np.int32)
    slot[codes] = np.arange(len(codes))

    def kernel():
        def run(texts: list) -> list[pa.Array]:
            row, code = present(texts, slot >= 0)
            sizes = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(texts)))])
            return [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(slot[code]))]

        return run

    shares = {label: min(1.0, sample / n) for label, n in sizes.items()}
    part = F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0])
    sampled = texts.join(F.broadcast(hashed_sample(known, part)), "key").orderBy("key", "toxic", "text")
    found = map_column(sampled, "text", kernel, "slots array<int>", ("toxic",)).toArrow()
    y = found.column("toxic").to_numpy()
    slots = found.column("slots").combine_chunks()
    column = slots.flatten().to_numpy()
    row = np.repeat(np.arange(len(y)), slots.value_lengths().to_numpy())
    weight = np.where(y == 1, 1 / shares[1], 1 / shares[0])
    w = fit_weights(row, column, ratios[column], y, weight, len(codes))
    table = np.zeros(1 << BITS, np.float32)
    table[codes] = w[:-1] * ratios
    return ToxicityModel(table, float(w[-1]))


def score(docs: DataFrame, model: ToxicityModel, *, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``score``: how likely each whole text is toxic, 0 to 1."""
    return map_column(docs, text, lambda: lambda texts: [pa.array(model.score(texts), pa.float64())], "score double", keep)
