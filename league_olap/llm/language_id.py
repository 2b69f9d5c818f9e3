"""Language identification in two steps: the language family first, then the language
within its family, each by linear support vector machines that set one class against
another.

Features are the shares of hashed character n-grams in the whole text, so a text's margin
is the mean of its n-grams' weights and no feature vector is built for prediction.

The machines are fitted on a bounded sample: about ``sample`` labelled texts of each
language, chosen by a hash of key and text. Defined results: a text that is null or has no letter is ``und``
with score 0, as is every text if nothing is labelled; languages that no family names are
families of their own.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from league_olap.llm.frames import hashed_sample, map_column
from league_olap.llm.ngrams import Grams

UNDETERMINED = "und"
#: ISO 639-1 codes of common languages by family.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
    "indic": ("hi", "bn", "mr", "ne", "pa", "gu"),
    "semitic": ("ar", "he", "mt", "am"),
}
SHORTEST, LONGEST, BITS = 1, 3, 12
#: Turns a margin of 1, where the support vectors lie, into a score of about 0.95.
SLOPE = 3.0


def lettered(texts: list[str | None]) -> np.ndarray:
    """Whether each text has a letter."""
    return np.array([any(map(str.isalpha, t or "")) for t in texts], bool)


def shares(texts: list[str | None]) -> np.ndarray:
    """Share of each hashed n-gram in each text."""
    grams = Grams(texts, SHORTEST, LONGEST, BITS)
    out = np.zeros((len(texts), 1 << BITS), np.float32)
    for codes in grams:
        for i, (start, length) in enumerate(zip(grams.starts, grams.lengths, strict=True)):
            out[i] += np.bincount(codes[start : start + length], minlength=1 << BITS)
    return out / out.sum(axis=1, keepdims=True)


def fit_machine(x: np.ndarray, sign: np.ndarray, cost: float = 10.0, rounds: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by coordinate
    ascent on its dual. ``sign`` is 1 or -1; classes weigh the same whatever their size."""
    bound = 0.5 / (cost * np.where(sign > 0, len(sign) / (2 * max(1, (sign > 0).sum())), len(sign) / (2 * max(1, (sign < 0).sum()))))
    norms = (x * x).sum(axis=1) + bound
    alpha, weights = np.zeros(len(x)), np.zeros(x.shape[1])
    order = np.random.default_rng(7)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            step = (1 - sign[i] * (x[i] @ weights) - bound[i] * alpha[i]) / norms[i]
            new = max(0.0, alpha[i] + step)
            if new != alpha[i]:
                weights += (new - alpha[i]) * sign[i] * x[i]
                alpha[i] = new
    return weights


@dataclass(frozen=True)
class LanguageModel:
    """``duels`` name the two classes that each column of ``weights`` separates: families,
    or languages of one family. ``families`` has the learned languages by family."""

    families: dict[str, list[str]]
    duels: list[tuple[str, str]]
    weights: np.ndarray
    bias: np.ndarray

    def _choose(self, names: list[str], for_first: dict[tuple[str, str], np.ndarray], size: int) -> np.ndarray:
        """Share of duels that each of ``names`` wins, softly counted, for each text."""
        if len(names) == 1:
            return np.ones((size, 1))
        won = np.zeros((size, len(names)))
        for a, b in combinations(range(len(names)), 2):
            p = for_first[names[a], names[b]]
            won[:, a] += p
            won[:, b] += 1 - p
        return won / (len(names) * (len(names) - 1) / 2)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        size = len(texts)
        if not self.families:
            return [UNDETERMINED] * size, np.zeros(size)
        margins = Grams(texts, SHORTEST, LONGEST, BITS).means(self.weights) + self.bias
        sure = 1 / (1 + np.exp(-SLOPE * np.clip(margins, -30, 30)))
        for_first = {duel: sure[:, j] for j, duel in enumerate(self.duels)}
        names = list(self.families)
        family = self._choose(names, for_first, size)
        chosen = family.argmax(axis=1)
        language, score = np.empty(size, object), family.max(axis=1)
        for f, name in enumerate(names):
            rows = chosen == f
            within = self._choose(self.families[name], for_first, size)[rows]
            language[rows] = np.array(self.families[name], object)[within.argmax(axis=1)]
            score[rows] *= within.max(axis=1)
        blank = ~lettered(texts)
        language[blank] = UNDETERMINED
        score[blank] = 0
        return language.tolist(), score


def fit(labelled: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "lang", sample: int = 500) -> LanguageModel:
    """Fit on about ``sample`` texts of each language among ``labelled``."""
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label")).where("text IS NOT NULL AND label IS NOT NULL")
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageModel({}, [], np.zeros((1 << BITS, 0)), np.zeros(0))
    share = F.element_at(F.create_map(*(F.lit(v) for k, n in sizes.items() for v in (k, min(1.0, sample / n)))), F.col("label"))
    picked = hashed_sample(rows, share)

    def kernel():
        return lambda texts: [pa.array([row.tobytes() for row in shares(texts)], pa.binary())]

    found = map_column(picked, "text", kernel, "shares binary", ("label",)).collect()
    label_of = np.array([r["label"] for r in found], object)
    x = np.frombuffer(b"".join(r["shares"] for r in found), np.float32).reshape(len(found), 1 << BITS)
    scale = 1 / (x.std(axis=0) + 1e-4)
    x = x * scale
    centre = x.mean(axis=0)
    x -= centre
    size = np.sqrt((x * x).sum(axis=1).mean()) or 1.0
    x = np.hstack([x / size, np.ones((len(x), 1), np.float32)])

    learned = set(label_of.tolist())
    named = {name: [k for k in members if k in learned] for name, members in FAMILIES.items()}
    families = {k: v for k, v in named.items() if v}
    families |= {k: [k] for k in sorted(learned - {m for v in named.values() for m in v})}
    groups = {name: np.isin(label_of, members) for name, members in families.items()}
    duels = [(a, b, groups[a], groups[b]) for a, b in combinations(families, 2)]
    duels += [(a, b, label_of == a, label_of == b) for members in families.values() for a, b in combinations(members, 2)]
    weights, bias = np.zeros((1 << BITS, len(duels))), np.zeros(len(duels))
    for j, (_, _, first, second) in enumerate(duels):
        rows_in = first | second
        w = fit_machine(x[rows_in], np.where(first[rows_in], 1.0, -1.0))
        weights[:, j] = w[:-1] * scale / size
        bias[j] = w[-1] - (centre / size) @ w[:-1]
    return LanguageModel(families, [(a, b) for a, b, _, _ in duels], weights, bias)


def identify(docs: DataFrame, model: LanguageModel, *, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, ``lang_pred``, ``score`` (0 to 1) and ``lettered`` (whether there is
    any letter) of every whole text."""

    def kernel():
        def run(texts: list) -> list[pa.Array]:
            language, score = model.predict(texts)
            return [pa.array(language, pa.string()), pa.array(score, pa.float64()), pa.array(lettered(texts), pa.bool_())]

        return run

    return map_column(docs, text, kernel, "lang_pred string, score double, lettered boolean", keep)


def training_rows(docs: DataFrame, held_out: Column) -> DataFrame:
    return docs.where(~held_out).select("doc_id", "text", "lang")
