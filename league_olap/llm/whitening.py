"""Whitening of vectors: uncorrelated components of variance one, from exact covariances.

Entries become integers, 64 steps to one. Around whole numbers near the means, the squares of
every dimension and of the sum of every two dimensions are added up exactly over all vectors.
As var(a + b) = var(a) + var(b) + 2 cov(a, b), differences of these variances give every
covariance, rounded once. The eigenvectors of that matrix, which is as large as the dimensions
allow and no larger with more vectors, are the components.

Defined results: vectors that are null or empty, or hold null, non-finite or enormous entries (beyond
LARGEST), take no part, and neither do those of another length than most; components without
variance are left out, so equal vectors have none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from league_olap.llm.frames import ship_modules

STEPS, OFFSET = 64, 1_000_000
LARGEST = float(1 << 30)
ROWS = 4096
#: Shares of the largest variance that count as none.
NOTHING = 1e-11


@dataclass(frozen=True)
class Whitening:
    """``rows`` vectors were fitted; ``sums`` are those of their integers by dimension. A vector
    less the mean, times ``projection``, is whitened."""

    rows: int
    sums: tuple[int, ...]
    projection: np.ndarray
    explained: np.ndarray

    @property
    def centre(self) -> np.ndarray:
        """Whole numbers just below the means."""
        return np.array([s // self.rows for s in self.sums], np.int64)

    @property
    def beyond(self) -> list[int]:
        """What the means have above ``centre``, times ``rows``."""
        return [s % self.rows for s in self.sums]

    def whitened(self, near: np.ndarray) -> np.ndarray:
        """Rows of integers less ``centre``, whitened."""
        return (near - np.array(self.beyond) / max(self.rows, 1)) @ self.projection


def _usable(vectors: DataFrame, column: str) -> DataFrame:
    vector = F.col(column)
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    return vectors.where(vector.isNotNull() & (F.size(vector) > 0) & fine)


def _integers(column: pa.Array) -> Iterator[np.ndarray]:
    """The entries of equally long vectors as integers, some rows at a time."""
    if len(column):
        values = column.flatten().to_numpy().reshape(len(column), -1)
        for start in range(0, len(values), ROWS):
            yield np.floor(values[start : start + ROWS].astype(np.float64) * STEPS).astype(np.int64) + OFFSET


def _exact(near: np.ndarray) -> np.ndarray:
    """``near`` in a type in which squares of sums of two entries, over ROWS rows, are exact."""
    return near if np.abs(near).max(initial=0) < 1 << 24 else near.astype(object)


def _totals(vectors: DataFrame, column: str, of: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Totals over all vectors of the row that ``of`` adds up for some of them."""
    ship_modules(vectors.sparkSession.sparkContext)
    number = Decimal if kind.startswith("decimal") else float

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for x in _integers(batch.column(0)):
                part = of(x).astype(object)
                total = part if total is None else total + part
        if total is not None:
            values = pa.array([number(t) for t in total], pa.decimal128(38, 0) if number is Decimal else pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), values], ["at", "total"])

    parts = vectors.select(column).mapInArrow(run, f"at int, total {kind}")
    return [r["total"] for r in parts.groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()]


def _squares(near: np.ndarray) -> np.ndarray:
    """Squares of each dimension, then of its sum with each later one, added up by column."""
    near = _exact(near)
    found = [(near * near).sum(axis=0)]
    for i in range(near.shape[1] - 1):
        pair = near[:, i + 1 :] + near[:, i : i + 1]
        found.append((pair * pair).sum(axis=0))
    return np.concatenate(found)


def fit(vectors: DataFrame, *, column: str = "embedding", components: int = 32) -> Whitening:
    """The strongest ``components`` of all vectors."""
    usable = _usable(vectors, column)
    most = usable.groupBy(F.size(column).alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if most is None:
        return Whitening(0, (), np.zeros((0, 0)), np.zeros(0))
    n, size = most["n"], most["size"]
    usable = usable.where(F.size(column) == size)
    sums = tuple(int(t) for t in _totals(usable, column, lambda x: x.sum(axis=0), "decimal(38,0)"))
    plain = Whitening(n, sums, np.zeros((size, 0)), np.zeros(0))
    centre, beyond = plain.centre, plain.beyond
    squares = [int(t) for t in _totals(usable, column, lambda x: _squares(x - centre), "decimal(38,0)")]
    # n * n times each variance; the sum of two dimensions has the sum of their means.
    alone = [n * squares[i] - beyond[i] ** 2 for i in range(size)]
    covariance, pairs = np.zeros((size, size)), iter(squares[size:])
    for i in range(size):
        covariance[i, i] = alone[i] / n**2
        for j in range(i + 1, size):
            together = n * next(pairs) - (beyond[i] + beyond[j]) ** 2
            covariance[i, j] = covariance[j, i] = (together - alone[i] - alone[j]) / (2 * n**2)
    values, axes = np.linalg.eigh(covariance)
    strong = [i for i in np.argsort(-values)[:components] if values[i] > NOTHING * values[-1]]
    return Whitening(n, sums, axes[:, strong] / np.sqrt(values[strong]), values[strong] / max(np.trace(covariance), 1e-300))


def identity_error(vectors: DataFrame, model: Whitening, *, column: str = "embedding") -> float:
    """How far the covariance of all whitened vectors is from the identity: the largest entry."""
    k = len(model.explained)
    if not k:
        return 0.0
    centre = model.centre

    def products(x: np.ndarray) -> np.ndarray:
        found = model.whitened(x - centre)
        return np.concatenate([found.sum(axis=0), (found.T @ found).ravel()])

    fitted = _usable(vectors, column).where(F.size(column) == len(model.sums))
    totals = np.array(_totals(fitted, column, products, "double")) / model.rows
    return float(np.abs(totals[k:].reshape(k, k) - np.outer(totals[:k], totals[:k]) - np.eye(k)).max())


def whiten(vectors: DataFrame, model: Whitening, *, column: str = "embedding", keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """The ``keep`` columns, ``whitened`` by component, strongest first, and ``deviation``: the
    squared distance from the mean of the fitted vectors, in integers times their number (null
    beyond 38 digits)."""
    ship_modules(vectors.sparkSession.sparkContext)
    source = _usable(vectors, column).where(F.size(column) == len(model.sums)).select(*keep, F.col(column).alias("_vector"))
    schema = vectors.select(*keep, F.lit(None).cast("array<double>").alias("whitened"), F.lit(None).cast("decimal(38,0)").alias("deviation")).schema
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, centre, k = model.rows, model.centre, len(model.explained)
        beyond = np.array(model.beyond, object)
        rest = sum(b * b for b in model.beyond)
        for batch in batches:
            start = 0
            for x in _integers(batch.column(len(keep))):
                near = x - centre
                exact = _exact(near)
                squares, mixed = (exact * exact).sum(axis=1), near.astype(object) @ beyond
                whole = [n * n * int(s) - 2 * n * m + rest for s, m in zip(squares, mixed, strict=True)]
                deviation = [Decimal(d) if d < 10**38 else None for d in whole]
                values = pa.array(model.whitened(near).ravel())
                lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * k, values)
                kept = [c.slice(start, len(x)) for c in batch.columns[: len(keep)]]
                yield pa.RecordBatch.from_arrays([*kept, lists, pa.array(deviation, pa.decimal128(38, 0))], names=names)
                start += len(x)

    return source.mapInArrow(run, schema)
