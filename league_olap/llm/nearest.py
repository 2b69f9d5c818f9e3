"""Approximate nearest neighbours along shifted space-filling curves.

Every vector is projected to a few dimensions, once for each curve, with another rotation and
shift of the grid. Its place on the grid's Hilbert curve is its key. Each curve is cut into
windows of about equally many vectors; a query is compared with all vectors of its own window
and the two beside it, and the best of all curves are ranked by their true inner product.

Rotations, grids and cuts are fitted on a bounded sample of about ``SAMPLE`` vectors; every
vector is indexed. Since a window holds a fixed share of the vectors, recall doesn't fall as
the table grows. Tasks get at most ``BLOCK`` vectors and as many queries.

The nearest are those with the largest inner product. To make them near on the curves too,
vectors get one coordinate more that brings all to one length, and queries zero there.

Defined results: vectors that are null, empty, zero or hold null or non-finite components take no part;
shorter vectors are padded with zeros; equal vectors are searched once and all returned as
candidates; ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from league_olap.llm.frames import checkpointed, ship_modules

DIMENSIONS, GRID_BITS = 12, 4
SAMPLE, BLOCK = 20_000, 8192


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of grid coordinates (``bits`` bits each)."""
    x = cells.astype(np.int64).T.copy()
    flip = np.int64(1) << (bits - 1)
    while flip > 1:
        low = flip - 1
        for axis in x:
            high = (axis & flip) != 0
            swap = np.where(high, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(high, low, swap)
            axis ^= swap
        flip >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit & 1)
    return key


@dataclass(frozen=True)
class Curves:
    """``rotations``: (curves, vector size + 1, dimensions); ``low`` and ``span`` place the
    projected vectors on the grid; ``cuts``: keys that end all windows but the last."""

    length: float
    rotations: np.ndarray
    low: np.ndarray
    span: np.ndarray
    cuts: np.ndarray

    def keys(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.length**2 - (vectors * vectors).sum(axis=1)))
        placed = np.hstack([vectors, rest[:, None]]) @ self.rotations[curve]
        cells = (placed - self.low[curve]) / self.span[curve] * (1 << GRID_BITS)
        return hilbert_keys(np.clip(cells, 0, (1 << GRID_BITS) - 1), GRID_BITS)

    def windows(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        return np.searchsorted(self.cuts[curve], self.keys(vectors, curve), "right")


def fit_curves(sample: np.ndarray, length: float, curves: int, windows: int) -> Curves:
    random = np.random.default_rng(11)
    size = sample.shape[1] + 1
    dimensions = min(DIMENSIONS, size)
    rotations = np.stack([np.linalg.qr(random.normal(size=(size, size)))[0][:, :dimensions] for _ in range(curves)])
    fitted = Curves(length, rotations, np.zeros((curves, dimensions)), np.ones((curves, dimensions)), np.zeros((curves, windows - 1), np.int64))
    rest = np.sqrt(np.maximum(0, length**2 - (sample * sample).sum(axis=1)))
    for curve in range(curves):
        placed = np.hstack([sample, rest[:, None]]) @ rotations[curve]
        low, high = np.quantile(placed, [0.005, 0.995], axis=0)
        span = np.maximum(high - low, 1e-12) * 1.25
        fitted.span[curve] = span
        fitted.low[curve] = low - random.uniform(0, 0.2, dimensions) * span
        keys = np.sort(fitted.keys(sample, curve))
        fitted.cuts[curve] = keys[np.linspace(0, len(keys), windows + 1)[1:-1].astype(int)]
    return fitted


def usable(vector: Column) -> Column:
    """Whether a vector takes part: components that are all finite, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = rows.value_lengths().to_numpy()
    out = np.zeros((len(rows), size))
    out[np.arange(size)[None, :] < lengths[:, None]] = rows.flatten().to_numpy()
    return out


def nearest(
    vectors: DataFrame, is_query: Column, *, k: int = 20, curves: int = 14, windows: int = 24, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found for every row that
    ``is_query`` marks, itself left out."""
    rows = vectors.select(F.col(key).alias("id"), is_query.alias("asks"), F.transform(vector, lambda x: x.cast("double") + 0.0).alias("vector"))
    rows = rows.where(usable(F.col("vector")) & F.col("id").isNotNull())
    first = W.partitionBy("vector").orderBy("id")
    copies = rows.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1)
    asked = rows.where("asks").select("vector").distinct().withColumn("asks", F.lit(True))
    distinct = checkpointed(
        copies.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .join(asked, "vector", "left")
        .select(F.col("ids")[0].alias("id"), "ids", "vector", F.coalesce("asks", F.lit(False)).alias("asks"))
    )
    facts = distinct.agg(
        F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("size"), F.sum(F.col("asks").cast("long")).alias("asking"),
        F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("square"),
    ).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not facts["n"] or not facts["asking"]:
        return vectors.sparkSession.createDataFrame([], result)
    size = facts["size"]
    share = min(1.0, SAMPLE / facts["n"])
    picked = distinct.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) <= share * (1 << 20)).limit(2 * SAMPLE).select("vector").toArrow()
    sample = _matrix(picked.column("vector"), size) if picked.num_rows else np.eye(1, size)
    fitted = fit_curves(sample, float(np.sqrt(facts["square"])), curves, windows)
    blocks = -(-facts["n"] // (windows * BLOCK))
    query_blocks = -(-3 * facts["asking"] // (windows * BLOCK))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["curve", "window", "block", "query_block", "is_query", "id", "ids", "vector"]
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                matrix, ids = _matrix(part.column("vector"), size), part.column("id").to_numpy()
                asks = np.flatnonzero(part.column("asks").to_numpy(zero_copy_only=False))
                everyone = np.arange(len(ids))
                for curve in range(curves):
                    at = fitted.windows(matrix, curve)
                    put = [(everyone, at, ids // 7 % blocks, np.full(len(ids), b), False) for b in range(query_blocks)]
                    for side in (-1, 0, 1):
                        near = at[asks] + side
                        inside = (near >= 0) & (near < windows)
                        own = asks[inside]
                        put += [(own, near[inside], np.full(len(own), b), ids[own] // 7 % query_blocks, True) for b in range(blocks)]
                    for take, window, block, query_block, asking in put:
                        some = part.take(pa.array(take))
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(np.full(len(take), curve, np.int32)), pa.array(window.astype(np.int32)), pa.array(block.astype(np.int64)),
                                pa.array(query_block.astype(np.int64)), pa.array(np.full(len(take), asking)), some.column("id"), some.column("ids"), some.column("vector"),
                            ],
                            names,
                        )

    def compare(group: pa.Table) -> pa.Table:
        asking = group.column("is_query").to_numpy()
        queries, others = group.filter(pa.array(asking)), group.filter(pa.array(~asking))
        found = [np.zeros((0,), np.int64)] * 2, np.zeros(0)
        if queries.num_rows and others.num_rows:
            q, c = _matrix(queries.column("vector"), size), _matrix(others.column("vector"), size)
            query_ids, ids = queries.column("id").to_numpy(), others.column("id").to_numpy()
            order = np.argsort(ids)
            c, ids, places = c[order], ids[order], order
            rows, columns = [], []
            for start in range(0, len(q), 256):
                scores = q[start : start + 256] @ c.T
                most = min(k + 1, len(ids))
                least = -np.partition(-scores, most - 1, axis=1)[:, most - 1] - 1e-9
                row, column = np.nonzero(scores >= least[:, None])
                rows.append(row + start)
                columns.append(column)
            row, column = np.concatenate(rows), np.concatenate(columns)
            exact = np.concatenate([(q[row[i : i + 4096]] * c[column[i : i + 4096]]).sum(axis=1) for i in range(0, len(row), 4096)])
            best = np.lexsort([ids[column], -exact, row])
            nth = np.arange(len(best)) - np.searchsorted(row[best], row[best])
            best = best[nth <= k]
            found = [query_ids[row[best]], places[column[best]]], exact[best]
        return pa.table({"query": pa.array(found[0][0]), "ids": others.column("ids").take(pa.array(found[0][1])), "score": pa.array(found[1])})

    ship_modules(vectors.sparkSession.sparkContext)
    scored = (
        distinct.mapInArrow(
            place, "curve int, window int, block long, query_block long, is_query boolean, id long, ids array<long>, vector array<double>"
        )
        .groupBy("curve", "window", "block", "query_block")
        .applyInArrow(compare, "query long, ids array<long>, score double")
    )
    best = W.partitionBy("query").orderBy(F.desc("score"), "other")
    lists = (
        scored.select("query", F.explode("ids").alias("other"), "score")
        .groupBy("query", "other")
        .agg(F.max("score").alias("score"))
        .withColumn("nth", F.row_number().over(best))
        .where(F.col("nth") <= k + 1)
        .groupBy("query")
        .agg(F.sort_array(F.collect_list(F.struct("nth", "other", "score"))).alias("found"))
    )
    by_vector = distinct.where("asks").select(F.col("id").alias("query"), "vector").join(lists, "query")
    own = F.slice(F.filter("found", lambda f: f["other"] != F.col("id")), 1, k)
    return (
        rows.where("asks").join(by_vector, "vector")
        .select(F.col("id").alias("query_id"), F.posexplode(own).alias("rank", "f"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("f.other").alias("vec_id"), "f.score")
    )
