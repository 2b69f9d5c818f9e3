"""Ranked lexical search with the Best Position Algorithm.

The documents' postings of all query terms are written once, and the corpus statistics are
counted from them. Then tasks search blocks of documents. In a block, every term has a list of
its documents by falling impact (what the term adds to a score). For a query, the lists of its
terms are read in parallel; a document that turns up is looked up in all other lists at once.
Each list's best position is the end of its first stretch without a gap, whichever way its
places were seen. No unseen document can score more than the impacts beyond the best positions
add up to, so a block is done when that sum is strictly below its k-th score: ties are all seen.
The best of all blocks are ranked last.

Defined results: null texts and texts without terms match nothing and count nowhere; queries
without terms, or whose terms no document holds, have no rows; equal scores go to the smaller key
(null first); each row of the queries is searched on its own, copies too.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from league_olap.catalog import scratch
from league_olap.llm.frames import map_column, ship_modules

#: ASCII letters in lower case and digits; other ASCII characters as spaces.
TERMS = bytes(b if b >= 128 or chr(b).isdigit() else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
SLICE = 1 << 20
#: Text bytes of the queries that are searched together; postings and documents of one block.
QUERY_BYTES, BLOCK_POSTINGS, BLOCK_DOCUMENTS = 4 << 20, 2 << 20, 1 << 16


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text with repeats, a slice at a time."""
    data = (text or "").encode("utf-8").translate(TERMS)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + SLICE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def postings(docs: DataFrame, numbers: dict[bytes, int], key: str, text: str) -> DataFrame:
    """(key, n, term, tf) of every document with terms: all its terms, and how often it holds
    each of those in ``numbers``."""

    def kernel():
        def run(texts: list) -> list[pa.Array]:
            sizes, edges, found, times = [], [0], [], []
            for value in texts:
                size, count = 0, Counter()
                for words in terms(value):
                    size += len(words)
                    count.update(filter(None, map(numbers.get, words)))
                sizes.append(size)
                found.extend(count)
                times.extend(count.values())
                edges.append(len(found))
            lists = (pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(v, t)) for v, t in ((found, pa.int32()), (times, pa.int64())))
            return [pa.array(sizes, pa.int64()), *lists]

        return run

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_column(rows, "text", kernel, "n long, term array<int>, tf array<long>", ("key",)).where("n > 0")


class Block:
    """Impact lists of one block of documents. ``value`` is what one occurrence of the term in a
    query adds to the document's score."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, value: np.ndarray, n_docs: int, n_terms: int):
        order = np.lexsort((doc, -value, term))
        self.n_docs, self.doc, self.value = n_docs, doc[order], np.append(value[order], 0)
        self.edge = np.searchsorted(term[order], np.arange(n_terms + 1))
        keys = term[order].astype(np.int64) * n_docs + self.doc
        self.place = np.append(np.argsort(keys), len(keys))
        self.keys = np.append(keys[self.place[:-1]], -1)

    def best_positions(self, seen: np.ndarray, best: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The first unseen place of each list from ``best`` on, or its end."""
        best, open_ = best.copy(), np.arange(len(best))
        width = 32
        while len(open_):
            at = best[open_][:, None] + np.arange(width)
            gap = (at >= end[open_][:, None]) | ~seen[np.minimum(at, len(seen) - 1)]
            step = np.where(gap.any(axis=1), gap.argmax(axis=1), width)
            best[open_] += step
            open_ = open_[step == width]
            width *= 2
        return best

    def search(self, lists: np.ndarray, times: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents and their scores, for terms and their occurrences in a query."""
        held = self.edge[lists + 1] > self.edge[lists]
        lists, times = lists[held], times[held]
        start, end = self.edge[lists], self.edge[lists + 1]
        seen, met = np.zeros(len(self.value), bool), np.zeros(self.n_docs, bool)
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        best, depth, step = start, 0, 2 * k
        while len(lists):
            at = start[:, None] + np.arange(depth, depth + step)
            fresh = np.unique(self.doc[at[at < end[:, None]]])
            fresh = fresh[~met[fresh]]
            met[fresh] = True
            keys = lists[:, None].astype(np.int64) * self.n_docs + fresh
            found = np.searchsorted(self.keys[:-1], keys)
            place = np.where(self.keys[found] == keys, self.place[found], len(self.doc))
            seen[place] = True
            docs = np.append(docs, fresh)
            scores = np.append(scores, times @ self.value[place])
            best = self.best_positions(seen, best, end)
            bound = times @ np.where(best < end, self.value[best], 0)
            if bound == 0 or (len(scores) >= k and bound < np.partition(scores, -k)[-k]):
                break
            depth, step = depth + step, 2 * step
        top = np.lexsort((docs, -scores))[:k]
        top = top[scores[top] > 0]
        return docs[top], scores[top]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of (key, n, term, tf) in bounded blocks; a single long row may exceed the bound."""
    kept, size, rows = [], 0, 0
    for batch in batches:
        for start in range(0, len(batch), 1024):
            part = batch.slice(start, 1024)
            kept.append(part)
            size, rows = size + len(part.column(2).flatten()), rows + len(part)
            if size >= BLOCK_POSTINGS or rows >= BLOCK_DOCUMENTS:
                yield pa.Table.from_batches(kept)
                kept, size, rows = [], 0, 0
    if kept:
        yield pa.Table.from_batches(kept)


def _search_block(docs: DataFrame, queries: list[tuple[int, str | None]], key: str, text: str, k: int) -> DataFrame:
    """(query, key, score): the best documents of each block for queries of bounded size."""
    counted = [(query, Counter(w for words in terms(value) for w in words)) for query, value in queries]
    numbers = {term: i for i, term in enumerate(sorted({t for _, c in counted for t in c}), 1)}
    spark = docs.sparkSession
    path = scratch(spark, "postings")
    postings(docs, numbers, key, text).write.parquet(path)
    index = spark.read.parquet(path)
    total = index.agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("terms")).first()
    n_docs, n_terms = total["docs"], total["terms"]
    weight = np.zeros(len(numbers) + 1, np.int64)
    for r in index.select(F.explode("term").alias("term")).groupBy("term").count().collect():
        weight[r["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["count"] + 1)))
    wanted = [(query, np.array([numbers[t] for t in c], np.int64), np.array(list(c.values()), np.int64)) for query, c in counted if c]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches):
            rows = rows.sort_by([("key", "ascending")], null_placement="at_start").combine_chunks()
            term_lists, tf_lists = rows.column("term").combine_chunks(), rows.column("tf").combine_chunks()
            doc = np.repeat(np.arange(len(rows)), term_lists.value_lengths().to_numpy())
            term, tf = term_lists.flatten().to_numpy(), tf_lists.flatten().to_numpy()
            length = 75 + 25 * rows.column("n").to_numpy() * n_docs // n_terms
            block = Block(doc, term, weight[term] * (1_000_000_000 * tf // (1000 * tf + 12 * length[doc])), len(rows), len(weight))
            for query, lists, times in wanted:
                found, scores = block.search(lists, times, k)
                keys = rows.column("key").take(pa.array(found)).combine_chunks()
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), query)), keys, pa.array(scores)], names=["query", "key", "score"])

    ship_modules(spark.sparkContext)
    schema = index.select(F.lit(0).cast("long").alias("query"), "key", F.lit(0).cast("long").alias("score")).schema
    return index.mapInArrow(run, schema)


def search(
    docs: DataFrame, queries: DataFrame, *, k: int = 20, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """The ``k`` best documents of each query: (query_key, ``rank`` from 1, key, ``score``).

    Queries come to the driver in blocks of QUERY_BYTES; each block is one pass over the documents."""
    spark = docs.sparkSession
    rows = queries.select(F.col(query_key).alias("item"), F.col(query_text).alias("text"))
    parts, items, block, size = [], [], [], 0

    def close() -> None:
        names = spark.createDataFrame(items, queries.select(F.lit(0).cast("long").alias("query"), F.col(query_key).alias("item")).schema)
        by_score = W.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("key"))
        ranked = _search_block(docs, block, key, text, k).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
        parts.append(ranked.join(F.broadcast(names), "query").select(F.col("item").alias(query_key), "rank", F.col("key").alias(key), "score"))

    for number, row in enumerate(rows.toLocalIterator()):
        items.append((number, row["item"]))
        block.append((number, row["text"]))
        size += len(row["text"] or "") + 100
        if size >= QUERY_BYTES:
            close()
            items, block, size = [], [], 0
    if block or not parts:
        close()
    return reduce(DataFrame.unionByName, parts)
