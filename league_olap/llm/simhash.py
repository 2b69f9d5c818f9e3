"""Near-duplicate texts by SimHash fingerprints, found through an index of byte positions.

Fingerprints at 3 or fewer differing bits differ in 3 bytes at most, so they share at least
5 of their 8 positional bytes, and at least 3 in one half. The index therefore lists
fingerprints by every three bytes of a half. Inside a list, the positional bytes that two
fingerprints share are tallied; pairs with 5 or more are verified bit by bit.

Equal fingerprints stand in the index once. A list gives back a star for each group that it
links, not its pairs. Lists over ``LIST_ROWS`` are cut into blocks, and every pair of blocks
is searched by itself, so that no task has to hold a long list.

Defined results: null and empty texts have fingerprint zero and link like any other; rows
that repeat a key each have their row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from league_olap.llm.components import connected_components
from league_olap.llm.frames import checkpointed, map_column, ship_modules

SEED = 42
#: Bytes shared at least by fingerprints that differ in 3 bits or fewer.
LEAST_SHARED = 5
LIST_ROWS = 8192
#: bits set in each byte value, lowest first
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash over XXH64 hashes of word shingles, repeats included."""
    import xxhash

    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    slices = map(slice, starts[: len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, slices), repeat(SEED)), np.uint64, len(words) - last)
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    set_in = np.stack([np.bincount(octets[:, i], minlength=256) @ BITS for i in range(8)])
    return int.from_bytes(np.packbits(set_in.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, *, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint), the fingerprint as a signed long."""

    def kernel():
        return lambda texts: [pa.array(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))]

    return map_column(docs, text, kernel, "fingerprint long", (key,))


def _stars(run: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(root, member) links that join the fingerprints of one list wherever a chain of near
    ones does. Every fingerprint is compared with those not yet reached."""
    left = run
    while len(left) > 1:
        root, front, left = left[0], left[:1], left[1:]
        while len(front) and len(left):
            reached = np.zeros(len(left), bool)
            for i in range(0, len(front), 64):
                differ = front[i : i + 64, None] ^ left[None, :]
                shared = (differ.view(np.uint8).reshape(*differ.shape, 8) == 0).sum(axis=2)
                reached |= ((shared >= LEAST_SHARED) & (np.bitwise_count(differ) <= distance)).any(axis=0)
            front, left = left[reached], left[~reached]
            if len(front):
                yield np.full(len(front), root), front


def near_links(distinct: DataFrame, distance: int = 3) -> DataFrame:
    """(a, b): links that connect the ``fingerprint`` values within ``distance`` bits, for a
    distance of up to 3."""
    if distance > 3:
        raise ValueError("the index only guarantees distances of up to 3 bits")
    keys = []
    for half in (range(4), range(4, 8)):
        for three in combinations(half, 3):
            mask = sum(0xFF << (8 * i) for i in three)
            signed = mask - (1 << 64) if mask >> 63 else mask
            keys.append(F.struct(F.lit(len(keys)).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("bytes")))
    listed = distinct.select("fingerprint", F.inline(F.array(*keys)))
    long_lists = listed.groupBy("positions", "bytes").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LIST_ROWS)
    blocks = F.coalesce(F.ceil(F.col("n") / LIST_ROWS), F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    placed = (
        listed.join(long_lists, ["positions", "bytes"], "left")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(F.xxhash64("positions", "bytes", F.least("own", "other"), F.greatest("own", "other")).alias("list"), "fingerprint")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((2, 0), np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            lists, prints = rows[0], rows[1].view(np.uint64)
            edges = np.flatnonzero(np.diff(lists, prepend=lists[:1] - 1, append=lists[-1:] + 1))
            found = [(np.zeros(0, np.uint64),) * 2]
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                if end - start > 1:
                    found.extend(_stars(np.unique(prints[start:end]), distance))
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*found, strict=True))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            rows = np.concatenate([kept, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            whole = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
            if whole:
                yield links(rows[:, :whole])
            kept = rows[:, whole:]
        if kept.shape[1]:
            yield links(kept)

    ship_modules(distinct.sparkSession.sparkContext)
    return placed.repartition("list").sortWithinPartitions("list").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, *, shingle_words: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id): documents that chains of near fingerprints join have
    the smallest key among them as their component."""
    marked = checkpointed(fingerprints(docs, shingle_words=shingle_words, key=key, text=text))
    distinct = checkpointed(marked.groupBy("fingerprint").agg(F.min(key).alias("least")))
    joined = connected_components(near_links(distinct.select("fingerprint"), distance))
    grouped = distinct.join(joined, distinct["fingerprint"] == joined["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    component = grouped.join(least, "component").select("fingerprint", "component_id")
    return marked.join(component, "fingerprint").select(key, "fingerprint", "component_id")
