"""Removing long byte strings that stand at more than one place of a corpus.

Of the 32-byte grams in each string of ``length`` bytes, the one with the least hash is the
string's anchor. Equal strings have equal anchors, so only texts around grams that anchor
strings at two places or more need comparing, and each anchor's strings can be compared apart
from all others. Texts around an anchor that are equal as a whole are counted, not compared.
Where an anchor has more than GROUP_BYTES of different texts, as in a common phrase, its strings
are dealt out one by one, by a digest of each, and counted; no task has to hold them all.

The others are compared through the Burrows-Wheeler transform of their joint text. Starting
with the interval of all suffixes, intervals are extended backwards by one character,
breadth first. The step that yields strings of l + 1 characters settles all borders of
suffixes that have l characters in common, so common prefixes come in increasing order. The search stops at
``length``: borders not settled by then are those of strings that repeat.

Defined results: null texts count as empty; texts shorter than ``length`` stay whole; rows
that repeat key and text repeat each other, so all their long strings go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from league_olap.catalog import scratch
from league_olap.llm.frames import map_column, ship_modules

GRAM = 32
#: Bytes of text that one transform covers, unless one anchor has more.
BLOCK_BYTES = 1 << 17
#: Bytes of different texts around one anchor that one task compares.
GROUP_BYTES = 4 << 20
DOCUMENT = ("_key", "_text_hash")
_RANDOM = np.random.default_rng(5)
BYTE_HASH = _RANDOM.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
STEP_HASH = _RANDOM.integers(0, 1 << 63, 8, np.uint64) * np.uint64(2) + np.uint64(1)
#: Low bits of a sort key that hold a position; the rest is the gram's hash.
PLACE = np.uint64((1 << 31) - 1)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes that start at each byte."""
    codes, width, step = BYTE_HASH[data], 1, 0
    while width < GRAM:
        codes = codes[:-width] * STEP_HASH[step] + codes[width:]
        codes ^= codes >> np.uint64(29)
        width, step = width * 2, step + 1
    return codes * STEP_HASH[7]


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, hash) of the anchor of the string of ``length`` bytes at each byte."""
    codes = gram_hashes(data)
    least = (codes & ~PLACE) | np.arange(len(codes), dtype=np.uint64)
    window, width = length - GRAM + 1, 1
    while width < window:
        by = min(width, window - width)
        least = np.minimum(least[:-by], least[by:])
        width += by
    at = (least & PLACE).astype(np.int64)
    return at, codes[at]


def suffix_order(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array and ranks of symbols below 512, the last of which is the only zero.

    Suffixes are sorted by their first symbols, then by twice as many, and so on. A sort key
    packs the rank, the rank that many symbols on, and the place, while 63 bits hold them."""
    size = len(text)
    bits = size.bit_length()
    here = np.arange(size)
    padded = np.concatenate([text, np.zeros(4, text.dtype)]).astype(np.int64)
    rank, after, low_bits, width = padded[:size] << 9 | padded[1 : size + 1], padded[2 : size + 2] << 9 | padded[3 : size + 3], 18, 4
    while True:
        key = rank << low_bits | after
        if 2 * max(low_bits, bits) + bits < 64:
            ordered = np.sort(key << bits | here)
            order = ordered & ((1 << bits) - 1)
            ordered >>= bits
        else:
            order = np.argsort(key)
            ordered = key[order]
        groups = np.zeros(size, np.int64)
        np.cumsum(ordered[1:] != ordered[:-1], out=groups[1:])
        rank = np.empty(size, np.int64)
        rank[order] = groups
        if groups[-1] == size - 1:
            return order, rank
        after = np.zeros(size, np.int64)
        after[:-width] = rank[width:] + 1
        low_bits = bits
        width *= 2


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` symbols from each place of ``text`` also start elsewhere."""
    order, rank = suffix_order(text)
    size = len(text)
    before = rank[order - 1]
    settled = np.zeros(size + 1, bool)
    settled[[0, size]] = True
    low, high = np.array([0]), np.array([size])
    for _ in range(length):
        widths = high - low
        ends = np.cumsum(widths)
        owner = np.repeat(np.arange(len(low)), widths)
        inside = np.arange(ends[-1]) + (low - ends + widths)[owner]
        # Suffixes one character longer, interval by interval; runs with one first character are the new intervals.
        longer = np.sort(owner << 32 | before[inside])
        place = longer & 0xFFFFFFFF
        character = text[order[place]]
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(longer) != 1) | (np.diff(character) != 0)]))
        new_low, new_high = place[starts], place[np.append(starts[1:], len(place)) - 1] + 1
        fresh = ~settled[new_high]
        low, high = new_low[fresh], new_high[fresh]
        if not len(low):
            break
        settled[high] = True
    border = np.flatnonzero(~settled)
    out = np.zeros(size, bool)
    out[order[border]] = out[order[border - 1]] = True
    return out


def repeated_in(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, the places where strings start that also start elsewhere in the pieces."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    text = np.frombuffer(b"\0".join(pieces) + b"\0\0", np.uint8).astype(np.int16) + 2
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    text[starts[1:] - 1] = 1
    text[-1] = 0
    again = repeated_starts(text, length)
    return [np.flatnonzero(again[a : max(a, a + n - length + 1)]) for a, n in zip(starts, sizes, strict=False)]


def _runs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, length) of the runs of consecutive numbers in ``places``."""
    first = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    return places[first], np.diff(np.append(first, len(places)))


def anchored_strings(docs: DataFrame, length: int) -> DataFrame:
    """(_key, _text_hash, gram, around, start, n): the n strings from byte ``start`` on that
    share an anchor, its hash, and a hash of all the text they cover."""

    def kernel():
        import xxhash

        def run(texts: list) -> list[pa.Array]:
            data = [(t or "").encode("utf-8") for t in texts]
            joined = b"".join(data)
            ends = np.cumsum(np.fromiter(map(len, data), np.int64, len(data)))
            columns, counts = [np.zeros(0, np.int64)] * 4, np.zeros(len(data), np.int64)
            if len(joined) >= length:
                at, code = anchors(np.frombuffer(joined, np.uint8), length)
                doc = np.searchsorted(ends, np.arange(len(at)), "right")
                inside = np.flatnonzero(np.arange(len(at)) + length <= ends[doc])
                if len(inside):
                    new = (np.diff(at[inside], prepend=-1) != 0) | (np.diff(doc[inside], prepend=-1) != 0)
                    first = np.flatnonzero(new)
                    start, n = inside[first], np.diff(np.append(first, len(inside)))
                    stop = start + n - 1 + length
                    around = np.fromiter((xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in zip(start.tolist(), stop.tolist(), strict=True)), np.uint64, len(start))
                    counts = np.bincount(doc[start], minlength=len(data))
                    base = (ends - np.fromiter(map(len, data), np.int64, len(data)))[doc[start]]
                    columns = [code[start].view(np.int64), around.view(np.int64), start - base, n]
            fields = [pa.array(c.astype(t)) for c, t in zip(columns, (np.int64, np.int64, np.int32, np.int32), strict=True)]
            strings = pa.StructArray.from_arrays(fields, ["gram", "around", "start", "n"])
            return [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), strings)]

        return run

    added = "strings array<struct<gram:bigint,around:bigint,start:int,n:int>>"
    return map_column(docs, "_text", kernel, added, DOCUMENT).select(*DOCUMENT, F.inline("strings"))


def compared(pieces: DataFrame, length: int) -> DataFrame:
    """(gram, around, start, n): runs of strings, by their place in the piece, that other
    pieces of (gram, around, piece) with the same gram also hold, or the piece itself."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes]] = []
        filled = 0

        def found() -> pa.RecordBatch:
            known = {(gram, around): piece for gram, around, piece in held}
            rows = [np.zeros((0, 4), np.int64)]
            for (gram, around), places in zip(known, repeated_in(list(known.values()), length), strict=True):
                if len(places):
                    start, n = _runs(places)
                    rows.append(np.stack([np.full(len(n), gram), np.full(len(n), around), start, n], 1))
            table = np.concatenate(rows)
            return pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1]), *(pa.array(table[:, i].astype(np.int32)) for i in (2, 3))], ["gram", "around", "start", "n"])

        for batch in batches:
            for gram, around, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if filled >= BLOCK_BYTES and gram != held[-1][0]:
                    yield found()
                    held, filled = [], 0
                held.append((gram, around, piece))
                filled += len(piece)
        if held:
            yield found()

    ship_modules(pieces.sparkSession.sparkContext)
    return pieces.repartition("gram").sortWithinPartitions("gram").mapInArrow(search, "gram long, around long, start int, n int")


def counted(pieces: DataFrame, length: int) -> DataFrame:
    """The same as ``compared``, string by string (n is 1), for anchors with any number of pieces."""

    def kernel():
        import xxhash

        def run(pieces: list) -> list[pa.Array]:
            sizes = [max(0, len(p) - length + 1) for p in pieces]
            digests = [xxhash.xxh3_128_digest(p[i : i + length]) for p, n in zip(pieces, sizes, strict=True) for i in range(n)]
            return [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(digests, pa.binary()))]

        return run

    strings = map_column(pieces, "piece", kernel, "digests array<binary>", ("gram", "around")).select("gram", "around", F.posexplode("digests").alias("start", "digest"))
    again = strings.groupBy("digest").agg(F.count(F.lit(1)).alias("places")).where(F.col("places") > 1).select("digest")
    return strings.join(again, "digest").select("gram", "around", "start", F.lit(1).alias("n"))


def _cut(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(gram, around, piece): the bytes around the wanted anchors."""
    by_document = wanted.groupBy(F.col("place._key").alias("_key"), F.col("place._text_hash").alias("_text_hash")).agg(
        F.collect_list(F.struct("gram", "around", "place.start", "place.n")).alias("wanted")
    )
    joined = texts.alias("t").join(by_document.alias("w"), F.expr("t._key <=> w._key AND t._text_hash = w._text_hash"))
    data = F.col("_text").cast("binary")
    return joined.select(data.alias("data"), F.explode("wanted").alias("w")).select(
        "w.gram", "w.around", F.substring(F.col("data"), F.col("w.start") + 1, F.col("w.n") + length - 1).alias("piece")
    )


def remove_repeated(docs: DataFrame, *, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, kept, n_bytes, starts, lengths): the bytes that are left of every text, how many
    there were, and the runs that were removed."""
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("_key"), F.xxhash64(text).alias("_text_hash"), F.col(text).alias("_text"))

    def stored(df: DataFrame, label: str) -> DataFrame:
        path = scratch(spark, label)
        df.write.parquet(path)
        return spark.read.parquet(path)

    strings = stored(anchored_strings(texts, length), "anchored")
    repeated = strings.groupBy("gram").agg(F.count(F.lit(1)).alias("places")).where(F.col("places") > 1).select("gram")
    strings = stored(strings.join(repeated, "gram"), "shared")
    kinds = stored(
        strings.groupBy("gram", "around").agg(F.count(F.lit(1)).alias("places"), F.min(F.struct(*DOCUMENT, "start", "n")).alias("place")), "kinds"
    )
    several = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds"), F.sum(F.col("place.n") + length - 1).alias("bytes")).where(F.col("kinds") > 1)
    several = stored(several.select("gram", (F.col("bytes") > GROUP_BYTES).alias("large")), "several")
    partly = compared(_cut(texts, kinds.join(several.where("NOT large"), "gram"), length), length)
    if not several.where("large").isEmpty():
        partly = partly.unionByName(counted(_cut(texts, kinds.join(several.where("large"), "gram"), length), length))
    once = kinds.where(F.col("places") == 1).select("gram", "around")
    spans = partly.join(once, ["gram", "around"]).unionByName(
        kinds.where(F.col("places") > 1).select("gram", "around", F.lit(0).alias("start"), F.col("place.n").alias("n"))
    )
    gone = (
        strings.alias("s").join(spans.alias("r"), ["gram", "around"])
        .groupBy(*DOCUMENT)
        .agg(F.collect_list(F.struct((F.col("s.start") + F.col("r.start")).alias("start"), F.col("r.n").alias("n"))).alias("gone"))
    )
    rows = texts.alias("t").join(gone.alias("g"), F.expr("t._key <=> g._key AND t._text_hash = g._text_hash"), "left")
    rows = rows.select(F.col("t._key").alias(key), "_text", F.col("gone.start").alias("starts"), F.col("gone.n").alias("ns"))

    def kernel():
        def run(texts: list, starts: list, counts: list) -> list[pa.Array]:
            kept, sizes, runs = [], [], []
            for t, s, n in zip(texts, starts, counts, strict=True):
                data = (t or "").encode("utf-8")
                sizes.append(len(data))
                if not s:
                    kept.append(data)
                    runs.append(([], []))
                    continue
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, s, 1)
                np.add.at(change, np.array(s) + n + length - 1, -1)
                covered = np.cumsum(change)[:-1] > 0
                kept.append(np.frombuffer(data, np.uint8)[~covered].tobytes())
                runs.append(_runs(np.flatnonzero(covered)))
            ints = pa.list_(pa.int32())
            return [pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), *(pa.array([r[i] for r in runs], ints) for i in (0, 1))]

        return run

    return map_column(rows, ("_text", "starts", "ns"), kernel, "kept binary, n_bytes long, starts array<int>, lengths array<int>", (key,))
