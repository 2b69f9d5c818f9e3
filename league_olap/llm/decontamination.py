"""Finding test-set passages in training texts through a positional inverted index.

The index stores, for every word that the test set uses, where it stands in which document.
A test item is looked up by its windows of ``length`` consecutive words (all its words, if
fewer). Of each window, the rarest words in the corpus lead: their lists of positions, moved
back by the word's offset in the window, are intersected, and only places that all of them
agree on are compared word by word. A place where they agree but for a shift of up to
``slop`` words is returned as a proximity match.

Defined results: null texts have no words; a window with a word that the corpus lacks has no
match; rows that repeat key and text share their result; items that repeat a text all count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from league_olap.catalog import scratch
from league_olap.llm.frames import checkpointed, lower_ascii, small_or_shuffled

#: What stands between words: all of ASCII but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of a window whose positions are intersected before it is compared whole.
LEADING = 2
DOCUMENT = ["_key", "_text_hash"]


def words(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(text), BETWEEN), "")


def test_windows(items: DataFrame, length: int) -> DataFrame:
    """(window, items): the distinct word windows of the test set, with the items that hold each."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - length + 1))
    return (
        items.select("item_id", words(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("items"))
    )


def build_index(docs: DataFrame, vocabulary: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(word, _key, _text_hash, at): the positions, from 0, of the ``vocabulary``'s words,
    stored under the cluster's shared folder."""
    postings = docs.select(F.col(key).alias("_key"), F.xxhash64(text).alias("_text_hash"), F.posexplode(words(F.col(text))).alias("at", "word"))
    path = scratch(docs.sparkSession, "postings")
    postings.join(vocabulary, "word").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def candidates(index: DataFrame, windows: DataFrame, slop: int) -> DataFrame:
    """(_key, _text_hash, window_id, start): the places, from 0, where a window's rarest words
    agree. Windows go by their hash here; their words are compared at each place later."""
    frequency = index.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    spelled = windows.select("window", F.posexplode("window").alias("offset", "word"))
    ranked = (
        spelled.join(frequency, "word", "left")
        .groupBy("window")
        .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "word"))).alias("words"))
        .where(F.col("words")[0]["n"] > 0)
        .select("window", F.slice("words", 1, LEADING).alias("leading"))
    )
    places = F.posexplode("leading").alias("rank", "w")
    leading = checkpointed(
        ranked.select(F.xxhash64("window").alias("window_id"), F.size("leading").alias("agree"), places)
        .select("window_id", "agree", "rank", "w.offset", "w.word")
    )
    shifts = F.when(F.col("rank") == 0, F.array(F.lit(0))).otherwise(F.array(*(F.lit(s) for s in range(-slop, slop + 1))))
    start = F.col("at") - F.col("offset")
    return (
        index.join(small_or_shuffled(leading, 256), "word")
        .select(*DOCUMENT, "window_id", "agree", "rank", start.alias("start"), F.explode(shifts).alias("shift"))
        .groupBy(*DOCUMENT, "window_id", "agree", (F.col("start") + F.col("shift")).alias("start"))
        .agg(F.bit_or(F.expr("shiftleft(1, rank)")).alias("ranks"))
        .where((F.col("ranks") == F.expr("shiftleft(1, agree) - 1")) & (F.col("start") >= -slop))
    )


def find_passages(
    docs: DataFrame, items: DataFrame, *, length: int = 10, slop: int = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The rows of ``docs`` as a struct column ``row``, with ``n_words`` and ``matches``: an
    array of (start, window, items, exact), start from 0, empty where nothing is found."""
    windows = checkpointed(test_windows(items, length))
    vocabulary = checkpointed(windows.select(F.explode("window").alias("word")).distinct())
    index = build_index(docs, small_or_shuffled(vocabulary, 64), key=key, text=text)
    found = (
        candidates(index, windows, slop)
        .join(small_or_shuffled(windows.withColumn("window_id", F.xxhash64("window")), 512), "window_id")
        .groupBy(*DOCUMENT)
        .agg(F.collect_list(F.struct("start", "window", "items")).alias("places"))
    )
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("_key"), F.xxhash64(text).alias("_text_hash"))
    joined = rows.alias("d").join(found.alias("f"), F.expr("d._key <=> f._key AND d._text_hash = f._text_hash"), "left")
    checked = F.transform(
        F.coalesce("places", F.array().cast(found.schema["places"].dataType)),
        lambda p: F.struct(
            p["start"].alias("start"), p["window"].alias("window"), p["items"].alias("items"),
            ((p["start"] >= 0) & (F.slice("words", F.greatest(p["start"], F.lit(0)) + 1, F.size(p["window"])) == p["window"])).alias("exact"),
        ),
    )
    return joined.select("row", words(F.col("row").getField(text)).alias("words"), "places").select(
        "row", F.size("words").cast("long").alias("n_words"), checked.alias("matches")
    )


def summary(found: DataFrame) -> DataFrame:
    """Per document: how many of its words exact matches cover, and of which items."""
    exact = F.filter("matches", lambda m: m["exact"])
    covered = F.array_distinct(F.flatten(F.transform("exact", lambda m: F.sequence(m["start"], m["start"] + F.size(m["window"]) - 1))))
    items = F.array_sort(F.array_distinct(F.flatten(F.col("exact.items")).cast("array<string>")))
    return (
        found.select(F.col("row.doc_id").alias("doc_id"), "n_words", exact.alias("exact"), F.size("matches").alias("n_places"))
        .select("doc_id", "n_words", F.size(covered).cast("long").alias("n_hit"), items.alias("items"), (F.col("n_places") - F.size("exact")).alias("n_near"))
        .select(
            "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near",
        )
    )
