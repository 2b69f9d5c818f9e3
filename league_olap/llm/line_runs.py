"""Removing runs of lines that an earlier place in the corpus already holds.

Every window of consecutive lines that is long enough to count is marked by one of its lines: the
one with the least hash. Equal windows have equal marks, so a window whose marked line marks no
other place stands nowhere else; most text ends there, after its marks alone were counted. From the
marks that several places share, matches are extended line by line to both sides, as far as the
window goes, and a window that an earlier place also has is a repeat. Overlapping repeats make up the
whole run. Its lines are deleted at all places but the first (smallest key, then position). Where a
run overlaps its own first place, as equal lines in a row do, the lines of the first place stay.

A run counts from ``run_lines`` lines on, or from ``run_words`` words on, be they on one line.

A line takes the blank lines behind it along, and what is left has one break between lines.
White space at its ends doesn't count in comparisons. Words are what spaces and tabs part.
Defined results: null texts stay null; rows that repeat key and text are one document, and stay
alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from league_olap.llm.frames import stored

#: The break before each line that has something on it.
LINE_BREAK = r"\n(?=[ \t\r]*[^ \t\r\n])"
DOCUMENT = ["_key", "_text_hash"]


def _keyed(docs: DataFrame, key: str, text: str) -> list:
    return [F.col(key).alias("_key"), F.xxhash64(text).alias("_text_hash")]


def marked_windows(docs: DataFrame, *, run_lines: int, run_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(_key, _text_hash, windows): of each document, the windows long enough to count. Each has its
    first line ``at``, from 0, its number of lines ``n``, the hash and place of its ``mark``, and a hash of
    the lines before the mark, the mark and those behind it (``content``)."""

    def measured(line, i):
        line = F.btrim(line, F.lit(" \t\r\n"))
        words = F.size(F.array_remove(F.split(F.replace(line, F.lit("\t"), F.lit(" ")), " "), ""))
        return F.struct(F.xxhash64(line).alias("hash"), i.alias("place"), words.alias("words"))

    def of_lines(n: int):
        def long_enough(i):
            return F.aggregate(F.slice("words", i, n), F.lit(0), lambda total, words: total + words) >= run_words

        def marked(i):
            mark = F.array_min(F.slice("marks", i, n))
            return F.struct((i - 1).alias("at"), F.lit(n).alias("n"), mark.alias("mark"), F.xxhash64(F.slice("hashes", i, n)).alias("content"))

        starts = F.when(F.size("lines") >= n, F.sequence(F.lit(1), F.size("lines") - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts if n == run_lines else F.filter(starts, long_enough), marked)

    lines = docs.select(*_keyed(docs, key, text), F.transform(F.split(text, LINE_BREAK), measured).alias("lines"))
    # Columns of their own, so that a window doesn't take the hashes of the whole text apart again.
    lines = lines.select(
        "*", F.transform("lines", lambda x: x["hash"]).alias("hashes"), F.transform("lines", lambda x: x["words"]).alias("words"),
        F.transform("lines", lambda x: F.struct(x["hash"], x["place"])).alias("marks"),
    )
    return lines.select(*DOCUMENT, F.concat(*(of_lines(n) for n in range(1, run_lines + 1))).alias("windows"))


def repeated_windows(docs: DataFrame, *, run_lines: int = 3, run_words: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(_key, _text_hash, at, n, into): the windows of n lines, by their first line from 0, that also
    stand earlier. Windows have ``run_lines`` lines, or fewer that hold ``run_words`` words. ``into``
    is the line at which the earlier place starts, if the window overlaps it.

    Shared marks, the windows around them and first places are written, as Spark then knows their
    sizes: it broadcasts small ones, and splits common lines among tasks where it has to shuffle."""
    found = marked_windows(docs, run_lines=run_lines, run_words=run_words, key=key, text=text)
    # The outer forms of inline: for the others, Spark works out all windows once more to filter texts without any.
    marks = found.select(F.inline_outer(F.array_distinct("windows.mark"))).groupBy(F.col("hash").alias("mark")).agg(F.count(F.lit(1)).alias("places"))
    shared = stored(marks.where(F.col("places") > 1).select("mark"), "shared-marks")
    single = found.select(*DOCUMENT, F.inline_outer("windows")).select(*DOCUMENT, "at", "n", F.col("mark.hash").alias("mark"), "content")
    windows = stored(single.join(shared, "mark", "left_semi").drop("mark"), "marked-windows")
    place = F.struct(*DOCUMENT, "at")
    first = (
        windows.groupBy("content")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where(F.col("first") != F.col("last"))
        .drop("last")
    )
    same_document = F.col("first._key").eqNullSafe(F.col("_key")) & (F.col("first._text_hash") == F.col("_text_hash"))
    into = F.when(same_document & (F.col("at") < F.col("first.at") + F.col("n")), F.col("first.at"))
    return windows.join(stored(first, "first-places"), "content").where(place > F.col("first")).select(*DOCUMENT, "at", "n", into.alias("into"))


def remove_repeated_runs(docs: DataFrame, *, run_lines: int = 3, run_words: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` as a struct column ``row``, with the ``text`` that is left, its
    ``n_lines`` before, and ``n_removed`` lines."""

    def lines_of(windows, start: str):
        return F.flatten(F.transform(windows, lambda w: F.sequence(w[start], w[start] + w["n"] - 1)))

    overlapped = F.filter("windows", lambda w: w["into"].isNotNull())
    repeats = (
        repeated_windows(docs, run_lines=run_lines, run_words=run_words, key=key, text=text)
        .groupBy(*DOCUMENT)
        .agg(F.collect_set(F.struct("at", "n", "into")).alias("windows"))
        .select(*DOCUMENT, F.array_except(lines_of("windows", "at"), lines_of(overlapped, "into")).alias("gone"))
    )
    rows = docs.select(F.struct("*").alias("row"), *_keyed(docs, key, text))
    joined = rows.alias("d").join(repeats.alias("r"), F.expr("d._key <=> r._key AND d._text_hash = r._text_hash"), "left")
    whole = F.col("row").getField(text)
    lines = F.split(whole, LINE_BREAK)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
    left = F.when(F.col("gone").isNull(), whole).otherwise(F.concat_ws("\n", F.transform(kept, lambda i: lines[i])))
    return joined.select(
        "row", left.alias("text"), F.when(whole.isNull() | (whole == ""), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
    )
