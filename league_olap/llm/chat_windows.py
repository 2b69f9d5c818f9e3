"""Chat conversations as training windows of a bounded number of tokens.

The tokens of a conversation's turns are summed up in order. The sums cut it into spans of
whole turns that fit the budget, without walking from span to span: turns that lie inside
one stretch of ``capacity`` tokens form a span, and a turn across the end of a stretch is a
span of its own. Every span's window starts with the system turn and repeats as many of the
turns before the span as fit ``history`` tokens. Loss is only on assistant texts of the span
itself, so each is a target exactly once.

Each turn is written as ``<|start_header_id|>role<|end_header_id|>text<|eot_id|>``. Control
strings inside a role or text get a backslash behind their first character (one more, if
they have some), which ``unescape`` takes out again.

Defined results: null roles and texts count as empty; turns with equal numbers follow in the
order of role and text, repeated rows included; rows without a conversation key form one
conversation; a turn longer than the budget has a window of its own, over the budget.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

START, HEADER_END, END = "<|start_header_id|>", "<|end_header_id|>", "<|eot_id|>"
#: Strings that chat models read as markup, in texts escaped.
CONTROL = (START, HEADER_END, END, "<|begin_of_text|>", "<|end_of_text|>", "<s>", "</s>", "[INST]", "[/INST]")
_FIRST = "([" + re.escape("".join(sorted({c[0] for c in CONTROL}))) + "])"
_REST = "(" + "|".join(re.escape(c[1:]) for c in CONTROL) + ")"
#: About one token: up to four letters, up to three digits, or one other character.
TOKEN = r"\p{L}{1,4}|\p{N}{1,3}|[^\s\p{L}\p{N}]"
MARKUP_TOKENS = 4


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _FIRST + r"(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _FIRST + r"\\(\\*)" + _REST, "$1$2$3")


def token_estimate(text: Column) -> Column:
    return F.regexp_count(text, F.lit(TOKEN)).cast("long")


def windows(turns: DataFrame, *, budget: int = 1024, history: int = 256, tokens: Column | None = None) -> DataFrame:
    """Windows of every conversation in (conv_id, turn, role, text).

    Returns conv_id, window (increasing within a conversation), n_tokens, n_repeated (turns at
    the start that the span doesn't add: the system turn and history), formatted, and
    loss_spans, an array of (start, length) in characters of ``formatted``, from 1.
    ``tokens`` counts the tokens of a row's text; by default they are estimated."""
    size = F.coalesce(token_estimate(F.col("text")) if tokens is None else tokens.cast("long"), F.lit(0))
    in_order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(W.unboundedPreceding, W.currentRow)
    rows = (
        turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")), (size + MARKUP_TOKENS).alias("tokens"))
        .withColumn("nth", F.row_number().over(in_order))
        .withColumn("system", F.first(F.when(F.col("role") == "system", F.struct("text", "tokens"))).over(so_far))
        .withColumn("start", F.sum("tokens").over(so_far) - F.col("tokens") - F.coalesce("system.tokens", F.lit(0)))
    )
    capacity = F.greatest(F.lit(1), F.lit(budget - history) - F.coalesce("system.tokens", F.lit(0)))
    cell = F.floor(F.col("start") / capacity)
    crosses = F.floor((F.col("start") + F.col("tokens") - 1) / capacity) > cell
    leads = (F.col("nth") == 1) & F.col("system").isNotNull()
    rows = rows.withColumn("span", F.when(~leads, 2 * cell + crosses.cast("long")))
    rows = rows.withColumn("window", F.coalesce("span", F.lead("span").over(in_order), F.lit(0)))
    rows = rows.withColumn("opens", F.col("window") != F.lag("window").over(in_order))
    ahead = W.partitionBy("conv_id").orderBy("start").rangeBetween(1, history)
    later = F.collect_set(F.when(F.col("opens"), F.col("window"))).over(ahead)
    placed = rows.withColumn("later", F.when(~leads, later)).select(
        "*", F.explode(F.array_union(F.array("window"), F.coalesce("later", F.array().cast("array<long>")))).alias("in_window")
    )
    turn = F.struct("nth", "role", "text", "tokens", (F.col("in_window") == F.col("window")).alias("is_new"))
    grouped = placed.groupBy("conv_id", F.col("in_window").alias("window")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"), F.first("system").alias("system")
    )
    system = F.struct(
        F.lit(0).alias("nth"), F.lit("system").alias("role"), F.col("system.text").alias("text"),
        F.col("system.tokens").alias("tokens"), F.lit(False).alias("is_new"),
    )
    shown = F.when(F.col("system").isNull() | (F.col("turns")[0]["nth"] == 1), F.col("turns")).otherwise(F.concat(F.array(system), "turns"))
    parts = F.transform(
        "shown",
        lambda t: F.struct(
            F.concat(F.lit(START), escape(t["role"]), F.lit(HEADER_END)).alias("head"),
            escape(t["text"]).alias("body"),
            (t["is_new"] & (t["role"] == "assistant")).alias("target"),
        ),
    )
    places = F.aggregate(
        "parts",
        F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["head"]) + F.length(p["body"]) + len(END)).alias("at"),
            F.when(p["target"], F.concat(done["spans"], F.array(F.struct((done["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length")))))
            .otherwise(done["spans"]).alias("spans"),
        ),
    )
    return (
        grouped.withColumn("shown", shown)
        .withColumn("parts", parts)
        .select(
            "conv_id",
            "window",
            F.aggregate("shown", F.lit(0).cast("long"), lambda n, t: n + t["tokens"]).alias("n_tokens"),
            F.size(F.filter("shown", lambda t: ~t["is_new"])).alias("n_repeated"),
            F.concat_ws("", F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END)))).alias("formatted"),
            places["spans"].alias("loss_spans"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """Array of (role, text): the turns that a formatted window holds."""
    pieces = F.slice(F.split(formatted, re.escape(START)), 2, F.length(formatted))
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescape(F.substring_index(p, HEADER_END, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(p, HEADER_END, -1), END, 1)).alias("text"),
        ),
    )


def digests(formatted: DataFrame) -> DataFrame:
    """What the windows of each conversation say, read back from their formatted text."""
    added = F.slice(read_turns(F.col("formatted")), F.col("n_repeated") + 1, F.length("formatted"))
    targets = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"], s["length"])))
    read = formatted.select(
        "conv_id", "window", added.alias("turns"), F.length("formatted").cast("long").alias("n"), F.concat_ws("", targets).alias("loss")
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        "n",
        F.struct(
            "window",
            F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))).alias("turns"),
            "loss",
        ).alias("part"),
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"), F.sum("n").alias("formatted_chars"), F.count(F.lit(1)).alias("n_windows"),
        F.sort_array(F.collect_list("part")).alias("parts"),
    )
    loss = F.concat_ws("", F.col("parts.loss"))
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.concat_ws("", F.col("parts.turns")), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars", "n_windows",
    )
