"""Which registered team a raw name probably abbreviates.

Names are read as words. The words of a raw name must stand, in order, for different words of
the team's name: ``Utd`` stands for ``United``, as it begins alike and its other letters follow in
order. Pairs to compare come from a join on how a name begins: the first two letters of its first
word and the initial of its second. A team is listed under each such beginning that could stand for
its words, so every fitting pair meets, and few others.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Sequence
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from league_olap.operators.modules import ship_modules

#: Words that clubs add to their names and leave out at will.
DROPPED = {"FC", "AFC", "AND"}


def name_words(name: str) -> list[str]:
    """Words of a name: upper case, no accents, split at all but letters and digits."""
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M")).upper()
    spaced = "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in plain)
    return [w for w in spaced.split() if w not in DROPPED]


def stands_for(short: str, word: str) -> bool:
    """Whether ``word`` begins like ``short`` and has its further letters in the same order."""
    rest = iter(word[1:])
    return short[0] == word[0] and all(c in rest for c in short[1:])


def fits(short: Sequence[str], words: Sequence[str]) -> bool:
    """Whether all words of ``short`` stand, in order, for different ones of ``words``."""
    rest = iter(words)
    return all(any(stands_for(s, w) for w in rest) for s in short)


def beginning(words: Sequence[str]) -> str | None:
    """First two letters, and the initial of the second word, of a raw name."""
    return f"{words[0][:2]}|{words[1][0] if len(words) > 1 else ''}" if len(words) else None


def beginnings(words: Sequence[str]) -> list[str]:
    """Every ``beginning`` of names that could stand for ``words``."""
    found: set[str] = set()
    for i, word in enumerate(words):
        later = {w[0] for w in words[i + 1 :]} | {""}
        found |= {f"{word[0]}{second}|{initial}" for second, initial in product(set(word[1:]) | {""}, later)}
    return sorted(found)


def suggest(names: DataFrame, teams: DataFrame) -> DataFrame:
    """For each name (raw_name, appearances), the fitting teams whose names have the fewest letters
    more (``missing_letters``), ties included. Names without words, or that fit no team, have no row."""
    ship_modules(names.sparkSession.sparkContext)

    @F.pandas_udf("array<string>")
    def words(column: pd.Series) -> pd.Series:
        return column.map(name_words)

    @F.pandas_udf("string")
    def begins(column: pd.Series) -> pd.Series:
        return column.map(beginning)

    @F.pandas_udf("array<string>")
    def could_begin(column: pd.Series) -> pd.Series:
        return column.map(beginnings)

    @F.pandas_udf("boolean")
    def fitting(short: pd.Series, long: pd.Series) -> pd.Series:
        pairs: Iterable = zip(short, long, strict=True)
        return pd.Series([fits(s, w) for s, w in pairs], dtype=bool)

    raw = names.where(F.col("raw_name").isNotNull()).withColumn("_short", words("raw_name")).withColumn("_key", begins("_short"))
    named = teams.select(F.col("teamApiId").alias("team_api_id"), F.col("teamLongName").alias("team_long_name")).where("team_long_name IS NOT NULL")
    listed = named.distinct().withColumn("_words", words("team_long_name")).select("*", F.explode(could_begin("_words")).alias("_key"))

    def letters(column: str):
        return F.char_length(F.array_join(column, ""))

    fewest = Window.partitionBy("raw_name").orderBy("missing_letters")
    return (
        raw.join(listed, "_key")
        .where(fitting("_short", "_words"))
        .withColumn("missing_letters", letters("_words") - letters("_short"))
        .withColumn("_rank", F.rank().over(fewest))
        .where("_rank = 1")
        .select("raw_name", "team_api_id", "team_long_name", "missing_letters", "appearances")
    )
