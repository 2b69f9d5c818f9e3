"""Reports over the current state of each match record, with one name for every club.

The feed delivers a match again when it changes; here the latest delivery of a record
counts. Raw team names resolve as in the mapped matches. Where a name reaches several
teams, the one with the smallest id stands for it; a name that reaches none stays as it is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from league_olap.functions import birth_date
from league_olap.operators.merge import latest_by_key
from league_olap.operators.mirror import mirror
from league_olap.plans import model, resolver

DELIVERY_ORDER = ["fetched_at", "doc_id", "pos"]
CONTENT = ["round", "date", "time", "team1", "team2", "score"]


def current_fact(matches: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The match fact over the latest delivery of each record, its ``keep`` columns first."""
    return model.fact_matches(latest_by_key(matches, "record_id", DELIVERY_ORDER), keep)


def registered_clubs(names: DataFrame, aliases: DataFrame, dims: DataFrame) -> DataFrame:
    """(raw_name, team_api_id, team_long_name) of every name in ``names`` (raw_name) that
    reaches a registered team; of several, the one with the smallest id."""
    reached = F.when(F.col("team_api_id").isNotNull(), F.struct("team_api_id", "team_long_name"))
    return (
        resolver.resolve_mapped(names.where(F.col("raw_name").isNotNull()).distinct(), aliases, dims)
        .groupBy("raw_name")
        .agg(F.min(reached).alias("_club"))
        .where(F.col("_club").isNotNull())
        .select("raw_name", "_club.*")
    )


def with_club_names(df: DataFrame, columns: Sequence[str], aliases: DataFrame, dims: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """``df`` with the raw team names in ``columns`` replaced by registered long names.

    Each distinct name is resolved once, so that ``df`` meets one small lookup per column. ``names``
    (raw_name) holds at least the names in ``df``; it spares working out a costly ``df`` for them."""
    if names is None:
        names = reduce(DataFrame.unionByName, [df.select(F.col(c).alias("raw_name")) for c in columns])
    clubs = registered_clubs(names, aliases, dims).where(F.col("team_long_name").isNotNull()).withColumnRenamed("team_long_name", "club")
    for c in columns:
        lookup = clubs.select(F.col("raw_name").alias("_raw"), F.col("club").alias("_club"))
        df = df.join(lookup, F.col(c) == F.col("_raw"), "left").withColumn(c, F.coalesce("_club", c)).drop("_raw", "_club")
    return df


def match_source_diff(matches: DataFrame, match_table: DataFrame, aliases: DataFrame, dims: DataFrame) -> DataFrame:
    """Matches that only the feed or only the relational match table has, or whose full-time
    scores differ. A match is known by date, home and away club; NULLs equal each other."""
    key = ["match_date", "home_team", "away_team"]

    def side(df: DataFrame, in_feed: bool, date: str, home_goals: str, away_goals: str) -> DataFrame:
        score = F.concat(F.col(home_goals).cast("string"), F.lit("-"), F.col(away_goals).cast("string"))
        return df.select(F.col(date).cast("date").alias("match_date"), "home_team", "away_team", score.alias("score"), F.lit(in_feed).alias("in_feed"))

    both = side(current_fact(matches), True, "match_date", "ft_home", "ft_away").unionByName(
        side(match_table, False, "match_date", "home_team_goal", "away_team_goal")
    )
    tabled = mirror(match_table, [[F.col("home_team").alias("raw_name")], [F.col("away_team").alias("raw_name")]])
    names = resolver.feed_names(matches).unionByName(tabled)
    compared = with_club_names(both, ["home_team", "away_team"], aliases, dims, names).groupBy(*key).agg(
        F.sort_array(F.collect_set(F.when(F.col("in_feed"), F.col("score")))).alias("feed_scores"),
        F.sort_array(F.collect_set(F.when(~F.col("in_feed"), F.col("score")))).alias("table_scores"),
        F.bool_or("in_feed").alias("fed"),
        F.bool_or(~F.col("in_feed")).alias("tabled"),
    )
    difference = (
        F.when(~F.col("tabled"), F.lit("missing_in_table"))
        .when(~F.col("fed"), F.lit("missing_in_feed"))
        .when(F.col("feed_scores") != F.col("table_scores"), F.lit("score"))
    )
    return compared.select(*key, difference.alias("difference"), "feed_scores", "table_scores").where(F.col("difference").isNotNull())


def head_to_head(matches: DataFrame, aliases: DataFrame, dims: DataFrame) -> DataFrame:
    """Matches, wins, draws and goals of every two clubs that met, on either ground.

    Pairings of raw names are summed up first, so the names of few rows are looked up."""
    fact = current_fact(matches).where(
        F.col("ft_home").isNotNull() & F.col("ft_away").isNotNull() & F.col("home_team").isNotNull() & F.col("away_team").isNotNull()
    )
    met = fact.groupBy("home_team", "away_team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("ft_home") > F.col("ft_away")).alias("home_wins"),
        F.count_if(F.col("ft_home") < F.col("ft_away")).alias("away_wins"),
        F.sum("ft_home").alias("home_goals"),
        F.sum("ft_away").alias("away_goals"),
    )
    named = with_club_names(met, ["home_team", "away_team"], aliases, dims, resolver.feed_names(matches)).where(F.col("home_team") != F.col("away_team"))
    home_first = F.col("home_team") < F.col("away_team")

    def of_side(what: str, first: bool):
        own, other = (f"home_{what}", f"away_{what}") if first else (f"away_{what}", f"home_{what}")
        return F.sum(F.when(home_first, F.col(own)).otherwise(F.col(other)))

    return (
        named.groupBy(F.least("home_team", "away_team").alias("team_a"), F.greatest("home_team", "away_team").alias("team_b"))
        .agg(
            F.sum("matches").alias("matches"),
            of_side("wins", True).alias("a_wins"),
            F.sum(F.col("matches") - F.col("home_wins") - F.col("away_wins")).alias("draws"),
            of_side("wins", False).alias("b_wins"),
            of_side("goals", True).alias("a_goals"),
            of_side("goals", False).alias("b_goals"),
        )
    )


def record_history(deliveries: DataFrame) -> DataFrame:
    """Every version of each match record with the time it was valid.

    Deliveries in a row with the same content are one version; copies of a delivery count
    once. All steps share one shuffle and one sort, by record and delivery order."""
    by_record = Window.partitionBy("record_id")
    ordered = by_record.orderBy(*DELIVERY_ORDER)
    place, content = F.struct("doc_id", "pos"), F.struct(*CONTENT)
    once = deliveries.withColumn("_copy", F.lag(place).over(ordered).eqNullSafe(place)).where(~F.col("_copy"))
    numbered = once.select(
        "record_id", *DELIVERY_ORDER, *CONTENT,
        F.row_number().over(ordered).alias("_nth"),
        F.count(F.lit(1)).over(by_record).alias("_all"),
        (~F.lag(content).over(ordered).eqNullSafe(content)).alias("_new"),
    )
    following = F.coalesce(F.lead("_nth").over(ordered), F.col("_all") + 1)
    return numbered.where("_new").select(
        "record_id",
        F.row_number().over(ordered).alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(ordered).alias("valid_to"),
        (following - F.col("_nth")).cast("long").alias("deliveries"),
        *CONTENT,
    )


def dim_players(players: DataFrame) -> DataFrame:
    """One row per player from records of (player_api_id, player_fifa_api_id, player_name,
    birthday, height, weight) and their delivery order. Each column has its latest value that
    is not NULL; a birthday that is no real date counts as NULL."""
    values = ["player_fifa_api_id", "player_name", "birth_date", "height", "weight"]
    dated = players.where(F.col("player_api_id").isNotNull()).withColumn("birth_date", birth_date("birthday"))
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct(*DELIVERY_ORDER, c)))[c].alias(c) for c in values]
    return dated.groupBy("player_api_id").agg(*latest)
