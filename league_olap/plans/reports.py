"""Analytical reports and dashboard datasets over the star schema.

Counts and sums are BIGINT, positions INT. Reports that rank use the parallel ranking
of ``operators.ordinal``: no report sends the whole league table through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from league_olap.functions.dates import season_label

from league_olap.operators import olap
from league_olap.operators.mirror import mirror
from league_olap.operators.ordinal import rank_columns
from league_olap.plans.model import played, side_points

ALL_RESULTS = "ALL_RESULTS"
# Percentile sketch accuracy: the rank error of a returned value is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def round_result_cube(fact: DataFrame, rounds: DataFrame) -> DataFrame:
    """Played matches and goals by round and result with every subtotal.

    The inner join to the round dimension drops matches with a NULL round, so a NULL
    round in the output always means "all rounds". Rounds sort as text.
    """
    # Few rows are left to join: one for each round and result, however many matches a round has.
    per_round = fact.where(F.col("match_state") == "played").groupBy("round", "result").agg(
        F.count(F.lit(1)).alias("no_matches"), F.sum("total_goals").alias("total_goals")
    )
    known_rounds = per_round.join(rounds.select("round"), "round", "inner")
    cubed = olap.cube(
        known_rounds,
        ["round", "result"],
        [F.sum("no_matches").alias("no_matches"), F.sum("total_goals").cast("long").alias("total_goals")],
        rollup_labels={"result": ALL_RESULTS},
    )
    return cubed.orderBy(F.col("round").asc_nulls_first(), F.col("result").asc_nulls_first())


def points_subtotals(team_month: DataFrame) -> DataFrame:
    """Points per team-month, per team and overall (no team-year level)."""
    out = olap.subtotals(
        team_month,
        [["team_name", "year_val", "month_val"], ["team_name"], []],
        [F.sum("points").alias("total_points")],
    )
    return out.select("team_name", "year_val", "month_val", "total_points").orderBy(
        F.col("team_name").asc_nulls_first(), F.col("year_val").asc_nulls_first(), F.col("month_val").asc_nulls_first()
    )


def monthly_points(team_fact: DataFrame, year: int = 2025, months: tuple[int, ...] = (8, 9, 10, 11, 12)) -> DataFrame:
    """Points by team for the given months of one year, one column ``m<month>`` each.

    A cell is NULL when the team played no match that month, 0 when it played and earned
    nothing; a team that played that year only in other months gets a row of NULLs.
    """
    rows = played(team_fact).where(F.year("match_date") == year)
    out = olap.pivot(
        rows.withColumn("_month", F.month("match_date")),
        ["team_name"],
        "_month",
        list(months),
        F.sum("points"),
        names=[f"m{m}" for m in months],
    )
    return out.select("team_name", *[F.col(f"m{m}").cast("long") for m in months]).orderBy(
        F.col("team_name").asc_nulls_first()
    )


def venue_split(team_fact: DataFrame) -> DataFrame:
    """Points and goals per team under HOME_STATS and AWAY_STATS, in one aggregation."""
    venue_type = F.when(F.col("venue") == "HOME", F.lit("HOME_STATS")).otherwise(F.lit("AWAY_STATS"))
    out = (
        played(team_fact)
        .groupBy(venue_type.alias("venue_type"), "team_name")
        .agg(
            F.sum("points").cast("long").alias("total_points"),
            F.sum("goals_for").cast("long").alias("total_goals_for"),
            F.sum("goals_against").cast("long").alias("total_goals_against"),
        )
    )
    return out.orderBy(
        F.col("venue_type").asc_nulls_first(), F.col("total_points").desc_nulls_last(), F.col("team_name").asc_nulls_first()
    )


def team_totals(team_fact: DataFrame) -> DataFrame:
    """Points and goal difference per raw team name over played rows."""
    return played(team_fact).groupBy("team_name").agg(
        F.sum("points").cast("long").alias("total_points"),
        (F.sum("goals_for").cast("long") - F.sum("goals_against").cast("long")).alias("goal_diff"),
    )


def table_order():
    """League-table order: points, then goal difference, both descending, NULL last."""
    return [F.col("total_points").desc_nulls_last(), F.col("goal_diff").desc_nulls_last()]

TABLE_KEYS = ["total_points", "goal_diff"]


def standings(team_fact: DataFrame) -> DataFrame:
    """League table over all seasons by raw team name: gap rank, dense rank and row
    number on points then goal difference (NULL last). Goals scored is not a
    tie-break; the row number breaks ties by name (NULL first, code point order)."""
    ranked = rank_columns(
        team_totals(team_fact),
        TABLE_KEYS,
        table_order(),
        [F.col("team_name").asc_nulls_first()],
        rank="rank_pos",
        dense_rank="dense_rank_pos",
        row_number="row_num_pos",
    )
    return ranked.select(
        "team_name", "total_points", "goal_diff", "rank_pos", "dense_rank_pos", "row_num_pos"
    ).orderBy("rank_pos", F.col("team_name").asc_nulls_first())


def season_totals(team_fact: DataFrame) -> DataFrame:
    """Matches played, points, goals scored and goal difference per July-to-June season
    and raw team name, over played rows; rows without a date form the NULL season."""
    rows = played(team_fact).withColumn("season", season_label("match_date"))
    return rows.groupBy("season", "team_name").agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.sum("points").cast("long").alias("total_points"),
        F.sum("goals_for").cast("long").alias("goals_for"),
        (F.sum("goals_for").cast("long") - F.sum("goals_against").cast("long")).alias("goal_diff"),
    )


SEASON_COLUMNS = ["season", "team_name", "matches_played", "total_points", "goals_for", "goal_diff", "rank_pos"]


def rank_in_season(totals: DataFrame) -> DataFrame:
    """Gap rank inside each season (points, then goal difference, NULL last). The window
    of a season holds one row per team, not per match."""
    in_season = Window.partitionBy("season").orderBy(*table_order())
    return totals.withColumn("rank_pos", F.rank().over(in_season).cast("int")).select(*SEASON_COLUMNS)


def season_standings(team_fact: DataFrame) -> DataFrame:
    """League table per July-to-June season by raw team name: matches played, points,
    goals scored, goal difference and the gap rank within the season."""
    return rank_in_season(season_totals(team_fact)).orderBy(
        F.col("season").asc_nulls_first(), "rank_pos", F.col("team_name").asc_nulls_first()
    )


def match_table_standings(match_table: DataFrame) -> DataFrame:
    """League table over the relational match table by raw team name, to set beside the
    feed-based table: matches with both goals recorded count as played (3, 1, 0
    points); matches played, points, goal difference and the gap rank (points, then
    goal difference, NULL last)."""
    rows = match_table.where(F.col("home_team_goal").isNotNull() & F.col("away_team_goal").isNotNull())
    sides = mirror(
        rows,
        [
            [
                F.col("home_team").alias("team_name"),
                F.col("home_team_goal").alias("goals_for"),
                F.col("away_team_goal").alias("goals_against"),
            ],
            [
                F.col("away_team").alias("team_name"),
                F.col("away_team_goal").alias("goals_for"),
                F.col("home_team_goal").alias("goals_against"),
            ],
        ],
    )
    totals = sides.groupBy("team_name").agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.sum(side_points(F.col("goals_for"), F.col("goals_against"))).cast("long").alias("total_points"),
        (F.sum("goals_for") - F.sum("goals_against")).cast("long").alias("goal_diff"),
    )
    ranked = rank_columns(
        totals, TABLE_KEYS, table_order(), [F.col("team_name").asc_nulls_first()], rank="rank_pos"
    )
    return ranked.select("team_name", "matches_played", "total_points", "goal_diff", "rank_pos").orderBy(
        "rank_pos", F.col("team_name").asc_nulls_first()
    )


def standings_rank(team_fact: DataFrame) -> DataFrame:
    """The published league table: points, goal difference and gap rank; no order."""
    ranked = rank_columns(
        team_totals(team_fact), TABLE_KEYS, table_order(), [F.col("team_name").asc_nulls_first()], rank="rank_pos"
    )
    return ranked.select("team_name", "total_points", "goal_diff", "rank_pos")


def season_progress(team_fact: DataFrame) -> DataFrame:
    """Cumulative points and goals per team through its played matches, in order of
    date, points and goals (NULLs first)."""
    rows = played(team_fact).select("team_name", "match_date", "points", "goals_for")
    out = olap.running_totals(
        rows,
        ["team_name"],
        ["match_date", "points", "goals_for"],
        {"points": "running_points", "goals_for": "running_goals_for"},
    )
    return out.select(
        "team_name", "match_date", F.col("points").cast("int"), F.col("goals_for").cast("int"),
        "running_points", "running_goals_for",
    ).orderBy(F.col("team_name").asc_nulls_first(), F.col("match_date").asc_nulls_first())


def team_home_goal_totals(mapped: DataFrame) -> DataFrame:
    """Home goals per resolved team name, falling back to the raw name."""
    rows = mapped.where((F.col("match_state") == "played") & F.col("ft_home").isNotNull())
    return rows.groupBy(F.coalesce(F.col("home_team_pg"), F.col("home_team")).alias("team_name_pg")).agg(
        F.sum("ft_home").cast("long").alias("total_goals_home")
    )


def goal_distribution(home_totals: DataFrame) -> DataFrame:
    """One row of statistics over the teams' home-goal totals.

    Mean, extremes, sample standard deviation and variance are exact; the quartiles
    come from Spark's mergeable percentile sketch, each an input value whose rank is
    within n / PERCENTILE_ACCURACY of the exact one. The median is the second quartile.
    """
    x = F.col("total_goals_home")
    stats = home_totals.agg(
        F.round(F.avg(x), 2).alias("avg_goals"),
        F.percentile_approx(x, [0.25, 0.5, 0.75], PERCENTILE_ACCURACY).alias("_q"),
        F.min(x).alias("min_goals"),
        F.max(x).alias("max_goals"),
        F.round(F.stddev_samp(x), 2).alias("stddev_goals"),
        F.round(F.var_samp(x), 2).alias("variance_goals"),
    )
    return stats.select(
        F.col("avg_goals").cast("double"),
        F.col("_q")[1].cast("long").alias("median_goals"),
        F.col("min_goals").cast("long"),
        F.col("max_goals").cast("long"),
        F.col("_q")[0].cast("long").alias("p25"),
        F.col("_q")[1].cast("long").alias("p50"),
        F.col("_q")[2].cast("long").alias("p75"),
        F.col("stddev_goals").cast("double"),
        F.col("variance_goals").cast("double"),
    )


def points_by_team(team_fact: DataFrame) -> DataFrame:
    """Chart dataset: total points per raw team name, highest first."""
    return (
        played(team_fact)
        .groupBy("team_name")
        .agg(F.sum("points").cast("long").alias("total_points"))
        .orderBy(F.col("total_points").desc_nulls_last())
    )


def goals_by_month(team_month: DataFrame) -> DataFrame:
    """Chart dataset: goals per calendar month, each goal once, for the scoring side."""
    return (
        team_month.groupBy("year_val", "month_val")
        .agg(F.sum("goals_for").cast("long").alias("goals_for"))
        .orderBy(F.col("year_val").asc_nulls_first(), F.col("month_val").asc_nulls_first())
    )


def matches_grid(mapped: DataFrame) -> DataFrame:
    """Grid dataset: every mapped match, scheduled ones included."""
    return mapped.select("*")


def team_matches_grid(team_fact: DataFrame) -> DataFrame:
    """Grid dataset: every team-match row, home and away, played and scheduled."""
    return team_fact.select("*")


def standings_resolved(mapped: DataFrame) -> DataFrame:
    """League table by resolved team name (registered name, else the raw one), so a
    club's spelling variants count as one team. Lookup multiples count each time."""
    rows = mapped.where(F.col("match_state") == "played")
    sides = mirror(
        rows,
        [
            [
                F.coalesce(F.col("home_team_pg"), F.col("home_team")).alias("team_name"),
                F.col("ft_home").alias("goals_for"),
                F.col("ft_away").alias("goals_against"),
            ],
            [
                F.coalesce(F.col("away_team_pg"), F.col("away_team")).alias("team_name"),
                F.col("ft_away").alias("goals_for"),
                F.col("ft_home").alias("goals_against"),
            ],
        ],
    )
    totals = sides.groupBy("team_name").agg(
        F.sum(side_points(F.col("goals_for"), F.col("goals_against"))).cast("long").alias("total_points"),
        (F.sum("goals_for").cast("long") - F.sum("goals_against").cast("long")).alias("goal_diff"),
    )
    ranked = rank_columns(totals, TABLE_KEYS, table_order(), [F.col("team_name").asc_nulls_first()], rank="rank_pos")
    return ranked.select("team_name", "total_points", "goal_diff", "rank_pos").orderBy(
        "rank_pos", F.col("team_name").asc_nulls_first()
    )
