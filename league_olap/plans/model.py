"""Star schema of the league: dimensions, match and team-match facts, the team-month
aggregate and the two name-resolved match sets.

Every function is a lazy DataFrame transformation; nothing runs until a report or a
writer asks for rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from league_olap.functions import calendar_date, first_number, name_key, strip_suffix
from league_olap.operators.mirror import mirror

PLAYED = "played"
SCHEDULED = "scheduled"


def fact_matches(matches: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per match record, its ``keep`` columns first, with parsed date, flattened half- and full-time goals,
    total goals, result and played/scheduled state.

    The state depends only on whether ``score.ft`` is present. A half-filled score
    (``[2, NULL]``, ``[2]``, ``[]``) is played and reads as a draw; missing items are
    NULL and count 0 in ``total_goals``.
    """
    ht = F.col("score.ht")
    ft = F.col("score.ft")
    ft_home = F.get(ft, 0)
    ft_away = F.get(ft, 1)
    result = (
        F.when(ft.isNull(), F.lit(None).cast("string"))
        .when(ft_home > ft_away, F.lit("Home Win"))
        .when(ft_home < ft_away, F.lit("Away Win"))
        .otherwise(F.lit("Draw"))
    )
    return matches.select(
        *keep,
        F.col("round"),
        calendar_date(F.col("date")).alias("match_date"),
        F.col("time").alias("match_time"),
        F.col("team1").alias("home_team"),
        F.col("team2").alias("away_team"),
        F.get(ht, 0).alias("ht_home"),
        F.get(ht, 1).alias("ht_away"),
        ft_home.alias("ft_home"),
        ft_away.alias("ft_away"),
        (F.coalesce(ft_home, F.lit(0)) + F.coalesce(ft_away, F.lit(0))).alias("total_goals"),
        result.alias("result"),
        F.when(ft.isNotNull(), F.lit(PLAYED)).otherwise(F.lit(SCHEDULED)).alias("match_state"),
    )


def side_points(goals_for, goals_against):
    """3 for a win, 1 for a draw, 0 for a loss or when either score is missing."""
    return (
        F.when(goals_for.isNull() | goals_against.isNull(), F.lit(0))
        .when(goals_for > goals_against, F.lit(3))
        .when(goals_for == goals_against, F.lit(1))
        .otherwise(F.lit(0))
    )


def side_result(goals_for, goals_against):
    return (
        F.when(goals_for.isNull() | goals_against.isNull(), F.lit(None).cast("string"))
        .when(goals_for > goals_against, F.lit("Win"))
        .when(goals_for == goals_against, F.lit("Draw"))
        .otherwise(F.lit("Loss"))
    )


def fact_team_matches(fact: DataFrame) -> DataFrame:
    """Two rows per match, HOME then AWAY, with goals for and against, points and the
    team's result. Names stay raw: spellings differing in case or spaces are distinct
    teams. One scan produces both sides."""

    def side(team, opponent, venue, gf, ga):
        return [
            F.col(team).alias("team_name"),
            F.col(opponent).alias("opponent"),
            F.lit(venue).alias("venue"),
            F.col(gf).alias("goals_for"),
            F.col(ga).alias("goals_against"),
            side_points(F.col(gf), F.col(ga)).alias("points"),
            side_result(F.col(gf), F.col(ga)).alias("team_result"),
        ]

    sides = mirror(
        fact,
        [
            side("home_team", "away_team", "HOME", "ft_home", "ft_away"),
            side("away_team", "home_team", "AWAY", "ft_away", "ft_home"),
        ],
        keep=("match_date", "round", "match_state"),
    )
    return sides.select(
        "match_date", "round", "team_name", "opponent", "venue",
        "goals_for", "goals_against", "points", "team_result", "match_state",
    )


def played(team_fact: DataFrame) -> DataFrame:
    return team_fact.where(F.col("match_state") == PLAYED)


def agg_team_month(team_fact: DataFrame) -> DataFrame:
    """Played matches, goals for and against and points per raw team name, year and
    month. A NULL date or name forms its own group."""
    return (
        played(team_fact)
        .groupBy(
            "team_name",
            F.year("match_date").alias("year_val"),
            F.month("match_date").alias("month_val"),
        )
        .agg(
            F.count(F.lit(1)).alias("matches_played"),
            F.sum("goals_for").alias("goals_for"),
            F.sum("goals_against").alias("goals_against"),
            F.sum("points").alias("points"),
        )
    )


def dim_calendar(matches: DataFrame) -> DataFrame:
    """One row per match date that occurs, scheduled matches included; unreadable
    dates give one all-NULL row. ``matches``: the feed, or the match fact, whose dates are read already."""
    day = F.col("match_date") if "match_date" in matches.columns else calendar_date(F.col("date"))
    days = matches.select(day.alias("day_val")).distinct()
    return days.select(
        "day_val",
        F.year("day_val").alias("year_val"),
        F.month("day_val").alias("month_val"),
        F.date_format("day_val", "yyyy-MM").alias("year_month"),
    )


def dim_teams(teams: DataFrame) -> DataFrame:
    """Distinct team records and the resolver key ``team_name_norm``: the long name
    without one trailing `` FC``, upper-cased."""
    return (
        teams.select("teamApiId", "teamFifaApiId", "teamLongName", "teamShortName")
        .distinct()
        .withColumn("team_name_norm", name_key(strip_suffix(F.col("teamLongName"))))
    )


def dim_round(matches: DataFrame) -> DataFrame:
    """Distinct round labels (exact text) with the first number found in each."""
    return matches.select("round").distinct().withColumn("round_no", first_number(F.col("round")))


def _alias_lookup(aliases: DataFrame, prefix: str) -> DataFrame:
    return aliases.select(
        name_key(F.col("sourceName")).alias(f"{prefix}_key"),
        F.col("canonicalName").alias(f"{prefix}_canonical"),
    ).where(F.col(f"{prefix}_key").isNotNull())


def matches_mapped_direct(matches: DataFrame, aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """Raw matches with canonical names and full team attributes for both sides.

    Direct resolver: alias on upper(source) = upper(raw); team on upper(long name) =
    upper(canonical, else raw). No suffix stripping. Left joins: repeated alias or team
    rows multiply a match; a side that matches nothing keeps NULLs.
    """
    team_cols = ["teamApiId", "teamFifaApiId", "teamLongName", "teamShortName"]

    def team_lookup(prefix: str) -> DataFrame:
        return teams.select(
            name_key(F.col("teamLongName")).alias(f"{prefix}_tkey"),
            *[F.col(c).alias(f"{prefix}_{c}") for c in team_cols],
        ).where(F.col(f"{prefix}_tkey").isNotNull())

    m = matches.select(
        "round", "date", "time", "team1", "team2",
        F.col("score.ht").alias("ht_score"), F.col("score.ft").alias("ft_score"),
    )
    for prefix, raw in (("h", "team1"), ("a", "team2")):
        al = _alias_lookup(aliases, prefix)
        m = m.join(al, name_key(F.col(raw)) == F.col(f"{prefix}_key"), "left")
        tl = team_lookup(prefix)
        target = name_key(F.coalesce(F.col(f"{prefix}_canonical"), F.col(raw)))
        m = m.join(tl, target == F.col(f"{prefix}_tkey"), "left")

    def attrs(prefix: str, side: str):
        return [
            F.col(f"{prefix}_teamApiId").alias(f"{side}_team_api_id"),
            F.col(f"{prefix}_teamFifaApiId").alias(f"{side}_team_fifa_api_id"),
            F.col(f"{prefix}_teamLongName").alias(f"{side}_team_long_name"),
            F.col(f"{prefix}_teamShortName").alias(f"{side}_team_short_name"),
        ]

    return m.select(
        "round", "date", "time", "team1", "team2", "ht_score", "ft_score",
        F.col("h_canonical").alias("home_canonical_name"),
        F.col("a_canonical").alias("away_canonical_name"),
        *attrs("h", "home"),
        *attrs("a", "away"),
    )


def mapped_team_key(raw, canonical):
    """Key of the suffix-stripping resolver: upper(canonical) when an alias hit has a
    canonical name, else upper(raw without one trailing `` FC``)."""
    return F.coalesce(name_key(canonical), name_key(strip_suffix(raw)))


FACT_COLUMNS = [
    "match_date", "match_time", "round", "home_team", "away_team", "ht_home", "ht_away",
    "ft_home", "ft_away", "total_goals", "result", "match_state",
]


def matches_mapped(fact: DataFrame, aliases: DataFrame, dims: DataFrame) -> DataFrame:
    """The match fact with registered team ids and names for both sides.

    Suffix-stripping resolver: alias on upper(source) = upper(raw); dimension row on
    team_name_norm = upper(canonical), else upper(raw stripped of one trailing `` FC``).
    The canonical name is never stripped; aliases take one hop. Left joins keep every
    fact row, multiplied by repeated alias or dimension keys.
    """

    def dim_lookup(prefix: str) -> DataFrame:
        return dims.select(
            F.col("team_name_norm").alias(f"{prefix}_tkey"),
            F.col("teamApiId").alias(f"{prefix}_api_id"),
            F.col("teamLongName").alias(f"{prefix}_pg"),
        ).where(F.col(f"{prefix}_tkey").isNotNull())

    m = fact.select(*FACT_COLUMNS)
    for prefix, raw in (("h", "home_team"), ("a", "away_team")):
        m = m.join(_alias_lookup(aliases, prefix), name_key(F.col(raw)) == F.col(f"{prefix}_key"), "left")
        key = mapped_team_key(F.col(raw), F.col(f"{prefix}_canonical"))
        m = m.join(dim_lookup(prefix), key == F.col(f"{prefix}_tkey"), "left")
    return m.select(
        *FACT_COLUMNS,
        F.col("h_api_id").alias("home_team_api_id"),
        F.col("h_pg").alias("home_team_pg"),
        F.col("a_api_id").alias("away_team_api_id"),
        F.col("a_pg").alias("away_team_pg"),
    )
