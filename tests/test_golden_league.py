"""A seven-match league with hand-worked answers for the model and every report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from league_olap.functions import calendar_date
from league_olap.plans import model, reports, resolver
from tests.conftest import as_rows

# A league made up for the test; the expected values are worked by hand.
MATCH_SCHEMA = (
    "round string, date string, time string, team1 string, team2 string, "
    "score struct<ht: array<int>, ft: array<int>>"
)
MATCHES = [
    ("Matchday 1", "2025-08-16", "15:00", "Northbridge", "Eastvale FC", ([1, 0], [2, 0])),
    ("Matchday 1", "2025-08-17", "15:00", "Southmere", "Westholm", (None, [2, 0])),
    ("Matchday 2", "2025-09-13", None, "Eastvale FC", "Southmere", ([0, 0], [1, 1])),
    ("Matchday 2", "2025-09-14", "15:00", "Westholm", "Northbridge", ([0, 1], [1, 3])),
    ("Matchday 10", "2026-01-10", "15:00", "Eastvale FC", "Westholm", ([1, 0], [2, 0])),
    ("Matchday 10", "2026-01-11", "15:00", "Northbridge", "Southmere", ([0, 0], [2, 0])),
    ("Matchday 11", "2026-02-07", "15:00", "Westholm", "Southmere", None),
]
TEAMS = [(1, 101, "Northbridge", "NOR"), (2, 102, "Eastvale FC", "EAS"), (3, None, "Southmere", "SOU")]
ALIASES = [("North", "Northbridge"), ("The Vale", "Eastvale"), ("Valers", "Eastvale FC")]


@pytest.fixture(scope="module")
def league(spark):
    matches = spark.createDataFrame(MATCHES, MATCH_SCHEMA)
    teams = spark.createDataFrame(TEAMS, "teamApiId bigint, teamFifaApiId bigint, teamLongName string, teamShortName string")
    aliases = spark.createDataFrame(ALIASES, "sourceName string, canonicalName string")
    fact = model.fact_matches(matches)
    team_fact = model.fact_team_matches(fact)
    dims = model.dim_teams(teams)
    return {
        "matches": matches,
        "teams": teams,
        "aliases": aliases,
        "fact": fact,
        "team_fact": team_fact,
        "team_month": model.agg_team_month(team_fact),
        "dims": dims,
        "mapped": model.matches_mapped(fact, aliases, dims),
    }


def test_row_counts(league):
    m = league["matches"]
    assert model.dim_calendar(m).count() == 7
    assert league["dims"].count() == 3
    assert model.dim_round(m).count() == 4
    assert league["fact"].count() == 7
    assert league["team_fact"].count() == 14
    assert league["team_month"].count() == 12
    assert model.matches_mapped_direct(m, league["aliases"], league["teams"]).count() == 7
    assert league["mapped"].count() == 7


def test_standings(league):
    got = as_rows(reports.standings(league["team_fact"]).collect())
    assert got == [
        ("Northbridge", 9, 6, 1, 1, 1),
        ("Eastvale FC", 4, 0, 2, 2, 2),
        ("Southmere", 4, 0, 2, 2, 3),
        ("Westholm", 0, -6, 4, 3, 4),
    ]


def test_pivot_and_venues(league):
    pivot = {r[0]: r[1:] for r in as_rows(reports.monthly_points(league["team_fact"]).collect())}
    assert pivot == {
        "Eastvale FC": (0, 1, None, None, None),
        "Northbridge": (3, 3, None, None, None),
        "Southmere": (3, 1, None, None, None),
        "Westholm": (0, 0, None, None, None),
    }
    venues = {(r[0], r[1]): r[2] for r in as_rows(reports.venue_split(league["team_fact"]).collect())}
    assert venues == {
        ("HOME_STATS", "Northbridge"): 6, ("AWAY_STATS", "Northbridge"): 3,
        ("HOME_STATS", "Eastvale FC"): 4, ("AWAY_STATS", "Eastvale FC"): 0,
        ("HOME_STATS", "Southmere"): 3, ("AWAY_STATS", "Southmere"): 1,
        ("HOME_STATS", "Westholm"): 0, ("AWAY_STATS", "Westholm"): 0,
    }


def test_cube_and_subtotals(league):
    cube = as_rows(reports.round_result_cube(league["fact"], model.dim_round(league["matches"])).collect())
    assert len(cube) == 11
    assert cube[0] == (None, "ALL_RESULTS", 6, 14)
    sub = as_rows(reports.points_subtotals(league["team_month"]).collect())
    assert len(sub) == 17
    assert sub[0] == (None, None, None, 17)


def test_running_totals(league):
    rows = [r for r in as_rows(reports.season_progress(league["team_fact"]).collect()) if r[0] == "Northbridge"]
    assert [r[4] for r in rows] == [3, 6, 9]
    assert [r[5] for r in rows] == [2, 5, 7]


def test_goal_distribution(league):
    totals = reports.team_home_goal_totals(league["mapped"])
    (row,) = as_rows(reports.goal_distribution(totals).collect())
    assert row == (2.5, 2, 1, 4, 1, 2, 3, 1.29, 1.67)


def test_goals_by_month(league):
    got = as_rows(reports.goals_by_month(league["team_month"]).collect())
    assert [(y, m, g) for y, m, g in got if g] == [(2025, 8, 4), (2025, 9, 6), (2026, 1, 4)]


TRUTH = [
    ("NORTH", 1, 1),
    ("Eastvale FC", 2, 2),
    ("Eastvale", None, 2),
    ("Northbridge FC", None, 1),
    ("The Vale", None, 2),
    ("Valers", 2, None),
    ("eastvale fc", 2, None),
    ("Westholm", None, None),
]


def test_resolver_truth_table(spark, league):
    names = spark.createDataFrame([(n,) for n, _, _ in TRUTH], "raw_name string")
    direct = {r.raw_name: r.team_api_id for r in resolver.resolve_direct(names, league["aliases"], league["teams"]).collect()}
    mapped = {r.raw_name: r.team_api_id for r in resolver.resolve_mapped(names, league["aliases"], league["dims"]).collect()}
    assert direct == {n: d for n, d, _ in TRUTH}
    assert mapped == {n: m for n, _, m in TRUTH}


def test_lookup_fanout_is_kept(spark, league):
    teams = league["teams"].unionByName(
        spark.createDataFrame([(4, None, "Northbridge FC", "NFC")], league["teams"].schema)
    )
    aliases = league["aliases"].unionByName(league["aliases"].where(F.col("sourceName") == "North"))
    matches = spark.createDataFrame([("Matchday 1", "2025-08-16", None, "North", "Westholm", (None, [1, 0]))], MATCH_SCHEMA)
    mapped = model.matches_mapped(model.fact_matches(matches), aliases, model.dim_teams(teams))
    assert mapped.count() == 4
    fan = resolver.fanout_matches(
        matches.select(F.lit(1).cast("bigint").alias("doc_id"), F.lit(0).alias("pos"), F.lit("r").alias("record_id"), "*"),
        aliases,
        model.dim_teams(teams),
    )
    assert [r.copies for r in fan.collect()] == [4]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-02-30", None), ("31/12/2024", None), ("", None), ("TBC", None), (None, None),
        (" 2025-02-03 ", "2025-02-03"), ("2025-02-03T10:00", "2025-02-03"), ("2025-02-03 15:00", "2025-02-03"),
        ("2025-2-3", None), ("2025", None),
    ],
)
def test_match_date_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "date string")
    (row,) = df.select(calendar_date(F.col("date")).cast("string").alias("d")).collect()
    assert row.d == expected


@pytest.mark.parametrize(
    "label,number",
    [("Round 2 - Leg 1", 2), ("Final", None), ("Matchday ３", None), (None, None), ("MD-12", 12), ("R 99999999999", None)],
)
def test_round_numbers(spark, label, number):
    df = spark.createDataFrame([(label,)], "round string")
    assert model.dim_round(df).collect()[0].round_no == number


def test_season_standings_boundaries(spark):
    # Matches made up for the test: season edges, an unreadable date, a half-filled
    # score and a scheduled match.
    rows = [
        ("R1", "2025-06-30", None, "A", "B", (None, [1, 0])),
        ("R2", "2025-07-01", None, "A", "B", (None, [0, 0])),
        ("R3", "2026-06-30", None, "B", "C", (None, [2, 1])),
        ("R4", "not a date", None, "C", "A", (None, [3, 3])),
        ("R5", "2025-12-01", None, "C", "A", (None, [2])),
        ("R6", "2025-08-01", None, "A", "C", None),
    ]
    fact = model.fact_matches(spark.createDataFrame(rows, MATCH_SCHEMA))
    out = reports.season_standings(model.fact_team_matches(fact))
    assert out.columns == [
        "season", "team_name", "matches_played", "total_points", "goals_for", "goal_diff", "rank_pos"
    ]
    assert as_rows(out.collect()) == [
        (None, "A", 1, 1, 3, 0, 1),
        (None, "C", 1, 1, 3, 0, 1),
        ("2024/2025", "A", 1, 3, 1, 1, 1),
        ("2024/2025", "B", 1, 0, 0, -1, 2),
        ("2025/2026", "B", 2, 4, 2, 1, 1),
        ("2025/2026", "A", 2, 1, 0, -2, 2),
        ("2025/2026", "C", 2, 0, 3, 1, 3),
    ]


def test_match_table_standings(spark):
    # Relational match rows made up for the test: a missing goal and a NULL team name.
    rows = [("A", "B", 2, 0), ("B", "A", 1, 1), ("C", "A", None, 3), (None, "C", 0, 1), ("A", "C", 0, 0)]
    table = spark.createDataFrame(rows, "home_team string, away_team string, home_team_goal bigint, away_team_goal bigint")
    out = reports.match_table_standings(table)
    assert as_rows(out.collect()) == [("A", 3, 5, 2, 1), ("C", 2, 4, 1, 2), ("B", 2, 1, -2, 3), (None, 1, 0, -1, 4)]
