"""The match model over stored matches against a plain Python calculation, and both mapped
sets against rows worked by hand."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from league_olap import catalog
from league_olap.plans import model, reports, runs
from tests.conftest import as_rows, assert_same_multiset, store


def month_of(text: str | None) -> tuple[int | None, int | None]:
    try:
        day = dt.date.fromisoformat((text or "").strip()[:10])
    except ValueError:
        return None, None
    return day.year, day.month


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def played(request, spark):
    """(team, year, month, venue, goals for, goals against, points) of every played side."""
    root, sides = store(request.param), []
    for m in catalog.read_table(spark, root, "match_feed").select("date", "team1", "team2", "score").collect():
        if m.score is None or m.score.ft is None:
            continue
        home, away = [*m.score.ft, None, None][:2]
        for team, venue, own, other in ((m.team1, "HOME", home, away), (m.team2, "AWAY", away, home)):
            known = own is not None and other is not None
            sides.append((team, *month_of(m.date), venue, own, other, (3 * (own > other) + (own == other)) if known else 0))
    return root, sides


def total(values: list[int | None]) -> int | None:
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def grouped(sides, *columns: int) -> dict:
    out = defaultdict(list)
    for side in sides:
        out[tuple(side[c] for c in columns)].append(side)
    return out


def test_months(spark, played):
    root, sides = played
    expected = [(*k, len(v), total([s[4] for s in v]), total([s[5] for s in v]), sum(s[6] for s in v)) for k, v in grouped(sides, 0, 1, 2).items()]
    assert_same_multiset(as_rows(runs.agg_team_month(spark, root).collect()), as_rows(expected))


def test_tables_and_venues(spark, played):
    root, sides = played
    points = {k: sum(s[6] for s in v) for k, v in grouped(sides, 0).items()}
    assert {(r[0],): r[1] for r in as_rows(runs.report_points_by_team(spark, root).collect())} == points
    venues = {(f"{k[1]}_STATS", k[0]): sum(s[6] for s in v) for k, v in grouped(sides, 0, 3).items()}
    assert {(r[0], r[1]): r[2] for r in as_rows(runs.report_home_away(spark, root).collect())} == venues
    table = as_rows(runs.report_standings(spark, root).collect())
    assert {(r[0],): r[1] for r in table} == points
    keys = [(r[1], r[2] if r[2] is not None else float("-inf")) for r in table]
    assert [r[3] for r in table] == [1 + sum(other > key for other in keys) for key in keys]
    page = as_rows(runs.page_standings(spark, root).collect())
    assert len(page) == max(0, min(25, len(points) - 25))


def test_columns_of_the_mapped_sets(spark):
    # One match made up for the test: an alias at home, a suffix to strip away from home.
    score = "score struct<ht: array<int>, ft: array<int>>"
    matches = spark.createDataFrame([("R 1", "2025-08-16", "15:00", "north", "Eastvale", ([1, 0], [2, 1]))], f"round string, date string, time string, team1 string, team2 string, {score}")
    teams = spark.createDataFrame([(1, 101, "Northbridge", "NOR"), (2, None, "Eastvale FC", "EAS")], "teamApiId bigint, teamFifaApiId bigint, teamLongName string, teamShortName string")
    aliases = spark.createDataFrame([("North", "Northbridge")], "sourceName string, canonicalName string")
    assert as_rows(model.matches_mapped_direct(matches, aliases, teams).collect()) == [
        ("R 1", "2025-08-16", "15:00", "north", "Eastvale", (1, 0), (2, 1), "Northbridge", None, 1, 101, "Northbridge", "NOR", None, None, None, None)
    ]
    mapped = model.matches_mapped(model.fact_matches(matches), aliases, model.dim_teams(teams))
    row = (dt.date(2025, 8, 16), "15:00", "R 1", "north", "Eastvale", 1, 0, 2, 1, 3, "Home Win", "played", 1, "Northbridge", 2, "Eastvale FC")
    assert as_rows(mapped.collect()) == [row] == as_rows(reports.matches_grid(mapped).collect())
    assert as_rows(reports.standings_resolved(mapped).collect()) == [("Northbridge", 3, 1, 1), ("Eastvale FC", 0, -1, 2)]
