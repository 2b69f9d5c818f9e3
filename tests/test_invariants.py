"""Relations that must hold between datasets, checked on the stored test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from league_olap.plans import runs
from tests.conftest import store

STORES = ["sf0.01", "odd"]


def by_team(df, value: str) -> dict:
    return {r[0]: r[1] for r in df.select("team_name", value).collect()}


@pytest.mark.parametrize("store_name", STORES)
def test_team_fact_mirrors_the_match_fact(spark, store_name):
    root = store(store_name)
    team_fact = runs.fact_team_matches(spark, root)
    assert team_fact.count() == 2 * runs.fact_matches(spark, root).count()
    sums = team_fact.agg(F.sum("goals_for").alias("gf"), F.sum("goals_against").alias("ga")).first()
    assert sums.gf == sums.ga


@pytest.mark.parametrize("store_name", STORES)
def test_points_agree_across_reports(spark, store_name):
    root = store(store_name)
    table = by_team(runs.report_standings(spark, root), "total_points")

    venues = runs.report_home_away(spark, root).groupBy("team_name").agg(F.sum("total_points").alias("p"))
    assert by_team(venues, "p") == table

    running = runs.report_running_totals(spark, root).groupBy("team_name").agg(F.max("running_points").alias("p"))
    assert by_team(running, "p") == table

    seasons = runs.report_season_standings(spark, root).groupBy("team_name").agg(F.sum("total_points").alias("p"))
    assert by_team(seasons, "p") == table


@pytest.mark.parametrize("store_name", STORES)
def test_match_table_points_follow_results(spark, store_name):
    root = store(store_name)
    played = (
        runs.load_match_table(spark, root)
        .where(F.col("home_team_goal").isNotNull() & F.col("away_team_goal").isNotNull())
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("home_team_goal") == F.col("away_team_goal"), 1)).alias("draws"),
        )
        .first()
    )
    totals = runs.match_table_standings(spark, root).agg(
        F.sum("total_points").alias("p"), F.sum("matches_played").alias("m")
    ).first()
    assert totals.m == 2 * played.n
    assert totals.p == 3 * (played.n - played.draws) + 2 * played.draws
