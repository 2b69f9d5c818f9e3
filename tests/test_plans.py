"""Properties of the physical plans: pruning, pushdown, no single-task windows over the
data, and the same answers when the lookups cannot be broadcast."""

from __future__ import annotations

import contextlib
import io

import pytest

from league_olap.plans import runs
from tests.conftest import as_rows, assert_same_multiset, store


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_played_reports_prune_and_push_down(spark):
    text = plan_text(runs.agg_team_month(spark, store("sf0.01")))
    scan = text[text.index("Scan parquet"):]
    read_schema = next(line for line in scan.splitlines() if line.startswith("ReadSchema"))
    for unused in ("record_id", "fetched_at", "round", "time", "doc_id"):
        assert unused not in read_schema
    assert "IsNotNull(score.ft)" in text


def test_rankings_use_no_window_over_the_rows(spark):
    for plan in (
        runs.report_standings, runs.report_standings_rank, runs.report_standings_resolved, runs.match_table_standings
    ):
        text = plan_text(plan(spark, store("sf0.01")))
        assert "rank(" not in text and "row_number(" not in text and "dense_rank(" not in text


def test_season_ranks_are_partitioned_by_season(spark):
    text = plan_text(runs.report_season_standings(spark, store("sf0.01")))
    windows = [line for line in text.splitlines() if line.startswith("Arguments") and "rank(" in line]
    assert windows and all("[season#" in line for line in windows)


def test_running_totals_window_runs_over_counted_keys(spark):
    text = plan_text(runs.report_running_totals(spark, store("sf0.01")))
    physical = text[: text.index("\n\n")]
    window_at = physical.index("Window")
    assert "HashAggregate" in physical[window_at:], "rows are counted per key before the window"


def test_lookups_without_broadcast_give_the_same_rows(spark):
    root = store("odd")
    broadcast = as_rows(runs.matches_mapped(spark, root).collect())
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = runs.matches_mapped(spark, root)
        assert "SortMergeJoin" in plan_text(df)
        shuffled = as_rows(df.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert_same_multiset(shuffled, broadcast)


@pytest.mark.parametrize(
    ("query", "times"),
    [(runs.match_source_diff, 1), (runs.report_head_to_head, 1)],
)
def test_current_records_are_not_worked_out_to_find_team_names(spark, query, times):
    plan = query(spark, store("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("max(struct(fetched_at") <= times
