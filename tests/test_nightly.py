"""The nightly refresh: a failed run resumes at the failed step, and a finished run is
not taken for one to resume."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from league_olap import catalog
from league_olap.operators import shuffles
from league_olap.plans import jobs, model
from tests.conftest import store

STEPS = {"land_feeds", "ingest_feeds", "load_sources", "build_star_schema", "refresh_reports", "publish"}


def test_failed_run_resumes_at_the_failed_step(spark, monkeypatch):
    root = store("sf0.001")
    run_id = f"test-{uuid.uuid4().hex}"

    def failing_reports(*args, **kwargs):
        raise RuntimeError("reports failed")

    monkeypatch.setattr(jobs, "write_reports", failing_reports)
    with pytest.raises(RuntimeError):
        jobs.nightly_refresh(spark, root, run_id)
    monkeypatch.undo()

    rebuilt = []
    build = jobs.build_star_schema
    monkeypatch.setattr(jobs, "build_star_schema", lambda *a, **k: rebuilt.append(1) or build(*a, **k))
    rows = jobs.nightly_refresh(spark, root, run_id).collect()
    assert rebuilt == []
    assert {r.step for r in rows} == STEPS
    assert all(r.row_count > 0 for r in rows if r.dataset in ("fact_matches", "report_standings", "report_matches_grid", "release"))


def test_finished_run_starts_a_new_one(spark, tmp_path):
    root = str(tmp_path / "store")
    now = dt.datetime(2026, 5, 1, 3, 4, 5, tzinfo=dt.UTC)
    assert jobs.default_run_id(spark, root, now) == "2026-05-01"
    marker = jobs._marker(jobs._dir(spark, root, "nightly", "2026-05-01"), jobs.LAST_STEP)
    spark.createDataFrame([(1,)], "x int").write.parquet(marker)
    assert jobs.default_run_id(spark, root, now) == "2026-05-01T030405"


def test_a_copied_feed_is_read_from_its_copy(spark):
    snap = catalog.CopiedSnapshot(spark, store("odd"))
    copy, source = snap["team_feed"], catalog.read_table(spark, store("odd"), "team_feed")
    assert snap["team_feed"] is copy and len(snap.paths) == 1
    assert all(snap.paths[0] in name for name in copy.inputFiles())
    assert copy.schema == source.schema and copy.exceptAll(source).isEmpty() and source.exceptAll(copy).isEmpty()


def test_only_the_columns_in_use_are_copied(spark):
    copy = catalog.CopiedSnapshot(spark, store("odd"), {"match_feed": ["date", "round"]})["match_feed"]
    source = catalog.read_table(spark, store("odd"), "match_feed")
    assert copy.columns == ["date", "round"] and copy.count() == source.count()
    days = model.dim_calendar(model.fact_matches(source))
    assert sorted(map(repr, days.collect())) == sorted(map(repr, model.dim_calendar(source).collect()))


def test_steps_leave_no_shuffled_files_behind(spark, monkeypatch):
    seen = []

    def first_step(*args):
        seen.append(spark.conf.get(shuffles.DROP_FILES))
        raise RuntimeError("stop here")

    before = spark.conf.get(shuffles.DROP_FILES, None)
    monkeypatch.setattr(jobs.runs, "fetch_feed_documents", first_step)
    with pytest.raises(RuntimeError, match="stop here"):
        jobs.nightly_refresh(spark, store("sf0.001"), f"test-{uuid.uuid4().hex}")
    assert seen == ["true"] and spark.conf.get(shuffles.DROP_FILES, None) == before
