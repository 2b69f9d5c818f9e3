"""The published release: complete, replaced as a whole, and the last one kept by a failed run."""

from __future__ import annotations

import json

import pytest

from league_olap.operators import merge, sinks
from league_olap.plans import jobs, runs
from tests.conftest import store


def test_release_is_whole_and_replaces_the_last(spark, tmp_path, monkeypatch):
    root, target = store("sf0.001"), str(tmp_path / "release")
    star = jobs.StarSchema.from_feeds_once(spark, root)
    first = {r.collection: (r.page_count, r.row_count) for r in jobs.write_release(star, target).collect()}
    sizes = {"fb_fact_matches": star.fact_matches, "fb_fact_team_matches": star.fact_team_matches, "matches": star.matches_mapped,
             "team-month": star.agg_team_month, "team-standings": runs.report_standings_rank(spark, root)}
    for name, df in sizes.items():
        rows = df.count()
        assert first[name] == (-(-rows // 25), rows), name
    assert set(first) == set(jobs.RELEASED) and first["fb_matches_mapped"] == first["matches"]
    page = merge.read_version(spark, target).where("collection = 'team-standings' AND page_no = 1").first()
    assert json.loads(page.doc)["items"][0]["rank_pos"] == 1

    with monkeypatch.context() as stop:
        stop.setattr(jobs.paging, "json_pages", lambda *a, **k: spark.range(1).selectExpr("1 AS page_no", "raise_error('stopped by the test') AS doc"))
        with pytest.raises(Exception, match="stopped by the test"):
            jobs.write_release(star, target)
    kept = merge.read_version(spark, target)
    assert kept.count() == sum(pages for pages, _ in first.values())

    for _ in range(2):
        again = {r.collection: (r.page_count, r.row_count) for r in jobs.write_release(star, target).collect()}
        assert again == first
    assert len(sinks.folders(spark, target)) == 2


def test_release_of_empty_feeds_lists_every_collection(spark, tmp_path):
    full = jobs.StarSchema.from_feeds_once(spark, store("sf0.001"))
    empty = jobs.StarSchema(lambda name: getattr(full, name).limit(0))
    got = jobs.write_release(empty, str(tmp_path / "release")).collect()
    assert sorted(map(tuple, got)) == sorted((name, 0, 0) for name in jobs.RELEASED)
