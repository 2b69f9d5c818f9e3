"""League positions, goal quantiles and match pages against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest

from league_olap import catalog
from league_olap.operators import ordinal
from league_olap.plans import model, page_index, records
from tests.conftest import store


def tables(spark, root):
    return catalog.read_table(spark, root, "match_feed"), catalog.read_table(spark, root, "alias_feed"), model.dim_teams(catalog.read_table(spark, root, "team_feed"))


def test_pages_follow_the_order_and_one_page_reads_one_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(page_index, "PAGES_PER_FILE", 3)
    feed, folder = tables(spark, store("odd"))[0], str(tmp_path)
    fact = records.current_fact(feed, ("record_id",))
    ordered = sorted(((m.match_date, m.record_id) for m in fact.collect()), key=lambda m: (m[0] or dt.date.min, m[1].encode()))
    pages = [ordered[i : i + 25] for i in range(0, len(ordered), 25)]
    directory = page_index.write_pages(fact, folder)
    assert [tuple(r) for r in directory.orderBy("page_no").collect()] == [(i, *p[0], *p[-1], len(p)) for i, p in enumerate(pages, 1)]
    for number in (1, 5, len(pages)):
        assert [(m.match_date, m.record_id) for m in page_index.read_page(spark, folder, number).collect()] == pages[number - 1]
    plan = page_index.read_page(spark, folder, 5)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(file_no" in plan and "= 1)" in plan
    assert spark.read.parquet(f"{folder}/matches").where("file_no = 1").select("_metadata.file_path").distinct().count() == 1
    for place in (0, 24, 25, len(ordered) - 2):
        assert page_index.page_after(spark, folder, *ordered[place]) == (place + 1) // 25 + 1
    assert page_index.page_after(spark, folder, *ordered[-1]) is None
    assert page_index.write_pages(fact.limit(0), str(tmp_path / "none")).count() == 0


def test_a_pack_at_the_border_of_two_files_gives_each_its_rows():
    packs = [p.append_column("first", pa.array([30])) for p in ordinal._pack(iter([pa.RecordBatch.from_pydict({"x": list(range(60))})]))]
    got = []
    for number in (0, 1):
        [rows] = page_index._rows_of_file(50)(p.append_column("file_no", pa.array([number])) for p in packs)
        got.append(rows.to_pydict())
    assert [g["x"] for g in got] == [list(range(20)), list(range(20, 60))]
    assert got[1]["_nth"] == list(range(50, 90)) and got[1]["page_no"] == [3] * 25 + [4] * 15 and set(got[1]["file_no"]) == {1}
