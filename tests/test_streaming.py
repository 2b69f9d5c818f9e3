"""Streams resume after a stop without losing or doubling rows, and end equal to the
batch result over everything they have read."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from league_olap import catalog
from league_olap.operators import merge
from league_olap.plans import model, reports
from league_olap.streaming import matches as streams
from tests.conftest import as_rows, assert_same_multiset, store


def split_by_fetch(df, folder, parts=3):
    """Write ``df`` as ``parts`` files in fetch-time order, one append each."""
    bounds = df.approxQuantile("fetched_at_s", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("fetched_at_s") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("fetched_at_s") <= edges[i + 1])
        yield lambda cond=cond: df.where(cond).drop("fetched_at_s").coalesce(1).write.mode("append").parquet(folder)


def with_seconds(df):
    return df.withColumn("fetched_at_s", F.unix_micros(F.col("fetched_at").cast("timestamp")).cast("double"))


def test_team_month_stream_equals_batch(spark, tmp_path):
    matches = catalog.read_table(spark, store("odd"), "match_feed")
    source, target, ck = str(tmp_path / "feed"), str(tmp_path / "table"), str(tmp_path / "ck")
    for append in split_by_fetch(with_seconds(matches), source):
        append()
        streams.team_month_totals(spark, source, target, ck).awaitTermination()
    result = merge.read_version(spark, target)
    expected = model.agg_team_month(model.fact_team_matches(model.fact_matches(matches)))
    assert_same_multiset(as_rows(result.select(*expected.columns).collect()), as_rows(expected.collect()))
    streams.team_month_totals(spark, source, target, ck).awaitTermination()
    assert merge.read_version(spark, target).count() == expected.count()


def test_standings_stream_equals_batch(spark, tmp_path):
    matches = catalog.read_table(spark, store("odd"), "match_feed")
    source, ck = str(tmp_path / "feed"), str(tmp_path / "ck")
    totals, ranked = str(tmp_path / "totals"), str(tmp_path / "ranked")
    for append in split_by_fetch(with_seconds(matches), source, parts=2):
        append()
        streams.standings_rank(spark, source, totals, ranked, ck).awaitTermination()
    result = merge.read_version(spark, ranked)
    expected = reports.standings_rank(model.fact_team_matches(model.fact_matches(matches)))
    assert_same_multiset(as_rows(result.collect()), as_rows(expected.collect()))


def test_season_stream_equals_batch(spark, tmp_path):
    matches = catalog.read_table(spark, store("odd"), "match_feed")
    source, ck = str(tmp_path / "feed"), str(tmp_path / "ck")
    totals, ranked = str(tmp_path / "totals"), str(tmp_path / "ranked")
    for append in split_by_fetch(with_seconds(matches), source, parts=3):
        append()
        streams.season_standings(spark, source, totals, ranked, ck).awaitTermination()
    result = merge.read_version(spark, ranked)
    expected = reports.season_standings(model.fact_team_matches(model.fact_matches(matches)))
    assert result.columns == expected.columns
    assert_same_multiset(as_rows(result.collect()), as_rows(expected.collect()))


@pytest.mark.parametrize("stream", ["team_month_totals", "standings_rank", "season_standings"])
def test_a_stop_while_writing_loses_nothing(spark, tmp_path, monkeypatch, stream):
    matches = catalog.read_table(spark, store("odd"), "match_feed")
    source, ck = str(tmp_path / "feed"), str(tmp_path / "ck")
    tables = [str(tmp_path / name) for name in (["table"] if stream == "team_month_totals" else ["totals", "table"])]

    def run():
        getattr(streams, stream)(spark, source, *tables, ck).awaitTermination()

    first, second = split_by_fetch(with_seconds(matches), source, parts=2)
    first()
    run()
    write = merge.write_version

    def cut_short(df, target):
        write(df, target)
        newest = max((tmp_path / target).glob("version-*"), key=lambda folder: folder.stat().st_mtime_ns)
        (newest / "_SUCCESS").rename(newest / "not_committed")
        raise RuntimeError("stopped here by the test")

    second()
    monkeypatch.setattr(merge, "write_version", cut_short)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(merge, "write_version", write)
    run()
    facts = model.fact_team_matches(model.fact_matches(matches))
    expected = {"team_month_totals": model.agg_team_month, "standings_rank": reports.standings_rank, "season_standings": reports.season_standings}[stream](facts)
    assert_same_multiset(as_rows(merge.read_version(spark, tables[-1]).select(*expected.columns).collect()), as_rows(expected.collect()))
