"""Reports over current match records, on hand-worked rows and against plain Python."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

from league_olap import schemas
from league_olap.plans import model, records, runs
from tests.conftest import store

NOON = dt.datetime(2025, 1, 1, 12)


def delivery(record, doc, home, away, ft, *, day="2025-03-01", pos=0):
    """One delivery of a match, fetched ``doc`` hours after noon."""
    score = None if ft is None else ([0, 0], ft)
    return (record, doc, pos, NOON + dt.timedelta(hours=doc), "Matchday 1", day, "15:00", home, away, score)


def feed(spark, rows):
    names = ["record_id", "doc_id", "pos", "fetched_at", "round", "date", "time", "team1", "team2", "score"]
    schema = schemas.TABLES["match_feed"]
    return spark.createDataFrame([tuple(dict(zip(names, r, strict=True))[f] for f in schema.names) for r in rows], schema)


def clubs(spark):
    teams = [(7, 1, "Alder Town FC", "ALD"), (8, 2, "Birch City", "BIR"), (9, 3, "Birch City FC", "BIR")]
    aliases = [("The Alders", "Alder Town")]
    return spark.createDataFrame(aliases, schemas.TABLES["alias_feed"]), model.dim_teams(spark.createDataFrame(teams, schemas.TABLES["team_feed"]))


def test_head_to_head_joins_spellings_and_grounds(spark):
    rows = [
        delivery("a", 1, "the alders", "BIRCH CITY", None), delivery("a", 2, "the alders", "BIRCH CITY", [2, 1]), delivery("a", 2, "the alders", "BIRCH CITY", [2, 1]),
        delivery("b", 3, "Birch City FC", "Alder Town", [4, 0]), delivery("c", 3, "Alder Town", "Birch City", [1, 1], pos=1),
        delivery("d", 4, "Alder Town", "The Alders", [1, 0]), delivery("e", 4, None, "Alder Town", [1, 0], pos=1),
        delivery("f", 5, "Zeta", "Alder Town", [3, None]), delivery("g", 5, "Zeta", "Alder Town", [3, 0], pos=1),
    ]
    got = sorted(map(tuple, records.head_to_head(feed(spark, rows), *clubs(spark)).collect()))
    assert got == [("Alder Town FC", "Birch City", 3, 1, 1, 1, 3, 6), ("Alder Town FC", "Zeta", 1, 0, 0, 1, 0, 3)]


def test_source_diff_names_what_each_side_lacks(spark):
    rows = [
        delivery("a", 1, "The Alders", "Birch City", [2, 1]), delivery("b", 1, "Birch City", "Alder Town", None, pos=1),
        delivery("c", 1, "Alder Town", "Zeta", [0, 0], pos=2), delivery("d", 1, None, "Zeta", [1, 0], day="TBC", pos=3),
    ]
    columns = schemas.TABLES["match_table"]

    def row(i, home, away, goals, day=dt.datetime(2025, 3, 1)):
        known = {"id": i, "match_date": day, "home_team": home, "away_team": away, "home_team_goal": goals[0], "away_team_goal": goals[1]}
        return tuple(known.get(f) for f in columns.names)

    table = spark.createDataFrame(
        [row(1, "Alder Town FC", "Birch City", (2, 1)), row(2, "Birch City", "Alder Town FC", (3, 0)), row(3, None, "Zeta", (1, 0), None), row(4, "Zeta", "Birch City", (None, 1))], columns
    )
    got = {(r.home_team, r.away_team): (r.difference, r.feed_scores, r.table_scores) for r in records.match_source_diff(feed(spark, rows), table, *clubs(spark)).collect()}
    assert got == {
        ("Birch City", "Alder Town FC"): ("score", [], ["3-0"]),
        ("Alder Town FC", "Zeta"): ("missing_in_table", ["0-0"], []),
        ("Zeta", "Birch City"): ("missing_in_feed", [], []),
    }


def test_history_has_a_version_for_each_change(spark):
    one, two, last = (delivery("a", d, "A", "B", ft) for d, ft in ((1, None), (3, [1, 0]), (4, None)))
    rows = [last, two, one, one, delivery("a", 2, "A", "B", None), delivery("b", 1, "C", None, [None, None], pos=1)]
    got = [(r.record_id, r.version, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.deliveries) for r in records.record_history(feed(spark, rows)).orderBy("record_id", "version").collect()]
    assert got == [("a", 1, 13, 15, 2), ("a", 2, 15, 16, 1), ("a", 3, 16, None, 1), ("b", 1, 13, None, 1)]


def test_history_of_the_store_and_its_second_run(spark):
    root = store("sf0.001")
    feed_rows = {(r.doc_id, r.pos): r for r in runs.catalog.read_table(spark, root, "match_feed").collect()}.values()
    expected = []
    for record, rows in groupby(sorted(feed_rows, key=lambda r: (r.record_id, r.fetched_at, r.doc_id, r.pos)), key=lambda r: r.record_id):
        versions = [(content, [r.fetched_at for r in same]) for content, same in groupby(rows, key=lambda r: tuple(r[c] for c in records.CONTENT))]
        for i, (content, times) in enumerate(versions):
            expected.append((record, i + 1, times[0], versions[i + 1][1][0] if i + 1 < len(versions) else None, len(times), *content))
    for _ in range(2):
        assert sorted(map(repr, map(tuple, runs.match_record_history(spark, root).collect()))) == sorted(map(repr, expected))


def test_log_of_deliveries_is_stored_like_other_tables(spark):
    runs.match_record_history(spark, store("odd"))
    log = spark.read.parquet(f"{runs.catalog.warehouse(spark, store('odd'))}/state/match_deliveries")
    assert any(".zstd." in name for name in log.inputFiles())


def test_players_keep_their_latest_readable_values(spark):
    schema = "player_api_id long, player_fifa_api_id long, player_name string, birthday string, height double, weight double, fetched_at timestamp_ntz, doc_id long, pos int"
    rows = [
        (1, 5, "Ann", "03/04/1999", 170.0, None, NOON, 1, 0), (1, None, "Anne", "1999-02-30", None, 140.0, NOON, 2, 0),
        (1, 6, None, None, None, None, NOON, 1, 1), (2, None, None, " 2001-05-06 00:00:00", None, None, NOON, 1, 2), (None, 1, "x", None, 1.0, 1.0, NOON, 3, 0),
    ]
    got = sorted(map(tuple, records.dim_players(spark.createDataFrame(rows, schema)).collect()))
    assert got == [(1, 6, "Anne", dt.date(1999, 4, 3), 170.0, 140.0), (2, None, None, dt.date(2001, 5, 6), None, None)]


def test_player_dimension_reads_both_gateways(spark):
    root = store("sf0.001")
    both = {r.playerApiId for r in runs.ingest_players_feed(spark, root).collect()} | {r.player_api_id for r in runs.ingest_players_by_path(spark, root).collect()}
    assert sorted(r.player_api_id for r in runs.dim_players(spark, root).collect()) == sorted(both - {None})
