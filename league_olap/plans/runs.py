"""Runnable plans over a store: one function per dataset, taking (spark, root).

``root`` is the folder holding the store's tables as ``<name>.parquet``. Plans that
land or publish data write under ``catalog.warehouse(spark, root)`` (inside the shared
``spark.checkpoint.dir``), replace their earlier output, and return what they wrote.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from league_olap import catalog, schemas
from league_olap.operators import audit as audit_ops
from league_olap.operators import merge as merge_ops
from league_olap.operators import paging, shuffles, sinks
from league_olap.functions import feed_birthday
from league_olap.operators.ordinal import with_ordinal
from league_olap.plans import model, records, reports, resolver
from league_olap.sources import alias_csv, by_path, feeds, fetch


def _target(spark: SparkSession, root: str, *parts: str) -> str:
    return posixpath.join(catalog.warehouse(spark, root), *parts)


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return catalog.read_table(spark, root, name)


# ---------------------------------------------------------------- star schema views


def fact_matches(spark: SparkSession, root: str) -> DataFrame:
    return model.fact_matches(_read(spark, root, "match_feed"))


def fact_team_matches(spark: SparkSession, root: str) -> DataFrame:
    return model.fact_team_matches(fact_matches(spark, root))


def agg_team_month(spark: SparkSession, root: str) -> DataFrame:
    return model.agg_team_month(fact_team_matches(spark, root))


def dim_calendar(spark: SparkSession, root: str) -> DataFrame:
    return model.dim_calendar(_read(spark, root, "match_feed"))


def dim_teams(spark: SparkSession, root: str) -> DataFrame:
    return model.dim_teams(_read(spark, root, "team_feed"))


def dim_round(spark: SparkSession, root: str) -> DataFrame:
    return model.dim_round(_read(spark, root, "match_feed"))


def matches_mapped_direct(spark: SparkSession, root: str) -> DataFrame:
    return model.matches_mapped_direct(
        _read(spark, root, "match_feed"), _read(spark, root, "alias_feed"), _read(spark, root, "team_feed")
    )


def matches_mapped(spark: SparkSession, root: str) -> DataFrame:
    return model.matches_mapped(fact_matches(spark, root), _read(spark, root, "alias_feed"), dim_teams(spark, root))


# ---------------------------------------------------------------- reports


def report_round_result_cube(spark: SparkSession, root: str) -> DataFrame:
    matches = _read(spark, root, "match_feed")
    return reports.round_result_cube(model.fact_matches(matches), model.dim_round(matches))


def report_points_subtotals(spark: SparkSession, root: str) -> DataFrame:
    return reports.points_subtotals(agg_team_month(spark, root))


def report_monthly_pivot(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    return reports.monthly_points(fact_team_matches(spark, root), year=year)


def report_home_away(spark: SparkSession, root: str) -> DataFrame:
    return reports.venue_split(fact_team_matches(spark, root))


def report_standings(spark: SparkSession, root: str) -> DataFrame:
    return reports.standings(fact_team_matches(spark, root))


def report_standings_rank(spark: SparkSession, root: str) -> DataFrame:
    return reports.standings_rank(fact_team_matches(spark, root))


def report_season_standings(spark: SparkSession, root: str) -> DataFrame:
    """League table per July-to-June season, with the gap rank inside each season."""
    return reports.season_standings(fact_team_matches(spark, root))


def match_table_standings(spark: SparkSession, root: str) -> DataFrame:
    """League table over the relational match table, to reconcile with the feed's."""
    return reports.match_table_standings(_read(spark, root, "match_table"))


def report_running_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.season_progress(fact_team_matches(spark, root))


def team_home_goal_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.team_home_goal_totals(matches_mapped(spark, root))


def report_goal_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.goal_distribution(team_home_goal_totals(spark, root))


def report_points_by_team(spark: SparkSession, root: str) -> DataFrame:
    return reports.points_by_team(fact_team_matches(spark, root))


def report_goals_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.goals_by_month(agg_team_month(spark, root))


def report_matches_grid(spark: SparkSession, root: str) -> DataFrame:
    return reports.matches_grid(matches_mapped(spark, root))


def report_team_matches_grid(spark: SparkSession, root: str) -> DataFrame:
    return reports.team_matches_grid(fact_team_matches(spark, root))


def report_standings_resolved(spark: SparkSession, root: str) -> DataFrame:
    return reports.standings_resolved(matches_mapped(spark, root))


def standings_page_order():
    return [F.col("rank_pos").asc(), F.col("team_name").asc_nulls_first()]



def page_standings(spark: SparkSession, root: str, page_no: int = 2, page_size: int = paging.PAGE_SIZE) -> DataFrame:
    """One page of the league table, as the paged standings endpoint serves it."""
    last = page_no * page_size
    return report_standings(spark, root).where(F.col("row_num_pos").between(last - page_size + 1, last)).orderBy("row_num_pos")


# ---------------------------------------------------------------- resolver diagnostics


def resolve_team_names_mapped(spark: SparkSession, root: str) -> DataFrame:
    return resolver.team_names_mapped(_read(spark, root, "match_feed"), _read(spark, root, "alias_feed"), dim_teams(spark, root))


def resolve_team_names_direct(spark: SparkSession, root: str) -> DataFrame:
    return resolver.team_names_direct(
        _read(spark, root, "match_feed"), _read(spark, root, "alias_feed"), _read(spark, root, "team_feed")
    )


def unresolved_team_names(spark: SparkSession, root: str) -> DataFrame:
    return resolver.unresolved_names(_read(spark, root, "match_feed"), _read(spark, root, "alias_feed"), dim_teams(spark, root))


def alias_fanout_matches(spark: SparkSession, root: str) -> DataFrame:
    return resolver.fanout_matches(_read(spark, root, "match_feed"), _read(spark, root, "alias_feed"), dim_teams(spark, root))


def alias_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return resolver.alias_conflicts(_read(spark, root, "alias_feed"))


def dangling_aliases(spark: SparkSession, root: str) -> DataFrame:
    return resolver.dangling_aliases(_read(spark, root, "alias_feed"), dim_teams(spark, root))


def team_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return resolver.name_variants(matches_mapped(spark, root))


def audit_resolver_keys(spark: SparkSession, root: str) -> DataFrame:
    return resolver.resolver_key_audit(_read(spark, root, "alias_feed"), dim_teams(spark, root))


def team_source_diff(spark: SparkSession, root: str) -> DataFrame:
    return resolver.team_source_diff(_read(spark, root, "team_feed"), _read(spark, root, "team_table"))


# ---------------------------------------------------------------- ingestion


def fetch_feed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Land the fetched feed documents of every source, split by feed.

    The store's ``feed_documents`` already holds each fetch (body, status, time); this
    lands them in the warehouse where ingestion and the document stream read them.
    ``sources.fetch.fetch_documents`` performs live fetches of a table of URIs.
    """
    return fetch.land_documents(_read(spark, root, "feed_documents"), _target(spark, root, "landing", "feed_documents"))


def _ingest(spark: SparkSession, root: str, feed: str, table: str) -> DataFrame:
    records = feeds.feed_records(_read(spark, root, "feed_documents"), feed)
    return sinks.replace_table(records, _target(spark, root, "feeds", table))


def ingest_teams_feed(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "teams", "teams_feed")


def ingest_players_feed(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "players", "players_feed")


def ingest_alias_feed(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "aliases", "alias_feed")


def ingest_matches_feed(spark: SparkSession, root: str) -> DataFrame:
    return _ingest(spark, root, "matches", "matches_feed")


def _shred(spark: SparkSession, root: str, feed: str, columns, table: str) -> DataFrame:
    docs = _read(spark, root, "feed_documents").where(F.col("feed") == feed)
    return sinks.replace_table(by_path.shred(docs, columns), _target(spark, root, "feeds", table))


def ingest_teams_by_path(spark: SparkSession, root: str) -> DataFrame:
    return _shred(spark, root, "teams_path", by_path.TEAM_PATHS, "teams_by_path")


def ingest_players_by_path(spark: SparkSession, root: str) -> DataFrame:
    return _shred(spark, root, "players_path", by_path.PLAYER_PATHS, "players_by_path")


def _alias_csv(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    accepted, rejects = alias_csv.parse_lines(_read(spark, root, "alias_csv_lines"))
    a = sinks.replace_table(accepted, _target(spark, root, "feeds", "alias_csv"))
    r = sinks.replace_table(rejects, _target(spark, root, "quarantine", "alias_csv_rejects"))
    return a, r


def ingest_alias_csv(spark: SparkSession, root: str) -> DataFrame:
    return _alias_csv(spark, root)[0]


def ingest_alias_csv_rejects(spark: SparkSession, root: str) -> DataFrame:
    return _alias_csv(spark, root)[1]


def feed_document_quarantine(spark: SparkSession, root: str) -> DataFrame:
    bad = feeds.quarantine(_read(spark, root, "feed_documents"))
    return sinks.replace_table(bad, _target(spark, root, "quarantine", "feed_documents"))


# ---------------------------------------------------------------- relational loads


def audit_team_table(spark: SparkSession, root: str) -> DataFrame:
    return audit_ops.audit(
        _read(spark, root, "team_table"),
        primary_key="id",
        unique=["team_api_id"],
        not_null=["team_api_id"],
        max_lengths=schemas.TEAM_TABLE_LENGTHS,
    )


# Plausible measurements of a professional footballer: height in centimetres, weight in
# pounds, both bounds inclusive.
PLAYER_HEIGHT_CM = (120.0, 230.0)
PLAYER_WEIGHT_LB = (80.0, 350.0)


def player_feed_audit(spark: SparkSession, root: str) -> DataFrame:
    """Quality of the players feed as (rule, column_name, violations): repeated player
    ids, shared FIFA ids, missing fields, birthdays in no known shape, and heights and
    weights outside plausible bounds."""

    def outside(column: str, bounds: tuple[float, float]):
        value = F.col(column)
        return value.isNotNull() & ((value < bounds[0]) | (value > bounds[1]))

    return audit_ops.audit(
        _read(spark, root, "player_feed"),
        primary_key="playerApiId",
        unique=["playerFifaApiId"],
        not_null=["playerName", "birthday", "height", "weight"],
        conditions=[
            ("unreadable", "birthday", F.col("birthday").isNotNull() & feed_birthday("birthday").isNull()),
            ("out_of_range", "height", outside("height", PLAYER_HEIGHT_CM)),
            ("out_of_range", "weight", outside("weight", PLAYER_WEIGHT_LB)),
        ],
    )


def audit_match_table(spark: SparkSession, root: str) -> DataFrame:
    return audit_ops.audit(
        _read(spark, root, "match_table"),
        primary_key="id",
        unique=["match_api_id"],
        max_lengths=schemas.MATCH_TABLE_LENGTHS,
    )


def load_team_table(spark: SparkSession, root: str) -> DataFrame:
    """Replace the landed team table and write its constraint audit beside it."""
    sinks.replace_table(audit_team_table(spark, root), _target(spark, root, "audit", "team_table"))
    return sinks.replace_table(_read(spark, root, "team_table"), _target(spark, root, "tables", "team_table"))


def load_match_table(spark: SparkSession, root: str) -> DataFrame:
    """Replace the landed match table and write its constraint audit beside it."""
    sinks.replace_table(audit_match_table(spark, root), _target(spark, root, "audit", "match_table"))
    return sinks.replace_table(_read(spark, root, "match_table"), _target(spark, root, "tables", "match_table"))


# ---------------------------------------------------------------- keys and merges

DELIVERY_ORDER = records.DELIVERY_ORDER


def merge_match_records(spark: SparkSession, root: str) -> DataFrame:
    """Upsert every landing of the matches feed into its current state, keyed by
    record_id; the latest delivery wins."""
    return merge_ops.upsert(
        spark, _read(spark, root, "match_feed"), _target(spark, root, "state", "match_records"), "record_id", DELIVERY_ORDER
    )


def match_record_history(spark: SparkSession, root: str) -> DataFrame:
    """Add new deliveries of the feed to the log of all deliveries, and derive from the log
    every version of each match record with the time it was valid.

    The log keeps what the feed no longer holds, so a late delivery can still split an
    earlier version. Only deliveries that the log lacks are written."""
    log = _target(spark, root, "state", "match_deliveries")
    place = ["doc_id", "pos"]
    new = _read(spark, root, "match_feed")
    known = sinks.read_if_exists(spark, log, new.schema)
    if known is not None:
        new = new.join(known.select(*place), place, "left_anti").select(*new.columns)
    new.write.mode("append").option("compression", sinks.COMPRESSION).parquet(log)
    history = records.record_history(spark.read.schema(new.schema).parquet(log))
    with shuffles.fine_parts(spark):
        return merge_ops.write_version(history, _target(spark, root, "state", "match_history"))


def match_source_diff(spark: SparkSession, root: str) -> DataFrame:
    """Matches that the feed and the relational match table do not agree on."""
    return records.match_source_diff(
        _read(spark, root, "match_feed"), _read(spark, root, "match_table"), _read(spark, root, "alias_feed"), dim_teams(spark, root)
    )


def report_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """The record of every two clubs against each other, over all seasons."""
    return records.head_to_head(_read(spark, root, "match_feed"), _read(spark, root, "alias_feed"), dim_teams(spark, root))


def dim_players(spark: SparkSession, root: str) -> DataFrame:
    """The player dimension from the documents of both player gateways, written as a table."""
    docs = _read(spark, root, "feed_documents")
    keep = ("doc_id", "fetched_at")
    columns = [c.name for c in by_path.PLAYER_PATHS]
    camel = feeds.json_records(docs.where(F.col("feed") == "players"), schemas.PLAYER_RECORD, keep=keep)
    camel = camel.select(*keep, "pos", *(F.col(schemas.PLAYER_RECORD[i].name).alias(c) for i, c in enumerate(columns)))
    snake = by_path.shred(docs.where(F.col("feed") == "players_path"), by_path.PLAYER_PATHS, keep=keep)
    return sinks.replace_table(records.dim_players(camel.unionByName(snake)), _target(spark, root, "model", "dim_players"))


def assign_match_serial(spark: SparkSession, root: str) -> DataFrame:
    """A dense 1..N serial over all landed match rows in delivery order."""
    matches = _read(spark, root, "match_feed")
    numbered = with_ordinal(matches, [F.col(c).asc() for c in DELIVERY_ORDER], "serial_id", spread_ties=False)
    return numbered.select("serial_id", *matches.columns)


def json_pages_match_table(spark: SparkSession, root: str) -> DataFrame:
    """The flat match table as paged JSON collection documents in primary-key order."""
    return paging.json_pages(_read(spark, root, "match_table"), [F.col("id").asc()])
