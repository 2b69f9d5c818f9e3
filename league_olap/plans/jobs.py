"""Whole jobs: the star-schema build, report refresh, publishing, view registration,
the incremental streams and the nightly refresh that chains them.

Each job reads every feed once (``catalog.Snapshot``), writes its datasets under the
store's warehouse folder, replaces earlier output, and returns (dataset, row_count)
counted from the written files.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from league_olap import catalog
from league_olap.operators import merge, paging, shuffles, sinks
from league_olap.plans import model, records, reports, runs
from league_olap.streaming import matches as streams


def _dir(spark: SparkSession, root: str, *parts: str) -> str:
    return posixpath.join(catalog.warehouse(spark, root), *parts)


def _write_all(spark: SparkSession, folder: str, datasets: list[tuple[str, Callable[[], DataFrame]]]) -> DataFrame:
    """Write datasets in the given order (later ones may read earlier ones' files)."""
    written: dict[str, str] = {}
    for name, build in datasets:
        path = posixpath.join(folder, name)
        build().write.mode("overwrite").option("compression", sinks.COMPRESSION).parquet(path)
        written[name] = path
    return sinks.row_counts(spark, written)


# ---------------------------------------------------------------- star schema

MODEL_NAMES = (
    "dim_calendar", "dim_teams", "dim_round", "fact_matches", "fact_team_matches", "agg_team_month",
    "matches_mapped_direct", "matches_mapped",
)


class StarSchema:
    """The model datasets, either derived lazily from one snapshot of the feeds or read
    from the folder that ``build_star_schema`` wrote. Reports and publishers take a
    StarSchema, so a refresh after a build reads the written tables instead of deriving
    the facts again."""

    def __init__(self, frames: Callable[[str], DataFrame]):
        self._frames = frames
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in MODEL_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = self._frames(name)
        return self._cache[name]

    @classmethod
    def from_feeds(cls, snap: catalog.Snapshot, *, fact: DataFrame | None = None) -> "StarSchema":
        """``fact``: the match fact, where it has been written already."""

        def derive(name: str) -> DataFrame:
            s = star
            return {
                "dim_calendar": lambda: model.dim_calendar(snap["match_feed"]),
                "dim_teams": lambda: model.dim_teams(snap["team_feed"]),
                "dim_round": lambda: model.dim_round(snap["match_feed"] if fact is None else fact),
                "fact_matches": lambda: model.fact_matches(snap["match_feed"]) if fact is None else fact,
                "fact_team_matches": lambda: model.fact_team_matches(s.fact_matches),
                "agg_team_month": lambda: model.agg_team_month(s.fact_team_matches),
                "matches_mapped_direct": lambda: model.matches_mapped_direct(
                    snap["match_feed"], snap["alias_feed"], snap["team_feed"]
                ),
                "matches_mapped": lambda: model.matches_mapped(s.fact_matches, snap["alias_feed"], s.dim_teams),
            }[name]()

        star = cls(derive)
        return star

    @classmethod
    def from_feeds_once(cls, spark: SparkSession, root: str) -> "StarSchema":
        """Reads the matches feed once, to write the match fact; all else derives from it."""
        snap = catalog.Snapshot(spark, root)
        path = catalog.scratch(spark, "fact_matches")
        model.fact_matches(snap["match_feed"]).write.option("compression", sinks.COMPRESSION).parquet(path)
        return cls.from_feeds(snap, fact=spark.read.parquet(path))

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "StarSchema":
        return cls(lambda name: spark.read.parquet(posixpath.join(folder, name)))


def build_star_schema(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the three dimensions, both facts, the team-month aggregate and both mapped
    match sets. The match fact and dimensions come first; the datasets built on them
    read their written files, so every dataset derives from the same snapshot. Each feed
    is read once, into a copy of the columns in use that goes when all is written."""
    snap = catalog.CopiedSnapshot(spark, root, {"match_feed": records.CONTENT})
    out = target or _dir(spark, root, "model")
    derived = StarSchema.from_feeds(snap)
    written = StarSchema.from_folder(spark, out)
    counts = _write_all(
        spark,
        out,
        [
            ("fact_matches", lambda: derived.fact_matches),
            ("dim_calendar", lambda: model.dim_calendar(written.fact_matches)),
            ("dim_teams", lambda: derived.dim_teams),
            ("dim_round", lambda: model.dim_round(written.fact_matches)),
            ("fact_team_matches", lambda: model.fact_team_matches(written.fact_matches)),
            ("agg_team_month", lambda: model.agg_team_month(written.fact_team_matches)),
            ("matches_mapped_direct", lambda: derived.matches_mapped_direct),
            ("matches_mapped", lambda: model.matches_mapped(written.fact_matches, snap["alias_feed"], written.dim_teams)),
        ],
    )
    for path in snap.paths:
        sinks.remove_own_folder(spark, path)
    return counts


REPORT_NAMES = (
    "report_round_result_cube", "report_points_subtotals", "report_monthly_pivot", "report_home_away",
    "report_standings", "report_running_totals", "report_goal_distribution",
)


def write_reports(spark: SparkSession, star: StarSchema, out: str) -> DataFrame:
    """Write the seven analytical reports of a star schema under ``out``."""
    return _write_all(
        spark,
        out,
        [
            ("report_round_result_cube", lambda: reports.round_result_cube(star.fact_matches, star.dim_round)),
            ("report_points_subtotals", lambda: reports.points_subtotals(star.agg_team_month)),
            ("report_monthly_pivot", lambda: reports.monthly_points(star.fact_team_matches)),
            ("report_home_away", lambda: reports.venue_split(star.fact_team_matches)),
            ("report_standings", lambda: reports.standings(star.fact_team_matches)),
            ("report_running_totals", lambda: reports.season_progress(star.fact_team_matches)),
            ("report_goal_distribution", lambda: reports.goal_distribution(reports.team_home_goal_totals(star.matches_mapped))),
        ],
    )


def refresh_analytic_reports(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Run the seven analytical reports over one snapshot of the feeds and write each."""
    star = StarSchema.from_feeds_once(spark, root)
    with shuffles.fine_parts(spark):
        return write_reports(spark, star, target or _dir(spark, root, "reports"))


DASHBOARD_NAMES = ("report_matches_grid", "report_team_matches_grid", "report_points_by_team", "report_goals_by_month")


def write_dashboard(spark: SparkSession, star: StarSchema, out: str) -> DataFrame:
    """Write the two grids and the two chart series of a star schema under ``out``."""
    return _write_all(
        spark,
        out,
        [
            ("report_matches_grid", lambda: reports.matches_grid(star.matches_mapped)),
            ("report_team_matches_grid", lambda: reports.team_matches_grid(star.fact_team_matches)),
            ("report_points_by_team", lambda: reports.points_by_team(star.fact_team_matches)),
            ("report_goals_by_month", lambda: reports.goals_by_month(star.agg_team_month)),
        ],
    )


def publish_dashboard_datasets(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the two grids and the two chart series of the dashboard."""
    star = StarSchema.from_feeds_once(spark, root)
    return write_dashboard(spark, star, target or _dir(spark, root, "dashboard"))


# ---------------------------------------------------------------- publishing


def _all_columns(df: DataFrame):
    return [F.col(c).asc_nulls_first() for c in df.columns]


def _publish(df: DataFrame, order, target: str) -> DataFrame:
    pages = paging.json_pages(df, order)
    return sinks.replace_table(pages, target).select("page_no", "doc")


PUBLIC_ALIASES = {
    "fact_matches": "fb_fact_matches",
    "fact_team_matches": "fb_fact_team_matches",
    "matches_mapped": "fb_matches_mapped",
    "agg_team_month": "fb_agg_team_month",
}


def write_model_view_pages(spark: SparkSession, star: StarSchema, out: str) -> DataFrame:
    """Page each published dataset separately (rows ordered by all columns, NULL
    first) and write the pages under one folder per public alias."""
    pages = None
    for name, alias in PUBLIC_ALIASES.items():
        df = getattr(star, name)
        p = paging.json_pages(df, _all_columns(df)).select(F.lit(alias).alias("dataset"), "page_no", "doc")
        pages = p if pages is None else pages.unionByName(p)
    sinks.replace_table(pages, out, partition_by=("dataset",))
    return spark.read.parquet(out).select("dataset", "page_no", "doc")


def publish_model_views(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The four published model datasets under their public aliases, as paged JSON in a
    folder split by dataset."""
    star = StarSchema.from_feeds_once(spark, root)
    return write_model_view_pages(spark, star, target or _dir(spark, root, "published", "model_views"))


def matches_collection(star: StarSchema, target: str) -> DataFrame:
    mapped = star.matches_mapped
    return _publish(mapped, _all_columns(mapped), target)


def team_month_collection(star: StarSchema, target: str) -> DataFrame:
    order = [F.col(c).asc_nulls_first() for c in ("team_name", "year_val", "month_val")]
    return _publish(star.agg_team_month, order, target)


def standings_collection(star: StarSchema, target: str) -> DataFrame:
    table = reports.standings_rank(star.fact_team_matches)
    return _publish(table, runs.standings_page_order(), target)


def publish_matches_collection(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every mapped match, scheduled ones included, as paged JSON documents."""
    star = StarSchema.from_feeds(catalog.Snapshot(spark, root))
    with shuffles.fine_parts(spark):
        return matches_collection(star, target or _dir(spark, root, "published", "matches"))


def publish_team_month_collection(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every row of the team-month aggregate as paged JSON documents."""
    star = StarSchema.from_feeds(catalog.Snapshot(spark, root))
    return team_month_collection(star, target or _dir(spark, root, "published", "team_month"))


def publish_standings_collection(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The ranked league table as paged JSON documents."""
    star = StarSchema.from_feeds(catalog.Snapshot(spark, root))
    return standings_collection(star, target or _dir(spark, root, "published", "team_standings"))


def write_release(star: StarSchema, target: str) -> DataFrame:
    """Publish every collection of a star schema as one release at ``target``.

    All pages are written as one table and committed at once, so a reader of
    ``merge.read_version(spark, target)`` finds the last release or the new one, each whole.
    Datasets that two collections share are paged once. Returns (collection, page_count,
    row_count), counted from what was written."""

    def pages(df: DataFrame, order, collections: tuple[str, ...]) -> DataFrame:
        found = paging.json_pages(df, order)
        return found.select(F.explode(F.array(*map(F.lit, collections))).alias("collection"), "page_no", "doc")

    spark = star.fact_matches.sparkSession
    with shuffles.fine_parts(spark):
        table = reports.standings_rank(star.fact_team_matches)
        parts = [
            pages(star.fact_matches, _all_columns(star.fact_matches), ("fb_fact_matches",)),
            pages(star.fact_team_matches, _all_columns(star.fact_team_matches), ("fb_fact_team_matches",)),
            pages(star.matches_mapped, _all_columns(star.matches_mapped), ("fb_matches_mapped", "matches")),
            pages(star.agg_team_month, _all_columns(star.agg_team_month), ("fb_agg_team_month", "team-month")),
            pages(table, runs.standings_page_order(), ("team-standings",)),
        ]
        written = merge.write_version(reduce(DataFrame.unionByName, parts), target)
    names = spark.createDataFrame([(name,) for name in RELEASED], "collection string")
    items = F.get_json_object("doc", "$.count").cast("long")
    counts = written.groupBy("collection").agg(F.count(F.lit(1)).alias("page_count"), F.sum(items).alias("row_count"))
    return names.join(counts, "collection", "left").na.fill(0, ["page_count", "row_count"])


RELEASED = (*PUBLIC_ALIASES.values(), "matches", "team-month", "team-standings")


def publish_release(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish all collections together, from one reading of the feeds, at a place that stays
    the same from run to run."""
    return write_release(StarSchema.from_feeds_once(spark, root), target or _dir(spark, root, "release"))


# ---------------------------------------------------------------- SQL access

VIEW_ORDER = (
    "match_feed", "team_feed", "alias_feed", "player_feed",
    "dim_calendar", "dim_teams", "dim_round", "fact_matches", "fact_team_matches", "agg_team_month",
    "matches_mapped_direct", "matches_mapped",
)


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register the feeds and model datasets as temporary views, in dependency order
    (feeds, dimensions and facts, then the mapped sets); the four published datasets
    also under their public aliases. Returns the registered names in order."""
    snap = catalog.Snapshot(spark, root)
    for feed in ("match_feed", "team_feed", "alias_feed", "player_feed"):
        snap[feed].createOrReplaceTempView(feed)
    t = spark.table
    built = {
        "dim_calendar": lambda: model.dim_calendar(t("match_feed")),
        "dim_teams": lambda: model.dim_teams(t("team_feed")),
        "dim_round": lambda: model.dim_round(t("match_feed")),
        "fact_matches": lambda: model.fact_matches(t("match_feed")),
        "fact_team_matches": lambda: model.fact_team_matches(t("fact_matches")),
        "agg_team_month": lambda: model.agg_team_month(t("fact_team_matches")),
        "matches_mapped_direct": lambda: model.matches_mapped_direct(t("match_feed"), t("alias_feed"), t("team_feed")),
        "matches_mapped": lambda: model.matches_mapped(t("fact_matches"), t("alias_feed"), t("dim_teams")),
    }
    names = []
    for name in VIEW_ORDER:
        if name in built:
            built[name]().createOrReplaceTempView(name)
        names.append(name)
        if name in PUBLIC_ALIASES:
            t(name).createOrReplaceTempView(PUBLIC_ALIASES[name])
            names.append(PUBLIC_ALIASES[name])
    return names


def register_model_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the views, then count each one's rows through SQL:
    (position, view_name, row_count)."""
    names = register_views(spark, root)
    selects = [
        f"SELECT {i} AS position, '{name}' AS view_name, count(*) AS row_count FROM `{name}`"
        for i, name in enumerate(names, start=1)
    ]
    return spark.sql("\nUNION ALL\n".join(selects))


# ---------------------------------------------------------------- streams


def stream_matches_feed(spark: SparkSession, root: str) -> DataFrame:
    """Run the document stream until the landed documents are consumed; return the
    landed match records. A rerun resumes from the checkpoint and adds nothing twice."""
    base = _dir(spark, root, "streams", "matches_feed")
    query = streams.land_match_documents(
        spark, streams.table_glob(root, "feed_documents"), posixpath.join(base, "table"), posixpath.join(base, "_checkpoint")
    )
    query.awaitTermination()
    return spark.read.parquet(posixpath.join(base, "table")).select(
        "doc_id", "pos", "round", "date", "time", "team1", "team2", "score"
    )


def stream_team_month_totals(spark: SparkSession, root: str) -> DataFrame:
    """Run the team-month stream over the matches feed; return the result table."""
    base = _dir(spark, root, "streams", "team_month")
    query = streams.team_month_totals(
        spark, streams.table_glob(root, "match_feed"), posixpath.join(base, "table"), posixpath.join(base, "_checkpoint")
    )
    query.awaitTermination()
    return merge.read_version(spark, posixpath.join(base, "table")).select(
        "team_name", "year_val", "month_val", "matches_played", "goals_for", "goals_against", "points"
    )


def stream_standings_rank(spark: SparkSession, root: str) -> DataFrame:
    """Run the standings stream over the matches feed; return the ranked table."""
    base = _dir(spark, root, "streams", "standings")
    query = streams.standings_rank(
        spark,
        streams.table_glob(root, "match_feed"),
        posixpath.join(base, "totals"),
        posixpath.join(base, "table"),
        posixpath.join(base, "_checkpoint"),
    )
    query.awaitTermination()
    return merge.read_version(spark, posixpath.join(base, "table")).select("team_name", "total_points", "goal_diff", "rank_pos")


def stream_season_standings(spark: SparkSession, root: str) -> DataFrame:
    """Run the per-season standings stream over the matches feed; return the table."""
    base = _dir(spark, root, "streams", "season_standings")
    query = streams.season_standings(
        spark,
        streams.table_glob(root, "match_feed"),
        posixpath.join(base, "totals"),
        posixpath.join(base, "table"),
        posixpath.join(base, "_checkpoint"),
    )
    query.awaitTermination()
    return merge.read_version(spark, posixpath.join(base, "table")).select(*reports.SEASON_COLUMNS)


def stream_current_standings(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream of current standings over the matches feed; return the league table."""
    base = _dir(spark, root, "streams", "current_standings")
    table = posixpath.join(base, "table")
    aliases, dims = catalog.read_table(spark, root, "alias_feed"), runs.dim_teams(spark, root)
    source = streams.table_glob(root, "match_feed")
    streams.current_standings(spark, source, posixpath.join(base, "totals"), table, posixpath.join(base, "_checkpoint"), aliases, dims).awaitTermination()
    return merge.read_version(spark, table).select("team_name", "matches_played", "total_points", "goal_diff", "rank_pos")


# ---------------------------------------------------------------- nightly refresh


def _marker(run_dir: str, step: str) -> str:
    return posixpath.join(run_dir, "_steps", step)


LAST_STEP = "publish"


def default_run_id(spark: SparkSession, root: str, now: dt.datetime | None = None) -> str:
    """Today's UTC date, so a failed run is resumed by the next call of the day; once
    that run has finished its last step, the date and time, so a new call makes a new
    run over the feeds landed since."""
    now = now or dt.datetime.now(dt.UTC)
    day = now.strftime("%Y-%m-%d")
    if sinks.exists(spark, _marker(_dir(spark, root, "nightly", day), LAST_STEP)):
        return now.strftime("%Y-%m-%dT%H%M%S")
    return day


def nightly_refresh(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Land all feeds, audit and load sources, rebuild the star schema, rerun reports
    and republish collections at their fixed place (see ``publish_release``).

    Reports and publications read the star schema that the run has written, not the
    raw feeds. After each step a marker is written under the run's folder; a rerun of
    an unfinished ``run_id`` skips finished steps and resumes at the first unfinished
    one (see ``default_run_id`` for the default). Returns (step, dataset, row_count)
    over everything the run has written.
    """
    run_id = run_id or default_run_id(spark, root)
    run_dir = _dir(spark, root, "nightly", run_id)
    base = catalog.warehouse(spark, root)
    model_dir = posixpath.join(run_dir, "model")
    dashboard = posixpath.join(run_dir, "dashboard")

    def star() -> StarSchema:
        return StarSchema.from_folder(spark, model_dir)

    def counts(paths: dict[str, str]) -> dict[str, str]:
        return paths

    feeds_dir = posixpath.join(base, "feeds")
    steps: list[tuple[str, Callable[[], object], dict[str, str]]] = [
        (
            "land_feeds",
            lambda: runs.fetch_feed_documents(spark, root),
            counts({"feed_documents": posixpath.join(base, "landing", "feed_documents")}),
        ),
        (
            "ingest_feeds",
            lambda: [
                runs.ingest_teams_feed(spark, root), runs.ingest_players_feed(spark, root),
                runs.ingest_alias_feed(spark, root), runs.ingest_matches_feed(spark, root),
                runs.ingest_teams_by_path(spark, root), runs.ingest_players_by_path(spark, root),
                runs.ingest_alias_csv(spark, root), runs.feed_document_quarantine(spark, root),
            ],
            counts({n: posixpath.join(feeds_dir, n) for n in (
                "teams_feed", "players_feed", "alias_feed", "matches_feed", "teams_by_path", "players_by_path", "alias_csv")}),
        ),
        (
            "load_sources",
            lambda: [runs.load_team_table(spark, root), runs.load_match_table(spark, root), runs.merge_match_records(spark, root)],
            counts({
                "team_table": posixpath.join(base, "tables", "team_table"),
                "match_table": posixpath.join(base, "tables", "match_table"),
                "match_records": posixpath.join(base, "state", "match_records"),
            }),
        ),
        (
            "build_star_schema",
            lambda: build_star_schema(spark, root, model_dir).collect(),
            counts({n: posixpath.join(model_dir, n) for n in MODEL_NAMES}),
        ),
        (
            "refresh_reports",
            lambda: write_reports(spark, star(), posixpath.join(run_dir, "reports")).collect(),
            counts({n: posixpath.join(run_dir, "reports", n) for n in REPORT_NAMES}),
        ),
        (
            LAST_STEP,
            lambda: [
                write_dashboard(spark, star(), dashboard).collect(),
                sinks.replace_table(write_release(star(), _dir(spark, root, "release")), posixpath.join(run_dir, "release")),
            ],
            counts({"release": posixpath.join(run_dir, "release")} | {n: posixpath.join(dashboard, n) for n in DASHBOARD_NAMES}),
        ),
    ]
    summaries = []
    for name, run, outputs in steps:
        marker = _marker(run_dir, name)
        finished = sinks.exists(spark, marker) and all(sinks.exists(spark, p) for p in outputs.values())
        if not finished:
            with shuffles.short_lived_files(spark):
                run()
            done = spark.createDataFrame(
                [(name, dt.datetime.now(dt.UTC).replace(tzinfo=None))], "step string, finished_at timestamp_ntz"
            )
            done.write.mode("overwrite").parquet(marker)
        summaries.append(sinks.row_counts(spark, outputs).select(F.lit(name).alias("step"), "dataset", "row_count"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out
