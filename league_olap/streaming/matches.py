"""Incremental jobs over the matches feed.

* ``land_match_documents``: parse matches-feed documents as they land and append their
  records to a table. The file sink's commit log and the checkpoint make every
  document's rows appear exactly once, across stops and restarts.
* ``team_month_totals``, ``standings_rank`` and ``season_standings``: streaming
  aggregations in update mode.
  Each micro-batch's changed groups replace their rows in a result table, whose versions
  are committed whole (read them with ``merge.read_version``), so the table
  always equals the batch aggregate over everything read so far. No watermark is set:
  late deliveries are never dropped, and the state holds one entry per team-month (or
  per team), which grows with the league, not with the number of matches.
* ``current_standings``: a league table in which corrections take back earlier results. Its
  state holds the latest delivery of each match record, for groups of records.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from league_olap import schemas
from league_olap.operators import merge
from league_olap.operators.modules import ship_modules
from league_olap.operators.ordinal import rank_columns
from league_olap.plans import model, records, reports
from league_olap.sources import feeds


def _reader(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def land_match_documents(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that appends the match records of landed documents to
    ``target``. ``source`` is the landing folder (or glob) of feed documents; files are
    taken in arrival order, as many as there are unless a limit is given."""
    docs = _reader(spark, source, schemas.FEED_DOCUMENTS, max_files_per_trigger)
    records = feeds.feed_records(docs, "matches")
    writer = (
        records.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


TEAM_MONTH_KEYS = ["team_name", "year_val", "month_val"]


def _keep_current(totals_target: str, keys: list[str], ranked_target: str | None = None, rank=None):
    """Sink that replaces the changed groups in the totals, and ranks all of them anew.
    The batch is kept while it is used, so that its state is worked out once."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        current = merge.replace_keys(batch, totals_target, keys)
        if rank is not None:
            merge.write_version(rank(current), ranked_target)
        batch.unpersist()

    return write


def team_month_totals(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps team-month totals of played matches in ``target``."""
    matches = _reader(spark, source, schemas.MATCH_FEED, max_files_per_trigger)
    totals = model.agg_team_month(model.fact_team_matches(model.fact_matches(matches)))
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_keep_current(target, TEAM_MONTH_KEYS))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _rank_teams(totals: DataFrame) -> DataFrame:
    ranked = rank_columns(totals, reports.TABLE_KEYS, reports.table_order(), [F.col("team_name").asc_nulls_first()], rank="rank_pos")
    return ranked.select("team_name", "total_points", "goal_diff", "rank_pos")


def standings_rank(
    spark: SparkSession,
    source: str,
    totals_target: str,
    ranked_target: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps the published league table in ``ranked_target``.

    Points and goal sums per team are maintained incrementally; the gap rank depends on
    every team, so it is recomputed (in parallel) from the small totals table after each
    micro-batch.
    """
    matches = _reader(spark, source, schemas.MATCH_FEED, max_files_per_trigger)
    played = model.played(model.fact_team_matches(model.fact_matches(matches)))
    totals = played.groupBy("team_name").agg(
        F.sum("points").cast("long").alias("total_points"),
        (F.sum("goals_for").cast("long") - F.sum("goals_against").cast("long")).alias("goal_diff"),
    )
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_keep_current(totals_target, ["team_name"], ranked_target, _rank_teams))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


SEASON_KEYS = ["season", "team_name"]


def season_standings(
    spark: SparkSession,
    source: str,
    totals_target: str,
    ranked_target: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps the per-season league table in ``ranked_target``.

    Totals per season and team are maintained incrementally (a late delivery updates
    its own season); the ranks inside each season are recomputed from the small totals
    table after each micro-batch.
    """
    matches = _reader(spark, source, schemas.MATCH_FEED, max_files_per_trigger)
    totals = reports.season_totals(model.fact_team_matches(model.fact_matches(matches)))
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_keep_current(totals_target, SEASON_KEYS, ranked_target, reports.rank_in_season))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


_DELIVERY = ["fetched", "doc_id", "pos"]
_RECORD = ["record_id", *_DELIVERY, "team1", "team2", "home", "away"]
_SUMS = ["matches_played", "total_points", "goal_diff"]
_CHANGE = "team_name string, matches_played long, total_points long, goal_diff long"

# Records share their state in this many groups, so that Python is called for each group, not for each match.
RECORD_GROUPS = 1024


def _sides(results: pd.DataFrame, sign: int) -> list[pd.DataFrame]:
    """What results add to their teams, or take from them; nothing without both goals (-1)."""
    full = results[(results["home"] >= 0) & (results["away"] >= 0)]
    sides = []
    for team, own, other in (("team1", full["home"], full["away"]), ("team2", full["away"], full["home"])):
        points = 3 * (own > other) + (own == other)
        sides.append(pd.DataFrame({"team_name": full[team], "matches_played": sign, "total_points": sign * points, "goal_diff": sign * (own - other)}))
    return sides


def _latest(deliveries: pd.DataFrame) -> pd.DataFrame:
    return deliveries.sort_values(_DELIVERY, kind="stable").drop_duplicates("record_id", keep="last")


def _changed_results(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The state of a group is the latest delivery of each of its match records. A later one takes back
    what the one before had added to either team; earlier ones and copies change nothing."""
    arrived = _latest(pd.concat([_latest(part[_RECORD]) for part in parts]))
    if state.exists:
        before = pa.ipc.open_stream(state.get[0]).read_pandas()
        # Of equal deliveries the one in the state stays.
        known = pd.concat([arrived.assign(new=True), before.assign(new=False)], ignore_index=True)
        latest = _latest(known)
        added = latest[latest["new"]]
        taken = before[before["record_id"].isin(added["record_id"])]
        latest = latest[_RECORD]
    else:
        latest = added = arrived
        taken = arrived.iloc[:0]
    if len(added):
        table = pa.Table.from_pandas(latest, schema=_STATE, preserve_index=False)
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, _STATE, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(table)
        state.update((out.getvalue().to_pybytes(),))
        changes = pd.concat(_sides(taken, -1) + _sides(added, 1)).groupby("team_name", dropna=False, as_index=False)[_SUMS].sum()
        yield changes[changes[_SUMS].any(axis=1)].astype({"team_name": object}).replace({"team_name": {np.nan: None}})


_STATE = pa.schema(
    [("record_id", pa.string()), ("fetched", pa.int64()), ("doc_id", pa.int64()), ("pos", pa.int32()),
     ("team1", pa.string()), ("team2", pa.string()), ("home", pa.int32()), ("away", pa.int32())]
)


def current_standings(
    spark: SparkSession,
    source: str,
    totals_target: str,
    ranked_target: str,
    checkpoint: str,
    aliases: DataFrame,
    dims: DataFrame,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps a league table in which each match record counts once, with
    its latest delivery, whatever the order in which deliveries arrive.

    The changes of a batch are added to totals per raw team name, which remember the batch: one that
    is repeated after a stop isn't added twice. Names are resolved in those few totals only."""
    ft = F.col("score.ft")
    goals = [F.when(F.get(ft, 0).isNotNull() & F.get(ft, 1).isNotNull(), F.get(ft, i)).otherwise(-1) for i in (0, 1)]
    # A missing mark of a delivery counts as the earliest.
    fetched = F.unix_micros(F.col("fetched_at").cast("timestamp"))
    delivery = [F.coalesce(c, F.lit(least).cast(kind)).alias(name) for name, c, least, kind in (
        ("fetched", fetched, -(1 << 63), "long"), ("doc_id", F.col("doc_id"), -(1 << 63), "long"), ("pos", F.col("pos"), -(1 << 31), "int"))]
    deliveries = _reader(spark, source, schemas.MATCH_FEED, max_files_per_trigger).select(
        F.pmod(F.xxhash64("record_id"), F.lit(RECORD_GROUPS)).alias("record_group"),
        "record_id", *delivery, "team1", "team2", goals[0].alias("home"), goals[1].alias("away"),
    )
    ship_modules(spark.sparkContext)
    changes = deliveries.groupBy("record_group").applyInPandasWithState(_changed_results, _CHANGE, "latest binary", "update", GroupStateTimeout.NoTimeout)

    def summed(df: DataFrame) -> DataFrame:
        return df.groupBy("team_name").agg(*(F.sum(c).alias(c) for c in _SUMS))

    def write(batch: DataFrame, epoch_id: int) -> None:
        totals = merge.read_version(batch.sparkSession, totals_target)
        if totals is not None and not totals.where(F.col("epoch") >= epoch_id).isEmpty():
            batch.write.format("noop").mode("overwrite").save()  # the state still has to move on
        else:
            known = batch if totals is None else totals.drop("epoch").unionByName(batch)
            totals = merge.write_version(summed(known).withColumn("epoch", F.lit(epoch_id)), totals_target)
        table = summed(records.with_club_names(totals.drop("epoch"), ["team_name"], aliases, dims)).where("matches_played > 0")
        ranked = rank_columns(table, reports.TABLE_KEYS, reports.table_order(), [F.col("team_name").asc_nulls_first()], rank="rank_pos")
        merge.write_version(ranked, ranked_target)

    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def table_glob(root: str, name: str) -> str:
    """Stream source naming one table file of a store (the file source needs a glob or a
    folder, not a single file path)."""
    return posixpath.join(root.rstrip("/"), f"{name}[.]parquet")
