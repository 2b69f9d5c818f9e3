"""Declared schemas of every input and landed table.

Schemas are fixed and declared on read, never inferred, so a malformed document can
only null a field, not change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

SCORE = T.StructType(
    [
        T.StructField("ht", T.ArrayType(T.IntegerType())),
        T.StructField("ft", T.ArrayType(T.IntegerType())),
    ]
)

# Records of the four JSON feeds, field names as the feeds write them.
TEAM_RECORD = T.StructType(
    [
        T.StructField("teamApiId", T.LongType()),
        T.StructField("teamFifaApiId", T.LongType()),
        T.StructField("teamLongName", T.StringType()),
        T.StructField("teamShortName", T.StringType()),
    ]
)
PLAYER_RECORD = T.StructType(
    [
        T.StructField("playerApiId", T.LongType()),
        T.StructField("playerFifaApiId", T.LongType()),
        T.StructField("playerName", T.StringType()),
        T.StructField("birthday", T.StringType()),
        T.StructField("height", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
    ]
)
ALIAS_RECORD = T.StructType(
    [
        T.StructField("sourceName", T.StringType()),
        T.StructField("canonicalName", T.StringType()),
    ]
)
MATCH_RECORD = T.StructType(
    [
        T.StructField("round", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("team1", T.StringType()),
        T.StructField("team2", T.StringType()),
        T.StructField("score", SCORE),
    ]
)

# Landed tables.
FEED_DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("uri", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)
MATCH_FEED = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        *MATCH_RECORD.fields,
    ]
)
TEAM_FEED = TEAM_RECORD
ALIAS_FEED = ALIAS_RECORD
PLAYER_FEED = PLAYER_RECORD
ALIAS_CSV_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Relational exports (team and flat match tables).
TEAM_TABLE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("team_api_id", T.LongType()),
        T.StructField("team_fifa_api_id", T.LongType()),
        T.StructField("team_long_name", T.StringType()),
        T.StructField("team_short_name", T.StringType()),
    ]
)
MATCH_TABLE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("match_api_id", T.LongType()),
        T.StructField("season", T.StringType()),
        T.StructField("stage", T.LongType()),
        T.StructField("match_date", T.TimestampNTZType()),
        T.StructField("home_team_id", T.LongType()),
        T.StructField("away_team_id", T.LongType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("home_team_goal", T.LongType()),
        T.StructField("away_team_goal", T.LongType()),
        T.StructField("result", T.StringType()),
    ]
)

# Declared column lengths of the relational tables (VARCHAR(n)).
TEAM_TABLE_LENGTHS = {"team_long_name": 150, "team_short_name": 50}
MATCH_TABLE_LENGTHS = {"season": 20, "home_team": 150, "away_team": 150, "result": 20}

# Declared lengths of the alias CSV fields.
ALIAS_CSV_FIELD_LENGTH = 100

TABLES = {
    "feed_documents": FEED_DOCUMENTS,
    "match_feed": MATCH_FEED,
    "team_feed": TEAM_FEED,
    "alias_feed": ALIAS_FEED,
    "player_feed": PLAYER_FEED,
    "alias_csv_lines": ALIAS_CSV_LINES,
    "team_table": TEAM_TABLE,
    "match_table": MATCH_TABLE,
}
