"""Diagnostics of team-name resolution, for alias maintenance.

The truth tables resolve each distinct raw name once, with the same lookups the
mapped match sets use, instead of resolving every match and de-duplicating: a raw
name resolves the same way in every match, and there are far fewer names than
matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from league_olap.functions import name_key, strip_suffix
from league_olap.operators.audit import repeated_keys
from league_olap.operators.chains import follow
from league_olap.operators.mirror import mirror
from league_olap.plans.model import mapped_team_key


def feed_names(matches: DataFrame) -> DataFrame:
    """Distinct non-NULL raw team names on either side of the feed."""
    names = mirror(matches, [[F.col("team1").alias("raw_name")], [F.col("team2").alias("raw_name")]])
    return names.where(F.col("raw_name").isNotNull()).distinct()


def resolve_mapped(names: DataFrame, aliases: DataFrame, dims: DataFrame) -> DataFrame:
    """Every (raw_name, team_api_id, team_long_name) combination the suffix-stripping
    resolver yields for each name, with multiplicity (one row per alias hit and
    dimension row; NULL team columns where a path reaches no team)."""
    al = aliases.select(name_key(F.col("sourceName")).alias("_akey"), F.col("canonicalName").alias("_canonical")).where(
        F.col("_akey").isNotNull()
    )
    dl = dims.select(
        F.col("team_name_norm").alias("_tkey"), F.col("teamApiId").alias("team_api_id"), F.col("teamLongName").alias("team_long_name")
    ).where(F.col("_tkey").isNotNull())
    hits = names.join(al, name_key(F.col("raw_name")) == F.col("_akey"), "left")
    teams = hits.join(dl, mapped_team_key(F.col("raw_name"), F.col("_canonical")) == F.col("_tkey"), "left")
    return teams.select("raw_name", "team_api_id", "team_long_name")


def resolve_direct(names: DataFrame, aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """Every (raw_name, canonical_name, team_api_id, team_long_name) combination the
    direct resolver yields for each name, with multiplicity."""
    al = aliases.select(name_key(F.col("sourceName")).alias("_akey"), F.col("canonicalName").alias("canonical_name")).where(
        F.col("_akey").isNotNull()
    )
    tl = teams.select(
        name_key(F.col("teamLongName")).alias("_tkey"),
        F.col("teamApiId").alias("team_api_id"),
        F.col("teamLongName").alias("team_long_name"),
    ).where(F.col("_tkey").isNotNull())
    hits = names.join(al, name_key(F.col("raw_name")) == F.col("_akey"), "left")
    target = name_key(F.coalesce(F.col("canonical_name"), F.col("raw_name")))
    out = hits.join(tl, target == F.col("_tkey"), "left")
    return out.select("raw_name", "canonical_name", "team_api_id", "team_long_name")


def team_names_mapped(matches: DataFrame, aliases: DataFrame, dims: DataFrame) -> DataFrame:
    """Truth table of the suffix-stripping resolver: each raw name with the team or
    teams it resolves to (one NULL row for a path that reaches none)."""
    return resolve_mapped(feed_names(matches), aliases, dims).distinct()


def team_names_direct(matches: DataFrame, aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """Truth table of the direct resolver: each raw name with its canonical name and
    team, without suffix stripping."""
    return resolve_direct(feed_names(matches), aliases, teams).distinct()


def name_appearances(matches: DataFrame) -> DataFrame:
    """(raw_name, appearances): uses of each exact name as team1 plus as team2."""
    names = mirror(matches, [[F.col("team1").alias("raw_name")], [F.col("team2").alias("raw_name")]])
    return names.where(F.col("raw_name").isNotNull()).groupBy("raw_name").agg(
        F.count(F.lit(1)).alias("appearances")
    )


def unresolved_names(matches: DataFrame, aliases: DataFrame, dims: DataFrame) -> DataFrame:
    """Raw names that the suffix-stripping resolver leaves without a team on some
    path, with how often the feed uses them."""
    counts = name_appearances(matches)
    resolved = resolve_mapped(counts.select("raw_name"), aliases, dims)
    unresolved = resolved.where(F.col("team_api_id").isNull()).select("raw_name").distinct()
    return counts.join(unresolved, "raw_name", "left_semi").select("raw_name", "appearances")


def fanout_matches(matches: DataFrame, aliases: DataFrame, dims: DataFrame) -> DataFrame:
    """Match records that the lookups multiply in the mapped matches, with the number
    of copies: the product over both sides of the rows each side's name resolves to."""
    copies = (
        resolve_mapped(feed_names(matches), aliases, dims)
        .groupBy("raw_name")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
    )
    home = copies.select(F.col("raw_name").alias("_h"), F.col("_copies").alias("_hc"))
    away = copies.select(F.col("raw_name").alias("_a"), F.col("_copies").alias("_ac"))
    m = matches.select("doc_id", "pos", "record_id", "team1", "team2")
    m = m.join(home, m["team1"] == home["_h"], "left").join(away, m["team2"] == away["_a"], "left")
    total = F.coalesce(F.col("_hc"), F.lit(1)) * F.coalesce(F.col("_ac"), F.lit(1))
    return (
        m.where(F.col("_hc").isNotNull() | F.col("_ac").isNotNull())
        .select(
            "doc_id", "pos", "record_id",
            F.col("team1").alias("home_team"), F.col("team2").alias("away_team"),
            total.cast("long").alias("copies"),
        )
        .dropDuplicates(["doc_id", "pos"])
    )


def alias_conflicts(aliases: DataFrame) -> DataFrame:
    """Alias source names that, ignoring case, point at more than one canonical name."""
    return (
        aliases.where(F.col("sourceName").isNotNull())
        .groupBy(name_key(F.col("sourceName")).alias("source_key"))
        .agg(
            F.count_distinct(name_key(F.col("canonicalName"))).alias("targets"),
            F.count(F.lit(1)).alias("alias_rows"),
        )
        .where(F.col("targets") >= 2)
        .select("source_key", F.col("targets").cast("long"), "alias_rows")
    )


def dangling_aliases(aliases: DataFrame, dims: DataFrame) -> DataFrame:
    """Aliases whose canonical name matches no team's normalized name."""
    keys = dims.select(F.col("team_name_norm").alias("_tkey")).where(F.col("_tkey").isNotNull()).distinct()
    rows = aliases.where(F.col("canonicalName").isNotNull())
    dangling = rows.join(keys, name_key(F.col("canonicalName")) == F.col("_tkey"), "left_anti")
    return dangling.groupBy("sourceName", "canonicalName").agg(F.count(F.lit(1)).alias("alias_rows"))


def name_variants(mapped: DataFrame) -> DataFrame:
    """Every raw spelling that resolves to each registered team, counted over the
    sides of the mapped matches."""
    sides = mirror(
        mapped,
        [
            [F.col("home_team_api_id").alias("team_api_id"), F.col("home_team").alias("raw_name")],
            [F.col("away_team_api_id").alias("team_api_id"), F.col("away_team").alias("raw_name")],
        ],
    )
    return (
        sides.where(F.col("team_api_id").isNotNull() & F.col("raw_name").isNotNull())
        .groupBy("team_api_id", "raw_name")
        .agg(F.count(F.lit(1)).alias("appearances"))
    )


def resolver_key_audit(aliases: DataFrame, dims: DataFrame) -> DataFrame:
    """Join keys of the alias lookup and of the team dimension held by several rows."""
    alias_keys = aliases.select(name_key(F.col("sourceName")).alias("k"))
    return repeated_keys(alias_keys, "k", "alias").unionByName(repeated_keys(dims, "team_name_norm", "dim_teams"))


def team_source_diff(team_feed: DataFrame, team_table: DataFrame) -> DataFrame:
    """Ids missing on one side, or with different sets of long names, between the teams
    feed and the team table."""
    empty = F.array().cast("array<string>")

    def names(df: DataFrame, id_col: str, name_col: str, label: str) -> DataFrame:
        return (
            df.where(F.col(id_col).isNotNull())
            .groupBy(F.col(id_col).alias("team_api_id"))
            .agg(F.sort_array(F.collect_set(name_col)).alias(f"{label}_names"))
            .withColumn(f"in_{label}", F.lit(True))
        )

    feed = names(team_feed, "teamApiId", "teamLongName", "feed")
    table = names(team_table, "team_api_id", "team_long_name", "table")
    both = feed.join(table, "team_api_id", "full_outer").select(
        "team_api_id",
        F.coalesce(F.col("in_feed"), F.lit(False)).alias("in_feed"),
        F.coalesce(F.col("in_table"), F.lit(False)).alias("in_table"),
        F.coalesce(F.col("feed_names"), empty).alias("feed_names"),
        F.coalesce(F.col("table_names"), empty).alias("table_names"),
    )
    return both.where((F.col("in_feed") != F.col("in_table")) | (F.col("feed_names") != F.col("table_names")))


def alias_table(pairs: DataFrame) -> DataFrame:
    """One row per alias with the final team name that its (sourceName, canonicalName) pairs
    lead to, through aliases of aliases.

    ``status`` is ``resolved`` for one final name, ``conflict`` for several and ``loop`` for none.
    Names compare as the resolvers compare them; pairs that lack a name or name themselves don't count."""
    keys = pairs.select(name_key("sourceName").alias("source"), name_key(strip_suffix("canonicalName")).alias("target"))
    found = follow(keys.where(F.col("source") != F.col("target")))
    status = F.when(F.col("ends") == 1, "resolved").when(F.col("ends") > 1, "conflict").otherwise("loop")
    return found.select(F.col("source").alias("source_key"), F.col("target").alias("canonical_key"), F.col("ends").alias("final_names"), status.alias("status"))
