"""Following links to where they end, for chains of any length, branches and loops.

Most links form plain chains: their source has one target. There, every source remembers how
far it has come and takes over the walk of the one it has come to, so the distance doubles in
each round. Only sources with several targets need sets; these are joined with themselves,
which doubles their reach as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _walks(single: DataFrame) -> DataFrame:
    """(source, end, loops) for sources with one target each: the first node on the way that
    isn't such a source, or ``loops`` where there is none.

    ``least`` is the least node stepped on. Two stretches of a walk in a row that have the same
    least node have met it twice, so the walk loops; the stretches of a loop soon span it all."""
    walks = single.select("source", F.col("target").alias("end"), F.col("target").alias("least"), F.lit(False).alias("loops"), F.lit(True).alias("open")).checkpoint()
    while True:
        onward = walks.select(
            F.col("source").alias("_at"), F.col("end").alias("_end"), F.col("least").alias("_least"), F.col("loops").alias("_loops")
        )
        moving = walks.where("open").join(onward, F.col("end") == F.col("_at"), "left")
        loops = F.coalesce(F.col("_loops") | (F.col("_least") == F.col("least")), F.lit(False))
        moved = moving.select(
            "source", F.coalesce("_end", "end").alias("end"), F.least("least", "_least").alias("least"), loops.alias("loops"), (F.col("_at").isNotNull() & ~loops).alias("open")
        )
        walks = walks.where("NOT open").unionByName(moved).checkpoint()
        if walks.where("open").isEmpty():
            return walks.select("source", "end", "loops")


def _reach(steps: DataFrame) -> DataFrame:
    """(source, via): every node on the way from each source of (source, via), itself included."""
    nodes = steps.select("source").distinct()
    reach = nodes.select("source", F.col("source").alias("via")).union(steps).distinct().checkpoint()
    size = reach.count()
    while True:
        onward = reach.select(F.col("source").alias("_from"), F.col("via").alias("_to"))
        reach = reach.join(onward, F.col("via") == F.col("_from")).select("source", F.col("_to").alias("via")).distinct().checkpoint()
        before, size = size, reach.count()
        if size == before:
            return reach


def follow(links: DataFrame) -> DataFrame:
    """(source, target, ends) for every source of the links (source, target).

    ``ends`` counts the different ends that the links lead to, however far: targets that are no
    sources. ``target`` is the end if there is one only, else NULL. A link to oneself and NULLs
    must have been left out; copies of links don't matter."""
    known = links.select("source", "target").distinct().checkpoint()
    targets = known.groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.min("target").alias("target"))
    walks = _walks(targets.where("n = 1"))
    branching = targets.where("n > 1").select("source")

    on_the_way = walks.select(F.col("source").alias("_at"), F.col("end").alias("_end"), "loops")
    exits = (
        known.join(branching, "source", "left_semi")
        .join(on_the_way, F.col("target") == F.col("_at"), "left")
        .where(~F.coalesce("loops", F.lit(False)))
        .select("source", F.coalesce("_end", "target").alias("end"))
        .distinct()
    )
    branch = branching.select(F.col("source").alias("end"), F.lit(True).alias("branches"))
    exits = exits.join(branch, "end", "left").select("source", "end", F.col("branches").isNotNull().alias("branches")).checkpoint()
    reach = _reach(branching.select("source", F.col("source").alias("via")).union(exits.where("branches").select("source", F.col("end").alias("via"))))
    finals = exits.where("NOT branches").select(F.col("source").alias("via"), "end")
    found = reach.join(finals, "via").groupBy("source").agg(F.count_distinct("end").alias("ends"), F.min("end").alias("target"))
    forks = branching.join(found, "source", "left").select("source", "target", F.coalesce("ends", F.lit(0)).alias("ends")).checkpoint()

    fork = forks.select(F.col("source").alias("end"), F.col("target").alias("_target"), F.col("ends").alias("_ends"))
    plain = walks.join(fork, "end", "left").select(
        "source",
        F.when(F.col("_ends").isNull(), F.col("end")).otherwise(F.col("_target")).alias("target"),
        F.coalesce("_ends", F.lit(1)).alias("ends"),
        "loops",
    )
    every = plain.select("source", "target", F.when(F.col("loops"), 0).otherwise(F.col("ends")).alias("ends")).union(forks)
    return every.select("source", F.when(F.col("ends") == 1, F.col("target")).alias("target"), F.col("ends").cast("long").alias("ends"))
