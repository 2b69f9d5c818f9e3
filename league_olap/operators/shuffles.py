"""How jobs over whole tables shuffle them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark writes up to this many parts as they come and sorts rows for more
# (spark.shuffle.sort.bypassMergeThreshold).
PARTS = 200

INITIAL_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
DROP_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _set(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


@contextmanager
def fine_parts(spark: SparkSession) -> Iterator[None]:
    """Shuffles that run within this start with many parts, of which Spark joins small ones. So a
    part of a large table still fits its task's memory and isn't sorted on disk."""
    parts = max(PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    with _set(spark, INITIAL_PARTS, str(parts)):
        yield


@contextmanager
def short_lived_files(spark: SparkSession) -> Iterator[None]:
    """What a query within this has shuffled leaves the disks when the query ends, not when the
    driver happens to collect garbage. For jobs of many queries, each of which writes its result."""
    with _set(spark, DROP_FILES, "true"):
        yield
