"""Latest-wins merges keyed by a record id, and upserts into a landed table."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from league_olap import catalog
from league_olap.operators import sinks


def latest_by_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row greatest in ``order`` (then in all other columns).

    Implemented as ``max`` over a struct that leads with the ordering columns. Rows are dealt
    out by key first: few keys have more than one row, so partial maxima would save little, and
    finding them sorts all rows once more, on disk where a task's part outgrows its memory. The
    maximum is taken while reading, so a key with many rows needs no more memory than others.
    Identical copies collapse; the result does not depend on how the input was split or ordered.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_best")
    merged = df.repartition(key).groupBy(key).agg(best)
    return merged.select(key, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(*df.columns)


VERSION, TURNS = "version-", ("a", "b")

# The state's partition column is named for its bucket count, so every later upsert
# finds the layout in the table itself.
BUCKET_PREFIX = "key_bucket_of_"
# Buckets by the hash with which Spark deals out keys: where there are as many as shuffle
# partitions, merged rows lie together by bucket already.
DEALT_PREFIX = "key_hash_of_"
BUCKET_HASH = {BUCKET_PREFIX: F.xxhash64, DEALT_PREFIX: F.hash}


def _bucket_column(table: DataFrame) -> str | None:
    return next((name for name in table.columns if name.startswith(tuple(BUCKET_HASH))), None)


def bucket_count(table: DataFrame) -> int | None:
    """The bucket count of a state table written by ``upsert``, or None."""
    name = _bucket_column(table)
    return int(name.rpartition("_")[2]) if name else None


def _default_buckets(spark: SparkSession) -> int:
    """``spark.sql.shuffle.partitions``, which a deployment sizes to its data."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def upsert(
    spark: SparkSession,
    batch: DataFrame,
    target: str,
    key: str,
    order: Sequence[str],
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Merge ``batch`` into the Parquet table at ``target``; the latest row per key wins.

    The table is partitioned by a bucket = hash of the key modulo the bucket count, so
    a batch rewrites only the buckets its keys fall in: the ids of the touched buckets
    (at most the bucket count) are collected, the current rows are read from those
    bucket folders only (partition pruning), merged with the batch, written to a new
    staging folder of this run (Spark cannot overwrite files it is reading), and then
    swapped in with a dynamic partition overwrite that replaces only those buckets. A new
    table has nothing to swap and is written at once.

    By default there are as many buckets as shuffle partitions, and merged rows lie together by
    bucket already. Otherwise they are rebalanced before writing, so that each bucket gets a few files.

    The bucket count is fixed when the table is created (``buckets``, else derived from
    ``spark.sql.shuffle.partitions``) and kept in the partition column's name
    (``key_hash_of_<n>``, or ``key_bucket_of_<n>`` where ``buckets`` was given); later calls follow the table's layout. A target written
    without buckets is merged whole and rewritten bucketed. Merging the same input again
    leaves the same rows. Returns the table without the bucket column.
    """
    columns = batch.columns
    found = spark.read.parquet(target) if sinks.holds_data(spark, target) else None
    existing = _bucket_column(found) if found is not None else None
    bucket = existing or (f"{BUCKET_PREFIX}{buckets}" if buckets else f"{DEALT_PREFIX}{_default_buckets(spark)}")
    prefix, n = next(p for p in BUCKET_HASH if bucket.startswith(p)), int(bucket.rpartition("_")[2])
    bucket_of = F.pmod(BUCKET_HASH[prefix](F.col(key)), F.lit(n)).cast("int")
    incoming = batch.withColumn(bucket, bucket_of)
    schema = incoming.schema
    overwrite = "dynamic"
    if found is None:
        combined = incoming
    elif existing is None:
        # A table written without buckets: merge all of it and rewrite it bucketed.
        combined = found.select(*columns).withColumn(bucket, bucket_of).unionByName(incoming)
        overwrite = "static"
    else:
        touched = [r[0] for r in incoming.select(bucket).distinct().collect()]
        current = spark.read.schema(schema).parquet(target).where(F.col(bucket).isin(touched))
        combined = current.unionByName(incoming)
    merged = latest_by_key(combined.drop(bucket), key, order).withColumn(bucket, bucket_of)
    if prefix != DEALT_PREFIX or n != _default_buckets(spark):
        merged = merged.hint("rebalance", bucket)
    writer = merged.write.mode("overwrite").option("compression", sinks.COMPRESSION).partitionBy(bucket)
    if found is None:
        writer.parquet(target)
        return spark.read.schema(schema).parquet(target).select(*columns)
    staging = catalog.scratch(spark, "upsert")
    writer.parquet(staging)
    _swap_in(
        spark,
        staging,
        lambda: (
            spark.read.schema(schema).parquet(staging)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", overwrite)
            .option("compression", sinks.COMPRESSION)
            .partitionBy(bucket)
            .parquet(target)
        ),
    )
    return spark.read.schema(schema).parquet(target).select(*columns)


def _swap_in(spark: SparkSession, staging: str, write: Callable[[], None]) -> None:
    """Run ``write`` (which copies ``staging`` over the target) and then remove the
    staging folder. If the write fails, the target may have lost the partitions it was
    replacing, so the staging folder is kept as the complete merged copy and its path is
    attached to the error."""
    try:
        write()
    except Exception as exc:
        exc.add_note(f"the merged rows are kept in {staging}")
        raise
    sinks.remove_own_folder(spark, staging)


def rewrite(df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the Parquet table at ``target`` by ``df``, which may read that table."""
    spark, staging = df.sparkSession, catalog.scratch(df.sparkSession, "rewrite")
    df.write.partitionBy(*partition_by).parquet(staging)
    # A static overwrite also removes partitions that are left without rows.
    _swap_in(
        spark,
        staging,
        lambda: (
            spark.read.schema(df.schema).parquet(staging)
            .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(target)
        ),
    )
    return spark.read.schema(df.schema).parquet(target).select(*df.columns)


def _committed(spark: SparkSession, target: str) -> list[str]:
    """Folders of finished versions, oldest first. Spark puts ``_SUCCESS`` into a folder when
    all its files are in place, so one that a stop cut short is not among them."""
    found = [(at, name) for name, at in sinks.folders(spark, target) if at is not None and name.startswith(VERSION)]
    return [name for _, name in sorted(found)]


def read_version(spark: SparkSession, target: str) -> DataFrame | None:
    """The table that was last committed under ``target``, or None."""
    committed = _committed(spark, target)
    return spark.read.parquet(posixpath.join(target, committed[-1])) if committed else None


def write_version(df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` as the new version of the table at ``target`` and return it.

    Versions take turns in two folders, so the one before stays whole until the next write
    and old ones don't pile up. One writer at a time."""
    spark = df.sparkSession
    newest = _committed(spark, target)[-1:]
    path = posixpath.join(target, next(VERSION + turn for turn in TURNS if VERSION + turn not in newest))
    df.write.mode("overwrite").option("compression", sinks.COMPRESSION).parquet(path)
    return spark.read.parquet(path)


def replace_keys(
    updates: DataFrame,
    target: str,
    keys: Sequence[str],
) -> DataFrame:
    """Commit a version of ``target`` in which ``updates`` replace the rows with the same
    ``keys`` (NULL keys match NULL keys): the sink of an update-mode stream. A batch that
    is repeated after a stop gives the same table."""
    current = read_version(updates.sparkSession, target)
    if current is None:
        return write_version(updates, target)
    cond = [current[k].eqNullSafe(updates[k]) for k in keys]
    return write_version(current.join(updates, cond, "left_anti").unionByName(updates), target)
