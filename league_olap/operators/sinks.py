"""Writing tables: replace-on-rerun targets and row counts of what was written."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tables are written once and read often; this takes about half the disk of Spark's default.
COMPRESSION = "zstd"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def holds_data(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at ``path``; a first write that failed leaves only hidden files."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and any(status.getPath().getName()[0] not in "_." for status in fs.listStatus(hpath))


def folders(spark: SparkSession, path: str) -> list[tuple[str, int | None]]:
    """(name, when Spark finished writing it, or None) of each folder in ``path``."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    inside = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found = [status.getPath() for status in fs.listStatus(hpath) if status.isDirectory()]
    marks = [(p.getName(), inside(p, "_SUCCESS")) for p in found]
    return [(name, fs.getFileStatus(mark).getModificationTime() if fs.exists(mark) else None) for name, mark in marks]


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    if not exists(spark, path):
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the caller created earlier in the same run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def replace_table(df: DataFrame, target: str, *, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as the Parquet table at ``target``, replacing earlier output, and
    return the written table."""
    writer = df.write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    # A partitioned table without rows has no file to read the schema from.
    reader = df.sparkSession.read.schema(df.schema) if partition_by else df.sparkSession.read
    return reader.parquet(target)


def row_counts(spark: SparkSession, written: Mapping[str, str]) -> DataFrame:
    """(dataset, row_count) for written tables (name -> path), counted from the files."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("dataset"), "row_count"
        )
        for name, path in written.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
