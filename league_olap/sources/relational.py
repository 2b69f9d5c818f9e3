"""Typed scans of relational tables, from Parquet exports or over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_parquet_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet export with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Scan a database table over JDBC, split into ``num_partitions`` range queries on
    ``partition_column``, then cast to the declared schema."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    raw = reader.load()
    lower = {c.lower(): c for c in raw.columns}
    return raw.select(*[F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])
