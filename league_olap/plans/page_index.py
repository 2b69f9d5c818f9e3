"""Matches in date order, cut into pages that can be read one by one.

The matches are written in order, PAGES_PER_FILE pages to a file, in a folder that carries the
file's number. A directory tells what each page begins and ends with. To get a page, Spark opens
its file only.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from league_olap.operators import shuffles, sinks
from league_olap.operators.ordinal import ordered_packs, unpacked
from league_olap.operators.paging import PAGE_SIZE

PAGES_PER_FILE = 4000
ORDER = ["match_date", "record_id"]


def _rows_of_file(rows_per_file: int):
    """Unpacks those rows of each pack that belong to its file, with their place, page and file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, rows in unpacked(batches):
            start = place["file_no"] * rows_per_file
            places = np.arange(max(place["first"], start), min(place["first"] + len(rows), start + rows_per_file))
            own = rows.slice(int(places[0]) - place["first"], len(places))
            added = [pa.array(places), pa.array((places // PAGE_SIZE + 1).astype(np.int32)), pa.array(np.full(len(places), place["file_no"], np.int32))]
            yield pa.RecordBatch.from_arrays([*own.columns, *added], names=[*own.schema.names, "_nth", "page_no", "file_no"])

    return run


def write_pages(matches: DataFrame, folder: str) -> DataFrame:
    """Write ``matches`` (each record once) and their directory under ``folder``; return the directory.

    Once in order, matches travel to their file in compressed packs; a pack at the border of two goes to both."""
    order = [F.col(c).asc_nulls_first() for c in ORDER]
    rows_per_file = PAGES_PER_FILE * PAGE_SIZE
    packs = ordered_packs(matches, order, spread_ties=False).withColumn("first", F.col("offset") + F.col("before"))
    files = F.expr(f"sequence(first DIV {rows_per_file}, (first + size - 1) DIV {rows_per_file})")
    # By its packed size, Spark would put too much into one task.
    total = packs.agg(F.max("total")).first()[0] or 1
    parts = min(shuffles.PARTS, -(-total // rows_per_file))
    dealt = packs.select("first", "packed", F.explode(files).alias("file_no")).repartition(parts, "file_no")
    added = [T.StructField("_nth", T.LongType()), T.StructField("page_no", T.IntegerType()), T.StructField("file_no", T.IntegerType())]
    paged = dealt.mapInArrow(_rows_of_file(rows_per_file), T.StructType([*matches.schema.fields, *added]))
    laid_out = paged.sortWithinPartitions("file_no", "_nth").drop("_nth")
    written = sinks.replace_table(laid_out, posixpath.join(folder, "matches"), partition_by=("file_no",))
    place = F.struct(*ORDER)
    borders = written.groupBy("page_no").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("row_count"))
    directory = borders.select(
        "page_no", F.col("first.match_date").alias("first_date"), F.col("first.record_id").alias("first_record"),
        F.col("last.match_date").alias("last_date"), F.col("last.record_id").alias("last_record"), "row_count",
    )
    return sinks.replace_table(directory.repartitionByRange("page_no").sortWithinPartitions("page_no"), posixpath.join(folder, "directory"))


def read_page(spark: SparkSession, folder: str, page_no: int) -> DataFrame:
    """The matches of one page, in order."""
    pages = spark.read.parquet(posixpath.join(folder, "matches"))
    return pages.where((F.col("file_no") == (page_no - 1) // PAGES_PER_FILE) & (F.col("page_no") == page_no)).drop("file_no").orderBy(*(F.col(c).asc_nulls_first() for c in ORDER))


def page_after(spark: SparkSession, folder: str, match_date: dt.date | None, record_id: str) -> int | None:
    """Number of the page with the first match after the given one, which need not exist."""
    day = F.lit(match_date).cast("date")
    later = F.col("last_date").isNotNull() if match_date is None else F.col("last_date") > day
    behind = later | (F.col("last_date").eqNullSafe(day) & (F.col("last_record") > record_id))
    return spark.read.parquet(posixpath.join(folder, "directory")).where(behind).agg(F.min("page_no")).first()[0]
