"""Helpers that the text operators share: bounded Arrow chunks, measured broadcasts,
reliable checkpoints and stable hash folds."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from league_olap.catalog import scratch
from league_olap.operators.modules import ship_modules

#: Text bytes that one call of a kernel gets, unless a single text is longer.
CHUNK_BYTES = 1 << 18
#: Bytes up to which a measured side of a join is broadcast.
BROADCAST_BYTES = 16 << 20


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(root.rstrip("/"), f"{name}.parquet"))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and cut from its lineage.

    Where no folder is set (local sessions), one beside the session's warehouse is."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        shared = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(shared or posixpath.join(df.sparkSession.conf.get("spark.sql.warehouse.dir"), "checkpoints"))
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a new folder that all executors share, and read from there."""
    path = scratch(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def small_or_shuffled(df: DataFrame, row_bytes: int, rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast if its counted rows, at ``row_bytes`` each, stay within
    BROADCAST_BYTES; else unmarked, so that the join shuffles and adaptive execution
    splits its hot keys. Pass a checkpointed ``df``, as it is counted here."""
    rows = df.count() if rows is None else rows
    return F.broadcast(df) if rows * row_bytes <= BROADCAST_BYTES else df


def fold(key: str | Column, folds: int) -> Column:
    """Stable fold of a row: CRC-32 of the key as text, modulo ``folds``. Null keys: 0."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def hashed_sample(rows: DataFrame, share: float | Column) -> DataFrame:
    """About ``share`` of ``rows``, whatever their partitions, in an order that each run repeats.

    Rows are chosen by a hash of all their columns. So have a key among them: else copies of a
    text, or rows without one, come all together or not at all. Rows alike in all columns are one."""
    number = F.xxhash64(*rows.columns)
    return rows.where(F.pmod(number, F.lit(1 << 40)) < F.lit(1 << 40) * share).distinct().orderBy(number, *rows.columns)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z, and no other letters, in lower case. Null: empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(text, F.lit("")), upper, upper.lower())


def _sizes(column: pa.Array) -> list[int]:
    nested = pa.types.is_list(column.type)
    return pc.fill_null((pc.list_value_length if nested else pc.binary_length)(column), 0).to_pylist()


def _values(column: pa.Array) -> list:
    """The column as Python values. Lists of numbers go by way of numpy, which takes a tenth of the time."""
    if not pa.types.is_list(column.type) or not pa.types.is_primitive(column.type.value_type) or column.values.null_count:
        return column.to_pylist()
    numbers, edges = column.values.to_numpy(zero_copy_only=False), column.offsets.to_pylist()
    missing = column.is_null().to_pylist()
    return [None if none else numbers[a:b].tolist() for none, a, b in zip(missing, edges[:-1], edges[1:], strict=True)]


def map_column(
    df: DataFrame,
    column: str | tuple[str, ...],
    kernel: Callable[[], Callable[..., list[pa.Array]]],
    added: str,
    keep: tuple[str, ...],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """The ``keep`` columns of ``df`` with columns computed from ``column``, or several.

    ``kernel()`` is called once in each task; what it returns gets a list of values for
    each column, so many rows at a time that the first column stays within ``chunk_bytes``,
    and returns one Arrow array for each column of the schema string ``added``."""
    columns = (column,) if isinstance(column, str) else column
    ship_modules(df.sparkSession.sparkContext)
    source = df.select(*keep, *(F.col(c).alias(f"_value{i}") for i, c in enumerate(columns)))
    schema = T.StructType([*df.select(*keep).schema, *T._parse_datatype_string(added)])
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = kernel()
        for batch in batches:
            sizes = _sizes(batch.column(len(keep)))
            start, filled = 0, 0
            for i, size in enumerate([*sizes, 0]):
                if i > start and (filled + size > chunk_bytes or i == len(sizes)):
                    part = batch.slice(start, i - start)
                    cells = compute(*(_values(part.column(c)) for c in range(len(keep), part.num_columns)))
                    yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *cells], names=names)
                    start, filled = i, 0
                filled += size

    return source.mapInArrow(run, schema)
