"""Global numbering and ranking without sending every row through one task.

A window with an ORDER BY and no PARTITION BY runs in a single task. Here the rows are
range-partitioned on the sort key instead, numbered inside each partition, and shifted
by the row counts of the partitions before them. Only the per-partition counts (one
row per partition, a bound we choose) are combined in one place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from league_olap.operators.modules import ship_modules

# Copies of one row are regenerated in blocks of at most this many rows per task.
_BLOCK_ROWS = 1 << 20


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _has_map(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return True
    if isinstance(dtype, T.ArrayType):
        return _has_map(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(_has_map(f.dataType) for f in dtype.fields)
    return False


def _hashable(df: DataFrame) -> list[Column]:
    """The columns of ``df`` in a form ``xxhash64`` accepts: a MAP column hashes as its
    entry array, and a column holding maps deeper inside as its JSON text."""
    out = []
    for field in df.schema.fields:
        col = F.col(field.name)
        if isinstance(field.dataType, T.MapType) and not _has_map(field.dataType.valueType):
            col = F.map_entries(col)
        elif _has_map(field.dataType):
            col = F.to_json(F.struct(col))
        out.append(col)
    return out


def spread_copies(df: DataFrame, num_partitions: int) -> DataFrame:
    """Add ``_h`` and ``_copy`` so that (``_h``, ``_copy``) tells every row apart from the
    other rows it equals in all columns.

    Exact copies are counted first (an aggregation that Spark combines map-side), so a
    row repeated a billion times travels as one counted row. It is then regenerated in
    blocks of at most ``_BLOCK_ROWS`` rows, and the blocks are hash-partitioned, so no
    task regenerates more than a block of one row. The result is deterministic: a retried
    task produces the same rows with the same tiebreaks. NaN and -0.0 in floating-point
    columns come back normalized, as Spark groups them.
    """
    cols = df.columns
    row_hash = F.xxhash64(*_hashable(df))
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    single = counted.where(F.col("_copies") == 1).select(*cols, F.lit(0).cast("long").alias("_copy"))
    last_block = F.expr(f"(_copies - 1) div {_BLOCK_ROWS}")
    blocks = (
        counted.where(F.col("_copies") > 1)
        .withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), last_block)))
        .repartition(num_partitions, row_hash, F.col("_block"))
    )
    first = F.col("_block") * _BLOCK_ROWS
    last = F.least(F.col("_copies"), first + _BLOCK_ROWS) - 1
    copies = blocks.select(*cols, F.explode(F.sequence(first, last)).alias("_copy"))
    return single.unionByName(copies).withColumn("_h", row_hash)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of rows as one compressed value, with the number of rows before it in the partition."""
    before = 0
    for batch in batches:
        if not len(batch):
            continue
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_batch(batch)
        packed = pa.array([out.getvalue().to_pybytes()], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array([before], pa.int64()), pa.array([len(batch)], pa.int64()), packed], names=["before", "size", "packed"])
        before += len(batch)


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, pa.RecordBatch]]:
    """The rows of each pack made by ``ordered_packs``, with the pack's other columns."""
    for batch in batches:
        packs = batch.column("packed")
        for place, packed in zip(batch.drop_columns(["packed"]).to_pylist(), packs, strict=True):
            with pa.ipc.open_stream(packed.as_buffer()) as reader:
                for rows in reader:
                    yield place, rows


def ordered_packs(df: DataFrame, order: Sequence[Column], num_partitions: int | None = None, *, spread_ties: bool = True, values: Sequence[Column] | None = None) -> DataFrame:
    """The rows of ``df`` in ``order``, in compressed packs that know their place.

    Columns: ``offset`` (rows in all partitions before), ``rows`` (in this one), ``total``, ``before``
    (rows before the pack in its partition), ``size`` and ``packed``. Packs hold ``values``, worked
    out once after sorting, or else the columns of ``df``. See ``with_ordinal`` for the rest."""
    keys = list(order)
    if spread_ties:
        source = spread_copies(df, _partitions(df, num_partitions))
        keys += [F.col("_h"), F.col("_copy")]
    else:
        source = df.withColumn("_from", F.spark_partition_id())
        keys.append(F.col("_from"))
    ship_modules(df.sparkSession.sparkContext)
    # Without a number, Spark joins small parts.
    ranged = source.repartitionByRange(num_partitions, *keys) if num_partitions else source.repartitionByRange(*keys)
    packs = (
        ranged
        .sortWithinPartitions(*keys)
        .select(*(values or df.columns))
        .mapInArrow(_pack, "before long, size long, packed binary")
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    counts = packs.groupBy("_part").agg(F.sum("size").alias("rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        "rows",
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"),
        F.sum("rows").over(Window.partitionBy()).alias("total"),
    )
    return packs.join(F.broadcast(offsets), "_part").select("offset", "rows", "total", "before", "size", "packed")


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of packs with their number and the row count."""
    for place, rows in unpacked(batches):
        first = place["offset"] + place["before"] + 1
        numbers = [pa.array(np.arange(first, first + len(rows))), pa.array(np.full(len(rows), place["total"]))]
        yield pa.RecordBatch.from_arrays([*rows.columns, *numbers], names=[*rows.schema.names, "_ordinal", "_total"])


def with_ordinal(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "ordinal",
    *,
    total: str | None = None,
    num_partitions: int | None = None,
    spread_ties: bool = True,
) -> DataFrame:
    """Add ``name`` = 1..N following ``order`` (rows tied on ``order`` get consecutive
    numbers in no fixed order). With ``total``, also add the row count N.

    Range partitioning sends rows with equal sort keys to one partition, so by default
    the sort key is extended by a tiebreak unique to each row (see ``spread_copies``)
    and a hot group of tied rows or copies is split over many partitions. That takes an
    aggregation of all rows. With ``spread_ties=False``, the partition that a row comes from
    is its tiebreak, which costs nothing and keeps together only ties that already were;
    the numbers are right either way.

    The range-partitioned rows are checkpointed to the shared checkpoint folder, so the
    counting pass and the numbering pass see the same partition boundaries, and a lost
    executor does not renumber anything. Spark writes checkpoints uncompressed, so the
    rows are packed first, which takes a fraction of the disk.
    """
    packs = ordered_packs(df, order, num_partitions, spread_ties=spread_ties)
    schema = T.StructType([*df.schema.fields, T.StructField("_ordinal", T.LongType()), T.StructField("_total", T.LongType())])
    out = packs.mapInArrow(_numbered, schema)
    added = [F.col("_ordinal").alias(name)] + ([F.col("_total").alias(total)] if total else [])
    return out.select(*df.columns, *added)


def rank_columns(
    df: DataFrame,
    tie_keys: Sequence[str],
    order: Sequence[Column],
    tiebreak: Sequence[Column] = (),
    *,
    rank: str | None = "rank_pos",
    dense_rank: str | None = None,
    row_number: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """RANK, DENSE_RANK and ROW_NUMBER over the whole DataFrame, computed in parallel.

    ``tie_keys`` are the columns that ``order`` sorts on; rows equal in them (NULLs
    equal) tie. ``tiebreak`` extends ``order`` for the row number.

    rank = 1 + rows strictly ahead = the smallest row number of the tie group;
    dense rank = position of the tie group among distinct groups.
    """
    numbered = with_ordinal(df, [*order, *tiebreak], "_rn", num_partitions=num_partitions)
    groups = numbered.groupBy(*tie_keys).agg(F.min("_rn").alias("_rank"))
    if dense_rank:
        groups = with_ordinal(groups, order, "_dense", num_partitions=num_partitions, spread_ties=False)
    cond = [numbered[k].eqNullSafe(groups[k]) for k in tie_keys]
    joined = numbered.join(groups, cond, "inner").select(
        numbered["*"], *[c for c in ("_rank", "_dense") if c in groups.columns]
    )
    cols = [F.col(c) for c in df.columns]
    if rank:
        cols.append(F.col("_rank").cast("int").alias(rank))
    if dense_rank:
        cols.append(F.col("_dense").cast("int").alias(dense_rank))
    if row_number:
        cols.append(F.col("_rn").cast("int").alias(row_number))
    return joined.select(*cols)
