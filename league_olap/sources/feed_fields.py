"""Inventory of the fields that feed documents really hold.

The readers of a feed declare the fields they want and skip all others without a word. Listing
what occurs shows fields that were renamed, changed their type or are new.

A field's path is its names from the record down, joined by dots, with ``[]`` for the items of an
array. Bodies that aren't one JSON value give nothing, nor do elements that aren't objects. A key that
an object repeats counts with each of its values.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from league_olap.operators.modules import ship_modules
from league_olap.sources import by_path, feeds


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


#: Reads objects as tuples of (name, value), and numbers only as far as their kind.
_DECODER = json.JSONDecoder(object_pairs_hook=tuple, parse_int=lambda _: 0, parse_float=lambda _: 0.5, parse_constant=_no_constant)
_JSON_TYPES = {str: "string", int: "integer", float: "decimal", bool: "boolean", type(None): "null", tuple: "object", list: "array"}


def record_fields(record: tuple) -> set[tuple[str, str]]:
    """(path, JSON type) of all that stands in one record."""
    found, ahead = set(), [(name, value) for name, value in record]
    while ahead:
        path, value = ahead.pop()
        found.add((path, _JSON_TYPES[type(value)]))
        if isinstance(value, tuple):
            ahead += [(f"{path}.{name}", inner) for name, inner in value]
        elif isinstance(value, list):
            ahead += [(f"{path}[]", item) for item in value]
    return found


def document_fields(body: str | None) -> Counter:
    """In how many records of a document each (path, JSON type) occurs."""
    try:
        value = _DECODER.decode(body or "")
    except (ValueError, RecursionError):
        return Counter()
    records = value if isinstance(value, list) else [value]
    return Counter(field for record in records if isinstance(record, tuple) for field in record_fields(record))


def declared_paths() -> dict[str, list[str]]:
    """The paths that the reader of each feed looks at, those on the way to others included."""

    def paths(kind: T.DataType, path: str) -> Iterator[str]:
        if path:
            yield path
        if isinstance(kind, T.StructType):
            for f in kind.fields:
                yield from paths(f.dataType, f"{path}.{f.name}" if path else f.name)
        elif isinstance(kind, T.ArrayType):
            yield from paths(kind.elementType, f"{path}[]")

    by_schema = {feed: list(paths(record, "")) for feed, record in feeds.FEED_RECORDS.items()}
    shredded = {"teams_path": by_path.TEAM_PATHS, "players_path": by_path.PLAYER_PATHS}
    return by_schema | {feed: [c.path.removeprefix("$.") for c in columns] for feed, columns in shredded.items()}


def field_inventory(docs: DataFrame) -> DataFrame:
    """(feed, path, json_type, records, documents, first_seen, last_seen, declared) of landed
    documents. Each document is read in one task, and sends one row for each of its fields."""
    source = docs.select("feed", "fetched_at", "body")
    schema = T.StructType([*source.drop("body").schema, *T._parse_datatype_string("path string, json_type string, n long")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, body in enumerate(batch.column(2)):
                fields = document_fields(body.as_py())
                rows += [i] * len(fields)
                # A lone surrogate, which JSON can escape in a name, has no UTF-8 form.
                found += [(path.encode("utf-8", "replace").decode("utf-8"), kind, n) for (path, kind), n in fields.items()]
            of_document = [c.take(pa.array(rows, pa.int64())) for c in batch.columns[:2]]
            of_field = [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.string(), pa.string(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*of_document, *of_field], names=schema.fieldNames())

    ship_modules(docs.sparkSession.sparkContext)
    declared = F.create_map(*(F.lit(x) for item in declared_paths().items() for x in item))
    return (
        source.mapInArrow(count, schema)
        .groupBy("feed", "path", "json_type")
        .agg(
            F.sum("n").alias("records"), F.count(F.lit(1)).alias("documents"),
            F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("declared", F.coalesce(F.array_contains(F.try_element_at(declared, F.col("feed")), F.col("path")), F.lit(False)))
    )
