"""Reading the store's tables and locating the shared folder for landed output.

Tables live as Parquet under a root folder, one ``<name>.parquet`` per table. They are
read with their declared schema. Output tables go under the folder that the cluster
names in ``spark.checkpoint.dir``, which must be shared storage that every executor
and the driver can reach.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from league_olap import schemas


def table_path(root: str, name: str) -> str:
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of the store with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


class Snapshot:
    """Each feed read once per run.

    Spark lists a Parquet table's files when the DataFrame is created and reuses that
    listing for every job built from it, so all datasets derived from one Snapshot see
    the same files even if new ones land meanwhile.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]


class CopiedSnapshot(Snapshot):
    """Copies each feed to the shared folder when it is first used. However many datasets derive
    from a feed, its source is read once. ``paths`` are the copies, for the caller to remove.
    ``columns`` names the columns to copy of a feed that isn't needed whole."""

    def __init__(self, spark: SparkSession, root: str, columns: Mapping[str, Sequence[str]] | None = None):
        super().__init__(spark, root)
        self.paths: list[str] = []
        self._columns = columns or {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            path = scratch(self.spark, name)
            super().__getitem__(name).select(*self._columns.get(name, "*")).write.parquet(path)
            self.paths.append(path)
            self._frames[name] = self.spark.read.parquet(path)
        return self._frames[name]


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder that all executors reach"
    )


def warehouse(spark: SparkSession, root: str) -> str:
    """Folder for tables landed from the store at ``root``.

    Output of different stores never mixes: the folder name carries a short digest of
    the store's path.
    """
    tag = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return posixpath.join(shared_dir(spark), "league_olap", tag)


def scratch(spark: SparkSession, label: str) -> str:
    """A new folder under the shared folder, unique to this call."""
    return posixpath.join(shared_dir(spark), "league_olap", "scratch", f"{label}-{uuid.uuid4().hex}")
