"""Turning a two-party row into one row per party in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mirror(df: DataFrame, sides: Sequence[Sequence[Column]], keep: Sequence[str] = ()) -> DataFrame:
    """UNION ALL of one projection per side, without scanning ``df`` once per side.

    Each element of ``sides`` is a list of aliased columns with the same names and
    types; ``keep`` lists columns copied to every side. Spark expands the array of
    structs inline, inside the same stage as the scan.
    """
    structs = [F.struct(*side) for side in sides]
    return df.select(*keep, F.inline(F.array(*structs)))
