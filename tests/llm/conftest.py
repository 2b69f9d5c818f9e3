from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession



@pytest.fixture(scope="session")
def texts(spark: SparkSession):
    """Builds a table of documents; its further columns have names that operators use too."""

    def build(rows: list[tuple[int | None, str | None]], partitions: int = 3) -> DataFrame:
        wide = [(key, text, "x", 1, "y") for key, text in rows]
        return spark.createDataFrame(wide, "doc_id long, text string, row string, score int, ids string").repartition(partitions)

    return build
