"""Clean a table of documents for training, stage by stage.

Each stage reads all that the one before has kept, written as Parquet under the cluster's
shared folder. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from league_olap.catalog import scratch
from league_olap.llm import decontamination, language_id, line_runs, queries, sentencepiece_codec, simhash
from league_olap.llm.frames import table
from league_olap.operators.sinks import remove_own_folder


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with any letter. Missing language labels are filled with the identified
    language; they stay missing where no document has a label to learn from."""
    model = language_id.fit(docs)
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = language_id.identify(rows, model, keep=("row",)).where("lettered")
    told = F.nullif("lang_pred", F.lit(language_id.UNDETERMINED))
    return found.select(*(F.coalesce("row.lang", told).alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without runs of lines that stand earlier; documents of which nothing is left go."""
    left = line_runs.remove_repeated_runs(docs).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    new = {"text": F.col("text"), "n_chars": F.coalesce(F.length("text").cast("long"), F.lit(0))}
    changed = F.col("n_removed") > 0
    return left.select(*(F.when(changed, new[c]).otherwise(F.col("row")[c]).alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near-duplicates.

    Rows are numbered, as keys may repeat, and written with their numbers: a second reading of
    ``docs`` could be split in another way and number them anew."""
    path = scratch(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("nth"), F.struct("*").alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = simhash.near_duplicates(rows.select("row.text", F.struct("row.doc_id", "nth").alias("place")), key="place")
    first = groups.where(F.col("place") == F.col("component_id")).select(F.col("place.nth").alias("nth"))
    return rows.join(first, "nth", "left_semi").select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = decontamination.find_passages(docs, table(spark, sf_dir, "benchmark"))
    return found.where(~F.exists("matches", lambda m: m["exact"])).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every text, and the bytes that each piece stands for."""
    return sentencepiece_codec.encode(docs, queries.piece_model())


STAGES = [
    ("language", keep_languages),
    ("line_runs", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a store. A stage's output goes once the next is written."""
    docs, before = table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = scratch(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        if before:
            remove_own_folder(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
