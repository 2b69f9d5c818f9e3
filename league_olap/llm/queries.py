"""One function for each text query over a store: (spark, root) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from league_olap.llm import (
    decontamination,
    language_id,
    line_runs,
    nearest,
    quality,
    ranked_search,
    recurrent_lm,
    repeated_bytes,
    sentencepiece_codec,
    simhash,
    toxicity,
    whitening,
)
from league_olap.llm.frames import fold, table


def piece_model() -> bytes:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return sentencepiece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def sentencepiece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to pieces and decoded again, as counts and digests."""
    return sentencepiece_codec.round_trip_digests(table(spark, root, "documents"), piece_model())


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    held_out = fold("doc_id", 4) == 2
    docs = table(spark, root, "documents")
    model = language_id.fit(docs.where(~held_out))
    found = language_id.identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    held_out = fold("doc_id", 4) == 2
    docs = table(spark, root, "documents")
    model = toxicity.fit(docs.where(~held_out), table(spark, root, "labels").where(~held_out))
    found = toxicity.score(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_line_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the runs of lines that stand earlier in the corpus."""
    left = line_runs.remove_repeated_runs(table(spark, root, "documents"))
    return left.select("row.doc_id", "text", "n_lines", "n_removed")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Where the documents repeat passages of the benchmark."""
    found = decontamination.find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return decontamination.summary(found)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it is in."""
    found = simhash.near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_byte_strings(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 200-byte strings that stand elsewhere too."""
    left = repeated_bytes.remove_repeated(table(spark, root, "documents"))
    removed = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    return left.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely a language model learned from four fifths of the documents finds each."""
    held_out = fold("doc_id", 5) == 1
    found = recurrent_lm.score(table(spark, root, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the good labels."""
    held_out = fold("doc_id", 5) == 0
    docs = table(spark, root, "documents")
    trusted = table(spark, root, "labels").where(~held_out & (F.col("quality") == 1))
    found = quality.score(docs, quality.fit(docs.where(~held_out), trusted))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector on the 32 strongest components of all, each scaled to variance one."""
    vectors = table(spark, root, "embeddings")
    model = whitening.fit(vectors, components=32)
    error = whitening.identity_error(vectors, model)
    found = whitening.whiten(vectors, model)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        F.expr("try_cast(deviation AS BIGINT)").alias("deviation"),
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    found = ranked_search.search(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select("item_id", "rank", "doc_id", "score")
