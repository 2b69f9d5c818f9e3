"""The stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 120) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(["the", "ing", "wh", "ed", "or", "an", "st"], k=r.randint(1, 4))) for _ in range(words))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], SCHEMA)


def test_near_duplicates_stay_the_same_when_rows_are_split_anew(spark, tmp_path):
    texts = [(i, prose(i % 40)) for i in range(120)] + [(7, prose(7)), (7, prose(7)), (None, "")]
    documents(spark, texts).repartition(6).write.parquet(str(tmp_path / "docs"))
    old = {k: spark.conf.get(k, None) for k in ("spark.sql.files.minPartitionNum", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(str(tmp_path / "docs")), "")
        spark.conf.set("spark.sql.files.minPartitionNum", "64")
        spark.conf.set("spark.sql.files.openCostInBytes", "1073741824")
        rows = kept.collect()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert kept.columns == [f.split()[0] for f in SCHEMA.split(", ")]
    assert sorted(r.text for r in rows) == sorted({prose(i) for i in range(40)} | {""})


def test_repeated_lines_go_and_clean_documents_stay_as_they_are(spark):
    common = "\n".join(prose(i, 30) for i in (901, 902, 903))
    docs = documents(spark, [(1, prose(1) + "\n" + common), (2, common + "\n" + prose(2)), (3, prose(3)), (4, common), (5, None)])
    got = {r.doc_id: r for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert sum(common in (r.text or "") for r in got.values()) == 1
    assert got[3] == docs.where("doc_id = 3").first() and got[5].text is None
    assert got[2].text.strip() == prose(2) and got[2].n_chars == len(got[2].text)


@pytest.fixture
def benchmark(spark, tmp_path):
    spark.createDataFrame([(1, prose(500, 40)), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_documents_with_benchmark_passages_go(spark, benchmark):
    docs = documents(spark, [(1, prose(1)), (2, prose(2) + " " + prose(500, 40) + " end"), (3, None), (4, "")])
    assert sorted(r.doc_id for r in corpus_pipeline.drop_benchmark_passages(spark, docs, benchmark).collect()) == [1, 3, 4]


def test_whole_run_keeps_one_of_each_text(spark, benchmark, monkeypatch):
    removed = []
    monkeypatch.setattr(corpus_pipeline, "remove_own_folder", lambda spark, path: removed.append(path))
    texts = [(i, prose(i % 15)) for i in range(30)] + [(90, "123 --"), (91, prose(500, 40))]
    documents(spark, texts).write.parquet(f"{benchmark}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [s for s in corpus_pipeline.STAGES if s[0] != "pieces"])
    got = corpus_pipeline.run(spark, benchmark)
    assert sorted(r.text for r in got.select("text").collect()) == sorted(prose(i) for i in range(15))
    assert len(removed) == 3 and got.agg(F.count("*")).first()[0] == 15
