"""General operators against brute-force versions on small inputs with odd rows."""

from __future__ import annotations

import json
import pathlib
import random

import pytest
from pyspark.sql import functions as F

from league_olap import catalog
from league_olap.operators import merge, ordinal, shuffles, sinks
from league_olap.operators.ordinal import rank_columns, with_ordinal
from tests.conftest import as_rows


def scored_rows(n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        name = rnd.choice([None, "Ab", "ab", "Zed", "Éa", "b", f"T{i % 7}"])
        pts = rnd.choice([0, 1, 3, 3, 4, None])
        gd = rnd.choice([None, -2, 0, 0, 1, 5])
        rows.append((name, pts, gd, i))
    return rows


def brute_ranks(rows):
    """rank, dense rank and row number by pts desc, gd desc NULL last, name asc NULL first."""

    def key(r):
        name, pts, gd, _ = r
        return (
            (1, 0) if pts is None else (0, -pts),
            (1, 0) if gd is None else (0, -gd),
            (0, "") if name is None else (1, name.encode("utf-8")),
        )

    ordered = sorted(rows, key=key)
    out = {}
    rank = dense = 0
    prev = object()
    for i, r in enumerate(ordered, start=1):
        tie = key(r)[:2]
        if tie != prev:
            rank, dense, prev = i, dense + 1, tie
        out[r[3]] = (rank, dense, i)
    return out


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_rank_columns_match_brute_force(spark, partitions):
    rows = scored_rows(300, seed=partitions)
    df = spark.createDataFrame(rows, "name string, pts int, gd int, id int").repartition(partitions)
    ranked = rank_columns(
        df,
        ["pts", "gd"],
        [F.col("pts").desc_nulls_last(), F.col("gd").desc_nulls_last()],
        [F.col("name").asc_nulls_first(), F.col("id").asc()],
        rank="r",
        dense_rank="d",
        row_number="n",
        num_partitions=partitions + 1,
    )
    got = {r.id: (r.r, r.d, r.n) for r in ranked.collect()}
    expected = brute_ranks(rows)
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in expected.items()}
    assert sorted(v[2] for v in got.values()) == list(range(1, len(rows) + 1))


def test_ordinal_is_dense_and_ordered(spark):
    rows = [(i % 5, None if i % 11 == 0 else i % 3) for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(7)
    out = with_ordinal(df, [F.col("a").asc(), F.col("b").asc_nulls_first()], "o", total="t", num_partitions=4).collect()
    assert sorted(r.o for r in out) == list(range(1, 201))
    assert {r.t for r in out} == {200}
    by_o = sorted(out, key=lambda r: r.o)
    keys = [(r.a, -1 if r.b is None else r.b) for r in by_o]
    assert keys == sorted(keys)


def test_ordinal_spreads_a_hot_group_of_copies(spark, monkeypatch):
    monkeypatch.setattr(ordinal, "_BLOCK_ROWS", 7)
    hot = [(1, "same", 2.5)] * 400
    tied = [(1, f"other{i}", None) for i in range(100)]
    rest = [(i % 4, None if i % 9 == 0 else f"r{i % 13}", float(i % 3)) for i in range(150)]
    rows = hot + tied + rest
    df = spark.createDataFrame(rows, "k int, s string, x double").repartition(5)
    out = with_ordinal(df, [F.col("k").asc()], "o", total="t", num_partitions=6).collect()
    assert sorted(r.o for r in out) == list(range(1, len(rows) + 1))
    assert {r.t for r in out} == {len(rows)}
    assert [r.k for r in sorted(out, key=lambda r: r.o)] == sorted(r[0] for r in rows)
    assert sorted((r.k, r.s or "", r.x if r.x is not None else -1.0) for r in out) == sorted(
        (k, s or "", x if x is not None else -1.0) for k, s, x in rows
    )
    spread = ordinal.spread_copies(df, 6)
    assert spread.count() == len(rows)
    assert spread.select("s", "x", "_h", "_copy").distinct().count() == len(rows)
    sizes = (
        spread.repartitionByRange(6, "k", "_h", "_copy")
        .groupBy(F.spark_partition_id().alias("p"))
        .count()
        .collect()
    )
    assert max(r["count"] for r in sizes) < len(hot)


def test_spread_copies_do_not_depend_on_the_split(spark, monkeypatch):
    monkeypatch.setattr(ordinal, "_BLOCK_ROWS", 5)
    rnd = random.Random(11)
    rows = [(rnd.randint(0, 3), rnd.choice(["a", "b", None])) for _ in range(300)]
    df = spark.createDataFrame(rows, "k int, s string")
    results = []
    for parts in (1, 4, 9):
        spread = ordinal.spread_copies(df.repartition(parts), 5)
        results.append(sorted(as_rows(spread.select("k", "s", "_h", "_copy").collect()), key=str))
    assert results[0] == results[1] == results[2]
    assert len(set(results[0])) == len(rows)


def test_ordinal_with_map_columns(spark):
    rows = [
        (1, {"a": 1}, ([{"x": 2}],)),
        (1, {"a": 1}, ([{"x": 2}],)),
        (2, None, None),
        (0, {"b": 2}, ([],)),
    ]
    df = spark.createDataFrame(rows, "k int, m map<string,int>, s struct<l: array<map<string,int>>>")
    out = with_ordinal(df, [F.col("k").asc()], "o", num_partitions=3).collect()
    assert [r.k for r in sorted(out, key=lambda r: r.o)] == [0, 1, 1, 2]
    assert sorted(r.o for r in out) == [1, 2, 3, 4]


def brute_running(rows):
    by_team = {}
    for r in rows:
        by_team.setdefault(r[0], []).append(r)
    out = []
    for team, rs in by_team.items():
        rs.sort(key=lambda r: tuple((0, 0) if v is None else (1, v) for v in r[1:]))
        pts = 0
        goals = None
        for r in rs:
            pts += r[2]
            if r[3] is not None:
                goals = (goals or 0) + r[3]
            out.append((team, r[1], r[2], r[3], pts, goals))
    return out


def test_latest_by_key_any_split_any_order(spark, tmp_path):
    rows = [
        ("r1", 1, 0, "a"), ("r1", 2, 0, "b"), ("r1", 2, 0, "b"), ("r2", 1, 1, None),
        ("r2", 1, 2, "late"), ("r3", 5, 0, None), ("r3", 4, 9, "older"),
    ]
    schema = "record_id string, doc_id int, pos int, v string"
    expected = {("r1", 2, 0, "b"), ("r2", 1, 2, "late"), ("r3", 5, 0, None)}
    once = merge.latest_by_key(spark.createDataFrame(rows, schema), "record_id", ["doc_id", "pos"])
    assert set(as_rows(once.collect())) == expected
    for seed in (1, 2):
        rnd = random.Random(seed)
        shuffled = rows[:]
        rnd.shuffle(shuffled)
        target = str(tmp_path / f"t{seed}")
        for batch in (shuffled[:3], shuffled[3:5], shuffled[5:], shuffled):
            state = merge.upsert(
                spark, spark.createDataFrame(batch, schema), target, "record_id", ["doc_id", "pos"], buckets=4
            )
        assert set(as_rows(state.collect())) == expected
        assert state.count() == 3


def test_large_jobs_start_with_many_parts(spark):
    def parts():
        return spark.range(9).repartitionByRange("id")._jdf.queryExecution().executedPlan().toString()

    with shuffles.fine_parts(spark):
        assert f", {shuffles.PARTS})" in parts()
    assert f", {shuffles.PARTS})" not in parts()


def test_latest_by_key_sorts_each_row_once(spark):
    df = spark.range(100).selectExpr("CAST(id % 90 AS STRING) AS key", "id AS at", "'x' AS v")
    plan = merge.latest_by_key(df, "key", ["at"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and plan.count("Exchange ") == 1


def test_upsert_rewrites_only_touched_buckets(spark, tmp_path):
    schema = "record_id string, doc_id int, pos int, v string"
    target = str(tmp_path / "state")
    first = [(f"r{i}", 1, i, "old") for i in range(40)]
    merge.upsert(spark, spark.createDataFrame(first, schema), target, "record_id", ["doc_id", "pos"], buckets=8)
    folders = sorted(p.name for p in (tmp_path / "state").iterdir() if p.name.startswith(merge.BUCKET_PREFIX))
    assert len(folders) > 2
    before = {f: sorted(x.name for x in (tmp_path / "state" / f).iterdir()) for f in folders}
    update = spark.createDataFrame([("r3", 2, 0, "new")], schema)
    touched = update.select(F.pmod(F.xxhash64("record_id"), F.lit(8)).alias("b")).first().b
    state = merge.upsert(spark, update, target, "record_id", ["doc_id", "pos"], buckets=8)
    after = {f: sorted(x.name for x in (tmp_path / "state" / f).iterdir()) for f in folders}
    changed = [f for f in folders if before[f] != after[f]]
    assert changed == [f"{merge.BUCKET_PREFIX}8={touched}"]
    rows = {r.record_id: (r.doc_id, r.v) for r in state.collect()}
    assert len(rows) == 40 and rows["r3"] == (2, "new") and rows["r4"] == (1, "old")
    # A later call asking for another count follows the table's layout.
    merge.upsert(spark, update, target, "record_id", ["doc_id", "pos"], buckets=2)
    assert merge.bucket_count(spark.read.parquet(target)) == 8
    assert spark.read.parquet(target).count() == 40


def test_upsert_into_a_table_written_without_buckets(spark, tmp_path):
    schema = "record_id string, doc_id int, pos int, v string"
    target = str(tmp_path / "plain")
    spark.createDataFrame([("a", 1, 0, "x"), ("b", 1, 1, "y")], schema).write.parquet(target)
    batch = spark.createDataFrame([("b", 2, 0, "z"), ("c", 2, 1, None)], schema)
    state = merge.upsert(spark, batch, target, "record_id", ["doc_id", "pos"])
    assert merge.bucket_count(spark.read.parquet(target)) == merge._default_buckets(spark)
    expected = [("a", 1, 0, "x"), ("b", 2, 0, "z"), ("c", 2, 1, None)]
    assert sorted(as_rows(state.collect()), key=str) == sorted(expected, key=str)


def test_failed_swap_keeps_the_merged_copy(spark):
    staging = catalog.scratch(spark, "swap-test")
    spark.createDataFrame([(1,)], "x int").write.parquet(staging)

    def failing_write():
        raise RuntimeError("commit failed")

    with pytest.raises(RuntimeError) as failure:
        merge._swap_in(spark, staging, failing_write)
    assert any(staging in note for note in failure.value.__notes__)
    assert sinks.exists(spark, staging)
    merge._swap_in(spark, staging, lambda: None)
    assert not sinks.exists(spark, staging)


def test_a_new_state_is_written_bucket_by_bucket(spark, tmp_path):
    target = tmp_path / "state"
    target.mkdir()
    (target / "_temporary").mkdir()  # left by a first write that failed
    df = spark.range(3000).selectExpr("concat('r', id % 2000) AS record_id", "id AS doc_id").repartition(8)
    state = merge.upsert(spark, df, str(target), "record_id", ["doc_id"])
    assert sorted(r.doc_id for r in state.collect()) == list(range(1000, 3000))
    folders = [f for f in target.iterdir() if f.is_dir() and f.name[0] not in "_."]
    assert len(folders) == merge._default_buckets(spark)
    assert all(len(list(f.glob("*.parquet"))) == 1 for f in folders)
