"""Links followed to their ends, against walking them one by one."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame

from league_olap import schemas
from league_olap.operators import chains
from league_olap.plans import resolver


def walked(links: set[tuple[str, str]]) -> dict[str, tuple[str | None, int]]:
    onward: dict[str, set[str]] = {}
    for a, b in links:
        onward.setdefault(a, set()).add(b)
    out = {}
    for start in onward:
        seen, left = set(), [start]
        while left:
            at = left.pop()
            for b in onward.get(at, ()):
                if b not in seen:
                    seen.add(b)
                    left.append(b)
        ends = sorted(s for s in seen if s not in onward)
        out[start] = (ends[0] if len(ends) == 1 else None, len(ends))
    return out


def followed(spark, links) -> dict[str, tuple[str | None, int]]:
    rows = chains.follow(spark.createDataFrame(list(links), "source string, target string")).collect()
    assert len(rows) == len({r.source for r in rows})
    return {r.source: (r.target, r.ends) for r in rows}


def test_random_links(spark):
    for seed, nodes, share in ((1, 12, 0.9), (2, 25, 1.2), (3, 60, 1.0)):
        r = random.Random(seed)
        links = {(f"n{r.randrange(nodes)}", f"n{r.randrange(nodes)}") for _ in range(int(nodes * share))}
        links = {(a, b) for a, b in links if a != b}
        assert followed(spark, links) == walked(links)


def test_long_chain_loop_and_way_out(spark, monkeypatch):
    rounds = []
    checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, *a, **k: (rounds.append(1), checkpoint(df, *a, **k))[1])
    order = random.Random(5).sample(range(1000), 1000)
    chain = {(f"c{a}", f"c{b}") for a, b in zip(order, order[1:] + [1000], strict=True)}
    loop = {(f"l{i}", f"l{(i + 1) % 37}") for i in range(37)} | {("into", "l5")}
    way_out = {("w0", "w1"), ("w1", "w2"), ("w2", "w0"), ("w2", "out"), ("fork", "w0"), ("fork", "c7"), ("to fork", "fork")}
    got = followed(spark, chain | loop | way_out)
    assert got == walked(chain | loop | way_out)
    assert got["c3"] == ("c1000", 1) and got["l5"] == got["into"] == (None, 0) and got["w0"] == ("out", 1) and got["to fork"] == (None, 2)
    assert len(rounds) < 25  # ten doublings span the chain


def test_alias_table_reads_names_like_the_resolvers(spark):
    pairs = [
        ("Northers", "North Town FC"), ("northers", "NORTH TOWN"), ("The Old", "northers"), ("Wests", "West"), ("wests", "West End"),
        ("a", "B FC"), ("b", "A"), ("Same FC", "Same FC"), ("x", "X FC"), (None, "y"), ("z", None), (" Northers", "North Town FC FC"),
    ]
    got = {tuple(r) for r in resolver.alias_table(spark.createDataFrame(pairs, schemas.ALIAS_FEED)).collect()}
    assert got == {
        ("NORTHERS", "NORTH TOWN", 1, "resolved"), ("THE OLD", "NORTH TOWN", 1, "resolved"), ("WESTS", None, 2, "conflict"),
        ("A", None, 0, "loop"), ("B", None, 0, "loop"), ("SAME FC", "SAME", 1, "resolved"), (" NORTHERS", "NORTH TOWN FC", 1, "resolved"),
    }
    assert resolver.alias_table(spark.createDataFrame([], schemas.ALIAS_FEED)).count() == 0
