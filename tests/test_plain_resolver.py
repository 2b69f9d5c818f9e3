"""Team dimension, name resolution and its diagnostics against plain Python lookups."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from league_olap import catalog
from league_olap.plans import runs
from tests.conftest import store


class Plain:
    """The stored feeds, and what each raw name resolves to."""

    def __init__(self, spark, root):
        self.root = root
        rows = {n: [tuple(r) for r in catalog.read_table(spark, root, n).collect()] for n in ("team_feed", "alias_feed")}
        self.aliases = rows["alias_feed"]
        self.teams = {(*t, t[2] and t[2].removesuffix(" FC").upper()) for t in rows["team_feed"]}
        self.matches = {(m.doc_id, m.pos): m for m in catalog.read_table(spark, root, "match_feed").collect()}
        self.uses = Counter(n for m in catalog.read_table(spark, root, "match_feed").select("team1", "team2").collect() for n in m if n is not None)
        self.by_source, self.by_key = defaultdict(list), defaultdict(list)
        for source, canonical in self.aliases:
            if source is not None:
                self.by_source[source.upper()].append(canonical)
        for t in self.teams:
            if t[4] is not None:
                self.by_key[t[4]].append((t[0], t[2]))

    def resolve(self, raw):
        """(id, long name) for each alias hit and team, or one (None, None) where there is none."""
        if raw is None:
            return [(None, None)]
        found = []
        for canonical in self.by_source.get(raw.upper()) or [None]:
            found += self.by_key.get((raw.removesuffix(" FC") if canonical is None else canonical).upper()) or [(None, None)]
        return found


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def plain(request, spark):
    return Plain(spark, store(request.param))


def got(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_team_dimension(spark, plain):
    assert got(runs.dim_teams(spark, plain.root)) == plain.teams


def test_resolved_and_unresolved_names(spark, plain):
    assert got(runs.resolve_team_names_mapped(spark, plain.root)) == {(raw, *team) for raw in plain.uses for team in plain.resolve(raw)}
    lost = {(raw, n) for raw, n in plain.uses.items() if any(team[0] is None for team in plain.resolve(raw))}
    assert got(runs.unresolved_team_names(spark, plain.root)) == lost != set()


def test_multiplied_matches(spark, plain):
    copies = {place: len(plain.resolve(m.team1)) * len(plain.resolve(m.team2)) for place, m in plain.matches.items()}
    expected = {(*place, m.record_id, m.team1, m.team2, copies[place]) for place, m in plain.matches.items() if copies[place] > 1}
    assert got(runs.alias_fanout_matches(spark, plain.root)) == expected


def test_alias_upkeep_lists(spark, plain):
    dangling = Counter(a for a in plain.aliases if a[1] is not None and a[1].upper() not in plain.by_key)
    assert got(runs.dangling_aliases(spark, plain.root)) == {(*a, n) for a, n in dangling.items()} != set()
    repeated = {("alias", k, len(v)) for k, v in plain.by_source.items() if len(v) > 1} | {("dim_teams", k, len(v)) for k, v in plain.by_key.items() if len(v) > 1}
    assert got(runs.audit_resolver_keys(spark, plain.root)) == repeated != set()
