"""Reference SQL (DuckDB dialect) stating what each query returns, used by the tests.

One ``<query>.sql`` file per query, over the store's tables registered as views under
their own names. A first line ``-- with: a, b`` puts the shared definitions of
``common/a.sql`` and ``common/b.sql`` (the names in the feed, ...) in front
of the query as common table expressions.
"""

from __future__ import annotations

from importlib import resources

_PREFIX = "-- with:"


def _common(name: str) -> str:
    return resources.files(__name__).joinpath("common", f"{name}.sql").read_text(encoding="utf-8").strip()


def assemble(text: str) -> str:
    """Standalone SQL from a query file: shared definitions first, then the query."""
    lines = text.strip().splitlines()
    if not lines or not lines[0].startswith(_PREFIX):
        return text.strip()
    uses = [u.strip() for u in lines[0][len(_PREFIX):].split(",") if u.strip()]
    body = "\n".join(lines[1:]).strip()
    ctes = [_common(u) for u in uses]
    if body[:4].upper() == "WITH":
        ctes.append(body[4:].strip())
        return "WITH " + ",\n".join(ctes)
    return "WITH " + ",\n".join(ctes) + "\n" + body


def oracle_queries() -> dict[str, str]:
    out = {}
    for item in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = assemble(item.read_text(encoding="utf-8"))
    return out
