"""Reference SQL: each table and query of the warehouse restated as one plain SQL statement.

Every ``NAME.sql`` file here is a single ``SELECT`` over the raw fetch and rule tables (as views of
those names) and over other tables of this folder, referred to by name. :func:`reference_sql`
inlines the tables a statement reads as common table expressions, so each result is one
self-contained statement that an embedded SQL engine can run over the same Parquet files. The
statements are a second, independent formulation of each table's definition, used to test the
Spark plans; they favour plainness over speed and are written in the DuckDB dialect.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib import resources

# Statements that other statements read but that are no job of their own.
HELPERS = frozenset({"silver_gate"})


@lru_cache(maxsize=None)
def _sources() -> dict[str, str]:
    folder = resources.files(__name__)
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            text = entry.read_text(encoding="utf-8")
            body = "\n".join(line for line in text.splitlines()
                             if not line.lstrip().startswith("--"))
            out[entry.name[:-4]] = body.strip().rstrip(";")
    return out


def names() -> list[str]:
    """Names of all tables and queries with a reference statement."""
    return sorted(n for n in _sources() if n not in HELPERS)


def _reads(name: str) -> list[str]:
    body = _sources()[name]
    return [other for other in _sources()
            if other != name and re.search(rf"\b{re.escape(other)}\b", body)]


def reference_sql(name: str) -> str:
    """The statement for ``name`` with every table it reads inlined, dependencies first."""
    order: list[str] = []

    def visit(n: str, path: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in path:
            raise ValueError(f"cycle in reference statements: {' -> '.join(path + (n,))}")
        for dep in _reads(n):
            visit(dep, path + (n,))
        order.append(n)

    visit(name, ())
    deps = order[:-1]
    if not deps:
        return _sources()[name]
    ctes = ",\n".join(f"{d} AS (\n{_sources()[d]}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{_sources()[name]}\n) AS {name}_result"
