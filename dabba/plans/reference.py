"""Reference SQL for the warehouse queries, written for DuckDB.

Each query whose result is fully determined by its inputs has a ``.sql``
file named after what it computes, next to the code that computes it in
Spark (``dabba/operators/sql`` for feed-level tables, ``dabba/plans/sql``
for reports).  A file may start with ``-- needs: a, b`` naming other files
it reads as tables; :func:`reference_sql` resolves those into one statement
of common table expressions over the raw tables.  Tests run the statement in
DuckDB over the same Parquet tables and compare it with the Spark result.

Queries with open values (surrogate keys, version keys, load times and file
paths) have no reference SQL.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(os.path.abspath(__file__))
SQL_DIRS = (os.path.join(_HERE, "sql"), os.path.join(os.path.dirname(_HERE), "operators", "sql"))

_NEEDS = re.compile(r"^--\s*needs:\s*(.*)$", re.MULTILINE)


def _path(name: str) -> str:
    for d in SQL_DIRS:
        p = os.path.join(d, f"{name}.sql")
        if os.path.exists(p):
            return p
    raise KeyError(name)


def sql_text(name: str) -> str:
    with open(_path(name), encoding="utf-8") as fh:
        return fh.read()


def needs(name: str) -> list[str]:
    m = _NEEDS.search(sql_text(name))
    return [n.strip() for n in m.group(1).split(",") if n.strip()] if m else []


def _order(name: str, seen: list[str]) -> None:
    for dep in needs(name):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def reference_sql(name: str) -> str:
    """One DuckDB statement computing ``name`` from the raw tables."""
    deps: list[str] = []
    _order(name, deps)
    body = sql_text(name).strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{sql_text(d).strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def available() -> list[str]:
    """Names that have reference SQL."""
    names = []
    for d in SQL_DIRS:
        names += [f[:-4] for f in os.listdir(d) if f.endswith(".sql")]
    return sorted(names)
