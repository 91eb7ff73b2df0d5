"""Expected results of the warehouse and its queries as SQL, in DuckDB's dialect.

``warehouse.sql`` defines the silver and gold layers as common table
expressions over views named after the six source extracts; every other file
holds the final SELECT of one query, named after the query.  ``statement``
joins the two into one self-contained statement.  The test suite runs these
statements on DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_PRELUDE = "warehouse.sql"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have an expected-result statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and p.name != _PRELUDE)


def statement(name: str) -> str:
    """The complete expected-result statement of one query."""
    body = _read(f"{name}.sql")
    if body.lstrip().upper().startswith("WITH"):
        return body
    return _read(_PRELUDE).rstrip() + "\n" + body
