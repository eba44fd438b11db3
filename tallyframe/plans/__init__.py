"""Jobs and queries: each module composes sources, operators and sinks into whole results.

Most queries ship a DuckDB statement (``<name>.sql`` beside the modules) that states the same
result over the same tables; the test suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def duckdb_sql(name: str) -> str:
    """The DuckDB statement ``<name>.sql`` stored beside the query modules."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def duckdb_sql_names() -> list[str]:
    """Names of all stored DuckDB statements."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
