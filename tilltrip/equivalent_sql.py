"""DuckDB reference queries for the jobs, written independently of their Spark implementations.

Each query is named after its job and stored in the ``sql`` directory next to it. It reads the input
tables as views and may use the shared definitions in ``plans/sql/_shared.sql``.
"""

from __future__ import annotations

from importlib.resources import files

_SHARED_SQL_FILE = "_shared.sql"


def with_shared_definitions(query: str) -> str:
    """Prepend the shared SQL definitions to a query."""
    shared_sql = (files("tilltrip.plans") / "sql" / _SHARED_SQL_FILE).read_text("utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query})"


def equivalent_sql() -> dict[str, str]:
    """Return the complete reference query for each job that has one, keyed by job name."""
    sql_dirs = (
        files(package) / "sql" for package in ("tilltrip.plans", "tilltrip.streaming")
    )
    sql_files = (
        file
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
        if file.name != _SHARED_SQL_FILE
    )
    return {
        file.name.removesuffix(".sql"): with_shared_definitions(file.read_text("utf-8"))
        for file in sorted(sql_files, key=lambda file: file.name)
    }
