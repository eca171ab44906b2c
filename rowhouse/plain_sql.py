"""Load the reference DuckDB SQL that defines a query's result, ignoring performance and skew.

The SQL is stored next to the query's code, in ``sql/<query>.sql``. Tests compare each query against
it, and reading it is the quickest way to understand a report.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def plain_sql(query: Callable) -> str | None:
    """Return the reference SQL for a function in a ``queries`` module, or None if it has none."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
