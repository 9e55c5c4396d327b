"""Look up predefined queries by name and load their reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from wickwork.plans import (
    book,
    candles,
    collector,
    feeds,
    history,
    models,
    streams,
    topics,
    trading,
)

Query = Callable[..., DataFrame]

QUERY_MODULES = (
    collector,
    topics,
    feeds,
    candles,
    trading,
    book,
    history,
    models,
    streams,
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_sql_definition(query: Query) -> str | None:
    """Return the query as one DuckDB statement over the input tables, or None if it has no SQL.

    The SQL is used to validate the Spark result and is written for clarity rather than scale.
    """
    sql_file = files(query.__module__) / f"{query.__name__}.sql"
    return (
        prepend_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs listed in the statement's `-- uses:` line."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_shared_ctes(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_shared_ctes(statement: str) -> dict[str, str]:
    """Recursively load the shared CTEs listed in `-- uses:` lines, in dependency order."""
    ctes: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE):
        for name in line.split(", "):
            sql = (files(__package__) / "relations" / f"{name}.sql").read_text(
                encoding="utf-8"
            )
            ctes |= _resolve_shared_ctes(sql) | {name: sql}
    return ctes
