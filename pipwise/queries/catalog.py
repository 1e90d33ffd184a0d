"""Registry of the predefined queries and the reference SQL that defines their expected results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from pipwise.queries import (
    equity,
    files,
    jobs,
    market,
    models,
    performance,
    quality,
    risk,
    sessions,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    jobs,
    files,
    quality,
    performance,
    equity,
    risk,
    sessions,
    market,
    models,
    streams,
)
_SQL = resources.files(__package__) / "sql"
_SHARED = re.compile(r"@(\w+)")


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Return the reference DuckDB SQL for each query that can be expressed in SQL.

    The statements run against the tables in a data directory and favour readability over performance.
    """
    sql_files = (file for file in _SQL.iterdir() if file.name.endswith(".sql"))
    return {
        file.name.removesuffix(".sql"): expand_sql(file.read_text("utf-8"))
        for file in sql_files
    }


def expand_sql(sql: str) -> str:
    """Recursively replace each `@name` with the contents of `sql/shared/name.sql`."""
    return _SHARED.sub(
        lambda match: expand_sql(
            (_SQL / "shared" / f"{match[1]}.sql").read_text("utf-8").strip()
        ),
        sql,
    )
