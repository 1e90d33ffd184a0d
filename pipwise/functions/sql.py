"""Helpers for escaping SQL identifiers and literals, and for applying named expressions to a DataFrame."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A dollar sign is escaped because Spark would substitute ${...} inside a string literal.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> str:
    """Quote a column name so that it is safe to use in SQL, whatever characters it contains."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | date | None) -> str:
    """Format a Python value as a SQL literal. Floats become exact doubles and datetimes become TIMESTAMP_NTZ."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_STRING_ESCAPES)}'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, int):
        return f"({value})"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def double(value: float | None) -> str:
    """Format a number as a SQL double literal. None becomes a typed null."""
    return "double(NULL)" if value is None else literal(float(value))


def is_in(value: str, allowed: Iterable[str | int]) -> str:
    """Check whether `value` is one of the constants in `allowed`."""
    literals = ", ".join(map(literal, allowed))
    return f"({value} IN ({literals}))" if literals else "false"


def is_in_compact(value: str, allowed: Sequence[str]) -> str:
    """Like `is_in`, but generates far less code and can't be pushed down. Use for checks repeated on every row."""
    return f"array_contains(array({', '.join(map(literal, allowed))}), {value})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND; true if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Return `expression AS name` for each entry."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build a SQL generator that explodes each input row into one row per record of named expressions."""
    structs = ", ".join(
        f"struct({', '.join(alias_expressions(record))})" for record in records
    )
    return f"inline(array({structs}))"


def extend(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add the named expressions to `df`, replacing columns of the same name."""
    return (
        df.withColumns(
            {name: F.expr(expression) for name, expression in columns.items()}
        )
        if columns
        else df
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def aggregate(
    df: DataFrame, group_cols: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Compute the named aggregates per group, or as a single global row if `group_cols` is empty."""
    return df.groupBy(*group_cols).agg(*map(F.expr, alias_expressions(measures)))


def aggregate_and_unpivot(
    df: DataFrame, group_cols: Sequence[str], records: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Aggregate in a single pass and unpivot each group into one row per record of named aggregates."""
    return df.groupBy(*group_cols).agg(F.expr(explode_records(records)))


def create_single_row_df(spark: SparkSession, *expressions: str) -> DataFrame:
    """Create a single-row DataFrame from constant expressions."""
    return spark.range(1, numPartitions=1).selectExpr(*expressions)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], column_types: Mapping[str, str]
) -> DataFrame:
    """Embed a few rows of numbers, strings or lists in the query plan as a literal, so no Python worker is needed."""
    rows_json = json.dumps([dict(zip(column_types, row, strict=True)) for row in rows])
    schema = f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in column_types.items())}>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), schema))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
