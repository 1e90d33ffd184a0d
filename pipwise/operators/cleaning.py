"""Normalize column names and labels, and cast string columns to their target types."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from pipwise.errors import MissingColumnsError
from pipwise.functions.cells import missing_marker_to_null, parse_cell
from pipwise.functions.labels import WHITESPACE, clean_label
from pipwise.functions.sql import extend, literal, alias_expressions, quoted
from pipwise.operators.headers import get_headers
from pipwise.schemas import header_name

# Struct column added by `coerce_types` that holds the raw string value of each converted column.
SOURCE_TEXT = "_source_text"


def clean_headers(df: DataFrame, headers: Mapping[str, str] | None = None) -> DataFrame:
    """Trim column names and rename them using `headers`, a mapping of target column name to source header.

    If names collide, the first column keeps the name and later ones are suffixed with their position.
    """
    header_to_name = {header: name for name, header in (headers or {}).items()}
    names: list[str] = []
    for position, column in enumerate(df.columns, start=1):
        name = column.strip(WHITESPACE)
        name = header_to_name.get(name, name)
        names.append(f"{name}_{position}" if name in names else name)
    return df if names == df.columns else df.toDF(*names)


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the required columns missing from `df`. Only inspects the schema."""
    present = set(df.columns)
    return [name for name in required if name not in present]


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> DataFrame:
    """Return `df`, or raise `MissingColumnsError` if a required column is missing."""
    if missing := missing_columns(df, required):
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")
    return df


def drop_stale_columns(df: DataFrame, computed: Iterable[str]) -> DataFrame:
    """Drop columns that duplicate a `computed` column under its CSV header, such as those from a previous export."""
    header_to_name = {header_name(name): name for name in computed}
    return df.drop(
        *(
            column
            for column, header in get_headers(df).items()
            if header_to_name.get(header, column) != column
        )
    )


def clean_labels(
    df: DataFrame, columns: Sequence[str] = ("pair_name", "direction")
) -> DataFrame:
    """Trim Unicode whitespace from label columns and convert them to uppercase."""
    return extend(df, {name: clean_label(quoted(name)) for name in columns})


def coerce_types(
    df: DataFrame, types: Mapping[str, str], errors: str = "coerce"
) -> DataFrame:
    """Cast string columns to `types`, preserving the raw values in `SOURCE_TEXT`.

    Missing-value markers such as 'NA' become null. Malformed values also become null, unless `errors` is 'raise', in
    which case they raise an error when evaluated.
    """
    if errors not in ("coerce", "raise"):
        raise ValueError(f"errors is 'coerce' or 'raise', not {errors!r}")
    text_exprs = {name: missing_marker_to_null(quoted(name)) for name in types}
    value_exprs = {
        name: parse_cell(text_exprs[name] if dtype == "string" else quoted(name), dtype)
        for name, dtype in types.items()
    }
    if errors == "raise":
        for name, text_expr in text_exprs.items():
            error_expr = (
                f"raise_error(concat({literal(f'malformed {name}: ')}, {text_expr}))"
            )
            value_exprs[name] = (
                f"coalesce({value_exprs[name]}, IF({text_expr} IS NULL, NULL, {error_expr}))"
            )
    value_exprs[SOURCE_TEXT] = f"struct({', '.join(map(quoted, types))})"
    # A single-row generator blocks predicate pushdown, which would repeat the parsing in every downstream filter.
    parsed_df = df.selectExpr(
        "*",
        f"explode_outer(array(struct({', '.join(alias_expressions(value_exprs))}))) AS _converted",
    )
    projection = {name: quoted(name) for name in df.columns} | {
        name: f"_converted.{quoted(name)}" for name in value_exprs
    }
    return parsed_df.selectExpr(*alias_expressions(projection))


def converted_columns(df: DataFrame) -> list[str]:
    """Return the columns of `df` that were converted by `coerce_types`."""
    return df.schema[SOURCE_TEXT].dataType.names if SOURCE_TEXT in df.columns else []


def was_missing(column: str) -> str:
    """Build a SQL predicate that is true if a converted column's raw value was missing."""
    return f"({missing_marker_to_null(f'{SOURCE_TEXT}.{quoted(column)}')} IS NULL)"


def was_malformed(column: str) -> str:
    """Build a SQL predicate that is true if a converted column's raw value was present but failed to parse."""
    return f"({quoted(column)} IS NULL AND NOT {was_missing(column)})"
