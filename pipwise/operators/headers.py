"""Propagate each column's CSV header from the reader to the writer.

Library-defined columns get their header from `header_name`. Extra source columns keep their original header in column
metadata, even if they had to be renamed because Spark column names are case-insensitive.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipwise.functions.sql import quoted
from pipwise.schemas import header_name

_METADATA_KEY = "header"


def get_headers(df: DataFrame) -> dict[str, str]:
    """Map every column name to its CSV header."""
    return {
        field.name: field.metadata.get(_METADATA_KEY, header_name(field.name))
        for field in df.schema
    }


def get_extra_headers(df: DataFrame, known_cols: Collection[str]) -> dict[str, str]:
    """Map each column not in `known_cols` to its CSV header, defaulting to the unmodified column name."""
    return {
        field.name: field.metadata.get(_METADATA_KEY, field.name)
        for field in df.schema
        if field.name not in known_cols
    }


def with_headers(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Store the given output headers in column metadata. Must be reapplied after a column is recomputed."""
    changed_headers = {
        name: headers[name]
        for name, header in get_headers(df).items()
        if headers.get(name, header) != header
    }
    if not changed_headers:
        return df
    annotated_cols = {
        name: F.col(quoted(name)).alias(name, metadata={_METADATA_KEY: header})
        for name, header in changed_headers.items()
    }
    return df.select(*(annotated_cols.get(name, quoted(name)) for name in df.columns))
