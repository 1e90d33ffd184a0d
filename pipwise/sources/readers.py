"""Read trades, price bars and scenarios from delivered CSV files or Parquet into typed DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pipwise import filesystem
from pipwise.errors import MissingColumnsError, MissingSourceError
from pipwise.functions.cells import missing_marker_to_null
from pipwise.functions.sql import extend, literal, alias_expressions, quoted
from pipwise.functions.times import to_utc
from pipwise.operators.cleaning import (
    SOURCE_TEXT,
    clean_headers,
    coerce_types,
    converted_columns,
    missing_columns,
    require_columns,
    was_malformed,
)
from pipwise.operators.headers import with_headers
from pipwise.operators.screening import Screening, screen_bars, screen_scenarios
from pipwise.runtime import cached, file_count
from pipwise.schemas import COMPUTED_COLUMNS, PRICES, SCENARIOS, TRADES, Dataset
from pipwise.sources.deliveries import (
    Delivery,
    FolderDelivery,
    TableDelivery,
    missing_headers_expr,
    is_complete,
)

_HIDDEN_FILE_REASON = (
    "can't be read by Spark, as its name starts with an underscore or a dot"
)

# Columns added by reading, screening and normalization. Extra input columns that collide with these are renamed.
_RESERVED_COLUMNS = (
    "file_id",
    "failed_columns",
    "_converted",
    SOURCE_TEXT,
    *COMPUTED_COLUMNS,
)


@dataclass(frozen=True)
class ReadResult:
    """The result of reading a delivery: accepted records, rejected records and rejected files."""

    screening: Screening
    rejected_files: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The typed records that passed validation, each with its `file_id`."""
        return self.screening.accepted

    @property
    def rejected_records(self) -> DataFrame:
        """The invalid records from files with complete headers, with their raw values and `failed_columns`."""
        return self.screening.rejected


def incomplete_files(delivery: Delivery, dataset: Dataset) -> DataFrame:
    """Return the files that are missing required columns, with their `missing_columns` and a rejection `reason`."""
    incomplete_df = delivery.files.filter(f"NOT {is_complete(dataset)}")
    missing_expr = f"array_join({missing_headers_expr(dataset)}, ',')"
    reason_expr = f"IF(is_hidden, {literal(_HIDDEN_FILE_REASON)}, concat('lacks the columns ', {missing_expr}))"
    return incomplete_df.selectExpr(
        "file_id",
        "file_name",
        *alias_expressions({"missing_columns": missing_expr, "reason": reason_expr}),
    )


def require_complete(delivery: Delivery, dataset: Dataset) -> None:
    """Raise `MissingColumnsError` if any file is missing a required column."""
    for file in incomplete_files(delivery, dataset).take(1):
        raise MissingColumnsError(f"{dataset.name} file {file.file_name} {file.reason}")


def typed_records(
    delivery: Delivery, dataset: Dataset, keep_extras: bool = False
) -> DataFrame:
    """Read the dataset's columns from files with complete headers and cast them using `coerce_types`.

    If `keep_extras` is set, all other columns are appended as strings, each retaining its original header.
    """
    complete_files = delivery.where(is_complete(dataset))
    headers = _all_headers(complete_files, dataset) if keep_extras else dataset.headers
    return coerce_types(
        with_headers(complete_files.text_columns(headers), headers), dataset.types
    )


def read_delivery(
    spark: SparkSession,
    source: str | DataFrame,
    dataset: Dataset,
    validate: Callable[[DataFrame], Screening],
    strict: bool = False,
    keep_extras: bool = False,
) -> ReadResult:
    """Read a CSV file, a directory of CSV files, or a table of delivered files.

    Files missing required columns and records that fail `validate` are rejected, or raise an error in `strict` mode.
    """
    if isinstance(source, DataFrame):
        delivery = TableDelivery.read(source).of(dataset)
    else:
        delivery = FolderDelivery.read(spark, str(source), dataset)
    screening = validate(typed_records(delivery, dataset, keep_extras))
    if strict:
        require_complete(delivery, dataset)
        screening.require_clean()
    return ReadResult(screening, incomplete_files(delivery, dataset))


def read_trades(
    spark: SparkSession, source: str | DataFrame, strict: bool = False
) -> ReadResult:
    """Read all trade records without validation. Malformed values become null and are counted in `malformed_cells`."""

    def count_malformed(records: DataFrame) -> Screening:
        count = " + ".join(
            f"int({was_malformed(field.name)})"
            for field in TRADES.fields
            if field.dtype != "string"
        )
        return Screening("trades", extend(records, {"malformed_cells": count}), {})

    return read_delivery(spark, source, TRADES, count_malformed, strict)


def read_prices(
    spark: SparkSession, source: str | DataFrame, strict: bool = False
) -> ReadResult:
    """Read price bars, accepting those with a valid timestamp and valid OHLCV values."""
    return read_delivery(spark, source, PRICES, screen_bars, strict)


def read_scenarios(
    spark: SparkSession, source: str | DataFrame, strict: bool = False
) -> ReadResult:
    """Read scenarios, accepting those with valid shock and PnL values. Unparseable IDs become null."""
    return read_delivery(spark, source, SCENARIOS, screen_scenarios, strict)


@dataclass(frozen=True)
class Source:
    """A job input with all its columns: `stored` is the raw data for profiling, and `typed` is cast for analysis."""

    dataset: Dataset
    location: str
    stored: DataFrame
    typed: DataFrame

    @property
    def name(self) -> str:
        """The last path component of `location`."""
        return self.location.rstrip("/").rpartition("/")[2]

    def parsed_once(self) -> AbstractContextManager[DataFrame]:
        """Return a context manager for reusing `typed`. Data parsed from text is cached; typed Parquet data is not."""
        return (
            cached(self.typed)
            if converted_columns(self.typed)
            else nullcontext(self.typed)
        )


def open_source(spark: SparkSession, location: str, dataset: Dataset) -> Source:
    """Load Parquet or CSV with headers as one table. Raise an error if the path or a required column is missing."""
    location = filesystem.require_path(spark, str(location))
    if filesystem.is_parquet(spark, location):
        raw_df = clean_headers(spark.read.parquet(location), dataset.headers)
        missing_optional = missing_columns(
            require_columns(raw_df, dataset.required, location), dataset.optional
        )
        raw_df = extend(
            raw_df,
            {name: f"CAST(NULL AS {dataset.types[name]})" for name in missing_optional},
        )
    else:
        raw_df = _all_text_columns(spark, location, dataset)
    source_types = dict(raw_df.dtypes)
    mismatched_columns = {
        name: dtype
        for name, dtype in dataset.types.items()
        if source_types[name] != dtype
    }
    columns_to_parse = {
        name: dtype
        for name, dtype in mismatched_columns.items()
        if source_types[name] == "string"
    }
    casts = {
        name: f"CAST({name} AS {dtype})"
        for name, dtype in mismatched_columns.items()
        if name not in columns_to_parse
    }
    typed_df = extend(
        raw_df,
        casts
        | {name: to_utc(name) for name in casts if source_types[name] == "timestamp"},
    )
    return Source(
        dataset,
        location,
        raw_df,
        coerce_types(typed_df, columns_to_parse) if columns_to_parse else typed_df,
    )


def _all_text_columns(
    spark: SparkSession, location: str, dataset: Dataset
) -> DataFrame:
    """Read all columns of the CSV files at `location` as strings, converting missing-value markers to null."""
    delivery = FolderDelivery.read(spark, location, dataset)
    require_complete(delivery, dataset)
    if not file_count(delivery.lines):
        raise MissingSourceError(f"no files at {location}")
    headers = _all_headers(delivery, dataset)
    raw_df = delivery.text_columns(headers).selectExpr(
        *alias_expressions(
            {name: missing_marker_to_null(quoted(name)) for name in headers}
        )
    )
    return with_headers(raw_df, headers)


def _all_headers(delivery: Delivery, dataset: Dataset) -> dict[str, str]:
    """Map column names to headers: first the dataset's columns, then any extra non-empty headers in the files."""
    file_headers = {
        row.name
        for row in delivery.files.selectExpr("explode(header) AS name")
        .distinct()
        .collect()
    }
    headers = dataset.headers
    used_names = {*_RESERVED_COLUMNS, *dataset.headers}
    for extra_header in sorted(file_headers - {"", *headers.values()}):
        # Spark resolves column names case-insensitively, whereas CSV headers are case-sensitive.
        name = extra_header
        while name.lower() in used_names:
            name += "_"
        headers[name] = extra_header
        used_names.add(name.lower())
    return headers
