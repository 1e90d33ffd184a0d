"""Queries that read and audit the source CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipwise.sources import file_audit, readers, tables
from pipwise.sources.deliveries import TableDelivery


def _load_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "source_files")


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed records from all complete trade files, with a count of malformed fields per record."""
    return readers.read_trades(spark, _load_source_files(spark, data_dir)).rows


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid bars from all complete price files."""
    return readers.read_prices(spark, _load_source_files(spark, data_dir)).rows


def read_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid scenarios from all complete scenario files."""
    return readers.read_scenarios(spark, _load_source_files(spark, data_dir)).rows


def missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required columns missing from each file."""
    return file_audit.missing_headers(
        TableDelivery.read(_load_source_files(spark, data_dir))
    )


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values and failed numeric or timestamp casts per dataset and column."""
    return file_audit.cell_violations(
        TableDelivery.read(_load_source_files(spark, data_dir))
    )


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's row, column, missing value and duplicate row counts, and whether its header is complete."""
    return file_audit.file_profiles(
        TableDelivery.read(_load_source_files(spark, data_dir))
    )
