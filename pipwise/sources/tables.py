"""Loaders for the Parquet tables in a data directory, either raw or cleaned for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pipwise import filesystem
from pipwise.functions.sql import alias_expressions
from pipwise.functions.times import to_utc
from pipwise.operators.cleaning import require_columns
from pipwise.operators.normalization import price_trades
from pipwise.operators.screening import screen_scenarios, filter_valid_bars
from pipwise.runtime import run_concurrently
from pipwise.schemas import TABLE_SCHEMAS

SOURCE_TABLES = ("trade_log", "price_bars", "risk_scenarios")


def location(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table and cast it to its declared schema. Raise if the table or any declared column is missing."""
    path = filesystem.require_path(spark, location(data_dir, table_name))
    raw_df = spark.read.parquet(path)
    schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])
    cast_exprs = {
        field.name: f"CAST({field.name} AS {field.dataType.simpleString()})"
        for field in schema
    }
    utc_exprs = {
        name: to_utc(name)
        for name, dtype in raw_df.dtypes
        if name in cast_exprs and dtype == "timestamp"
    }
    return require_columns(raw_df, cast_exprs, path).selectExpr(
        *alias_expressions(cast_exprs | utc_exprs)
    )


def load_raw_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the three source tables without schema enforcement, for profiling."""
    readers = {
        name: lambda name=name: spark.read.parquet(location(data_dir, name))
        for name in SOURCE_TABLES
    }
    return run_concurrently(spark, **readers)


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid trades with their USD amounts."""
    return price_trades(load(spark, data_dir, "trade_log"))


def load_valid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price bars that have a timestamp, a pair and finite values in all five numeric columns."""
    return filter_valid_bars(load(spark, data_dir, "price_bars"))


def scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scenarios whose shocks and P&L values are all finite."""
    return screen_scenarios(load(spark, data_dir, "risk_scenarios")).accepted
