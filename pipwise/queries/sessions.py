"""Queries for PnL by trading session and time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipwise.operators import sessions
from pipwise.schemas import NET
from pipwise.sources import tables


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dimension table mapping each hour of the day to its trading session and overlap flag."""
    return sessions.time_dimension(tables.load(spark, data_dir, "session_hours"))


def _load_tagged_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.tag_sessions(
        tables.trades(spark, data_dir), time_dimension(spark, data_dir)
    )


def tag_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each trade with the session and overlap flag of its exit hour."""
    return _load_tagged_trades(spark, data_dir).select(
        "trade_id",
        "pair_name",
        "exit_time",
        NET,
        "hour_of_day",
        "session_name",
        "is_overlap",
    )


def session_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trade count and net PnL per hour of the day."""
    return sessions.session_heatmap(
        tables.trades(spark, data_dir), time_dimension(spark, data_dir)
    )


def session_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trading sessions by net PnL."""
    return sessions.session_performance(_load_tagged_trades(spark, data_dir))


def overlap_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare performance metrics between session overlap hours and all other hours."""
    return sessions.overlap_performance(_load_tagged_trades(spark, data_dir))


def overlap_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the uplift in average PnL per trade during session overlap hours."""
    return sessions.overlap_premium(_load_tagged_trades(spark, data_dir))
