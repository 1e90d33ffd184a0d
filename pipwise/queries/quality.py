"""Data quality checks for the source tables and reconciliation checks for normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipwise.operators import normalization, quality
from pipwise.operators.screening import screen_bars
from pipwise.sources import tables


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column and per table."""
    return quality.null_profile(tables.load_raw_sources(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of every source column."""
    return quality.approx_distinct_profile(tables.load_raw_sources(spark, data_dir))


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, minimum, maximum and exact quartiles of every numeric measure."""
    return quality.summary_statistics(tables.load_raw_sources(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicate rows in the trade log."""
    return quality.duplicate_rows(tables.load(spark, data_dir, "trade_log"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trade IDs logged more than once, as either duplicates or conflicting versions."""
    return quality.duplicate_keys(
        tables.load(spark, data_dir, "trade_log"), ["trade_id"], arrival="logged_at"
    )


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw pair and direction label in the trade log with its cleaned value."""
    return quality.label_spellings(tables.load(spark, data_dir, "trade_log"))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each unsupported pair and direction."""
    return quality.domain_violations(tables.load(spark, data_dir, "trade_log"))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prices and sizes that are zero or negative."""
    return quality.range_violations(tables.load(spark, data_dir, "trade_log"))


def bar_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bars with invalid prices per feed, such as a close outside the low-high range."""
    return quality.bar_violations(
        screen_bars(tables.load(spark, data_dir, "price_bars")).accepted, ["feed_id"]
    )


def holding_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trades per pair whose timestamps are missing, reversed or inconsistent with their logged holding days."""
    return normalization.holding_time_audit(tables.trades(spark, data_dir))


def reconcile_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether portfolio PnL equals the sum of its components in each risk run."""
    return quality.reconcile_components(
        tables.scenarios(spark, data_dir), by=["run_id"]
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five valid scenarios with the lowest IDs."""
    return quality.preview(tables.scenarios(spark, data_dir), "scenario_id")


def booked_pnl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare booked PnL with PnL recomputed from prices for each pair."""
    return normalization.booked_pnl_audit(tables.trades(spark, data_dir))


def normalization_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the valid trade count, duplicate ID count, booked PnL and USD totals."""
    return normalization.normalization_totals(tables.trades(spark, data_dir))


def pair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count of trades with an ID and the USD totals for each pair."""
    return normalization.pair_audit(tables.trades(spark, data_dir))
