"""Queries for trading performance by pair, strategy and signal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pipwise.functions import pnl
from pipwise.functions.sql import extend
from pipwise.functions.times import truncate_to_month
from pipwise.operators import distributions, normalization, performance
from pipwise.schemas import NET
from pipwise.sources import tables

STRATEGY = ("strategy_name",)
STRONG_SIGNALS = ("STRONG_BUY", "STRONG_SELL")


def normalize_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize valid trades on the fly, keeping every intermediate value from price change to net USD PnL."""
    return normalization.normalize_trades(tables.load(spark, data_dir, "trade_log"))


def trade_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each trade as a win, loss or breakeven after commission."""
    return tables.trades(spark, data_dir).selectExpr(
        "trade_id", "pair_name", NET, f"{pnl.trade_outcome()} AS outcome"
    )


def win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate per signal type."""
    return performance.win_rate(tables.trades(spark, data_dir), ["signal_type"])


def profit_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profit factor (total gains divided by total losses) per signal type."""
    return performance.profit_factor(tables.trades(spark, data_dir), ["signal_type"])


def performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the performance report's sixteen summary metrics for each pair."""
    return performance.performance_summary(
        tables.trades(spark, data_dir), ["pair_name"]
    )


def group_performance(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ("pair_name", "direction")
) -> DataFrame:
    """Compute performance metrics grouped by the `by` columns (pair and direction by default)."""
    return performance.group_performance(tables.trades(spark, data_dir), by)


def pair_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute performance metrics per currency pair, in USD net of commission."""
    return performance.pair_performance(tables.trades(spark, data_dir))


def strategy_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute performance metrics per strategy, in USD net of commission."""
    return performance.strategy_performance(tables.trades(spark, data_dir))


def signal_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute performance metrics per strategy and signal type."""
    return performance.group_performance(
        tables.trades(spark, data_dir), [*STRATEGY, "signal_type"]
    )


def strategy_comparison(
    spark: SparkSession, data_dir: str, signals: Sequence[str] = STRONG_SIGNALS
) -> DataFrame:
    """Rank strategies by PnL on the given signals (strong signals by default)."""
    return performance.strategy_comparison(tables.trades(spark, data_dir), signals)


def pnl_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome counts and the mean, median, minimum and maximum trade PnL per strategy."""
    return performance.pnl_statistics(
        performance.drop_null_keys(tables.trades(spark, data_dir), STRATEGY), STRATEGY
    )


def approx_pnl_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and spread of each strategy's net PnL per trade using approximate quantiles."""
    return performance.approx_pnl_quantiles(tables.trades(spark, data_dir), STRATEGY)


def pnl_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of net PnL per trade with 20 equal-width bins."""
    return distributions.pnl_histogram(tables.trades(spark, data_dir))


def pair_pnl_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 20-bin histogram of net trade PnL for each pair, since their PnL scales differ too much to share bins."""
    return distributions.pnl_histogram(tables.trades(spark, data_dir), by=["pair_name"])


def net_pnl_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the net PnL bar charts by pair and by strategy."""
    return performance.net_pnl_bars(tables.trades(spark, data_dir))


def performance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of performance metrics over pair, signal type and exit month."""
    trades = extend(
        tables.trades(spark, data_dir), {"exit_month": truncate_to_month("exit_time")}
    )
    return performance.performance_cube(
        trades, ["pair_name", "signal_type", "exit_month"]
    )


def extreme_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best and five worst trades for each strategy."""
    return performance.extreme_trades(tables.trades(spark, data_dir), STRATEGY)


def rolling_strategy_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's performance over a trailing 30-day window."""
    return performance.rolling_performance(tables.trades(spark, data_dir), STRATEGY)


def signal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of trades per signal type."""
    return performance.trade_shares(tables.trades(spark, data_dir), ["signal_type"])


def strategy_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of trades per strategy."""
    return performance.trade_shares(tables.trades(spark, data_dir), STRATEGY)
