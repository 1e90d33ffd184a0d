"""Queries for equity curves, drawdowns and risk metrics based on realized daily PnL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipwise.jobs.performance import EQUITY_CURVE, write_equity_curve
from pipwise.operators import equity, risk
from pipwise.operators.normalization import normalize_trades
from pipwise.operators.performance import explode_breakdowns, drop_null_keys
from pipwise.runtime import scratch_folder
from pipwise.schemas import NET
from pipwise.sources import tables
from pipwise.sources.releases import publish

PAIR = ("pair_name",)
STRATEGY = ("strategy_name",)


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish portfolio equity, running peak and drawdown after each trade as CSV, and read the result back."""
    with publish(spark, scratch_folder(spark, "equity")) as release:
        write_equity_curve(release, tables.trades(spark, data_dir))
    return release.tables[EQUITY_CURVE]


def order_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each equity curve sequence number to its trade, with the exit time in whole seconds."""
    trades = normalize_trades(tables.load(spark, data_dir, "trade_log"))
    return equity.order_trades(trades.select("trade_id", "exit_time", NET))


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's cumulative PnL, running peak and drawdown after every trade."""
    return equity.running_equity(tables.trades(spark, data_dir), PAIR)


def strategy_equity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a separate equity curve for each strategy."""
    return equity.equity_curve(
        drop_null_keys(tables.trades(spark, data_dir), STRATEGY), STRATEGY
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown for each pair and each strategy."""
    keys = ["dimension", "group_name"]
    return equity.max_drawdown(
        explode_breakdowns(tables.trades(spark, data_dir), *keys), keys
    )


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period during which portfolio equity was below its running peak."""
    return equity.drawdown_episodes(tables.trades(spark, data_dir))


def daily_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's end-of-day equity and drawdown, filling in missing dates."""
    return equity.daily_equity(tables.trades(spark, data_dir), PAIR)


def strategy_historical_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical value at risk and expected shortfall from each strategy's daily PnL."""
    return risk.historical_var(
        drop_null_keys(tables.trades(spark, data_dir), STRATEGY), STRATEGY
    )


def risk_adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Sharpe ratio, Sortino ratio and recovery factor for each strategy."""
    return risk.risk_adjusted_returns(
        drop_null_keys(tables.trades(spark, data_dir), STRATEGY), STRATEGY
    )


def var_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair's daily PnL with the 95% value at risk from its previous 20 trading days."""
    return risk.var_backtest(tables.trades(spark, data_dir), PAIR)
