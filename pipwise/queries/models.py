"""Queries that fit models to scenario, trade and price data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pipwise.models import (
    allocation,
    clusters,
    factor_model,
    forecast,
    tail_model,
    win_model,
)
from pipwise.schemas import PORTFOLIO, SHOCKS
from pipwise.sources import tables


def multi_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress portfolio PnL on all three factors and report the error on held-out scenarios."""
    return factor_model.multi_factor_model(tables.scenarios(spark, data_dir))


def tail_quantile_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 95% loss quantile as a linear function of the factors, to estimate value at risk under a given stress."""
    return tail_model.tail_quantile_model(tables.scenarios(spark, data_dir))


def tail_scenario_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the worst 5% of scenarios into four stress patterns."""
    scenarios = tables.scenarios(spark, data_dir).select(
        "scenario_id", "run_id", *SHOCKS, PORTFOLIO
    )
    return clusters.tail_scenario_clusters(scenarios)


def min_cvar_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weights of the three positions that minimize 95% expected shortfall (CVaR)."""
    return allocation.min_cvar_weights(tables.scenarios(spark, data_dir))


def trade_win_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Predict the win probability of trades entered at or after `cutoff`, training on trades closed before it."""
    scored = win_model.score_later_trades(tables.trades(spark, data_dir), cutoff)
    return scored.select(
        "trade_id",
        "pair_name",
        "strategy_name",
        "signal_type",
        "is_win",
        "win_probability",
    )


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next close per feed and pair with a small returns model, and report its test error."""
    return forecast.price_forecast(tables.load_valid_bars(spark, data_dir))
