"""Queries for scenario-based portfolio risk and factor sensitivity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pipwise.operators import distributions, risk, sensitivity
from pipwise.schemas import PORTFOLIO, SCENARIO_PNLS, SHOCKS
from pipwise.sources import tables

RUN = ("run_id",)


def scenario_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, volatility, outcome probabilities, min and max of portfolio PnL across all runs."""
    return risk.scenario_statistics(tables.scenarios(spark, data_dir))


def risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve portfolio risk metrics across all runs on the fly."""
    return risk.risk_metrics(tables.scenarios(spark, data_dir))


def risk_metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve portfolio risk metrics for each risk run."""
    return risk.risk_profile(tables.scenarios(spark, data_dir), by=RUN).select(
        *RUN, *risk.metric_labels()
    )


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact value at risk and expected shortfall for the portfolio and each standalone position."""
    return risk.value_at_risk(tables.scenarios(spark, data_dir), SCENARIO_PNLS)


def tail_quantiles(
    spark: SparkSession, data_dir: str, levels: Sequence[float] = (90, 95, 99)
) -> DataFrame:
    """Compute each risk run's loss quantile and value at risk at the given confidence levels."""
    return risk.tail_quantiles(tables.scenarios(spark, data_dir), levels=levels, by=RUN)


def expected_shortfall(
    spark: SparkSession, data_dir: str, levels: Sequence[float] = (97.5,)
) -> DataFrame:
    """Compute each risk run's expected shortfall, by default at the 97.5% level used in banking regulation."""
    return risk.expected_shortfall(
        tables.scenarios(spark, data_dir), levels=levels, by=RUN
    )


def approx_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate portfolio value at risk and expected shortfall from a quantile sketch."""
    return risk.approx_tail_risk(tables.scenarios(spark, data_dir))


def tail_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worst 5% of scenarios in each risk run."""
    return risk.tail_scenarios(tables.scenarios(spark, data_dir), by=RUN).selectExpr(
        *RUN,
        "scenario_id",
        *SHOCKS,
        PORTFOLIO,
        "cutoff_usd",
        "in_inner_tail AS in_worst_1pct",
    )


def tail_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each risk run's expected shortfall into contributions from the three positions."""
    return risk.tail_contributions(tables.scenarios(spark, data_dir), by=RUN)


def tail_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 40-bin histogram of scenario PnL, with the loss tail and risk markers."""
    return distributions.tail_histogram(tables.scenarios(spark, data_dir))


def risk_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize portfolio PnL across 20 volatility shock bins."""
    return distributions.risk_return(tables.scenarios(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """Return a deterministic uniform sample of scenarios for the scatter plots."""
    points = tables.scenarios(spark, data_dir).select(
        "scenario_id", *RUN, "parallel_shift", "vol_shock", PORTFOLIO
    )
    return distributions.uniform_sample(points, size)


def scenario_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, maximum and minimum PnL for the full scenario ID range and for each half."""
    scenarios = tables.scenarios(spark, data_dir)
    return risk.scenario_kpis(scenarios, risk.split_id_range(scenarios))


def constant_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each factor is constant within each risk run."""
    return sensitivity.constant_factors(tables.scenarios(spark, data_dir), by=RUN)


def stress_sensitivity(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Rank the three stress factors by how strongly they drive portfolio PnL."""
    return sensitivity.stress_sensitivity(
        tables.scenarios(spark, data_dir), strict=strict
    )


def factor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each factor's correlation with portfolio PnL across all runs."""
    return sensitivity.factor_correlation(tables.scenarios(spark, data_dir))


def rank_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and label the stress factors within each risk run."""
    return sensitivity.stress_sensitivity(tables.scenarios(spark, data_dir), by=RUN)


def dominant_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dominant stress factor for each risk run."""
    return sensitivity.dominant_factor(tables.scenarios(spark, data_dir), by=RUN)


def factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate position and portfolio sensitivities to each factor per risk run."""
    return sensitivity.factor_regression(
        tables.scenarios(spark, data_dir), pnls=SCENARIO_PNLS, by=RUN
    )


def regression_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 200 points on the regression line of portfolio PnL against parallel shift."""
    return sensitivity.regression_line(tables.scenarios(spark, data_dir))
