"""Trade performance job: computes the summary, rankings and equity curve from a published normalized log."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pipwise import filesystem
from pipwise.functions.sql import (
    aggregate,
    all_of,
    double,
    extend,
    alias_expressions,
    create_single_row_df,
)
from pipwise.jobs.common import ORDER_BY_POSITION, write_report
from pipwise.operators.distributions import PNL_RANGE, pnl_histogram
from pipwise.operators.equity import equity_curve
from pipwise.operators.performance import (
    pair_performance,
    profit_summary,
    strategy_performance,
)
from pipwise.runtime import Stage, checkpoint, staging, run_concurrently
from pipwise.sources.csv_tables import read_back, screen_normalized
from pipwise.sources.releases import Release, publish

EQUITY_CURVE = "equity_curve"


def run(spark: SparkSession, normalized_log: str, output: str) -> Release:
    """Publish the performance tables, the equity curve, the profit distribution and a report.

    Raises if the log or a required column is missing, or if the log contains an invalid amount.
    """
    with staging(spark, "performance") as stage:
        trades, pnl_range = _load_validated_trades(spark, str(normalized_log), stage)
        with publish(spark, output) as release:
            run_concurrently(
                spark,
                summary=lambda: _write_curve_and_summary(release, trades),
                pairs=lambda: release.write_small(
                    "pair_performance",
                    checkpoint(pair_performance(trades)),
                    **ORDER_BY_POSITION,
                ),
                strategies=lambda: release.write(
                    "strategy_performance",
                    strategy_performance(trades),
                    **ORDER_BY_POSITION,
                ),
                bins=lambda: _write_histogram(release, trades, pnl_range),
            )
            write_report(release, grows=True)
    return release


def write_equity_curve(release: Release, trades: DataFrame) -> float:
    """Write the portfolio equity curve in trade order and return the maximum drawdown observed during the write.

    The curve's partitions are already in trade order, so the write needs no additional shuffle.
    """
    curve = equity_curve(trades).sortWithinPartitions("trade_number")
    observation = Observation()
    release.write(
        EQUITY_CURVE,
        curve.observe(observation, F.expr("abs(min(drawdown_usd)) AS deepest")),
    )
    release.note(
        EQUITY_CURVE,
        read_back(release.spark, release.location(EQUITY_CURVE), curve.schema),
    )
    return observation.get["deepest"]


def _load_validated_trades(
    spark: SparkSession, normalized_log: str, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the validated trades, backed by Parquet, and their `PNL_RANGE`.

    A CSV log is parsed, validated and profiled in a single pass while it is staged.
    """
    screening = screen_normalized(spark, normalized_log)
    agg_exprs = PNL_RANGE | {
        "invalid": f"count_if({all_of(screening.checks.values())} IS NOT TRUE)"
    }
    if filesystem.is_parquet(spark, normalized_log):
        metrics = aggregate(screening.rows, [], agg_exprs).collect()[0]
    else:
        observation = Observation()
        screening = replace(
            screening,
            rows=stage(
                screening.rows.observe(
                    observation, *map(F.expr, alias_expressions(agg_exprs))
                )
            ),
        )
        metrics = observation.get
    if metrics["invalid"]:
        screening.require_clean()
    return screening.rows, create_single_row_df(
        spark, *alias_expressions({name: double(metrics[name]) for name in PNL_RANGE})
    )


def _write_histogram(release: Release, trades: DataFrame, pnl_range: DataFrame) -> None:
    release.write_small(
        "pnl_histogram",
        checkpoint(pnl_histogram(trades, span=pnl_range)),
        ["bin_number"],
    )


def _write_curve_and_summary(release: Release, trades: DataFrame) -> None:
    results = run_concurrently(
        release.spark,
        profit=lambda: checkpoint(profit_summary(trades)),
        curve=lambda: write_equity_curve(release, trades),
    )
    release.write_small(
        "performance_summary",
        extend(results["profit"], {"max_drawdown_usd": double(results["curve"])}),
    )
