"""End-to-end analysis pipeline: runs the audit, normalization, performance and risk stages in sequence."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pipwise.errors import StageFailedError
from pipwise.functions.sql import aggregate, literal
from pipwise.jobs import audit, normalize, performance, risk
from pipwise.jobs.common import Inputs
from pipwise.operators import market, sensitivity
from pipwise.operators.normalization import normalization_totals, price_trades
from pipwise.operators.performance import (
    pair_performance,
    performance_summary,
    strategy_performance,
)
from pipwise.operators.risk import metric_labels, risk_profile
from pipwise.operators.screening import screen_bars, screen_scenarios
from pipwise.plans.joins import join_aggregates
from pipwise.runtime import checkpoint, run_concurrently
from pipwise.schemas import SUPPORTED_PAIRS
from pipwise.sources.csv_tables import screen_normalized
from pipwise.sources.releases import Release, get_latest_release


def run(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    strict: bool = False,
    pairs: Sequence[str] = SUPPORTED_PAIRS,
    parquet_log: bool = False,
) -> dict[str, Release]:
    """Run the four stages, each publishing its tables and report to its own subdirectory of `output`.

    Raises `StageFailedError` on the first stage that fails. The pipeline is always safe to rerun. `pairs` and
    `parquet_log` are forwarded to the normalization stage.
    """
    releases: dict[str, Release] = {}
    stages: dict[str, Callable[[str], Release]] = {
        "audit": lambda stage_dir: audit.run(spark, inputs, stage_dir, strict),
        "normalize": lambda stage_dir: normalize.run(
            spark, inputs.trades, stage_dir, strict, pairs, parquet_log
        ),
        "performance": lambda stage_dir: performance.run(
            spark, releases["normalize"].location(normalize.NORMALIZED_LOG), stage_dir
        ),
        "risk": lambda stage_dir: risk.run(spark, inputs.scenarios, stage_dir, strict),
    }
    for name, run_stage in stages.items():
        try:
            releases[name] = run_stage(f"{output}/{name}")
        except Exception as error:
            raise StageFailedError(name, error) from error
    return releases


def compute_control_totals(spark: SparkSession, output: str) -> DataFrame:
    """Return one row of control totals from the latest releases under `output`, for cross-stage reconciliation."""

    def make_agg_task(
        stage: str, table: str, column_types: dict[str, str], **agg_exprs: str
    ) -> Callable[[], DataFrame]:
        return lambda: aggregate(
            get_latest_release(spark, f"{output}/{stage}").read(table, column_types),
            [],
            agg_exprs,
        )

    def metric_expr(column: str) -> str:
        return (
            f"max(IF(metric = {literal(metric_labels()[column])}, metric_value, NULL))"
        )

    pnl_col = "total_net_pnl_usd"
    log_path = get_latest_release(spark, f"{output}/normalize").location(
        normalize.NORMALIZED_LOG
    )
    totals = run_concurrently(
        spark,
        audit=make_agg_task(
            "audit",
            "source_quality",
            {"row_count": "bigint"},
            audited_rows="sum(row_count)",
        ),
        log=lambda: aggregate(
            screen_normalized(spark, log_path).rows,
            [],
            {"normalized_trades": "count(*)"},
        ),
        summary=make_agg_task(
            "performance",
            "performance_summary",
            {pnl_col: "double"},
            total_net_pnl_usd=f"max({pnl_col})",
        ),
        pairs=make_agg_task(
            "performance",
            "pair_performance",
            {"pair_name": "string"},
            pair_rows="count(*)",
        ),
        strategies=make_agg_task(
            "performance",
            "strategy_performance",
            {"strategy_name": "string"},
            strategy_rows="count(*)",
        ),
        curve=make_agg_task(
            "performance",
            "equity_curve",
            {"trade_number": "bigint"},
            equity_curve_rows="count(*)",
        ),
        risk=make_agg_task(
            "risk",
            "risk_metrics",
            {"metric": "string", "metric_value": "double"},
            scenarios=f"bigint({metric_expr('scenarios')})",
            var_95_usd=metric_expr("var_95_usd"),
        ),
    )
    return join_aggregates(list(totals.values()))


def analyze(spark: SparkSession, inputs: Inputs) -> dict[str, DataFrame]:
    """Compute the tables for all four reports concurrently and return them by name, without publishing."""
    sources = audit.open_sources(spark, inputs)
    trades = price_trades(sources["trades"].typed)
    scenarios = screen_scenarios(sources["scenarios"].typed).accepted
    tables = run_concurrently(
        spark,
        source_quality=lambda: checkpoint(audit.source_quality(sources.values())),
        price_coverage=lambda: checkpoint(
            market.price_coverage(screen_bars(sources["prices"].typed).accepted)
        ),
        normalization_totals=lambda: checkpoint(normalization_totals(trades)),
        performance_summary=lambda: checkpoint(performance_summary(trades)),
        pair_performance=lambda: checkpoint(pair_performance(trades)),
        strategy_performance=lambda: strategy_performance(trades),
        scenario_validation=lambda: checkpoint(
            risk.scenario_validation(sources["scenarios"].stored, scenarios)
        ),
        risk_profile=lambda: checkpoint(risk_profile(scenarios)),
        stress_sensitivity=lambda: checkpoint(
            sensitivity.stress_sensitivity(scenarios)
        ),
    )
    tables["data_volumes"] = audit.data_volumes(tables["source_quality"])
    tables["dominant_factor"] = sensitivity.top_factor(tables["stress_sensitivity"])
    return tables
