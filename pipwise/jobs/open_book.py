"""Open book risk by historical simulation: applies each historical hourly market move to the current positions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pipwise.operators import exposure
from pipwise.operators.risk import book_risk
from pipwise.operators.screening import filter_valid_bars
from pipwise.runtime import checkpoint, run_concurrently
from pipwise.sources.releases import Release, publish

RISK_TABLE = "open_book_risk"


def run(trade_log: DataFrame, bars: DataFrame, output: str) -> Release:
    """Publish each pair's open position, the profit in every scenario, and VaR and CVaR per pair and in total."""
    positions = checkpoint(exposure.open_positions(trade_log))
    scenarios = checkpoint(
        exposure.historical_scenarios(positions, filter_valid_bars(bars))
    )
    with publish(trade_log.sparkSession, output) as release:
        run_concurrently(
            trade_log.sparkSession,
            positions=lambda: release.write_small(
                "open_positions", positions, ["pair_name"]
            ),
            scenarios=lambda: release.write(
                "scenario_profits", scenarios, ["bar_time"]
            ),
            risk=lambda: release.write_small(
                RISK_TABLE, book_risk(scenarios, exposure.pnl_columns())
            ),
        )
    return release
