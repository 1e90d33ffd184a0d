"""End-of-day valuation: cumulative profit per strategy and pair, with open trades marked to the daily close."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pipwise.operators.valuation import BOOK, daily_marks, daily_valuation
from pipwise.runtime import checkpoint, run_concurrently
from pipwise.sources.releases import Release, publish

VALUATION_TABLE = "daily_valuation"


def run(trade_log: DataFrame, bars: DataFrame, output: str) -> Release:
    """Publish each pair's closing mark per day, and the realized and unrealized profit per strategy, pair and day."""
    marks = checkpoint(daily_marks(bars))
    with publish(trade_log.sparkSession, output) as release:
        run_concurrently(
            trade_log.sparkSession,
            marks=lambda: release.write_small(
                "daily_marks", marks, ["pair_name", "mark_date"]
            ),
            valuation=lambda: release.write(
                VALUATION_TABLE,
                checkpoint(daily_valuation(trade_log, marks)),
                ["mark_date", *BOOK],
            ),
        )
    return release
