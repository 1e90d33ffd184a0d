"""Restatement job: recomputes profit per strategy, pair and month after corrections and lists the changed trades."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pipwise.functions.sql import extend
from pipwise.functions.times import truncate_to_month
from pipwise.operators.restatement import restated_profit, trade_changes
from pipwise.runtime import checkpoint, run_concurrently
from pipwise.sources.releases import Release, publish

RESTATED_PROFIT = "restated_profit"
GROUP_KEYS = ("strategy_name", "pair_name", "exit_month")


def run(trade_log: DataFrame, corrections: DataFrame, output: str) -> Release:
    """Publish the restated profit, and every removed or added trade with the correction that caused the change."""
    changes = extend(
        trade_changes(trade_log, corrections),
        {"exit_month": truncate_to_month("exit_time")},
    )
    with publish(trade_log.sparkSession, output) as release:
        run_concurrently(
            trade_log.sparkSession,
            profit=lambda: release.write(
                RESTATED_PROFIT,
                checkpoint(restated_profit(changes, GROUP_KEYS)),
                GROUP_KEYS,
            ),
            trades=lambda: release.write_parquet(
                "changed_trades", changes.filter("change != 'KEPT'")
            ),
        )
    return release
