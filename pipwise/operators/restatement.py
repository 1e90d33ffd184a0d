"""Restate logged PnL by applying trade corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pipwise.functions.numbers import total
from pipwise.functions.sql import aggregate, extend
from pipwise.operators.normalization import price_trades
from pipwise.operators.versions import (
    TRADE_KEY,
    latest_corrections,
    drop_cancelled_trades,
)
from pipwise.plans.joins import join_lookup, union_by_name
from pipwise.schemas import NET

# Filter condition for each restatement category.
_CHANGE_FILTERS = {
    "logged": "change != 'ADDED'",
    "removed": "change = 'REMOVED'",
    "added": "change = 'ADDED'",
    "restated": "change != 'REMOVED'",
}


def trade_changes(trade_log: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return valid trades from the log and the latest corrections, tagged with `change` and `correction_id`.

    A logged trade is 'REMOVED' if any correction matches its ID, even an invalid one, and 'KEPT' otherwise.
    """
    latest_df = latest_corrections(corrections)
    logged_df = join_lookup(
        price_trades(trade_log),
        latest_df.select(*TRADE_KEY, "correction_id"),
        TRADE_KEY,
        "left",
    )
    logged_df = extend(
        logged_df, {"change": "IF(correction_id IS NULL, 'KEPT', 'REMOVED')"}
    )
    return union_by_name(
        [
            logged_df,
            extend(
                price_trades(drop_cancelled_trades(latest_df)), {"change": "'ADDED'"}
            ),
        ]
    )


def restated_profit(changes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate `trade_changes` into the count and net PnL of logged, removed, added and restated trades per group."""
    measures = {}
    for category, condition in _CHANGE_FILTERS.items():
        measures[f"{category}_trades"] = f"count_if({condition})"
        measures[f"{category}_net_usd"] = total(f"IF({condition}, {NET}, 0D)")
    return aggregate(changes, by, measures)
