"""Rank groups by net PnL.

PnL is rounded to cents for comparison. The number of groups (e.g. strategies) can grow with the trade log, so ranks
are computed in ordered blocks. Pass `bounded` for fixed-cardinality keys (e.g. currency pairs) to use a single window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pipwise.functions.numbers import round_to_cents
from pipwise.functions.sql import quoted
from pipwise.plans.blocks import Blocks
from pipwise.plans.scans import with_row_number, with_rank
from pipwise.runtime import checkpoint
from pipwise.schemas import NET


def rank_groups(
    totals: DataFrame,
    key: str,
    by: Sequence[str] = (),
    ascending: bool = False,
    bounded: bool = False,
) -> DataFrame:
    """Prepend `position`, the row number by net PnL (descending unless `ascending`), breaking ties on `key`."""
    ranked_df = with_row_number(
        _order_by_profit(totals, key, by, ascending, bounded), "position"
    ).rows
    return ranked_df.selectExpr(
        "int(position) AS position", *map(quoted, totals.columns)
    )


def compare_groups(totals: DataFrame, key: str, bounded: bool = False) -> DataFrame:
    """Prepend `net_rank`, the rank by descending net PnL. Ties share a rank and leave gaps, as in SQL `RANK`."""
    ranked_df = with_rank(
        _order_by_profit(totals, key, (), False, bounded), "net_rank"
    ).rows
    return ranked_df.selectExpr(
        "int(net_rank) AS net_rank", *map(quoted, totals.columns)
    )


def _order_by_profit(
    totals: DataFrame, key: str, by: Sequence[str], ascending: bool, bounded: bool
) -> Blocks:
    sort_keys = [round_to_cents(NET if ascending else f"-{NET}"), key]
    if bounded:
        return Blocks.whole(totals, sort_keys, by)
    # If Spark coalesces the materialized totals into one partition, they are too small to be worth sampling.
    totals = checkpoint(totals)
    return (
        Blocks.split(totals, sort_keys, by)
        if totals.rdd.getNumPartitions() > 1
        else Blocks.whole(totals, sort_keys, by)
    )
