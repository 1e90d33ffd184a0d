"""Equity curves and drawdowns, computed from cumulative net PnL in trade exit order.

Equity starts at 0 with no initial capital, so a portfolio whose first trade is a loss is already in drawdown.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pipwise.functions.measures import select_trade_measures
from pipwise.functions.numbers import to_integer_cents
from pipwise.functions.sql import (
    aggregate,
    extend,
    alias_expressions,
    create_single_row_df,
    quoted,
)
from pipwise.functions.times import to_date, seconds_since_origin
from pipwise.plans.blocks import Blocks, nulls_last, over
from pipwise.plans.scans import number_rows, running_totals, summarize_path
from pipwise.schemas import NET

_NULL_TIME_SENTINEL = 2**63 - 1
_BLOCKS_PER_CORE = 3

# Sort by exit time in whole seconds, then trade ID, with nulls last. Net PnL breaks ties between duplicate IDs.
TRADE_ORDER = (
    f"coalesce({seconds_since_origin('exit_time')}, {_NULL_TIME_SENTINEL})",
    *nulls_last("trade_id"),
    NET,
)

_CURVE_AMOUNTS = {
    "cumulative_net_pnl_usd": "running_total",
    "running_peak_usd": "running_peak",
    "drawdown_usd": "running_total - running_peak",
}


def order_by_exit(trades: DataFrame, by: Sequence[str] = ()) -> Blocks:
    """Return each group's net PnL as a series in exit order."""
    return Blocks.split(
        _select_net_pnl(trades, by), TRADE_ORDER, by, per_core=_BLOCKS_PER_CORE
    ).one_per_task()


def equity_paths(trades: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize each group's equity curve with `summarize_path`."""
    # The blocks are read only once here, so the partition ID is a safe tiebreaker for duplicate trades.
    sort_keys = [*TRADE_ORDER, "spark_partition_id()"]
    series = Blocks.split(
        _select_net_pnl(trades, by),
        sort_keys,
        by,
        keep_ties=True,
        per_core=_BLOCKS_PER_CORE,
    )
    return summarize_path(series.one_per_task(), NET)


def _select_net_pnl(trades: DataFrame, by: Sequence[str]) -> DataFrame:
    return trades.select(*dict.fromkeys([*by, "exit_time", "trade_id", NET]))


def order_trades(trades: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `trade_number`, the 1-based row number in exit order within each group."""
    return number_rows(trades, TRADE_ORDER, by, "trade_number")


def with_origin(curve_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Prepend a row to each curve with all columns except `by` set to 0. An ungrouped curve gets one even if empty."""
    zero_exprs = {
        name: f"CAST(0 AS {dtype})" for name, dtype in curve_df.dtypes if name not in by
    }
    if not by:
        return create_single_row_df(
            curve_df.sparkSession, *alias_expressions(zero_exprs)
        ).unionByName(curve_df)
    exploded_df = curve_df.selectExpr(
        "*",
        "explode(IF(trade_number = 1, array(true, false), array(false))) AS _is_origin",
    )
    with_origin_df = extend(
        exploded_df,
        {
            name: f"IF(_is_origin, {zero_expr}, {quoted(name)})"
            for name, zero_expr in zero_exprs.items()
        },
    )
    return with_origin_df.drop("_is_origin")


def running_equity(trades: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the trade number, cumulative net PnL, running peak and drawdown (at most 0) for each trade."""
    running_totals_df = running_totals(order_by_exit(trades, by), NET)
    return running_totals_df.selectExpr(
        *by, "step AS trade_number", *alias_expressions(_CURVE_AMOUNTS)
    )


def equity_curve(trades: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `running_equity` with an origin row. The partitions of an ungrouped curve are in trade order."""
    return with_origin(running_equity(trades, by), by)


def max_drawdown(trades: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's trade count, final equity, peak equity and maximum drawdown (as a positive amount)."""
    return equity_paths(trades, by).selectExpr(
        *by,
        "steps AS total_trades",
        f"final AS {NET}",
        "high AS peak_usd",
        "fall AS max_drawdown_usd",
    )


def drawdown_episodes(trades: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per drawdown episode with its peak, trough, recovery, duration and depth.

    Equity is accumulated in integer cents so that recovery to the peak can be detected exactly.
    """
    series = order_by_exit(trades, by)
    running_totals_df = running_totals(
        series.with_rows(extend(series.rows, {"cents": to_integer_cents(NET)})), "cents"
    )
    episodes_df = aggregate(
        running_totals_df.filter("running_total < running_peak"),
        [*by, "peak_step"],
        {
            "trough_trade": "min(struct(running_total, step)).step",
            "recovery_trade": "IF(max(step) < max(steps), max(step) + 1, NULL)",
            "trades_under_water": "count(*)",
            "depth_cents": "max(running_peak - running_total)",
        },
    )
    return episodes_df.withColumnRenamed("peak_step", "peak_trade")


def with_exit_date(trades: DataFrame) -> DataFrame:
    """Drop trades with a null exit time and add `exit_date`."""
    return extend(
        trades.filter("exit_time IS NOT NULL"), {"exit_date": to_date("exit_time")}
    )


def daily_equity(trades: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute end-of-day equity, peak and drawdown for every calendar day from a group's first exit to its last."""
    daily_df = aggregate(
        with_exit_date(trades),
        [*by, "exit_date"],
        select_trade_measures(NET, trades="total_trades"),
    )
    gap_days_expr = f"coalesce(datediff(lead(exit_date) {over(by, ['exit_date'])}, exit_date) - 1, 0)"
    gap_filled_df = (
        daily_df.selectExpr("*", f"{gap_days_expr} AS quiet_days")
        .selectExpr("*", "explode(sequence(0, quiet_days)) AS days_later")
        .selectExpr(
            *by,
            "date_add(exit_date, days_later) AS exit_date",
            "IF(days_later = 0, trades, 0) AS trades",
            f"IF(days_later = 0, {NET}, 0) AS {NET}",
        )
    )
    running_totals_df = running_totals(
        Blocks.whole(gap_filled_df, ["exit_date"], by), NET
    )
    return running_totals_df.selectExpr(
        *gap_filled_df.columns, *alias_expressions(_CURVE_AMOUNTS)
    )
