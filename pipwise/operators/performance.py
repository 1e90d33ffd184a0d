"""Trade performance metrics: win rate, profit factor and PnL statistics, overall or by group.

Inputs are trades with USD amounts, from `price_trades`, `normalize_trades` or a saved normalized log.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipwise.functions.measures import (
    COMBINED_SCORECARD_MEASURES,
    SCORECARD_MEASURES,
    PARTIAL_SCORECARD_MEASURES,
    profit_factor_expr,
    select_trade_measures,
    win_rate_pct,
)
from pipwise.functions.numbers import percent
from pipwise.functions.sql import (
    aggregate,
    all_of,
    explode_records,
    literal,
    alias_expressions,
    is_in,
)
from pipwise.operators.equity import max_drawdown, with_exit_date
from pipwise.operators.ranking import compare_groups, rank_groups
from pipwise.plans.blocks import over
from pipwise.plans.joins import join_aggregates, union_by_name, with_group_values
from pipwise.plans.quantiles import MEDIAN, quantiles
from pipwise.runtime import run_concurrently
from pipwise.schemas import NET

# Grouping columns for the performance report's two breakdowns, keyed by their label in long-format tables.
BREAKDOWNS = {"pair": "pair_name", "strategy": "strategy_name"}

_OUTCOME_COLUMNS = (
    "total_trades",
    "winning_trades",
    "losing_trades",
    "breakeven_trades",
)
_TOTALS = {
    "total_gross_pnl_usd": "gross_pnl_usd",
    "total_commission_usd": "commission_usd",
    "total_net_pnl_usd": NET,
    "average_net_pnl_usd": "average_trade_usd",
}
_WIN_LOSS_COLUMNS = (
    "best_trade_usd",
    "worst_trade_usd",
    "winning_pnl_usd",
    "losing_pnl_usd",
)


def drop_null_keys(trades: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop trades with a null in any key column."""
    return trades.filter(all_of(f"{key} IS NOT NULL" for key in keys))


def explode_breakdowns(
    trades: DataFrame,
    label_col: str,
    key_col: str,
    breakdowns: Mapping[str, str] = BREAKDOWNS,
) -> DataFrame:
    """Explode each trade into one row per non-null breakdown key, so all breakdowns can be aggregated in one pass."""
    explode_expr = explode_records(
        {label_col: literal(name), key_col: column}
        for name, column in breakdowns.items()
    )
    return drop_null_keys(trades.selectExpr("*", explode_expr), [key_col])


def win_rate(trades: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count winning, losing and breakeven trades, and compute the win rate as a percentage of all trades."""
    return aggregate(
        trades, by, select_trade_measures(*_OUTCOME_COLUMNS, "win_rate_pct")
    )


def profit_factor(trades: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute total winning PnL, total losing PnL and their ratio, which is infinite when there are no losses."""
    return aggregate(
        trades,
        by,
        select_trade_measures("winning_pnl_usd", "losing_pnl_usd", "profit_factor"),
    )


def profit_summary(trades: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the summary metrics that are independent of trade order."""
    measures = select_trade_measures(
        *_OUTCOME_COLUMNS,
        "win_rate_pct",
        *_WIN_LOSS_COLUMNS,
        "profit_factor",
        **_TOTALS,
    )
    return quantiles(trades, NET, {"middle": MEDIAN}, by, measures=measures).selectExpr(
        *by,
        *_OUTCOME_COLUMNS,
        "win_rate_pct",
        *_TOTALS,
        "middle.cutoff AS median_net_pnl_usd",
        *_WIN_LOSS_COLUMNS,
        "profit_factor",
    )


def pnl_statistics(trades: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute outcome counts and the total, mean, exact median, best and worst net PnL."""
    net_pnl_cols = ("total_net_pnl_usd", "average_net_pnl_usd", "median_net_pnl_usd")
    return profit_summary(trades, by).select(
        *by, *_OUTCOME_COLUMNS, *net_pnl_cols, *_WIN_LOSS_COLUMNS
    )


def performance_summary(trades: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute all sixteen summary metrics, from trade counts to maximum drawdown."""
    summaries = run_concurrently(
        trades.sparkSession,
        profit=lambda: profit_summary(trades, by),
        drawdown=lambda: max_drawdown(trades, by).select(*by, "max_drawdown_usd"),
    )
    return join_aggregates(list(summaries.values()), by)


def group_performance(trades: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the eleven scorecard measures per group, excluding null keys. Supports streaming DataFrames."""
    return aggregate(drop_null_keys(trades, by), by, SCORECARD_MEASURES)


def pair_performance(trades: DataFrame) -> DataFrame:
    """Return the scorecard for each currency pair, ranked by net PnL."""
    return rank_groups(
        group_performance(trades, ["pair_name"]), "pair_name", bounded=True
    )


def strategy_performance(trades: DataFrame) -> DataFrame:
    """Return the scorecard for each strategy, ranked by net PnL. Names are compared exactly as logged."""
    return rank_groups(group_performance(trades, ["strategy_name"]), "strategy_name")


def strategy_comparison(
    trades: DataFrame, signal_types: Sequence[str] | None = None
) -> DataFrame:
    """Rank strategies by PnL, optionally restricted to the given signal types."""
    filtered_df = (
        trades
        if signal_types is None
        else trades.filter(is_in("signal_type", signal_types))
    )
    return compare_groups(
        group_performance(filtered_df, ["strategy_name"]), "strategy_name"
    )


def net_pnl_bars(
    trades: DataFrame, breakdowns: Mapping[str, str] = BREAKDOWNS
) -> DataFrame:
    """Build bar chart data for each breakdown, ranked by ascending net PnL. A total of exactly 0 counts as a gain."""
    keys = ["chart", "category"]
    totals_df = aggregate(
        explode_breakdowns(trades, *keys, breakdowns), keys, select_trade_measures(NET)
    )
    ranked_df = rank_groups(totals_df, "category", by=["chart"], ascending=True)
    return ranked_df.selectExpr(*keys, "position", NET, f"{NET} >= 0 AS is_gain")


def performance_cube(trades: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the scorecard for every subset of `dimensions`, with null marking a rolled-up dimension.

    A trade with a null dimension is counted only where that dimension is rolled up. Trades are pre-aggregated by all
    dimensions, so the cube expands partial aggregates rather than individual trades.
    """
    has_valid_keys = all_of(
        f"grouping({name}) = 1 OR {name} IS NOT NULL" for name in dimensions
    )
    preaggregated_df = aggregate(trades, dimensions, PARTIAL_SCORECARD_MEASURES)
    cube_df = preaggregated_df.cube(*dimensions).agg(
        *map(
            F.expr,
            alias_expressions(
                COMBINED_SCORECARD_MEASURES | {"_is_labelled": has_valid_keys}
            ),
        )
    )
    return cube_df.filter("_is_labelled").drop("_is_labelled")


def trade_shares(trades: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's trade count and percentage of all trades. Null keys form their own group."""
    counts_df = aggregate(trades, by, {"trades": "count(*)"})
    with_total_df = with_group_values(
        counts_df, aggregate(counts_df, [], {"all_trades": "sum(trades)"})
    )
    return with_total_df.selectExpr(
        *by, "trades", f"{percent('trades', 'all_trades')} AS share_pct"
    )


def extreme_trades(trades: DataFrame, by: Sequence[str], top_n: int = 5) -> DataFrame:
    """Return each group's `top_n` best and worst trades by net PnL.

    Spark optimizes the `row_number` filter to keep at most `top_n` rows per group and task before the shuffle.
    """
    detail_cols = ("trade_id", "pair_name", "exit_time", NET)
    tiebreakers = ("trade_id NULLS LAST", "exit_time NULLS LAST", "pair_name")

    def select_top_trades(label: str, sort_direction: str) -> DataFrame:
        position_expr = f"row_number() {over(by, [f'{NET} {sort_direction}', *tiebreakers])} AS position"
        columns = dict.fromkeys(
            [*by, f"{literal(label)} AS side", position_expr, *detail_cols]
        )
        return (
            drop_null_keys(trades, by)
            .selectExpr(*columns)
            .filter(f"position <= {int(top_n)}")
        )

    return union_by_name(
        [select_top_trades("best", "DESC"), select_top_trades("worst", "ASC")]
    )


def rolling_performance(
    trades: DataFrame, by: Sequence[str], window_days: int = 30
) -> DataFrame:
    """Compute trade count, win rate, net PnL and profit factor over the trailing `window_days` calendar days.

    Trades are pre-aggregated by day, so the window input and the result have one row per group and exit date.
    """
    daily_measures = select_trade_measures(
        "total_trades", "winning_trades", NET, "winning_pnl_usd", "losing_pnl_usd"
    )
    daily_df = aggregate(
        with_exit_date(drop_null_keys(trades, by)), [*by, "exit_date"], daily_measures
    )
    window_spec = over(
        by,
        ["unix_date(exit_date)"],
        f"RANGE BETWEEN {int(window_days) - 1} PRECEDING AND CURRENT ROW",
    )
    rolling_sums = {name: f"sum({name}) {window_spec}" for name in daily_measures}
    measures = {
        "total_trades": rolling_sums["total_trades"],
        "win_rate_pct": win_rate_pct(
            rolling_sums["winning_trades"], rolling_sums["total_trades"]
        ),
        NET: rolling_sums[NET],
        "profit_factor": profit_factor_expr(
            rolling_sums["winning_pnl_usd"], rolling_sums["losing_pnl_usd"]
        ),
    }
    return daily_df.selectExpr(*by, "exit_date", *alias_expressions(measures))


def approx_pnl_quantiles(
    trades: DataFrame,
    by: Sequence[str],
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate net PnL percentiles in one pass using a sketch. The relative rank error is at most 1 / `accuracy`."""
    probabilities = ", ".join(literal(percentile / 100) for percentile in percentiles)
    percentiles_expr = (
        f"percentile_approx({NET}, array({probabilities}), {int(accuracy)})"
    )
    estimates_df = aggregate(
        drop_null_keys(trades, by),
        by,
        {"_trades": "count(*)", "_estimates": percentiles_expr},
    )
    records = (
        {
            "percentile_pct": literal(percentile),
            "trades": "_trades",
            NET: f"_estimates[{index}]",
        }
        for index, percentile in enumerate(percentiles)
    )
    return estimates_df.selectExpr(*by, explode_records(records))
