"""Aggregate expressions for the performance, risk and price tables.

Each is a built-in aggregate with a fixed-size state. Spark partially aggregates them before the shuffle, so a skewed
group costs no more than a small one, and the same definitions work for both batch and streaming jobs.
"""

from __future__ import annotations

from pipwise.functions.numbers import INFINITY, percent, total
from pipwise.schemas import NET

WIN_COUNT = f"count_if({NET} > 0)"
WINNING_PNL_USD = total(f"IF({NET} > 0, {NET}, 0D)")
LOSING_PNL_USD = total(f"IF({NET} < 0, -{NET}, 0D)")


def win_rate_pct(win_count: str, trade_count: str) -> str:
    """Return wins as a percentage of all trades, including breakevens, or 0 if there are no trades."""
    return f"coalesce({percent(win_count, trade_count)}, 0D)"


def profit_factor_expr(winning_pnl: str, losing_pnl: str) -> str:
    """Return the profit factor: total gains divided by total losses, or infinity if there are no losses."""
    return f"IF({losing_pnl} > 0, try_divide({winning_pnl}, {losing_pnl}), {INFINITY})"


def as_loss(pnl: str) -> str:
    """Convert P&L to a non-negative loss. Nulls are preserved, because missing data does not mean zero risk."""
    return f"IF({pnl} >= 0, 0D, -({pnl}))"


TRADE_MEASURES = {
    "total_trades": "count(*)",
    "winning_trades": WIN_COUNT,
    "losing_trades": f"count_if({NET} < 0)",
    "breakeven_trades": f"count_if({NET} = 0)",
    "win_rate_pct": win_rate_pct(WIN_COUNT, "count(*)"),
    "gross_pnl_usd": total("gross_pnl_usd"),
    "commission_usd": total("commission_usd"),
    "net_pnl_usd": total(NET),
    "average_trade_usd": f"avg({NET})",
    "best_trade_usd": f"max({NET})",
    "worst_trade_usd": f"min({NET})",
    "winning_pnl_usd": WINNING_PNL_USD,
    "losing_pnl_usd": LOSING_PNL_USD,
    "profit_factor": profit_factor_expr(WINNING_PNL_USD, LOSING_PNL_USD),
}


def select_trade_measures(*names: str, **aliases: str) -> dict[str, str]:
    """Select measures from `TRADE_MEASURES`. A keyword argument such as `trades="total_trades"` aliases a measure."""
    selected = {name: name for name in names} | aliases
    return {name: TRADE_MEASURES[measure] for name, measure in selected.items()}


SCORECARD_MEASURES = select_trade_measures(
    "total_trades",
    "winning_trades",
    "losing_trades",
    "win_rate_pct",
    "gross_pnl_usd",
    "commission_usd",
    "net_pnl_usd",
    "average_trade_usd",
    "best_trade_usd",
    "worst_trade_usd",
    "profit_factor",
)

# Per-group `PARTIAL_SCORECARD_MEASURES` can be rolled up into a combined scorecard without rescanning the trades.
PARTIAL_SCORECARD_MEASURES = SCORECARD_MEASURES | select_trade_measures(
    "winning_pnl_usd", "losing_pnl_usd"
)
COMBINED_SCORECARD_MEASURES = {name: f"sum({name})" for name in SCORECARD_MEASURES} | {
    "win_rate_pct": win_rate_pct("sum(winning_trades)", "sum(total_trades)"),
    "average_trade_usd": f"try_divide(sum({NET}), sum(total_trades))",
    "best_trade_usd": "max(best_trade_usd)",
    "worst_trade_usd": "min(worst_trade_usd)",
    "profit_factor": profit_factor_expr("sum(winning_pnl_usd)", "sum(losing_pnl_usd)"),
}


def scenario_measures(pnl: str) -> dict[str, str]:
    """Return the count, mean, sample standard deviation, loss and profit probabilities, min and max of scenario P&L."""
    return {
        "scenarios": f"count({pnl})",
        "expected_pnl_usd": f"avg({pnl})",
        "volatility_usd": f"stddev_samp({pnl})",
        "loss_probability_pct": percent(f"count_if({pnl} < 0)", f"count({pnl})"),
        "profit_probability_pct": percent(f"count_if({pnl} > 0)", f"count({pnl})"),
        "worst_pnl_usd": f"min({pnl})",
        "best_pnl_usd": f"max({pnl})",
    }


# Break ties between bars for the same hour by latest arrival time, then by highest close price.
_LATEST_BAR = "max(struct(bar_time, received_at, close_price))"

PRICE_MEASURES = {
    "bars": "count(*)",
    "current_bar_time": f"{_LATEST_BAR}.bar_time",
    "current_price": f"{_LATEST_BAR}.close_price",
    "highest_price": "max(high_price)",
    "lowest_price": "min(low_price)",
    "average_price": "avg(close_price)",
}
