"""Daily mark-to-market valuation of the book: realized and unrealized profit at each day's close."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipwise.functions import pnl
from pipwise.functions.numbers import is_positive
from pipwise.functions.sql import aggregate, extend, alias_expressions, is_in
from pipwise.functions.times import to_date
from pipwise.operators.market import filter_never_closed
from pipwise.operators.normalization import positions
from pipwise.operators.screening import filter_valid_bars
from pipwise.plans.blocks import ROWS_THROUGH_CURRENT, over
from pipwise.plans.joins import union_by_name
from pipwise.runtime import checkpoint
from pipwise.schemas import SUPPORTED_PAIRS

BOOK = ("strategy_name", "pair_name")

# These sums are enough to value open trades at any price, which avoids joining individual trades to prices.
_SIGNED_SIZE = "IF(direction = 'LONG', position_size, -position_size)"
_POSITION_MEASURES = {
    "open_trades": "1",
    "size": _SIGNED_SIZE,
    "cost": f"{_SIGNED_SIZE} * entry_price",
    "fees": "commission",
}
_AMOUNTS = (*_POSITION_MEASURES, "realized_usd")


def daily_marks(bars: DataFrame, pairs: Sequence[str] = SUPPORTED_PAIRS) -> DataFrame:
    """Return the `mark_price` per pair and `mark_date`: the day's last positive close across all feeds."""
    quotes = filter_valid_bars(bars).filter(
        f"{is_in('pair_name', pairs)} AND close_price > 0"
    )
    last_close = {
        "mark_price": "max(struct(bar_time, received_at, close_price)).close_price"
    }
    return aggregate(
        extend(quotes, {"mark_date": to_date("bar_time")}),
        ["pair_name", "mark_date"],
        last_close,
    )


def daily_valuation(
    trade_log: DataFrame, marks: DataFrame, pairs: Sequence[str] = SUPPORTED_PAIRS
) -> DataFrame:
    """Return realized and unrealized USD profit per strategy and pair for every mark date since its first entry.

    A trade is open from its entry date and realized from the later of its entry and exit dates. A trade without an exit
    is included only if it passes `filter_never_closed`. Trades are pre-aggregated by those two dates, so downstream row
    counts per strategy and pair are bounded by the date range, as are the `daily_marks`, which are broadcast.
    """
    intervals = checkpoint(_holding_intervals(trade_log, pairs))
    overnight_intervals = intervals.filter("since < until").drop("realized_usd")
    periods = union_by_name([overnight_intervals, _cumulative_totals(intervals)])
    covers_mark_date = "since <= mark_date AND (until IS NULL OR mark_date < until)"
    marked_periods = periods.join(F.broadcast(marks), "pair_name").filter(
        covers_mark_date
    )
    group_keys = (*BOOK, "mark_date", "mark_price")
    daily_totals = aggregate(
        marked_periods,
        group_keys,
        {name: f"coalesce(sum({name}), 0)" for name in _AMOUNTS},
    )

    gross_pnl = pnl.gross_pnl_usd(
        "size * mark_price - cost", pnl.usd_divisor(exit_price="mark_price")
    )
    unrealized_pnl = pnl.net_pnl_usd(gross_pnl, "fees")
    valuation_exprs = {
        "unrealized_usd": unrealized_pnl,
        "equity_usd": f"realized_usd + {unrealized_pnl}",
    }
    return daily_totals.selectExpr(
        *group_keys, "open_trades", "realized_usd", *alias_expressions(valuation_exprs)
    )


def _holding_intervals(trade_log: DataFrame, pairs: Sequence[str]) -> DataFrame:
    """Aggregate trades by book and holding interval [`since`, `until`). `until` is null for never-closed trades."""
    trades = positions(trade_log, ["entry_price", "commission"], pairs).filter(
        "entry_time IS NOT NULL"
    )
    closed_trades = trades.filter(
        f"exit_time IS NOT NULL AND {is_positive('exit_price')}"
    )
    exit_exprs = {
        "until": to_date("greatest(entry_time, exit_time)"),
        "realized_usd": pnl.net_pnl_usd(pnl.gross_usd_at("exit_price")),
    }
    holdings = union_by_name(
        [
            extend(closed_trades, exit_exprs),
            filter_never_closed(trades.filter("exit_time IS NULL"), trade_log),
        ]
    )
    holdings = extend(holdings, _POSITION_MEASURES | {"since": to_date("entry_time")})
    return aggregate(
        holdings, [*BOOK, "since", "until"], {name: f"sum({name})" for name in _AMOUNTS}
    )


def _cumulative_totals(intervals: DataFrame) -> DataFrame:
    """Return running totals of realized profit and never-closed positions, each row valid until the next change date.

    Positions are never subtracted from the totals, so closing a large one leaves no residual rounding error.
    """
    realized = intervals.filter("until IS NOT NULL").selectExpr(
        *BOOK, "until AS since", "realized_usd"
    )
    never_closed = intervals.filter("until IS NULL").select(
        *BOOK, "since", *_POSITION_MEASURES
    )
    daily_deltas = aggregate(
        union_by_name([realized, never_closed]),
        [*BOOK, "since"],
        {name: f"sum({name})" for name in _AMOUNTS},
    )
    running_totals = {
        name: f"sum({name}) {over(BOOK, ['since'], ROWS_THROUGH_CURRENT)}"
        for name in _AMOUNTS
    }
    return extend(
        daily_deltas, running_totals | {"until": f"lead(since) {over(BOOK, ['since'])}"}
    )
