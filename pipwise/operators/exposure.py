"""Hourly portfolio exposure, open positions and their PnL under historical scenarios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipwise.functions.numbers import total
from pipwise.functions.sql import (
    aggregate,
    explode_records,
    create_literal_df,
    extend,
    literal,
    alias_expressions,
    is_in,
)
from pipwise.functions.times import (
    hour_number_to_timestamp,
    hour_number,
    truncate_to_hour,
)
from pipwise.operators.market import hourly_returns, filter_never_closed, price_kpis
from pipwise.operators.normalization import positions
from pipwise.plans.blocks import ROWS_THROUGH_CURRENT, over
from pipwise.plans.joins import union_by_name, with_group_values
from pipwise.schemas import DIRECTIONS, PORTFOLIO, SUPPORTED_PAIRS

# Sum notionals as decimals so that closed positions leave no residual rounding error. Values must be below 1e30.
_DECIMAL_TYPE = "DECIMAL(38, 8)"


def hourly_exposure(
    trade_log: DataFrame, pairs: Sequence[str] = SUPPORTED_PAIRS
) -> DataFrame:
    """Compute hourly snapshots of each pair's active trade count and long, short and net USD notional.

    Snapshots are taken on the hour and omitted when no trade is active. A trade is active from entry (inclusive) to
    exit (exclusive). Trades without an exit that pass `filter_never_closed` stay active until the end of the log.
    Each trade emits an entry and an exit delta, which are aggregated by hour, so the cost is independent of holding
    time and the running sums process one row per hour.
    """
    trades = positions(trade_log, ["entry_price"], pairs).filter(
        "entry_time IS NOT NULL"
    )
    closed_df = extend(
        trades.filter("exit_time IS NOT NULL"), {"_until": _ceil_hour("exit_time")}
    )
    log_end_df = aggregate(
        trade_log, [], {"_until": f"{hour_number('max(logged_at)')} + 1"}
    )
    intervals_df = union_by_name(
        [
            closed_df,
            with_group_values(
                filter_never_closed(trades.filter("exit_time IS NULL"), trade_log),
                log_end_df,
            ),
        ]
    )
    intervals_df = extend(intervals_df, {"_since": _ceil_hour("entry_time")}).filter(
        "_since < _until"
    )

    notional_expr = f"CAST(position_size * IF(endswith(pair_name, '/USD'), entry_price, 1D) AS {_DECIMAL_TYPE})"
    side_exposures = {
        f"{side.lower()}_exposure_usd": f"IF(direction = {literal(side)}, {notional_expr}, 0)"
        for side in DIRECTIONS
    }
    amounts = {"held_trades": "1"} | side_exposures
    entry_delta = {"hour": "_since"} | amounts
    exit_delta = {"hour": "_until"} | {
        name: f"-{amount}" for name, amount in amounts.items()
    }
    deltas_df = intervals_df.selectExpr(
        "pair_name", explode_records([entry_delta, exit_delta])
    )
    hourly_deltas_df = aggregate(
        deltas_df, ["pair_name", "hour"], {name: f"sum({name})" for name in amounts}
    )

    running_sums = {
        name: f"sum({name}) {over(['pair_name'], ['hour'], ROWS_THROUGH_CURRENT)}"
        for name in amounts
    }
    exposure_df = extend(
        hourly_deltas_df,
        running_sums | {"next_hour": f"lead(hour) {over(['pair_name'], ['hour'])}"},
    )
    snapshots_df = exposure_df.filter("held_trades > 0").selectExpr(
        "*", "explode(sequence(hour, next_hour - 1)) AS snapshot"
    )
    usd_exprs = {name: f"double({name})" for name in side_exposures} | {
        "net_exposure_usd": f"double({' - '.join(side_exposures)})"
    }
    return snapshots_df.selectExpr(
        "pair_name",
        f"{hour_number_to_timestamp('snapshot')} AS snapshot_time",
        "held_trades",
        *alias_expressions(usd_exprs),
    )


def open_positions(
    trade_log: DataFrame, pairs: Sequence[str] = SUPPORTED_PAIRS
) -> DataFrame:
    """Sum never-closed trade sizes into each pair's `open_position`, in its base currency. Shorts are negative."""
    open_df = filter_never_closed(positions(trade_log, pairs=pairs), trade_log)
    signed_sizes_df = open_df.selectExpr(
        "pair_name", "IF(direction = 'LONG', position_size, -position_size) AS size"
    )
    all_pairs_df = create_literal_df(
        trade_log.sparkSession, [[pair] for pair in pairs], {"pair_name": "string"}
    )
    return aggregate(
        union_by_name([signed_sizes_df, all_pairs_df]),
        ["pair_name"],
        {"open_position": total("size")},
    )


def pnl_columns(pairs: Sequence[str] = SUPPORTED_PAIRS) -> dict[str, str]:
    """Map each pair and the portfolio to its PnL column in `historical_scenarios`."""
    return {pair: f"{pair.replace('/', '').lower()}_pnl" for pair in pairs} | {
        "Portfolio": PORTFOLIO
    }


def historical_scenarios(
    positions_df: DataFrame, bars: DataFrame, pairs: Sequence[str] = SUPPORTED_PAIRS
) -> DataFrame:
    """Simulate the USD PnL of `open_positions` by applying historical hourly returns to current prices.

    Returns one row per hour in which all pairs have a return, across all feeds. One row per pair is broadcast.
    """
    quotes_df = bars.filter(f"{is_in('pair_name', pairs)} AND close_price > 0")
    priced_positions_df = positions_df.join(
        price_kpis(quotes_df).select("pair_name", "current_price"), "pair_name"
    )
    returns_df = hourly_returns(quotes_df, ["pair_name"]).join(
        F.broadcast(priced_positions_df), "pair_name"
    )
    gain_expr = "open_position * hourly_return"
    usd_pnl_expr = f"IF(endswith(pair_name, '/USD'), {gain_expr} * current_price, try_divide({gain_expr}, 1 + hourly_return))"
    pnl_measures = {
        pnl_columns(pairs)[
            pair
        ]: f"max(IF(pair_name = {literal(pair)}, {usd_pnl_expr}, NULL))"
        for pair in pairs
    }
    hourly_pnl_df = aggregate(
        returns_df, ["bar_time"], pnl_measures | {"_pairs": "count(*)"}
    ).filter(f"_pairs = {len(pairs)}")
    return hourly_pnl_df.selectExpr(
        "bar_time", *pnl_measures, f"{' + '.join(pnl_measures)} AS {PORTFOLIO}"
    )


def _ceil_hour(time_col: str) -> str:
    """Build an expression for the hour number of `time_col`, rounded up to a whole hour."""
    return f"({hour_number(time_col)} + int({time_col} > {truncate_to_hour(time_col)}))"
