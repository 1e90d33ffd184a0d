"""Price KPIs, per-feed time series and trade-to-market comparisons. Input bars come from `filter_valid_bars`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipwise.functions import pnl
from pipwise.functions.ids import bitmap_bit_mask, bitmap_word_index
from pipwise.functions.measures import PRICE_MEASURES, select_trade_measures
from pipwise.functions.regression import LinearFit
from pipwise.functions.sql import aggregate, extend, literal, is_in
from pipwise.functions.times import to_date, hour_number, hours_between
from pipwise.operators.normalization import positions
from pipwise.plans.blocks import Blocks
from pipwise.plans.joins import as_of_join, join_lookup, join_aggregates, union_by_name
from pipwise.plans.quantiles import MEDIAN, quantiles
from pipwise.plans.scans import number_rows, with_lookback
from pipwise.schemas import NET, SUPPORTED_PAIRS

# Each feed's quotes for a pair form one time series.
SERIES_KEYS = ("feed_id", "pair_name")
BAR_LENGTH = "INTERVAL 1 HOUR"

# Feed, arrival time and close price break ties between a pair's bars for the same hour.
PRICE_ORDER = ("pair_name", "bar_time", "feed_id", "received_at", "close_price")

# With fewer quotes, the median cannot identify which one is the outlier.
MIN_QUOTES = 3

# Deduplicate revised closes by latest arrival time, breaking ties by highest price.
_LATEST_CLOSE = "max(struct(received_at, close_price)).close_price"

_SATURDAY = 5


def price_coverage(
    bars: DataFrame, by: Sequence[str] = (), with_total: bool = False
) -> DataFrame:
    """Return the first and last bar time, bar count and raw pair names. Bars with a null pair are counted too.

    `with_total` adds a grand total row with null keys, computed from the same scan.
    """
    pair_measures = {
        "first_time": "min(bar_time)",
        "last_time": "max(bar_time)",
        "price_rows": "count(*)",
    }
    per_pair_df = aggregate(bars, [*by, "pair_name"], pair_measures)
    coverage_measures = {
        "first_time": "min(first_time)",
        "last_time": "max(last_time)",
        "price_rows": "coalesce(sum(price_rows), 0)",
        "pair_count": "bigint(size(collect_set(pair_name)))",
        "pairs": "array_join(sort_array(collect_set(pair_name)), ', ')",
    }
    return union_by_name(
        aggregate(per_pair_df, keys, coverage_measures)
        for keys in ([by, ()] if with_total else [by])
    )


def price_kpis(bars: DataFrame, by: Sequence[str] = ("pair_name",)) -> DataFrame:
    """Compute the current, highest, lowest and average price. Supports streaming DataFrames."""
    return aggregate(bars, by, PRICE_MEASURES)


def order_prices(bars: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `position`, each bar's row number in `PRICE_ORDER`."""
    return number_rows(
        bars, [key for key in PRICE_ORDER if key in bars.columns and key not in by], by
    )


def price_trend(bars: DataFrame) -> DataFrame:
    """Return each pair's close prices as a numbered series across all feeds."""
    detail_cols = [
        name for name in ("bar_time", "feed_id", "close_price") if name in bars.columns
    ]
    closes_df = bars.select(*(name for name in PRICE_ORDER if name in bars.columns))
    return order_prices(closes_df, ["pair_name"]).select(
        "pair_name", "position", *detail_cols
    )


def _order_by_bar_time(bars: DataFrame) -> Blocks:
    """Split each series into blocks ordered by bar time, keeping all revisions of a bar in the same block."""
    return Blocks.split(bars, ["bar_time"], SERIES_KEYS, keep_ties=True)


def daily_bars(bars: DataFrame) -> DataFrame:
    """Resample each series to daily OHLCV bars, using the latest revision of each hourly bar."""
    latest_bar_expr = "max(struct(received_at, close_price, open_price, high_price, low_price, volume))"
    hourly_df = aggregate(bars, [*SERIES_KEYS, "bar_time"], {"bar": latest_bar_expr})
    return aggregate(
        extend(hourly_df, {"bar_date": to_date("bar_time")}),
        [*SERIES_KEYS, "bar_date"],
        {
            "open_price": "min_by(bar.open_price, bar_time)",
            "high_price": "max(bar.high_price)",
            "low_price": "min(bar.low_price)",
            "close_price": "max_by(bar.close_price, bar_time)",
            "volume": "sum(bar.volume)",
            "bars": "count(*)",
        },
    )


def slice_market(
    df: DataFrame, time_col: str, pairs: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Filter bars or trades by pair and an inclusive date range on `time_col`. The range predicate is pushed down."""
    start, end = (
        datetime(day.year, day.month, day.day)
        for day in (start_date, end_date + timedelta(days=1))
    )
    return df.filter(
        f"{is_in('pair_name', pairs)} AND {time_col} >= {literal(start)} AND {time_col} < {literal(end)}"
    )


def daily_market_summary(bars: DataFrame, trades: DataFrame) -> DataFrame:
    """Join daily price statistics with daily trading PnL for each pair and date that has bars or exits."""
    join_keys = ["pair_name", "market_date"]
    price_measures = {
        name: PRICE_MEASURES[name]
        for name in ("bars", "highest_price", "lowest_price", "average_price")
    }
    trade_measures = select_trade_measures(trades="total_trades", net_pnl_usd=NET)
    daily_df = join_aggregates(
        [
            aggregate(
                extend(bars, {"market_date": to_date("bar_time")}),
                join_keys,
                price_measures,
            ),
            aggregate(
                extend(trades, {"market_date": to_date("exit_time")}),
                join_keys,
                trade_measures,
            ),
        ],
        join_keys,
    )
    return extend(
        daily_df, {name: f"coalesce({name}, 0)" for name in ("bars", *trade_measures)}
    )


def price_gaps(bars: DataFrame) -> DataFrame:
    """Find gaps of more than an hour between consecutive bars in each series, flagging those that span a Saturday."""
    series = _order_by_bar_time(bars.select(*SERIES_KEYS, "bar_time"))
    if series.has_hot_ties:
        series = series.collapse({"copies": "count(*)"})
    lagged_df = with_lookback(
        series,
        1,
        lambda df: extend(df, {"last_bar_time": f"lag(bar_time) {series.within()}"}),
    )
    return lagged_df.filter(f"bar_time - last_bar_time > {BAR_LENGTH}").selectExpr(
        *SERIES_KEYS,
        "last_bar_time",
        "bar_time AS next_bar_time",
        f"{hours_between('last_bar_time', 'bar_time')} AS gap_hours",
        f"pmod({_SATURDAY} - weekday(last_bar_time), 7) <= datediff(bar_time, last_bar_time) AS spans_weekend",
    )


def feed_divergence(bars: DataFrame, outlier_bps: float = 50) -> DataFrame:
    """Measure how far each series' positive closes deviate from the median of all those for the same pair and hour.

    Deviations are in basis points. A high average indicates a biased feed, while `outliers` indicates price spikes.
    """
    bar_keys = ["pair_name", "bar_time"]
    closes_df = bars.filter("close_price > 0")
    medians_df = quantiles(
        closes_df, "close_price", {"middle": MEDIAN}, bar_keys
    ).filter(f"value_count >= {MIN_QUOTES}")
    deviation_expr = "1e4 * abs(close_price / _median - 1)"
    return aggregate(
        join_lookup(
            closes_df,
            medians_df.selectExpr(*bar_keys, "middle.cutoff AS _median"),
            bar_keys,
        ),
        SERIES_KEYS,
        {
            "compared_bars": "count(*)",
            "average_gap_bps": f"avg({deviation_expr})",
            "largest_gap_bps": f"max({deviation_expr})",
            "outliers": f"count_if({deviation_expr} > {literal(outlier_bps)})",
        },
    )


def close_series(bars: DataFrame) -> Blocks:
    """Return each series' positive closes in time order, deduplicated per bar by latest arrival, then highest price."""
    quotes_df = bars.filter("close_price > 0").select(
        *SERIES_KEYS, "bar_time", "received_at", "close_price"
    )
    return _order_by_bar_time(quotes_df).collapse({"close_price": _LATEST_CLOSE})


def bar_return(series: Blocks) -> str:
    """Build an expression for the simple return since the previous close in a `close_series`, even across gaps."""
    return f"close_price / lag(close_price) {series.within()} - 1"


def rolling_volatility(bars: DataFrame, window: int = 24) -> DataFrame:
    """Compute bar returns and their rolling sample standard deviation, which is null until `window` returns exist."""
    series = close_series(bars)
    window_spec = series.within(
        f"ROWS BETWEEN {int(window) - 1} PRECEDING AND CURRENT ROW"
    )
    volatility_expr = f"IF(count(bar_return) {window_spec} = {int(window)}, stddev_samp(bar_return) {window_spec}, NULL)"

    def add_volatility(closes_df: DataFrame) -> DataFrame:
        return extend(
            extend(closes_df, {"bar_return": bar_return(series)}),
            {f"volatility_{window}": volatility_expr},
        )

    return with_lookback(series, window, add_volatility)


def hourly_returns(bars: DataFrame, by: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Compute `hourly_return` between positive closes exactly one hour apart, using the latest revision of each.

    Revisions are deduplicated first, so the join key is unique on both sides.
    """
    closes_df = aggregate(
        bars.filter("close_price > 0"),
        [*by, "bar_time"],
        {"close_price": _LATEST_CLOSE},
    )
    previous_closes_df = closes_df.selectExpr(
        *by, f"bar_time + {BAR_LENGTH} AS bar_time", "close_price AS earlier_close"
    )
    joined_df = closes_df.join(previous_closes_df, [*by, "bar_time"])
    return joined_df.selectExpr(
        *by, "bar_time", "close_price / earlier_close - 1 AS hourly_return"
    )


def return_correlation(bars: DataFrame) -> DataFrame:
    """Compute pairwise correlations of currency pairs' hourly returns within each feed, over their common hours."""
    returns_df = hourly_returns(bars)
    join_keys = ["feed_id", "bar_time"]
    left_df, right_df = (
        returns_df.selectExpr(
            *join_keys,
            f"pair_name AS pair_{suffix}",
            f"hourly_return AS return_{suffix}",
        )
        for suffix in "ab"
    )
    measures = {
        "common_hours": "count(*)",
        "correlation": LinearFit.of("return_a", "return_b").correlation,
    }
    return aggregate(
        left_df.join(right_df, join_keys).filter("pair_a < pair_b"),
        ["feed_id", "pair_a", "pair_b"],
        measures,
    )


def trade_market_prices(
    trades: DataFrame, bars: DataFrame, pairs: Sequence[str] = SUPPORTED_PAIRS
) -> DataFrame:
    """As-of join each trade exit to the close of the latest completed bar and compute the price deviation in pips."""
    close_measures = {"market_close": _LATEST_CLOSE}
    closes_df = aggregate(
        bars.filter(is_in("pair_name", pairs)),
        ["pair_name", "bar_time"],
        close_measures,
    ).selectExpr(
        "pair_name",
        f"bar_time + {BAR_LENGTH} AS finished_at",
        "bar_time AS market_bar_time",
        "market_close",
    )
    exits_df = trades.select("trade_id", "pair_name", "exit_time", "exit_price")
    matched_df = as_of_join(
        exits_df, closes_df, "exit_time", "finished_at", ["pair_name"], slot=hour_number
    )
    return extend(
        matched_df,
        {"deviation_pips": pnl.pnl_pips("exit_price - market_close", pnl.pip_size())},
    )


def filter_never_closed(trades: DataFrame, trade_log: DataFrame) -> DataFrame:
    """Return the open `trades` whose ID never appears as closed in the raw `trade_log`. Null IDs never match."""
    word_index_col = {"_word": bitmap_word_index("trade_id")}
    bit_mask = bitmap_bit_mask("trade_id")
    open_and_closed_mask = (
        f"bit_or(IF(is_open, {bit_mask}, 0L)) & bit_or(IF(NOT is_open, {bit_mask}, 0L))"
    )
    closed_bitmap_df = aggregate(
        extend(trade_log, word_index_col), ["_word"], {"_closed": open_and_closed_mask}
    ).filter("_closed != 0")
    joined_df = join_lookup(
        extend(trades.filter("is_open"), word_index_col),
        closed_bitmap_df,
        ["_word"],
        "left",
    )
    return joined_df.filter(f"coalesce(_closed & {bit_mask}, 0) = 0").drop(
        "_word", "_closed"
    )


def open_trades(
    trade_log: DataFrame, pairs: Sequence[str] = SUPPORTED_PAIRS
) -> DataFrame:
    """Return the valid trades in the raw log that were never closed. An exit price is not required."""
    return filter_never_closed(
        positions(trade_log, ["entry_price", "commission"], pairs), trade_log
    )


def open_trade_valuation(
    trade_log: DataFrame, bars: DataFrame, pairs: Sequence[str] = SUPPORTED_PAIRS
) -> DataFrame:
    """Compute open trades' unrealized net USD PnL at the latest positive close. One price per pair is broadcast."""
    quotes_df = bars.filter(f"{is_in('pair_name', pairs)} AND close_price > 0")
    prices_df = price_kpis(quotes_df).select("pair_name", "current_price")
    return (
        open_trades(trade_log, pairs)
        .join(F.broadcast(prices_df), "pair_name", "left")
        .selectExpr(
            "trade_id",
            "pair_name",
            "strategy_name",
            "direction",
            "position_size",
            "entry_price",
            "current_price",
            f"{pnl.net_pnl_usd(pnl.gross_usd_at('current_price'))} AS unrealized_pnl_usd",
        )
    )
