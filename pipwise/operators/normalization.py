"""Normalize every trade's PnL to US dollars and audit the result.

The logged PnL mixes quote currencies and is incorrectly scaled for some pairs, so it is kept for comparison only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pipwise.functions import pnl
from pipwise.functions.ids import bitmap_bit_mask, bitmap_word_index
from pipwise.functions.labels import clean_known_label
from pipwise.functions.measures import select_trade_measures
from pipwise.functions.numbers import FLOAT_TYPES, is_finite, nan_to_null, total
from pipwise.functions.sql import aggregate, all_of, extend, literal, quoted
from pipwise.functions.times import hours_between, truncate_to_second
from pipwise.operators.cleaning import drop_stale_columns
from pipwise.operators.headers import get_extra_headers, with_headers
from pipwise.operators.ranking import rank_groups
from pipwise.operators.screening import screen_trades, trade_checks
from pipwise.schemas import DIRECTIONS, SUPPORTED_PAIRS, TRADES, USD_AMOUNTS

# Maximum allowed difference between logged and recomputed PnL, in the quote currency.
BOOKING_TOLERANCE = 0.01

# Holding times are logged in days with two decimals.
HOLDING_TOLERANCE = 0.01

_GROSS_USD = pnl.gross_usd_at("exit_price")
_USD_COLUMNS = {
    "gross_pnl_usd": _GROSS_USD,
    "commission_usd": "commission",
    "net_pnl_usd": pnl.net_pnl_usd(_GROSS_USD),
}


def with_clean_labels(
    trades: DataFrame, pairs: Sequence[str] = SUPPORTED_PAIRS
) -> DataFrame:
    """Standardize the pair and direction labels of validated trades."""
    labels_by_column = {"pair_name": pairs, "direction": DIRECTIONS}
    return extend(
        trades,
        {
            column: clean_known_label(column, known_labels)
            for column, known_labels in labels_by_column.items()
        },
    )


def positions(
    trade_log: DataFrame,
    required_cols: Sequence[str] = (),
    pairs: Sequence[str] = SUPPORTED_PAIRS,
) -> DataFrame:
    """Return the rows whose pair, direction, size and `required_cols` are valid, with standardized labels."""
    checks = trade_checks(pairs)
    is_valid = all_of(
        checks[column]
        for column in ("pair_name", "direction", "position_size", *required_cols)
    )
    return with_clean_labels(trade_log.filter(is_valid), pairs)


def price_trades(
    trades: DataFrame, pairs: Sequence[str] = SUPPORTED_PAIRS
) -> DataFrame:
    """Return valid trades with standardized labels and USD gross PnL, commission and net PnL. Requires no shuffle."""
    return extend(
        with_clean_labels(screen_trades(trades, pairs).accepted, pairs), _USD_COLUMNS
    )


def normalize_trades(
    trades: DataFrame, pairs: Sequence[str] = SUPPORTED_PAIRS
) -> DataFrame:
    """Build the normalized log: `price_trades` plus intermediate columns, times truncated to seconds and NaN as null.

    Computed columns replace input columns with the same name or header. Other unrecognized columns are passed
    through and written under their original headers.
    """
    valid_df = with_clean_labels(screen_trades(trades, pairs).accepted, pairs)
    cleanup_exprs = {
        name: nan_to_null(quoted(name), dtype)
        for name, dtype in valid_df.dtypes
        if dtype in FLOAT_TYPES
    }
    cleanup_exprs |= {
        name: truncate_to_second(name) for name in ("entry_time", "exit_time")
    }
    intermediate_exprs = {
        "original_pnl": nan_to_null("pnl"),
        "original_pnl_pips": nan_to_null("pnl_pips"),
        "signed_price_move": pnl.signed_move(),
        "pip_size": pnl.pip_size(),
        "corrected_pnl_pips": pnl.pnl_pips(pnl.signed_move(), pnl.pip_size()),
        "gross_pnl_quote": pnl.gross_pnl_quote(pnl.signed_move()),
        "quote_to_usd_divisor": pnl.usd_divisor(),
    }
    computed_exprs = intermediate_exprs | _USD_COLUMNS | {"pnl_unit": "'USD'"}
    extra_headers = get_extra_headers(
        valid_df, {*TRADES.types, *computed_exprs, "file_id", "logged_at"}
    )
    return drop_stale_columns(
        with_headers(extend(valid_df, cleanup_exprs | computed_exprs), extra_headers),
        computed_exprs,
    )


def normalization_totals(priced_trades: DataFrame) -> DataFrame:
    """Compute a single row of control totals. Null IDs count as one ID, and the logged PnL total mixes currencies."""
    amounts = {"original_pnl_total": f"IF({is_finite('pnl')}, pnl, NULL)"} | {
        name: name for name in USD_AMOUNTS
    }
    sums = {name: f"sum({amount})" for name, amount in amounts.items()}
    partial_counts = {
        "trades": "count(*)",
        "ids": f"coalesce(bit_count(bit_or({bitmap_bit_mask('trade_id')})), 1)",
    }
    partial_totals_df = aggregate(
        extend(priced_trades, {"_word": bitmap_word_index("trade_id")}),
        ["_word"],
        partial_counts | sums,
    )
    total_counts = {
        "rows_processed": "coalesce(sum(trades), 0)",
        "duplicate_trade_ids": "coalesce(sum(trades - ids), 0)",
    }
    return aggregate(
        partial_totals_df, [], total_counts | {name: total(name) for name in amounts}
    )


def pair_audit(priced_trades: DataFrame) -> DataFrame:
    """Return each pair's count of non-null trade IDs and USD totals over all its trades, ranked by net PnL."""
    totals_df = aggregate(
        priced_trades,
        ["pair_name"],
        {"trades": "count(trade_id)"} | select_trade_measures(*USD_AMOUNTS),
    )
    return rank_groups(totals_df, "pair_name", bounded=True)


def booked_pnl_audit(
    priced_trades: DataFrame, tolerance: float = BOOKING_TOLERANCE
) -> DataFrame:
    """Reconcile logged and recomputed PnL per pair, in the quote currency. `scale_ratio` reveals scaling errors."""
    quote_pnl_expr = pnl.gross_pnl_quote(pnl.signed_move())
    return aggregate(
        priced_trades.filter(is_finite("pnl")),
        ["pair_name"],
        {
            "trades": "count(*)",
            "mismatches": f"count_if(abs(pnl - {quote_pnl_expr}) > {literal(tolerance)})",
            "booked_total": "sum(pnl)",
            "quote_total": f"sum({quote_pnl_expr})",
            "scale_ratio": f"try_divide(sum(abs(pnl)), sum(abs({quote_pnl_expr})))",
        },
    )


def holding_time_audit(
    priced_trades: DataFrame, tolerance: float = HOLDING_TOLERANCE
) -> DataFrame:
    """Audit each pair's trade timestamps, which the equity curve and session analysis depend on.

    `mismatches` counts logged holding times that disagree with the entry and exit times. This count and both duration
    metrics exclude trades with a null timestamp or an exit before entry.
    """
    holding_days_expr = f"IF(exit_time >= entry_time, {hours_between('entry_time', 'exit_time')} / 24, NULL)"
    return aggregate(
        extend(priced_trades, {"_days": holding_days_expr}),
        ["pair_name"],
        {
            "trades": "count(*)",
            "untimed_trades": "count_if(entry_time IS NULL OR exit_time IS NULL)",
            "exits_before_entry": "count_if(exit_time < entry_time)",
            "mismatches": f"count_if(abs({nan_to_null('holding_days')} - _days) > {literal(tolerance)})",
            "average_days": "avg(_days)",
            "longest_days": "max(_days)",
        },
    )
