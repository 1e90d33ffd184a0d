"""Resolve the current version of each trade after re-bookings and corrections.

The rules are order-independent and idempotent, so they can be applied incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pipwise.functions.sql import extend
from pipwise.operators.quality import without_nan
from pipwise.plans.blocks import over
from pipwise.plans.joins import split_by_id

TRADE_KEY = ("trade_id",)


def get_latest_rows(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the distinct rows with the highest `version_col` per key. Null versions rank lowest.

    Each task drops duplicate and superseded rows before the shuffle by key.
    """
    ranked = extend(
        df.distinct(), {"_age": f"rank() {over(keys, [f'{version_col} DESC'])}"}
    )
    return ranked.filter("_age = 1").drop("_age")


def upsert(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Upsert `updates` into `target` using `get_latest_rows`. Unmatched target rows pass through unchanged."""
    has_bigint_key = len(keys) == 1 and dict(target.dtypes)[keys[0]] == "bigint"
    lookup_id = {"_id": keys[0] if has_bigint_key else f"xxhash64({', '.join(keys)})"}
    matched, unmatched = split_by_id(
        extend(target, lookup_id), extend(updates, lookup_id), "_id"
    )
    return unmatched.drop("_id").unionByName(
        get_latest_rows(updates.unionByName(matched.drop("_id")), keys, version_col)
    )


def latest_trades(trade_log: DataFrame) -> DataFrame:
    """Return the most recently logged distinct rows per trade id, dropping rows with a null id."""
    return get_latest_rows(
        without_nan(trade_log.filter("trade_id IS NOT NULL")), TRADE_KEY, "logged_at"
    )


def init_trade_book(trade_log: DataFrame) -> DataFrame:
    """Initialize a trade book by adding the correction tracking columns to the trade log."""
    return extend(trade_log, {"correction_id": "bigint(NULL)", "is_cancelled": "false"})


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return one correction per trade, the one with the highest id. It replaces all rows with that trade id.

    A cancellation stays in the book as a tombstone, so a late-arriving older correction can't restore the trade.
    """
    ranked = extend(
        corrections, {"_age": f"row_number() {over(TRADE_KEY, ['correction_id DESC'])}"}
    )
    return ranked.filter("_age = 1").drop("_age")


def drop_cancelled_trades(book: DataFrame) -> DataFrame:
    """Remove cancellation tombstones from the book."""
    return book.filter("NOT is_cancelled").drop("is_cancelled")
