"""Incrementally update a table of daily profit per pair from newly logged trades."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from pipwise.functions.measures import select_trade_measures
from pipwise.functions.sql import aggregate, extend, literal, alias_expressions
from pipwise.jobs.arrivals import Batch, iter_pending_batches
from pipwise.operators.equity import with_exit_date
from pipwise.operators.normalization import price_trades
from pipwise.plans.joins import union_by_name
from pipwise.runtime import checkpoint
from pipwise.schemas import USD_AMOUNTS
from pipwise.sources.stored import StoredTable

GROUP_KEYS = ("exit_date", "pair_name")
MEASURES = select_trade_measures(
    "total_trades", "winning_trades", "losing_trades", *USD_AMOUNTS
)


def aggregate_daily_profit(trade_log: DataFrame) -> DataFrame:
    """Aggregate valid trades into counts and USD totals per exit date and pair."""
    return aggregate(with_exit_date(price_trades(trade_log)), GROUP_KEYS, MEASURES)


def refresh(
    trade_log: DataFrame, location: str, until: datetime | None = None
) -> StoredTable:
    """Load the trades logged since the last refresh, up to `until` or the end of the log.

    All measures are additive, so a late trade is added to its exit date without rescanning older trades, and only
    changed rows are written. Data and offset are committed atomically. A late-arriving row is skipped if its
    `logged_at` is before the high-water mark (the last value loaded), but picked up if it is equal.
    """
    schema = _aggregate_batch(Batch(trade_log, None, datetime.min, [])).schema
    table = StoredTable.open_or_create(
        trade_log.sparkSession, location, schema, GROUP_KEYS, partition="exit_date"
    )
    for batch in iter_pending_batches(trade_log, table.position, until=until):
        table.append(_compute_updated_totals(table, batch), batch.position)
    return table


def _aggregate_batch(batch: Batch) -> DataFrame:
    """Aggregate a batch's daily profit. The `_before_*` measures exclude trades logged at its end time, `_as_of`."""
    trades = extend(
        with_exit_date(price_trades(batch.rows)),
        {"_is_last": f"logged_at = {literal(batch.until)}"},
    )
    agg_exprs = {name: f"sum({name})" for name in MEASURES}
    agg_exprs |= {
        f"_before_{name}": f"sum(IF(_is_last, 0, {name}))" for name in MEASURES
    }
    totals = aggregate(
        aggregate(trades, [*GROUP_KEYS, "_is_last"], MEASURES), GROUP_KEYS, agg_exprs
    )
    return extend(totals, {"_as_of": literal(batch.until)})


def _compute_updated_totals(table: StoredTable, batch: Batch) -> DataFrame:
    """Add a batch to the stored totals and return the changed rows.

    The batch rereads its start timestamp, so that timestamp's stored contribution is excluded to avoid double counting.
    """
    batch_totals = checkpoint(_aggregate_batch(batch))
    affected_dates = {
        row[0] for row in batch_totals.selectExpr(table.partition).distinct().collect()
    }
    stored_totals = table.look_up(
        lambda df: df.join(batch_totals, list(GROUP_KEYS), "left_semi"), affected_dates
    )
    base_exprs = {
        name: f"IF(_as_of = {literal(batch.since)}, _before_{name}, {name})"
        for name in MEASURES
    }
    base_exprs |= {f"_before_{name}": expr for name, expr in base_exprs.items()}
    combined = union_by_name(
        [
            stored_totals.selectExpr(
                *GROUP_KEYS, *alias_expressions(base_exprs), "total_trades AS _had"
            ),
            batch_totals,
        ]
    )
    totals = aggregate(
        combined,
        GROUP_KEYS,
        {name: f"sum({name})" for name in (*base_exprs, "_had")}
        | {"_as_of": "max(_as_of)"},
    )
    return totals.filter("NOT total_trades <=> _had").drop("_had")
