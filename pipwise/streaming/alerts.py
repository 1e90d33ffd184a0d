"""Streaming alerts raised as soon as a strategy's loss for a trading day exceeds a limit.

A trade is attributed to its exit date, however late it is logged. Totals are stored as one row per strategy and day,
and each batch reads and writes only the rows for the days it affects. Amounts are integer cents, so the totals don't
depend on batch boundaries.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from pipwise.functions.sql import aggregate, extend, alias_expressions
from pipwise.functions.times import to_date
from pipwise.operators.normalization import price_trades
from pipwise.operators.performance import drop_null_keys
from pipwise.plans.blocks import ROWS_THROUGH_CURRENT, Blocks, Carry
from pipwise.plans.joins import join_lookup
from pipwise.runtime import checkpoint
from pipwise.schemas import NET
from pipwise.sources.stored import StoredTable
from pipwise.streaming.sinks import LiveJob, start_foreach_batch

LIMIT_CENTS = 100_000

_DAY_KEY = ("strategy_name", "exit_date")
_SUMS = {"trades": "sum(trades)", "cents": "sum(cents)"}

_DAY_SCHEMA = "strategy_name string, exit_date date"
_ALERT_SCHEMA = (
    "alerted_at timestamp_ntz, trades_at_alert bigint, net_at_alert_cents bigint"
)
_TOTALS_SCHEMA = f"{_DAY_SCHEMA}, logged_at timestamp_ntz, trades bigint, cents decimal(38, 0), alert struct<{_ALERT_SCHEMA}>"

# Totals are partitioned by week. Partition values wrap around after about twenty years.
_WEEK = "pmod(unix_date(exit_date) DIV 7, 1024)"


def loss_alerts(
    log: DataFrame,
    folder: str,
    every: str | None = None,
    limit_cents: int = LIMIT_CENTS,
) -> LiveJob:
    """Record in `table` the first time a strategy's running daily P&L falls below `-limit_cents`.

    Files must arrive in `logged_at` order; an out-of-order trade takes the latest `logged_at` already seen for its
    strategy and day. Later trades never modify an alert. It is restated only if the trades sharing its timestamp are
    split across batches, with a null `alerted_at` if the combined total stays within the limit.
    """
    spark = log.sparkSession
    amount_exprs = {
        "trades": "1L",
        "cents": f"CAST(floor({NET} * 100 + 0.5D) AS DECIMAL(38, 0))",
    }
    trades_df = extend(price_trades(log), {"exit_date": to_date("exit_time")})
    trades_df = drop_null_keys(trades_df, _DAY_KEY).selectExpr(
        *_DAY_KEY, "logged_at", *alias_expressions(amount_exprs)
    )
    alerts_table = StoredTable.open_or_create(
        spark, f"{folder}/table", f"{_DAY_SCHEMA}, {_ALERT_SCHEMA}", _DAY_KEY
    )
    totals_table = StoredTable.open_or_create(
        spark, f"{folder}/days", _TOTALS_SCHEMA, _DAY_KEY, partition=_WEEK
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Totals are committed last, so a batch replayed after a restart produces the same alerts.
        if totals_table.has_reached(batch_id):
            return
        batch_df = checkpoint(batch_df)
        week_partitions = batch_df.selectExpr(
            f"collect_set({totals_table.partition})"
        ).first()[0]
        existing_df = checkpoint(
            totals_table.look_up(
                lambda df: df.join(
                    batch_df.select(*_DAY_KEY).distinct(), list(_DAY_KEY)
                ),
                week_partitions,
            )
        )
        totals_df = _daily_totals(
            _aggregate_by_timestamp(batch_df, existing_df), limit_cents
        )
        prior_alerts_df = existing_df.selectExpr(
            *_DAY_KEY, "alert AS earlier", "alert.alerted_at < logged_at AS is_settled"
        )
        updated_df = checkpoint(
            extend(
                totals_df.join(prior_alerts_df, list(_DAY_KEY), "left"),
                {"alert": "IF(is_settled, earlier, alert)"},
            )
        )
        alerts_table.append(
            updated_df.filter("NOT alert <=> earlier").select(*_DAY_KEY, "alert.*"),
            batch_id,
        )
        totals_table.append(updated_df.select(*totals_df.columns), batch_id)

    job = start_foreach_batch(trades_df, process_batch, alerts_table, folder, every)
    return replace(
        job, read=lambda: alerts_table.read().filter("alerted_at IS NOT NULL")
    )


def _aggregate_by_timestamp(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Sum trades and cents per strategy, day and `logged_at`, including existing totals at their latest timestamp."""
    joined_df = join_lookup(
        batch_df,
        existing_df.selectExpr(*_DAY_KEY, "logged_at AS known_until"),
        _DAY_KEY,
        "left",
    )
    clamped_df = extend(
        joined_df, {"logged_at": "greatest(logged_at, known_until)"}
    ).drop("known_until")
    return checkpoint(
        aggregate(
            clamped_df.unionByName(existing_df.drop("alert")),
            [*_DAY_KEY, "logged_at"],
            _SUMS,
        )
    )


def _daily_totals(timestamp_totals_df: DataFrame, limit_cents: int) -> DataFrame:
    """Return one row per strategy and day with its totals, latest timestamp and first limit breach as `alert`."""
    blocks = Blocks.split(timestamp_totals_df, ["logged_at"], _DAY_KEY)
    carries = {
        f"earlier_{name}": Carry(f"{sum_expr} {blocks.across()}", "0")
        for name, sum_expr in _SUMS.items()
    }
    running_exprs = {
        f"{name}_so_far": f"earlier_{name} + sum({name}) {blocks.within(ROWS_THROUGH_CURRENT)}"
        for name in _SUMS
    }
    running_df = extend(
        blocks.carry_in(blocks.rows, _SUMS, carries, source=blocks.cut_rows()),
        running_exprs,
    )
    alert_fields = {
        "alerted_at": "logged_at",
        "trades_at_alert": "trades_so_far",
        "net_at_alert_cents": "try_cast(cents_so_far AS BIGINT)",
    }
    first_alert = f"min(IF(cents_so_far < {-int(limit_cents)}, struct({', '.join(alias_expressions(alert_fields))}), NULL))"
    return aggregate(
        running_df,
        _DAY_KEY,
        {"logged_at": "max(logged_at)"} | _SUMS | {"alert": first_alert},
    )
