"""Streaming equity, peak and drawdown per strategy, exact even with late-arriving trades.

A late trade changes the rest of the equity path, so running totals are not enough. The monitor stores the trades, plus
path summaries (steps, final, high, low, fall) for each strategy per slot (an exit day) and per period (a range of
slots). Each batch recomputes only the slots in which a strategy has new trades, then merges the slot summaries of the
affected periods.

The full path is stored as a few segments: one per recent period, and one covering all earlier periods. Older periods
are therefore read only when a very late trade falls within them. A strategy's full trade history is never loaded at once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipwise.functions.sql import extend
from pipwise.functions.times import seconds_since_origin
from pipwise.operators.equity import equity_paths
from pipwise.operators.normalization import price_trades
from pipwise.operators.performance import drop_null_keys
from pipwise.plans.blocks import over
from pipwise.plans.joins import join_lookup
from pipwise.plans.scans import merge_path_summaries
from pipwise.runtime import checkpoint, run_concurrently
from pipwise.schemas import NET
from pipwise.sources.stored import StoredTable
from pipwise.streaming.sinks import LiveJob, start_foreach_batch

_STRATEGY_KEY = ["strategy_name"]
_PERIOD_KEY = [*_STRATEGY_KEY, "period"]
_SLOT_KEY = [*_PERIOD_KEY, "slot"]
_SEGMENT_KEY = [*_STRATEGY_KEY, "first_period", "last_period"]

# Trades with a null exit time sort last, by trade ID or, if that is null too, by P&L. Their slots bucket those values.
_SLOT_NUMBER = (
    f"coalesce({seconds_since_origin('exit_time')} DIV 86400, {2**48} + shiftright(trade_id, 16),"
    f" {2**50} + floor(1024 * atan({NET} / 100)))"
)
_SLOTS_PER_PERIOD = 64

# Exit times and trade IDs advance independently, so each has its own recent periods. The ~50 P&L periods are never compacted.
_SEQUENCE = f"IF(period < {2**49 // _SLOTS_PER_PERIOD}, int(period > {2**46 // _SLOTS_PER_PERIOD}), period)"
_RECENT_PERIODS = 2

# Partition values wrap around, after about twenty years for weekly partitions.
_PARTITIONS = 1024

_PATH_SCHEMA = "steps bigint, final double, high double, low double, fall double"
_STATE_SCHEMA = (
    "strategy_name string, total_trades bigint, equity_usd double, peak_usd double, drawdown_usd double,"
    " max_drawdown_usd double"
)


def monitor(
    log: DataFrame, folder: str, every: str | None = None, days_per_partition: int = 7
) -> LiveJob:
    """Maintain one drawdown row per strategy in `table`, upserting the affected strategies after each batch."""
    spark = log.sparkSession
    trades_df = drop_null_keys(price_trades(log), _STRATEGY_KEY)
    trades_df = trades_df.selectExpr(
        *_STRATEGY_KEY, f"{_SLOT_NUMBER} AS slot", "exit_time", "trade_id", NET
    )
    trades_df = extend(trades_df, {"period": f"slot DIV {_SLOTS_PER_PERIOD}"})

    def open_table(name: str, *table_args, partition: str | None = None) -> StoredTable:
        partition_expr = partition and f"pmod({partition}, {_PARTITIONS})"
        return StoredTable.open_or_create(
            spark, f"{folder}/{name}", *table_args, partition=partition_expr
        )

    trades_table = open_table(
        "trades", trades_df.schema, partition=f"slot DIV {int(days_per_partition)}"
    )
    slots_table = open_table(
        "slots",
        f"strategy_name string, period bigint, slot bigint, {_PATH_SCHEMA}",
        _SLOT_KEY,
        partition="period",
    )
    periods_table = open_table(
        "periods", f"strategy_name string, period bigint, {_PATH_SCHEMA}", _PERIOD_KEY
    )
    segments_table = open_table(
        "stretches",
        f"strategy_name string, first_period bigint, last_period bigint, {_PATH_SCHEMA}",
        _STRATEGY_KEY,
    )
    states_table = open_table("table", _STATE_SCHEMA, _STRATEGY_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_slots_df = run_concurrently(
            spark,
            store=lambda: trades_table.append(batch_df, batch_id),
            slots=lambda: checkpoint(batch_df.select(*_SLOT_KEY).distinct()),
        )["slots"]
        partition_exprs = (
            f"collect_set({table.partition})" for table in (trades_table, slots_table)
        )
        trade_partitions, slot_partitions = affected_slots_df.selectExpr(
            *partition_exprs
        ).collect()[0]

        slots_table.append(
            equity_paths(
                join_lookup(
                    trades_table.read(trade_partitions),
                    affected_slots_df,
                    _SLOT_KEY,
                    "left_semi",
                ),
                _SLOT_KEY,
            )
        )
        updated_periods_df = checkpoint(
            merge_path_summaries(
                slots_table.look_up(
                    _filter_by_keys(affected_slots_df, _PERIOD_KEY), slot_partitions
                ),
                ["slot"],
                _PERIOD_KEY,
            )
        )
        periods_table.append(updated_periods_df)
        if segments_table.position is None:
            segments_df = _periods_to_segments(periods_table.read())
        else:
            segments_df = _upsert_segments(
                checkpoint(
                    segments_table.look_up(
                        _filter_by_keys(affected_slots_df, _STRATEGY_KEY)
                    )
                ),
                updated_periods_df,
                periods_table,
            )
        run_concurrently(
            spark,
            stretches=lambda: segments_table.append(
                _compact_segments(segments_df), batch_id
            ),
            states=lambda: states_table.append(_drawdown_states(segments_df)),
        )

    return start_foreach_batch(trades_df, process_batch, states_table, folder, every)


def _filter_by_keys(
    keys_df: DataFrame, join_keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.join(keys_df.select(*join_keys), list(join_keys), "left_semi")


def _periods_to_segments(periods_df: DataFrame) -> DataFrame:
    return extend(periods_df, {"first_period": "period", "last_period": "period"}).drop(
        "period"
    )


def _upsert_segments(
    segments_df: DataFrame, updated_periods_df: DataFrame, periods_table: StoredTable
) -> DataFrame:
    """Upsert periods into the segments. If one falls in a compacted segment, reload all periods of its strategy."""
    updated_keys_df = updated_periods_df.selectExpr(
        "strategy_name AS hit_strategy", "period AS hit_period"
    )
    join_condition = F.expr(
        "strategy_name = hit_strategy AND hit_period BETWEEN first_period AND last_period"
    )
    upserted_df = segments_df.join(
        updated_keys_df, join_condition, "left_anti"
    ).unionByName(_periods_to_segments(updated_periods_df))
    reload_keys_df = (
        segments_df.filter("first_period < last_period")
        .join(updated_keys_df, join_condition, "left_semi")
        .select(*_STRATEGY_KEY)
    )
    if reload_keys_df.isEmpty():
        return upserted_df
    reloaded_df = _periods_to_segments(
        periods_table.look_up(_filter_by_keys(reload_keys_df, _STRATEGY_KEY))
    )
    return upserted_df.join(reload_keys_df, _STRATEGY_KEY, "left_anti").unionByName(
        reloaded_df
    )


def _compact_segments(segments_df: DataFrame) -> DataFrame:
    """Merge all but the most recent segments of each sequence into one, preserving the overall equity paths."""
    renamed_df = segments_df.withColumnsRenamed(
        {"first_period": "start", "last_period": "period"}
    )
    age_expr = f"least(row_number() {over([*_STRATEGY_KEY, _SEQUENCE], ['period DESC'])}, {_RECENT_PERIODS + 1})"
    age_window = f"OVER (PARTITION BY strategy_name, {_SEQUENCE}, age)"
    bound_exprs = {
        "first_period": f"min(start) {age_window}",
        "last_period": f"max(period) {age_window}",
    }
    return merge_path_summaries(
        extend(
            extend(renamed_df.repartition(*_STRATEGY_KEY), {"age": age_expr}),
            bound_exprs,
        ),
        ["period"],
        _SEGMENT_KEY,
    )


def _drawdown_states(segments_df: DataFrame) -> DataFrame:
    return merge_path_summaries(segments_df, ["last_period"], _STRATEGY_KEY).selectExpr(
        *_STRATEGY_KEY,
        "steps AS total_trades",
        "final AS equity_usd",
        "high AS peak_usd",
        "least(0, final - high) AS drawdown_usd",
        "fall AS max_drawdown_usd",
    )
