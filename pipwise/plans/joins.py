"""Skew-resistant joins for data where one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from pipwise.functions.ids import bitmap_bit_mask, bitmap_word_index
from pipwise.functions.sql import (
    aggregate,
    all_of,
    extend,
    is_in,
    quoted,
    unique_column_name,
)
from pipwise.plans.blocks import ROWS_THROUGH_CURRENT, Blocks, Carry, over
from pipwise.runtime import Setting, cores, checkpoint

# Maximum estimated size, in bytes, at which a lookup table is broadcast.
BROADCAST_BYTES = Setting("spark.pipwise.broadcastBytes", 32 * 2**20)

# A key is hot if it accounts for this share of a sample, so there are at most 1 / share hot keys.
_HOT_SHARE = 0.001
_HOT_KEY_SAMPLE_FRACTION = 0.01

# Estimated bytes per value in a broadcast table, excluding variable-length data.
_FIXED_BYTES = 16

# Limits join fan-out: an as-of lookup compares each event with every state in its time slot.
_MAX_STATES_PER_SLOT = 64
_SLOT = "_slot"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_aggregates(dfs: Sequence[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Combine aggregates that each have at most one row per group. Matching is null-safe, and `by` may be empty."""
    unioned = union_by_name(dfs)
    return aggregate(
        unioned,
        by,
        {
            name: f"any_value({quoted(name)}, true)"
            for name in unioned.columns
            if name not in by
        },
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with one row per key; `how` is inner, left, left_semi or left_anti.

    The lookup is eagerly materialized, and broadcast if it is small enough. Otherwise a salted sort-merge join spreads
    the rows of hot keys across tasks, replicating the lookup rows for those keys only.
    """
    spark = df.sparkSession
    lookup = checkpoint(lookup)
    lookup_bytes = lookup.selectExpr(
        f"coalesce(sum({_row_bytes(lookup)}), 0)"
    ).collect()[0][0]
    if lookup_bytes <= BROADCAST_BYTES.of(spark):
        return df.join(F.broadcast(lookup), list(keys), how)

    key_hash = f"xxhash64({', '.join(keys)})"
    sample = df.sample(_HOT_KEY_SAMPLE_FRACTION, seed=1).selectExpr(
        f"{key_hash} AS key_hash"
    )
    hot_hashes = sample.freqItems(["key_hash"], _HOT_SHARE).collect()[0][0]
    is_hot_key = is_in(key_hash, hot_hashes)
    num_salts = cores(spark)
    salt_col = unique_column_name(df, "salt")
    salted_df = extend(
        df, {salt_col: f"IF({is_hot_key}, spark_partition_id() % {num_salts}, 0)"}
    )
    salted_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, IF({is_hot_key}, {num_salts - 1}, 0))) AS {salt_col}"
    )
    return salted_df.join(salted_lookup.hint("merge"), [*keys, salt_col], how).drop(
        salt_col
    )


def _row_bytes(df: DataFrame) -> str:
    """Build a SQL expression that estimates the size in bytes of a row of `df` in a broadcast table."""
    length_terms = (
        f" + coalesce(octet_length(CAST({quoted(field.name)} AS STRING)), 0)"
        for field in df.schema
        if isinstance(field.dataType, (StringType, BinaryType))
        or not isinstance(field.dataType, AtomicType)
    )
    return f"{_FIXED_BYTES * len(df.columns)}L{''.join(length_terms)}"


def with_group_values(
    df: DataFrame, group_values: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join `group_values`, which has one row per group, to `df` using null-safe key matching."""
    value_cols = [name for name in group_values.columns if name not in by]
    if not by:
        global_values = group_values.select(F.struct(*value_cols)).scalar()
        return (
            df.withColumn("_overall", global_values)
            .selectExpr("*", "_overall.*")
            .drop("_overall")
        )
    join_key = f"struct({', '.join(by)}) AS _group"
    return join_lookup(
        df.selectExpr("*", join_key),
        group_values.selectExpr(join_key, *value_cols),
        ["_group"],
        "left",
    ).drop("_group")


def split_by_id(
    df: DataFrame, other: DataFrame, id_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (matched, unmatched) rows by whether their integer id occurs in `other`. Null ids never match.

    The ids are packed into a bitmap, so even tens of millions can be broadcast if they are densely clustered.
    """
    word_index = {"_word": bitmap_word_index(id_col)}
    bit_mask = bitmap_bit_mask(id_col)
    bitmap = aggregate(
        extend(other, word_index), ["_word"], {"_ids": f"bit_or({bit_mask})"}
    )
    joined = join_lookup(extend(df, word_index), bitmap, ["_word"], "left")
    is_matched = f"(coalesce(_ids & {bit_mask}, 0) != 0)"
    return joined.filter(is_matched).drop("_word", "_ids"), joined.filter(
        f"NOT {is_matched}"
    ).drop("_word", "_ids")


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    event_time: str,
    valid_from: str,
    by: Sequence[str] = (),
    slot: Callable[[str], str] | None = None,
) -> DataFrame:
    """Left join each event to the latest state whose `valid_from` is at or before its `event_time`.

    `states` must have one row per group and `valid_from`, with no nulls. `slot` maps a time to the index of a bucket
    about as wide as a state's validity interval. If it is given, the states are eagerly materialized and, if small
    enough, broadcast by slot to avoid shuffling the events. Otherwise both sides are unioned and forward-filled.
    """
    if slot:
        states = checkpoint(states)
        last_slot = _last_slot_if_small(states, slot(valid_from), by)
        if last_slot is not None:
            return _as_of_join_by_lookup(
                events,
                states,
                event_time,
                valid_from,
                by,
                lambda ts: f"least({slot(ts)}, {last_slot}L)",
            )
    return _as_of_join_by_forward_fill(events, states, event_time, valid_from, by)


def _last_slot_if_small(states: DataFrame, slot: str, by: Sequence[str]) -> int | None:
    """Return the latest state's slot, or None if the lookup is empty or exceeds the broadcast or per-slot limit."""
    size_aggs = {"_states": "count(*)", "_bytes": f"max({_row_bytes(states)})"}
    slot_stats = aggregate(extend(states, {_SLOT: slot}), [*by, _SLOT], size_aggs)
    num_groups = f"count(DISTINCT {', '.join(by)})" if by else "1"
    lookup_bytes = f"(sum(_states) + {num_groups} * (1D + max({_SLOT}) - min({_SLOT}))) * (max(_bytes) + {2 * _FIXED_BYTES})"
    can_broadcast = f"{lookup_bytes} <= {BROADCAST_BYTES.of(states.sparkSession)} AND max(_states) <= {_MAX_STATES_PER_SLOT}"
    return slot_stats.selectExpr(f"IF({can_broadcast}, max({_SLOT}), NULL)").collect()[
        0
    ][0]


def _as_of_join_by_lookup(
    events: DataFrame,
    states: DataFrame,
    event_time: str,
    valid_from: str,
    by: Sequence[str],
    slot: Callable[[str], str],
) -> DataFrame:
    """Explode states into the slots they cover and broadcast join. `slot` must map later or null times to the last slot."""
    key_aliases = {key: f"_state_key{index}" for index, key in enumerate(by)}
    intervals = extend(
        states, {"_until": f"lead({valid_from}) {over(by, [valid_from])}"}
    )
    intervals = intervals.withColumnsRenamed(key_aliases | {valid_from: "_since"})
    lookup = intervals.selectExpr(
        "*", f"explode(sequence({slot('_since')}, {slot('_until')})) AS {_SLOT}"
    )
    key_conditions = [
        f"{slot(event_time)} = {_SLOT}",
        *(f"{key} = {name}" for key, name in key_aliases.items()),
    ]
    join_condition = all_of(
        [
            *key_conditions,
            f"_since <= {event_time}",
            f"_until IS NULL OR {event_time} < _until",
        ]
    )
    return events.join(F.broadcast(lookup), F.expr(join_condition), "left").drop(
        _SLOT, "_since", "_until", *key_aliases.values()
    )


def _as_of_join_by_forward_fill(
    events: DataFrame,
    states: DataFrame,
    event_time: str,
    valid_from: str,
    by: Sequence[str],
) -> DataFrame:
    """Union events and states, then forward-fill state values in time order to avoid join fan-out."""
    value_cols = [name for name in states.columns if name not in (*by, valid_from)]
    timeline = union_by_name(
        [
            events.selectExpr("*", f"{event_time} AS _time", "true AS _is_event"),
            states.selectExpr(
                *by, *value_cols, f"{valid_from} AS _time", "false AS _is_event"
            ),
        ]
    )
    # The hash is a tiebreaker that lets many events with the same timestamp be split across blocks.
    blocks = Blocks.split(
        timeline,
        ["_time", "_is_event", f"hash({', '.join(map(quoted, events.columns))})"],
        by,
    )
    block_filled = extend(
        blocks.rows,
        {
            name: f"last({name}, true) {blocks.within(ROWS_THROUGH_CURRENT)}"
            for name in value_cols
        },
    )
    summary_aggs = {
        f"_last_{name}": f"max_by({name}, IF(_is_event, NULL, _time))"
        for name in value_cols
    }
    carries = {
        f"_old_{name}": Carry(f"last(_last_{name}, true) {blocks.across()}", "NULL")
        for name in value_cols
    }
    with_carries = blocks.carry_in(
        block_filled.filter("_is_event"),
        summary_aggs,
        carries,
        source=blocks.cut_rows(),
    )
    filled = extend(
        with_carries, {name: f"coalesce({name}, _old_{name})" for name in value_cols}
    )
    return filled.drop("_time", "_is_event", *carries, *blocks.helpers)
