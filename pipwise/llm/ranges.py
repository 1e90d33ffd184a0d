"""Distributed prefix sums over a sort key that is uniformly distributed between 0 and 1.

A uniform key can be split into equal ranges without sampling. Each range of each group is sorted independently and
offset by the totals of the preceding ranges, so no task has to process an entire group.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipwise.llm.columns import join_results
from pipwise.runtime import checkpoint

_RANGES_PER_TASK = 8


class PrefixSums(NamedTuple):
    """The input `rows` with an added struct of `before` and `total`, and a DataFrame of the `total` per `group`."""

    rows: DataFrame
    totals: DataFrame


def prefix_sums(
    rows: DataFrame,
    name: str,
    group_key: Column,
    sort_key: Column,
    amount: Column,
    ties: Sequence[Column] = (),
) -> PrefixSums:
    """Compute the exclusive prefix sum of `amount` per `group_key`, ordered by `sort_key` and then by `ties`.

    `rows` is scanned twice, the first time eagerly. A null key is treated as a separate group.
    """
    offsets = range_offsets(rows, name, group_key, sort_key, amount)
    return offsets._replace(
        rows=sum_within_ranges(offsets.rows, name, amount, [sort_key, *ties])
    )


def range_offsets(
    rows: DataFrame, name: str, group_key: Column, sort_key: Column, amount: Column
) -> PrefixSums:
    """Compute range offsets without sorting rows (phase one of `prefix_sums`). `before` covers only preceding ranges.

    The struct also contains the row's `range` and that range's total `amount`.
    """
    n_ranges = _RANGES_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key = F.struct(
        group_key.alias("group"), F.floor(sort_key * n_ranges).alias("number")
    )
    sums = checkpoint(
        rows.select(key.alias("key"), amount.alias("amount"))
        .groupBy("key")
        .sum()
        .toDF("key", "amount")
    )

    group_window = Window.partitionBy("key.group")
    offsets = sums.select(
        "*",
        F.col("key").alias("range"),
        (
            F.sum("amount").over(group_window.orderBy("key.number")) - F.col("amount")
        ).alias("before"),
        F.sum("amount").over(group_window).alias("total"),
    )
    return PrefixSums(
        join_results(rows, key, offsets, lambda result: {name: result}),
        sums.groupBy(F.col("key.group").alias("group")).agg(
            F.sum("amount").alias("total")
        ),
    )


def sum_within_ranges(
    rows: DataFrame, name: str, amount: Column, order: Sequence[Column]
) -> DataFrame:
    """Add the sum of preceding rows in the same range to `before` (phase two of `prefix_sums`).

    `rows` may contain some or all of the ranges from `range_offsets`.
    """
    offset = F.col(name)
    window = (
        Window.partitionBy(offset["range"])
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumn(
        name,
        offset.withField(
            "before", offset["before"] + F.zeroifnull(F.sum(amount).over(window))
        ),
    )
