"""Exact global percentiles using histogram-based selection, without shuffling or sorting the input rows.

The first pass counts values in log-scale buckets to locate the bucket containing each target rank.
Later passes split only those buckets, until the value at each target rank is the maximum of its bucket.
Millions of rows take two passes, trillions about four. The number of buckets per pass is bounded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

from pipwise.functions.sql import aggregate, extend, literal

# Alias that expressions in `sums` use to reference the column whose percentile is being computed.
VALUE = "_value"

# Buckets are 1.6% wide, so fewer than 200,000 cover all doubles. Zero has no logarithm and maps to the null bucket.
_LOG_BUCKET = f"sign({VALUE}) * (rint(64 * ln(abs({VALUE}))) + 65536)"

# Number of sub-buckets per split. A bucket with at most this many rows is split by distinct value instead.
DIVISIONS = 2**14


class Percentile(NamedTuple):
    """A percentile of `count` values, with the number of `rows` at or below it and their `sums`, including ties.

    `cutoff` is linearly interpolated, and `last` is the largest value at or below it. Both are None for empty input.
    """

    count: int
    cutoff: float | None
    last: float | None
    rows: int
    sums: tuple[float | None, ...]


class _Bucket(NamedTuple):
    """A contiguous range of one column's values, with the cumulative totals below it and the next value above it."""

    column: int
    rows_before: int
    sums_before: tuple[float, ...]
    following: float | None = None
    low: float = -float("inf")
    high: float = float("inf")
    rows: int = 0
    sums: tuple[float, ...] = ()

    @property
    def condition(self) -> str:
        """SQL predicate matching the rows in this bucket."""
        return f"(_column = {self.column} AND {VALUE} >= {literal(self.low)} AND {VALUE} <= {literal(self.high)})"

    @property
    def part(self) -> str:
        """SQL expression assigning each row to a sub-bucket."""
        if self.rows <= DIVISIONS:
            return VALUE
        return f"rint(({VALUE} - {literal(self.low)}) / {literal(self.high - self.low)} * {DIVISIONS})"

    def settles(self, rank: int) -> bool:
        """Return whether the value at the zero-based `rank` is known to be `high`."""
        return self.low == self.high or rank == self.rows_before + self.rows - 1

    def part_with(self, rank: int, sub_buckets: pd.DataFrame) -> _Bucket:
        """Return the sub-bucket containing `rank`. `sub_buckets` must be sorted in ascending order."""
        index = int(
            sub_buckets["rows"]
            .cumsum()
            .searchsorted(rank - self.rows_before, side="right")
        )
        sums = sub_buckets.filter(like="sum").to_numpy(dtype=float)
        return _Bucket(
            column=self.column,
            rows_before=self.rows_before + int(sub_buckets["rows"].iloc[:index].sum()),
            sums_before=tuple(sums[:index].sum(axis=0) + self.sums_before),
            following=(
                sub_buckets["low"].iloc[index + 1]
                if index + 1 < len(sub_buckets)
                else self.following
            ),
            low=sub_buckets["low"].iloc[index],
            high=sub_buckets["high"].iloc[index],
            rows=int(sub_buckets["rows"].iloc[index]),
            sums=tuple(sums[index]),
        )

    def percentile(self, count: int, rank: Fraction) -> Percentile:
        """Return the percentile at a fractional `rank`. Requires `settles(int(rank))` to be true."""
        rows = self.rows_before + self.rows
        cutoff = (
            self.high + (self.following - self.high) * float(rank % 1)
            if rank > rows - 1
            else self.high
        )
        return Percentile(
            count,
            cutoff,
            self.high,
            rows,
            tuple(map(sum, zip(self.sums_before, self.sums))),
        )


def select_percentiles(
    df: DataFrame,
    value_exprs: Sequence[str],
    probabilities: Mapping[str, Fraction],
    sums: Sequence[str] = (),
) -> list[dict[str, Percentile]]:
    """Compute the named percentiles of each expression in `value_exprs` in shared passes, ignoring nulls and NaN.

    `df` is scanned more than once and must return the same rows each time.
    """
    if len(value_exprs) == 1:
        values_df = df.selectExpr(
            "*", "0 AS _column", f"double({value_exprs[0]}) AS {VALUE}"
        )
    else:
        cast_exprs = ", ".join(f"double({expr})" for expr in value_exprs)
        values_df = df.selectExpr(
            "*", f"posexplode(array({cast_exprs})) AS (_column, {VALUE})"
        )
    values_df = values_df.filter(f"{VALUE} IS NOT NULL AND NOT isnan({VALUE})")

    histograms = _aggregate_sub_buckets(values_df, "_column", _LOG_BUCKET, sums)
    counts = {
        column: int(sub_buckets["rows"].sum())
        for column, sub_buckets in histograms.items()
    }
    ranks = {
        (column, name): (counts[column] - 1) * prob
        for column in counts
        for name, prob in probabilities.items()
    }
    buckets = {
        (column, name): _Bucket(column, 0, (0.0,) * len(sums)).part_with(
            int(rank), histograms[column]
        )
        for (column, name), rank in ranks.items()
    }
    while unresolved := {
        key: bucket
        for key, bucket in buckets.items()
        if not bucket.settles(int(ranks[key]))
    }:
        for key, sub_buckets in zip(
            unresolved, _split_buckets(values_df, list(unresolved.values()), sums)
        ):
            buckets[key] = buckets[key].part_with(int(ranks[key]), sub_buckets)

    results = {
        key: bucket.percentile(counts[bucket.column], ranks[key])
        for key, bucket in buckets.items()
    }
    empty = Percentile(0, None, None, 0, (None,) * len(sums))
    return [
        {name: results.get((column, name), empty) for name in probabilities}
        for column in range(len(value_exprs))
    ]


def _split_buckets(
    rows: DataFrame, cells: Sequence[_Bucket], sums: Sequence[str]
) -> list[pd.DataFrame]:
    """Aggregate each bucket's sub-buckets in one pass. Range filters on a stored column are pushed down to the scan."""
    split_exprs = {bucket.condition: bucket.part for bucket in cells}
    bucket_ids = {
        condition: bucket_id for bucket_id, condition in enumerate(split_exprs)
    }
    bucket_cases = " ".join(
        f"WHEN {condition} THEN {bucket_id}"
        for condition, bucket_id in bucket_ids.items()
    )
    sub_bucket_cases = " ".join(
        f"WHEN {bucket_ids[condition]} THEN {expr}"
        for condition, expr in split_exprs.items()
    )
    filtered_df = extend(
        rows.filter(" OR ".join(split_exprs)), {"_cell": f"CASE {bucket_cases} END"}
    )
    histograms = _aggregate_sub_buckets(
        filtered_df, "_cell", f"CASE _cell {sub_bucket_cases} END", sums
    )
    return [histograms[bucket_ids[bucket.condition]] for bucket in cells]


def _aggregate_sub_buckets(
    rows: DataFrame, group_col: str, part: str, sums: Sequence[str]
) -> dict[int, pd.DataFrame]:
    """Return each sub-bucket's min, max, row count and sums, in ascending order, keyed by the value of `group_col`."""
    aggs = {"low": f"min({VALUE})", "high": f"max({VALUE})", "rows": "count(*)"}
    aggs |= {
        f"sum{index}": f"coalesce(sum({expr}), 0D)" for index, expr in enumerate(sums)
    }
    stats = (
        aggregate(extend(rows, {"_part": part}), [group_col, "_part"], aggs)
        .drop("_part")
        .toArrow()
        .to_pandas()
    )
    return {
        int(group_id): histogram
        for group_id, histogram in stats.sort_values("low").groupby(group_col)
    }
