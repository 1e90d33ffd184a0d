"""Range-partition ordered series into similarly sized blocks so that window functions run in parallel.

Spark evaluates each window partition in one task, so an unpartitioned window sends all rows to a single task. This
module samples the sort keys to choose range boundaries and assigns each row to a block. Windows then run per block,
and one summary row per block propagates state to later blocks.

Sampling affects only load balancing, never results. The sample fraction targets a few dozen keys per block.
Boundaries are embedded in the plan as literals, or checkpointed if there are too many, so block assignment is
deterministic across task retries.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pipwise.functions.sql import (
    aggregate,
    extend,
    literal,
    alias_expressions,
    is_in,
    quoted,
)
from pipwise.runtime import Setting, cores, estimated_rows, checkpoint

BLOCK = "_block"
ROWS_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
ROWS_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
ALL_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Target several blocks per core, subject to these block size limits.
MIN_BLOCK_ROWS = Setting("spark.pipwise.minBlockRows", 2**11)
MAX_BLOCK_ROWS = Setting("spark.pipwise.maxBlockRows", 2**21)

# Maximum number of blocks whose boundaries are embedded in the plan. If they are oversized, each is subdivided.
PLAN_BLOCKS = Setting("spark.pipwise.planBlocks", 2**13)

# At this limit the block summaries alone fill about two blocks. Reaching it takes roughly ten trillion rows.
MAX_BLOCKS = 2**22

# Grouped data is split only if some series would fill more than this many minimum-size blocks.
_SHORT_SERIES_BLOCKS = 32

_SAMPLES_PER_BLOCK = 16
_MAX_SAMPLES_PER_BLOCK = 64

# Strictly positive, and seeded independently of the row sampling.
_RANDOM_DRAW = "1 - rand(1000003)"

_JSON_TIMESTAMP_OPTIONS = r"map('timestampNTZFormat', 'yyyy-MM-dd\'T\'HH:mm:ss.SSSSSS')"
_SORT_KEY = "_place"
_TIEBREAKER = "_tie"


def over(by: Sequence[str], order: Sequence[str] = (), frame: str = "") -> str:
    """Build the OVER clause for a window function."""
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    order_clause = f"ORDER BY {', '.join(order)}" if order else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def nulls_last(key: str) -> tuple[str, str]:
    """Return two ascending sort keys that together order by `key` with nulls last."""
    return f"{key} IS NULL", key


class Carry(NamedTuple):
    """A value propagated to a block from the rest of its series: an expression over block summaries and its default."""

    expression: str
    default: str


@dataclass(frozen=True)
class Blocks:
    """A DataFrame with one ordered series per `by` group, plus helpers for running windows over its blocks.

    `helpers` lists the temporary columns added, `count` is the number of blocks, and `is_cut` is a SQL predicate for
    series that contain a boundary. `has_hot_ties` is true if rows with the same sort key exceed the size of a block.
    """

    rows: DataFrame
    order: tuple[str, ...]
    by: tuple[str, ...]
    helpers: tuple[str, ...] = ()
    count: int = 1
    is_cut: str = "false"
    has_hot_ties: bool = False

    @classmethod
    def whole(
        cls, df: DataFrame, order: Sequence[str], by: Sequence[str] = ()
    ) -> Blocks:
        """Create one block per series. Use for series known to be short, such as one row per calendar day."""
        columns = set(df.columns)
        order_cols = [
            key if key in columns else f"_key{index}" for index, key in enumerate(order)
        ]
        derived_keys = {
            name: key for name, key in zip(order_cols, order) if name != key
        }
        return cls(
            extend(df, derived_keys), tuple(order_cols), tuple(by), tuple(derived_keys)
        )

    @classmethod
    def split(
        cls,
        df: DataFrame,
        order: Sequence[str],
        by: Sequence[str] = (),
        keep_ties: bool = False,
        per_core: int = 8,
    ) -> Blocks:
        """Eagerly sample `df` and split long series into blocks. `order` holds ascending SQL expressions, nulls first.

        `df` is evaluated more than once and must be deterministic; `checkpoint` floating-point sums first.
        Large runs of tied rows are also split across blocks, in arbitrary order. With `keep_ties` they stay in one
        block instead, for the caller to `collapse`.
        """
        blocks = cls.whole(df, order, by)
        series_hash = f"xxhash64({', '.join(by)})" if by else "0"
        sort_key_fields = {"series": series_hash} | {
            f"key{index}": key for index, key in enumerate(blocks.order)
        }
        keyed_df = extend(
            blocks.rows,
            {_SORT_KEY: f"struct({', '.join(alias_expressions(sort_key_fields))})"},
        )
        boundaries = _sample_boundaries(keyed_df, per_core)
        split_threshold = (
            _SHORT_SERIES_BLOCKS * MIN_BLOCK_ROWS.of(df.sparkSession) if by else 0
        )
        num_parts = _parts_per_block(boundaries, MAX_BLOCK_ROWS.of(df.sparkSession))
        if num_parts == 1 and _estimate_max_series_rows(boundaries) <= split_threshold:
            return blocks

        assigned_df = _assign_blocks(
            keyed_df, [boundary.json for boundary in boundaries]
        )
        is_cut = is_in(
            series_hash, sorted({boundary.series for boundary in boundaries})
        )
        has_hot_ties = len(set(boundaries)) < len(boundaries)
        if num_parts > 1:
            split_points = _sample_split_points(
                assigned_df, boundaries[0].block_rows, num_parts
            )
            assigned_df = _split_blocks(assigned_df, split_points, num_parts)
            is_cut = "true"
            has_hot_ties |= not split_points.filter(
                "size(array_distinct(_cuts)) < size(_cuts)"
            ).isEmpty()
        if has_hot_ties and not keep_ties:
            with_tiebreaker = checkpoint(
                extend(df, {_TIEBREAKER: "monotonically_increasing_id()"})
            )
            blocks = cls.split(
                with_tiebreaker, [*order, _TIEBREAKER], by, per_core=per_core
            )
            return replace(blocks, helpers=(*blocks.helpers, _TIEBREAKER))
        return replace(
            blocks,
            rows=assigned_df.drop(_SORT_KEY),
            helpers=(*blocks.helpers, BLOCK),
            count=(len(boundaries) + 1) * num_parts,
            is_cut=is_cut,
            has_hot_ties=has_hot_ties,
        )

    @property
    def is_split(self) -> bool:
        """Whether the rows have a block number column."""
        return self.count > 1

    @property
    def partition(self) -> tuple[str, ...]:
        """The columns that identify one block of one series."""
        return (BLOCK, *self.by) if self.is_split else self.by

    def cut_rows(self) -> DataFrame:
        """Return the rows of series that may span multiple blocks. Only these need block summaries."""
        return self.rows.filter(self.is_cut)

    def within(self, frame: str = "") -> str:
        """Build an OVER clause for the rows of one block."""
        return over(self.partition, self.order, frame)

    def across(self, frame: str = ROWS_BEFORE_CURRENT) -> str:
        """Build an OVER clause for the block summaries of one series (at most `MAX_BLOCKS` rows)."""
        return over(self.by, [BLOCK], frame)

    def with_rows(self, df: DataFrame) -> Blocks:
        """Return a copy with `df` as its rows and the same block layout."""
        return replace(self, rows=df)

    def shuffle(self, df: DataFrame) -> DataFrame:
        """Repartition `df` by block and series. Spark can union two such results without another shuffle."""
        return (
            df.repartition(self.count, *self.partition)
            if self.is_split
            else df.repartition(*self.partition)
        )

    def one_per_task(self) -> Blocks:
        """Repartition by block number so that window tasks are balanced and partitions follow the sort order."""
        return (
            self.with_rows(self.rows.repartitionById(self.count, BLOCK))
            if self.is_split
            else self
        )

    def collapse(self, measures: Mapping[str, str], keep: Sequence[str] = ()) -> Blocks:
        """Aggregate rows with equal keys into one.

        Downstream windows reuse this shuffle, unless the keys are so heavily duplicated that map-side aggregation
        is needed first.
        """
        df = (
            self.rows
            if self.has_hot_ties or not self.partition
            else self.shuffle(self.rows)
        )
        return self.with_rows(
            aggregate(df, [*self.partition, *self.order, *keep], measures)
        )

    def carry_in(
        self,
        df: DataFrame,
        summary_aggs: Mapping[str, str],
        carries: Mapping[str, Carry],
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Add `carries` to `df`, computed from `summary_aggs` over each block of `source` (default: `df`).

        Only series that span a boundary need carries, so the broadcast has at most two rows per boundary.
        """
        if not self.is_split:
            return extend(df, {name: carry.default for name, carry in carries.items()})
        join_keys = {
            f"_carry_key{index}": key for index, key in enumerate(self.partition)
        }
        carry_exprs = {name: carry.expression for name, carry in carries.items()}
        carry_df = (
            aggregate(df if source is None else source, self.partition, summary_aggs)
            .selectExpr(
                *alias_expressions(join_keys | carry_exprs),
                f"count(*) {self.across(ALL_ROWS)} AS _pieces",
            )
            .filter("_pieces > 1")
        )
        join_condition = F.expr(
            " AND ".join(f"{key} <=> {name}" for name, key in join_keys.items())
        )
        joined = df.join(F.broadcast(carry_df), join_condition, "left").drop(
            "_pieces", *join_keys
        )
        return extend(
            joined,
            {
                name: f"coalesce({name}, {carry.default})"
                for name, carry in carries.items()
            },
        )


def _estimate_max_series_rows(boundaries: Sequence[Row]) -> float:
    """Estimate the row count between the first and last boundary of the series with the most boundaries."""
    if not boundaries:
        return 0
    return (
        max(Counter(boundary.series for boundary in boundaries).values()) - 1
    ) * boundaries[0].block_rows


def _parts_per_block(boundaries: Sequence[Row], max_rows: int) -> int:
    """Return the number of sub-blocks per block, a power of two, needed to keep each within `max_rows`."""
    if not boundaries or boundaries[0].block_rows <= max_rows:
        return 1
    return min(
        2 ** math.ceil(math.log2(2 * boundaries[0].block_rows / max_rows)),
        MAX_BLOCKS // (len(boundaries) + 1),
    )


def sample_fraction(spark: SparkSession, num_rows: float, per_core: int) -> float:
    """Return the fraction of an estimated `num_rows` to sample for the plan's boundaries. The sample size is bounded."""
    num_blocks = min(
        max(per_core * cores(spark), 2 * num_rows / MAX_BLOCK_ROWS.of(spark)),
        PLAN_BLOCKS.of(spark),
    )
    return min(
        1.0,
        _SAMPLES_PER_BLOCK / MIN_BLOCK_ROWS.of(spark),
        num_blocks * _MAX_SAMPLES_PER_BLOCK / max(num_rows, 1),
    )


def _sample_boundaries(keyed_df: DataFrame, per_core: int) -> list[Row]:
    """Return 2**n - 1 evenly spaced sort keys in order, always fewer than `PLAN_BLOCKS`.

    Each has its `series`, its `json` encoding and the estimated `block_rows`. This takes one pass, unless the sample
    shows far fewer rows than were estimated from the file sizes.
    """
    spark = keyed_df.sparkSession
    fraction = sample_fraction(spark, estimated_rows(keyed_df), per_core)
    while True:
        boundaries = _collect_boundaries(keyed_df, per_core, fraction)
        num_rows = (
            boundaries[0].block_rows * (len(boundaries) + 1)
            if boundaries
            else _SAMPLES_PER_BLOCK / fraction
        )
        required_fraction = sample_fraction(spark, num_rows, per_core)
        if required_fraction * _SAMPLES_PER_BLOCK <= fraction * _MAX_SAMPLES_PER_BLOCK:
            return boundaries
        fraction = required_fraction


def _collect_boundaries(
    keyed_df: DataFrame, per_core: int, fraction: float
) -> list[Row]:
    spark = keyed_df.sparkSession
    samples_per_block = min(_SAMPLES_PER_BLOCK, MIN_BLOCK_ROWS.of(spark))
    sample = _capped_sample(
        keyed_df, fraction, cap=PLAN_BLOCKS.of(spark) * _MAX_SAMPLES_PER_BLOCK
    )

    target_blocks = f"greatest({per_core * cores(spark)}, ceil(2 * all_rows / {MAX_BLOCK_ROWS.of(spark)}))"
    block_limit = f"least(size(drawn) DIV {samples_per_block}, {PLAN_BLOCKS.of(spark)})"
    floor_power_of_two = (
        f"shiftleft(1L, length(bin(least({target_blocks}, {block_limit}))) - 1)"
    )
    boundaries_expr = "transform(array_remove(sequence(0L, blocks - 1), 0L), i -> places[int(i * size(places) DIV blocks)])"
    return (
        sample.selectExpr("*", f"{floor_power_of_two} AS blocks")
        .selectExpr(
            "*",
            f"sort_array(slice(drawn, 1, int(blocks) * {_MAX_SAMPLES_PER_BLOCK})) AS places",
        )
        .selectExpr(
            "all_rows / blocks AS block_rows", f"explode({boundaries_expr}) AS cut"
        )
        .selectExpr(
            "block_rows",
            "cut.series",
            f"to_json(cut, {_JSON_TIMESTAMP_OPTIONS}) AS json",
        )
        .collect()
    )


def _capped_sample(keyed_df: DataFrame, fraction: float, cap: int) -> DataFrame:
    """Return one row with up to `cap` sampled sort keys in random order (`drawn`) and a row count estimate (`all_rows`).

    The cap is reached only if the row count was underestimated. The rows with the lowest random values are retained,
    and the highest retained value is used to estimate the uncapped sample size.
    """
    sample = (
        keyed_df.sample(fraction, seed=1)
        .selectExpr(_SORT_KEY, f"{_RANDOM_DRAW} AS draw")
        .orderBy("draw")
        .limit(cap)
    )
    return sample.selectExpr(
        f"collect_list({_SORT_KEY}) AS drawn",
        f"count(*) / max(draw) / {literal(fraction)} AS all_rows",
    )


def _assign_blocks(keyed_df: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Assign block numbers by binary search, using one projection per step to stay within codegen."""
    pivots_type = literal(
        f"array<{keyed_df.schema[_SORT_KEY].dataType.simpleString()}>"
    )
    block_expr = "0"
    stride = len(boundaries) + 1
    while stride > 1:
        pivots = literal("[" + ",".join(boundaries[stride // 2 - 1 :: stride]) + "]")
        is_above_pivot = (
            f"{_SORT_KEY} > get(from_json({pivots}, {pivots_type}), {block_expr})"
        )
        keyed_df = extend(
            keyed_df,
            {BLOCK: f"shiftleft({block_expr}, 1) | IF({is_above_pivot}, 1, 0)"},
        )
        block_expr = BLOCK
        stride //= 2
    return keyed_df


def _sample_split_points(
    df: DataFrame, rows_per_block: float, num_parts: int
) -> DataFrame:
    """Sample up to `num_parts` - 1 evenly spaced split points (`_cuts`) per block, sorting each block's sample separately."""
    sample = df.sample(
        min(1.0, _MAX_SAMPLES_PER_BLOCK * num_parts / rows_per_block), seed=2
    )
    block_samples = aggregate(
        sample, [BLOCK], {"places": f"sort_array(collect_list({_SORT_KEY}))"}
    )
    is_split_point = f"i > 0 AND i * {num_parts}L DIV size(places) > (i - 1) * {num_parts}L DIV size(places)"
    return checkpoint(
        block_samples.selectExpr(
            BLOCK, f"filter(places, (place, i) -> {is_split_point}) AS _cuts"
        )
    )


def _split_blocks(df: DataFrame, split_points: DataFrame, num_parts: int) -> DataFrame:
    """Subdivide blocks by continuing the binary search over their `split_points` (fewer than `MAX_BLOCKS` in total)."""
    joined = df.join(F.broadcast(split_points), BLOCK, "left")
    for step in range(num_parts.bit_length() - 1):
        stride = num_parts >> step
        is_above_pivot = f"{_SORT_KEY} > get(_cuts, ({BLOCK} & {2**step - 1}) * {stride} + {stride // 2 - 1})"
        joined = extend(
            joined, {BLOCK: f"shiftleft({BLOCK}, 1) | IF({is_above_pivot}, 1, 0)"}
        )
    return joined.selectExpr(*map(quoted, df.columns))
