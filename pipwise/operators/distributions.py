"""Histogram and scatter plot data whose output size is independent of the input size."""

from __future__ import annotations

import random
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipwise.functions.numbers import is_finite
from pipwise.functions.sql import (
    aggregate,
    create_literal_df,
    extend,
    alias_expressions,
    quoted,
)
from pipwise.operators.risk import level_column, risk_profile
from pipwise.plans.blocks import ROWS_THROUGH_CURRENT, over
from pipwise.plans.joins import join_aggregates, with_group_values
from pipwise.runtime import checkpoint
from pipwise.schemas import NET, PORTFOLIO

# Number of hash buckets for sampling. Only buckets that contain a sampled row are shuffled.
_SAMPLING_BUCKETS = 2**15


def histogram(
    df: DataFrame,
    value_col: str,
    num_bins: int,
    count_col: str,
    by: Sequence[str] = (),
    per_bin: Mapping[str, str] | None = None,
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Compute equal-width bins between each group's finite min and max of `value_col`, including empty bins.

    Bins are left-inclusive, and the last bin also includes the maximum. A zero-width range is padded by 0.5 on each
    side, and groups without values produce no rows. `count_col` names the row count column and `per_bin` adds
    aggregates. `ranges` can supply precomputed group bounds as `_low` and `_high`; its other columns are copied to
    every bin.
    """
    if num_bins < 1:
        raise ValueError("a histogram needs at least one bin")
    ranges = (
        aggregate(df, by, _min_max_aggregates(value_col)) if ranges is None else ranges
    )
    marker_cols = [
        name for name in ranges.columns if name not in (*by, "_low", "_high")
    ]
    padded_bounds = {
        "_low": "IF(_low = _high, _low - 0.5D, _low)",
        "_high": "IF(_low = _high, _high + 0.5D, _high)",
    }
    ranges = checkpoint(extend(ranges.filter("_low IS NOT NULL"), padded_bounds))

    def build_edge_expr(index: int | str) -> str:
        return f"IF({index} = {num_bins}, _high, _low + ({index}) * ((_high - _low) / {num_bins}))"

    measures = {count_col: "count(*)", **(per_bin or {})}
    values_df = with_group_values(
        df.filter(is_finite(value_col)), ranges.drop(*marker_cols), by
    )
    bin_stats_df = aggregate(
        extend(
            values_df,
            {"bin_number": _bin_number(value_col, build_edge_expr, 1, num_bins)},
        ),
        [*by, "bin_number"],
        measures,
    )
    edges = {
        "left_edge": build_edge_expr("bin_number - 1"),
        "right_edge": build_edge_expr("bin_number"),
    }
    all_bins_df = extend(
        ranges.selectExpr("*", f"explode(sequence(1, {num_bins})) AS bin_number"), edges
    )
    histogram_df = join_aggregates(
        [all_bins_df, bin_stats_df], [*by, "bin_number"]
    ).select(*by, "bin_number", *edges, *measures, *marker_cols)
    return extend(histogram_df, {count_col: f"coalesce({count_col}, 0)"})


def _min_max_aggregates(value_col: str) -> dict[str, str]:
    finite_expr = f"IF({is_finite(value_col)}, {value_col}, NULL)"
    return {"_low": f"min({finite_expr})", "_high": f"max({finite_expr})"}


def _bin_number(
    value_col: str, build_edge_expr: Callable[[int], str], first_bin: int, last_bin: int
) -> str:
    """Build a SQL binary search over the bin edges. Dividing by the bin width would misassign values on an edge."""
    if first_bin == last_bin:
        return str(first_bin)
    mid_bin = (first_bin + last_bin) // 2
    lower_expr = _bin_number(value_col, build_edge_expr, first_bin, mid_bin)
    upper_expr = _bin_number(value_col, build_edge_expr, mid_bin + 1, last_bin)
    return f"IF({value_col} < {build_edge_expr(mid_bin)}, {lower_expr}, {upper_expr})"


PNL_RANGE = _min_max_aggregates(NET) | {"mean_net_pnl_usd": f"avg({NET})"}


def pnl_histogram(
    trades: DataFrame,
    num_bins: int = 20,
    by: Sequence[str] = (),
    span: DataFrame | None = None,
) -> DataFrame:
    """Compute the histogram and mean of net PnL per trade, with separate bins for each group.

    Requires only one scan if the per-group `PNL_RANGE` aggregates are passed as `span`.
    """
    return histogram(
        trades,
        NET,
        num_bins,
        "trades",
        by,
        ranges=aggregate(trades, by, PNL_RANGE) if span is None else span,
    )


def tail_histogram(
    scenarios: DataFrame,
    pnl_col: str = PORTFOLIO,
    num_bins: int = 40,
    confidence_level: float = 95,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Compute the scenario PnL histogram with risk markers, flagging bins that start at or below the cutoff as tail.

    Requires only one scan if the scenarios' `risk_profile` is passed as `profile`.
    """
    profile = (
        risk_profile(scenarios, pnl_col, [confidence_level])
        if profile is None
        else profile
    )
    profile = profile.withColumnRenamed(
        level_column("cutoff", confidence_level), "cutoff_usd"
    )
    marker_cols = [
        "expected_pnl_usd",
        "loss_probability_pct",
        "cutoff_usd",
        level_column("cvar", confidence_level),
    ]
    ranges = profile.selectExpr(
        *alias_expressions({"_low": "worst_pnl_usd", "_high": "best_pnl_usd"}),
        *marker_cols,
    )
    return histogram(
        scenarios, pnl_col, num_bins, "scenarios", ranges=ranges
    ).selectExpr(
        "bin_number",
        "left_edge",
        "right_edge",
        "scenarios",
        "left_edge <= cutoff_usd AS is_tail",
        *marker_cols,
    )


def risk_return(
    scenarios: DataFrame,
    risk_col: str = "vol_shock",
    pnl_col: str = PORTFOLIO,
    num_bins: int = 20,
) -> DataFrame:
    """Compute the mean, min and max PnL in equal-width bins of a risk factor."""
    pnl_measures = {
        "average_pnl_usd": f"avg({pnl_col})",
        "min_pnl_usd": f"min({pnl_col})",
        "max_pnl_usd": f"max({pnl_col})",
    }
    return histogram(scenarios, risk_col, num_bins, "scenarios", per_bin=pnl_measures)


def uniform_sample(df: DataFrame, sample_size: int, seed: int = 0) -> DataFrame:
    """Sample exactly `sample_size` rows (all if there are fewer) without replacement, independent of storage order.

    Rows are ordered deterministically by hash bucket and then by value, and positions in that order are sampled.
    Each duplicate has its own position, so rows are sampled in proportion to their frequency, which ranking by hash
    would not achieve.
    """
    columns = [quoted(name) for name in df.columns]
    bucketed_df = extend(
        df, {"_lot": f"int(pmod(xxhash64({', '.join(columns)}), {_SAMPLING_BUCKETS}))"}
    )
    bucket_sizes = (
        aggregate(bucketed_df, ["_lot"], {"size": "count(*)"})
        .toArrow()
        .sort_by("_lot")
        .to_pydict()
    )
    bucket_offsets = [0, *accumulate(bucket_sizes["size"])]
    positions_by_bucket = defaultdict(list)
    for position in random.Random(seed).sample(
        range(bucket_offsets[-1]), min(sample_size, bucket_offsets[-1])
    ):
        bucket_index = bisect_right(bucket_offsets, position) - 1
        positions_by_bucket[bucket_sizes["_lot"][bucket_index]].append(
            position - bucket_offsets[bucket_index]
        )

    sample_positions_df = create_literal_df(
        df.sparkSession,
        positions_by_bucket.items(),
        {"_lot": "int", "_places": "array<bigint>"},
    )
    distinct_df = aggregate(
        bucketed_df.join(F.broadcast(sample_positions_df), "_lot"),
        ["_lot", "_places", *columns],
        {"_copies": "count(*)"},
    )
    indexed_df = extend(
        distinct_df,
        {"_end": f"sum(_copies) {over(['_lot'], columns, ROWS_THROUGH_CURRENT)}"},
    )
    matched_positions_expr = (
        "filter(_places, place -> place >= _end - _copies AND place < _end)"
    )
    return indexed_df.selectExpr(
        *columns, f"explode({matched_positions_expr}) AS _place"
    ).drop("_place")
