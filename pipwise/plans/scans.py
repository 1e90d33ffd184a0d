"""Row numbers, ranks, running totals and trailing windows over series of any length."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from pipwise.functions.sql import aggregate, extend, quoted
from pipwise.plans.blocks import (
    ALL_ROWS,
    ROWS_BEFORE_CURRENT,
    BLOCK,
    ROWS_THROUGH_CURRENT,
    Blocks,
    Carry,
    over,
)


def row_count_carries(blocks: Blocks) -> dict[str, Carry]:
    """Build carries from per-block `_rows`: the row count of preceding blocks and, for a split series, of all blocks."""
    return {
        "_rows_before": Carry(f"sum(_rows) {blocks.across()}", "0L"),
        "_rows_in_all": Carry(f"sum(_rows) {blocks.across(ALL_ROWS)}", "bigint(NULL)"),
    }


def with_row_number(
    blocks: Blocks, row_number_col: str, length: str | None = None
) -> Blocks:
    """Add a 1-based row number within each series and, if `length` is given, the series' row count under that name."""
    carries = row_count_carries(blocks)
    with_carries = blocks.carry_in(
        blocks.rows, {"_rows": "count(*)"}, carries, source=blocks.cut_rows()
    )
    output_exprs = {row_number_col: f"_rows_before + row_number() {blocks.within()}"}
    if length:
        output_exprs[length] = (
            f"coalesce(_rows_in_all, count(*) {blocks.within(ALL_ROWS)})"
        )
    return blocks.with_rows(extend(with_carries, output_exprs).drop(*carries))


def with_rank(blocks: Blocks, rank_col: str) -> Blocks:
    """Add `rank()` by the first sort key. The other keys only allow long runs of ties to be split across blocks."""
    score_col = blocks.order[0]
    block_ranked = extend(
        blocks.rows, {"_rank": f"rank() {over(blocks.partition, [score_col])}"}
    )
    summary_aggs = {
        "_rows": "count(*)",
        "_top": f"max({score_col})",
        "_top_rank": "max(_rank)",
    }
    # Track the highest score so far and its rank in the first block that contains it.
    top_score = f"max(struct(_top AS score, -coalesce(sum(_rows) {blocks.across()}, 0) - _top_rank AS minus_rank))"
    carries = row_count_carries(blocks) | {
        "_old_score": Carry(f"({top_score} {blocks.across()}).score", "NULL"),
        "_old_rank": Carry(f"-({top_score} {blocks.across()}).minus_rank", "1L"),
    }
    with_carries = blocks.carry_in(block_ranked, summary_aggs, carries)
    ranked = extend(
        with_carries,
        {rank_col: f"IF({score_col} <=> _old_score, _old_rank, _rows_before + _rank)"},
    )
    return blocks.with_rows(ranked.drop("_rank", *carries))


def number_rows(
    df: DataFrame, order: Sequence[str], by: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Add `row_number()` as a bigint without sending a large group to a single task."""
    blocks = with_row_number(Blocks.split(df, order, by), name)
    return blocks.rows.drop(*blocks.helpers)


def running_totals(blocks: Blocks, amount: str) -> DataFrame:
    """Compute the cumulative sum of `amount` for each series, starting from 0.

    Adds `step` (1-based), `steps` (the series' length), `running_total`, `running_peak` (never below 0) and
    `peak_step`, the latest step at which the total equalled its peak. Spark prunes any of these that are unused.
    """
    running_window = blocks.within(ROWS_THROUGH_CURRENT)
    block_scan = blocks.rows.selectExpr(
        "*",
        f"row_number() {blocks.within()} AS _step",
        f"count(*) {blocks.within(ALL_ROWS)} AS _steps",
        f"sum({amount}) {running_window} AS _total",
    ).selectExpr(
        "*",
        f"max(_total) {running_window} AS _peak",
        f"(max(struct(_total, _step)) {running_window})._step AS _peak_step",
    )

    summary_aggs = {
        "_rows": "count(*)",
        "_sum": f"sum({amount})",
        "_high": "max(_total)",
        "_high_step": "max(_peak_step)",
    }
    total_offset = f"coalesce(sum(_sum) {blocks.across()}, 0)"
    step_offset = f"coalesce(sum(_rows) {blocks.across()}, 0)"
    carries = row_count_carries(blocks) | {
        "_start": Carry(total_offset, "0"),
        "_old_peak": Carry(
            f"greatest(0, max({total_offset} + _high) {blocks.across()})", "0"
        ),
        "_old_peak_step": Carry(
            f"(max(IF({total_offset} + _high >= 0, struct({total_offset} + _high, {step_offset} + _high_step AS step), NULL))"
            f" {blocks.across()}).step",
            "0L",
        ),
    }
    output_exprs = {
        "step": "_rows_before + _step",
        "steps": "coalesce(_rows_in_all, _steps)",
        "running_total": "_start + _total",
        "running_peak": "greatest(_old_peak, _start + _peak)",
        "peak_step": "IF(_start + _peak >= _old_peak, _rows_before + _peak_step, _old_peak_step)",
    }
    result = extend(blocks.carry_in(block_scan, summary_aggs, carries), output_exprs)
    return result.drop(
        "_step", "_steps", "_total", "_peak", "_peak_step", *carries, *blocks.helpers
    )


def summarize_path(blocks: Blocks, amount: str) -> DataFrame:
    """Summarize the cumulative sum of `amount`, starting from 0, in one row per series.

    The columns are `steps`, the `final` value, the `high`, the `low` and `fall`, the maximum drawdown.
    Consecutive summaries can be combined with `merge_path_summaries` without rescanning the rows.
    """
    running_window = blocks.within(ROWS_THROUGH_CURRENT)
    block_scan = blocks.rows.selectExpr(
        "*", f"sum({amount}) {running_window} AS _total"
    )
    block_scan = block_scan.selectExpr(
        "*", f"greatest(0, max(_total) {running_window}) AS _peak"
    )
    block_summaries = aggregate(
        block_scan,
        blocks.partition,
        {
            "steps": "count(*)",
            "final": f"coalesce(sum({amount}), 0)",
            "high": "greatest(0, max(_total))",
            "low": "least(0, min(_total))",
            "fall": "greatest(0, max(_peak - _total))",
        },
    )
    return (
        merge_path_summaries(block_summaries, [BLOCK], blocks.by)
        if blocks.is_split
        else block_summaries
    )


def merge_path_summaries(
    summaries: DataFrame, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Merge consecutive `summarize_path` rows into one per series. The number of summaries per series must be bounded."""
    preceding_window = over(by, order, ROWS_BEFORE_CURRENT)
    with_offsets = summaries.selectExpr(
        "*", f"coalesce(sum(final) {preceding_window}, 0) AS _start"
    )
    with_offsets = with_offsets.selectExpr(
        "*", f"greatest(0, max(_start + high) {preceding_window}) AS _old_peak"
    )
    return aggregate(
        with_offsets,
        by,
        {
            "steps": "coalesce(sum(steps), 0)",
            "final": "coalesce(sum(final), 0)",
            "high": "greatest(0, max(_start + high))",
            "low": "least(0, min(_start + low))",
            "fall": "greatest(0, max(greatest(fall, _old_peak - (_start + low))))",
        },
    )


def with_lookback(
    blocks: Blocks, lookback: int, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform`, whose `blocks.within` windows must look back at most `lookback` rows in total.

    Each block is padded with that many rows from preceding blocks, and the padding is dropped afterwards. Rows of a
    series with equal sort keys must be identical in all columns.
    """
    if not blocks.is_split:
        return transform(blocks.rows).drop(*blocks.helpers)
    value_cols = [
        quoted(name)
        for name in blocks.rows.columns
        if name not in (*blocks.partition, *blocks.order)
    ]
    descending_window = over(blocks.partition, [f"{key} DESC" for key in blocks.order])
    block_tails = aggregate(
        blocks.rows.selectExpr(
            "*", f"row_number() {descending_window} AS _from_end"
        ).filter(f"_from_end <= {lookback}"),
        blocks.partition,
        {"_end": f"collect_list(struct({', '.join([*blocks.order, *value_cols])}))"},
    )
    preceding_rows = f"flatten(collect_list(_end) {blocks.across(f'ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING')})"
    padding = block_tails.selectExpr(
        *blocks.partition,
        f"slice(sort_array({preceding_rows}, false), 1, {lookback}) AS _past",
    )
    padded = blocks.rows.selectExpr("*", "true AS _is_own").unionByName(
        blocks.shuffle(
            padding.selectExpr(*blocks.partition, "inline(_past)", "false AS _is_own")
        )
    )
    return transform(padded).filter("_is_own").drop("_is_own", *blocks.helpers)
