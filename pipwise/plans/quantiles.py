"""Exact percentiles and cumulative totals up to them, for groups of any size.

Spark's `percentile` collects all distinct values of a group in one task. This module first counts rows per ordered
block to find the blocks containing the target ranks. For a long series, only those blocks are shuffled and sorted.
Ungrouped percentiles need no sort and are delegated to `selection`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from pipwise.functions.numbers import nan_to_null
from pipwise.functions.sql import (
    aggregate,
    explode_records,
    double,
    extend,
    literal,
    alias_expressions,
    create_single_row_df,
)
from pipwise.plans.blocks import ALL_ROWS, BLOCK, Blocks, Carry
from pipwise.plans.joins import join_aggregates
from pipwise.plans.scans import row_count_carries
from pipwise.plans.selection import VALUE, Percentile, select_percentiles
from pipwise.runtime import checkpoint

MEDIAN = Fraction(1, 2)

# Smaller blocks mean fewer rows to sort around each target rank.
_BLOCKS_PER_CORE = 32


def as_probability(percentile: float) -> Fraction:
    """Convert a percentile from 0 to 100 to an exact fraction, so that rounding errors can't select the wrong rank."""
    probability = Fraction(str(percentile)) / 100
    if not 0 <= probability <= 1:
        raise ValueError(f"a percentile lies between 0 and 100, not at {percentile}")
    return probability


def floor_rank(count: str, probability: Fraction) -> str:
    """Build a SQL expression for the zero-based rank at or just below a percentile of `count` values."""
    return f"(({count} - 1) * {probability.numerator} DIV {probability.denominator})"


def interpolate(lower: str, upper: str, count: str, probability: Fraction) -> str:
    """Build SQL that interpolates at rank (count - 1) * probability between the values at `floor_rank` and the next rank."""
    weight = f"(({count} - 1) * {probability.numerator} % {probability.denominator} / {probability.denominator}D)"
    return f"IF({weight} = 0, {lower}, {lower} + ({upper} - {lower}) * {weight})"


def quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, Fraction],
    by: Sequence[str] = (),
    sums: Sequence[str] = (),
    measures: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per group with `value_count`, a struct per named probability, and any additional `measures`.

    Each struct contains `cutoff`, the linearly interpolated percentile; `last`, the greatest value at or below it; `rows`,
    the row count at or below it, including ties; and `sum_<column>`, the total over those rows for each column in `sums`.
    Nulls and NaN are ignored.
    """
    cleaned_df = extend(df, {value_col: nan_to_null(value_col)})
    if by:
        return _group_quantiles(
            cleaned_df, value_col, probabilities, by, sums, measures or {}
        )
    (percentiles,) = select_percentiles(df, [value_col], probabilities, sums)
    literals = _percentiles_to_literals(percentiles, sums)
    return (
        aggregate(cleaned_df, [], literals | measures)
        if measures
        else create_single_row_df(df.sparkSession, *alias_expressions(literals))
    )


def column_quantiles(
    df: DataFrame, columns: Mapping[str, str], probabilities: Mapping[str, Fraction]
) -> DataFrame:
    """Return ungrouped `quantiles` for each named expression, keyed by `column_name`. The structs include `sum_value`."""
    results = select_percentiles(df, list(columns.values()), probabilities, [VALUE])
    records = (
        {"column_name": literal(name)} | _percentiles_to_literals(result, ["value"])
        for name, result in zip(columns, results)
    )
    return create_single_row_df(df.sparkSession, explode_records(records))


def _percentiles_to_literals(
    percentiles: Mapping[str, Percentile], sums: Sequence[str]
) -> dict[str, str]:
    literals = {}
    for name, percentile in percentiles.items():
        fields = {
            "cutoff": double(percentile.cutoff),
            "last": double(percentile.last),
            "rows": f"{percentile.rows}L",
        }
        fields |= {
            f"sum_{column}": double(total)
            for column, total in zip(sums, percentile.sums)
        }
        literals |= {
            "value_count": f"{percentile.count}L",
            name: f"struct({', '.join(alias_expressions(fields))})",
        }
    return literals


def _group_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, Fraction],
    by: Sequence[str],
    sums: Sequence[str],
    measures: Mapping[str, str],
) -> DataFrame:
    blocks = Blocks.split(
        df, [value_col], by, keep_ties=True, per_core=_BLOCKS_PER_CORE
    )

    totals = {"_rows": f"count({value_col})"}
    totals |= {
        f"_sum_{column}": f"sum(IF({value_col} IS NULL, 0D, {column}))"
        for column in sums
    }
    carries = row_count_carries(blocks) | {
        "_rows_in_block": Carry("_rows", "bigint(NULL)")
    }
    carries |= {
        f"_sum_{column}_before": Carry(f"sum(_sum_{column}) {blocks.across()}", "0D")
        for column in sums
    }
    contains_target_rank = " OR ".join(
        f"{floor_rank('_rows_in_all', probability)} + 1 - _rows_before BETWEEN 0 AND _rows_in_block"
        for probability in probabilities.values()
    )
    if blocks.is_split and measures:
        block_totals, series_measures = _summarize(blocks, totals, measures)
        with_carries = blocks.carry_in(
            blocks.rows,
            {name: f"sum({name})" for name in totals},
            carries,
            source=block_totals,
        )
    else:
        with_carries = blocks.carry_in(
            blocks.rows, totals, carries, source=blocks.cut_rows()
        )
        series_measures = None
    candidates = with_carries.filter(f"_rows_in_all IS NULL OR {contains_target_rank}")
    if blocks.has_hot_ties:
        candidates = (
            blocks.with_rows(candidates).collapse(totals, keep=list(carries)).rows
        )
        totals = {name: f"sum({name})" for name in totals}

    # The default frame of an ordered window includes all rows tied with the current row.
    running_totals = {
        name: f"{name}_before + {total} {blocks.within()}"
        for name, total in totals.items()
    }
    running_totals["_count"] = (
        f"coalesce(_rows_in_all, {totals['_rows']} {blocks.within(ALL_ROWS)})"
    )
    percentile_aggs = {
        name: _percentile_struct_expr(value_col, probability, sums)
        for name, probability in probabilities.items()
    }
    ranked = extend(candidates, running_totals)
    result_aggs = {"value_count": "coalesce(max(_count), 0)"} | percentile_aggs
    if series_measures is None:
        return aggregate(ranked, by, result_aggs | measures)
    return join_aggregates([aggregate(ranked, by, result_aggs), series_measures], by)


def _summarize(
    blocks: Blocks, totals: Mapping[str, str], measures: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Compute per-block `totals` for split series and `measures` for every series in a single pass."""
    exploded = blocks.rows.selectExpr(
        "*",
        f"explode(IF({blocks.is_cut}, array(NULL, {BLOCK}), array(NULL))) AS _piece",
    )
    rollup = checkpoint(aggregate(exploded, [*blocks.by, "_piece"], totals | measures))
    block_totals = rollup.filter("_piece IS NOT NULL").selectExpr(
        *blocks.by, f"_piece AS {BLOCK}", *totals
    )
    return block_totals, rollup.filter("_piece IS NULL").select(*blocks.by, *measures)


def _percentile_struct_expr(
    value_col: str, probability: Fraction, sums: Sequence[str]
) -> str:
    """Build the struct aggregate for one percentile from values annotated with cumulative `_rows` and sums."""
    rank = floor_rank("_count", probability)
    lower_candidate = f"IF(_rows > {rank}, {value_col}, NULL)"
    upper_candidate = f"IF(_rows > {rank} + 1, {value_col}, NULL)"
    fields = [
        f"{interpolate(f'min({lower_candidate})', f'min({upper_candidate})', 'max(_count)', probability)} AS cutoff",
        f"min({lower_candidate}) AS last",
        f"coalesce(min_by(_rows, {lower_candidate}), 0) AS rows",
        *(
            f"min_by(_sum_{column}, {lower_candidate}) AS sum_{column}"
            for column in sums
        ),
    ]
    return f"struct({', '.join(fields)})"
