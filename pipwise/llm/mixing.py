"""Mix sources to target weights by upsampling and downsampling, meeting each source's word budget exactly."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipwise.functions.sql import unique_column_name
from pipwise.llm.columns import (
    NOT_SPACE,
    SPACE,
    hash_fraction,
    join_results,
    word_count,
)
from pipwise.llm.ranges import range_offsets, sum_within_ranges
from pipwise.plans.blocks import nulls_last
from pipwise.plans.scans import number_rows
from pipwise.runtime import checkpoint

# Adds a `weight` column to a DataFrame with one row per `source` and its `source_size`.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Return a weighting that assigns weights by source name. Unlisted sources are excluded from the mix."""
    _validate_weights(list(weights.values()))

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns `weights` round-robin to sources in code point order, nulls last."""
    _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        index = ((F.col("position") - 1) % len(weights)).cast("int")
        return number_rows(sources, nulls_last("source")).withColumn(
            "weight", F.lit(list(map(float, weights)))[index]
        )

    return assign_weights


def compute_source_targets(
    sources: DataFrame, share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Add each source's `target` size to a DataFrame with `source_size` and `weight` columns.

    Allocates `share` of the total size in proportion to weight. Each target is capped at `max_epochs` times the source
    size, and the excess is redistributed by weight. If all sources are capped, the targets sum to less than requested.
    """
    sources = checkpoint(sources)
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        unallocated = F.sum("source_size") * share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.select(
            F.try_divide(unallocated, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn(
                "target", F.least(weight * scale, cap.cast("double"))
            )
        scale = next_scale


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: int = 3,
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Compute how many words each document contributes to the mix.

    Adds `size` (in words), the source's `source_size` and `target` (see `compute_source_targets`), and `taken`. A
    source's budget is its rounded target. Full epochs include every document. The final partial epoch samples documents
    in a random order determined by `seed` and truncates the one that reaches the budget. Per-range sums over that order
    resolve every range except the one where the budget ends, so only that range is shuffled and sorted.

    Null or empty text has size 0. A null source is treated as a separate source, and null ids get no special handling.
    Duplicate rows are each counted and sort next to each other; other ties are broken by id. Very long texts are
    counted in full and truncated like any other. Empty input produces an empty plan.
    """
    offset_col = unique_column_name(docs, "place")
    size = F.col("size")
    sort_key = hash_fraction(seed, "doc_id", "text")
    n_words = word_count(F.col("text"))
    rows, totals = range_offsets(docs, offset_col, F.col(source), sort_key, n_words)
    targets = compute_source_targets(
        weighting(totals.toDF("source", "source_size")), share, max_epochs
    )
    target_lookup = targets.select(F.struct("source").alias("key"), "target")
    join_key = F.struct(F.col(source).alias("source"))
    rows = join_results(
        rows,
        join_key,
        target_lookup,
        lambda result: {"size": n_words, "target": result["target"]},
    )

    source_size = F.col(offset_col)["total"]
    budget = F.round("target").cast("long")
    full_epochs = F.call_function("div", budget, F.greatest(source_size, F.lit(1)))
    remaining = budget - full_epochs * source_size - F.col(offset_col)["before"]
    in_cutoff_range = (remaining > 0) & (remaining < F.col(offset_col)["amount"])
    cutoff_rows = sum_within_ranges(
        rows.filter(in_cutoff_range),
        offset_col,
        size,
        [sort_key, F.col("doc_id"), size],
    )
    taken = full_epochs * size + F.greatest(F.lit(0), F.least(size, remaining))
    return (
        rows.filter(~in_cutoff_range)
        .union(cutoff_rows)
        .withColumns({"source_size": source_size, "taken": taken})
        .drop(offset_col)
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Expand a `plan_mix` result to one row per document and zero-based `epoch` in which it contributes words.

    In each source, the document that exhausts the budget is truncated after the last word that fits.
    """
    size, taken = F.col("size"), F.col("taken")
    last_epoch = F.call_function("div", taken - 1, F.greatest(size, F.lit(1))).cast(
        "int"
    )
    exploded = plan.withColumn(
        "epoch", F.explode(F.when(taken > 0, F.sequence(F.lit(0), last_epoch)))
    )
    remaining = taken - F.col("epoch") * size
    truncated = F.array_join(
        F.slice(
            F.split("text", f"(?<={NOT_SPACE})(?={SPACE})"), 1, remaining.cast("int")
        ),
        "",
    )
    return exploded.withColumn(
        "text", F.when(remaining < size, truncated).otherwise(F.col("text"))
    )


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError("weights must be finite, not negative, and at least one")
