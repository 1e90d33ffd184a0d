"""Data quality profiles and checks for stored tables. Each returns its results without dropping rows or failing a job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipwise.functions.labels import clean_label
from pipwise.functions.numbers import (
    FLOAT_TYPES,
    is_finite,
    is_missing,
    nan_to_null,
    percent,
)
from pipwise.functions.sql import (
    aggregate,
    aggregate_and_unpivot,
    all_of,
    explode_records,
    double,
    extend,
    literal,
    alias_expressions,
    is_in,
    quoted,
)
from pipwise.operators.cleaning import clean_labels, was_malformed, was_missing
from pipwise.plans.joins import union_by_name
from pipwise.plans.quantiles import as_probability
from pipwise.plans.selection import select_percentiles
from pipwise.runtime import run_concurrently
from pipwise.schemas import COMPONENTS, DIRECTIONS, PORTFOLIO, SUPPORTED_PAIRS

TRADE_DOMAINS = {"pair_name": SUPPORTED_PAIRS, "direction": DIRECTIONS}
TRADE_POSITIVE_COLUMNS = ("entry_price", "exit_price", "position_size")

BAR_VIOLATION_RULES = {
    "inverted_ranges": "high_price < low_price",
    "stray_opens": "open_price NOT BETWEEN low_price AND high_price",
    "stray_closes": "close_price NOT BETWEEN low_price AND high_price",
    "non_positive_prices": "least(open_price, high_price, low_price, close_price) <= 0",
    "negative_volumes": "volume < 0",
}

# Maximum allowed difference, in USD, between portfolio PnL and the sum of its components.
RECONCILIATION_TOLERANCE = 0.01

# A HyperLogLog sketch with 2**14 registers has a standard error below 1%.
_SKETCH_BITS = 14

# Pre-merge the per-task sketches into this many buckets so that no single task receives them all.
_SKETCH_MERGE_BUCKETS = 512


def status_expr(condition: str, failure_status: str = "FAILED") -> str:
    """Build a SQL expression that returns 'PASSED' if `condition` is true and `failure_status` otherwise."""
    return f"IF({condition}, 'PASSED', {literal(failure_status)})"


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that all missing values compare equal."""
    return extend(
        df,
        {
            name: nan_to_null(quoted(name), dtype)
            for name, dtype in df.dtypes
            if dtype in FLOAT_TYPES
        },
    )


def _union_profiles(profiles: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        profile.selectExpr(f"{literal(name)} AS table_name", "*")
        for name, profile in profiles.items()
    )


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing values per column of each table, with an '(all)' row for the table total."""

    def profile_table(df: DataFrame) -> DataFrame:
        missing = {
            name: f"count_if({is_missing(quoted(name), dtype)})"
            for name, dtype in df.dtypes
        }
        counts = [(name, "count(*)", count) for name, count in missing.items()]
        counts.append(
            ("(all)", f"count(*) * {len(missing)}", " + ".join(missing.values()))
        )
        records = (
            {"column_name": literal(name), "cells": cells, "missing_cells": nulls}
            for name, cells, nulls in counts
        )
        return aggregate_and_unpivot(df, [], records)

    profiles = _union_profiles({name: profile_table(df) for name, df in tables.items()})
    return extend(profiles, {"missing_pct": percent("missing_cells", "cells")})


def approx_distinct_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the non-missing count and approximate distinct count of each column, in one scan per table."""

    def profile_table(df: DataFrame) -> DataFrame:
        hashes, partial_aggs, records = {}, {}, []
        for index, (name, dtype) in enumerate(df.dtypes):
            hashes[f"hash{index}"] = (
                f"IF({is_missing(quoted(name), dtype)}, NULL, xxhash64({quoted(name)}))"
            )
            partial_aggs[f"filled{index}"] = f"count(hash{index})"
            partial_aggs[f"sketch{index}"] = (
                f"hll_sketch_agg(hash{index}, {_SKETCH_BITS})"
            )
            records.append(
                {
                    "column_name": literal(name),
                    "filled_cells": f"coalesce(sum(filled{index}), 0)",
                    "distinct_estimate": f"hll_sketch_estimate(hll_union_agg(sketch{index}))",
                }
            )
        hashed_df = df.selectExpr(
            *alias_expressions(hashes),
            f"spark_partition_id() % {_SKETCH_MERGE_BUCKETS} AS merger",
        )
        return aggregate_and_unpivot(
            aggregate(hashed_df, ["merger"], partial_aggs), [], records
        )

    return _union_profiles({name: profile_table(df) for name, df in tables.items()})


def summary_statistics(
    tables: Mapping[str, DataFrame], percentiles: Sequence[int] = (25, 50, 75)
) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact percentiles of each floating-point column's finite values."""
    probabilities = {
        f"p{percentile}": as_probability(percentile) for percentile in percentiles
    }

    def profile_table(df: DataFrame) -> DataFrame:
        values = {
            name: f"IF({is_finite(quoted(name))}, double({quoted(name)}), NULL)"
            for name in _float_columns(df)
        }
        percentile_results = select_percentiles(
            df, list(values.values()), probabilities
        )
        records = (
            {
                "column_name": literal(name),
                "value_count": f"count({value})",
                "mean_value": f"avg({value})",
                "std_dev": f"stddev_samp({value})",
                "min_value": f"min({value})",
                **{
                    label: double(percentile.cutoff)
                    for label, percentile in column_percentiles.items()
                },
                "max_value": f"max({value})",
            }
            for (name, value), column_percentiles in zip(
                values.items(), percentile_results
            )
        )
        return aggregate_and_unpivot(df, [], records)

    tasks = {
        name: partial(profile_table, df)
        for name, df in tables.items()
        if _float_columns(df)
    }
    return _union_profiles(
        run_concurrently(next(iter(tables.values())).sparkSession, **tasks)
    )


def _float_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in FLOAT_TYPES]


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Return each duplicated row with its `extra_copies` count. Counts are partially aggregated before the shuffle."""
    distinct_df = aggregate(
        without_nan(df),
        [quoted(name) for name in df.columns],
        {"extra_copies": "count(*) - 1"},
    )
    return distinct_df.filter("extra_copies > 0")


def count_row_occurrences(df: DataFrame, projections: Mapping[str, str]) -> DataFrame:
    """Return the named `projections` and the occurrence count (`_copies`) of each distinct row.

    Rows are identified by a 128-bit fingerprint, so the shuffle moves only a small fraction of the data.
    """
    hash_inputs = ", ".join(
        f"{quoted(name)} IS NULL, {quoted(name)}" for name in df.columns
    )
    keys = {
        f"_fingerprint{seed}": f"xxhash64({seed}, {hash_inputs})" for seed in (1, 2)
    } | dict(projections)
    return aggregate(
        without_nan(df).selectExpr(*alias_expressions(keys)),
        list(keys),
        {"_copies": "count(*)"},
    )


def duplicate_keys(
    df: DataFrame, keys: Sequence[str], arrival: str | None = None
) -> DataFrame:
    """Return duplicated keys. `versions` is 1 for exact duplicates and greater than 1 for conflicting rows.

    `arrival` is an optional timestamp column whose earliest and latest values are also reported.
    """
    counts = {
        "row_count": "sum(_copies)",
        "extra_rows": "sum(_copies) - 1",
        "versions": "count(*)",
    }
    arrival_range = (
        {f"first_{arrival}": f"min({arrival})", f"last_{arrival}": f"max({arrival})"}
        if arrival
        else {}
    )
    versions = count_row_occurrences(
        df, {name: name for name in [*keys, arrival] if name}
    )
    return aggregate(versions, keys, counts | arrival_range).filter("row_count > 1")


def table_profile(df: DataFrame) -> DataFrame:
    """Return a single row with the table's row, column, missing value and duplicate row counts."""
    return aggregate(
        count_row_occurrences(
            df,
            {
                "_gaps": " + ".join(
                    f"int({quoted(name)} IS NULL)" for name in df.columns
                )
            },
        ),
        [],
        {
            "row_count": "coalesce(sum(_copies), 0)",
            "column_count": str(len(df.columns)),
            "missing_values": "coalesce(sum(_copies * _gaps), 0)",
            "duplicate_rows": "coalesce(sum(_copies - 1), 0)",
        },
    )


def label_spellings(
    df: DataFrame, columns: Sequence[str] = tuple(TRADE_DOMAINS)
) -> DataFrame:
    """Return each distinct raw value in the label columns, with its row count and cleaned value."""
    labels = df.selectExpr(
        explode_records(
            {"column_name": literal(name), "as_logged": quoted(name)}
            for name in columns
        )
    )
    label_counts = aggregate(
        labels, ["column_name", "as_logged"], {"row_count": "count(*)"}
    )
    return clean_labels(extend(label_counts, {"cleaned": "as_logged"}), ["cleaned"])


def domain_violations(
    df: DataFrame, domains: Mapping[str, Sequence[str]] = TRADE_DOMAINS
) -> DataFrame:
    """Count each label that is outside its allowed values even after cleaning. Null is always a violation."""
    candidates = df.filter(
        f"{all_of(is_in(quoted(name), allowed) for name, allowed in domains.items())} IS NOT TRUE"
    )
    records = (
        {
            "column_name": literal(name),
            "bad_value": clean_label(quoted(name)),
            "is_allowed": is_in(clean_label(quoted(name)), allowed),
        }
        for name, allowed in domains.items()
    )
    violations = candidates.selectExpr(explode_records(records)).filter(
        "is_allowed IS NOT TRUE"
    )
    return aggregate(
        violations, ["column_name", "bad_value"], {"row_count": "count(*)"}
    )


def range_violations(
    df: DataFrame, positive_columns: Sequence[str] = TRADE_POSITIVE_COLUMNS
) -> DataFrame:
    """Count zero and negative values in each of `positive_columns`. Missing values are counted but pass the check."""
    records = (
        {
            "column_name": literal(name),
            "violations": f"count_if({name} <= 0)",
            "zero_values": f"count_if({name} = 0)",
            "negative_values": f"count_if({name} < 0)",
            "missing_values": f"count_if({is_missing(name, 'double')})",
            "status": status_expr(f"count_if({name} <= 0) = 0"),
        }
        for name in positive_columns
    )
    return aggregate_and_unpivot(df, [], records)


def bar_violations(bars: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count bars with inconsistent OHLCV values. These bars pass screening, so violations are reported as warnings."""
    violation_count = f"count_if({' OR '.join(BAR_VIOLATION_RULES.values())})"
    counts = {"bars": "count(*)"} | {
        name: f"count_if({rule})" for name, rule in BAR_VIOLATION_RULES.items()
    }
    return aggregate(
        bars,
        by,
        counts
        | {
            "faulty_bars": violation_count,
            "status": status_expr(f"{violation_count} = 0", "WARNING"),
        },
    )


def cell_counts(column: str, condition: str = "true") -> dict[str, str]:
    """Build aggregates counting a converted column's total, missing and malformed values where `condition` holds."""
    missing, malformed = (
        f"count_if({condition} AND {predicate(column)})"
        for predicate in (was_missing, was_malformed)
    )
    counts = {
        "cells": f"count_if({condition})",
        "missing_cells": missing,
        "malformed_cells": malformed,
    }
    return counts | {"status": status_expr(f"{missing} + {malformed} = 0")}


def type_violations(converted_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Compute `cell_counts` on the output of `coerce_types`. `columns` maps each column to its reported name."""
    records = (
        {"column_name": literal(label)} | cell_counts(name)
        for name, label in columns.items()
    )
    return aggregate_and_unpivot(converted_df, [], records)


def reconcile_components(
    scenarios: DataFrame,
    total: str = PORTFOLIO,
    components: Sequence[str] = COMPONENTS,
    tolerance: float = RECONCILIATION_TOLERANCE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Report the maximum difference between `total` and the sum of `components`. Exceeding `tolerance` only warns."""
    abs_diff = f"abs({total} - ({' + '.join(components)}))"
    breaches = f"count_if({abs_diff} > {literal(tolerance)})"
    return aggregate(
        scenarios,
        by,
        {
            "scenarios": "count(*)",
            "max_gap_usd": f"max({abs_diff})",
            "breaches": breaches,
            "status": status_expr(f"{breaches} = 0", "WARNING"),
        },
    )


def preview(df: DataFrame, key: str, num_rows: int = 5) -> DataFrame:
    """Return the first `num_rows` rows in ascending `key` order, nulls last, breaking ties on the other columns."""
    return df.orderBy(
        *(F.asc_nulls_last(quoted(name)) for name in dict.fromkeys([key, *df.columns]))
    ).limit(num_rows)
