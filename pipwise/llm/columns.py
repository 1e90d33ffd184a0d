"""Column helpers for document words, lines and keys, using built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipwise.functions.sql import unique_column_name
from pipwise.plans.joins import join_lookup

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"
WORD = f"{NOT_SPACE}+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def split_lines(text: Column) -> Column:
    """Split text on line feeds, keeping empty lines."""
    return F.split(text, "\n")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it for each element of an array."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums of an integer array with a Hillis-Steele scan, doubling the stride at each step."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda x, index: x + F.zeroifnull(F.get(sums, index - stride))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.array_size(values))) - 1),
            values,
            scan_step,
        )

    return bind_once(numbers, scan)


def drop_lines(text: Column, line_indices: Column) -> Column:
    """Remove the lines at the zero-based `line_indices`. Returns `text` unchanged if `line_indices` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_indices
        )
        return F.array_join(F.transform(keep_indices, lambda index: lines[index]), "\n")

    return F.when(line_indices.isNull(), text).otherwise(
        bind_once(split_lines(text), join_remaining_lines)
    )


def document_key() -> Column:
    """Build a non-null key that distinguishes documents even with null or duplicate ids. Sorts by id, nulls last."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def hash_fraction(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Sequence[str]
) -> DataFrame:
    """Add the given `fields` of `struct` as top-level columns, evaluating the struct only once."""
    temp_col = unique_column_name(df, "fields")
    return (
        df.withColumn(temp_col, struct)
        .withColumns({field: F.col(temp_col)[field] for field in fields})
        .drop(temp_col)
    )


def join_results(
    docs: DataFrame,
    join_key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `results` to `docs` on `join_key` and add the columns returned by `build_columns`.

    `build_columns` receives the matching row as a struct, or null if there is no match. `results` must have one row
    per value of its `key` column. It is materialized eagerly and broadcast if it is small enough, which avoids
    shuffling the documents.
    """
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "found")
    values = F.struct(*(name for name in results.columns if name != "key"))
    lookup = results.select(F.col("key").alias(key_col), values.alias(result_col))
    joined = join_lookup(docs.withColumn(key_col, join_key), lookup, [key_col], "left")
    return joined.withColumns(dict(build_columns(F.col(result_col)))).drop(
        key_col, result_col
    )
