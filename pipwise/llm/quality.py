"""Quality filtering: compute text metrics, remove per-host boilerplate, and reject documents with too little content.

Uses only built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipwise.llm.columns import (
    NOT_SPACE,
    bind_once,
    split_lines,
    text_or_empty,
    total,
    with_struct_fields,
    join_results,
    drop_lines,
    split_words,
)
from pipwise.plans.joins import join_lookup
from pipwise.runtime import checkpoint

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 5
_MAX_FOOTER_NUMBERS = 2


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `apply_quality_rules`.

    A text fails the base rules if it has fewer than `min_words` words, or over `max_repeat_percent` of its words are in
    repeated 5-grams. A line is boilerplate if it appears in more than `max_line_documents` of a host's documents and in
    more than `max_line_share` of them. A document is depleted if boilerplate removal leaves fewer than `min_words`
    words, or less than `min_remaining_share` of its original words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 5
    max_line_share: float = 0.002
    min_remaining_share: float = 0.3


def apply_quality_rules(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each document against the quality rules and remove its host's boilerplate.

    Adds the `QUALITY_METRICS` of the original text (see `with_quality_metrics`), `base_failed`, `n_removed_lines`,
    `n_removed_words`, `clean_text`, `depleted`, and `kept` (neither failed nor depleted).

    Lines are compared using `normalize_line`. Blank lines and lines exactly at a threshold are retained. Identical
    texts within a host count as one document regardless of id, so duplicates cannot turn a text into boilerplate. A
    null host is treated as a separate host. Null or empty text scores 0 on all metrics, is left unchanged and fails.
    Very long texts are evaluated in full, as an array of words. Returns one row per input row, so empty input produces
    empty output.
    """
    doc_key = F.struct(
        F.xxhash64(host_col).alias("host"),
        F.xxhash64("text").alias("text"),
        F.length("text").alias("chars"),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )

    def build_result_columns(boilerplate: Column) -> dict[str, Column]:
        n_removed = F.coalesce(boilerplate["words"], F.lit(0))
        min_remaining = F.greatest(
            F.lit(rules.min_words), n_words * rules.min_remaining_share
        )
        depleted = (n_removed > 0) & (n_words - n_removed < min_remaining)
        return {
            "base_failed": base_failed,
            "n_removed_lines": F.coalesce(
                F.array_size(boilerplate["numbers"]), F.lit(0)
            ).cast("long"),
            "n_removed_words": n_removed,
            "clean_text": drop_lines(F.col("text"), boilerplate["numbers"]),
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        }

    return join_results(
        with_quality_metrics(docs),
        doc_key,
        _find_boilerplate(docs, doc_key, rules),
        build_result_columns,
    )


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the `QUALITY_METRICS` columns without a shuffle.

    The metrics count words, characters in words, the symbols `#*$%&|<>`, non-blank lines that duplicate an earlier
    line, and words covered by a repeated 5-gram.
    """
    text = text_or_empty()
    non_blank_lines = F.filter(split_lines(text), lambda line: line.rlike(NOT_SPACE))

    def compute_metrics(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(_SYMBOL)),
            bind_once(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            _count_repeated_words(words),
        )
        return F.struct(
            *(
                value.cast("long").alias(metric)
                for metric, value in zip(QUALITY_METRICS, values)
            )
        )

    return with_struct_fields(
        docs, bind_once(split_words(text), compute_metrics), QUALITY_METRICS
    )


def normalize_line(line: Column) -> Column:
    """Normalize a line for boilerplate matching.

    Prose lines are reduced to lowercase letters, with each number replaced by 0, so numbered and dated footers match.
    Data lines have no letters, or more than two numbers and no more words than numbers. Their numbers and symbols are
    meaningful, so only case and whitespace are normalized.
    """
    n_numbers = F.regexp_count(line, F.lit(r"\p{N}(?:[-.:/]?\p{N})*+"))
    is_mostly_numbers = (n_numbers > _MAX_FOOTER_NUMBERS) & (
        n_numbers >= F.regexp_count(line, F.lit(r"[\p{L}\p{M}]+"))
    )
    as_data = F.concat(F.lit(" "), F.array_join(split_words(F.lower(line)), " "))
    as_prose = F.regexp_replace(
        F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N}]+", ""), r"\p{N}+", "0"
    )
    return F.when(~line.rlike(r"\p{L}") | is_mostly_numbers, as_data).otherwise(
        as_prose
    )


def _find_boilerplate(
    docs: DataFrame, doc_key: Column, rules: QualityRules
) -> DataFrame:
    """Return the boilerplate line `numbers` and their total `words` per affected `doc_key`, without shuffling text."""
    line = F.col("line")
    lines = checkpoint(
        docs.select(doc_key.alias("key"), "text")
        .select("key", F.posexplode(split_lines(F.col("text"))).alias("number", "line"))
        .filter(line.rlike(NOT_SPACE))
        .select(
            "key",
            "key.host",
            "number",
            F.xxhash64(normalize_line(line)).alias("line_hash"),
            F.size(split_words(line)).alias("words"),
        )
    )
    host_counts = lines.groupBy("host").agg(
        F.count_distinct("key").alias("host_documents")
    )
    line_counts = lines.groupBy("host", "line_hash").agg(
        F.count_distinct("key").alias("documents")
    )
    frequent_lines = join_lookup(
        line_counts.filter(F.col("documents") > rules.max_line_documents),
        host_counts.filter(F.col("host_documents") > rules.max_line_documents),
        ["host"],
    ).filter(F.col("documents") > F.col("host_documents") * rules.max_line_share)
    boilerplate = join_lookup(
        lines,
        frequent_lines.select("host", "line_hash"),
        ["host", "line_hash"],
        "left_semi",
    )
    deduplicated = boilerplate.select("key", "number", "words").distinct()
    return deduplicated.groupBy("key").agg(
        F.collect_list("number").alias("numbers"), F.sum("words").alias("words")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated 5-gram.

    A cheap hash check rules out most texts. Only the rest have their 5-grams sorted as strings.
    """
    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, index: Column) -> Column:
            return (ngram["text"] == F.get(sorted_ngrams, index - 1)["text"]) | (
                ngram["text"] == F.get(sorted_ngrams, index + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        return total(
            F.transform(
                positions,
                lambda pos, i: F.least(
                    F.get(positions, i + 1) - pos, F.lit(_WINDOW_WORDS)
                ),
            )
        )

    hashes = F.transform(starts, lambda pos: F.xxhash64(*get_ngram(pos)))
    ngrams = F.transform(
        starts,
        lambda pos: F.struct(
            F.concat_ws(" ", *get_ngram(pos)).alias("text"), pos.alias("start")
        ),
    )
    return (
        F.when(F.size(words) <= _WINDOW_WORDS, 0)
        .when(F.size(F.array_distinct(hashes)) > F.size(words) - _WINDOW_WORDS, 0)
        .otherwise(
            bind_once(
                bind_once(F.sort_array(ngrams), find_repeat_starts), count_covered_words
            )
        )
    )
