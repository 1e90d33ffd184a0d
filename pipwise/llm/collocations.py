"""Extract collocations, such as names, terms and fixed expressions, for each language.

Only the longest word windows (n-grams) are counted. Windows are padded at the end of a clause, so every occurrence of a
shorter phrase is the prefix of exactly one window, and one ROLLUP over the word columns gives counts for all lengths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipwise.llm.language import UNDETERMINED
from pipwise.llm.word_windows import PADDING, count_windows
from pipwise.plans.joins import join_lookup
from pipwise.runtime import checkpoint, staging

MAX_SCORE = 1_000_000

# Each round of the top-k ranking merges the top rows of this many buckets.
_MERGE_FAN_IN = 16


@dataclass(frozen=True)
class PhraseRules:
    """Selection rules: a candidate has 2 to `max_words` words and occurs at least `min_count` times.

    It is dropped as a fragment if a longer candidate contains it and has at least `fragment_percent` of its count. The
    `top` candidates of each language are reported.
    """

    max_words: int = 3
    min_count: int = 10
    fragment_percent: int = 50
    top: int = 2000

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1 or self.top < 1:
            raise ValueError(
                "a phrase needs two words, and min_count and top must be at least 1"
            )


def mine_collocations(
    docs: DataFrame, rules: PhraseRules = PhraseRules(), lang_col: str = "lang"
) -> DataFrame:
    """Return each language's top phrases: `lang`, 1-based `rank`, `phrase`, counts `a`, `l`, `r` and `n`, and `score`.

    A phrase that occurs `a` times is scored at its least cohesive split, whose parts occur `l` and `r` times; the first
    split is used in a tie. The score is a^2 / (l * r) in millionths, rounded down exactly. `n` is the language's total
    word count. Equal scores are ordered by descending count, then by phrase in UTF-8 order.

    See `count_phrases` for the counting rules. Languages without candidates produce no rows. Runs eagerly.
    """
    with staging(docs.sparkSession, "phrases") as stage:
        counts = stage(count_phrases(docs, rules.max_words, rules.min_count, lang_col))
        parts = stage(_split_candidates(counts))
        is_fragment = F.col("part").contains(" ") & (
            100 * F.col("a") >= rules.fragment_percent * F.col("count")
        )
        fragments = (
            parts.filter(is_fragment)
            .select("lang", F.col("part").alias("phrase"))
            .distinct()
        )
        ranked = _top_k_per_language(
            _select_weakest_splits(parts).join(
                fragments, ["lang", "phrase"], "left_anti"
            ),
            rules.top,
        )
        totals = counts.filter("n_words = 0").select("lang", F.col("count").alias("n"))
        report = join_lookup(stage(ranked), totals, ["lang"])
        return checkpoint(
            report.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        )


def count_phrases(
    docs: DataFrame, max_words: int, min_count: int, lang_col: str = "lang"
) -> DataFrame:
    """Return the exact `count` of each `phrase` of up to `max_words` words seen at least `min_count` times in a `lang`.

    The empty phrase (`n_words` = 0) holds the total word count. Texts are split into clauses on line breaks and
    `.,;:!?`, then into words on spaces and tabs, with A-Z lowercased. Phrases may overlap but never span clauses.

    A null language becomes `und`. Null and empty texts have no words, duplicate rows are counted separately, and ids
    and other columns are ignored. Very long texts are counted in chunks. Empty input produces no rows.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit(UNDETERMINED)).alias("group"),
        "text",
    )
    windows = count_windows(texts, max_words, min_count).withColumnRenamed(
        "group", "lang"
    )
    word_cols = windows.columns[1:-1]
    prefix_counts = windows.rollup("lang", *word_cols).agg(
        F.sum("count").alias("count")
    )
    phrase = F.array_compact(F.array(*word_cols))
    is_phrase = F.col("lang").isNotNull() & ~F.array_contains(phrase, PADDING)
    frequent = prefix_counts.filter(is_phrase & (F.col("count") >= min_count))
    return frequent.select(
        "lang",
        F.concat_ws(" ", *word_cols).alias("phrase"),
        F.size(phrase).alias("n_words"),
        "count",
    )


def _split_candidates(counts: DataFrame) -> DataFrame:
    """Return two rows per candidate and split point (`cut`): the left and right `part`, with `is_left` and `count`."""
    candidates = counts.filter("n_words > 1").withColumnRenamed("count", "a")
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))
    )
    sides = splits.withColumn("is_left", F.explode(F.lit([True, False])))
    part = F.expr("substring_index(phrase, ' ', IF(is_left, cut, cut - n_words))")
    part_counts = counts.select("lang", F.col("phrase").alias("part"), "count")
    return join_lookup(
        sides.withColumn("part", part).drop("n_words"), part_counts, ["lang", "part"]
    )


def _select_weakest_splits(parts: DataFrame) -> DataFrame:
    def get_side_count(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("count")))

    side_counts = get_side_count(F.col("is_left")).alias("l"), get_side_count(
        ~F.col("is_left")
    ).alias("r")
    splits = (
        parts.repartition("lang", "phrase")
        .groupBy("lang", "phrase", "a", "cut")
        .agg(*side_counts)
    )
    scored_split = F.struct(
        cohesion_score(F.col("a"), F.col("l"), F.col("r")).alias("score"),
        "cut",
        "l",
        "r",
    )
    weakest = splits.groupBy("lang", "phrase", "a").agg(
        F.min(scored_split).alias("weakest")
    )
    return weakest.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"
    )


def cohesion_score(
    phrase_count: Column, left_count: Column, right_count: Column
) -> Column:
    """Compute the cohesion score of one split. Decimal arithmetic keeps it exact for counts below 10^16."""
    phrase_count, left_count, right_count = (
        count.cast("decimal(16, 0)")
        for count in (phrase_count, left_count, right_count)
    )
    return F.call_function(
        "div", phrase_count * phrase_count * MAX_SCORE, left_count * right_count
    )


def _top_k_per_language(scored: DataFrame, k: int) -> DataFrame:
    """Return the top `k` rows per language, merging per-bucket results so that no task sorts an entire language."""
    n_buckets = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        )
        rank = F.row_number().over(
            window.orderBy(F.desc("score"), F.desc("a"), "phrase")
        )
        scored = scored.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= k)
        if n_buckets == 1:
            return scored
        n_buckets = -(-n_buckets // _MERGE_FAN_IN)
