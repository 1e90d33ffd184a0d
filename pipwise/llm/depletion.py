"""Drop documents that have little original content left after line deduplication.

A near-duplicate loses the lines it shares with its original and keeps those in which a word was changed. The remaining
lines can make up most of the text, but a Jaccard similarity join no longer matches them to the original.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipwise.llm.columns import document_key, join_results
from pipwise.llm.fingerprints import estimate_jaccard, with_fingerprint
from pipwise.llm.jaccard import are_similar
from pipwise.plans.joins import join_lookup
from pipwise.runtime import checkpoint

# Prune a pair only if its fingerprint similarity is this far below the threshold (about six standard errors).
_MARGIN = 0.15


def with_original_ids(deduped: DataFrame, similarity_percent: int = 80) -> DataFrame:
    """Add `remains_of` to the output of `dedup_lines`: the original's id for a near-duplicate, otherwise null.

    Every line of a copy first appears in its original or earlier, so the candidate original is the latest other
    document that caused one of its lines to be removed. It is confirmed if the two texts, before deduplication, share
    `similarity_percent` of their five-word shingles. If several documents have that id, the one with the highest text
    hash is used.

    Runs eagerly and only shuffles texts with similar fingerprints. Returns one row per input row.
    """
    source_ids = F.filter(
        "removed_lines.first_doc_id",
        lambda first_doc_id: ~first_doc_id.eqNullSafe(F.col("doc_id")),
    )
    non_empty = deduped.filter(F.col("n_lines") > F.size("removed_lines"))
    candidates = non_empty.select(
        document_key().alias("key"),
        F.array_max(source_ids).alias("original_id"),
        "text",
    )
    texts = deduped.select(F.col("doc_id").alias("original_id"), "text")

    def lookup_originals(pairs: DataFrame, value_col: str) -> DataFrame:
        originals = with_fingerprint(
            join_lookup(texts, pairs.select("original_id").distinct(), ["original_id"])
        )
        return originals.groupBy("original_id").agg(
            F.max_by(value_col, F.xxhash64("text")).alias("original")
        )

    pairs = checkpoint(
        with_fingerprint(candidates.dropna(subset="original_id")).drop("text")
    )
    fingerprint_pairs = join_lookup(
        pairs, lookup_originals(pairs, "fingerprint"), ["original_id"]
    )
    is_likely_match = (
        estimate_jaccard(F.col("fingerprint"), F.col("original"))
        >= similarity_percent / 100 - _MARGIN
    )
    likely_matches = checkpoint(
        fingerprint_pairs.filter(is_likely_match)
        .select("key", "original_id")
        .distinct()
    )

    candidate_texts = join_lookup(
        deduped.select(document_key().alias("key"), "text"), likely_matches, ["key"]
    )
    text_pairs = join_lookup(
        candidate_texts,
        lookup_originals(likely_matches, "text"),
        ["original_id"],
        "left",
    )
    matches = text_pairs.filter(
        are_similar(F.col("text"), F.col("original"), similarity_percent)
    ).select("key", "original_id")
    return join_results(
        deduped,
        document_key(),
        matches.distinct(),
        lambda result: {"remains_of": result.original_id},
    )


def drop_depleted(
    deduped: DataFrame, min_retained_ratio: float = 0.2, similarity_percent: int = 80
) -> DataFrame:
    """Keep the `dedup_lines` rows that retain at least `min_retained_ratio` of their bytes and are not near-duplicates.

    Null and empty texts are kept, since nothing was removed from them. Duplicate rows are kept or dropped together.
    """
    is_below_min_ratio = F.octet_length(
        "clean_text"
    ) < min_retained_ratio * F.octet_length("text")
    annotated = with_original_ids(deduped, similarity_percent)
    return annotated.filter(
        F.col("remains_of").isNull() & ~is_below_min_ratio.eqNullSafe(True)
    ).drop("remains_of")
