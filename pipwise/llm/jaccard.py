"""Exact Jaccard similarity join on documents' word shingle sets, using adaptive prefix filtering.

With shingles in a global order, rarest first, similar documents must share a shingle in their prefixes. If both
prefixes are extended by n - 1, they must share n (Wang, Li and Feng, 2012). For each document, n is chosen to minimize
the estimated cost of scanning more posting list entries and verifying the remaining candidates.

Text is split on ASCII whitespace and ASCII-lowercased. A document shorter than a shingle is treated as a single
shingle. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipwise.functions.sql import unique_column_name
from pipwise.llm import linking
from pipwise.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    count_buckets,
    iter_utf8_chunks,
    make_text_udf,
)
from pipwise.llm.columns import document_key, join_results
from pipwise.llm.shingles import SHINGLE_WORDS, shingle_hashes
from pipwise.plans.joins import join_lookup
from pipwise.runtime import Setting, Stage, checkpoint, staging

# Number of hash buckets for shingle counts. Two bytes per bucket are broadcast. The counts only affect performance.
FREQUENCY_BUCKETS = Setting("spark.pipwise.frequencyCells", 2**22)

MAX_REQUIRED_MATCHES = 8

# Costs, in index entries: per-shingle verification, and the expected document frequency of a seemingly unique shingle.
_VERIFY_COST = 0.25
_BASELINE_DOC_FREQUENCY = 0.01

_SIGNATURE_WORDS = 8
_PROFILE_SCHEMA = (
    "digest binary, keys binary, size long, matches int, signature array<long>"
)


def find_near_duplicate_groups(
    docs: DataFrame, threshold_pct: int = 80, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the lowest id in the connected component) for each input row.

    Two documents are linked if their Jaccard similarity is at least `threshold_pct` percent (inclusive). Null and
    wordless texts have no shingles and are never linked. Duplicate rows are linked like any other copies. Rows with a
    null id can be linked but never supply the component id. Long texts are hashed in full, using about 12 bytes of
    memory per input byte. Empty input returns no rows. Runs eagerly.
    """
    with staging(docs.sparkSession, "jaccard") as stage:
        similarity = _JaccardSimilarity(docs, threshold_pct, shingle_words)
        items_df = similarity.items(stage)
        duplicates_df = linking.find_duplicate_members(
            _drop_empty_shingle_sets(items_df), similarity, stage
        ).select("node", "first")
        return checkpoint(
            items_df.join(duplicates_df, "node", "left").select(
                "origin.doc_id",
                F.col("profile.size").alias("n_shingles"),
                F.coalesce("first", "origin")["doc_id"].alias("component_id"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, threshold_pct: int = 80, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep a single copy of the row with the lowest id in each group from `find_near_duplicate_groups`."""
    flag_col = unique_column_name(docs, "repeats_first")
    with staging(docs.sparkSession, "jaccard") as stage:
        similarity = _JaccardSimilarity(docs, threshold_pct, shingle_words)
        duplicates_df = linking.find_duplicate_members(
            _drop_empty_shingle_sets(similarity.items(stage)), similarity, stage
        )
        flags_df = duplicates_df.select(
            F.col("origin").alias("key"),
            (F.col("origin") == F.col("first")).alias(flag_col),
        ).distinct()
        flagged_df = join_results(
            docs, document_key(), flags_df, lambda result: {flag_col: result[flag_col]}
        )
    deduplicated_df = flagged_df.filter(F.col(flag_col)).dropDuplicates(
        ["doc_id", "text"]
    )
    return (
        flagged_df.filter(F.col(flag_col).isNull())
        .union(deduplicated_df)
        .drop(flag_col)
    )


def find_similar_pairs(
    docs: DataFrame, threshold_pct: int = 80, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return similar document pairs as `doc_id` and `other_id`, where `other_id` is the higher id.

    Documents with identical shingle sets are represented by the lowest id. The rest pair only with it, as `is_copy`.
    """
    with staging(docs.sparkSession, "jaccard") as stage:
        similarity = _JaccardSimilarity(docs, threshold_pct, shingle_words)
        links_df = linking.all_links(
            _drop_empty_shingle_sets(similarity.items(stage)), similarity, stage
        )
        return checkpoint(
            links_df.select(
                "one.doc_id", F.col("other.doc_id").alias("other_id"), "is_copy"
            )
        )


def are_similar(
    left_text: Column,
    right_text: Column,
    threshold_pct: int = 80,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Return whether the Jaccard similarity of two texts' shingle sets is at least `threshold_pct` percent."""

    def to_shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
        return (
            shingles
            for chunk in iter_utf8_chunks(texts)
            for shingles in iter_shingle_sets(chunk, shingle_words)
        )

    def meets_threshold(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)

    def verify(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.array(
            map(
                meets_threshold,
                to_shingle_sets(left_texts),
                to_shingle_sets(right_texts),
            ),
            pa.bool_(),
        )

    return F.arrow_udf(verify, "boolean")(left_text, right_text)


def iter_shingle_sets(
    texts: Sequence[bytes], shingle_words: int
) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    hashes, offsets = shingle_hashes(texts, shingle_words)
    for start, end in zip(offsets, offsets[1:]):
        sorted_hashes = np.sort(hashes[start:end].view(np.int64))
        yield np.concatenate(
            (
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            )
        )


def choose_prefix(doc_frequencies: np.ndarray, threshold_pct: int) -> tuple[int, int]:
    """Choose the prefix length and required match count, given how many other documents contain each ordered shingle.

    Each candidate accounts for that many matches in the scanned posting lists, which bounds the number of candidates.
    """
    size = len(doc_frequencies)
    min_overlap = -(-size * threshold_pct // 100)
    if not min_overlap:
        return 0, 0
    match_counts = np.arange(1, min(MAX_REQUIRED_MATCHES, min_overlap) + 1)
    scan_costs = np.cumsum(
        doc_frequencies[: size - min_overlap + len(match_counts)]
        + _BASELINE_DOC_FREQUENCY
    )[size - min_overlap :]
    required_matches = int(
        match_counts[
            np.argmin(
                match_counts
                + scan_costs
                + _VERIFY_COST * size * scan_costs / match_counts
            )
        ]
    )
    return size - min_overlap + required_matches, required_matches


def _drop_empty_shingle_sets(items_df: DataFrame) -> DataFrame:
    return items_df.filter(F.col("profile.size") > 0)


@dataclass(frozen=True)
class _JaccardSimilarity:
    """Candidate generation and verification for a Jaccard similarity join over documents."""

    docs: DataFrame
    percent: int
    shingle_words: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and a shingle needs a word"
            )

    def items(self, stage: Stage) -> DataFrame:
        spark = self.docs.sparkSession
        threshold_pct = self.percent
        shingle_words = self.shingle_words
        broadcast_frequencies = spark.sparkContext.broadcast(self._frequencies())

        def profile_texts(texts: Sequence[bytes]) -> pa.StructArray:
            return _build_profiles(
                list(iter_shingle_sets(texts, shingle_words)),
                *broadcast_frequencies.value,
                threshold_pct,
            )

        profiles_df = self.docs.select(
            document_key().alias("origin"),
            make_text_udf(spark, profile_texts, _PROFILE_SCHEMA)("text").alias("about"),
        )
        profile = F.struct("about.size", "about.matches", "about.signature").alias(
            "profile"
        )
        node = F.monotonically_increasing_id().alias("node")
        return stage(
            profiles_df.select(node, "origin", "about.digest", "about.keys", profile)
        )

    def could_link(self, left: Column, right: Column) -> Column:
        """Prefilter pairs. Each shingle flips one signature bit, so Hamming distance <= symmetric difference size."""
        hamming_distance = linking.hamming_distance(
            left["signature"], right["signature"], _SIGNATURE_WORDS
        )
        min_difference = F.greatest(
            F.abs(left["size"] - right["size"]), hamming_distance
        )
        return min_difference * (100 + self.percent) <= (
            left["size"] + right["size"]
        ) * (100 - self.percent)

    def matches_needed(self, left: Column, right: Column) -> Column:
        return F.least(left["matches"], right["matches"])

    def texts(self, items_df: DataFrame) -> DataFrame:
        return join_lookup(
            self.docs.select(document_key().alias("origin"), "text"),
            items_df,
            ["origin"],
        ).drop("origin")

    def are_similar(self, left_text: Column, right_text: Column) -> Column:
        return are_similar(left_text, right_text, self.percent, self.shingle_words)

    def join_tiles(
        self, postings_df: DataFrame, items_df: DataFrame, stage: Stage
    ) -> DataFrame:
        """Count shared prefix shingles per candidate pair, and verify the pairs that reach the required count."""
        tiles_df = linking.replicate_to_tiles(
            stage(postings_df.join(items_df.select("node", "profile"), "node"))
        )
        posting = F.struct("node", "root", "is_outsider", "place", "profile")
        left_df = tiles_df.filter("probe").select("key", "tile", posting.alias("a"))
        right_df = tiles_df.filter("probed").select("key", "tile", posting.alias("b"))
        left = F.col("a.profile")
        right = F.col("b.profile")
        required_matches = self.matches_needed(left, right)

        # Positional filter: the two set sizes determine the required overlap, so the prefixes can be shortened.
        max_overlap = (
            F.least(left["size"] - F.col("a.place"), right["size"] - F.col("b.place"))
            + required_matches
            - 1
        )
        in_prefixes = (
            max_overlap * (100 + self.percent)
            >= (left["size"] + right["size"]) * self.percent
        )
        is_canonical_pair = ~F.col("b.is_outsider") | (
            F.col("a.root") < F.col("b.root")
        )
        joined_df = left_df.hint("merge").join(right_df, ["key", "tile"])
        matches_df = joined_df.filter(
            is_canonical_pair & in_prefixes & self.could_link(left, right)
        )

        pair_keys = F.least("a.node", "b.node").alias("one"), F.greatest(
            "a.node", "b.node"
        ).alias("other")
        candidates_df = matches_df.groupBy(*pair_keys).agg(
            (F.count("*") >= F.max(required_matches)).alias("enough")
        )
        return linking.verified(
            candidates_df.filter("enough").drop("enough"), items_df, self, stage
        )

    def _frequencies(self) -> tuple[np.ndarray, int]:
        """Return corpus-wide document frequencies per hash bucket, and the baseline count for a unique shingle."""
        num_buckets = FREQUENCY_BUCKETS.of(self.docs.sparkSession)
        shingle_words = self.shingle_words

        def to_buckets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            return (
                shingles % num_buckets
                for chunk in iter_utf8_chunks(batch["text"])
                for shingles in iter_shingle_sets(chunk, shingle_words)
            )

        counts = count_buckets(self.docs.select("text"), to_buckets, num_buckets)
        counts -= counts.min()
        counts = counts.clip(max=np.iinfo(np.uint16).max, out=counts).astype(np.uint16)
        return counts, int(np.median(counts)) + 1


def _build_profiles(
    shingle_sets: Sequence[np.ndarray],
    counts: np.ndarray,
    baseline_count: int,
    threshold_pct: int,
) -> pa.StructArray:
    prefixes = []
    match_counts = []
    signature_bits = np.zeros((len(shingle_sets), 64 * _SIGNATURE_WORDS), bool)
    for shingles, parities in zip(shingle_sets, signature_bits):
        frequencies = counts[shingles % len(counts)]
        order = np.argsort(frequencies, kind="stable")
        prefix_length, required_matches = choose_prefix(
            np.maximum(frequencies[order] - float(baseline_count), 0), threshold_pct
        )
        prefixes.append(shingles[order[:prefix_length]].tobytes())
        match_counts.append(required_matches)
        parities[:] = (
            np.bincount(shingles & (len(parities) - 1), minlength=len(parities)) & 1
        )
    columns = {
        "digest": pa.array(
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
            pa.binary(),
        ),
        "keys": pa.array(prefixes, pa.binary()),
        "size": pa.array(map(len, shingle_sets), pa.int64()),
        "matches": pa.array(match_counts, pa.int32()),
        "signature": to_list_array(
            np.packbits(signature_bits).view(np.int64),
            lengths_to_offsets([_SIGNATURE_WORDS] * len(shingle_sets)),
        ),
    }
    return pa.record_batch(columns).to_struct_array()
