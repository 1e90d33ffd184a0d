"""Compact fingerprints for estimating the Jaccard similarity of two texts' word shingles.

This is one-permutation MinHash (Li, Owen and Zhang, 2012) with optimal densification (Shrivastava, 2017), storing
only a few low bits per bin (Li and König, 2010).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipwise.llm.batches import to_list_array, make_text_udf
from pipwise.llm.columns import total
from pipwise.llm.neighbours import with_predecessor
from pipwise.llm.shingles import GOLDEN_GAMMA, SHINGLE_WORDS, mix64, shingle_hashes

_EMPTY_BIN = np.iinfo(np.uint64).max
_PROBES_PER_ROUND = 2**16


@dataclass(frozen=True)
class FingerprintLayout:
    """A fingerprint holds `bits` bits for each of `bins` bins, packed into 64-bit words."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and the bins must fill whole 64-bit words"
            )


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    layout: FingerprintLayout = FingerprintLayout(),
) -> DataFrame:
    """Add the fingerprint of `text_col` as an array of bigints. Preserves the row count and does not shuffle.

    The fingerprint depends only on the text's shingle set after ASCII lowercasing. A text shorter than a shingle counts
    as one shingle. Null and wordless texts share a distinct fingerprint. Duplicate rows get identical results, and
    empty input returns no rows. Long texts are hashed in full, using about 12 bytes of memory per input byte.
    """
    fingerprint_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: fingerprint_texts(texts, layout),
        "array<bigint>",
    )
    return docs.withColumn(output_col, fingerprint_udf(text_col))


def compare_with_predecessor(
    docs: DataFrame,
    columns: Sequence[str] = (),
    layout: FingerprintLayout = FingerprintLayout(),
) -> DataFrame:
    """Add `fingerprint` and `near_predecessor`, the estimated Jaccard similarity to the previous document by id.

    This reveals revisions and mirrored pages that were crawled consecutively. `predecessor` holds the previous
    document's id, fingerprint and extra `columns`. See `with_predecessor` for how the first row and ties are handled.
    """
    paired_df = with_predecessor(
        with_fingerprint(docs, layout=layout), ["doc_id", "fingerprint", *columns]
    )
    return paired_df.withColumn(
        "near_predecessor",
        estimate_jaccard(
            paired_df.fingerprint, paired_df.predecessor.fingerprint, layout
        ),
    )


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
        )
    )


def estimate_jaccard(
    left: Column, right: Column, layout: FingerprintLayout = FingerprintLayout()
) -> Column:
    """Estimate Jaccard similarity (0 to 1) from two fingerprints, correcting for random bin collisions."""
    low_bit_mask = sum(1 << shift for shift in range(0, 64, layout.bits))

    def count_differing_bins(left_word: Column, right_word: Column) -> Column:
        diff_bits = left_word.bitwiseXOR(right_word)
        for step in range(layout.bits.bit_length() - 1):
            diff_bits = diff_bits.bitwiseOR(F.shiftrightunsigned(diff_bits, 1 << step))
        return F.bit_count(
            diff_bits.bitwiseAND(low_bit_mask) if layout.bits > 1 else diff_bits
        )

    mismatch_rate = total(F.zip_with(left, right, count_differing_bins)) / layout.bins
    estimate = 1 - mismatch_rate / (1 - 0.5**layout.bits)
    return F.when(estimate < 0, 0.0).otherwise(estimate)


def fingerprint_texts(
    texts: Sequence[bytes], layout: FingerprintLayout
) -> pa.ListArray:
    """Compute the fingerprint of each text in a small batch."""
    hashes, offsets = shingle_hashes(texts, layout.shingle_words)
    bins = ((hashes >> 32) * layout.bins >> 32).view(np.int64)
    min_hashes = np.full((len(texts), layout.bins), _EMPTY_BIN)
    np.minimum.at(
        min_hashes.reshape(-1),
        np.repeat(np.arange(len(texts)) * layout.bins, np.diff(offsets)) + bins,
        hashes,
    )
    _densify(min_hashes)

    # Rehash with a per-bin salt so that bins densified from the same minimum don't have correlated collisions.
    low_bits = mix64(
        min_hashes + np.arange(layout.bins, dtype=np.uint64) * GOLDEN_GAMMA
    ) & (2**layout.bits - 1)
    shifts = np.arange(0, 64, layout.bits, dtype=np.uint64)
    words = np.bitwise_or.reduce(low_bits.reshape(-1, len(shifts)) << shifts, axis=1)
    return to_list_array(
        words.view(np.int64), np.arange(len(texts) + 1) * (layout.bins // len(shifts))
    )


def _densify(min_hashes: np.ndarray) -> None:
    """Fill each empty bin from the first non-empty bin in its own random probe sequence, which all texts share."""
    was_filled = min_hashes != _EMPTY_BIN
    rows, bins = np.nonzero(~was_filled & was_filled.any(axis=1, keepdims=True))
    num_probes = 0
    while len(rows):
        attempts = np.arange(
            num_probes, num_probes + 1 + min(num_probes, _PROBES_PER_ROUND // len(rows))
        )
        probed_bins = (
            mix64((bins[:, None] << 32 | attempts).view(np.uint64) + GOLDEN_GAMMA)
            % min_hashes.shape[1]
        ).view(np.int64)
        hits = was_filled[rows[:, None], probed_bins]
        has_hit = hits.any(axis=1)
        min_hashes[rows[has_hit], bins[has_hit]] = min_hashes[
            rows[has_hit], probed_bins[has_hit, hits[has_hit].argmax(axis=1)]
        ]
        rows = rows[~has_hit]
        bins = bins[~has_hit]
        num_probes = num_probes + len(attempts)
