"""Vectorized 64-bit hashing of words, word shingles and substrings."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from pipwise.llm.batches import (
    lengths_to_offsets,
    to_code_points,
    positions_within_runs,
)

SHINGLE_WORDS = 5

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ASCII-lowercased word, and each text's offsets into those hashes."""
    joined = b" ".join([b"", *texts, b" " * 8]).lower()
    data = np.frombuffer(joined, np.uint8)
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]

    # Read words in 8-byte chunks. The remaining byte count encodes each chunk's position within its word.
    chunk_counts = (ends - starts + 7) >> 3
    positions = np.repeat(starts, chunk_counts) + 8 * positions_within_runs(
        chunk_counts
    )
    remaining = np.repeat(ends, chunk_counts) - positions
    u64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    hashes = mix64(
        mix64(u64_view[positions] & _BYTE_MASKS[np.minimum(remaining, 8)])
        + remaining.view("u8") * GOLDEN_GAMMA
    )
    offsets = np.searchsorted(
        starts, lengths_to_offsets(len(text) + 1 for text in texts)
    )
    return np.add.reduceat(hashes, lengths_to_offsets(chunk_counts)[:-1]), offsets


def shingle_hashes(
    texts: Sequence[bytes], width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every `width`-word shingle, including duplicates, and each text's offsets into those hashes.

    A text with fewer than `width` words produces a single shingle, and a text with no words produces none.
    """
    hashes, offsets = word_hashes(texts)
    word_counts = np.diff(offsets)
    padded = np.insert(hashes, np.repeat(offsets[1:], width), 0)
    windows = np.zeros(max(len(padded) - width, 0), np.uint64)
    for i in range(width):
        windows *= GOLDEN_GAMMA
        windows += padded[i : i + len(windows)]
    counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    starts = np.repeat(
        lengths_to_offsets(word_counts + width)[:-1], counts
    ) + positions_within_runs(counts)
    return mix64(windows[starts]), lengths_to_offsets(counts)


def substring_hashes(
    text: str, starts: np.ndarray, ends: np.ndarray, chunk_size: int
) -> np.ndarray:
    """Return a polynomial hash modulo 2^64 of each `text[start:end]`. Equal substrings hash equally at any position.

    Hashes are differences of a prefix sum computed `chunk_size` characters at a time, so overlaps add no cost.
    The hash is not collision-resistant: use it to generate candidates, never to confirm a match.
    """
    powers = _powers(GOLDEN_GAMMA, min(chunk_size, len(text)) + 1)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, len(text), chunk_size):
        code_points = to_code_points(text[offset : offset + chunk_size])
        sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(code_points * powers[len(code_points) - 1 :: -1], out=sums[1:])
        local_starts = (starts - offset).clip(0, len(code_points))
        local_ends = (ends - offset).clip(0, len(code_points))
        scale = powers[local_ends] * np.uint64(
            pow(int(GOLDEN_GAMMA), -len(code_points), 2**64)
        )
        hashes = (
            hashes * powers[local_ends - local_starts]
            + (sums[local_ends] - sums[local_starts]) * scale
        )
    return hashes


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """Return the first `count` powers of `base` modulo 2^64, starting at exponent 0."""
    powers = np.ones(count, np.uint64)
    for num_computed in 2 ** np.arange((count - 1).bit_length()):
        next_block = powers[num_computed : 2 * num_computed]
        np.multiply(
            powers[: len(next_block)],
            np.uint64(pow(int(base), int(num_computed), 2**64)),
            out=next_block,
        )
    return powers
