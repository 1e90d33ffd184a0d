"""Byte-level BPE encoding and decoding using a table of merge ranks.

A regex pre-tokenizes each text into pieces. The distinct pieces in a chunk of texts are bucketed by length into padded
matrices. In each iteration, every row merges its leftmost lowest-rank pair, until no mergeable pairs remain.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping, Sequence
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipwise.errors import InvalidDataError
from pipwise.functions.sql import unique_column_name
from pipwise.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    decoded,
    limit_arrow_batch_size,
    positions_within_runs,
    make_text_udf,
)
from pipwise.llm.shingles import GOLDEN_GAMMA

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel for padding in id arrays and for a missing token in rank arrays.
_NO_RANK = np.iinfo(np.int32).max
_FREE_SLOT = -1
_SLOTS_PER_PAIR = 4

# Merging a row is quadratic in its width, so pieces longer than the largest width use a heap instead.
_MATRIX_WIDTHS = (4, 6, 8, 12, 16, 32, 64, 128, 256, 512, 1024)


class Vocabulary(NamedTuple):
    """Token `ranks` (also used as ids), the id of each byte, and a hash table mapping id pairs to merge ranks."""

    ranks: dict[bytes, int]
    pattern: str
    byte_ids: np.ndarray
    slot_pairs: np.ndarray
    slot_ranks: np.ndarray


def read_vocabulary(path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a rank file with one Base64-encoded token and its rank per line. Only the driver needs the file."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return build_vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


def build_vocabulary(
    ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Index `ranks`, which must contain all 256 bytes. Two tokens can merge if their concatenation is also a token."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise InvalidDataError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    merges = [
        (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    pairs, merge_ranks = np.array(merges, np.int64).reshape(-1, 2).T.copy()
    size = 1 << (_SLOTS_PER_PAIR * len(pairs) + 1).bit_length()
    slot_pairs = np.full(size, _FREE_SLOT, np.int64)
    slot_ranks = np.full(size, _NO_RANK, np.int32)
    slots = _hash_to_slots(pairs, size)
    while len(pairs):
        is_free = slot_pairs[slots] == _FREE_SLOT
        slot_pairs[slots[is_free]] = pairs[is_free]
        is_inserted = slot_pairs[slots] == pairs
        slot_ranks[slots[is_inserted]] = merge_ranks[is_inserted]
        pairs = pairs[~is_inserted]
        merge_ranks = merge_ranks[~is_inserted]
        slots = (slots[~is_inserted] + 1) % size
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    return Vocabulary(dict(ranks), pattern, byte_ids, slot_pairs, slot_ranks)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the `token_ids` of each full text. Returns one row per input row, including duplicates, without a shuffle.

    Null and empty texts have no tokens. Special token strings are encoded as plain text.
    """
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    encode_udf = make_text_udf(
        docs.sparkSession,
        lambda chunk: encode_texts(chunk, Vocabulary(*vocab_broadcast.value)),
        "array<int>",
    )
    return docs.withColumn("token_ids", encode_udf("text"))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into the binary column `decoded`, which is null if the array is null or has an unknown id."""
    table_broadcast = encoded.sparkSession.sparkContext.broadcast(
        _build_decode_table(vocabulary)
    )

    def decode_batch(ids: pa.Array) -> pa.Array:
        return _decode_ids(ids, table_broadcast.value)

    limit_arrow_batch_size(encoded.sparkSession)
    return encoded.withColumn(
        "decoded", F.arrow_udf(decode_batch, "binary")("token_ids")
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one UDF. Chaining `encode` and `decode` would make Spark encode once per output column."""
    sc = docs.sparkSession.sparkContext
    temp_col = unique_column_name(docs, "round_trip")
    vocab_broadcast = sc.broadcast(tuple(vocabulary))
    table_broadcast = sc.broadcast(_build_decode_table(vocabulary))

    def encode_and_decode(texts: Sequence[bytes]) -> pa.StructArray:
        ids = encode_texts(texts, Vocabulary(*vocab_broadcast.value))
        return pa.StructArray.from_arrays(
            [ids, _decode_ids(ids, table_broadcast.value)], ["token_ids", "decoded"]
        )

    round_trip_udf = make_text_udf(
        docs.sparkSession, encode_and_decode, "token_ids array<int>, decoded binary"
    )
    results = {field: F.col(temp_col)[field] for field in ("token_ids", "decoded")}
    return (
        docs.withColumn(temp_col, round_trip_udf("text"))
        .withColumns(results)
        .drop(temp_col)
    )


def encode_texts(texts: Sequence[bytes], vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each text in a chunk."""
    pretokenize = regex.compile(vocabulary.pattern).findall
    pieces = [pretokenize(decoded(text), concurrent=False) for text in texts]
    dict_array = pa.array(
        list(chain.from_iterable(pieces)), pa.binary()
    ).dictionary_encode()
    ids = _encode_pieces(
        dict_array.dictionary.to_numpy(zero_copy_only=False), vocabulary
    ).take(dict_array.indices)
    return to_list_array(
        ids.values, ids.offsets.to_numpy()[lengths_to_offsets(map(len, pieces))]
    )


def _build_decode_table(vocabulary: Vocabulary) -> pa.BinaryArray:
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
    )


def _decode_ids(ids: pa.ListArray, decode_table: pa.BinaryArray) -> pa.BinaryArray:
    flat_ids = ids.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(decode_table))),
        flat_ids,
        None,
    )
    tokens = to_list_array(
        decode_table.take(valid_ids),
        lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
    )
    return pc.if_else(ids.is_valid(), pc.binary_join(tokens, b""), None)


def _encode_pieces(pieces: Sequence[bytes], vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each piece by overwriting its byte ids with merged token ids, then drop the unused positions."""
    offsets = lengths_to_offsets(map(len, pieces))
    starts, lengths = offsets[:-1], np.diff(offsets)
    ids = vocabulary.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]

    # A piece that is in the vocabulary becomes a single token, even if merging would not produce it.
    piece_ids = np.array(
        [vocabulary.ranks.get(piece, _NO_RANK) for piece in pieces], np.int32
    )
    in_vocabulary = piece_ids != _NO_RANK
    ids[np.repeat(in_vocabulary, lengths)] = _NO_RANK
    ids[starts[in_vocabulary]] = piece_ids[in_vocabulary]

    buckets = np.where(in_vocabulary, -1, np.searchsorted(_MATRIX_WIDTHS, lengths))
    for bucket, width in enumerate(_MATRIX_WIDTHS):
        indices = np.flatnonzero(buckets == bucket)
        rows = np.repeat(np.arange(len(indices)), lengths[indices])
        columns = positions_within_runs(lengths[indices])
        positions = starts[indices][rows] + columns
        matrix = np.full((len(indices), width + 2), _NO_RANK, np.int32)
        matrix[rows, columns + 1] = ids[positions]
        ids[positions] = _merge_rows(matrix, vocabulary)[rows, columns + 1]
    for index in np.flatnonzero(buckets == len(_MATRIX_WIDTHS)):
        ids[offsets[index] : offsets[index + 1]] = _merge_long_piece(
            pieces[index], vocabulary.ranks
        )

    is_token = ids != _NO_RANK
    return to_list_array(ids[is_token], lengths_to_offsets(is_token)[offsets])


def _merge_rows(ids: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Apply BPE merges to rows padded at both ends. Each iteration drops finished rows and shortens the rest by one."""
    result = np.full_like(ids, _NO_RANK)
    ranks = np.full_like(ids, _NO_RANK)
    ranks[:, :-1] = _lookup_pair_ranks(ids[:, :-1], ids[:, 1:], vocabulary)
    source_rows = np.arange(len(ids))
    while len(source_rows):
        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
        can_merge = min_ranks != _NO_RANK
        width = ids.shape[1]
        result[source_rows[~can_merge], :width] = ids[~can_merge]

        keep_mask = can_merge[:, None] & (np.arange(width) != merge_pos[:, None] + 1)
        ids = ids[keep_mask].reshape(-1, width - 1)
        ranks = ranks[keep_mask].reshape(-1, width - 1)
        source_rows = source_rows[can_merge]
        merge_pos = merge_pos[can_merge]
        min_ranks = min_ranks[can_merge]
        rows = np.arange(len(merge_pos))
        ids[rows, merge_pos] = min_ranks
        ranks[rows, merge_pos - 1] = _lookup_pair_ranks(
            ids[rows, merge_pos - 1], min_ranks, vocabulary
        )
        ranks[rows, merge_pos] = _lookup_pair_ranks(
            min_ranks, ids[rows, merge_pos + 1], vocabulary
        )
    return result


def _hash_to_slots(pairs: np.ndarray, size: int) -> np.ndarray:
    return ((pairs.view(np.uint64) * GOLDEN_GAMMA) >> (65 - size.bit_length())).view(
        np.int64
    )


def _lookup_pair_ranks(
    left: np.ndarray, right: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Look up the rank of each id pair by linear probing. A probe that reaches a free slot returns `_NO_RANK`."""
    pairs = (left.astype(np.int64) << 32 | right).ravel()
    size = len(vocabulary.slot_pairs)
    slots = _hash_to_slots(pairs, size)
    pending = np.arange(len(pairs))
    while len(pending):
        stored_pairs = vocabulary.slot_pairs[slots[pending]]
        pending = pending[
            (stored_pairs != pairs[pending]) & (stored_pairs != _FREE_SLOT)
        ]
        slots[pending] = (slots[pending] + 1) % size
    return vocabulary.slot_ranks[slots].reshape(left.shape)


def _merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge in the same order as `_merge_rows`, using a heap. Returns each token id at the index of its first byte."""
    ends = list(range(1, len(piece) + 1))
    prev_starts = list(range(-1, len(piece)))
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int) -> None:
        if (
            start >= 0
            and (middle := ends[start]) < len(piece)
            and (token := piece[start : ends[middle]]) in ranks
        ):
            heapq.heappush(heap, (ranks[token], start, middle, ends[middle]))

    for start in range(len(piece)):
        push_candidate(start)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [
        ranks[piece[start:end]] if end else _NO_RANK for start, end in enumerate(ends)
    ]
