"""Align the tokens of two tokenizers to transfer labels, logits or embeddings between vocabularies.

A text is split into groups at the byte offsets where both tokenizers end a token. Within a group, every A token is
linked to every B token. A vectorized two-pointer merge finds the groups for all documents in a batch at once.

Each alignment is stored as a zstandard frame of 32-bit items: per group, the A ids followed by the B ids, each with two
flag bits that mark the last token of its side. Use `with_token_groups` or `with_group_text` to unpack it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipwise.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_bytes,
    limit_arrow_batch_size,
    iter_utf8_chunks,
    make_text_udf,
)
from pipwise.llm.columns import with_struct_fields, join_results
from pipwise.llm.token_pairs import TokenizerPair, WordEncoder, PairedTokens
from pipwise.plans.joins import BROADCAST_BYTES, join_lookup
from pipwise.runtime import checkpoint

SIZE_COLUMNS = ("n_a", "n_b", "n_groups")
SUPPORT_COLUMNS = ("n_links", "n_best", "count_sum")

_ENDS_A, _ENDS_B, _MARKS = 1, 2, 3
_SEPARATORS = ",|;"

# Maximum words per merge lane. Long documents are split across lanes so they don't stall the rest of the batch.
_LANE_WORDS = 2**6

# Process this many words or packed items at a time to bound the working arrays, regardless of text length.
_STEP_WORDS = 2**17
_STEP_ITEMS = 2**19
_CHUNK_BYTES = 2**19

# Groups with more links than this aggregate duplicate ids before computing the cross product.
_PLAIN_LINKS = 2**8

# A link is packed into one integer: the document's index in the chunk, the A id and the B id.
_ID_BITS = 20
_PAIR_MASK = 2 ** (2 * _ID_BITS) - 1

# A task flushes its partial counts to Spark once it has buffered more than this many.
_TALLY_PAIRS = 2**20
_BYTES_PER_COUNT = 24


def align_tokens(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Add the packed `alignment` of each full text and its token and group counts (`SIZE_COLUMNS`).

    Texts are prefixed with one space, and special token strings are treated as plain text. A text has no tokens if it
    is null or empty, or if either tokenizer fails to round-trip its bytes. The result depends only on the text, so
    duplicate rows get identical results. Very long texts are merged in chunks. Returns one row per input row, without
    a shuffle.
    """
    pair_broadcast = docs.sparkSession.sparkContext.broadcast(tuple(pair))

    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(TokenizerPair(*pair_broadcast.value))
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _align_texts(chunk, encoder)
                    for chunk in iter_utf8_chunks(texts, _CHUNK_BYTES)
                ]
            )

    limit_arrow_batch_size(docs.sparkSession)
    aligned = F.arrow_udf(align, "alignment binary, n_a long, n_b long, n_groups long")(
        "text"
    )
    return with_struct_fields(docs, aligned, ("alignment", *SIZE_COLUMNS))


def count_links(aligned: DataFrame) -> DataFrame:
    """Count the `documents` that contain each (`a_id`, `b_id`) link. Duplicate rows are counted separately.

    `is_best` marks the pair with the most documents for each `a_id`, including ties. Tasks pre-aggregate before the
    shuffle, and the number of rows per id is bounded by the size of the other vocabulary.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in (
            chunk for batch in batches for chunk in iter_utf8_chunks(batch["alignment"])
        ):
            buffer.append(_count_keys(_extract_links(chunk)[0] & _PAIR_MASK))
            if sum(len(pairs) for pairs, _ in buffer) > _TALLY_PAIRS:
                yield _build_count_batch(buffer)
                buffer = []
        yield _build_count_batch(buffer)

    limit_arrow_batch_size(aligned.sparkSession)
    partial_counts = aligned.select("alignment").mapInArrow(
        count_partition, "a_id int, b_id int, documents long"
    )
    counts = partial_counts.groupBy("a_id", "b_id").agg(
        F.sum("documents").alias("documents")
    )
    return counts.withColumn(
        "is_best",
        F.col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def with_link_support(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add per-document link frequency statistics from `count_links` output, which may come from another corpus.

    `n_links` is the number of links, `n_best` is how many of them are the best for their A id, and `count_sum` is the
    sum of their document counts. Pairs missing from `counts` have a count of zero. `counts` is materialized eagerly
    and broadcast if it is small enough; otherwise it is joined with the pairs of each distinct alignment.
    """
    counts = checkpoint(counts)
    if counts.count() * _BYTES_PER_COUNT > BROADCAST_BYTES.of(aligned.sparkSession):
        return _with_joined_support(aligned, counts)
    table = (
        counts.select(_pair_key_column(), "documents", "is_best")
        .toArrow()
        .sort_by("pair")
    )
    # Append a sentinel larger than any pair key so that searchsorted always returns a valid index.
    counts_broadcast = aligned.sparkSession.sparkContext.broadcast(
        [
            np.append(column.to_numpy(), sentinel)
            for column, sentinel in zip(table.columns, (_PAIR_MASK + 1, 0, False))
        ]
    )

    def compute_support(alignments: Sequence[bytes]) -> pa.StructArray:
        pairs, doc_counts, is_best = counts_broadcast.value
        links, link_counts = _extract_links(alignments)
        indices = np.searchsorted(pairs, links & _PAIR_MASK)
        matched_counts = link_counts * (pairs[indices] == links & _PAIR_MASK)
        offsets = _document_bounds(links, len(alignments))
        terms = (
            link_counts,
            matched_counts * is_best[indices],
            matched_counts * doc_counts[indices],
        )
        return pa.StructArray.from_arrays(
            [np.diff(lengths_to_offsets(term)[offsets]) for term in terms],
            SUPPORT_COLUMNS,
        )

    support_udf = make_text_udf(
        aligned.sparkSession,
        compute_support,
        "n_links long, n_best long, count_sum long",
    )
    return with_struct_fields(aligned, support_udf("alignment"), SUPPORT_COLUMNS)


def with_token_groups(aligned: DataFrame) -> DataFrame:
    """Unpack each alignment into an ordered `groups` array of structs with the token ids `a` and `b`."""

    def unpack_groups(alignments: Sequence[bytes]) -> pa.ListArray:
        items, offsets = _unpack_alignments(alignments)
        side_offsets = np.append(0, np.flatnonzero(items & _MARKS) + 1)
        sides = to_list_array(items >> 2, side_offsets)
        groups = pa.StructArray.from_arrays([sides[0::2], sides[1::2]], ["a", "b"])
        return to_list_array(groups, np.searchsorted(side_offsets, offsets) // 2)

    groups_udf = make_text_udf(
        aligned.sparkSession, unpack_groups, "array<struct<a array<int>, b array<int>>>"
    )
    return aligned.withColumn("groups", groups_udf("alignment"))


def with_group_text(aligned: DataFrame) -> DataFrame:
    """Add `group_text`: the groups formatted as `a1,a2|b1;a3|b2,b3` in decimal ids, or empty if there are no tokens."""

    def format_groups(alignments: Sequence[bytes]) -> pa.Array:
        items, offsets = _unpack_alignments(alignments)
        uniques = np.flatnonzero(np.bincount(items))
        item_to_index = np.zeros(items.max(initial=0) + 1, np.int32)
        item_to_index[uniques] = np.arange(len(uniques))
        ids = pa.array(uniques >> 2).cast(pa.string())
        separators = pa.array(list(_SEPARATORS)).take(uniques & _MARKS)
        formatted = pc.binary_join_element_wise(ids, separators, "").take(
            item_to_index[items]
        )
        return pa.array(
            [
                concat_bytes(formatted[start:end])[:-1]
                for start, end in pairwise(offsets.tolist())
            ],
            pa.string(),
        )

    return aligned.withColumn(
        "group_text",
        make_text_udf(aligned.sparkSession, format_groups, "string")("alignment"),
    )


def merge_in_lockstep(
    a_ends: np.ndarray, b_ends: np.ndarray, a_lanes: np.ndarray, b_lanes: np.ndarray
) -> Iterator[np.ndarray]:
    """Run a two-pointer merge over all lanes at once, yielding the groups completed in each step.

    `a_lanes` and `b_lanes` are token offsets that delimit the same byte ranges on both sides. In each step, every lane
    advances past whichever of its two tokens ends first. If they end at the same byte, it advances past both and emits
    the group as a column of token indices: A start, B start, A end and B end (ends exclusive). Finished lanes are
    dropped.
    """
    state = np.stack(
        (a_lanes[:-1], b_lanes[:-1], a_lanes[:-1], b_lanes[:-1], a_lanes[1:])
    )
    while (state := state.compress(state[2] < state[4], axis=1)).size:
        a_start, b_start, a, b, _ = state
        a_end, b_end = a_ends[a], b_ends[b]
        a += a_end <= b_end
        b += b_end <= a_end
        aligned_lanes = np.flatnonzero(a_end == b_end)
        yield (completed_groups := state[:4].take(aligned_lanes, axis=1))
        a_start[aligned_lanes], b_start[aligned_lanes] = completed_groups[2:]


def _align_texts(texts: Sequence[bytes], encoder: WordEncoder) -> pa.StructArray:
    words, text_offsets = encoder.split([text for text in texts if text])
    text_offsets = text_offsets[lengths_to_offsets(map(bool, texts))]
    chunks = [np.zeros(0, "<i4")]
    totals = np.zeros((3, len(text_offsets)), np.int64)
    for start in range(0, len(words), _STEP_WORDS):
        encoded = encoder.encode(words[start : start + _STEP_WORDS])
        offsets = (text_offsets - start).clip(0, len(encoded.is_spelt))
        chunks.append(
            _encode_items(
                encoded, np.union1d(offsets, np.arange(0, offsets[-1], _LANE_WORDS))
            )
        )
        totals += [
            encoded.a.bounds[offsets],
            encoded.b.bounds[offsets],
            lengths_to_offsets(~encoded.is_spelt)[offsets],
        ]

    n_a, n_b, n_lossy_words = np.diff(totals)
    is_lossless = n_lossy_words == 0
    items_by_text = np.split(np.concatenate(chunks), (totals[0] + totals[1])[1:])
    items_by_text = [
        items if lossless else items[:0]
        for lossless, items in zip(is_lossless, items_by_text)
    ]
    compress = zstandard.ZstdCompressor(level=1).compress
    alignments = pa.array(
        [compress(items) if len(items) else b"" for items in items_by_text], pa.binary()
    )
    n_groups = pa.array(
        [np.count_nonzero(items & _ENDS_B) for items in items_by_text], pa.int64()
    )
    return pa.StructArray.from_arrays(
        [alignments, n_a * is_lossless, n_b * is_lossless, n_groups],
        ("alignment", *SIZE_COLUMNS),
    )


def _encode_items(words: PairedTokens, lane_offsets: np.ndarray) -> np.ndarray:
    """Encode tokenized words as packed alignment items. `lane_offsets` are the word offsets of the merge lanes."""
    a, b = words.a, words.b
    steps = merge_in_lockstep(
        a.ends, b.ends, a.bounds[lane_offsets], b.bounds[lane_offsets]
    )
    flags = np.zeros(len(a.ids) + len(b.ids), np.int8)
    for _, b_start, a_end, b_end in steps:
        flags[b_start + a_end - 1], flags[a_end + b_end - 1] = _ENDS_A, _ENDS_B
    is_side_end = flags > 0
    is_b = np.logical_xor.accumulate(is_side_end) ^ is_side_end
    items = flags.astype("<i4")
    items[np.flatnonzero(~is_b)] |= a.ids << 2
    items[np.flatnonzero(is_b)] |= b.ids << 2
    return items


def _unpack_alignments(alignments: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Decompress alignments into a flat array of items and per-alignment offsets."""
    decompress = zstandard.ZstdDecompressor().decompress
    buffers = [alignment and decompress(alignment) for alignment in alignments]
    return (
        np.frombuffer(b"".join(buffers), "<i4"),
        lengths_to_offsets(map(len, buffers)) // 4,
    )


def _extract_links(alignments: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct links of each alignment in ascending order, with their occurrence counts."""
    items, offsets = _unpack_alignments(alignments)
    partial_counts, start = [], 0
    while start < len(items):
        end = _find_group_end(items, min(start + _STEP_ITEMS, len(items)) - 1)
        partial_counts.extend(_iter_group_links(items[start:end], offsets - start))
        start = end
    return _merge_counts(partial_counts)


def _find_group_end(items: np.ndarray, place: int) -> int:
    while not (end_flags := items[place : place + _PLAIN_LINKS] & _ENDS_B).any():
        place += _PLAIN_LINKS
    return place + int(end_flags.argmax()) + 1


def _iter_group_links(
    items: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ids = (items >> 2).astype(np.int64)
    side_offsets = np.append(0, np.flatnonzero(items & _MARKS > 0) + 1)
    a_starts = side_offsets[:-1:2]
    b_starts = side_offsets[1::2]
    ends = side_offsets[2::2]
    doc_prefixes = np.repeat(
        np.arange(len(offsets) - 1) << 2 * _ID_BITS,
        np.diff(np.searchsorted(a_starts, offsets)),
    )
    b_sizes = ends - b_starts
    n_links = (b_starts - a_starts) * b_sizes

    for group in np.flatnonzero(n_links > _PLAIN_LINKS):
        a_ids, a_counts = _count_keys(ids[a_starts[group] : b_starts[group]])
        b_ids, b_counts = _count_keys(ids[b_starts[group] : ends[group]])
        yield (
            doc_prefixes[group] | a_ids[:, None] << _ID_BITS | b_ids
        ).ravel(), np.outer(a_counts, b_counts).ravel()
        n_links[group] = 0

    groups = np.repeat(np.arange(len(n_links)), n_links)
    a_indices, b_indices = np.divmod(
        np.arange(len(groups)) - lengths_to_offsets(n_links)[groups], b_sizes[groups]
    )
    yield _count_keys(
        doc_prefixes[groups]
        | ids[a_starts[groups] + a_indices] << _ID_BITS
        | ids[b_starts[groups] + b_indices]
    )


def _count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(keys, return_counts=True)


def _merge_counts(
    partial_counts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted (keys, counts) arrays, summing the counts of equal keys."""
    if len(partial_counts) < 2:
        return partial_counts[0] if partial_counts else (np.zeros(0, np.int64),) * 2
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    run_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _document_bounds(links: np.ndarray, documents: int) -> np.ndarray:
    return np.searchsorted(links, np.arange(documents + 1) << 2 * _ID_BITS)


def _build_count_batch(
    partial_counts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    pairs, doc_counts = _merge_counts(partial_counts)
    a_ids, b_ids = np.divmod(pairs, 2**_ID_BITS)
    return pa.record_batch(
        {
            "a_id": a_ids.astype(np.int32),
            "b_id": b_ids.astype(np.int32),
            "documents": doc_counts,
        }
    )


def _pair_key_column() -> Column:
    return (F.col("a_id").cast("long") * 2**_ID_BITS + F.col("b_id")).alias("pair")


def _with_joined_support(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    def extract_pairs(alignments: Sequence[bytes]) -> pa.ListArray:
        links, link_counts = _extract_links(alignments)
        pairs = pa.StructArray.from_arrays(
            [links & _PAIR_MASK, link_counts], ["pair", "repeats"]
        )
        return to_list_array(pairs, _document_bounds(links, len(alignments)))

    pairs_udf = make_text_udf(
        aligned.sparkSession, extract_pairs, "array<struct<pair long, repeats long>>"
    )
    join_key = F.unhex(F.md5("alignment"))
    link_count = F.col("repeats")
    pairs = (
        aligned.select(join_key.alias("key"), "alignment")
        .select("key", F.inline(pairs_udf("alignment")))
        .distinct()
    )
    joined = join_lookup(
        pairs,
        counts.select(_pair_key_column(), "documents", "is_best"),
        ["pair"],
        "left",
    )
    terms = (
        link_count,
        link_count * F.col("is_best").cast("long"),
        link_count * F.col("documents"),
    )
    sums = joined.groupBy("key").agg(
        *(F.sum(term).alias(name) for name, term in zip(SUPPORT_COLUMNS, terms))
    )
    return join_results(
        aligned,
        join_key,
        sums,
        lambda result: {name: F.zeroifnull(result[name]) for name in SUPPORT_COLUMNS},
    )
