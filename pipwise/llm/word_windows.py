"""Count fixed-width word windows in a corpus. Counts of shorter n-grams can be derived by summing over prefixes.

Each word starts one window, whose remaining columns are the following words, padded past the end of the clause. A
corpus has nearly as many distinct windows as words, too many to shuffle as individual rows. Tasks therefore
pre-aggregate locally and shuffle compressed blocks to buckets of bounded size for the final aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipwise.llm.batches import (
    lengths_to_offsets,
    concat_bytes,
    limit_arrow_batch_size,
    to_binary_array,
)
from pipwise.llm.shingles import GOLDEN_GAMMA, mix64, word_hashes
from pipwise.runtime import Setting, checkpoint

PADDING = ""

# Target bytes of input text per bucket.
BUCKET_BYTES = Setting("spark.pipwise.windowBucketBytes", 2**21)

_BUCKETS_PER_TASK = 4
_BYTES_PER_WORD = 6

# A prefix is hot if it would fill at least _HOT_SHARE of a bucket, estimated by sampling _SAMPLE_SHARE of the texts.
_SAMPLE_SHARE = 1 / 256
_HOT_SHARE = 1 / 32
_MOST_HOT_PREFIXES = 2**22

# Words per chunk. Bounds the size of the working arrays regardless of text length.
_STEP_WORDS = 2**19

_GAP, _STOP, _LETTER = range(3)
_BYTE_CLASSES = bytes(
    _GAP if byte in b" \t" else _STOP if byte in b".,;:!?\n\v\f\r" else _LETTER
    for byte in range(256)
)


class _WindowCounts(NamedTuple):
    """Distinct windows and their `counts`. `columns` holds the group followed by one column per word.

    Column values are indices into the `words` dictionary. Each entry has a trailing space, and entry 0 is the padding.
    """

    words: pa.Array
    columns: np.ndarray
    counts: np.ndarray


def count_windows(texts: DataFrame, width: int, min_count: int) -> DataFrame:
    """Return `group`, `word1` to `word<width>` and `count` for a DataFrame of `group` (not null) and `text`.

    Summing the rows that start with an n-gram gives its exact count if that is at least `min_count`, and a value below
    `min_count` otherwise: each bucket replaces suffixes known to be rarer with padding to reduce its output.

    Windows are bucketed by their shortest non-hot prefix, and salted if the entire window is hot. Hot prefixes are
    estimated from a sample, which only affects load balancing. Calling this function eagerly scans `texts` twice.
    """
    spark = texts.sparkSession
    word_columns = [f"word{position}" for position in range(1, width + 1)]
    limit_arrow_batch_size(spark)
    # Encode the group as a letter followed by hex digits so it can be serialized like any other word.
    encoded_df = texts.select(
        F.concat(F.lit("x"), F.hex("group")).alias("group"),
        F.col("text").cast("binary"),
    ).dropna()
    total_bytes = encoded_df.select(F.sum(F.length("text"))).first()[0] or 0
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        _BUCKETS_PER_TASK * num_partitions, total_bytes // BUCKET_BYTES.of(spark)
    )
    hot_prefixes = spark.sparkContext.broadcast(_find_hot_prefixes(encoded_df, width))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        return (
            _pack_windows(windows, hot_prefixes.value, num_buckets, partition_id)
            for batch in batches
            for windows in _extract_windows(batch, width)
        )

    def merge_bucket(blocks: pa.Table) -> pa.Table:
        words, columns, counts = _prune_rare_suffixes(
            _unpack_windows(blocks, width), hot_prefixes.value, min_count
        )
        trimmed_words = pc.binary_slice(words, 0, -1).cast(pa.binary())
        return pa.table(
            [*map(trimmed_words.take, columns), counts],
            ["group", *word_columns, "count"],
        )

    blocks_df = encoded_df.mapInArrow(
        pack_partition, "bucket long, words binary, counts binary"
    )
    schema = ", ".join(
        ["group binary", *(f"{name} binary" for name in word_columns), "count long"]
    )
    counts_df = blocks_df.groupBy("bucket").applyInArrow(merge_bucket, schema)
    group = (
        F.unhex(F.substr(F.col("group").cast("string"), F.lit(2)))
        .cast("string")
        .alias("group")
    )
    return counts_df.select(
        group, *(F.col(name).cast("string") for name in word_columns), "count"
    )


def _find_hot_prefixes(encoded_df: DataFrame, width: int) -> np.ndarray:
    """Return sorted hashes of the estimated hot prefixes, keeping only the most frequent if too many to broadcast."""

    def emit_prefix_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for windows in (
            windows for batch in batches for windows in _extract_windows(batch, width)
        ):
            for hashes in _prefix_hashes(windows):
                yield pa.record_batch({"prefix": hashes, "count": windows.counts})

    sample_df = encoded_df.sample(_SAMPLE_SHARE, seed=1)
    threshold = (
        _SAMPLE_SHARE
        * _HOT_SHARE
        * BUCKET_BYTES.of(encoded_df.sparkSession)
        / _BYTES_PER_WORD
    )
    counts_df = (
        sample_df.mapInArrow(emit_prefix_counts, "prefix long, count long")
        .groupBy("prefix")
        .agg(F.sum("count").alias("count"))
    )
    hot_df = checkpoint(counts_df.filter(F.col("count") >= threshold))
    while hot_df.count() > _MOST_HOT_PREFIXES:
        threshold *= 2
        hot_df = hot_df.filter(F.col("count") >= threshold)
    return np.sort(hot_df.select("prefix").toArrow()["prefix"].to_numpy())


def _extract_windows(batch: pa.RecordBatch, width: int) -> Iterator[_WindowCounts]:
    words, clause_ids, text_ids = _tokenize(batch["text"].to_pylist())
    groups = batch["group"].cast(pa.large_binary()).dictionary_encode()
    for start in range(0, len(words), _STEP_WORDS):
        count = min(_STEP_WORDS, len(words) - start)
        chunk = slice(start, start + count + width - 1)
        encoded = words[chunk].dictionary_encode()
        word_ids = np.pad(
            encoded.indices.to_numpy() + 1 + len(groups.dictionary), (0, width)
        )
        chunk_clauses = np.pad(clause_ids[chunk], (0, width), constant_values=-1)
        word_columns = [
            word_ids[offset:][:count]
            * (chunk_clauses[offset:][:count] == chunk_clauses[:count])
            for offset in range(width)
        ]
        empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
        vocabulary = pa.concat_arrays(
            [pa.array([empty]), groups.dictionary, encoded.dictionary]
        )
        group_ids = groups.indices.to_numpy()[text_ids[start : start + count]] + 1
        yield _aggregate_windows(
            pc.binary_join_element_wise(vocabulary, empty, space),
            [group_ids, *word_columns],
            np.ones(count, np.int64),
        )


def _tokenize(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all words, ASCII-lowercased, with the clause index and text index of each."""
    content = b"\n".join([b"", *texts, b""]).lower()
    byte_classes = np.frombuffer(content.translate(_BYTE_CLASSES), np.uint8)
    is_letter = byte_classes == _LETTER
    starts, ends = (
        (np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1).reshape(-1, 2).T
    )
    words = to_binary_array(
        np.frombuffer(content, np.uint8)[is_letter], lengths_to_offsets(ends - starts)
    )
    clause_starts = np.searchsorted(starts, np.flatnonzero(byte_classes == _STOP))
    clause_ids = np.cumsum(np.bincount(clause_starts, minlength=len(starts) + 1)[:-1])
    words_per_text = np.diff(
        np.searchsorted(starts, lengths_to_offsets(len(text) + 1 for text in texts))
    )
    return (
        words,
        clause_ids,
        np.repeat(np.arange(len(texts), dtype=np.int32), words_per_text),
    )


def _aggregate_windows(
    words: pa.Array, columns: Sequence[np.ndarray], counts: np.ndarray
) -> _WindowCounts:
    """Sum the counts of identical windows, sorted so that windows sharing a prefix are contiguous."""
    keys = np.zeros(len(counts), np.int64)
    key_range = 1
    for column in columns:
        radix = int(column.max()) + 1
        if key_range * radix >= 2**63:
            keys, key_range = np.unique(keys, return_inverse=True)[1], len(keys)
        keys = keys * radix + column
        key_range = key_range * radix
    order = np.argsort(keys)
    run_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return _WindowCounts(
        words,
        np.stack(columns).take(order[run_starts], axis=1),
        np.add.reduceat(counts[order], run_starts),
    )


def _prefix_hashes(windows: _WindowCounts) -> Iterator[np.ndarray]:
    """Yield the hash of every window's group and prefix, for each prefix length from one word to the full window."""
    vocabulary_hashes = np.append(
        np.uint64(0), word_hashes([concat_bytes(windows.words)])[0]
    )
    hashes = vocabulary_hashes[windows.columns[0]]
    for column in windows.columns[1:]:
        hashes = mix64(hashes * GOLDEN_GAMMA + vocabulary_hashes[column])
        yield hashes.view(np.int64)


def _route_windows(
    windows: _WindowCounts, hot_prefixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's number of leading hot prefixes and its routing key.

    The key is the hash of the shortest non-hot prefix, or of the full window if every prefix is hot.
    """
    hot_depths = np.zeros(len(windows.counts), np.int8)
    routing_keys = 0
    for depth, hashes in enumerate(_prefix_hashes(windows)):
        routing_keys = np.where(hot_depths == depth, hashes, routing_keys)
        if len(hot_prefixes):
            pending_rows = np.flatnonzero(hot_depths == depth)
            hot_depths[pending_rows] += (
                hot_prefixes.take(
                    np.searchsorted(hot_prefixes, hashes[pending_rows]), mode="clip"
                )
                == hashes[pending_rows]
            )
    return hot_depths, routing_keys


def _pack_windows(
    windows: _WindowCounts,
    hot_prefixes: np.ndarray,
    num_buckets: int,
    partition_id: int,
) -> pa.RecordBatch:
    """Serialize windows into one compressed block per bucket.

    Bucket assignment depends only on the window and the partition ID, so task retries are deterministic.
    """
    hot_depths, bucket_keys = _route_windows(windows, hot_prefixes)
    bucket_keys = (
        bucket_keys % num_buckets
        + partition_id * (hot_depths == len(windows.columns) - 1)
    ) % num_buckets
    order = np.argsort(
        bucket_keys.astype(np.min_scalar_type(num_buckets)), kind="stable"
    )
    bounds = np.flatnonzero(np.diff(bucket_keys[order], prepend=-1, append=num_buckets))
    flat_words = windows.words.take(windows.columns.T[order].ravel())
    counts = windows.counts[order].astype("<i4")
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = {
        "words": [
            concat_bytes(flat_words[start:end])
            for start, end in pairwise((bounds * len(windows.columns)).tolist())
        ],
        "counts": np.split(counts, bounds[1:-1]),
    }
    compressed = {
        name: pa.array(map(compress, parts), pa.binary())
        for name, parts in payloads.items()
    }
    return pa.record_batch({"bucket": bucket_keys[order[bounds[:-1]]]} | compressed)


def _unpack_windows(blocks: pa.Table, width: int) -> _WindowCounts:
    decompress = zstandard.ZstdDecompressor().decompress
    words, counts = (
        b"".join(map(decompress, blocks[name].to_pylist()))
        for name in ("words", "counts")
    )
    ends = np.flatnonzero(np.frombuffer(words, np.uint8) == ord(" ")) + 2
    encoded = to_binary_array(b" " + words, np.append([0, 1], ends)).dictionary_encode()
    columns = encoded.indices.to_numpy()[1:].reshape(-1, width + 1).T
    return _aggregate_windows(
        encoded.dictionary, columns, np.frombuffer(counts, "<i4").astype(np.int64)
    )


def _prune_rare_suffixes(
    windows: _WindowCounts, hot_prefixes: np.ndarray, min_count: int
) -> _WindowCounts:
    """Replace a prefix's last word with padding if all its windows are in this bucket and total below `min_count`."""
    hot_depths, _ = _route_windows(windows, hot_prefixes)
    is_prefix_start = np.logical_or.accumulate(
        np.diff(windows.columns, axis=1, prepend=-1) != 0
    )
    columns = [windows.columns[0]]
    for length in range(1, len(windows.columns)):
        totals = np.add.reduceat(
            windows.counts, np.flatnonzero(is_prefix_start[length])
        )
        may_be_frequent = (totals >= min_count)[
            np.cumsum(is_prefix_start[length]) - 1
        ] | (hot_depths >= length)
        columns.append(windows.columns[length] * may_be_frequent)
    return _aggregate_windows(windows.words, columns, windows.counts)
