"""Helpers for running NumPy code over texts inside Spark tasks, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import AnyStr

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**21

# Keep chunks small: working arrays use tens of bytes per byte of text.
_CHUNK_BYTES = 2**18

_COUNTERS_PER_ROW = 2**12
_COUNTER_SCHEMA = "start long, counts binary"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)


def iter_utf8_chunks(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield one or more chunks of whole texts as UTF-8 bytes, preserving order. Nulls become empty bytes."""
    return chunk_texts(
        texts.cast(pa.large_binary()).fill_null(b"").to_pylist(), chunk_bytes
    )


def chunk_texts(
    texts: Iterable[AnyStr], chunk_size: int = _CHUNK_BYTES
) -> Iterator[list[AnyStr]]:
    """Yield one or more chunks of texts, preserving order. Only a single-text chunk can exceed `chunk_size`."""
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text) > chunk_size:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    yield chunk


def make_text_udf(
    spark: SparkSession, func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from `func`, which returns one value of SQL type `return_type` per text in a chunk."""

    def process_batch(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays([func(chunk) for chunk in iter_utf8_chunks(texts)])
        # Python workers are reused across tasks, so Arrow would otherwise hold this memory until the worker exits.
        pa.default_memory_pool().release_unused()
        return values

    limit_arrow_batch_size(spark)
    return F.arrow_udf(process_batch, return_type)


def decoded(text: bytes) -> str:
    """Decode UTF-8, replacing invalid bytes with U+FFFD."""
    return text.decode("utf-8", "replace")


def to_code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to offsets: the start of each run, followed by the end of the last."""
    lengths = (
        lengths if isinstance(lengths, np.ndarray) else np.fromiter(lengths, np.int64)
    )
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_binary_array(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array by splitting `data` at `offsets`."""
    offset_buffer = pa.py_buffer(np.ascontiguousarray(offsets, np.int64))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )


def pack_numbers(numbers: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the numbers between consecutive `offsets` as binary values to avoid per-element serialization in Spark."""
    return to_binary_array(numbers, offsets * numbers.itemsize).cast(pa.binary())


def concat_bytes(values: pa.Array) -> bytes:
    """Concatenate the bytes of a string or binary array, which must not contain nulls."""
    _, offset_buffer, data = values.buffers()
    is_large = values.type in (pa.large_binary(), pa.large_string())
    offsets = np.frombuffer(offset_buffer, np.int64 if is_large else np.int32)
    return data[
        offsets[values.offset] : offsets[values.offset + len(values)]
    ].to_pybytes()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def count_buckets(
    df: DataFrame,
    get_buckets: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Count how often `get_buckets` returns each of `size` bucket indices across all rows.

    Each task builds a local count table, and a shuffle sums the tables slice by slice. Only the totals are collected.
    """
    padded_size = -(-size // _COUNTERS_PER_ROW) * _COUNTERS_PER_ROW

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(padded_size, np.int64)
        for batch in batches:
            for buckets in get_buckets(batch):
                np.add.at(table, buckets, 1)
        yield _encode_counter_slices(table)

    def merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _encode_counter_slices(
            _sum_counter_slices(
                (row for batch in batches for row in zip(*batch.to_pydict().values())),
                padded_size,
            )
        )

    limit_arrow_batch_size(df.sparkSession)
    slices = (
        df.mapInArrow(count_partition, _COUNTER_SCHEMA)
        .repartition("start")
        .mapInArrow(merge_slices, _COUNTER_SCHEMA)
    )
    return _sum_counter_slices(slices.collect(), padded_size)[:size]


def _encode_counter_slices(table: np.ndarray) -> pa.RecordBatch:
    """Serialize the nonzero slices of a count table, each in the smallest unsigned type that fits."""
    slices = table.reshape(-1, _COUNTERS_PER_ROW)
    max_counts = slices.max(axis=1)
    nonzero_indices = np.flatnonzero(max_counts)
    counts = [
        slices[index].astype(np.min_scalar_type(max_counts[index])).tobytes()
        for index in nonzero_indices
    ]
    return pa.record_batch(
        {
            "start": nonzero_indices * _COUNTERS_PER_ROW,
            "counts": pa.array(counts, pa.binary()),
        }
    )


def _sum_counter_slices(slices: Iterable[tuple[int, bytes]], size: int) -> np.ndarray:
    table = np.zeros(size, np.int64)
    for start, counts in slices:
        width = len(counts) // _COUNTERS_PER_ROW
        table[start : start + _COUNTERS_PER_ROW] += np.frombuffer(
            counts, f"u{width}"
        ).astype(np.int64)
    return table
