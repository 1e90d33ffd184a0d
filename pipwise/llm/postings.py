"""Find keys shared by multiple items in a very large set of mostly unique keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pipwise.llm.batches import (
    concat_bytes,
    limit_arrow_batch_size,
    pack_numbers,
    positions_within_runs,
)
from pipwise.llm.shingles import mix64

KEY_BYTES = 8

_KEYS_PER_BUCKET = 2**19
_BUCKETS_PER_TASK = 4

_PACKED_DTYPES = {
    "key": np.int64,
    "node": np.int64,
    "place": np.int32,
    "is_shared": np.bool_,
}
_PACKED_SCHEMA = "bucket long, key binary, node binary, place binary, is_shared binary"
_POSTINGS_SCHEMA = "key long, node long, place int"


def find_shared_postings(items: DataFrame, key_count: int) -> DataFrame:
    """Return `key`, `node` and `place` (the index in the item's packed `keys`) for each occurrence of a duplicated key.

    Keys are hashes, and `key_count` is their total number. They are shuffled as one packed row per batch and bucket,
    which is far cheaper than one row per key. Only a key's first occurrence in a batch goes to the key's bucket. The
    rest are already known to be shared and are salted across buckets, so hot keys don't cause skew.
    """
    spark = items.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(_BUCKETS_PER_TASK * n_partitions, key_count // _KEYS_PER_BUCKET)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_pack_postings(batch, n_buckets) for batch in batches)

    limit_arrow_batch_size(spark)
    # Sort for determinism: a retried task must pack the same batches into the same rows.
    packed = (
        items.select("node", "keys")
        .sortWithinPartitions("node")
        .mapInArrow(pack_batches, _PACKED_SCHEMA)
    )
    return packed.groupBy("bucket").applyInArrow(
        _unpack_shared_postings, _POSTINGS_SCHEMA
    )


def _pack_postings(batch: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
    keys = np.frombuffer(concat_bytes(batch["keys"]), np.int64)
    lengths = pc.binary_length(batch["keys"]).to_numpy() // KEY_BYTES
    nodes = np.repeat(batch["node"].to_numpy(), lengths)
    is_repeat, is_shared = _duplicate_masks(keys)
    bucket_ids = (
        np.where(is_repeat, mix64((keys ^ nodes).view(np.uint64)).view(np.int64), keys)
        % n_buckets
    )
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(n_buckets)), kind="stable")
    bounds = np.flatnonzero(np.diff(bucket_ids[order], prepend=-1, append=n_buckets))
    postings = {
        "key": keys,
        "node": nodes,
        "place": positions_within_runs(lengths),
        "is_shared": is_shared,
    }
    columns = {
        name: pack_numbers(postings[name].astype(dtype, copy=False)[order], bounds)
        for name, dtype in _PACKED_DTYPES.items()
    }
    return pa.record_batch({"bucket": bucket_ids[order[bounds[:-1]]]} | columns)


def _unpack_shared_postings(parcels: pa.Table) -> pa.Table:
    postings = {
        name: np.frombuffer(concat_bytes(parcels[name].combine_chunks()), dtype)
        for name, dtype in _PACKED_DTYPES.items()
    }
    is_shared = _duplicate_masks(postings["key"])[1] | postings.pop("is_shared")
    return pa.table(postings).filter(is_shared)


def _duplicate_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of duplicated keys: one excluding each first occurrence, and one including it."""
    # np.sort is much faster than a stable argsort, so only argsort keys whose low bits match a duplicated key's.
    sorted_keys = np.sort(keys)
    bit_mask = 2 ** len(keys).bit_length() - 1
    prefilter = np.zeros(bit_mask + 1, bool)
    prefilter[sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] & bit_mask] = True
    candidates = np.flatnonzero(prefilter[keys & bit_mask])
    order = candidates[np.argsort(keys[candidates], kind="stable")]
    match_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeat = np.zeros(len(keys), bool)
    is_repeat[order[match_indices + 1]] = True
    is_shared = is_repeat.copy()
    is_shared[order[match_indices]] = True
    return is_repeat, is_shared
