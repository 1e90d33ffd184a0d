"""Pair each document with its predecessor by id, using range-partitioned blocks of roughly equal byte size.

Block boundaries come from a length-weighted sample of documents. Each boundary document ends its own block and is
replicated to the next, so the text is shuffled only once and every block can be processed independently.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipwise.functions.sql import quoted, unique_column_name
from pipwise.llm.batches import limit_arrow_batch_size
from pipwise.llm.columns import hash_fraction, text_or_empty
from pipwise.runtime import Setting, cores

# Target bytes of text per block. Blocks are smaller if this size would leave cores idle.
BLOCK_BYTES = Setting("spark.pipwise.textBlockBytes", 2**24)

# Past this count, blocks grow in size instead, which bounds the sample and the broadcast boundaries.
_MAX_BLOCKS = 2**18
_SAMPLES_PER_BLOCK = 16

# Estimated per-row overhead, excluding the text.
_ROW_BYTES = 256


def with_predecessor(
    docs: DataFrame, columns: Sequence[str], output_col: str = "predecessor"
) -> DataFrame:
    """Add a struct with the `columns` of the previous document by id. The first document wraps around to the last.

    Null ids sort first, and ties are broken by text hash. Rows with the same id and hash share a block, which may then
    spill to disk. If there is only one document, it is its own predecessor. Eagerly scans `docs` twice.
    """
    spark = docs.sparkSession
    key_col, block_col, is_own_col = (
        unique_column_name(docs, prefix) for prefix in ("key", "block", "is_own")
    )
    boundaries = _block_boundaries(docs)
    boundaries_bc = spark.sparkContext.broadcast(boundaries)

    def assign_blocks(keys: pa.Array) -> pa.Array:
        keys = np.array(keys.to_pylist(), boundaries_bc.value.dtype)
        indices = np.searchsorted(boundaries_bc.value, keys)
        return pa.StructArray.from_arrays(
            [indices.astype(np.int32), boundaries_bc.value[indices] == keys],
            ["own", "ends"],
        )

    limit_arrow_batch_size(spark)
    assigned = docs.withColumn(key_col, _sort_key()).withColumn(
        block_col, F.arrow_udf(assign_blocks, "own int, ends boolean")(key_col)
    )
    block_id = F.col(block_col)["own"]
    target_blocks = F.when(
        F.col(block_col)["ends"], F.array(block_id, (block_id + 1) % len(boundaries))
    ).otherwise(F.array(block_id))
    exploded = assigned.select(
        *map(quoted, [*docs.columns, key_col]),
        F.posexplode(target_blocks).alias(is_own_col, block_col),
    )
    exploded = exploded.withColumn(is_own_col, F.col(is_own_col) == 0).repartitionById(
        len(boundaries), block_col
    )
    predecessor = F.lag(F.struct(*map(quoted, columns))).over(
        Window.partitionBy(block_col).orderBy(is_own_col, key_col)
    )
    return (
        exploded.withColumn(output_col, predecessor)
        .filter(is_own_col)
        .drop(key_col, block_col, is_own_col)
    )


def _sort_key() -> Column:
    """Encode the id and text hash as an order-preserving hex string."""
    unsigned_id = F.col("doc_id").cast("long").bitwiseXOR(-(2**63))
    doc_id, text_hash = (
        F.lpad(F.hex(number), 16, "0") for number in (unsigned_id, F.xxhash64("text"))
    )
    return F.concat(F.coalesce(doc_id, F.lit("-")), text_hash)


def _block_boundaries(docs: DataFrame) -> np.ndarray:
    """Return the sort key of the last document in each block, in ascending order."""
    spark, size = docs.sparkSession, F.col("size")
    row_sizes = docs.select(
        _sort_key().alias("key"),
        (F.octet_length(text_or_empty()) + _ROW_BYTES).alias("size"),
    )
    total_bytes, max_key = row_sizes.select(
        F.coalesce(F.sum(size), F.lit(1)), F.coalesce(F.max("key"), F.lit(""))
    ).first()
    n_blocks = min(max(cores(spark), total_bytes // BLOCK_BYTES.of(spark)), _MAX_BLOCKS)
    sample = row_sizes.filter(
        hash_fraction(0, "key") < size * (n_blocks * _SAMPLES_PER_BLOCK / total_bytes)
    ).select("key")
    keys = np.sort(np.array(sample.distinct().toArrow()["key"].to_pylist(), "S32"))
    return np.union1d(
        keys[_SAMPLES_PER_BLOCK - 1 :: _SAMPLES_PER_BLOCK], np.array([max_key], "S32")
    )
