"""Split a corpus into shards of equal row count, stratified by source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipwise.functions.sql import unique_column_name
from pipwise.llm.columns import hash_fraction
from pipwise.llm.ranges import prefix_sums


def assign_shards(
    docs: DataFrame, num_shards: int, source_col: str = "source", seed: int = 0
) -> DataFrame:
    """Add each row's `shard` and its `slot` within it, both contiguous from 0. Shard sizes differ by at most one row.

    Rows are randomly ordered by `seed` and ranked within each source. Sorting by rank divided by source size
    interleaves the sources evenly, so any contiguous range, and therefore any shard, matches the overall source mix.
    Each source gets its own random offset; otherwise all single-row sources would cluster in the middle.

    Null texts and ids get no special treatment, and a null source counts as a separate source. Identical texts are
    spread across shards, and duplicate rows each get a slot. With fewer rows than shards, some shards are empty, and
    empty input gives empty output. Ties are broken by id within a source and by source across sources. Text length
    is ignored.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    rank_col = unique_column_name(docs, "rank")
    position_col = unique_column_name(docs, "position")
    random_key = hash_fraction(seed, "doc_id", "text")
    ranked = prefix_sums(
        docs, rank_col, F.col(source_col), random_key, F.lit(1), ties=[F.col("doc_id")]
    ).rows
    relative_rank = (
        F.col(rank_col)["before"] + hash_fraction(seed, source_col)
    ) / F.col(rank_col)["total"]
    interleaved = prefix_sums(
        ranked,
        position_col,
        F.lit(0),
        relative_rank,
        F.lit(1),
        ties=[F.col(source_col)],
    ).rows

    row_index = F.col(position_col)["before"]
    total_rows = F.col(position_col)["total"]
    shard = F.call_function("div", row_index * num_shards, total_rows)
    shard_start = F.call_function(
        "div", shard * total_rows + num_shards - 1, F.lit(num_shards)
    )
    return interleaved.withColumns(
        {"shard": shard.cast("int"), "slot": row_index - shard_start}
    ).drop(rank_col, position_col)


def write_shards(
    sharded_df: DataFrame, output_path: str, rows_per_file: int = 100_000
) -> None:
    """Write `assign_shards` output to a new directory as Parquet, partitioned as `shard=N/part=M` and sorted by slot.

    Each part is written by one task, so a large shard is written in parallel. An existing `part` column is preserved,
    and underscores are appended to the partition column's name to avoid the collision.
    """
    part_col = "part"
    while part_col in map(str.lower, sharded_df.columns):
        part_col += "_"
    parts_df = sharded_df.withColumn(
        part_col, F.call_function("div", F.col("slot"), F.lit(rows_per_file))
    )
    sorted_df = parts_df.repartition("shard", part_col).sortWithinPartitions(
        "shard", part_col, "slot"
    )
    sorted_df.write.partitionBy("shard", part_col).parquet(output_path)
