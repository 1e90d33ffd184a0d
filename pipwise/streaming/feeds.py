"""Streaming sources for the trading desk's tables, read from a landing directory or replayed from history."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipwise import filesystem
from pipwise.runtime import cores, file_count
from pipwise.schemas import TABLE_SCHEMAS
from pipwise.sources import tables


def watch(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in `landing_dir`, using the declared schema of `table_name`."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(landing_dir))


def replay(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    landing_dir: str,
    min_batches: int = 3,
    order: str | None = None,
) -> DataFrame:
    """Replay a full table as a stream of at least `min_batches` micro-batches, to backfill a streaming job.

    A table with enough files is streamed in place. The file source can't split a file across batches, so any other
    table is first rewritten as smaller files in the new directory `landing_dir`, preserving its rows and their order.
    If `order` is set, the table is always rewritten, sorted by that column, for jobs that need ordered input.
    """
    df = tables.load(spark, data_dir, table_name)
    if not order and (num_files := file_count(df)) >= max(min_batches, 2):
        return watch(
            spark,
            tables.location(data_dir, table_name),
            table_name,
            num_files // min_batches,
        )
    target_num_files = max(min_batches * min_batches, cores(spark))
    sorted_df = df.orderBy(order, F.spark_partition_id()) if order else df
    # These files are read only once, so dictionary encoding would cost more than it saves.
    writer = sorted_df.write.option("parquet.enable.dictionary", False)
    writer.option(
        "maxRecordsPerFile", math.ceil(df.count() / target_num_files)
    ).parquet(landing_dir)
    file_names = sorted(
        filesystem.list_names(spark, landing_dir, "part-"), key=_parse_part_file_name
    )
    filesystem.set_increasing_mtimes(
        spark, [f"{landing_dir}/{name}" for name in file_names]
    )
    return watch(
        spark, landing_dir, table_name, math.ceil(len(file_names) / min_batches)
    )


def _parse_part_file_name(name: str) -> tuple[int, int]:
    """Parse a part file name into its task index and per-task file counter."""
    _, task_index, *_, file_counter = name.partition(".")[0].split("-")
    return int(task_index), int(file_counter.removeprefix("c"))
