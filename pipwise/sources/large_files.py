"""Detect the headers of CSV files that span multiple input splits without a full scan."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from pipwise import filesystem
from pipwise.functions.sql import is_in
from pipwise.runtime import first_row_per_partition, checkpoint

# SQL predicate that is true for the first row of each partition.
IS_FIRST_IN_PARTITION = (
    "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
)


class LargeFiles(NamedTuple):
    """A SQL `condition` on file `size`, and `headers` with the `content` and `header_line` of each matching file."""

    condition: str
    headers: DataFrame


def peek_at_large_files(
    lines: DataFrame, location: str, path_expr: str
) -> LargeFiles | None:
    """Find the headers of large files by reading only the first line per partition. Return None if no file is large.

    Spark cannot prune splits by offset, but stopping each task after one row is cheap. A file's first split is
    full-sized, so it starts a partition. Files whose header is not found this way (they are compressed, or their first
    split has only empty lines) are excluded from the result and fully scanned along with the small files.
    """
    spark = lines.sparkSession
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    if (
        spark.conf.get("spark.sql.files.maxPartitionNum", None)
        or filesystem.size(spark, location) <= split_bytes
    ):
        return None

    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    large_files = files.selectExpr(
        f"{path_expr} AS content", "_metadata.file_size AS size"
    ).filter(f"size > {split_bytes}")
    if large_files.isEmpty():
        return None
    first_lines = first_row_per_partition(lines.filter(f"size > {split_bytes}"))
    header_lines = first_lines.filter("split = 0 AND split_size < size")
    headers = checkpoint(
        header_lines.selectExpr("content", "size", "line AS header_line")
    )
    unmatched_sizes = (
        large_files.join(headers, "content", "left_anti")
        .selectExpr("collect_set(size)")
        .first()[0]
    )
    condition = f"(size > {split_bytes} AND NOT {is_in('size', unmatched_sizes)})"
    return LargeFiles(condition, headers.filter(condition).drop("size"))
