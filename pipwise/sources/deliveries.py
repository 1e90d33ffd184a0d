"""Read delivered CSV files whose headers may differ from file to file.

Upstream senders may reorder, pad, add or omit columns, but Spark's CSV reader applies one positional schema to all
files. This module resolves columns from each file's own header. Files can come from a directory or from table rows.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from pipwise import filesystem
from pipwise.functions import cells
from pipwise.functions.sql import aggregate, extend, literal, alias_expressions
from pipwise.plans.blocks import ALL_ROWS, over
from pipwise.plans.joins import join_lookup, join_aggregates
from pipwise.plans.scans import number_rows
from pipwise.runtime import checkpoint, ensure_parallelism
from pipwise.schemas import Dataset
from pipwise.sources.large_files import IS_FIRST_IN_PARTITION, peek_at_large_files

# Repartition the lines if a table has fewer splits per core than this, as one large file could cause data skew.
_SPLITS_PER_CORE = 8

# The URI of a row's source file, normalized so that 'file:/a' and 'file:///a' compare equal.
_NORMALIZE_PATH = "replace({}, ':///', ':/')"
SOURCE_FILE_PATH = _NORMALIZE_PATH.format("_metadata.file_path")


def missing_headers_expr(dataset: Dataset) -> str:
    """Build a SQL expression listing the required columns missing from a file's `header`."""
    return f"array_except(array({', '.join(map(literal, dataset.required.values()))}), header)"


def is_complete(dataset: Dataset) -> str:
    """Build a SQL predicate that is true if a file's `header` contains all required columns."""
    return f"(size({missing_headers_expr(dataset)}) = 0)"


def header_positions(names: Iterable[str]) -> str:
    """Build a SQL expression for the zero-based index of each name in a file's `header`, or -1 if it is missing."""
    return f"transform(array({', '.join(map(literal, names))}), name -> int(array_position(header, name)) - 1)"


def cells_at_positions(columns: Iterable[str]) -> dict[str, str]:
    """Map each column to a SQL expression that indexes `cells` by the corresponding entry in `positions`."""
    return {
        name: f"get(cells, positions[{index}])" for index, name in enumerate(columns)
    }


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read each non-empty `line` with its `ends_in_crlf` flag, file URI (`content`), file `size` and split metadata."""
    text_df = spark.read.options(recursiveFileLookup=True, lineSep="\n").text(
        filesystem.require_path(spark, location)
    )
    ends_in_crlf = r"endswith(value, '\r')"
    line_exprs = {
        "line": f"IF({ends_in_crlf}, left(value, length(value) - 1), value)",
        "ends_in_crlf": ends_in_crlf,
    }
    metadata_exprs = {
        "content": SOURCE_FILE_PATH,
        "size": "_metadata.file_size",
        "split": "_metadata.file_block_start",
    }
    metadata_exprs |= {"split_size": "_metadata.file_block_length"}
    return text_df.filter(r"value NOT IN ('', '\r')").selectExpr(
        *alias_expressions(metadata_exprs | line_exprs)
    )


def inspect_files(lines: DataFrame, header_names: Collection[str]) -> DataFrame:
    """Aggregate `read_lines` output to one row per file, with its `content`, `size` and parsing metadata.

    The metadata is the parsed `header`, the raw `header_line`, its occurrence count (`header_copies`), and flags for
    CRLF line endings (`ends_in_crlf`) and multiline cells (`has_line_break`). Only lines with a cell matching one of
    `header_names` retain their text, so each split shuffles about two rows. A file whose first line matches none of
    them is treated as having no header.
    """
    contains_header_name = " OR ".join(
        f"contains(line, {literal(name)})" for name in header_names
    )
    header_pattern = (
        rf"(?:^|,)\W*(?:{'|'.join(map(re.escape, header_names))})\W*(?:,|$)"
    )
    is_header_candidate = (
        f"({contains_header_name}) AND line RLIKE {literal(header_pattern)}"
    )
    has_unclosed_quote = """contains(line, '"') AND (octet_length(line) - octet_length(replace(line, '"'))) % 2 = 1"""
    line_exprs = {
        "text": f"IF({is_header_candidate}, line, NULL)",
        "has_line_break": has_unclosed_quote,
    }
    flag_aggs = {
        name: f"bool_or({name})" for name in ("ends_in_crlf", "has_line_break")
    }
    split_stats = aggregate(
        extend(lines, line_exprs | {"place": "monotonically_increasing_id()"}),
        ["content", "size", "split", "text"],
        {"place": "min(place)", "copies": "count(*)"} | flag_aggs,
    )
    file_stats = aggregate(
        extend(
            split_stats,
            {
                "header_line": f"first(text) {over(['content'], ['split', 'place'], ALL_ROWS)}"
            },
        ),
        ["content", "size", "header_line"],
        {"header_copies": "sum(IF(text = header_line, copies, 0))"} | flag_aggs,
    )
    return extend(file_stats, {"header": cells.parse_header_names("header_line")})


@dataclass(frozen=True)
class Delivery(ABC):
    """A set of CSV files. `files` has `file_id`, `dataset_name`, `file_name`, `header` and an opaque `content`.

    `is_hidden` flags files that Spark skips because of their names. They cannot be read and have no header.
    """

    files: DataFrame

    @abstractmethod
    def records(self, file_exprs: Mapping[str, str]) -> DataFrame:
        """Return one row per record with `file_id`, the `file_exprs` evaluated on its file, and unquoted `cells`."""

    def where(self, condition: str) -> Delivery:
        """Filter the files by a SQL condition."""
        return replace(self, files=self.files.filter(condition))

    def of(self, dataset: Dataset) -> Delivery:
        """Filter to the files delivered for `dataset`."""
        return self.where(f"dataset_name = {literal(dataset.name)}")

    def text_columns(
        self, headers: Mapping[str, str], file_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per record with `file_id`, the `file_columns`, and a string column per key in `headers`."""
        records = self.records(
            {"positions": header_positions(headers.values())}
            | {name: name for name in file_columns}
        )
        return records.selectExpr(
            "file_id", *file_columns, *alias_expressions(cells_at_positions(headers))
        )


@dataclass(frozen=True)
class TableDelivery(Delivery):
    """CSV files whose full contents are stored in a table's `csv_text` column."""

    @classmethod
    def read(cls, source_files: DataFrame) -> TableDelivery:
        """Create a delivery from a table with `file_id`, `dataset_name`, `file_name` and `csv_text` columns."""
        files = source_files.withColumnRenamed("csv_text", "content")
        return cls(
            extend(
                files,
                {
                    "header": cells.parse_header_names(
                        cells.extract_header_line("content")
                    ),
                    "is_hidden": "false",
                },
            )
        )

    def records(self, file_exprs: Mapping[str, str]) -> DataFrame:
        """Explode each file into lines, skip the header, and split each remaining line into cells."""
        files = self.files.selectExpr(
            "file_id", "content", *alias_expressions(file_exprs)
        )
        lines = files.selectExpr(
            "file_id",
            *file_exprs,
            f"posexplode({cells.lines('content')}) AS (line_index, line)",
        )
        records = ensure_parallelism(lines.filter("line_index > 0"), _SPLITS_PER_CORE)
        return records.selectExpr(
            "file_id", *file_exprs, f"{cells.split_cells('line')} AS cells"
        )


@dataclass(frozen=True)
class FolderDelivery(Delivery):
    """CSV files on a file system, read in splits so that many tasks can process one large file in parallel.

    Small files are scanned twice, first for the header. Large files are scanned once, after reading their first line.
    """

    lines: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, location: str, dataset: Dataset
    ) -> FolderDelivery:
        """Detect the header of every file at `location`. File IDs are assigned in path order, starting at 1."""
        lines = read_lines(spark, location)
        visible_files = filesystem.list_file_uris(lines).selectExpr(
            f"{_NORMALIZE_PATH.format('value')} AS content"
        )
        hidden_files = [
            paths.selectExpr(
                "replace(value, '%', '%25') AS content", "true AS is_hidden"
            )
            for paths in filesystem.find_hidden_csv_files(spark, location)
        ]
        headers, lines = _find_headers(lines, location, dataset)
        files = checkpoint(
            join_aggregates(
                [visible_files, extend(headers, {"is_hidden": "false"}), *hidden_files],
                ["content"],
            )
        )
        metadata_exprs = {
            "dataset_name": literal(dataset.name),
            "file_name": "url_decode(replace(substring_index(content, '/', -1), '+', '%2B'))",
            "header": cells.parse_header_names("header_line"),
            "is_hidden": "is_hidden IS TRUE",
        }
        return cls(
            extend(number_rows(files, ["content"], name="file_id"), metadata_exprs),
            lines,
        )

    def records(self, file_exprs: Mapping[str, str]) -> DataFrame:
        """Join each line to its file's metadata and split it into cells.

        Line numbers are unavailable, so every line that could be the header is dropped, then all but one are restored.
        """
        files = self.files.selectExpr(
            "content",
            "file_id",
            "header_line",
            "header_copies",
            *alias_expressions(file_exprs),
        )
        joined_df = join_lookup(
            self.lines.select("content", "line", "may_be_first"), files, ["content"]
        )
        repeated_headers = files.selectExpr(
            "*", "explode(array_repeat(header_line, int(header_copies) - 1)) AS line"
        )
        records = (
            joined_df.filter("NOT (may_be_first AND line <=> header_line)")
            .drop("may_be_first")
            .unionByName(repeated_headers)
        )
        return records.selectExpr(
            "file_id", *file_exprs, f"{cells.split_cells('line')} AS cells"
        )


def _find_headers(
    lines: DataFrame, location: str, dataset: Dataset
) -> tuple[DataFrame, DataFrame]:
    """Return each file's `header_line` and `header_copies`, along with `lines` flagged by `may_be_first`.

    The flag marks lines that could be first in their file. Only those lines count toward `header_copies`.
    """

    def scan_for_headers(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        files = inspect_files(lines, dataset.required.values())
        return files.select("content", "header_line", "header_copies"), extend(
            lines, {"may_be_first": "true"}
        )

    if not (large_files := peek_at_large_files(lines, location, SOURCE_FILE_PATH)):
        return scan_for_headers(lines)
    headers, small_file_lines = scan_for_headers(
        lines.filter(f"NOT {large_files.condition}")
    )
    may_be_first = f"({IS_FIRST_IN_PARTITION} OR split_size = size) AND split = 0"
    return (
        headers.unionByName(extend(large_files.headers, {"header_copies": "1L"})),
        small_file_lines.unionByName(
            extend(lines.filter(large_files.condition), {"may_be_first": may_be_first})
        ),
    )
