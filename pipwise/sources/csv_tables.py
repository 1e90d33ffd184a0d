"""Write result tables as CSV files with headers and read them back losslessly."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pipwise import filesystem
from pipwise.errors import InvalidDataError, MissingColumnsError
from pipwise.functions.cells import missing_marker_to_null, parse_cell
from pipwise.functions.numbers import FLOAT_TYPES, is_finite
from pipwise.functions.sql import aggregate, extend, literal, alias_expressions, quoted
from pipwise.operators.cleaning import require_columns
from pipwise.operators.headers import get_headers
from pipwise.operators.screening import Screening
from pipwise.plans.joins import join_lookup, union_by_name
from pipwise.schemas import NORMALIZED_TRADES, header_name
from pipwise.sources.deliveries import (
    SOURCE_FILE_PATH,
    cells_at_positions,
    inspect_files,
    header_positions,
    read_lines,
)

# Escape quotes by doubling them, and preserve whitespace and embedded line breaks.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Cap the file size, because a multiline CSV file is not splittable and must be read by a single task.
_ROWS_PER_FILE = 1_000_000

# A Unicode noncharacter, used as the reader's `nullValue` so that quoted empty strings are not read as null.
_SENTINEL_CHAR = "\uffff"

# The leading underscore makes readers skip this file when scanning the CSV directory.
_LAYOUT_FILE = "_layout.json"


class Layout(NamedTuple):
    """Sidecar metadata for CSV output: the header, whether any cell contains a line break, and the total size."""

    header: list[str]
    has_line_break: bool
    size: int


def write_table(df: DataFrame, location: str, decimals: int | None = None) -> None:
    """Write `df` to a new directory as CSV files with headers, along with a `Layout` sidecar file.

    Sorting the files by name gives the row order of `df`. Timestamps are truncated to seconds. Numbers keep full
    precision unless `decimals` is set. Duplicate headers raise an error, as a reader could select the wrong column.
    """
    spark, headers = df.sparkSession, get_headers(df)
    header_counts = Counter(headers.values())
    if ambiguous_columns := [
        name for name, header in headers.items() if header_counts[header] > 1
    ]:
        raise InvalidDataError(
            f"the columns {', '.join(ambiguous_columns)} can't be told apart in a CSV header"
        )
    if decimals is not None:
        float_columns = {
            name: quoted(name) for name, dtype in df.dtypes if dtype in FLOAT_TYPES
        }
        format_template = (
            f"IF({{0}} IS NULL, NULL, format_string('%.{int(decimals)}f', {{0}}))"
        )
        df = extend(
            df,
            {
                name: format_template.format(column)
                for name, column in float_columns.items()
            },
        )
    rows, observation = _rename_columns(df, list(header_counts)), Observation()
    if string_columns := ", ".join(
        quoted(name) for name, dtype in rows.dtypes if dtype == "string"
    ):
        rows = rows.observe(
            observation,
            F.expr(
                rf"count_if(contains(concat_ws('', {string_columns}), '\n')) AS breaks"
            ),
        )
    rows.write.options(
        **_CSV_OPTIONS,
        timestampNTZFormat=_TIME_FORMAT,
        maxRecordsPerFile=_ROWS_PER_FILE,
    ).csv(location)
    has_line_break = "\n" in "".join(header_counts) or bool(
        string_columns and observation.get["breaks"]
    )
    layout = Layout(
        list(header_counts), has_line_break, filesystem.size(spark, location)
    )
    filesystem.write_text_atomic(
        spark, f"{location}/{_LAYOUT_FILE}", json.dumps(layout._asdict())
    )


def _rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename columns. Names that differ only by case get a separate case-sensitive session so they can be written."""
    if len({name.lower() for name in names}) == len(names):
        return df.toDF(*names)
    spark = df.sparkSession
    view = f"renamed_{uuid.uuid4().hex}"
    case_sensitive_spark = spark.newSession()
    for key, value in (spark.conf.getAll | {"spark.sql.caseSensitive": "true"}).items():
        if case_sensitive_spark.conf.isModifiable(key):
            case_sensitive_spark.conf.set(key, value)
    df.toDF(*(f"column{index}" for index in range(len(names)))).createGlobalTempView(
        view
    )
    try:
        return case_sensitive_spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        ).toDF(*names)
    finally:
        spark.catalog.dropGlobalTempView(view)


def read_back(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a numeric table that `write_table` wrote with `schema`. Its files are splittable and need no validation."""
    return (
        spark.read.schema(schema).options(**_CSV_OPTIONS, mode="FAILFAST").csv(location)
    )


def read_table(
    spark: SparkSession,
    location: str,
    types: Mapping[str, str],
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read selected CSV columns by each file's header. Missing columns raise an error; malformed values become null.

    `headers` gives the header names of columns not defined by the library. LF and CRLF line endings and quoted
    multiline cells are supported. A file is read in splits unless it, or one at least as large, has a multiline cell.
    Unmodified `write_table` output is read in one pass; other input needs an extra pass to detect each file's layout.
    """
    required = {name: (headers or {}).get(name, header_name(name)) for name in types}
    layout = _read_layout(spark, location)
    raw_df = (
        _read_with_layout(spark, location, required, layout)
        if layout
        else _read_by_headers(spark, location, required)
    )
    return raw_df.selectExpr(
        *alias_expressions(
            {name: parse_cell(quoted(name), dtype) for name, dtype in types.items()}
        )
    )


def _read_layout(spark: SparkSession, location: str) -> Layout | None:
    """Load the layout sidecar. Return None if it is missing or a directory size mismatch shows that it is stale."""
    layout_path = f"{location}/{_LAYOUT_FILE}"
    if not filesystem.exists(spark, layout_path):
        return None
    layout = Layout(**json.loads(filesystem.read_text(spark, layout_path)))
    return (
        layout
        if layout.size
        == filesystem.size(spark, location) - filesystem.size(spark, layout_path)
        else None
    )


def _read_with_layout(
    spark: SparkSession, location: str, headers: Mapping[str, str], layout: Layout
) -> DataFrame:
    _require_columns(
        location, {name: header in layout.header for name, header in headers.items()}
    )
    cells = _read_cells(spark, location, len(layout.header), layout.has_line_break)
    return cells.selectExpr(
        *alias_expressions(
            {
                name: f"cell{layout.header.index(header)}"
                for name, header in headers.items()
            }
        )
    )


def _read_by_headers(
    spark: SparkSession, location: str, headers: Mapping[str, str]
) -> DataFrame:
    names = list(headers.values())
    files = extend(
        inspect_files(read_lines(spark, location), names),
        {"positions": header_positions(names)},
    )
    files = extend(files, {"last": "IF(ends_in_crlf, size(header) - 1, -1)"})
    layout_aggs = {
        "width": "max(size(header))",
        "largest_unsplit": "max(IF(has_line_break, size, 0))",
        "layout": "min(struct(positions, last))",
        "other_layout": "max(struct(positions, last))",
    }
    presence_aggs = {
        name: f"min(positions[{index}]) >= 0" for index, name in enumerate(headers)
    }
    summary = aggregate(
        files,
        [],
        layout_aggs
        | {"present": f"struct({', '.join(alias_expressions(presence_aggs))})"},
    ).collect()[0]
    _require_columns(location, summary.present.asDict())

    records = _read_records(spark, location, summary.width, summary.largest_unsplit)
    if summary.layout == summary.other_layout:
        positions = f"array({', '.join(map(literal, summary.layout.positions))})"
        records = extend(
            records, {"positions": positions, "last": literal(summary.layout.last)}
        )
    else:
        records = join_lookup(
            records, files.select("content", "positions", "last"), ["content"]
        )
    cell_exprs = {
        name: rf"IF(positions[{index}] = last, regexp_replace({cell}, '\\r\\z', ''), {cell})"
        for index, (name, cell) in enumerate(cells_at_positions(headers).items())
    }
    return records.filter(
        r"last < 0 OR NOT (cells[0] <=> '\r' AND get(cells, 1) IS NULL)"
    ).selectExpr(*alias_expressions(cell_exprs))


def _require_columns(location: str, is_present: Mapping[str, bool | None]) -> None:
    if missing := [name for name in is_present if not is_present[name]]:
        raise MissingColumnsError(f"{location} lacks the columns {', '.join(missing)}")


def _read_cells(
    spark: SparkSession, location: str, num_columns: int, multiline: bool
) -> DataFrame:
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multiline, nullValue=_SENTINEL_CHAR
    )
    return reader.csv(
        location,
        ", ".join(f"cell{index} string" for index in range(num_columns)),
        recursiveFileLookup=True,
    )


def _read_records(
    spark: SparkSession, location: str, num_columns: int, max_multiline_size: int
) -> DataFrame:
    """Read each record as a positional `cells` array. The file size filter prunes files before they are opened."""
    columns = [f"cell{index}" for index in range(num_columns)]

    def read(size_op: str, multiline: bool) -> DataFrame:
        df = _read_cells(spark, location, num_columns, multiline).filter(
            f"_metadata.file_size {size_op} {max_multiline_size}"
        )
        return df.selectExpr(f"{SOURCE_FILE_PATH} AS content", *columns)

    scans = (
        [read(">", False), read("<=", True)]
        if max_multiline_size
        else [read(">", False)]
    )
    return union_by_name(scans).selectExpr(
        "content", f"array({', '.join(columns)}) AS cells"
    )


def screen_normalized(spark: SparkSession, location: str) -> Screening:
    """Read the performance job's columns from a normalized CSV or Parquet log, with checks for finite USD amounts.

    As in delivered files, an empty strategy name or a missing-value marker such as 'NA' becomes null.
    """
    location = filesystem.require_path(spark, str(location))
    types = NORMALIZED_TRADES.types
    if filesystem.is_parquet(spark, location):
        raw_df = require_columns(spark.read.parquet(location), types, location)
        trades = raw_df.selectExpr(
            *alias_expressions(
                {name: f"try_cast({name} AS {dtype})" for name, dtype in types.items()}
            )
        )
    else:
        trades = read_table(spark, location, types)
    trades = extend(trades, {"strategy_name": missing_marker_to_null("strategy_name")})
    return Screening(
        NORMALIZED_TRADES.name,
        trades,
        {name: is_finite(name) for name in NORMALIZED_TRADES.checked},
    )


def read_normalized(spark: SparkSession, location: str) -> DataFrame:
    """Read a normalized trade log. Unparseable exit times become null; invalid USD amounts raise when evaluated."""
    amount_exprs = {
        name: f"coalesce({name}, raise_error({literal(f'invalid {name} in {location}')}))"
        for name in NORMALIZED_TRADES.checked
    }
    return extend(screen_normalized(spark, location).rows, amount_exprs)
