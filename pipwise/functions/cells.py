"""Parse CSV text into lines, cells and typed values.

Spark's casts accept more than the input format allows ('1d', 'Infinity', 'yes', '2024', time zone offsets), so a cell
is cast only if it matches the pattern for its type.
"""

from __future__ import annotations

from pipwise.functions.labels import trim_whitespace
from pipwise.functions.numbers import finite_or_null
from pipwise.functions.sql import is_in_compact, literal
from pipwise.schemas import MISSING_MARKERS

_BYTE_ORDER_MARK = "\ufeff"
_FIRST_LINE = r"\A\uFEFF?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
_LINE_END = r"\r?\n"
_CELL_AND_COMMA = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*),'

_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "boolean": r"(?i:true|false)",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,9})?)?",
}


def extract_header_line(text: str) -> str:
    """Return the first non-empty line of a file, or null if there is none."""
    return f"nullif(regexp_extract({text}, {literal(_FIRST_LINE)}, 1), '')"


def lines(text: str) -> str:
    """Split a file's text into non-empty lines, including the header."""
    body = f"IF(startswith({text}, {literal(_BYTE_ORDER_MARK)}), substring({text}, 2), {text})"
    return f"array_remove(split({body}, {literal(_LINE_END)}), '')"


def split_cells(line: str) -> str:
    """Split a line into cells and unquote them. Lines without quotes use a plain split."""
    unquote = """c -> IF(c LIKE '"%"', replace(substring(c, 2, length(c) - 2), '""', '"'), c)"""
    quote_aware_split = f"transform(regexp_extract_all(concat({line}, ','), {literal(_CELL_AND_COMMA)}, 1), {unquote})"
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def parse_header_names(line: str) -> str:
    """Return the trimmed column names of a header line, or an empty array if the line is null."""
    return f"coalesce(transform({split_cells(line)}, name -> {trim_whitespace('name')}), array())"


def missing_marker_to_null(cell: str) -> str:
    """Return the cell's text, or null if it is a missing-value marker."""
    return f"IF({is_in_compact(cell, MISSING_MARKERS)}, NULL, {cell})"


def parse_cell(text: str, dtype: str) -> str:
    """Cast a cell to `dtype`, returning null if it is malformed. Timestamps are truncated to microseconds, not rounded."""
    if dtype == "string":
        return text
    value = f"try_cast({text} AS {dtype})"
    if dtype not in _TYPE_PATTERNS:
        return value
    is_well_formed = f"{text} RLIKE " + literal(rf"\A *+{_TYPE_PATTERNS[dtype]} *+\z")
    return f"IF({is_well_formed}, {finite_or_null(value) if dtype == 'double' else value}, NULL)"
