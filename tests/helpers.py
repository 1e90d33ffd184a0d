"""Test helpers for comparing results and running reference SQL on a data directory."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from pipwise.queries.catalog import expand_sql
from pipwise.schemas import TABLE_SCHEMAS


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings within a `with` block."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(data_dir, sql, tables=tuple(TABLE_SCHEMAS)):
    """Run DuckDB SQL on the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in tables:
            # Load through Arrow because DuckDB relies on Parquet statistics, which exclude NaN, when it scans the file.
            connection.from_arrow(pq.read_table(f"{data_dir}/{table}.parquet")).create(
                table
            )
        return connection.sql(expand_sql(sql)).to_arrow_table()


def read_csv_folder(folder, **options):
    """Read a folder's CSV files into one pandas DataFrame, in file name order."""
    files = sorted(Path(str(folder).removeprefix("file:")).glob("*.csv"))
    parts = [
        pd.read_csv(file, float_precision="round_trip", **options) for file in files
    ]
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def explain_plan(df, mode="formatted"):
    """Return the output of `df.explain` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def single_row(df):
    """Return the only row of a DataFrame as a dictionary."""
    (row,) = df.collect()
    return row.asDict()


def sorted_tuples(df, *columns):
    """Collect the rows of a DataFrame as tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_sort_key,
    )


def assert_same_table(actual: pa.Table, expected: pa.Table):
    """Assert that columns, types and rows match, ignoring order and floating-point summation error."""
    assert _types(actual) == _types(expected)
    assert actual.num_rows == expected.num_rows
    names = sorted(
        actual.column_names,
        key=lambda name: pa.types.is_floating(actual.schema.field(name).type),
    )
    actual_rows = _sorted_rows(actual, names)
    expected_rows = _sorted_rows(expected, names)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatches = {
            name: pair
            for name, *pair in zip(names, actual_row, expected_row)
            if not _values_match(*pair)
        }
        assert (
            not mismatches
        ), f"(found, wanted) {mismatches} in {dict(zip(names, expected_row))}"


def _types(table):
    return dict(zip(table.column_names, table.schema.types))


def _sorted_rows(table, names):
    return sorted(zip(*(table[name].to_pylist() for name in names)), key=_sort_key)


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def _sort_key(row):
    def key(value):
        if value is None or value != value:
            return (1 if value is None else 2, 0)
        return (0, float(f"{value:.9g}") if isinstance(value, float) else value)

    return [key(value) for value in row]
