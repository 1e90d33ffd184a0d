"""Tests for behavior shared by all predefined queries over a data directory."""

import inspect

import pytest

from pipwise.llm import queries
from tests.llm.corpus import write_documents

QUERIES = [
    query
    for _, query in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(query).parameters) == ["spark", "data_dir"]
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_table_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_documents(tmp_path, [])).collect() == []
