"""Test that each query with a reference SQL definition matches it and has no known slow operators in its plan."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from pipwise.queries.catalog import all_queries, sql_definitions
from tests.helpers import assert_same_table, explain_plan, run_sql

QUERIES = all_queries()
SQL = sql_definitions()

SLOW_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)


@pytest.fixture(scope="module")
def inputs(spark, strained, desk_dir, awkward_dir, empty_dir):
    return {
        "desk": (spark, desk_dir),
        "awkward": (strained, awkward_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def outcomes(request, inputs):
    """Run the selected cases concurrently, since single-threaded query planning dominates runtime on small tables."""

    def run_query(dataset, query_name):
        result_df = QUERIES[query_name](*inputs[dataset])
        return result_df.toArrow(), explain_plan(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["tables"], case["name"]): pool.submit(
            run_query, case["tables"], case["name"]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("tables", ["desk", "awkward", "empty"])
def test_query_matches_reference_sql(inputs, outcomes, tables, name):
    result, plan = outcomes[tables, name].result()
    assert_same_table(result, run_sql(inputs[tables][1], SQL[name]))
    assert not SLOW_OPERATORS.search(plan)
