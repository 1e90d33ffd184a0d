"""Test that approximate aggregations and samples stay within their error bounds."""

from collections import Counter

import numpy as np
import pytest

from pipwise.operators.distributions import uniform_sample
from pipwise.queries import performance, quality, risk
from pipwise.sources import tables
from tests.helpers import run_sql, sorted_tuples


def assert_rank_is_close(values, estimate, probability, relative_error):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - relative_error) * len(
        values
    ) - 1


def test_approx_value_at_risk_is_within_error_bounds(data):
    pnl = run_sql(data[1], "SELECT portfolio_pnl FROM @scenarios")[0].to_numpy()
    rows = risk.approx_value_at_risk(*data).collect()
    assert [row.confidence_pct for row in rows] == [95, 99]
    for row in rows:
        assert_rank_is_close(pnl, row.cutoff_usd, 1 - row.confidence_pct / 100, 0.001)
        tail = pnl[pnl <= row.cutoff_usd]
        assert (row.scenarios, row.tail_scenarios) == (len(pnl), len(tail))
        assert (row.var_usd, row.cvar_usd) == pytest.approx(
            (-row.cutoff_usd, -tail.mean())
        )


def test_approx_pnl_quantiles_are_within_error_bounds(data):
    trades = run_sql(data[1], "SELECT strategy_name, net FROM @trades").to_pandas()
    pnl_by_strategy = {
        name: group.net.to_numpy() for name, group in trades.groupby("strategy_name")
    }
    estimates = (
        performance.approx_pnl_quantiles(*data).toPandas().sort_values("percentile_pct")
    )
    assert len(estimates) == 5 * len(pnl_by_strategy)
    for name, group in estimates.groupby("strategy_name"):
        assert group.net_pnl_usd.is_monotonic_increasing
        for row in group.itertuples():
            assert row.trades == len(pnl_by_strategy[name])
            assert_rank_is_close(
                pnl_by_strategy[name], row.net_pnl_usd, row.percentile_pct / 100, 0.01
            )


def test_approx_distinct_counts_are_within_tolerance(data):
    exact_sql = "SELECT table_name, column_name, count(text), count(DISTINCT text) FROM @source_cells GROUP BY ALL"
    expected = sorted(
        tuple(row.values()) for row in run_sql(data[1], exact_sql).to_pylist()
    )
    actual = sorted_tuples(quality.approx_distinct_profile(*data))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.05, abs=2
    )


def test_approx_queries_handle_empty_input(spark, empty_dir):
    assert {
        row[2:]
        for row in sorted_tuples(quality.approx_distinct_profile(spark, empty_dir))
    } == {(0, 0)}
    for query in (
        risk.approx_value_at_risk,
        performance.approx_pnl_quantiles,
        risk.scatter_sample,
    ):
        assert query(spark, empty_dir).isEmpty()


def test_scatter_sample_is_uniform(spark, desk_dir):
    sample = risk.scatter_sample(spark, desk_dir).toPandas()
    population = run_sql(desk_dir, "SELECT * FROM @scenarios").to_pandas()
    assert len(sample) == 1000
    for column in sample:
        sample_values, population_values = np.sort(sample[column].dropna()), np.sort(
            population[column].dropna()
        )
        cdfs = [
            np.searchsorted(values, population_values, "right") / len(values)
            for values in (sample_values, population_values)
        ]
        assert np.abs(cdfs[0] - cdfs[1]).max() < 0.08


def test_uniform_sample_ignores_row_order_and_samples_duplicates_proportionally(spark):
    df = spark.range(9000).selectExpr("IF(id % 3 = 0, NULL, id) AS x")
    sample = sorted_tuples(uniform_sample(df, 1000))
    assert sample == sorted_tuples(
        uniform_sample(
            df.repartition(5).sortWithinPartitions("x", ascending=False), 1000
        )
    )
    (top_row, top_count), (_, second_count) = Counter(sample).most_common(2)
    assert (len(sample), top_row, second_count) == (1000, (None,), 1)
    assert 280 < top_count < 390


def test_uniform_sample_returns_all_rows_of_small_table(spark, awkward_dir):
    scenarios_df = tables.scenarios(spark, awkward_dir)
    assert sorted_tuples(uniform_sample(scenarios_df, 1000)) == sorted_tuples(
        scenarios_df
    )
