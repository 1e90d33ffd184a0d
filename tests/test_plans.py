"""Test that the distributed algorithms match sequential results and spread skewed keys across tasks."""

import random
import re
from fractions import Fraction
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from pipwise.jobs.performance import EQUITY_CURVE, write_equity_curve
from pipwise.operators import equity, market, performance, risk
from pipwise.operators.ranking import compare_groups, rank_groups
from pipwise.plans import selection
from pipwise.plans.blocks import (
    BLOCK,
    MAX_BLOCK_ROWS,
    MIN_BLOCK_ROWS,
    PLAN_BLOCKS,
    Blocks,
    nulls_last,
    sample_fraction,
)
from pipwise.plans.joins import (
    as_of_join,
    join_lookup,
    join_aggregates,
    with_group_values,
)
from pipwise.plans.quantiles import quantiles
from pipwise.plans.scans import (
    number_rows,
    with_rank,
    running_totals,
    summarize_path,
    with_lookback,
)
from pipwise.queries import files as file_queries
from pipwise.queries import market as market_queries
from pipwise.runtime import estimated_rows
from pipwise.sources import tables
from pipwise.sources.csv_tables import write_table
from pipwise.sources.releases import publish
from tests.helpers import (
    single_row,
    explain_plan,
    read_csv_folder,
    settings,
    sorted_tuples,
)
from tests.made_up import make_bar, make_df


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def make_skewed_series(spark, row_count=600):
    """Build series of integer amounts with skewed group sizes, including a group with a null key."""
    rng = random.Random(1)
    group_keys = [
        rng.choice(["hot", "hot", None, f"small{rng.randrange(20)}"])
        for _ in range(row_count)
    ]
    return table(
        spark,
        book=group_keys,
        time=rng.sample(range(row_count), row_count),
        amount=[rng.randint(-3, 3) for _ in group_keys],
    )


def to_sorted_pandas_groups(df):
    return df.toPandas().fillna({"book": ""}).sort_values("time").groupby("book")


@pytest.mark.parametrize(
    "limits",
    [{}, {PLAN_BLOCKS.key: 4, MAX_BLOCK_ROWS.key: 20}],
    ids=["one level", "two levels"],
)
def test_running_totals_match_sequential_scan(strained, limits):
    with settings(strained, limits):
        blocks = Blocks.split(make_skewed_series(strained), ["time"], ["book"])
    assert blocks.is_split
    for _, rows in to_sorted_pandas_groups(running_totals(blocks, "amount")):
        total = peak = peak_step = 0
        for step, row in enumerate(rows.itertuples(), start=1):
            total += row.amount
            if total >= peak:
                peak, peak_step = total, step
            actual = (
                row.step,
                row.steps,
                row.running_total,
                row.running_peak,
                row.peak_step,
            )
            assert actual == (step, len(rows), total, peak, peak_step)


@hypothesis_settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(-50, 50), min_size=20, max_size=80))
def test_path_summary_is_independent_of_block_boundaries(strained, amounts):
    blocks = Blocks.split(
        table(strained, time=list(range(len(amounts))), amount=amounts), ["time"]
    )
    path = np.cumsum([0, *amounts])
    max_drawdown = (np.maximum.accumulate(path) - path).max()
    expected = {
        "steps": len(amounts),
        "final": path[-1],
        "high": path.max(),
        "low": path.min(),
        "fall": max_drawdown,
    }
    assert single_row(summarize_path(blocks, "amount")) == expected


def test_lookback_spans_multiple_small_blocks(strained):
    blocks = Blocks.split(make_skewed_series(strained), ["time"], ["book"])
    rolling_sum_expr = f"sum(amount) {blocks.within('ROWS BETWEEN 30 PRECEDING AND CURRENT ROW')} AS recent"
    result_df = with_lookback(
        blocks, 30, lambda df: df.selectExpr("*", rolling_sum_expr)
    )
    groups = to_sorted_pandas_groups(result_df)
    assert groups.size().sum() == 600
    for _, rows in groups:
        assert list(rows.recent) == list(rows.amount.rolling(31, min_periods=1).sum())


def test_ties_share_a_rank_across_blocks(strained):
    scores = [5] * 90 + [1, 2, 2, 9] * 10 + list(range(30))
    blocks = Blocks.split(
        table(strained, score=scores, name=list(range(len(scores)))), ["score", "name"]
    )
    expected = sorted(
        (score, 1 + sum(other < score for other in scores)) for score in scores
    )
    assert sorted_tuples(with_rank(blocks, "place").rows, "score", "place") == expected


def test_high_cardinality_groups_are_ranked_in_blocks(strained):
    totals_df = strained.range(0, 300, 1, 4).selectExpr(
        "id AS name", "id DIV 3 + 0.001D * (id % 3) AS net_pnl_usd"
    )
    positions_df = rank_groups(totals_df, "name")
    ranks_df = compare_groups(totals_df, "name")
    assert BLOCK in explain_plan(positions_df)
    assert sorted_tuples(positions_df, "name", "position") == [
        (n, 298 - n // 3 * 3 + n % 3) for n in range(300)
    ]
    assert sorted_tuples(ranks_df, "name", "net_rank") == [
        (n, 298 - n // 3 * 3) for n in range(300)
    ]


def test_block_boundaries_handle_edge_case_keys(strained):
    # Synthetic keys that must be escaped when embedded in a query plan.
    strings = [
        "${java:user.dir}",
        "it's",
        'a"b',
        "back\\",
        "line\n",
        "",
        "\U0001fa81",
        None,
    ]
    numbers = [float("-inf"), -1e-300, 0.1, float("inf")]
    keys = [(text, number) for text in strings for number in numbers]
    df = table(strained, text=[key[0] for key in keys], number=[key[1] for key in keys])
    numbered_rows = (
        number_rows(df, [*nulls_last("text"), "number"]).orderBy("position").collect()
    )
    assert [row[:2] for row in numbered_rows] == sorted(
        keys, key=lambda key: (key[0] is None, key[0] or "", key[1])
    )
    assert [row.position for row in numbered_rows] == list(range(1, len(keys) + 1))


@pytest.mark.parametrize("cores", [8, 32])
@pytest.mark.parametrize(
    "time", ["id", "IF(id % 3 = 0, 7, id)"], ids=["hot group", "hot copies"]
)
def test_block_size_is_bounded_under_skew(spark, monkeypatch, time, cores):
    monkeypatch.setattr("pipwise.plans.blocks.cores", lambda spark: cores)
    row_count = 600_000
    df = spark.range(row_count).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS book", f"{time} AS time"
    )
    sizes_df = (
        Blocks.split(df, ["time"], ["book"], per_core=64)
        .rows.groupBy(BLOCK, "book")
        .count()
    )
    stats = single_row(
        sizes_df.selectExpr("max(count) AS largest", "sum(count) AS total")
    )
    assert stats["total"] == row_count
    assert stats["largest"] < row_count / 20


def test_sample_size_is_bounded_as_input_grows(spark, desk_dir):
    def get_sample_size(row_count):
        return row_count * sample_fraction(spark, row_count, per_core=64)

    assert get_sample_size(1e8) == pytest.approx(get_sample_size(1e7), rel=0.6)
    assert (
        get_sample_size(1e13)
        == pytest.approx(get_sample_size(1e11))
        == 64 * PLAN_BLOCKS.default
    )
    trades_df = tables.trades(spark, desk_dir)
    assert 0.5 < estimated_rows(trades_df) / trades_df.count() < 2


@pytest.mark.parametrize(
    "time", ["id", "IF(id % 3 = 0, 7, id)"], ids=["distinct keys", "hot copies"]
)
def test_block_count_scales_with_row_count(spark, time):
    block_counts = []
    with settings(
        spark, {PLAN_BLOCKS.key: 4, MIN_BLOCK_ROWS.key: 64, MAX_BLOCK_ROWS.key: 1000}
    ):
        for row_count in (6_000, 192_000):
            blocks = Blocks.split(
                spark.range(row_count).selectExpr(f"{time} AS time"), ["time"]
            )
            assert (
                max(
                    size
                    for _, size in sorted_tuples(blocks.rows.groupBy(BLOCK).count())
                )
                <= 1000
            )
            block_counts.append(blocks.count)
    assert block_counts == [16, 512]


def test_median_and_aggregates_of_split_groups_scan_input_three_times(strained):
    rows_read = strained.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    series_df = make_skewed_series(strained)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("pipwise.plans.blocks.estimated_rows", lambda df: 600)
        median = {"middle": Fraction(1, 2)}
        mean = {"mean": "avg(time)"}
        result_df = quantiles(
            series_df.mapInArrow(count_rows, series_df.schema),
            "time",
            median,
            ["book"],
            measures=mean,
        )
    expected = to_sorted_pandas_groups(series_df).time.agg(["median", "mean"])
    assert sorted_tuples(result_df.fillna(""), "book", "middle.cutoff", "mean") == list(
        expected.itertuples(name=None)
    )
    assert rows_read.value == 3 * 600


def test_short_series_are_not_split(spark):
    df = spark.range(100_000).selectExpr("id % 500 AS book", "id AS time")
    assert not Blocks.split(df, ["time"], ["book"]).is_split


def test_deepest_boundary_search_stays_under_jit_method_size_limit(spark, desk_dir):
    trades_df = tables.trades(spark, desk_dir).selectExpr(
        "*", "explode(sequence(1, 3)) AS copy"
    )
    with settings(
        spark,
        {
            MIN_BLOCK_ROWS.key: 1,
            MAX_BLOCK_ROWS.key: 1,
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        blocks = Blocks.split(trades_df, [*equity.TRADE_ORDER, "copy"], keep_ties=True)
        max_block_df = blocks.rows.selectExpr(f"max({BLOCK}) AS block")
        method_sizes = [
            int(size)
            for size in re.findall(
                r"maxMethodCodeSize:(\d+)", explain_plan(max_block_df, "codegen")
            )
        ]
        assert (
            2 ** single_row(max_block_df)["block"].bit_length() == blocks.count > 2**15
        )
    assert 0 < max(method_sizes) < 8000


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_quantiles_match_numpy(request, session):
    rng = np.random.default_rng(3)
    samples = {
        "smooth": rng.standard_t(2, 501),
        "tied": np.concatenate([np.full(300, -1.0), rng.integers(-4, 4, 161)]),
        "pair": np.array([1.0, 2.0]),
        None: np.array([5.0]),
    }
    books = [name for name, values in samples.items() for _ in values] + ["smooth"] * 2
    df = table(
        request.getfixturevalue(session),
        book=books,
        x=[*np.concatenate(list(samples.values())), None, np.nan],
    )
    probabilities = {
        f"p{percent}": Fraction(percent, 100) for percent in (0, 1, 10, 50, 100)
    }
    rows = quantiles(df, "x", probabilities, ["book"], sums=["x"]).collect()
    assert {row.book: row.value_count for row in rows} == {
        name: len(values) for name, values in samples.items()
    }
    for row in rows:
        for name, probability in probabilities.items():
            values = samples[row.book]
            cutoff = np.quantile(values, float(probability))
            tail = values[values <= cutoff + 1e-12]
            assert tuple(row[name]) == pytest.approx(
                (cutoff, tail.max(), len(tail), tail.sum())
            )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained, how):
    skewed_df = strained.range(0, 6000, 1, 4).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN id END AS key"
    )
    lookup_df = strained.range(0, 6000, 2).selectExpr(
        "id AS key", "string(id) AS label"
    )
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], how)
    assert "Broadcast" not in explain_plan(joined_df)
    assert sorted_tuples(joined_df) == sorted_tuples(
        skewed_df.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(strained, monkeypatch):
    monkeypatch.setattr("pipwise.plans.joins.cores", lambda spark: 16)
    skewed_df = strained.range(0, 30_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    with settings(strained, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookup(skewed_df, strained.range(30_000).toDF("key"), ["key"])
        partition_counts_df = (
            joined_df.selectExpr("key", "spark_partition_id() AS task")
            .filter("key = 0")
            .groupBy("task")
            .count()
        )
        assert max(count for _, count in sorted_tuples(partition_counts_df)) < 5000


def test_small_lookup_is_broadcast(spark):
    assert "BroadcastHashJoin" in explain_plan(
        join_lookup(spark.range(100), spark.range(10), ["id"])
    )


def test_group_joins_are_null_safe(spark):
    left_df = table(spark, key=["a", None], x=[1, 2])
    right_df = table(spark, key=[None, "b"], y=[3, 4])
    assert sorted_tuples(join_aggregates([left_df, right_df], ["key"])) == [
        ("a", 1, None),
        ("b", None, 4),
        (None, 2, 3),
    ]
    assert sorted_tuples(with_group_values(left_df, right_df, ["key"])) == [
        ("a", 1, None),
        (None, 2, 3),
    ]


@pytest.mark.parametrize(
    ("session", "newest", "crowd", "is_looked_up"),
    [
        ("spark", 170, 0, True),
        ("strained", 170, 0, False),
        ("spark", 10**12, 0, False),
        ("spark", 170, 70, False),
    ],
    ids=["few states", "no room to broadcast", "a far-off state", "a crowded slot"],
)
def test_as_of_join_matches_pandas(request, session, newest, crowd, is_looked_up):
    spark = request.getfixturevalue(session)
    rng = np.random.default_rng(5)
    events = pd.DataFrame(
        {
            "book": rng.choice(list("aaaabc"), 400),
            "time": np.sort(rng.integers(0, 400, 400)),
        }
    )
    valid_from = [10, 20, 30, *range(80, 80 + crowd), newest]
    states = pd.DataFrame(
        {
            "book": list("aba" + "b" * crowd + "a"),
            "since": valid_from,
            "price": rng.random(len(valid_from)),
        }
    )
    input_dfs = table(spark, **events), table(spark, **states)
    joined_df = as_of_join(
        *input_dfs, "time", "since", ["book"], slot=lambda time: f"{time} DIV 80"
    )
    expected = pd.merge_asof(
        events, states, left_on="time", right_on="since", by="book"
    ).fillna({"price": -1.0})
    assert sorted_tuples(joined_df.fillna(-1.0)) == sorted(
        zip(expected.book, expected.time, expected.price)
    )
    assert ("Union" not in explain_plan(joined_df)) == is_looked_up


def test_pair_performance_prunes_columns_and_pushes_down_filters(spark, desk_dir):
    plan = explain_plan(performance.pair_performance(tables.trades(spark, desk_dir)))
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert scanned_columns == [
        "pair_name",
        "direction",
        "entry_price",
        "exit_price",
        "position_size",
        "commission",
    ]
    assert "GreaterThan(exit_price,0.0)" in plan


def test_market_filters_are_pushed_down(spark, desk_dir):
    plan = explain_plan(market_queries.slice_market(spark, desk_dir))
    for predicate in (
        "In(pair_name",
        "GreaterThanOrEqual(bar_time",
        "GreaterThanOrEqual(exit_time",
    ):
        assert predicate in plan


def test_scenario_range_filters_are_pushed_down(spark, desk_dir):
    scenarios_df = tables.scenarios(spark, desk_dir)
    for result_df in (
        risk.slice_scenarios(scenarios_df, 5, 9),
        risk.scenario_kpis(scenarios_df, {"few": (5, 9)}),
    ):
        assert "GreaterThanOrEqual(scenario_id,5)" in explain_plan(result_df)


def test_daily_bars_and_type_violations_scan_once_without_sampling(
    spark, desk_dir, monkeypatch
):
    monkeypatch.delattr(Blocks, "split")
    for query in (market_queries.daily_price_bars, file_queries.type_violations):
        assert explain_plan(query(spark, desk_dir), "simple").count("FileScan") == 1


def test_extreme_trades_applies_partial_limit_before_shuffle(spark, desk_dir):
    assert "5, Partial" in explain_plan(
        performance.extreme_trades(tables.trades(spark, desk_dir), ["strategy_name"])
    )


def test_equity_curve_shuffles_trades_once(spark, desk_dir):
    curve_df = equity.running_equity(tables.trades(spark, desk_dir))
    curve_df.toArrow()
    final_plan = explain_plan(curve_df, "simple").partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1
    assert "ReusedExchange" in final_plan


def test_bar_deduplication_and_returns_share_one_shuffle(spark, desk_dir):
    assert (
        explain_plan(
            market.rolling_volatility(tables.load_valid_bars(spark, desk_dir)), "simple"
        ).count("Exchange")
        == 1
    )


def test_lookback_across_blocks_avoids_second_shuffle(strained):
    bars_df = make_df(
        strained, "price_bars", [make_bar(hour, 1 + hour % 7) for hour in range(200)]
    )
    volatility_df = market.rolling_volatility(bars_df, window=3)
    expected = (
        pd.Series([1 + hour % 7 for hour in range(200)]).pct_change().rolling(3).std()
    )
    actual = volatility_df.toArrow().sort_by("bar_time")["volatility_3"].to_numpy()
    assert actual == pytest.approx(expected.to_numpy(), nan_ok=True)
    assert "Exchange" not in explain_plan(volatility_df, "simple").partition("Union")[0]


@pytest.mark.parametrize("divisions", [selection.DIVISIONS, 8])
def test_select_percentiles_matches_full_sort(spark, monkeypatch, divisions):
    monkeypatch.setattr(selection, "DIVISIONS", divisions)
    rng = np.random.default_rng(4)
    samples = {
        "wide": rng.standard_t(2, 900) * 10.0 ** rng.integers(-300, 300, 900),
        "narrow": 150 + rng.random(900) * 1e-9,
        "tied": np.concatenate(
            [
                np.full(300, -1.001),
                np.zeros(100),
                -np.zeros(100),
                -1 - rng.random(400) / 500,
            ]
        ),
        "tiny": rng.integers(-40, 40, 900) * 5e-324,
    }
    df = table(
        spark, **{name: [*values, None, np.nan] for name, values in samples.items()}
    )
    probabilities = {
        f"p{percent}": Fraction(percent, 100) for percent in (0, 1, 50, 51, 100)
    }
    *results, null_result = selection.select_percentiles(
        df, [*samples, "NULL"], probabilities, [selection.VALUE]
    )
    assert null_result["p50"] == (0, None, None, 0, (None,))
    for values, percentiles in zip(samples.values(), results):
        for name, probability in probabilities.items():
            tail_max = np.sort(values)[int(899 * probability)]
            tail = values[values <= tail_max]
            percentile = percentiles[name]
            assert (percentile.count, percentile.last, percentile.rows) == (
                900,
                tail_max,
                len(tail),
            )
            expected = pytest.approx(
                (np.quantile(values, float(probability)), tail.sum()),
                rel=1e-12,
                abs=1e-323,
            )
            assert (percentile.cutoff, *percentile.sums) == expected


def test_equity_curve_is_written_in_order_without_extra_shuffle(
    strained, awkward_dir, tmp_path, monkeypatch
):
    trades_df = tables.trades(strained, awkward_dir)
    write_spy = Mock(wraps=write_table)
    monkeypatch.setattr("pipwise.sources.releases.write_table", write_spy)
    with publish(strained, str(tmp_path)) as release:
        write_equity_curve(release, trades_df)
    assert "rangepartitioning" not in explain_plan(write_spy.call_args.args[0])
    assert len(list(tmp_path.rglob("*.csv"))) > 2
    assert list(read_csv_folder(release.location(EQUITY_CURVE)).TradeNumber) == list(
        range(trades_df.count() + 1)
    )
