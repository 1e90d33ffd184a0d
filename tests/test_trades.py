"""Tests for trade normalization, performance and equity against hand-calculated results."""

from datetime import datetime, timedelta

import pytest

from pipwise.errors import InvalidDataError
from pipwise.operators import distributions, equity, market, performance, quality
from pipwise.operators.normalization import (
    normalization_totals,
    normalize_trades,
    price_trades,
)
from pipwise.operators.screening import screen_trades
from tests.helpers import single_row, explain_plan, sorted_tuples
from tests.made_up import INF, NAN, START_TIME, make_df, make_trade


def make_trade_log(spark, *rows):
    return make_df(spark, "trade_log", rows)


def make_priced_trades(spark, *net_pnls):
    return price_trades(
        make_trade_log(
            spark,
            *(make_trade(i, net_pnl, minute=i) for i, net_pnl in enumerate(net_pnls)),
        )
    )


@pytest.mark.parametrize(
    ("pair", "direction", "entry", "exit_price", "pips", "quote", "net"),
    [
        ("EUR/USD", "LONG", 1.10, 1.101, 10, 100, 93),
        (" eur/usd\t", "short\u3000", 1.10, 1.101, -10, -100, -107),
        ("USD/JPY", "SHORT", 150.5, 150.0, 50, 50_000, 50_000 / 150 - 7),
        ("USD/INR", "LONG", 79.99, 80.0, 100, 1000, 5.5),
    ],
)
def test_pnl_is_recomputed_from_prices(
    spark, pair, direction, entry, exit_price, pips, quote, net
):
    row = make_trade(
        pair_name=pair,
        direction=direction,
        entry_price=entry,
        exit_price=exit_price,
        commission=7.0,
        pnl=1e9,
    )
    actual = single_row(normalize_trades(make_trade_log(spark, row)))
    assert [actual["corrected_pnl_pips"], actual["gross_pnl_quote"]] == pytest.approx(
        [pips, quote]
    )
    assert actual["net_pnl_usd"] == pytest.approx(net)
    assert (actual["pair_name"], actual["original_pnl"], actual["pnl_unit"]) == (
        pair.strip().upper(),
        1e9,
        "USD",
    )


def test_normalization_avoids_shuffle_and_preserves_extra_columns(spark):
    normalized_df = normalize_trades(
        make_trade_log(spark, make_trade()).selectExpr("*", "'north' AS `desk.name`")
    )
    assert single_row(normalized_df)["desk.name"] == "north"
    assert "Exchange" not in explain_plan(normalized_df)


def test_pre_epoch_and_dst_gap_timestamps_are_truncated_to_seconds(spark):
    timestamps = [
        datetime(1960, 1, 1, 0, 0, 1, 999999),
        datetime(2024, 3, 10, 2, 30, 0, 500000),
    ]
    normalized_df = normalize_trades(
        make_trade_log(spark, *(make_trade(exit_time=ts) for ts in timestamps))
    )
    assert sorted_tuples(normalized_df, "exit_time") == [
        (ts.replace(microsecond=0),) for ts in timestamps
    ]


def test_pair_allowlist_accepts_usd_pairs_and_rejects_cross_pairs(spark):
    usd_chf_df = make_trade_log(
        spark,
        make_trade(
            pair_name="usd/chf", entry_price=0.75, exit_price=1.0, commission=0.0
        ),
    )
    assert price_trades(usd_chf_df).isEmpty()
    assert single_row(price_trades(usd_chf_df, ["USD/CHF"]))["net_pnl_usd"] == 25_000
    with pytest.raises(ValueError, match="EUR/GBP"):
        price_trades(usd_chf_df, ["EUR/GBP"])


def test_rejected_trade_lists_all_failed_columns(spark):
    result = screen_trades(
        make_trade_log(
            spark,
            make_trade(1),
            make_trade(2, pair_name=None, exit_price=INF, commission=NAN),
        )
    )
    assert sorted_tuples(result.rejected, "trade_id", "failed_columns") == [
        (2, "pair_name,exit_price,commission")
    ]
    assert sorted_tuples(result.accepted, "trade_id") == [(1,)]
    with pytest.raises(InvalidDataError, match="exit_price"):
        result.require_clean()


def test_domain_violations_use_full_unicode_uppercasing(spark):
    violations_df = quality.domain_violations(
        make_trade_log(spark, make_trade(direction=" stra\u00dfe"))
    )
    assert sorted_tuples(violations_df) == [("direction", "STRASSE", 1)]


def test_rows_with_nulls_in_different_columns_are_not_duplicates(spark):
    rows = [
        make_trade(pnl=None, pnl_pips=1.0),
        make_trade(pnl=NAN, pnl_pips=1.0),
        make_trade(pnl=1.0, pnl_pips=None),
    ]
    profile = single_row(quality.table_profile(make_trade_log(spark, *rows)))
    assert profile == {
        "row_count": 3,
        "column_count": 16,
        "missing_values": 3,
        "duplicate_rows": 1,
    }


def test_trade_ids_do_not_collide_at_64_bit_word_boundaries(spark):
    trade_ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 2**63 - 1, None]
    open_trades = [make_trade(trade_id, is_open=True) for trade_id in trade_ids]
    trades_df = make_trade_log(
        spark, *open_trades, *(make_trade(trade_id) for trade_id in (-1, 63, 2, None))
    )
    assert sorted_tuples(
        normalization_totals(price_trades(trades_df)),
        "rows_processed",
        "duplicate_trade_ids",
    ) == [(14, 3)]
    assert sorted_tuples(market.open_trades(trades_df), "trade_id") == [
        (key,) for key in trade_ids if key not in (-1, 63)
    ]


def test_breakeven_counts_as_trade_but_not_win_or_loss(spark):
    summary = single_row(
        performance.performance_summary(make_priced_trades(spark, 10, 0, -5, 1))
    )
    assert list(summary.values()) == [
        4,
        2,
        1,
        1,
        50,
        0,
        -6,
        6,
        1.5,
        0.5,
        10,
        -5,
        11,
        5,
        2.2,
        5,
    ]


@pytest.mark.parametrize(
    ("nets", "factor"), [((1, 2), INF), ((0, 0), INF), ((), INF), ((-1, -2), 0)]
)
def test_profit_factor_without_wins_or_losses(spark, nets, factor):
    assert (
        single_row(performance.profit_factor(make_priced_trades(spark, *nets)))[
            "profit_factor"
        ]
        == factor
    )


def test_equity_curve(spark):
    assert sorted_tuples(
        equity.equity_curve(make_priced_trades(spark, 10, -30, 5, 40, -10))
    ) == [
        (0, 0, 0, 0),
        (1, 10, 10, 0),
        (2, -20, 10, -30),
        (3, -15, 10, -25),
        (4, 25, 25, 0),
        (5, 15, 25, -10),
    ]


def test_initial_losses_count_as_drawdown(spark):
    assert sorted_tuples(equity.max_drawdown(make_priced_trades(spark, -5, -5))) == [
        (2, -10, 0, 10)
    ]


def test_exact_recovery_to_peak_ends_drawdown_episode(spark):
    episodes_df = equity.drawdown_episodes(
        make_priced_trades(spark, -0.1, -0.2, 0.3, 5, -2, 0, 1)
    )
    assert sorted_tuples(episodes_df) == [(0, 2, 3, 2, 30), (4, 5, None, 3, 200)]


def test_trades_are_ordered_by_exit_second_then_id_nulls_last(spark):
    late = START_TIME + timedelta(milliseconds=900)
    early = START_TIME + timedelta(milliseconds=100)
    rows = [
        make_trade(1, exit_time=None),
        make_trade(None, exit_time=early),
        make_trade(3, exit_time=early),
        make_trade(2, exit_time=late),
    ]
    ordered_df = equity.order_trades(price_trades(make_trade_log(spark, *rows)))
    assert sorted_tuples(ordered_df, "trade_number", "trade_id") == [
        (1, 2),
        (2, 3),
        (3, None),
        (4, 1),
    ]


@pytest.mark.parametrize(
    ("nets", "bins", "counts"), [((0, 5, 10), 2, [1, 2]), ((1, 1), 4, [0, 0, 2, 0])]
)
def test_histogram_bins_include_left_edge_and_maximum(spark, nets, bins, counts):
    histogram_df = distributions.pnl_histogram(make_priced_trades(spark, *nets), bins)
    assert sorted_tuples(histogram_df, "bin_number", "trades") == list(
        enumerate(counts, start=1)
    )
