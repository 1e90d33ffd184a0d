"""Tests for queries on small synthetic datasets against hand-calculated results."""

from datetime import date, timedelta
from math import sqrt

import pytest

from pipwise.queries.catalog import all_queries
from pipwise.schemas import PRICES
from tests.helpers import sorted_tuples
from tests.made_up import (
    INF,
    NAN,
    START_TIME,
    make_bar,
    csv_text,
    make_delivered_file,
    make_scenario,
    make_trade,
    write_data_dir,
)

HOUR = 60
DAY = 24 * HOUR


@pytest.fixture
def given(spark, tmp_path):
    """`given(table=rows)` writes the input tables and returns a query runner that collects selected columns as sorted tuples."""

    def make_query_runner(**tables):
        data_dir = write_data_dir(tmp_path, **tables)

        def run_query(query_name, columns="", where="true"):
            rows = sorted_tuples(
                all_queries()[query_name](spark, data_dir).filter(where),
                *columns.split()
            )
            return [
                tuple(
                    pytest.approx(value) if isinstance(value, float) else value
                    for value in row
                )
                for row in rows
            ]

        return run_query

    return make_query_runner


def hours_after_start(hours):
    return START_TIME + timedelta(hours=hours)


def march_date(day):
    return date(2024, 3, day)


@pytest.fixture
def by_session(given):
    """Return a query runner where Night spans midnight, Early and Dawn open together, Never has zero length, and 09:00-22:00 has no session."""
    sessions = [("Night", 22, 3), ("Early", 2, 9), ("Dawn", 2, 5), ("Never", 12, 12)]
    pnl_by_exit_hour = {23: 10, 24: -4, 2: 20, 4: -14, 5: -30, 12: 8}
    return given(
        session_hours=[
            dict(zip(("session_name", "open_hour", "close_hour"), session))
            for session in sessions
        ],
        trade_log=[
            *(
                make_trade(hour, net_pnl, hour * HOUR + 59)
                for hour, net_pnl in pnl_by_exit_hour.items()
            ),
            make_trade(99, exit_time=None),
        ],
    )


def test_trade_is_tagged_with_most_recently_opened_session(by_session):
    assert by_session(
        "tag_sessions", "trade_id hour_of_day session_name is_overlap"
    ) == [
        (2, 2, "Dawn", True),
        (4, 4, "Dawn", True),
        (5, 5, "Early", False),
        (12, 12, None, False),
        (23, 23, "Night", False),
        (24, 0, "Night", False),
        (99, None, None, None),
    ]


def test_session_heatmap_includes_every_hour(by_session):
    rows = by_session("session_heatmap")
    assert [row[0] for row in rows] == list(range(24))
    assert (rows[0], rows[3]) == ((0, "Night", False, 1, -4), (3, "Dawn", True, 0, 0))
    assert (rows[9], rows[12]) == ((9, None, False, 0, 0), (12, None, False, 1, 8))


def test_sessions_with_equal_pnl_share_rank(by_session):
    rows = by_session(
        "session_performance",
        "net_rank session_name total_trades net_pnl_usd profit_factor",
    )
    assert rows == [
        (1, "Dawn", 2, 6, 20 / 14),
        (1, "Night", 2, 6, 2.5),
        (3, "Early", 1, -30, 0),
    ]


def test_overlap_vs_non_overlap_performance(by_session):
    rows = by_session(
        "overlap_performance",
        "is_overlap total_trades win_rate_pct net_pnl_usd worst_trade_usd",
    )
    assert rows == [(False, 4, 50, -16, -30), (True, 2, 50, 6, -14)]
    assert by_session("overlap_premium") == [(2, 4, 3, -4, 7, 175)]


def test_null_profile_counts_null_and_nan_but_not_empty_strings(given):
    run_query = given(
        trade_log=[
            make_trade(pnl=NAN),
            make_trade(pnl=None, strategy_name=""),
            make_trade(pnl=INF),
            make_trade(None),
        ]
    )
    assert run_query("null_profile", where="missing_cells > 0") == [
        ("trade_log", "(all)", 64, 3, 4.6875),
        ("trade_log", "pnl", 4, 2, 50),
        ("trade_log", "trade_id", 4, 1, 25),
    ]
    assert run_query("null_profile", "cells missing_pct", "column_name = 'volume'") == [
        (0, None)
    ]


def test_summary_statistics_use_finite_values(given):
    run_query = given(
        price_bars=[
            make_bar(volume=volume) for volume in (1.0, 2.0, 4.0, 9.0, INF, NAN, None)
        ]
    )
    expected = ("price_bars", "volume", 4, 4, sqrt(38 / 3), 1, 1.75, 3, 5.25, 9)
    assert run_query("summary_statistics", where="column_name = 'volume'") == [expected]


def test_duplicate_keys_distinguishes_exact_duplicates_from_versions(given):
    run_query = given(
        trade_log=[
            make_trade(1, pnl=NAN),
            make_trade(1, pnl=None),
            make_trade(2),
            make_trade(2),
            make_trade(2, minute=HOUR),
            make_trade(3),
        ]
    )
    assert run_query("duplicate_keys") == [
        (1, 2, 1, 1, hours_after_start(0), hours_after_start(0)),
        (2, 3, 2, 2, hours_after_start(0), hours_after_start(1)),
    ]


def test_missing_prices_pass_range_check(given):
    run_query = given(
        trade_log=[
            make_trade(entry_price=price, exit_price=NAN)
            for price in (0.0, -0.0, -INF, INF, None)
        ]
    )
    assert run_query("range_violations") == [
        ("entry_price", 3, 2, 1, 1, "FAILED"),
        ("exit_price", 0, 0, 0, 5, "PASSED"),
        ("position_size", 0, 0, 0, 0, "PASSED"),
    ]


def test_source_file_quality_checks(given):
    bars = [
        make_bar(),
        make_bar(),
        make_bar(volume="NA"),
        make_bar(volume=None),
        make_bar(volume="3k", bar_time="2024-02-30"),
    ]
    files = [
        make_delivered_file(1, csv_text(PRICES, bars), "prices"),
        make_delivered_file(2, "Volume,x\nbad\n", "prices"),
    ]
    run_query = given(source_files=[*files, make_delivered_file(3, None)])
    assert run_query(
        "quality_summary",
        "file_id row_count column_count missing_values duplicate_rows validation_status",
    ) == [
        (1, 5, 7, 2, 2, "PASSED"),
        (2, 1, 2, 1, 0, "FAILED"),
        (3, 0, 0, 0, 0, "FAILED"),
    ]
    violations = run_query("type_violations")
    assert (len(violations), violations[-1]) == (
        21,
        ("trades", "PositionSize", 0, 0, 0, "PASSED"),
    )
    assert [row[1:5] for row in violations if row[5] == "FAILED"] == [
        ("DateTime", 5, 0, 1),
        ("Volume", 5, 2, 1),
    ]


def test_booked_pnl_audit_detects_incorrectly_scaled_pair(given):
    jpy_fields = {
        "pair_name": "USD/JPY",
        "entry_price": 150.0,
        "exit_price": 151.0,
        "position_size": 100.0,
    }
    trades = [
        make_trade(pnl=1000.0, **jpy_fields),
        make_trade(pnl=-100.0, direction="SHORT", **jpy_fields),
        make_trade(pnl=NAN, **jpy_fields),
        make_trade(),
    ]
    assert given(trade_log=trades)("booked_pnl_audit") == [
        ("EUR/USD", 1, 0, 0, 0, None),
        ("USD/JPY", 2, 1, 900, 0, 5.5),
    ]


def test_holding_times_are_checked_against_entry_and_exit(given):
    trades = [
        make_trade(entry_time=hours_after_start(-12), holding_days=0.5),
        make_trade(entry_time=hours_after_start(-48), holding_days=1.0),
    ]
    trades += [make_trade(entry_time=hours_after_start(1)), make_trade(exit_time=None)]
    assert given(trade_log=trades)("holding_time_audit") == [
        ("EUR/USD", 4, 1, 1, 1, 1.25, 2)
    ]


def test_net_pnl_bars_rank_ascending_and_treat_zero_as_gain(given):
    trades = [
        make_trade(net=5),
        make_trade(net=-5, strategy_name="Bold"),
        make_trade(net=-1, pair_name="GBP/USD", strategy_name=None),
    ]
    assert given(trade_log=trades)("net_pnl_bars") == [
        ("pair", "EUR/USD", 2, 0, True),
        ("pair", "GBP/USD", 1, -1, False),
        ("strategy", "Bold", 1, -5, False),
        ("strategy", "Steady", 2, 5, True),
    ]


def test_null_signal_trade_counts_only_in_all_signals_rollup(given):
    run_query = given(
        trade_log=[
            make_trade(net=6),
            make_trade(net=-2, minute=30 * DAY),
            make_trade(net=-1, signal_type=None),
        ]
    )
    assert run_query(
        "performance_cube",
        "signal_type exit_month total_trades profit_factor",
        "pair_name IS NULL",
    ) == [
        ("BUY", march_date(1), 1, INF),
        ("BUY", date(2024, 4, 1), 1, 0),
        ("BUY", None, 2, 3),
        (None, march_date(1), 2, 6),
        (None, date(2024, 4, 1), 1, 0),
        (None, None, 3, 2),
    ]


def test_rolling_window_drops_trades_after_30_days(given):
    run_query = given(
        trade_log=[
            make_trade(net=8),
            make_trade(net=-2, minute=29 * DAY),
            make_trade(net=1, minute=30 * DAY),
        ]
    )
    rows = run_query("rolling_strategy_performance")
    assert [row[2:] for row in rows] == [
        (1, 100, 8, INF),
        (2, 50, 6, 4),
        (2, 50, -1, 0.5),
    ]


@pytest.fixture
def three_days(given):
    """Return a query runner for daily net PnLs of 6, -9 and 12, with a one-day gap before the last."""
    return given(
        trade_log=[
            make_trade(net=net_pnl, minute=day * DAY)
            for day, net_pnl in [(0, 10), (0, -4), (1, -9), (3, 12)]
        ]
    )


def test_daily_equity_forward_fills_days_without_trades(three_days):
    assert [row[1:] for row in three_days("daily_equity")] == [
        (march_date(10), 2, 6, 6, 6, 0),
        (march_date(11), 1, -9, -3, 6, -9),
        (march_date(12), 0, 0, -3, 6, -9),
        (march_date(13), 1, 12, 9, 9, 0),
    ]


def test_var_and_risk_adjusted_returns_use_realized_daily_pnl(three_days):
    assert three_days("strategy_historical_var") == [
        ("Steady", 3, 3, sqrt(117), -9, 7.5, 9, 8.7, 9)
    ]
    assert three_days("risk_adjusted_returns") == [
        ("Steady", 3, 9, 3 / sqrt(117), 3 / sqrt(27), 9, 1)
    ]


def test_var_backtest_flags_losses_exceeding_trailing_20_day_var(given):
    net_pnls = [-30, -10, *[5] * 18, -11, -10.06]
    run_query = given(
        trade_log=[
            make_trade(net=net_pnl, minute=day * DAY)
            for day, net_pnl in enumerate(net_pnls)
        ]
    )
    assert [row[1:] for row in run_query("var_backtest")] == [
        (march_date(30), -11, 11, False),
        (march_date(31), -10.06, 10.05, True),
    ]


def test_daily_bars_use_latest_version_of_hourly_bars(given):
    bars = [
        make_bar(0, 9),
        make_bar(0, 2, received_at=hours_after_start(50)),
        make_bar(5, 1),
        make_bar(5, 1),
        make_bar(23, 3),
        make_bar(24, 7, volume=None),
    ]
    assert given(price_bars=bars)("daily_price_bars") == [
        (1, "EUR/USD", march_date(10), 1.999, 3.002, 0.998, 3, 300, 3)
    ]


def test_price_gaps_spanning_saturday_are_flagged(given):
    run_query = given(price_bars=[make_bar(hour) for hour in (-27, 22, 23, 23, 24.5)])
    assert [row[2:] for row in run_query("price_gaps")] == [
        (hours_after_start(-27), hours_after_start(22), 49, True),
        (hours_after_start(23), hours_after_start(24.5), 1.5, False),
    ]


def test_bars_with_multiple_violations_are_counted_once(given):
    bars = [
        make_bar(),
        make_bar(close_price=0.0),
        make_bar(high_price=1.0),
        make_bar(volume=-1.0),
        make_bar(feed_id=2),
    ]
    expected = [(1, 4, 1, 1, 2, 1, 1, 3, "WARNING"), (2, 1, 0, 0, 0, 0, 0, 0, "PASSED")]
    assert given(price_bars=bars)("bar_violations") == expected


def test_feed_divergence_requires_three_quotes_per_hour(given):
    bars = [
        make_bar(0, close, feed_id=feed_id)
        for feed_id, close in enumerate([0.999, 1, 1.02])
    ] + [make_bar(1, 5), make_bar(1, 9)]
    divergences = given(price_bars=bars)(
        "feed_divergence", "feed_id compared_bars largest_gap_bps outliers"
    )
    assert divergences == [(0, 1, 10, 0), (1, 1, 0, 0), (2, 1, 200, 1)]


def test_hourly_exposure_includes_entry_time_and_excludes_exit_time(given):
    def make_position(trade_id, entry_hour, exit_hour, size, **overrides):
        return make_trade(
            trade_id,
            entry_time=hours_after_start(entry_hour),
            exit_time=exit_hour and hours_after_start(exit_hour),
            position_size=size,
            **overrides
        )

    trades = [
        make_position(1, 0, 2, 8.0),
        make_position(2, 0.5, 1.1, 4.0, direction="SHORT"),
        make_position(3, 0.1, 0.9, 1e9),
        make_position(4, 2, 1, 1e9),
    ]
    trades += [
        make_position(5, 3.5, None, 16.0, is_open=True, logged_at=hours_after_start(5)),
        make_position(1, 0, None, 1e9, is_open=True),
    ]
    assert [row[1:] for row in given(trade_log=trades)("hourly_exposure")] == [
        (hours_after_start(0), 1, 10, 0, 10),
        (hours_after_start(1), 2, 10, 5, 5),
        (hours_after_start(4), 1, 20, 0, 20),
        (hours_after_start(5), 1, 20, 0, 20),
    ]


def test_pair_return_correlation_uses_only_overlapping_hours(given):
    closes_by_pair = {
        "A": {0: 1, 1: 2, 2: 1, 4: 9},
        "B": {0: 2, 0.5: 7, 1: 1, 2: 3, 3: 3, 4: 1},
        "C": {0: 1, 1: 2, 2: 4},
    }
    bars = [
        make_bar(hour, close, pair_name=pair)
        for pair, series in closes_by_pair.items()
        for hour, close in series.items()
    ]
    expected = [(1, "A", "B", 2, -1), (1, "A", "C", 2, None), (1, "B", "C", 2, None)]
    assert given(price_bars=bars)("pair_return_correlation") == expected


def test_middle_half_id_bounds_account_for_invalid_scenarios(given):
    rows = [
        *(make_scenario(scenario_id) for scenario_id in (1, 2, 3, 3, 8, 9, None)),
        make_scenario(10, vol_shock=None),
    ]
    assert given(risk_scenarios=rows)("slice_scenarios", "scenario_id") == [
        (3,),
        (3,),
        (8,),
    ]


def test_tail_includes_all_scenarios_at_or_below_per_run_cutoff(given):
    pnls_by_run = {1: [-100, -60, -20, *range(28)], 2: [5, 5], 3: [-7, NAN]}
    run_query = given(
        risk_scenarios=[
            make_scenario(None, pnl, run_id=run_id)
            for run_id, pnls in pnls_by_run.items()
            for pnl in pnls
        ]
    )
    assert run_query(
        "tail_scenarios", "run_id portfolio_pnl cutoff_usd in_worst_1pct"
    ) == [
        (1, -100, -40, True),
        (1, -60, -40, False),
        (2, 5, 5, True),
        (2, 5, 5, True),
        (3, -7, -7, True),
    ]


def test_current_price_uses_latest_version_of_most_recent_bar(given):
    restated_bars = [
        make_bar(2, close, received_at=hours_after_start(9)) for close in (2, 3)
    ]
    run_query = given(
        price_bars=[
            make_bar(1, 9),
            make_bar(2, 6),
            *restated_bars,
            make_bar(3, NAN),
            make_bar(0, 0, pair_name="eur/usd"),
        ]
    )
    assert run_query("price_kpis") == [
        ("EUR/USD", 4, hours_after_start(2), 3, 9.002, 1.998, 5),
        ("eur/usd", 1, hours_after_start(0), 0, 0.002, -0.002, 0),
    ]


def test_market_data_filter_includes_entire_end_date(given):
    last_hour = 18 * 24 + 23
    run_query = given(
        price_bars=[
            make_bar(0, 1),
            make_bar(5, 2, feed_id=2),
            make_bar(last_hour + 1),
            make_bar(0, pair_name="GBP/USD"),
        ],
        trade_log=[
            make_trade(1, 4, last_hour * HOUR + 59),
            make_trade(2, -1, last_hour * HOUR),
            make_trade(3, 9, 19 * DAY),
        ],
    )
    assert run_query("slice_market") == [
        ("EUR/USD", march_date(10), 2, 2.002, 0.998, 1.5, 0, 0),
        ("EUR/USD", march_date(28), 0, None, None, None, 2, 3),
    ]


@pytest.fixture
def by_signal(given):
    pnls_by_group = {
        ("A", "STRONG_BUY"): [30, -10, 0],
        ("B", "STRONG_SELL"): [20.001],
        ("C", "STRONG_BUY"): [-5],
        ("C", "BUY"): [500],
        ("C", None): [1],
        (None, "STRONG_BUY"): [2],
    }
    group_fields = (
        {"strategy_name": strategy, "signal_type": signal}
        for strategy, signal in pnls_by_group
    )
    return given(
        trade_log=[
            make_trade(1, net_pnl, **fields)
            for fields, net_pnls in zip(group_fields, pnls_by_group.values())
            for net_pnl in net_pnls
        ]
    )


def test_strategies_are_ranked_by_strong_signal_pnl_rounded_to_cents(by_signal):
    assert by_signal(
        "strategy_comparison",
        "net_rank strategy_name total_trades net_pnl_usd profit_factor",
    ) == [
        (1, "A", 3, 20, 3),
        (1, "B", 1, 20.001, INF),
        (3, "C", 1, -5, 0),
    ]


def test_signal_performance_groups_by_strategy_and_signal(by_signal):
    assert by_signal("signal_performance") == [
        ("A", "STRONG_BUY", 3, 1, 1, 100 / 3, 0, -20, 20, 20 / 3, 30, -10, 3),
        (
            "B",
            "STRONG_SELL",
            1,
            1,
            0,
            100,
            0,
            -20.001,
            20.001,
            20.001,
            20.001,
            20.001,
            INF,
        ),
        ("C", "BUY", 1, 1, 0, 100, 0, -500, 500, 500, 500, 500, INF),
        ("C", "STRONG_BUY", 1, 0, 1, 0, 0, 5, -5, -5, -5, -5, 0),
    ]


def test_signal_and_strategy_distributions_include_null_group(by_signal):
    expected_signals = [
        ("BUY", 1, 12.5),
        ("STRONG_BUY", 5, 62.5),
        ("STRONG_SELL", 1, 12.5),
        (None, 1, 12.5),
    ]
    assert by_signal("signal_distribution") == expected_signals
    assert by_signal("strategy_distribution") == [
        ("A", 3, 37.5),
        ("B", 1, 12.5),
        ("C", 3, 37.5),
        (None, 1, 12.5),
    ]


def test_volatility_bins_include_left_edge_and_maximum(given):
    points = [(0, 10), (0.25, -30), (0.5, 7), (9.5, 1), (10, 5)]
    bins = given(
        risk_scenarios=[make_scenario(1, pnl, (0, shock, 0)) for shock, pnl in points]
    )("risk_return")
    assert bins[:3] == [
        (1, 0, 0.5, 2, -10, -30, 10),
        (2, 0.5, 1, 1, 7, 7, 7),
        (3, 1, 1.5, 0, None, None, None),
    ]
    assert bins[19:] == [(20, 9.5, 10, 2, 3, 1, 5)]


def test_trade_is_marked_to_market_while_open_and_realized_on_exit(given):
    jpy_fields = {
        "pair_name": "USD/JPY",
        "entry_price": 100.0,
        "position_size": 1000.0,
        "commission": 1.0,
    }
    open_short_fields = {
        "exit_time": None,
        "exit_price": None,
        "is_open": True,
        "direction": "SHORT",
    }
    close_by_hour = {-9: 1, 3: 7, 9: 125, 30: 80, 80: 250}
    run_query = given(
        trade_log=[
            make_trade(
                1,
                **jpy_fields,
                entry_time=hours_after_start(1),
                exit_time=hours_after_start(50),
                exit_price=200.0
            ),
            make_trade(
                1, **jpy_fields, **open_short_fields, entry_time=hours_after_start(1)
            ),
            make_trade(
                2, **jpy_fields, **open_short_fields, entry_time=hours_after_start(25)
            ),
            make_trade(
                3,
                **jpy_fields,
                entry_time=hours_after_start(73),
                exit_time=hours_after_start(0),
                exit_price=50.0
            ),
        ],
        price_bars=[
            make_bar(hour, close, pair_name="USD/JPY")
            for hour, close in close_by_hour.items()
        ],
    )
    columns = "mark_date mark_price open_trades realized_usd unrealized_usd equity_usd"
    assert run_query("daily_mark_to_market_job", columns) == [
        (march_date(10), 125, 1, 0, 199, 199),
        (march_date(11), 80, 2, 0, -2, -2),
        (march_date(13), 250, 1, 499 - 1001, -601, -1103),
    ]
