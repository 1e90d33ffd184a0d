"""Streaming aggregates for live dashboards, with one state row per key and the same measures as the batch tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pipwise.functions.measures import scenario_measures, select_trade_measures
from pipwise.functions.regression import LinearFit
from pipwise.functions.sql import aggregate, extend
from pipwise.functions.times import truncate_to_hour
from pipwise.operators import market
from pipwise.operators.normalization import price_trades
from pipwise.operators.performance import group_performance
from pipwise.operators.screening import screen_scenarios, filter_valid_bars
from pipwise.operators.sessions import tag_sessions, time_dimension
from pipwise.runtime import checkpoint
from pipwise.schemas import NET, PORTFOLIO
from pipwise.streaming.sinks import LiveJob, start_upsert_sink


def strategy_performance(
    log: DataFrame, folder: str, every: str | None = None
) -> LiveJob:
    """Maintain performance metrics for each strategy."""
    performance_df = group_performance(price_trades(log), ["strategy_name"])
    return start_upsert_sink(performance_df, ["strategy_name"], folder, every)


def hourly_pnl(
    log: DataFrame, sessions: DataFrame, folder: str, every: str | None = None
) -> LiveJob:
    """Maintain trade count, wins and net P&L per pair and exit hour, tagged by session. Windows never expire."""
    keys = ["window_start", "pair_name"]
    measures = select_trade_measures(trades="total_trades") | select_trade_measures(
        "winning_trades", NET
    )
    exits_df = extend(
        price_trades(log).filter("exit_time IS NOT NULL"),
        {"window_start": truncate_to_hour("exit_time")},
    )
    hourly_df = tag_sessions(
        aggregate(exits_df, keys, measures),
        checkpoint(time_dimension(sessions)),
        "window_start",
    )
    output_df = hourly_df.select(*keys, "session_name", "is_overlap", *measures)
    return start_upsert_sink(output_df, keys, folder, every)


def price_kpis(bars: DataFrame, folder: str, every: str | None = None) -> LiveJob:
    """Maintain current, high, low and average prices per feed and pair. Late bars never replace the current price."""
    kpis_df = market.price_kpis(filter_valid_bars(bars), market.SERIES_KEYS)
    return start_upsert_sink(kpis_df, market.SERIES_KEYS, folder, every)


def scenario_risk(
    scenarios: DataFrame, folder: str, every: str | None = None
) -> LiveJob:
    """Maintain each risk run's P&L statistics and its sensitivity to a 1% parallel shift."""
    measures = scenario_measures(PORTFOLIO)
    measures["shift_sensitivity_usd"] = LinearFit.of(
        "parallel_shift", PORTFOLIO
    ).sensitivity()
    risk_df = aggregate(screen_scenarios(scenarios).accepted, ["run_id"], measures)
    return start_upsert_sink(risk_df, ["run_id"], folder, every)
