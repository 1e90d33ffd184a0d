"""Streaming jobs run on a replay of a stored table. Each returns its output table once all input is processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pipwise.runtime import scratch_folder
from pipwise.schemas import NET, USD_AMOUNTS
from pipwise.sources import tables
from pipwise.streaming import alerts, boards, drawdowns, feeds, trade_files, trades
from pipwise.streaming.sinks import LiveJob


def _backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: Callable[..., LiveJob],
    order: str | None = None,
    **inputs,
) -> DataFrame:
    folder = scratch_folder(spark, job.__name__)
    return job(
        feeds.replay(spark, data_dir, table, f"{folder}/landing", order=order),
        folder=folder,
        **inputs,
    ).result()


def stream_trade_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest trade files as a stream and return the ingestion log of loaded, failed and resent files."""
    ingestion_log = _backfill(spark, data_dir, "source_files", trade_files.ingest)
    return ingestion_log.select(
        "file_id", "file_name", "status", "loaded_trades", "rejected_records", NET
    )


def stream_normalize_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize trades to USD as they are logged."""
    table = _backfill(spark, data_dir, "trade_log", trades.normalize)
    return table.select(
        "trade_id",
        "pair_name",
        "strategy_name",
        "direction",
        "exit_time",
        "logged_at",
        *USD_AMOUNTS,
    )


def stream_latest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each trade in the stream."""
    return _backfill(spark, data_dir, "trade_log", trades.keep_latest)


def stream_strategy_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute performance metrics per strategy from the trade stream."""
    return _backfill(spark, data_dir, "trade_log", boards.strategy_performance)


def stream_hourly_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly net PnL per pair from the trade stream, tagged with the trading session."""
    sessions = tables.load(spark, data_dir, "session_hours")
    return _backfill(spark, data_dir, "trade_log", boards.hourly_pnl, sessions=sessions)


def stream_drawdown_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each strategy's equity, running peak and drawdown, correcting for late-arriving trades."""
    return _backfill(spark, data_dir, "trade_log", drawdowns.monitor)


def stream_loss_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a strategy's loss for a trading day first exceeds 1,000 USD."""
    return _backfill(
        spark, data_dir, "trade_log", alerts.loss_alerts, order="logged_at"
    )


def stream_price_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price KPIs per feed and pair from the price bar stream."""
    return _backfill(spark, data_dir, "price_bars", boards.price_kpis)


def stream_scenario_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each risk run's statistics and dominant factor sensitivity as its scenarios arrive."""
    return _backfill(spark, data_dir, "risk_scenarios", boards.scenario_risk)
