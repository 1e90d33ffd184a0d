"""End-to-end jobs over a data directory. Each writes to a new path in shared storage and returns its main result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pipwise.jobs import (
    analysis,
    audit,
    corrections,
    daily_profit,
    dashboard,
    extra_columns,
    mark_to_market,
    normalize,
    open_book,
    performance,
    restatement,
    risk,
    trade_files,
)
from pipwise.jobs.arrivals import compute_batch_end_times
from pipwise.jobs.common import Inputs
from pipwise.operators import reporting
from pipwise.operators.normalization import normalize_trades
from pipwise.operators.versions import drop_cancelled_trades
from pipwise.runtime import scratch_folder, ensure_parallelism
from pipwise.schemas import MINIMAL_TRADES, NORMALIZED_TRADES, USD_AMOUNTS
from pipwise.sources import csv_tables, tables


def source_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the three sources and return their data quality summary."""
    return audit.run(
        spark, Inputs.in_folder(data_dir), scratch_folder(spark, "audit")
    ).tables["source_quality"]


def normalize_trades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the trade log normalized to USD."""
    release = normalize.run(
        spark,
        tables.location(data_dir, "trade_log"),
        scratch_folder(spark, "normalize"),
    )
    return release.tables[normalize.NORMALIZED_LOG]


def normalize_minimal_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish USD-normalized trades from all source files that have the eleven required columns."""
    files = tables.load(spark, data_dir, "source_files")
    trades = normalize.run_on_delivery(
        spark, files, scratch_folder(spark, "minimal")
    ).tables[normalize.NORMALIZED_LOG]
    cols = (
        name
        for name in MINIMAL_TRADES.types
        if name not in ("pnl", "pnl_pips", "commission")
    )
    return trades.select(
        "file_id",
        *cols,
        "original_pnl",
        "original_pnl_pips",
        "corrected_pnl_pips",
        *USD_AMOUNTS,
    )


def extra_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish USD-normalized trades with their extra source columns, and return PnL grouped by each extra column."""
    files = tables.load(spark, data_dir, "source_files")
    return extra_columns.run(
        spark, files, scratch_folder(spark, "extra-columns")
    ).tables[extra_columns.PROFIT_TABLE]


def rejected_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the trades rejected by normalization, and return them with the columns that failed validation."""
    release = normalize.quarantine(
        spark,
        tables.location(data_dir, "trade_log"),
        scratch_folder(spark, "quarantine"),
    )
    rejected = release.tables[normalize.QUARANTINE_TABLE]
    return rejected.select(
        "trade_id", "pair_name", "direction", "is_open", "logged_at", "failed_columns"
    )


def _export_normalized_csv(spark: SparkSession, data_dir: str) -> str:
    """Write the normalized columns required by the performance job as CSV, and return the output path."""
    output_path = scratch_folder(spark, "normalized")
    normalized = normalize_trades(tables.load(spark, data_dir, "trade_log"))
    csv_tables.write_table(
        ensure_parallelism(normalized.select(*NORMALIZED_TRADES.types)), output_path
    )
    return output_path


def normalized_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the normalized trades as CSV and read them back as the downstream job would."""
    return csv_tables.read_normalized(spark, _export_normalized_csv(spark, data_dir))


def trade_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the performance tables from a freshly written normalized log, and return the summary."""
    release = performance.run(
        spark,
        _export_normalized_csv(spark, data_dir),
        scratch_folder(spark, "performance"),
    )
    return release.tables["performance_summary"]


def scenario_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the risk tables and return the twelve portfolio metrics."""
    release = risk.run(
        spark,
        tables.location(data_dir, "risk_scenarios"),
        scratch_folder(spark, "risk"),
    )
    return release.tables["risk_metrics"]


def slice_scenarios(
    spark: SparkSession, data_dir: str, ids: Sequence[int] | None = None
) -> DataFrame:
    """Publish and return the scenarios in an ID range (the middle half by default), with their KPIs."""
    source_path = tables.location(data_dir, "risk_scenarios")
    return risk.run_on_range(
        spark, source_path, scratch_folder(spark, "range"), ids
    ).tables["scenarios"]


def open_book_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the value at risk of open positions, by historical simulation over all hourly price moves."""
    log, bars = (
        tables.load(spark, data_dir, table) for table in ("trade_log", "price_bars")
    )
    return open_book.run(log, bars, scratch_folder(spark, "open-book")).tables[
        open_book.RISK_TABLE
    ]


def daily_mark_to_market_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return realized and unrealized PnL per strategy and pair, marked to each day's closing price."""
    log, bars = (
        tables.load(spark, data_dir, table) for table in ("trade_log", "price_bars")
    )
    return mark_to_market.run(
        log, bars, scratch_folder(spark, "mark-to-market")
    ).tables[mark_to_market.VALUATION_TABLE]


def profit_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return PnL per strategy, pair and month, before and after corrections."""
    log, corrections_df = (
        tables.load(spark, data_dir, table)
        for table in ("trade_log", "trade_corrections")
    )
    return restatement.run(
        log, corrections_df, scratch_folder(spark, "restatement")
    ).tables[restatement.RESTATED_PROFIT]


def full_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four stages and return control totals computed from their output files."""
    output_path = scratch_folder(spark, "analysis")
    analysis.run(spark, Inputs.in_folder(data_dir), output_path)
    return analysis.compute_control_totals(spark, output_path)


def report_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every metric in the audit, normalization, performance and risk reports, as a number and as text."""
    return reporting.report_facts(
        analysis.analyze(spark, Inputs.in_folder(data_dir))
    ).select(*reporting.FACT_COLUMNS)


def trade_files_to_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute performance metrics per currency pair from the source trade files."""
    release = trade_files.run(
        spark,
        tables.load(spark, data_dir, "source_files"),
        scratch_folder(spark, "trade-files"),
    )
    return release.tables["pair_performance"].drop("position")


def dashboard_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's four tables and return their control totals."""
    sources = [tables.load(spark, data_dir, table) for table in dashboard.SOURCE_TABLES]
    return dashboard.control_totals(
        dashboard.refresh(spark, *sources, scratch_folder(spark, "dashboard"))
    )


def merge_trade_corrections(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Store the trade log, merge all corrections into it in batches, and return the non-cancelled trades."""
    book = corrections.get_or_create_book(
        tables.load(spark, data_dir, "trade_log"), scratch_folder(spark, "book")
    )
    corrections.merge_pending_corrections(
        book, tables.load(spark, data_dir, "trade_corrections"), batches
    )
    return drop_cancelled_trades(book.read())


def incremental_daily_refresh(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Build the table of daily PnL per pair incrementally, processing only newly logged trades in each batch."""
    log = tables.load(spark, data_dir, "trade_log")
    output_path = scratch_folder(spark, "daily-profit")
    for batch_end in compute_batch_end_times(log, "logged_at", batches) or [None]:
        table = daily_profit.refresh(log, output_path, batch_end)
    return table.read()
