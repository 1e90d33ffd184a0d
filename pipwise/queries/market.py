"""Queries that analyze market data and compare trades with market prices."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pipwise.operators import exposure, market
from pipwise.operators.screening import screen_bars
from pipwise.sources import tables


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time range and pairs covered by each feed, plus a grand total row with a null feed ID."""
    bars = screen_bars(tables.load(spark, data_dir, "price_bars")).accepted
    return market.price_coverage(bars, ["feed_id"], with_total=True)


def price_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest, highest, lowest and average price for each pair."""
    return market.price_kpis(tables.load_valid_bars(spark, data_dir))


def order_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a global sequence number to each closing price, ordered by pair and time."""
    return market.order_prices(
        tables.load_valid_bars(spark, data_dir).select(*market.PRICE_ORDER)
    )


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's closing price series with sequence numbers."""
    return market.price_trend(tables.load_valid_bars(spark, data_dir))


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices into daily bars per feed and pair, accounting for restatements."""
    return market.daily_bars(tables.load_valid_bars(spark, data_dir))


def slice_market(
    spark: SparkSession,
    data_dir: str,
    pairs: Sequence[str] = ("EUR/USD", "USD/JPY"),
    first_day: date = date(2024, 2, 1),
    last_day: date = date(2024, 3, 28),
) -> DataFrame:
    """Return daily prices and trading PnL for the market page, filtered by pair and date range."""
    bars = market.slice_market(
        tables.load_valid_bars(spark, data_dir), "bar_time", pairs, first_day, last_day
    )
    trades = market.slice_market(
        tables.trades(spark, data_dir), "exit_time", pairs, first_day, last_day
    )
    return market.daily_market_summary(bars, trades)


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each feed's hourly time series."""
    return market.price_gaps(tables.load_valid_bars(spark, data_dir))


def feed_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each feed's closing prices deviate from those of all feeds, to identify unreliable feeds."""
    return market.feed_divergence(tables.load_valid_bars(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly returns and their trailing 24-bar volatility per feed and pair."""
    return market.rolling_volatility(tables.load_valid_bars(spark, data_dir))


def pair_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of hourly returns between currency pairs within each feed."""
    return market.return_correlation(tables.load_valid_bars(spark, data_dir))


def hourly_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long and short USD exposure per pair at the start of each hour."""
    return exposure.hourly_exposure(tables.load(spark, data_dir, "trade_log"))


def trade_market_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade's exit price with the last completed market bar."""
    return market.trade_market_prices(
        tables.trades(spark, data_dir), tables.load_valid_bars(spark, data_dir)
    )


def open_trade_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark open trades to market in USD at the latest prices."""
    return market.open_trade_valuation(
        tables.load(spark, data_dir, "trade_log"),
        tables.load_valid_bars(spark, data_dir),
    )
