"""The dashboard's data model: trades, prices, scenarios and the time dimension, refreshed together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipwise.functions.sql import aggregate, extend, literal
from pipwise.functions.times import format_month
from pipwise.operators.normalization import normalize_trades
from pipwise.operators.screening import screen_scenarios, filter_valid_bars
from pipwise.operators.sessions import time_dimension
from pipwise.plans.joins import union_by_name
from pipwise.runtime import run_concurrently
from pipwise.schemas import NET, PORTFOLIO
from pipwise.sources.releases import Release, get_latest_release, publish

# Input tables of `refresh`, in argument order.
SOURCE_TABLES = ("trade_log", "price_bars", "risk_scenarios", "session_hours")

PARTITION_COLUMNS = ("pair_key", "period")

# The column summed for each model table's control total.
CONTROL_COLUMNS = {
    "trades": NET,
    "prices": "volume",
    "scenarios": PORTFOLIO,
    "time_dimension": "double(NULL)",
}


def pair_partition_key(pair_expr: str) -> str:
    """Return a SQL expression for a pair's partition value, such as EURUSD.

    Malformed names may not be path-safe, so they all map to 'other'.
    """
    return rf"IF({pair_expr} RLIKE '\\A[A-Z]{{3}}/[A-Z]{{3}}\\z', replace({pair_expr}, '/', ''), 'other')"


def refresh(
    spark: SparkSession,
    trade_log: DataFrame,
    bars: DataFrame,
    scenarios: DataFrame,
    sessions: DataFrame,
    output: str,
) -> Release:
    """Publish the valid rows of the raw tables as Parquet, with trades and prices partitioned by pair and month.

    Trades join to the time dimension on `time_key`. The key is the exit hour, so the join cannot drop or duplicate them.
    """

    def with_partition_columns(df: DataFrame, time_col: str) -> DataFrame:
        return extend(
            df,
            {
                "pair_key": pair_partition_key("pair_name"),
                "period": format_month(time_col),
            },
        )

    trades = extend(normalize_trades(trade_log), {"time_key": "hour(exit_time)"})
    with publish(spark, output) as release:
        run_concurrently(
            spark,
            trades=lambda: release.write_parquet(
                "trades", with_partition_columns(trades, "exit_time"), PARTITION_COLUMNS
            ),
            prices=lambda: release.write_parquet(
                "prices",
                with_partition_columns(filter_valid_bars(bars), "bar_time"),
                PARTITION_COLUMNS,
            ),
            scenarios=lambda: release.write_parquet(
                "scenarios", screen_scenarios(scenarios).accepted
            ),
            hours=lambda: release.write_parquet(
                "time_dimension", time_dimension(sessions)
            ),
        )
    return release


def read_month(
    spark: SparkSession, output: str, table: str, pair: str, month: str
) -> DataFrame:
    """Read 'trades' or 'prices' for one pair and month (YYYY-MM) from the latest release, using partition pruning."""
    df = spark.read.parquet(get_latest_release(spark, output).location(table))
    pair_literal = literal(pair)
    return df.filter(
        f"pair_key = {pair_partition_key(pair_literal)} AND period = {literal(month)} AND pair_name = {pair_literal}"
    )


def control_totals(release: Release) -> DataFrame:
    """Return the row count and control total per model table and month, from the files written by `refresh`."""

    def aggregate_table(name: str, control_col: str) -> DataFrame:
        table = release.tables[name]
        period_expr = "period" if "period" in table.columns else "'none'"
        df = extend(table, {"model_table": literal(name), "period": period_expr})
        return aggregate(
            df,
            ["model_table", "period"],
            {"row_count": "count(*)", "control_total": f"sum({control_col})"},
        )

    return union_by_name(
        aggregate_table(name, control_col)
        for name, control_col in CONTROL_COLUMNS.items()
    )
