"""Aggregate profit by source-specific columns, such as desk or broker, that normalization passes through unchanged."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from pipwise.functions.cells import missing_marker_to_null
from pipwise.functions.sql import aggregate, literal
from pipwise.jobs.normalize import NORMALIZED_LOG, write_normalized_files
from pipwise.operators.headers import get_extra_headers
from pipwise.operators.screening import screen_trades
from pipwise.runtime import checkpoint
from pipwise.schemas import COMPUTED_COLUMNS, NET, TRADES
from pipwise.sources.csv_tables import read_table
from pipwise.sources.readers import read_delivery
from pipwise.sources.releases import Release, publish

PROFIT_TABLE = "profit_by_extra_column"

_GROUP_KEYS = ("column_name", "column_value")


def run(
    spark: SparkSession, files: str | DataFrame, output: str, strict: bool = False
) -> Release:
    """Publish the normalized log for a directory or table of trade files, and profit by each extra column's values.

    Extra columns may differ between files. Invalid records and files missing required columns are quarantined with a
    rejection reason, or fail the run in `strict` mode.
    """
    read_result = read_delivery(
        spark, files, TRADES, screen_trades, strict, keep_extras=True
    )
    with publish(spark, output) as release:
        normalized_trades = write_normalized_files(
            release, read_result, with_file_id=False
        )
        extra_headers = get_extra_headers(
            normalized_trades, {*TRADES.types, *COMPUTED_COLUMNS}
        ).values()
        release.write(
            PROFIT_TABLE,
            checkpoint(
                aggregate_profit_by_columns(
                    spark, release.location(NORMALIZED_LOG), extra_headers
                )
            ),
            _GROUP_KEYS,
        )
    return release


def aggregate_profit_by_columns(
    spark: SparkSession, log_path: str, headers: Collection[str]
) -> DataFrame:
    """Return trade count and net profit per value of the given normalized log columns, excluding missing values."""
    header_by_alias = {f"extra{i}": header for i, header in enumerate(headers)}
    trades = read_table(
        spark,
        log_path,
        {NET: "double"} | dict.fromkeys(header_by_alias, "string"),
        header_by_alias,
    )
    map_entries = ", ".join(
        f"{literal(header)}, {alias}" for alias, header in header_by_alias.items()
    )
    unpivoted = trades.selectExpr(
        NET,
        f"explode(CAST(map({map_entries}) AS MAP<STRING, STRING>)) AS ({', '.join(_GROUP_KEYS)})",
    )
    non_missing = unpivoted.filter(
        f"{missing_marker_to_null('column_value')} IS NOT NULL"
    )
    return aggregate(
        non_missing, _GROUP_KEYS, {"trades": "count(*)", NET: f"sum({NET})"}
    )
