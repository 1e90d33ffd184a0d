"""Compute USD performance per currency pair directly from incoming trade files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipwise.jobs.common import ORDER_BY_POSITION
from pipwise.jobs.normalize import NORMALIZED_LOG, QUARANTINE_TABLE
from pipwise.operators.normalization import normalize_trades, price_trades
from pipwise.operators.performance import pair_performance
from pipwise.operators.screening import screen_trades
from pipwise.runtime import cached, checkpoint, run_concurrently
from pipwise.schemas import TRADES
from pipwise.sources.readers import read_delivery
from pipwise.sources.releases import Release, publish


def run(
    spark: SparkSession, files: str | DataFrame, output: str, strict: bool = False
) -> Release:
    """Publish the normalized trades and pair performance for a directory or table of trade files, parsing them once.

    Invalid records and files missing required columns are quarantined with a rejection reason, or fail the run in
    `strict` mode.
    """
    read_result = read_delivery(spark, files, TRADES, screen_trades, strict)
    with cached(read_result.screening.rows) as records, publish(
        spark, output
    ) as release:
        pair_metrics = pair_performance(price_trades(records))
        run_concurrently(
            spark,
            files=lambda: release.write_parquet(
                "rejected_files", read_result.rejected_files
            ),
            records=lambda: release.write_parquet(
                QUARANTINE_TABLE, read_result.rejected_records
            ),
            log=lambda: release.write(NORMALIZED_LOG, normalize_trades(records)),
            pairs=lambda: release.write_small(
                "pair_performance", checkpoint(pair_metrics), **ORDER_BY_POSITION
            ),
        )
    return release
