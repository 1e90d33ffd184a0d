"""Normalization job: converts all profit amounts in the raw trade log to USD."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pipwise.jobs.common import ORDER_BY_POSITION, write_report
from pipwise.operators.cleaning import drop_stale_columns
from pipwise.operators.normalization import (
    normalization_totals,
    normalize_trades,
    pair_audit,
    price_trades,
)
from pipwise.operators.screening import screen_trades
from pipwise.runtime import cached, checkpoint, ensure_parallelism, run_concurrently
from pipwise.schemas import MINIMAL_TRADES, SUPPORTED_PAIRS, TRADES, Dataset
from pipwise.sources.readers import ReadResult, open_source, read_delivery
from pipwise.sources.releases import Release, publish

NORMALIZED_LOG = "normalized_trades"
QUARANTINE_TABLE = "rejected_trades"


def run(
    spark: SparkSession,
    trade_log: str,
    output: str,
    strict: bool = False,
    pairs: Sequence[str] = SUPPORTED_PAIRS,
    parquet_log: bool = False,
    columns: Dataset = TRADES,
) -> Release:
    """Publish the normalized log, its control totals, USD totals per pair and a report.

    Invalid trades are quarantined with their rejection reasons, or fail the run in `strict` mode. The log is written
    as CSV unless `parquet_log` is set, which avoids the cost of formatting and parsing every number in a large log.
    Pass `MINIMAL_TRADES` as `columns` to require only the eleven columns used in the calculation.
    """
    with open_source(spark, trade_log, columns).parsed_once() as raw_trades:
        screening = screen_trades(raw_trades, pairs)
        if strict:
            screening.require_clean()
        with publish(spark, output) as release:
            run_concurrently(
                spark,
                log=lambda: _write_log(release, raw_trades, pairs, parquet_log),
                rejected=lambda: release.write_parquet(
                    QUARANTINE_TABLE, screening.rejected
                ),
                audit=lambda: _write_audit(release, price_trades(raw_trades, pairs)),
            )
    return release


def run_on_delivery(
    spark: SparkSession, files: str | DataFrame, output: str, strict: bool = False
) -> Release:
    """Publish the normalized log for a directory or table of trade files, keeping all columns and the source file ID.

    Only the eleven columns used in the calculation are required. Invalid records and files missing those columns are
    quarantined with a rejection reason, or fail the run in `strict` mode.
    """
    read_result = read_delivery(
        spark, files, MINIMAL_TRADES, screen_trades, strict, keep_extras=True
    )
    with publish(spark, output) as release:
        write_normalized_files(release, read_result)
    return release


def write_normalized_files(
    release: Release, read_result: ReadResult, with_file_id: bool = True
) -> DataFrame:
    """Write the normalized log and the rejected records and files, parsing the input once. Returns the log."""
    with cached(read_result.screening.rows) as records:
        normalized_trades = normalize_trades(
            drop_stale_columns(records, ["file_id"])
            if with_file_id
            else records.drop("file_id")
        )
        run_concurrently(
            release.spark,
            log=lambda: release.write(NORMALIZED_LOG, normalized_trades),
            records=lambda: release.write_parquet(
                QUARANTINE_TABLE, read_result.rejected_records
            ),
            files=lambda: release.write_parquet(
                "rejected_files", read_result.rejected_files
            ),
        )
    return normalized_trades


def _write_log(
    release: Release, raw_trades: DataFrame, pairs: Sequence[str], as_parquet: bool
) -> None:
    if as_parquet:
        release.write_parquet(NORMALIZED_LOG, normalize_trades(raw_trades, pairs))
    else:
        # Repartitioning a small log only pays off for CSV serialization, so downstream readers skip that shuffle.
        release.write(
            NORMALIZED_LOG, normalize_trades(ensure_parallelism(raw_trades), pairs)
        )
        release.note(NORMALIZED_LOG, normalize_trades(raw_trades, pairs))


def _write_audit(release: Release, priced_trades: DataFrame) -> None:
    run_concurrently(
        release.spark,
        totals=lambda: release.write_small(
            "normalization_totals", checkpoint(normalization_totals(priced_trades))
        ),
        pairs=lambda: release.write_small(
            "pair_audit", checkpoint(pair_audit(priced_trades)), **ORDER_BY_POSITION
        ),
    )
    write_report(release)


def quarantine(
    spark: SparkSession, trade_log: str, output: str, strict: bool = False
) -> Release:
    """Publish only the trades that normalization would reject. In `strict` mode, raise if there are any."""
    screening = screen_trades(open_source(spark, trade_log, TRADES).typed)
    if strict:
        screening.require_clean()
    with publish(spark, output) as release:
        release.write_parquet(QUARANTINE_TABLE, screening.rejected)
    return release
