"""Source audit job: checks that all inputs exist, profiles their data quality and reports price coverage."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from pipwise.functions.sql import literal
from pipwise.jobs.common import Inputs, write_report
from pipwise.operators import market, quality
from pipwise.operators.screening import screen_bars, filter_valid_bars
from pipwise.plans.joins import union_by_name
from pipwise.runtime import checkpoint, run_concurrently
from pipwise.schemas import PRICES, SCENARIOS, TRADES
from pipwise.sources.readers import Source, open_source
from pipwise.sources.releases import Release, publish


def open_sources(spark: SparkSession, inputs: Inputs) -> dict[str, Source]:
    """Open the three sources, keyed by dataset name. Raises if a source or a required column is missing."""
    return run_concurrently(
        spark,
        prices=lambda: open_source(spark, inputs.prices, PRICES),
        scenarios=lambda: open_source(spark, inputs.scenarios, SCENARIOS),
        trades=lambda: open_source(spark, inputs.trades, TRADES),
    )


def source_quality(sources: Iterable[Source]) -> DataFrame:
    """Return one profile row per source, before cleaning. Any source that opens passes, even with missing values."""
    return union_by_name(
        quality.table_profile(source.stored).selectExpr(
            f"{literal(source.dataset.title)} AS dataset",
            f"{literal(source.name)} AS file_name",
            "*",
            "'PASSED' AS validation_status",
        )
        for source in sources
    )


def data_volumes(summary: DataFrame) -> DataFrame:
    """Return the scenario and trade record counts from the output of `source_quality`."""
    return summary.filter(f"dataset != {literal(PRICES.title)}").select(
        "dataset", "row_count"
    )


def run(
    spark: SparkSession, inputs: Inputs, output: str, strict: bool = False
) -> Release:
    """Publish the quality summary, price coverage, record counts, close price series and a report.

    Bars with an invalid timestamp or number are quarantined in `rejected_bars`, or fail the run in `strict` mode.
    """
    sources = open_sources(spark, inputs)
    with sources["prices"].parsed_once() as prices:
        screening = screen_bars(prices)
        if strict:
            screening.require_clean()
        close_prices = filter_valid_bars(prices).select(
            "pair_name", "bar_time", "close_price"
        )
        with publish(spark, output) as release:
            run_concurrently(
                spark,
                report=lambda: _write_findings(
                    release, source_quality(sources.values()), screening.accepted
                ),
                trend=lambda: release.write(
                    "price_trend", close_prices, order=close_prices.columns
                ),
                rejected=lambda: release.write_parquet(
                    "rejected_bars", screening.rejected
                ),
            )
    return release


def _write_findings(release: Release, summary: DataFrame, bars: DataFrame) -> None:
    summary = run_concurrently(
        release.spark,
        summary=lambda: release.write_small(
            "source_quality", checkpoint(summary), ["dataset"]
        ),
        coverage=lambda: release.write_small(
            "price_coverage", checkpoint(market.price_coverage(bars))
        ),
    )["summary"]
    release.write_small("data_volumes", data_volumes(summary), ["dataset"])
    write_report(release)
