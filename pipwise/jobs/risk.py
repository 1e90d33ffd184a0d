"""Scenario risk job: computes risk metrics and stress sensitivities from supplied Monte Carlo scenarios."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pipwise.errors import ConstantFactorError
from pipwise.jobs.common import ORDER_BY_POSITION, write_report
from pipwise.operators import quality, sensitivity
from pipwise.operators.distributions import tail_histogram
from pipwise.operators.risk import (
    metric_rows,
    get_middle_id_range,
    risk_profile,
    scenario_kpis,
    slice_scenarios,
)
from pipwise.operators.screening import screen_scenarios
from pipwise.plans.joins import join_aggregates
from pipwise.runtime import cached, checkpoint, run_concurrently
from pipwise.schemas import SCENARIOS
from pipwise.sources.readers import open_source
from pipwise.sources.releases import Release, publish

DECIMALS = 6

logger = logging.getLogger(__name__)


def scenario_validation(
    raw_scenarios: DataFrame, valid_scenarios: DataFrame
) -> DataFrame:
    """Return one row with the profile of the raw scenarios and the component reconciliation of the valid ones."""
    return join_aggregates(
        [
            quality.table_profile(raw_scenarios),
            quality.reconcile_components(valid_scenarios),
        ]
    )


def run(
    spark: SparkSession, scenarios: str, output: str, strict: bool = False
) -> Release:
    """Publish the risk metrics, the tail distribution, the stress sensitivity, the regression line and a report.

    Invalid scenarios are quarantined in `rejected_scenarios`, or fail the run before publishing in `strict` mode. If a
    factor is constant, the sensitivity tables are skipped and the report explains why; `strict` mode then raises
    `ConstantFactorError` after publishing.
    """
    source = open_source(spark, scenarios, SCENARIOS)
    screening = screen_scenarios(source.typed)
    if strict:
        screening.require_clean()

    with cached(
        screening.accepted.select(*SCENARIOS.types)
    ) as valid_scenarios, publish(spark, output) as release:
        validation = scenario_validation(source.stored, valid_scenarios)
        results = run_concurrently(
            spark,
            rejected=lambda: release.write_parquet(
                "rejected_scenarios", screening.rejected
            ),
            validation=lambda: release.write_small(
                "scenario_validation", checkpoint(validation)
            ),
            preview=lambda: release.write_small(
                "preview",
                quality.preview(valid_scenarios, "scenario_id"),
                ["scenario_id"],
            ),
            profile=lambda: release.note(
                "risk_profile", checkpoint(risk_profile(valid_scenarios))
            ),
            sensitivity=lambda: _write_sensitivity(release, valid_scenarios),
        )
        profile = release.tables["risk_profile"]
        run_concurrently(
            spark,
            metrics=lambda: release.write_small(
                "risk_metrics",
                metric_rows(profile),
                decimals=DECIMALS,
                **ORDER_BY_POSITION,
            ),
            bins=lambda: release.write_small(
                "tail_histogram",
                tail_histogram(valid_scenarios, profile=profile),
                ["bin_number"],
            ),
            report=lambda: write_report(release),
        )
    if strict and results["sensitivity"]:
        raise results["sensitivity"]
    return release


def run_on_range(
    spark: SparkSession, scenarios: str, output: str, ids: Sequence[int] | None = None
) -> Release:
    """Publish the valid `scenarios` in an inclusive ID range, and their mean, best and worst profit.

    `ids` defaults to the middle half of all IDs. The filter is pushed down, so a narrow range scans little data.
    """
    raw_scenarios = open_source(spark, scenarios, SCENARIOS).typed
    from_id, to_id = ids or get_middle_id_range(raw_scenarios)
    with publish(spark, output) as release:
        selected_scenarios = release.write_parquet(
            "scenarios",
            slice_scenarios(screen_scenarios(raw_scenarios).accepted, from_id, to_id),
        )
        release.write_small(
            "scenario_kpis",
            scenario_kpis(selected_scenarios, {"chosen": (from_id, to_id)}),
            decimals=DECIMALS,
        )
    return release


def _write_sensitivity(
    release: Release, scenarios: DataFrame
) -> ConstantFactorError | None:
    """Write the sensitivity tables. If a factor is constant, write `constant_factors` instead and return the error."""
    try:
        factors = sensitivity.stress_sensitivity(scenarios, strict=True)
    except ConstantFactorError as error:
        logger.warning("stopping before the sensitivity table: %s", error)
        constant_factors = sensitivity.constant_factors(scenarios).filter("is_constant")
        release.write_small(
            "constant_factors", checkpoint(constant_factors), ["risk_factor"]
        )
        return error
    release.note("dominant_factor", sensitivity.top_factor(factors))
    release.write_small(
        "stress_sensitivity", factors, decimals=DECIMALS, **ORDER_BY_POSITION
    )
    release.write_small(
        "regression_line", sensitivity.regression_line(scenarios), ["point_number"]
    )
    return None
