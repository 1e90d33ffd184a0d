"""Tests for risk metrics and sensitivities against hand-calculated results."""

import numpy as np
import pytest

from pipwise.errors import ConstantFactorError
from pipwise.functions.regression import classify_relationship
from pipwise.functions.sql import extend
from pipwise.operators import distributions, risk, sensitivity
from tests.helpers import sorted_tuples
from tests.made_up import make_df, make_scenario


def make_parallel_shift_scenarios(spark, *pnls):
    """Build one scenario per PnL, varying only the parallel shift factor in 1% increments."""
    return make_df(
        spark,
        "risk_scenarios",
        [make_scenario(i, pnl, (i / 100, 0.1, 0.1)) for i, pnl in enumerate(pnls)],
    )


def test_risk_metrics(spark):
    metrics = (
        risk.risk_metrics(make_parallel_shift_scenarios(spark, -100, -50, 0, 50, 200))
        .orderBy("position")
        .collect()
    )
    expected = [5, 20, 0, 115.108644, 40, 40, -100, 200, 90, 100, 98, 100]
    assert [row.metric_value for row in metrics] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("pnls", "level", "wanted"),
    [
        ((-100, -50, 0, 50, 200), 75, (-50, 2, 50, 75)),
        (range(-10, 1), 90, (-9, 2, 9, 9.5)),
        ((1, 2, 3), 95, (1.1, 1, 0, 0)),
        ((-4, -4, -4), 99, (-4, 3, 4, 4)),
    ],
    ids=[
        "row on the cut-off",
        "level that is inexact as a float",
        "no losses",
        "all tied",
    ],
)
def test_tail_risk(spark, pnls, level, wanted):
    assert sorted_tuples(
        risk.tail_risk(make_parallel_shift_scenarios(spark, *pnls), levels=[level])
    )[0][1:] == pytest.approx(wanted)


def test_position_contributions_sum_to_tail_loss(spark):
    contributions_df = risk.tail_contributions(
        make_parallel_shift_scenarios(spark, -100, -100, -40, 50, 200), levels=[50]
    )
    assert [row[1:] for row in sorted_tuples(contributions_df)] == [
        ("eurusd_pnl", 3, 40, 50),
        ("gbpusd_pnl", 3, 20, 25),
        ("usdjpy_pnl", 3, 20, 25),
    ]


def test_tail_risk_rejects_out_of_range_confidence_level(spark):
    with pytest.raises(ValueError, match="between 0 and 100"):
        risk.tail_risk(make_parallel_shift_scenarios(spark, 1), levels=[101])


def test_sensitivity_with_perfect_fit_and_constant_factors(spark):
    top_factor, *other_factors = sorted_tuples(
        sensitivity.stress_sensitivity(make_parallel_shift_scenarios(spark, 5, 3, 1))
    )
    assert top_factor == pytest.approx(
        (1, "ParallelShift", -1, "Negative", "Strong", -2, 5, 1)
    )
    assert other_factors == [
        (2, "CorrShock", None, "Neutral", "Very Weak", None, None, None),
        (3, "VolShock", None, "Neutral", "Very Weak", None, None, None),
    ]


def test_strict_sensitivity_raises_on_constant_factor(spark):
    with pytest.raises(ConstantFactorError, match="VolShock, CorrShock"):
        sensitivity.stress_sensitivity(
            make_parallel_shift_scenarios(spark, 5, 3, 1), strict=True
        )


def test_constant_pnl_yields_zero_slope_and_null_correlation(spark):
    line = sorted_tuples(
        sensitivity.regression_line(
            make_parallel_shift_scenarios(spark, 0.1, 0.1, 0.1), points=3
        )
    )
    assert line == [(point, point / 100, 0.1, None, None, 0) for point in range(3)]


def test_correlation_strength_lower_bounds_are_inclusive(spark):
    correlations_df = spark.sql(
        "SELECT explode(array(-0.7D, 0D, 0.199D, 0.2D, 0.4D, 0.699D)) AS r"
    )
    assert [
        row[1:]
        for row in sorted_tuples(extend(correlations_df, classify_relationship("r")))
    ] == [
        ("Negative", "Strong"),
        ("Neutral", "Very Weak"),
        ("Positive", "Very Weak"),
        ("Positive", "Weak"),
        ("Positive", "Moderate"),
        ("Positive", "Moderate"),
    ]


def test_histogram_matches_numpy_on_bin_edges(spark):
    pnls = [step / 10 for step in range(-7, 34)]
    histogram_df = distributions.tail_histogram(
        make_parallel_shift_scenarios(spark, *pnls)
    )
    assert [
        count for _, count in sorted_tuples(histogram_df, "bin_number", "scenarios")
    ] == list(np.histogram(pnls, 40)[0])


def test_scenario_id_ranges_are_inclusive(spark):
    scenarios_df = make_parallel_shift_scenarios(spark, 10, 20, 30, 40)
    assert sorted_tuples(risk.slice_scenarios(scenarios_df, 1, 2), "scenario_id") == [
        (1,),
        (2,),
    ]
    assert sorted_tuples(
        risk.scenario_kpis(scenarios_df, {"some": (1, 2), "none": (8, 9)})
    ) == [
        ("none", 8, 9, 0, None, None, None),
        ("some", 1, 2, 2, 25, 30, 20),
    ]


def test_splitting_full_bigint_id_range_does_not_overflow(spark):
    scenarios_df = make_df(
        spark, "risk_scenarios", [make_scenario(-(2**63)), make_scenario(2**63 - 1)]
    )
    kpis_df = risk.scenario_kpis(scenarios_df, risk.split_id_range(scenarios_df))
    assert sorted_tuples(kpis_df, "range_name", "from_id", "scenarios") == [
        ("all", -(2**63), 2),
        ("lower", -(2**63), 1),
        ("upper", 0, 1),
    ]
