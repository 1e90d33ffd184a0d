"""Portfolio allocation that minimizes expected shortfall (CVaR).

Following Rockafellar and Uryasev, "Optimization of conditional value-at-risk" (2000), the mean of the k worst losses
is the minimum over a threshold t of -t + sum(max(0, t - profit)) / k. This is a hinge loss in the weights and t.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame

from pipwise.functions.numbers import weighted_sum
from pipwise.functions.sql import aggregate, literal, alias_expressions
from pipwise.models.hinge import minimize_hinge
from pipwise.operators.risk import tail_probability
from pipwise.plans.quantiles import column_quantiles, floor_rank
from pipwise.schemas import COMPONENTS

# Round weights to this many decimals so that a fully closed position has a weight of exactly 0.
_WEIGHT_DECIMALS = 9


def min_cvar_weights(
    scenarios: DataFrame,
    components: Sequence[str] = COMPONENTS,
    level: float = 95,
    tolerance: float = 2e-4,
) -> DataFrame:
    """Return one row with the current tail loss (all weights 1), the optimal weights and their tail loss.

    Weights are non-negative and sum to the number of positions. Both losses are exact, and the optimized loss is
    within `tolerance` of the minimum. Empty input returns no rows.
    """
    probability = tail_probability(level)
    best_weights = _fit(scenarios, components, probability, tolerance)
    losses_df = tail_losses(
        scenarios,
        components,
        {"current": np.ones(len(components)), "best": best_weights},
        probability,
    )
    loss_exprs = {
        f"{allocation}_loss": f"max(IF(mix = '{allocation}', tail_loss_usd, NULL))"
        for allocation in ("current", "best")
    }
    weight_exprs = {
        f"{component.removesuffix('_pnl')}_weight": f"IF(best_loss < current_loss, {literal(weight)}, 1D)"
        for component, weight in zip(components, best_weights)
    }
    return (
        aggregate(losses_df, [], {"scenarios": "max(scenarios)"} | loss_exprs)
        .filter("scenarios > 0")
        .selectExpr(
            "scenarios",
            "current_loss AS current_tail_loss_usd",
            *alias_expressions(weight_exprs),
            "least(best_loss, current_loss) AS best_tail_loss_usd",
        )
    )


def tail_losses(
    scenarios: DataFrame,
    components: Sequence[str],
    allocations: Mapping[str, Sequence[float]],
    probability: Fraction,
) -> DataFrame:
    """Return the negated mean of each allocation's k lowest profits, where k = floor((n - 1) * probability) + 1."""
    pnl_exprs = {
        name: weighted_sum(weights, components) for name, weights in allocations.items()
    }
    quantiles_df = column_quantiles(scenarios, pnl_exprs, {"tail": probability})
    tail_count = f"({floor_rank('value_count', probability)} + 1)"
    loss = f"((tail.rows - {tail_count}) * tail.last - tail.sum_value) / {tail_count}"
    return quantiles_df.selectExpr(
        "column_name AS mix", "value_count AS scenarios", f"{loss} AS tail_loss_usd"
    )


def _fit(
    scenarios: DataFrame,
    components: Sequence[str],
    probability: Fraction,
    tolerance: float,
) -> np.ndarray:
    """Optimize the threshold and all weights but the last, which is determined by the budget constraint."""
    budget = len(components)
    total_pnl = " + ".join(components)
    total_abs_pnl = " + ".join(f"abs({component})" for component in components)
    count, mean, stddev, scale, max_abs_pnl = scenarios.selectExpr(
        "count(*)",
        f"avg({total_pnl})",
        f"stddev_pop({total_pnl})",
        f"avg({total_abs_pnl}) / {budget}",
        f"max({total_abs_pnl})",
    ).collect()[0]
    if not scale:
        return np.ones(budget)

    *free_components, last_component = components
    tail_fraction = (int((count - 1) * probability) + 1) / count
    axes = np.eye(budget)
    threshold_axis = axes[-1]
    weight_mask = axes[:-1].sum(axis=0)
    solution = minimize_hinge(
        scenarios,
        slopes=[
            *(
                f"({last_component} - {component}) / {literal(scale)}"
                for component in free_components
            ),
            "1",
        ],
        offset=f"{budget} * {last_component} / {literal(scale)}",
        cost=-tail_fraction * threshold_axis,
        start=weight_mask
        + threshold_axis
        * (mean + NormalDist().inv_cdf(float(probability)) * stddev)
        / scale,
        tolerance=tolerance,
        limits=[
            *([*-axis, 0] for axis in axes[:-1]),
            [*weight_mask, budget],
            [*threshold_axis, 2 * budget * max_abs_pnl / scale],
        ],
    )
    weights = (
        np.append(solution[:-1], budget - solution[:-1].sum())
        .round(_WEIGHT_DECIMALS)
        .clip(min=0)
        + 0.0
    )
    return weights * (budget / weights.sum())
