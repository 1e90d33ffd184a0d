"""Minimize `cost . x + mean(max(0, slopes . x - offset))` for a low-dimensional x over any number of rows.

Quantile regression and expected shortfall minimization both have this form. On each pass, Spark groups the rows into
cells and returns each cell's size and mean. Replacing rows with their means cannot increase a convex loss, so solving
the reduced problem gives both a lower bound and the next candidate. Cells are finer near the current candidate's hinge
and are split along the hinges of all earlier candidates, which usually closes the optimality gap in three or four
passes.

Based on Park and Klabjan, "An aggregate and iterative disaggregate algorithm with proven optimality in
machine learning" (2016). The number of cells depends on the grid and the number of passes, not on the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from pipwise.errors import ConvergenceError
from pipwise.functions.numbers import clamp, weighted_sum
from pipwise.functions.sql import aggregate, alias_expressions
from pipwise.runtime import cached

MAX_PASSES = 60

# These constants assume that slopes and offsets are scaled to a magnitude of about 1.
_GRID_RADIUS = 3
_MIN_BAND = -40
_MAX_BAND = 8
_CONSTRAINT_PENALTY = 1e3
_NEGLIGIBLE_LOSS = 1e-12


def minimize_hinge(
    df: DataFrame,
    slopes: Sequence[str],
    offset: str,
    cost: np.ndarray,
    start: np.ndarray,
    tolerance: float,
    limits: Sequence[Sequence[float]] = (),
) -> np.ndarray:
    """Return an x whose loss is guaranteed to be within a relative `tolerance` of the minimum.

    Each entry in `limits` is a linear constraint a . x <= b, given as the coefficients a followed by the bound b.
    """
    columns = {
        f"slope{index}": f"double({slope})" for index, slope in enumerate(slopes)
    } | {"offset": offset}
    penalty_terms = _CONSTRAINT_PENALTY * np.array(limits, dtype=float).reshape(
        -1, len(columns)
    )
    candidates = [np.asarray(start, dtype=float)]
    losses = []
    with cached(df.selectExpr(*alias_expressions(columns))) as points:
        for _ in range(MAX_PASSES):
            terms = np.vstack([_cell_totals(points, candidates), penalty_terms])
            losses.append(_loss(terms, cost, candidates[-1]))
            candidates.append(_solve(terms, cost, candidates[-1]))
            lower_bound = _loss(terms, cost, candidates[-1])
            if (
                min(losses) - lower_bound
                <= tolerance * min(abs(lower_bound), abs(min(losses)))
                + _NEGLIGIBLE_LOSS
            ):
                return candidates[int(np.argmin(losses))]
    raise ConvergenceError(
        f"the loss is still {min(losses) - lower_bound:.3g} above its bound after {MAX_PASSES} passes"
    )


def _cell_totals(points: DataFrame, candidates: Sequence[np.ndarray]) -> np.ndarray:
    """Return each cell's mean slopes and offset, weighted by its row fraction. No cell crosses a candidate's hinge."""
    columns = points.columns
    margins = [weighted_sum([*candidate, -1.0], columns) for candidate in candidates]
    cell_keys = {
        "sides": " + ".join(
            f"IF({margin} > 0, {1 << index}L, 0L)"
            for index, margin in enumerate(margins)
        ),
        "band": clamp(f"floor(log2(abs({margins[-1]})))", _MIN_BAND, _MAX_BAND),
        **{
            f"grid_{name}": clamp(f"floor({name})", -_GRID_RADIUS, _GRID_RADIUS - 1)
            for name in columns[:-1]
        },
    }
    agg_exprs = {"size": "double(count(*))"} | {
        name: f"sum({name})" for name in columns
    }
    table = (
        aggregate(
            points.selectExpr("*", *alias_expressions(cell_keys)),
            list(cell_keys),
            agg_exprs,
        )
        .select(*agg_exprs)
        .toArrow()
    )
    totals = np.column_stack([column.to_numpy() for column in table.columns])
    return totals[:, 1:] / totals[:, 0].sum()


def _loss(terms: np.ndarray, cost: np.ndarray, x: np.ndarray) -> float:
    return float(cost @ x + np.maximum(0.0, terms[:, :-1] @ x - terms[:, -1]).sum())


def _solve(terms: np.ndarray, cost: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Minimize `_loss` with a primal-dual interior-point method.

    Each margin is decomposed as `excess - slack`. The dual variables `excess_dual` and `slack_dual` sum to 1.
    """
    slopes = terms[:, :-1]
    offsets = terms[:, -1]
    x = start.copy()
    margins = slopes @ x - offsets
    interior_shift = np.abs(terms).sum() / len(terms)
    excess = np.maximum(margins, 0) + interior_shift
    slack = np.maximum(-margins, 0) + interior_shift
    slack_dual = np.full(len(terms), 0.5)
    excess_dual = np.full(len(terms), 0.5)
    for _ in range(500):
        duality_gap = excess @ excess_dual + slack @ slack_dual
        if duality_gap < 1e-3 * _NEGLIGIBLE_LOSS:
            break
        barrier = 0.1 * duality_gap / len(terms)
        weights = 1 / (excess / excess_dual + slack / slack_dual)
        residuals = offsets - slopes @ x + barrier / excess_dual - barrier / slack_dual
        normal_matrix = slopes.T @ (slopes * weights[:, None])
        x_step = np.linalg.lstsq(
            normal_matrix,
            slopes.T @ (residuals * weights - slack_dual) - cost,
            rcond=None,
        )[0]
        dual_step = (slopes @ x_step - residuals) * weights
        updates = (
            (slack_dual, dual_step),
            (excess_dual, -dual_step),
            (excess, (barrier + excess * dual_step) / excess_dual - excess),
            (slack, (barrier - slack * dual_step) / slack_dual - slack),
        )
        step_size = 0.99 / max(
            0.99, *(np.max(-step / values) for values, step in updates)
        )
        for values, step in ((x, x_step), *updates):
            values += step_size * step
    return x
