"""Quantile regression of P&L on the stress factors, to estimate how they shift the tail loss threshold."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame

from pipwise.functions.numbers import percent, weighted_sum
from pipwise.functions.regression import has_multiple_values
from pipwise.functions.sql import aggregate, extend, literal
from pipwise.models.hinge import minimize_hinge
from pipwise.schemas import PORTFOLIO, SHOCKS

# Principal components of the factor correlation matrix with less variance than this are treated as uninformative.
_VARIANCE_TOLERANCE = 1e-12


def tail_quantile_model(
    scenarios: DataFrame,
    factors: Sequence[str] = SHOCKS,
    pnl: str = PORTFOLIO,
    quantile: float = 0.05,
    tolerance: float = 2e-4,
) -> DataFrame:
    """Return one row with the quantile regression coefficients and their mean pinball loss.

    About `quantile` of the scenarios fall below the fitted plane, and the loss is within `tolerance` of the minimum.
    Empty input returns no rows.
    """
    intercept, slopes = _fit(scenarios, factors, pnl, quantile, tolerance)
    residuals_df = extend(
        scenarios, {"_error": f"{pnl} - {weighted_sum(slopes, factors, intercept)}"}
    )
    agg_exprs = {
        "scenarios": "count(*)",
        "intercept_usd": literal(intercept),
        **{f"{factor}_coef": literal(slope) for factor, slope in zip(factors, slopes)},
        "mean_loss_usd": f"avg(_error * IF(_error > 0, {literal(quantile)}, {literal(quantile - 1)}))",
        "below_pct": percent("count_if(_error < 0)", "count(*)"),
    }
    return aggregate(residuals_df, [], agg_exprs).filter("scenarios > 0")


def _fit(
    scenarios: DataFrame,
    factors: Sequence[str],
    pnl: str,
    quantile: float,
    tolerance: float,
) -> tuple[float, np.ndarray]:
    """Fit the least-squares residuals on whitened factors, then convert the coefficients back to the original scale."""
    columns = [*factors, pnl]
    covariances = (
        f"IF({has_multiple_values(a)} AND {has_multiple_values(b)}, covar_pop({a}, {b}), 0D)"
        for a in columns
        for b in columns
    )
    means = (
        f"IF({has_multiple_values(column)}, avg({column}), coalesce(min({column}), 0D))"
        for column in columns
    )
    summary = scenarios.selectExpr(
        f"array({', '.join(means)})", f"array({', '.join(covariances)})"
    ).collect()[0]
    mean = np.array(summary[0])
    covariance = np.array(summary[1]).reshape(len(columns), -1)
    if covariance[-1, -1] == 0:
        return float(mean[-1]), np.zeros(len(factors))

    whitening = _whitening_matrix(covariance[:-1, :-1])
    loadings = whitening @ covariance[:-1, -1]
    residual_stddev = np.sqrt(
        max(
            covariance[-1, -1] - loadings @ loadings,
            _VARIANCE_TOLERANCE * covariance[-1, -1],
        )
    )
    centred = [f"{column} - {literal(value)}" for column, value in zip(columns, mean)]
    intercept_axis = np.eye(len(whitening) + 1)[0]
    correction = residual_stddev * minimize_hinge(
        scenarios,
        slopes=["1", *(weighted_sum(axis, centred[:-1]) for axis in whitening)],
        offset=weighted_sum(
            np.append(-loadings @ whitening, 1.0) / residual_stddev, centred
        ),
        cost=-quantile * intercept_axis,
        start=NormalDist().inv_cdf(quantile) * intercept_axis,
        tolerance=tolerance,
    )
    slopes = (loadings + correction[1:]) @ whitening
    return float(mean[-1] + correction[0] - slopes @ mean[:-1]), slopes


def _whitening_matrix(covariance: np.ndarray) -> np.ndarray:
    """Rows of weights that make uncorrelated variables of variance 1, leaving out constant and redundant factors."""
    stddevs = np.sqrt(np.diag(covariance))
    scale = np.divide(1.0, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance * np.outer(scale, scale))
    is_informative = eigenvalues > _VARIANCE_TOLERANCE
    return (
        eigenvectors[:, is_informative] / np.sqrt(eigenvalues[is_informative])
    ).T * scale
