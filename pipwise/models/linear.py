"""Multiple linear regression by least squares, for any number of groups at once.

A single aggregation computes each group's means and covariances. The normal equations are then solved with column
expressions, so a million small models use the same code and the same number of passes as one large model.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from pipwise.functions.sql import extend, literal

# A predictor is treated as collinear if the others explain all but this fraction of its variance.
_COLLINEARITY_TOLERANCE = 1e-12
# A predictor is treated as constant if its variance is within rounding error for values of its magnitude.
_NOISE_FLOOR = 1e-20


def moments(columns: Sequence[str], prefix: str, where: str = "true") -> dict[str, str]:
    """Build aggregate expressions for the means and population covariances of `columns` over rows matching `where`."""
    masked = [f"IF({where}, {column}, NULL)" for column in columns]
    pairs = combinations_with_replacement(range(len(columns)), 2)
    return {
        f"{prefix}_mean{i}": f"avg({column})" for i, column in enumerate(masked)
    } | {
        f"{prefix}_cov{i}_{j}": f"covar_pop({masked[i]}, {masked[j]})" for i, j in pairs
    }


def solve(df: DataFrame, num_predictors: int, prefix: str) -> DataFrame:
    """Add `coef0`, `coef1`, ... and `intercept` from the `moments` of the predictors followed by the target.

    Uses Gaussian elimination on the upper triangle. The results are null where there is no unique solution.
    """
    matrix = {
        (i, j): f"{prefix}_cov{i}_{j}"
        for i, j in combinations_with_replacement(range(num_predictors + 1), 2)
    }
    pivots = []
    for step in range(num_predictors):
        min_pivot = f"{literal(_COLLINEARITY_TOLERANCE)} * {prefix}_cov{step}_{step} + {literal(_NOISE_FLOOR)} * pow({prefix}_mean{step}, 2)"
        pivots.append(
            f"IF({matrix[step, step]} > {min_pivot}, {matrix[step, step]}, NULL)"
        )
        remaining = [
            (i, j)
            for i in range(step + 1, num_predictors)
            for j in range(i, num_predictors + 1)
        ]
        reduced = {
            f"_step{step}_{i}_{j}": f"{matrix[i, j]} - {matrix[step, i]} * {matrix[step, j]} / {pivots[step]}"
            for i, j in remaining
        }
        df = extend(df, reduced)
        matrix |= dict(zip(remaining, reduced))
    for step in reversed(range(num_predictors)):
        solved_terms = "".join(
            f" - {matrix[step, j]} * coef{j}" for j in range(step + 1, num_predictors)
        )
        df = extend(
            df,
            {
                f"coef{step}": f"({matrix[step, num_predictors]}{solved_terms}) / {pivots[step]}"
            },
        )
    mean_terms = "".join(
        f" - coef{i} * {prefix}_mean{i}" for i in range(num_predictors)
    )
    return extend(df, {"intercept": f"{prefix}_mean{num_predictors}{mean_terms}"})


def prediction(values: Sequence[str]) -> str:
    """Build a SQL expression for the fitted model's prediction at the given predictor values."""
    return (
        "(intercept"
        + "".join(f" + coef{i} * {value}" for i, value in enumerate(values))
        + ")"
    )


def mean_squared_error(num_predictors: int, prefix: str) -> str:
    """Build a SQL expression for the MSE on held-out rows from their `moments`: squared bias plus residual variance."""
    weights = [f"-coef{i}" for i in range(num_predictors)] + ["1D"]
    bias = f"{prefix}_mean{num_predictors} - {prediction([f'{prefix}_mean{i}' for i in range(num_predictors)])}"
    variance = " + ".join(
        f"{1 if i == j else 2} * {weights[i]} * {weights[j]} * {prefix}_cov{i}_{j}"
        for i, j in combinations_with_replacement(range(num_predictors + 1), 2)
    )
    return f"(pow({bias}, 2) + greatest(0, {variance}))"
