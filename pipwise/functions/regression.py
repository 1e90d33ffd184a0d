"""Aggregates for simple linear regression that handle constant columns safely.

Spark's `corr` raises an error on a constant column in ANSI mode, so these are built from covariances. Constant
columns are detected exactly by comparing min and max, because the variance may contain rounding error.
"""

from __future__ import annotations

from typing import NamedTuple

from pipwise.functions.sql import literal

# Shocks are expressed as fractions, so this is a 1% shock.
ONE_PERCENT = 0.01

# Minimum absolute correlation for each strength label.
STRENGTH_THRESHOLDS = {"Strong": 0.70, "Moderate": 0.40, "Weak": 0.20}
WEAKEST_STRENGTH_LABEL = "Very Weak"


def has_multiple_values(value: str) -> str:
    """Check whether the group has at least two distinct values."""
    return f"coalesce(min({value}) < max({value}), false)"


class LinearFit(NamedTuple):
    """Least-squares fit of y on x. Each field is a summary statistic and defaults to the column of the same name."""

    x_varies: str = "x_varies"
    y_varies: str = "y_varies"
    x_mean: str = "x_mean"
    y_mean: str = "y_mean"
    y_least: str = "y_least"
    x_variance: str = "x_variance"
    y_variance: str = "y_variance"
    covariance: str = "covariance"

    @classmethod
    def of(cls, x: str, y: str) -> LinearFit:
        """Build a fit whose summary statistics are aggregates over columns `x` and `y`."""
        stats = (f"avg({x})", f"avg({y})", f"min({y})")
        return cls(
            has_multiple_values(x),
            has_multiple_values(y),
            *stats,
            f"var_pop({x})",
            f"var_pop({y})",
            f"covar_pop({x}, {y})",
        )

    @property
    def correlation(self) -> str:
        """Pearson's r; null if either column is constant."""
        ratio = f"try_divide({self.covariance}, sqrt({self.x_variance}) * sqrt({self.y_variance}))"
        return f"IF({self.x_varies} AND {self.y_varies}, IF(abs({ratio}) > 1, sign({ratio}), {ratio}), NULL)"

    @property
    def slope(self) -> str:
        """The fitted slope; null for constant x, and exactly 0 for constant y."""
        return f"IF({self.x_varies}, IF({self.y_varies}, try_divide({self.covariance}, {self.x_variance}), 0D), NULL)"

    @property
    def intercept(self) -> str:
        """The fitted y at x = 0; null for constant x."""
        return f"(IF({self.y_varies}, {self.y_mean}, {self.y_least}) - {self.slope} * {self.x_mean})"

    def sensitivity(self, shock: float = ONE_PERCENT) -> str:
        """Return the predicted change in y when x changes by `shock`."""
        return f"({self.slope} * {literal(float(shock))})"


def classify_relationship(r: str) -> dict[str, str]:
    """Label the direction and strength of a correlation. An undefined correlation is 'Neutral' and 'Very Weak'."""
    when_clauses = " ".join(
        f"WHEN abs({r}) >= {literal(threshold)} THEN {literal(label)}"
        for label, threshold in STRENGTH_THRESHOLDS.items()
    )
    return {
        "relationship_direction": f"CASE WHEN {r} > 0 THEN 'Positive' WHEN {r} < 0 THEN 'Negative' ELSE 'Neutral' END",
        "relationship_strength": f"CASE {when_clauses} ELSE {literal(WEAKEST_STRENGTH_LABEL)} END",
    }
