"""PnL sensitivity to stress factors, estimated with a separate least-squares regression per factor."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from pipwise.errors import ConstantFactorError
from pipwise.functions.regression import (
    ONE_PERCENT,
    LinearFit,
    classify_relationship,
    has_multiple_values,
)
from pipwise.functions.sql import (
    aggregate,
    aggregate_and_unpivot,
    extend,
    literal,
    quoted,
)
from pipwise.plans.blocks import over
from pipwise.runtime import checkpoint
from pipwise.schemas import PORTFOLIO, RISK_FACTORS

# Correlations equal to this many decimal places are treated as tied when selecting the dominant factor.
_TIE_DECIMALS = 9

# Round to this many decimal places so that floating-point error does not make the ranking nondeterministic.
_NOISE_DECIMALS = 12


def constant_factors(
    scenarios: DataFrame,
    factors: Mapping[str, str] = RISK_FACTORS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each factor's min and max shock, flagging factors with fewer than two distinct values."""
    records = (
        {
            "risk_factor": literal(label),
            "scenarios": "count(*)",
            "min_shock": f"min({factor})",
            "max_shock": f"max({factor})",
            "is_constant": f"NOT {has_multiple_values(factor)}",
        }
        for factor, label in factors.items()
    )
    return aggregate_and_unpivot(scenarios, by, records)


def factor_regression(
    scenarios: DataFrame,
    factors: Mapping[str, str] = RISK_FACTORS,
    pnls: Sequence[str] = (PORTFOLIO,),
    by: Sequence[str] = (),
    shock: float = ONE_PERCENT,
) -> DataFrame:
    """Compute correlation, sensitivity to `shock` and intercept for each factor and PnL column in one aggregation."""
    records = (
        {"risk_factor": literal(label), "pnl_column": literal(pnl)}
        | LinearFit.of(factor, pnl)._asdict()
        for factor, label in factors.items()
        for pnl in pnls
    )
    fit = LinearFit()
    return aggregate_and_unpivot(scenarios, by, records).selectExpr(
        *by,
        "risk_factor",
        "pnl_column",
        f"{fit.correlation} AS correlation",
        f"pow({fit.correlation}, 2) AS r_squared",
        f"{fit.sensitivity(shock)} AS sensitivity_per_1pct_usd",
        f"{fit.intercept} AS intercept_usd",
    )


def factor_correlation(
    scenarios: DataFrame,
    factors: Mapping[str, str] = RISK_FACTORS,
    pnl: str = PORTFOLIO,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the Pearson correlation and R-squared between each factor and `pnl`."""
    return factor_regression(scenarios, factors, [pnl], by).select(
        *by, "risk_factor", "correlation", "r_squared"
    )


def rank_factors(fits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Prepend `position`, ordered by descending absolute correlation with nulls last, breaking ties on factor name."""
    sort_key = f"round(abs(correlation), {_NOISE_DECIMALS}) DESC NULLS LAST"
    position = f"row_number() {over(by, [sort_key, 'risk_factor'])} AS position"
    return fits.selectExpr(position, *map(quoted, fits.columns))


def stress_sensitivity(
    scenarios: DataFrame,
    factors: Mapping[str, str] = RISK_FACTORS,
    pnl: str = PORTFOLIO,
    by: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Rank and classify factors by their correlation with `pnl`. Constant factors get null metrics.

    If `strict`, eagerly checkpoint the result and raise `ConstantFactorError` if any factor is constant.
    """
    fits = extend(
        factor_regression(scenarios, factors, [pnl], by),
        classify_relationship("correlation"),
    )
    sensitivities = fits.select(
        *by,
        "risk_factor",
        "correlation",
        "relationship_direction",
        "relationship_strength",
        "sensitivity_per_1pct_usd",
        "intercept_usd",
        "r_squared",
    )
    ranked_df = rank_factors(sensitivities, by)
    if strict:
        ranked_df = checkpoint(ranked_df)
        unfitted_labels = (
            ranked_df.filter("intercept_usd IS NULL")
            .selectExpr("collect_set(risk_factor)")
            .collect()[0][0]
        )
        if constant_labels := [
            label for label in factors.values() if label in unfitted_labels
        ]:
            raise ConstantFactorError(
                f"too few distinct values to fit a sensitivity to {', '.join(constant_labels)}"
            )
    return ranked_df


def top_factor(ranked_df: DataFrame) -> DataFrame:
    """Return each group's top-ranked `stress_sensitivity` row, unless its correlation is null."""
    return ranked_df.filter("position = 1 AND correlation IS NOT NULL")


def dominant_factor(
    scenarios: DataFrame,
    factors: Mapping[str, str] = RISK_FACTORS,
    pnl: str = PORTFOLIO,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the factor most strongly correlated with `pnl` per group, omitting groups with no defined correlation."""
    correlations = {
        f"_r_{factor}": LinearFit.of(factor, pnl).correlation for factor in factors
    }
    candidates = ", ".join(
        f"IF({r} IS NULL, NULL, struct(-round(abs({r}), {_TIE_DECIMALS}), {literal(label)} AS label, {r} AS r))"
        for r, label in zip(correlations, factors.values())
    )
    return (
        aggregate(scenarios, by, correlations | {"scenarios": "count(*)"})
        .selectExpr("*", f"array_min(array({candidates})) AS top")
        .filter("top IS NOT NULL")
        .selectExpr(
            *by,
            "top.label AS risk_factor",
            "top.r AS correlation",
            "top.r * top.r AS r_squared",
            "scenarios",
        )
    )


def regression_line(
    scenarios: DataFrame,
    factor: str = "parallel_shift",
    pnl: str = PORTFOLIO,
    points: int = 200,
) -> DataFrame:
    """Return fitted PnL at evenly spaced shocks from the factor's min to max, or no rows if the factor is constant."""
    if points < 2:
        raise ValueError("a line needs at least two points")
    fit = LinearFit.of(factor, pnl)
    measures = {
        "low": f"min({factor})",
        "high": f"max({factor})",
        "slope": fit.slope,
        "intercept": fit.intercept,
        "correlation": fit.correlation,
    }
    last_index = int(points) - 1
    shock = f"IF(point_number = {last_index}, high, low + point_number * ((high - low) / {last_index}))"
    return (
        aggregate(scenarios, [], measures)
        .filter("low < high")
        .selectExpr("*", f"explode(sequence(0, {last_index})) AS point_number")
        .selectExpr(
            "point_number",
            f"{shock} AS {factor}",
            f"intercept + slope * {shock} AS fitted_pnl_usd",
            "correlation",
            "correlation * correlation AS r_squared",
            f"slope * {literal(ONE_PERCENT)} AS sensitivity_per_1pct_usd",
        )
    )
