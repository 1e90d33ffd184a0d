"""Multiple linear regression of portfolio P&L on the stress factors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pipwise.functions.regression import ONE_PERCENT, has_multiple_values
from pipwise.functions.sql import aggregate, double, literal
from pipwise.models import linear
from pipwise.schemas import PORTFOLIO, SHOCKS


def multi_factor_model(
    scenarios: DataFrame,
    factors: Sequence[str] = SHOCKS,
    pnl: str = PORTFOLIO,
    test_every: int = 5,
) -> DataFrame:
    """Return one row with the least-squares coefficients and test set metrics.

    Scenarios whose ID is a multiple of `test_every` are held out for testing. Fitting and scoring take one scan each.
    If there is no unique solution, all columns except the counts are null.
    """
    is_test = f"(scenario_id % {int(test_every)} <=> 0)"
    moments_df = aggregate(
        scenarios.filter(f"NOT {is_test}"), [], linear.moments([*factors, pnl], "train")
    )
    coef_columns = ["intercept", *(f"coef{index}" for index in range(len(factors)))]
    coefficients = (
        linear.solve(moments_df, len(factors), "train")
        .select(*coef_columns)
        .collect()[0]
    )
    intercept, *slopes = map(double, coefficients)

    predicted = " + ".join(
        [intercept, *(f"{slope} * {factor}" for slope, factor in zip(slopes, factors))]
    )
    test_pnl = f"IF({is_test}, {pnl}, NULL)"
    mse = f"avg(pow({test_pnl} - ({predicted}), 2))"
    return aggregate(
        scenarios,
        [],
        {
            "train_scenarios": f"count_if(NOT {is_test})",
            "test_scenarios": f"count_if({is_test})",
            "intercept_usd": intercept,
            **{
                f"{factor}_per_1pct_usd": f"{slope} * {literal(ONE_PERCENT)}"
                for slope, factor in zip(slopes, factors)
            },
            "test_rmse_usd": f"sqrt({mse})",
            "test_r_squared": f"IF({has_multiple_values(test_pnl)}, 1 - try_divide({mse}, var_pop({test_pnl})), NULL)",
        },
    )
