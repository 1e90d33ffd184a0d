"""An autoregressive model of returns for each price series, evaluated against a zero-return baseline."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from pipwise.functions.sql import aggregate, extend
from pipwise.models import linear
from pipwise.operators.market import SERIES_KEYS, bar_return, close_series
from pipwise.plans.scans import with_row_number, with_lookback


def price_forecast(
    bars: DataFrame,
    lags: int = 3,
    min_examples: int = 30,
    train_fraction: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Fit an AR(`lags`) model to the returns of each series and return its test RMSE and next-close forecast.

    The earliest `train_fraction` of the examples is used for training and the rest for testing. Series that are too
    short or have no unique solution are dropped. A single aggregation covers training, evaluation and forecasting,
    regardless of series length.
    """
    series = with_row_number(close_series(bars), "bar_number", length="bar_count")
    lag_exprs = {
        f"lag{lag}": f"lag(bar_return, {lag}) {series.within()}"
        for lag in range(1, lags + 1)
    }
    warm_up = lags + 1

    def add_returns(closes: DataFrame) -> DataFrame:
        return extend(extend(closes, {"bar_return": bar_return(series)}), lag_exprs)

    train_count = f"(bar_count - {warm_up}) * {train_fraction.numerator} DIV {train_fraction.denominator}"
    examples_df = (
        with_lookback(series, warm_up, add_returns)
        .filter(
            f"bar_number > {warm_up} AND bar_count - {warm_up} >= {int(min_examples)}"
        )
        .selectExpr("*", f"bar_number - {warm_up} > {train_count} AS is_test")
    )

    variables = [*lag_exprs, "bar_return"]
    latest_returns = {
        f"last_{name}": f"max_by({name}, bar_number)"
        for name in ["bar_return", *lag_exprs][:lags]
    }
    stats_df = aggregate(
        examples_df,
        SERIES_KEYS,
        {
            "train_examples": "count_if(NOT is_test)",
            "test_examples": "count_if(is_test)",
            "baseline_rmse": "sqrt(avg(IF(is_test, bar_return * bar_return, NULL)))",
            "last_close": "max_by(close_price, bar_number)",
            **latest_returns,
            **linear.moments(variables, "train", "NOT is_test"),
            **linear.moments(variables, "test", "is_test"),
        },
    )
    result_fields = (
        f"sqrt({linear.mean_squared_error(lags, 'test')}) AS test_rmse, baseline_rmse, last_close,"
        f" last_close * (1 + {linear.prediction(list(latest_returns))}) AS next_close"
    )
    # Drop unsolved series with a generator. A filter would be pushed down and repeat the entire Gaussian elimination.
    return linear.solve(stats_df, lags, "train").selectExpr(
        *SERIES_KEYS,
        "train_examples",
        "test_examples",
        f"inline(IF(intercept IS NULL, NULL, array(struct({result_fields}))))",
    )
