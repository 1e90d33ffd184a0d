"""Value at risk and expected shortfall, computed from input scenarios or realized daily PnL.

At 95% confidence, the cutoff is the exact 5th percentile of PnL and the tail is every row at or below it.
Value at risk (VaR) is the loss at the cutoff, and expected shortfall (CVaR) is the mean loss in the tail. Both are
reported as non-negative amounts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from pipwise.functions.measures import as_loss, scenario_measures, select_trade_measures
from pipwise.functions.numbers import percent, round_to_cents
from pipwise.functions.regression import has_multiple_values
from pipwise.functions.sql import (
    aggregate,
    aggregate_and_unpivot,
    explode_records,
    double,
    extend,
    literal,
    alias_expressions,
)
from pipwise.operators.equity import with_exit_date
from pipwise.plans.blocks import Blocks, over
from pipwise.plans.joins import with_group_values
from pipwise.plans.quantiles import (
    MEDIAN,
    as_probability,
    column_quantiles,
    floor_rank,
    interpolate,
    quantiles,
)
from pipwise.plans.scans import running_totals
from pipwise.schemas import COMPONENTS, NET, PORTFOLIO

# Confidence levels in percent.
LEVELS = (95, 99)

# Labels for the rows that precede VaR and CVaR in the risk metrics table.
_METRIC_LABELS = {
    "scenarios": "Total Monte Carlo Scenarios",
    "expected_pnl_usd": "Expected Portfolio PnL USD",
    "median_pnl_usd": "Median Portfolio PnL USD",
    "volatility_usd": "Portfolio PnL Volatility USD",
    "loss_probability_pct": "Probability of Loss Percent",
    "profit_probability_pct": "Probability of Profit Percent",
    "worst_pnl_usd": "Worst Scenario PnL USD",
    "best_pnl_usd": "Best Scenario PnL USD",
}


def tail_probability(level: float) -> Fraction:
    """Return the fraction of outcomes in the tail at the given confidence level."""
    return 1 - as_probability(level)


def level_column(measure: str, level: float) -> str:
    """Return the column name for a measure at a confidence level, e.g. var_95_usd or cvar_97_5_usd."""
    return f"{measure}_{level:g}_usd".replace(".", "_")


def _tail_column(level: float) -> str:
    return level_column("tail", level)


def _tail_probabilities(levels: Sequence[float]) -> dict[str, Fraction]:
    return {_tail_column(level): tail_probability(level) for level in levels}


def _tail_mean(level: float, column: str) -> str:
    return f"try_divide({_tail_column(level)}.sum_{column}, {_tail_column(level)}.rows)"


def metric_labels(levels: Sequence[float] = LEVELS) -> dict[str, str]:
    """Map the `risk_profile` metric columns to their report labels, in display order."""
    labels = dict(_METRIC_LABELS)
    for level in levels:
        labels[level_column("var", level)] = f"VaR {level:g} Percent USD"
        labels[level_column("cvar", level)] = f"CVaR {level:g} Percent USD"
    return labels


def risk_profile(
    scenarios: DataFrame,
    pnl: str = PORTFOLIO,
    levels: Sequence[float] = LEVELS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute all risk metrics in wide format: `pnl` statistics, VaR and CVaR at each level, then the cutoffs."""
    cutoffs = {
        level_column("cutoff", level): f"{_tail_column(level)}.cutoff"
        for level in levels
    }
    metrics = {"median_pnl_usd": "middle.cutoff"} | cutoffs
    for level in levels:
        metrics[level_column("var", level)] = as_loss(f"{_tail_column(level)}.cutoff")
        metrics[level_column("cvar", level)] = as_loss(_tail_mean(level, pnl))
    probabilities = {"middle": MEDIAN} | _tail_probabilities(levels)
    profile = quantiles(
        scenarios, pnl, probabilities, by, sums=[pnl], measures=scenario_measures(pnl)
    )
    return extend(profile, metrics).select(*by, *metric_labels(levels), *cutoffs)


def scenario_statistics(
    scenarios: DataFrame, pnl: str = PORTFOLIO, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, exact median, volatility, loss and profit probabilities, min and max of `pnl`."""
    return risk_profile(scenarios, pnl, (), by)


def metric_rows(
    profile: DataFrame, levels: Sequence[float] = LEVELS, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot a `risk_profile` result into numbered, labeled rows."""
    records = (
        {
            "position": str(position),
            "metric": literal(label),
            "metric_value": f"double({column})",
        }
        for position, (column, label) in enumerate(
            metric_labels(levels).items(), start=1
        )
    )
    return profile.selectExpr(*by, explode_records(records))


def risk_metrics(
    scenarios: DataFrame,
    pnl: str = PORTFOLIO,
    levels: Sequence[float] = LEVELS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the risk metrics table, with one numbered, labeled row per `risk_profile` metric."""
    return metric_rows(risk_profile(scenarios, pnl, levels, by), levels, by)


def tail_risk(
    scenarios: DataFrame,
    pnl: str = PORTFOLIO,
    levels: Sequence[float] = LEVELS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the cutoff, tail size, VaR and CVaR, with one row per group and confidence level."""
    return _explode_tail_metrics(
        quantiles(scenarios, pnl, _tail_probabilities(levels), by, sums=[pnl]),
        pnl,
        levels,
        by,
    )


def _explode_tail_metrics(
    tail_stats: DataFrame, pnl: str, levels: Sequence[float], by: Sequence[str]
) -> DataFrame:
    records = (
        {
            "confidence_pct": literal(level),
            "cutoff_usd": f"{_tail_column(level)}.cutoff",
            "tail_scenarios": f"{_tail_column(level)}.rows",
            "var_usd": as_loss(f"{_tail_column(level)}.cutoff"),
            "cvar_usd": as_loss(_tail_mean(level, pnl)),
        }
        for level in levels
    )
    return tail_stats.filter("value_count > 0").selectExpr(
        *by, explode_records(records)
    )


def tail_quantiles(
    scenarios: DataFrame,
    pnl: str = PORTFOLIO,
    levels: Sequence[float] = LEVELS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Select only the cutoffs and VaR from `tail_risk`, which lets Spark prune the tail sums."""
    return tail_risk(scenarios, pnl, levels, by).select(
        *by, "confidence_pct", "cutoff_usd", "var_usd"
    )


def expected_shortfall(
    scenarios: DataFrame,
    pnl: str = PORTFOLIO,
    levels: Sequence[float] = LEVELS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Select the tail size and mean tail loss (CVaR) from `tail_risk`."""
    return tail_risk(scenarios, pnl, levels, by).select(
        *by, "confidence_pct", "tail_scenarios", "cvar_usd"
    )


def value_at_risk(
    scenarios: DataFrame, pnls: Sequence[str], levels: Sequence[float] = LEVELS
) -> DataFrame:
    """Compute `tail_risk` for each PnL column independently, sharing the same passes over the data."""
    tail_stats = column_quantiles(
        scenarios, {pnl: pnl for pnl in pnls}, _tail_probabilities(levels)
    )
    return _explode_tail_metrics(
        tail_stats.withColumnRenamed("column_name", "pnl_column"),
        "value",
        levels,
        ["pnl_column"],
    )


def book_risk(
    scenarios: DataFrame, books: Mapping[str, str], levels: Sequence[float] = LEVELS
) -> DataFrame:
    """Return one row per non-empty book with its scenario count, worst PnL, and VaR and CVaR at each level."""
    tail_stats = column_quantiles(
        scenarios, books, {"worst": Fraction(0)} | _tail_probabilities(levels)
    )
    metrics = {
        "book": "column_name",
        "scenarios": "value_count",
        "worst_pnl_usd": "worst.cutoff",
    }
    for level in levels:
        metrics[level_column("var", level)] = as_loss(f"{_tail_column(level)}.cutoff")
        metrics[level_column("cvar", level)] = as_loss(_tail_mean(level, "value"))
    return tail_stats.filter("value_count > 0").selectExpr(*alias_expressions(metrics))


def tail_scenarios(
    scenarios: DataFrame,
    pnl: str = PORTFOLIO,
    level: float = 95,
    by: Sequence[str] = (),
    inner_level: float = 99,
) -> DataFrame:
    """Return each group's tail rows with `cutoff_usd`. `in_inner_tail` flags rows also in the `inner_level` tail."""
    cutoffs = quantiles(
        scenarios, pnl, _tail_probabilities([level, inner_level]), by
    ).selectExpr(
        *by,
        f"{_tail_column(level)}.cutoff AS cutoff_usd",
        f"{_tail_column(inner_level)}.cutoff AS _inner_cutoff",
    )
    tail_df = with_group_values(scenarios, cutoffs, by).filter(f"{pnl} <= cutoff_usd")
    return extend(tail_df, {"in_inner_tail": f"{pnl} <= _inner_cutoff"}).drop(
        "_inner_cutoff"
    )


def tail_contributions(
    scenarios: DataFrame,
    components: Sequence[str] = COMPONENTS,
    pnl: str = PORTFOLIO,
    levels: Sequence[float] = LEVELS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each component's mean loss in the portfolio tail and its share of the total. Hedges are negative."""
    tail_stats = quantiles(
        scenarios, pnl, _tail_probabilities(levels), by, sums=[*components, pnl]
    )
    records = (
        {
            "confidence_pct": literal(level),
            "component": literal(component),
            "tail_scenarios": f"{_tail_column(level)}.rows",
            "contribution_usd": f"0 - {_tail_mean(level, component)}",
            "share_pct": percent(_tail_mean(level, component), _tail_mean(level, pnl)),
        }
        for level in levels
        for component in components
    )
    return tail_stats.filter("value_count > 0").selectExpr(
        *by, explode_records(records)
    )


def approx_tail_risk(
    scenarios: DataFrame,
    pnl: str = PORTFOLIO,
    levels: Sequence[float] = LEVELS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate `tail_risk` in two scans without a sort: estimate the cutoffs, then aggregate their tails exactly.

    The relative rank error of each cutoff is at most about 1 / `accuracy`.
    """
    probabilities = [float(tail_probability(level)) for level in levels]
    estimates = scenarios.approxQuantile(pnl, probabilities, 1 / accuracy) or [
        None
    ] * len(levels)
    records = []
    for level, estimate in zip(levels, estimates):
        cutoff = double(estimate)
        records.append(
            {
                "confidence_pct": literal(level),
                "scenarios": f"count({pnl})",
                "cutoff_usd": cutoff,
                "tail_scenarios": f"count_if({pnl} <= {cutoff})",
                "var_usd": as_loss(cutoff),
                "cvar_usd": as_loss(f"avg(IF({pnl} <= {cutoff}, {pnl}, NULL))"),
            }
        )
    return aggregate_and_unpivot(scenarios, [], records).filter("scenarios > 0")


def _id_range_condition(from_id: int | None, to_id: int | None) -> str:
    return f"scenario_id >= {literal(from_id)} AND scenario_id <= {literal(to_id)}"


def slice_scenarios(
    scenarios: DataFrame, from_id: int | None, to_id: int | None
) -> DataFrame:
    """Filter scenarios to IDs from `from_id` to `to_id`, inclusive. The predicate is pushed down to the scan."""
    return scenarios.filter(_id_range_condition(from_id, to_id))


def get_middle_id_range(scenarios: DataFrame) -> tuple[int | None, int | None]:
    """Return the bounds of the middle half of the scenario ID range, or (None, None) if there are no IDs."""
    min_id, max_id = split_id_range(scenarios)["all"]
    return (
        (None, None)
        if min_id is None
        else (min_id + (max_id - min_id) // 4, max_id - (max_id - min_id) // 4)
    )


def split_id_range(scenarios: DataFrame) -> dict[str, tuple[int | None, int | None]]:
    """Return the full scenario ID range and its lower and upper halves. Bounds are None if there are no IDs."""
    min_id, max_id = scenarios.selectExpr(
        "min(scenario_id)", "max(scenario_id)"
    ).collect()[0]
    if min_id is None:
        return dict.fromkeys(("all", "lower", "upper"), (None, None))
    mid_id = (min_id + max_id) // 2
    return {
        "all": (min_id, max_id),
        "lower": (min_id, mid_id),
        "upper": (mid_id + 1, max_id),
    }


def scenario_kpis(
    scenarios: DataFrame,
    ranges: dict[str, tuple[int | None, int | None]],
    pnl: str = PORTFOLIO,
) -> DataFrame:
    """Compute mean, max and min PnL for each named scenario ID range, in one scan with predicate pushdown."""
    records = []
    for name, (from_id, to_id) in ranges.items():
        pnl_in_range = f"IF({_id_range_condition(from_id, to_id)}, {pnl}, NULL)"
        records.append(
            {
                "range_name": literal(name),
                "from_id": f"try_cast({literal(from_id)} AS BIGINT)",
                "to_id": f"try_cast({literal(to_id)} AS BIGINT)",
                "scenarios": f"count({pnl_in_range})",
                "average_pnl_usd": f"avg({pnl_in_range})",
                "max_pnl_usd": f"max({pnl_in_range})",
                "min_pnl_usd": f"min({pnl_in_range})",
            }
        )
    in_any_range = " OR ".join(
        f"({_id_range_condition(*bounds)})" for bounds in ranges.values()
    )
    return aggregate_and_unpivot(scenarios.filter(in_any_range), [], records).filter(
        "to_id IS NOT NULL"
    )


def _daily_profit(trades: DataFrame, by: Sequence[str]) -> DataFrame:
    return aggregate(
        with_exit_date(trades), [*by, "exit_date"], select_trade_measures(NET)
    )


def _tail_cutoff_expr(sorted_array: str, level: float) -> str:
    """Build a SQL expression for the interpolated tail cutoff of a sorted array."""
    count = f"size({sorted_array})"
    probability = tail_probability(level)
    rank = f"int({floor_rank(count, probability)})"
    return interpolate(
        f"get({sorted_array}, {rank})",
        f"get({sorted_array}, {rank} + 1)",
        count,
        probability,
    )


def historical_var(
    trades: DataFrame, by: Sequence[str], levels: Sequence[float] = LEVELS
) -> DataFrame:
    """Compute VaR and CVaR of each group's realized daily PnL, using only days with closed trades.

    Trades are aggregated by day first, so each collected array is bounded by the number of days, not trade volume.
    """
    statistics = {
        "trading_days": "count(*)",
        "mean_day_usd": f"avg({NET})",
        "volatility_usd": f"stddev_samp({NET})",
        "worst_day_usd": f"min({NET})",
    }
    history = aggregate(
        _daily_profit(trades, by),
        by,
        statistics | {"_days": f"sort_array(collect_list({NET}))"},
    )
    history = extend(
        history,
        {_tail_column(level): _tail_cutoff_expr("_days", level) for level in levels},
    )
    metrics = {}
    for level in levels:
        tail = f"filter(_days, profit -> profit <= {_tail_column(level)})"
        tail_mean = f"try_divide(aggregate({tail}, 0D, (so_far, profit) -> so_far + profit), size({tail}))"
        metrics[level_column("var", level)] = as_loss(_tail_column(level))
        metrics[level_column("cvar", level)] = as_loss(tail_mean)
    return history.selectExpr(*by, *statistics, *alias_expressions(metrics))


def risk_adjusted_returns(trades: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's risk-adjusted returns, using only days with closed trades. Ratios are not annualized.

    The Sharpe ratio divides mean daily PnL by its standard deviation, and the Sortino ratio by its downside deviation.
    The recovery factor is total PnL over maximum end-of-day drawdown. A ratio is null if its denominator is zero.
    """
    equity_curve = running_totals(
        Blocks.whole(_daily_profit(trades, by), ["exit_date"], by), NET
    )
    max_drawdown = "max(running_peak - running_total)"
    return aggregate(
        equity_curve,
        by,
        {
            "trading_days": "count(*)",
            NET: f"sum({NET})",
            "sharpe_ratio": f"IF({has_multiple_values(round_to_cents(NET))}, try_divide(avg({NET}), stddev_samp({NET})), NULL)",
            "sortino_ratio": f"try_divide(avg({NET}), sqrt(avg(pow(least(0, {NET}), 2))))",
            "max_drawdown_usd": max_drawdown,
            "recovery_factor": f"try_divide(sum({NET}), {max_drawdown})",
        },
    )


def var_backtest(
    trades: DataFrame, by: Sequence[str], level: float = 95, lookback_days: int = 20
) -> DataFrame:
    """Flag days whose loss exceeds the VaR of the previous `lookback_days` trading days, both rounded to cents."""
    window = over(
        by,
        ["exit_date"],
        f"ROWS BETWEEN {int(lookback_days)} PRECEDING AND 1 PRECEDING",
    )
    var_column = level_column("var", level)
    return (
        extend(
            _daily_profit(trades, by),
            {"_days": f"sort_array(collect_list({NET}) {window})"},
        )
        .filter(f"size(_days) = {int(lookback_days)}")
        .selectExpr(
            *by,
            "exit_date",
            NET,
            f"{as_loss(_tail_cutoff_expr('_days', level))} AS {var_column}",
        )
        .selectExpr(
            "*",
            f"{round_to_cents(NET)} < {round_to_cents(f'-{var_column}')} AS is_breach",
        )
    )
