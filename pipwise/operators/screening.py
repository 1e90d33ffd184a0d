"""Row-level validation of trades, bars and scenarios, with failure reasons for rejected rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pipwise.errors import InvalidDataError
from pipwise.functions.labels import is_known_label
from pipwise.functions.numbers import is_finite, is_positive
from pipwise.functions.sql import all_of, extend, literal, quoted
from pipwise.operators.cleaning import SOURCE_TEXT, converted_columns, was_malformed
from pipwise.schemas import BAR_NUMBERS, DIRECTIONS, SCENARIOS, SUPPORTED_PAIRS, TRADES


@dataclass(frozen=True)
class Screening:
    """A DataFrame and its per-column validation checks. A check that evaluates to null counts as failed."""

    subject: str
    rows: DataFrame
    checks: Mapping[str, str]

    @property
    def accepted(self) -> DataFrame:
        """The rows that pass every check."""
        return self.rows.filter(all_of(self.checks.values())).drop(SOURCE_TEXT)

    @property
    def rejected(self) -> DataFrame:
        """The rows that fail any check, with `failed_columns` added and converted columns restored to raw strings."""
        failure_exprs = ", ".join(
            f"IF({check}, NULL, {literal(column)})"
            for column, check in self.checks.items()
        )
        raw_columns = {
            name: f"{SOURCE_TEXT}.{quoted(name)}"
            for name in converted_columns(self.rows)
        }
        invalid_df = self.rows.filter(f"{all_of(self.checks.values())} IS NOT TRUE")
        return extend(
            invalid_df,
            raw_columns | {"failed_columns": f"concat_ws(',', array({failure_exprs}))"},
        ).drop(SOURCE_TEXT)

    def require_clean(self) -> None:
        """Raise `InvalidDataError` if any row is rejected."""
        count, example = self.rejected.selectExpr(
            "count(*)", "min(failed_columns)"
        ).collect()[0]
        if count:
            raise InvalidDataError(
                f"invalid {self.subject}: {count}, of which one fails on {example}"
            )


def trade_checks(pairs: Sequence[str] = SUPPORTED_PAIRS) -> dict[str, str]:
    """Return the per-column checks a trade must pass before its PnL can be computed in USD."""
    if cross_pairs := [pair for pair in pairs if "USD" not in pair.split("/")]:
        raise ValueError(
            f"a trade's own prices can't convert these pairs to USD: {', '.join(cross_pairs)}"
        )
    return {
        "pair_name": is_known_label("pair_name", pairs),
        "direction": is_known_label("direction", DIRECTIONS),
        "entry_price": is_positive("entry_price"),
        "exit_price": is_positive("exit_price"),
        "position_size": is_positive("position_size"),
        "commission": is_finite("commission"),
    }


def screen_trades(
    trades: DataFrame, pairs: Sequence[str] = SUPPORTED_PAIRS
) -> Screening:
    """Apply `trade_checks`. Timestamps and logged PnL parsed from text may be missing but must not be malformed."""
    checks = trade_checks(pairs)
    for column in converted_columns(trades):
        if column in TRADES.checked:
            checks.setdefault(column, f"NOT {was_malformed(column)}")
    return Screening("trades", trades, checks)


def screen_bars(bars: DataFrame) -> Screening:
    """Validate that each bar has a non-null timestamp and finite OHLCV values."""
    checks = {"bar_time": "bar_time IS NOT NULL"} | {
        column: is_finite(column) for column in BAR_NUMBERS
    }
    return Screening("price bars", bars, checks)


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Return valid bars with a non-null `pair_name`. Pair names are not normalized."""
    return screen_bars(bars).accepted.filter("pair_name IS NOT NULL")


def screen_scenarios(scenarios: DataFrame) -> Screening:
    """Validate that each scenario's three shocks and four PnL values are finite."""
    return Screening(
        "scenarios",
        scenarios,
        {column: is_finite(column) for column in SCENARIOS.checked},
    )
