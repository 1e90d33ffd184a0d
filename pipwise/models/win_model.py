"""Estimate a trade's win probability from the history of its signal and strategy.

The model is naive Bayes: the log-odds of a win are the overall historical log-odds plus one adjustment per feature.
Each feature value's win rate is smoothed towards the overall rate, so small samples have little influence.
Training is a single aggregation, and the fitted model is stored in DataFrames, so it scales to any number of strategies.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from pipwise.functions.measures import WIN_COUNT
from pipwise.functions.sql import aggregate, extend, literal
from pipwise.plans.joins import with_group_values
from pipwise.runtime import checkpoint
from pipwise.schemas import NET

FEATURES = ("signal_type", "strategy_name")

# Smoothing pseudocount: each feature value gets this many extra trades at the overall win rate.
PRIOR_TRADES = 50


def _log_odds(rate: str) -> str:
    return f"ln(({rate}) / (1 - ({rate})))"


@dataclass(frozen=True)
class WinModel:
    """The overall win rate and, for each feature, a lookup table of log-odds adjustments by value."""

    base_rate: float
    adjustments: dict[str, DataFrame]

    @classmethod
    def fit(
        cls,
        trades: DataFrame,
        features: Sequence[str] = FEATURES,
        prior_trades: int = PRIOR_TRADES,
    ) -> WinModel:
        """Fit the model on closed trades."""
        counts_df = checkpoint(
            aggregate(trades, features, {"wins": WIN_COUNT, "trades": "count(*)"})
        )
        win_count, trade_count = counts_df.selectExpr(
            "coalesce(sum(wins), 0)", "coalesce(sum(trades), 0)"
        ).collect()[0]
        base_rate = (win_count + 1) / (trade_count + 2)
        smoothed_rate = f"(sum(wins) + {literal(prior_trades * base_rate)}) / (sum(trades) + {literal(prior_trades)})"
        adjustment = f"{_log_odds(smoothed_rate)} - {_log_odds(literal(base_rate))}"
        return cls(
            base_rate,
            {
                name: aggregate(counts_df, [name], {f"_{name}_odds": adjustment})
                for name in features
            },
        )

    def score(self, trades: DataFrame) -> DataFrame:
        """Add `win_probability`. Null is treated as its own category, and unseen values get no adjustment."""
        for feature, lookup_df in self.adjustments.items():
            trades = with_group_values(trades, lookup_df, [feature])
        terms = [f"_{feature}_odds" for feature in self.adjustments]
        log_odds = " + ".join(
            [
                _log_odds(literal(self.base_rate)),
                *(f"coalesce({term}, 0)" for term in terms),
            ]
        )
        return extend(
            trades, {"win_probability": f"1 / (1 + exp(-({log_odds})))"}
        ).drop(*terms)


def score_later_trades(trades: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit on trades closed before `cutoff`, then score the remaining trades entered at or after it."""
    is_train = f"exit_time < {literal(cutoff)}"
    test_df = trades.filter(
        f"entry_time >= {literal(cutoff)} AND ({is_train}) IS NOT TRUE"
    )
    return WinModel.fit(trades.filter(is_train)).score(
        extend(test_df, {"is_win": f"{NET} > 0"})
    )
