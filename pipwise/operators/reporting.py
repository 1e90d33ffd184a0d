"""Unpivot the audit, normalization, performance and risk report metrics into one long-format table.

Each fact row has a `section`, an `item` within that section, a `metric`, an optional numeric `value`, and the
formatted display `text`.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from pipwise.functions.numbers import INFINITY
from pipwise.functions.sql import explode_records, extend, literal
from pipwise.plans.joins import union_by_name

FACT_COLUMNS = ("section", "item", "metric", "value", "text")
FACT_NUMBERS = ("section_number", "item_number", "metric_number")
FACT_ORDER = ("section_number", "item_number", "item", "metric_number")

# Patterns for `format_number`. TEXT_FORMAT marks a non-numeric metric.
COUNT_FORMAT = "#,##0"
AMOUNT_FORMAT = "#,##0.00"
USD = "$#,##0.00;$-#,##0.00"
PERCENT_FORMAT = "0.00'%'"
RATIO_FORMAT = "0.0000"
TEXT_FORMAT = None


class Section(NamedTuple):
    """Report layout for a result table: a label and format per column, and SQL for each row's item and sort order."""

    title: str
    metrics: Mapping[str, tuple[str, str | None]]
    item: str = "'All'"
    item_number: str = "0"


_PROFILE_METRICS = {
    "row_count": ("Rows", COUNT_FORMAT),
    "column_count": ("Columns", COUNT_FORMAT),
    "missing_values": ("Missing values", COUNT_FORMAT),
    "duplicate_rows": ("Duplicate rows", COUNT_FORMAT),
}
_OUTCOME_METRICS = {
    "total_trades": ("Total trades", COUNT_FORMAT),
    "winning_trades": ("Winning trades", COUNT_FORMAT),
    "losing_trades": ("Losing trades", COUNT_FORMAT),
    "win_rate_pct": ("Win rate", PERCENT_FORMAT),
}
_AMOUNT_METRICS = {
    "gross_pnl_usd": ("Gross PnL", USD),
    "commission_usd": ("Commission", USD),
    "net_pnl_usd": ("Net PnL", USD),
}
_EXTREME_METRICS = {
    "best_trade_usd": ("Best trade", USD),
    "worst_trade_usd": ("Worst trade", USD),
    "profit_factor": ("Profit factor", AMOUNT_FORMAT),
}
_SCORECARD_METRICS = (
    _OUTCOME_METRICS
    | _AMOUNT_METRICS
    | {"average_trade_usd": ("Average trade", USD)}
    | _EXTREME_METRICS
)
_FIT_METRICS = {
    "correlation": ("Correlation with portfolio PnL", RATIO_FORMAT),
    "r_squared": ("R-squared", RATIO_FORMAT),
}

# Report sections in display order, keyed by source table name.
SECTIONS = {
    "source_quality": Section(
        "Source data quality",
        {"file_name": ("Source", TEXT_FORMAT)}
        | _PROFILE_METRICS
        | {"validation_status": ("Validation status", TEXT_FORMAT)},
        item="dataset",
    ),
    "price_coverage": Section(
        "Price coverage",
        {
            "first_time": ("First bar", TEXT_FORMAT),
            "last_time": ("Last bar", TEXT_FORMAT),
            "pairs": ("Currency pairs", TEXT_FORMAT),
            "price_rows": ("Price rows", COUNT_FORMAT),
        },
    ),
    "data_volumes": Section(
        "Data volumes", {"row_count": ("Records", COUNT_FORMAT)}, item="dataset"
    ),
    "normalization_totals": Section(
        "Normalization",
        {
            "rows_processed": ("Rows processed", COUNT_FORMAT),
            "duplicate_trade_ids": ("Repeated trade ids", COUNT_FORMAT),
            "original_pnl_total": ("Logged PnL in mixed currencies", AMOUNT_FORMAT),
        }
        | _AMOUNT_METRICS,
    ),
    "pair_audit": Section(
        "Pair audit",
        {"trades": ("Trades", COUNT_FORMAT)} | _AMOUNT_METRICS,
        "pair_name",
        "position",
    ),
    "performance_summary": Section(
        "Overall performance",
        _OUTCOME_METRICS
        | {
            "breakeven_trades": ("Breakeven trades", COUNT_FORMAT),
            "total_gross_pnl_usd": ("Gross PnL", USD),
            "total_commission_usd": ("Commission", USD),
            "total_net_pnl_usd": ("Net PnL", USD),
            "average_net_pnl_usd": ("Average trade", USD),
            "median_net_pnl_usd": ("Median trade", USD),
            "winning_pnl_usd": ("Winning PnL", USD),
            "losing_pnl_usd": ("Losing PnL", USD),
        }
        | _EXTREME_METRICS
        | {"max_drawdown_usd": ("Maximum drawdown", USD)},
    ),
    "pair_performance": Section(
        "Pair performance", _SCORECARD_METRICS, "pair_name", "position"
    ),
    "strategy_performance": Section(
        "Strategy performance", _SCORECARD_METRICS, "strategy_name", "position"
    ),
    "scenario_validation": Section(
        "Scenario validation",
        _PROFILE_METRICS
        | {
            "scenarios": ("Valid scenarios", COUNT_FORMAT),
            "max_gap_usd": ("Largest gap between total and components", USD),
            "status": ("Reconciliation", TEXT_FORMAT),
        },
    ),
    "risk_profile": Section(
        "Portfolio risk",
        {
            "scenarios": ("Scenarios", COUNT_FORMAT),
            "expected_pnl_usd": ("Expected PnL", USD),
            "median_pnl_usd": ("Median PnL", USD),
            "volatility_usd": ("PnL volatility", USD),
            "loss_probability_pct": ("Probability of loss", PERCENT_FORMAT),
            "profit_probability_pct": ("Probability of profit", PERCENT_FORMAT),
            "worst_pnl_usd": ("Worst scenario PnL", USD),
            "best_pnl_usd": ("Best scenario PnL", USD),
            "var_95_usd": ("VaR 95%", USD),
            "cvar_95_usd": ("CVaR 95%", USD),
            "var_99_usd": ("VaR 99%", USD),
            "cvar_99_usd": ("CVaR 99%", USD),
        },
    ),
    "constant_factors": Section(
        "Factors that don't vary, so no sensitivity was fitted",
        {"min_shock": ("Only shock", RATIO_FORMAT)},
        "risk_factor",
    ),
    "stress_sensitivity": Section(
        "Stress sensitivity",
        _FIT_METRICS
        | {
            "concat_ws(' ', relationship_strength, relationship_direction)": (
                "Relationship",
                TEXT_FORMAT,
            ),
            "sensitivity_per_1pct_usd": ("Sensitivity per 1% shock", USD),
            "intercept_usd": ("Intercept", USD),
        },
        "risk_factor",
        "position",
    ),
    "dominant_factor": Section(
        "Dominant factor", {"risk_factor": ("Risk factor", TEXT_FORMAT)} | _FIT_METRICS
    ),
}


def report_facts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build fact rows for the `tables` listed in `SECTIONS`, including the `FACT_ORDER` sort columns."""
    facts = union_by_name(
        _section_facts(tables[name], section, section_number)
        for section_number, (name, section) in enumerate(SECTIONS.items())
        if name in tables
    )
    formatted_value = (
        f"IF(value = {INFINITY}, 'Infinite', format_number(value, pattern))"
    )
    return extend(facts, {"text": f"coalesce(words, {formatted_value})"}).select(
        *FACT_COLUMNS, *FACT_NUMBERS
    )


def _section_facts(df: DataFrame, section: Section, section_number: int) -> DataFrame:
    records = (
        {
            "metric_number": str(position),
            "metric": literal(label),
            "value": f"double({'NULL' if pattern is TEXT_FORMAT else column})",
            "words": f"string({column if pattern is TEXT_FORMAT else 'NULL'})",
            "pattern": literal(pattern or COUNT_FORMAT),
        }
        for position, (column, (label, pattern)) in enumerate(section.metrics.items())
    )
    return df.selectExpr(
        f"{section_number} AS section_number",
        f"{literal(section.title)} AS section",
        f"{section.item_number} AS item_number",
        f"{section.item} AS item",
        explode_records(records),
    )
