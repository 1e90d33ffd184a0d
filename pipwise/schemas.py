"""Schemas, CSV header mappings and allowed categorical values for the trading desk's datasets."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

# Currency pairs whose PnL can be converted to USD using the trade's own prices, and the valid trade directions.
SUPPORTED_PAIRS = ("EUR/USD", "GBP/USD", "AUD/USD", "USD/JPY", "USD/INR")
DIRECTIONS = ("LONG", "SHORT")

# CSV values that are treated as null.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

BAR_NUMBERS = ("open_price", "high_price", "low_price", "close_price", "volume")

# Maps each shock column to its risk factor label in the output.
RISK_FACTORS = {
    "parallel_shift": "ParallelShift",
    "vol_shock": "VolShock",
    "corr_shock": "CorrShock",
}
SHOCKS = tuple(RISK_FACTORS)
COMPONENTS = ("eurusd_pnl", "usdjpy_pnl", "gbpusd_pnl")
PORTFOLIO = "portfolio_pnl"
SCENARIO_PNLS = (*COMPONENTS, PORTFOLIO)

NET = "net_pnl_usd"
USD_AMOUNTS = ("gross_pnl_usd", "commission_usd", NET)

# Columns added by trade normalization.
COMPUTED_COLUMNS = (
    *(
        "original_pnl",
        "original_pnl_pips",
        "signed_price_move",
        "pip_size",
        "corrected_pnl_pips",
        "gross_pnl_quote",
    ),
    *("quote_to_usd_divisor", *USD_AMOUNTS, "pnl_unit"),
)


class Field(NamedTuple):
    """A column definition: column name, CSV header name and Spark data type."""

    name: str
    header: str
    dtype: str


@dataclass(frozen=True)
class Dataset:
    """The schema of an input dataset. A malformed value in any `checked` column invalidates the whole record.

    All `fields` are required except those listed in `optional`, which are filled with null when missing.
    """

    name: str
    title: str
    fields: tuple[Field, ...]
    checked: tuple[str, ...]
    optional: tuple[str, ...] = ()

    @property
    def headers(self) -> dict[str, str]:
        """Mapping of column name to CSV header name."""
        return {field.name: field.header for field in self.fields}

    @property
    def required(self) -> dict[str, str]:
        """The `headers` mapping, excluding optional columns."""
        return {
            name: header
            for name, header in self.headers.items()
            if name not in self.optional
        }

    @property
    def types(self) -> dict[str, str]:
        """Mapping of column name to Spark data type."""
        return {field.name: field.dtype for field in self.fields}

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{field.name} {field.dtype}" for field in self.fields)


TRADES = Dataset(
    name="trades",
    title="Trade Log Data",
    fields=(
        Field("trade_id", "TradeID", "bigint"),
        Field("pair_name", "PairName", "string"),
        Field("strategy_name", "StrategyName", "string"),
        Field("signal_type", "SignalType", "string"),
        Field("direction", "Direction", "string"),
        Field("entry_price", "EntryPrice", "double"),
        Field("exit_price", "ExitPrice", "double"),
        Field("entry_time", "EntryDateTime", "timestamp_ntz"),
        Field("exit_time", "ExitDateTime", "timestamp_ntz"),
        Field("position_size", "PositionSize", "double"),
        Field("pnl", "PnL", "double"),
        Field("pnl_pips", "PnL_Pips", "double"),
        Field("holding_days", "HoldingDays", "double"),
        Field("commission", "Commission", "double"),
        Field("is_open", "IsOpen", "boolean"),
    ),
    checked=(
        "entry_price",
        "exit_price",
        "position_size",
        "pnl",
        "pnl_pips",
        "commission",
        "entry_time",
        "exit_time",
    ),
)

# Reduced trade schema that requires only the eleven columns used to recompute and audit PnL.
MINIMAL_TRADES = replace(
    TRADES,
    fields=tuple(
        field
        for field in TRADES.fields
        if field.name not in ("signal_type", "holding_days", "is_open")
    ),
    optional=("strategy_name",),
)

PRICES = Dataset(
    name="prices",
    title="Forex Price Data",
    fields=(
        Field("bar_time", "DateTime", "timestamp_ntz"),
        Field("pair_name", "PairName", "string"),
        Field("open_price", "Open", "double"),
        Field("high_price", "High", "double"),
        Field("low_price", "Low", "double"),
        Field("close_price", "Close", "double"),
        Field("volume", "Volume", "double"),
    ),
    checked=("bar_time", *BAR_NUMBERS),
)

SCENARIOS = Dataset(
    name="scenarios",
    title="Monte Carlo Data",
    fields=(
        Field("scenario_id", "ScenarioID", "bigint"),
        Field("parallel_shift", "ParallelShift", "double"),
        Field("vol_shock", "VolShock", "double"),
        Field("corr_shock", "CorrShock", "double"),
        Field("eurusd_pnl", "EURUSD_PnL", "double"),
        Field("usdjpy_pnl", "USDJPY_PnL", "double"),
        Field("gbpusd_pnl", "GBPUSD_PnL", "double"),
        Field("portfolio_pnl", "PortfolioPnL", "double"),
    ),
    checked=(*SHOCKS, *SCENARIO_PNLS),
)

DATASETS = (TRADES, PRICES, SCENARIOS)

# The normalized trade log columns required by the performance job.
NORMALIZED_TRADES = Dataset(
    name="normalized trades",
    title="Normalized Trade Log",
    fields=(
        Field("trade_id", "TradeID", "bigint"),
        Field("pair_name", "PairName", "string"),
        Field("strategy_name", "StrategyName", "string"),
        Field("exit_time", "ExitDateTime", "timestamp_ntz"),
        Field("gross_pnl_usd", "GrossPnL_USD", "double"),
        Field("commission_usd", "Commission_USD", "double"),
        Field("net_pnl_usd", "NetPnL_USD", "double"),
    ),
    checked=USD_AMOUNTS,
)

# DDL schemas of the Parquet tables in a data directory.
TABLE_SCHEMAS = {
    "trade_log": f"{TRADES.ddl}, logged_at timestamp_ntz",
    "trade_corrections": f"correction_id bigint, is_cancelled boolean, {TRADES.ddl}, logged_at timestamp_ntz",
    "price_bars": f"feed_id bigint, {PRICES.ddl}, received_at timestamp_ntz",
    "risk_scenarios": f"{SCENARIOS.ddl}, run_id bigint",
    "source_files": "file_id bigint, dataset_name string, file_name string, received_at timestamp_ntz, csv_text string",
    "session_hours": "session_name string, open_hour int, close_hour int",
}

# Header names expected by downstream spreadsheets and dashboards. These override the default rule in `header_name`.
_HEADERS = {
    field.name: field.header
    for dataset in (*DATASETS, NORMALIZED_TRADES)
    for field in dataset.fields
} | {
    "original_pnl_pips": "OriginalPnL_Pips",
    "corrected_pnl_pips": "CorrectedPnL_Pips",
    "gross_pnl_quote": "GrossPnL_QuoteCurrency",
    "quote_to_usd_divisor": "QuoteToUSD_Divisor",
    "pnl_unit": "PnL_Unit",
    "row_count": "Rows",
    "column_count": "Columns",
    "metric_value": "Value",
    "correlation": "CorrelationWithPortfolioPnL",
    "sensitivity_per_1pct_usd": "SensitivityPer1PctShock_USD",
    "intercept_usd": "RegressionIntercept_USD",
    "r_squared": "R_Squared",
}
_HEADER_WORDS = {
    "id": "ID",
    "pnl": "PnL",
    "usd": "_USD",
    "pct": "_Pct",
    "var": "VaR",
    "cvar": "CVaR",
}


def header_name(column: str) -> str:
    """Convert a library column name to its CSV header, e.g. 'total_net_pnl_usd' to 'TotalNetPnL_USD'."""
    words = column.split("_")
    if column in _HEADERS or not column.islower() or not all(words):
        return _HEADERS.get(column, column)
    return "".join(_HEADER_WORDS.get(word, word.capitalize()) for word in words)
