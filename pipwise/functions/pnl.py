"""Recompute a trade's P&L from its prices and convert it to USD.

Amounts are doubles, evaluated as move * size / divisor - commission and never rounded. Evaluation order matters: a
trade is classified as a win, a loss or a breakeven by the exact sign of that result.
"""

from __future__ import annotations

from pipwise.functions.sql import literal

# Pip sizes in units of the quote currency.
YEN_PAIR = "USD/JPY"
YEN_PIP = 0.01
STANDARD_PIP = 0.0001


def signed_move(
    direction: str = "direction",
    entry_price: str = "entry_price",
    exit_price: str = "exit_price",
) -> str:
    """Return the price move, positive when it is in the trade's favour."""
    return f"IF({direction} = 'LONG', ({exit_price}) - ({entry_price}), ({entry_price}) - ({exit_price}))"


def pip_size(pair: str = "pair_name") -> str:
    """Return the pip size for a normalized currency pair name."""
    return (
        f"IF({pair} = {literal(YEN_PAIR)}, {literal(YEN_PIP)}, {literal(STANDARD_PIP)})"
    )


def pnl_pips(price_move: str, pip: str) -> str:
    """Convert a price move to pips."""
    return f"(({price_move}) / ({pip}))"


def gross_pnl_quote(price_move: str, position_size: str = "position_size") -> str:
    """Return P&L before commission, in the quote currency."""
    return f"(({price_move}) * ({position_size}))"


def usd_divisor(pair: str = "pair_name", exit_price: str = "exit_price") -> str:
    """Return the exchange rate in quote currency per USD: 1 for USD-quoted pairs, otherwise the exit price."""
    return f"IF(endswith({pair}, '/USD'), 1D, {exit_price})"


def gross_pnl_usd(gross_quote: str, divisor: str) -> str:
    """Return P&L before commission, in USD."""
    return f"try_divide({gross_quote}, {divisor})"


def net_pnl_usd(gross_usd: str, commission: str = "commission") -> str:
    """Return P&L after commission, which is charged in USD."""
    return f"(({gross_usd}) - ({commission}))"


def gross_usd_at(price: str) -> str:
    """Return the gross USD P&L of a cleaned trade row if it were closed at `price`."""
    return gross_pnl_usd(
        gross_pnl_quote(signed_move(exit_price=price)), usd_divisor(exit_price=price)
    )


def trade_outcome(pnl: str = "net_pnl_usd") -> str:
    """Classify a trade as 'WIN', 'LOSS' or 'BREAKEVEN' by the exact sign of its P&L; null if the P&L is missing."""
    return f"CASE sign({pnl}) WHEN 1 THEN 'WIN' WHEN -1 THEN 'LOSS' WHEN 0 THEN 'BREAKEVEN' END"
