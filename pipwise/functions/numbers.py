"""Numeric predicates and helper expressions. Both NaN and null are treated as missing values."""

from __future__ import annotations

from collections.abc import Iterable

from pipwise.functions.sql import literal

INFINITY = literal(float("inf"))
FLOAT_TYPES = ("double", "float")


def is_finite(value: str) -> str:
    """Check that `value` is neither NaN nor infinite; null input yields null.

    Spark sorts NaN above infinity, so this can be a range check, which supports predicate pushdown.
    """
    return f"({value} > -{INFINITY} AND {value} < {INFINITY})"


def is_positive(value: str) -> str:
    """Check that `value` is finite and greater than zero."""
    return f"({value} > 0 AND {value} < {INFINITY})"


def nan_to_null(value: str, dtype: str = "double") -> str:
    """Replace NaN with null. Values of non-floating-point types are returned unchanged."""
    return f"nanvl({value}, CAST(NULL AS {dtype}))" if dtype in FLOAT_TYPES else value


def finite_or_null(value: str) -> str:
    """Return `value` if it is finite, otherwise null.

    `value % infinity` is the value itself if finite and NaN otherwise, so `value` is evaluated only once.
    """
    return nan_to_null(f"({value}) % {INFINITY}")


def is_missing(value: str, dtype: str) -> str:
    """Check whether `value` is null or NaN. Blank strings do not count as missing."""
    return f"({nan_to_null(value, dtype)} IS NULL)"


def total(value: str) -> str:
    """Sum `value`, returning 0 if there are no rows."""
    return f"coalesce(sum({value}), 0D)"


def percent(numerator: str, denominator: str) -> str:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def clamp(value: str, low: int, high: int) -> str:
    """Clamp `value` between `low` and `high`. Null becomes `low`."""
    return f"least({high}, greatest({low}, {value}))"


def round_to_cents(amount: str) -> str:
    """Round an amount to cents so that floating-point error doesn't affect comparisons."""
    return f"round({amount}, 2)"


def to_integer_cents(amount: str) -> str:
    """Convert an amount to integer cents so that sums are exact. Ties round toward positive infinity."""
    return f"floor(({amount}) * 100D + 0.5D)"


def weighted_sum(
    weights: Iterable[float], values: Iterable[str], start: float = 0.0
) -> str:
    """Return `start` plus each value times its constant weight, summed from left to right."""
    terms = (
        f"{literal(float(weight))} * ({value})"
        for weight, value in zip(weights, values, strict=True)
    )
    return "(" + " + ".join([literal(float(start)), *terms]) + ")"
