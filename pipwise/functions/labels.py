"""Normalize manually entered labels such as currency pairs and trade directions."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pipwise.functions.sql import is_in_compact, literal, is_in

# Every character with the Unicode White_Space property. Spark's built-in trim removes only the ASCII space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Characters that uppercase to a single ASCII letter: a to z, the dotless i and the long s.
_LOWER = string.ascii_lowercase + "\u0131\u017f"
_UPPER = string.ascii_uppercase + "IS"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace from `text`."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def clean_label(text: str) -> str:
    """Trim and uppercase `text`."""
    return f"upper({trim_whitespace(text)})"


def clean_known_label(text: str, labels: Sequence[str]) -> str:
    """Normalize `text` for matching against ASCII `labels`, at a lower cost than `clean_label`.

    Values that already match are returned unchanged, and the rest are converted without Unicode case tables.
    """
    return f"IF({is_in(text, labels)}, {text}, {_clean_ascii_label(text)})"


def is_known_label(text: str, labels: Sequence[str]) -> str:
    """Check whether `text` is one of `labels` after normalization."""
    return (
        f"({is_in(text, labels)} OR {is_in_compact(_clean_ascii_label(text), labels)})"
    )


def _clean_ascii_label(text: str) -> str:
    return f"translate({trim_whitespace(text)}, {literal(_LOWER)}, {literal(_UPPER)})"
