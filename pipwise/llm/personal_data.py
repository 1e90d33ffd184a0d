"""Detect email addresses, IP addresses, card numbers and phone numbers by pattern matching, in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import regex

PII_KINDS = ("email", "ip", "card", "phone")

_DIGIT = re.compile("[0-9]")
_DOMAIN = regex.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_IP = regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = regex.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = regex.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_STRIP_SEPARATORS = str.maketrans("", "", "+ ().-")


class Mention(NamedTuple):
    """A protected entity at code points [`start`, `end`). `identity` is its normalized, format-independent value."""

    kind: str
    start: int
    end: int
    identity: str


def find_mentions(text: str) -> list[Mention]:
    """Return the PII mentions in `text`, in `PII_KINDS` order and then by start offset.

    Mentions of the same kind never overlap. If a match fails validation, its substrings are not retried.
    """
    mentions = list(_find_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        for kind, pattern, normalize in (
            ("ip", _IP, _normalize_ip),
            ("card", _CARD, _normalize_card),
            ("phone", _PHONE, _normalize_phone),
        ):
            candidates = (
                (match, normalize(match[0])) for match in pattern.finditer(text)
            )
            mentions += [
                Mention(kind, *match.span(), identity)
                for match, identity in candidates
                if identity
            ]
    return mentions


def _find_emails(text: str) -> Iterator[Mention]:
    """Find emails by scanning backwards from each @. A forward search would retry at every letter of a long word."""
    lower_bound = 0
    for domain in _DOMAIN.finditer(text):
        start = lower_bound + len(
            text[lower_bound : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Mention(
                "email", start, domain.end(), text[start : domain.end()].lower()
            )
        lower_bound = domain.end() if start < domain.start() else start


def _normalize_ip(written: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in written.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalize_card(written: str) -> str | None:
    digits = written.translate(_STRIP_SEPARATORS)
    return digits if 13 <= len(digits) <= 19 and _passes_luhn(digits) else None


def _normalize_phone(written: str) -> str | None:
    digits = written.translate(_STRIP_SEPARATORS)
    return digits if 9 <= len(digits) <= 15 else None


def _passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
