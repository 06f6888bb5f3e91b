"""Regex patterns for standard PII formats, and validation checks for each PII kind."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterable
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "ssn", "secret")


class Span(NamedTuple):
    """A PII value's kind and code point offsets, from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


# Where present, the second alternative consumes a run that the first failed to match, keeping the search linear.
_PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++"
    ),
    "ip": re.compile(r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]++)|[0-9]++"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
PATTERN_KINDS = tuple(_PATTERNS)
_NOT_DIGITS = re.compile(r"[^0-9]+")
_OBFUSCATED_EMAIL_PATTERN = re.compile(
    r"\S+ ?(?:@|[\[(]at[\])]) ?\S+(?: ?(?:\.|[\[(]dot[\])]) ?\w+)", re.IGNORECASE
)
_MAX_EMAIL_CHARS = 320


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping regex matches for each kind, excluding those that fail validation."""
    has_digit = any(digit in text for digit in "0123456789")
    return sort_spans(
        Span(kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if match[1] and _is_valid_match(kind, match[1])
    )


def is_plausible(kind: str, value: str) -> bool:
    """Return whether a free-form value passes the checksum, length and format checks that a tagger cannot learn."""
    digits = _NOT_DIGITS.sub("", value)
    if kind == "email":
        return len(value) <= _MAX_EMAIL_CHARS and bool(
            _OBFUSCATED_EMAIL_PATTERN.match(value)
        )
    if kind == "ip":
        return bool(digits) and _is_ip_address(value.replace("[.]", "."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 10 <= len(digits) <= 15 and value != digits
    if kind == "ssn":
        return [len(group) for group in _NOT_DIGITS.split(value)] == [3, 2, 4]
    return (
        len(value) >= 12
        and value.isascii()
        and len(value.split()) == 1
        and bool(digits or value[:4] == "AKIA")
    )


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_valid_match(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    digits = _NOT_DIGITS.sub("", value)
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True
