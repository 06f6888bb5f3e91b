"""Ordered license signature rules, loaded from a plain text file."""

from __future__ import annotations

from functools import cache
from importlib.resources import files
from typing import NamedTuple

# Match confidence for each section of a rule file, ordered from lowest to highest priority.
CONFIDENCE = {
    "mention": 0.3,
    "phrase": 0.6,
    "wording": 0.8,
    "identifier": 1.0,
    "denial": 0.0,
}
TIERS = tuple(CONFIDENCE)


class Rule(NamedTuple):
    """A license signature rule. Rules without a label, such as "not licensed under", only suppress other matches."""

    label: str | None
    tier: str
    keyword: str
    pattern: str


def parse_rules(text: str) -> tuple[Rule, ...]:
    """Parse rules from text in the `signatures.txt` format."""
    rules, tier = [], None
    for line_number, line in enumerate(map(str.strip, text.splitlines()), 1):
        if line.startswith("["):
            tier = line.strip("[]")
        elif line and not line.startswith("#"):
            fields = line.split(maxsplit=2)
            if tier not in TIERS or len(fields) != 3:
                raise ValueError(
                    f"line {line_number} needs a label, a keyword and a pattern, under one of {TIERS}"
                )
            label, keyword, pattern = fields
            rules.append(Rule(None if label == "-" else label, tier, keyword, pattern))
    return tuple(rules)


@cache
def standard_rules() -> tuple[Rule, ...]:
    return parse_rules(files(__package__).joinpath("signatures.txt").read_text("utf-8"))
