"""Augment the tagger's training data with synthetic values in formats that the labelled passages lack."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random

from lakemirror.llm.pii.patterns import Span, passes_luhn
from lakemirror.llm.pii.tagger import Example

# Format templates per PII kind. `<d4>` is four random characters from alphabet `d`, `<l3-8>` is three to eight from
# alphabet `l`, and `<byte>` is a number up to 255. If a template has pipes, only the part between them is labelled.
PII_TEMPLATES = {
    "email": (
        "<l3-8>@<l4-8>.<l2-3>",
        "<l2-7>.<l3-8>@<l3-7>.com",
        "<l2-8>.<d2>@<l4><d1>.<l4-7>.org",
        "<u1><l2-6>_<l2-6><d1-3>@<l3-6>-<l3-5>.co.<l2>",
        "<u3-8>@<u4-8>.COM",
        "<l3-8> [at] <l4-8> [dot] <l2-3>",
        "<l3-8>(at)<l4-8>.<l2-3>",
    ),
    "ip": (
        "<byte>.<byte>.<byte>.<byte>",
        "|<byte>.<byte>.<byte>.<byte>|:<d2-4>",
        "<byte>[.]<byte>[.]<byte>[.]<byte>",
        "2001:<x3-4>:<x4>:<x1-4>:<x4>:<x2-4>:<x4>:<x4>",
        "fe80::<x4>:<x2-4>:<x4>:<x4>",
    ),
    "card": (
        "4<d15>",
        "5<d15>",
        "4<d3> <d4> <d4> <d4>",
        "<d4>-<d4>-<d4>-<d4>",
        "<d4>.<d4>.<d4>.<d4>",
        "37<d2> <d6> <d5>",
    ),
    "phone": (
        "+1 (<d3>) <d3>-<d4>",
        "(<d3>) <d3>-<d4>",
        "<d3>-<d3>-<d4>",
        "<d3>.<d3>.<d4>",
        "+<d2> <d2-3> <d3-4> <d4>",
        "+<d11-12>",
        "0<d1> <d2> <d2> <d2> <d2>",
        "0<d2-3> <d3-4> <d4>",
    ),
    "ssn": ("<d3>-<d2>-<d4>", "SSN: |<d3>-<d2>-<d4>|"),
    "secret": (
        'token = "|<x32-40>|"',
        'TOKEN = "|<X32-40>|"',
        "api_key: |<m20-32>|",
        "password=|<x14-20>|",
        "secret='|<m16-28>|'",
        "Bearer |<m24-36>|",
        "AKIA<b16>",
        "ghp_<m36>",
    ),
}

# Non-sensitive values that resemble PII: dates, times, prices, versions, references and long words.
HARD_NEGATIVE_TEMPLATES = (
    "20<d2>-0<d1>-<d2>",
    "20<d2>-0<d1>-<d2> <d2>:<d2>:<d2>",
    "<d2>/<d2>/19<d2>",
    "<d2>.<d2>.20<d2>",
    "19<d2>-20<d2>",
    "$<d1-3>,<d3>.<d2>",
    "<d1-3>,<d3>,<d3>,<d3>",
    "<d1-2>.<d1-3>%",
    "version <d1>.<d1-2>.<d1-2>",
    "<u2-4>-<u2> <d1>.<d1>.",
    "<d1-8>",
    "(<d4>)",
    "pp. <d2-3>-<d3>",
    "ISBN 978-<d1>-<d3>-<d5>-<d1>",
    "www.<l4-9>.com/<l3-8>",
    "@<l4-9>",
    "<l3-6>=<l3-8>",
    'name = "<l5-14>"',
    "<u8-20>!",
    "<l2-8><d1-3>",
)

_ALPHABETS = {
    "d": string.digits,
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "x": string.digits + "abcdef",
    "X": string.digits + "ABCDEF",
    "b": string.ascii_uppercase + "234567",
    "m": string.ascii_letters + string.digits,
}
_PLACEHOLDER = re.compile(r"<byte>|<(\w)(\d+)(?:-(\d+))?>")


def random_value(kind: str | None, rng: Random) -> Example:
    """Generate a synthetic value of `kind` with any surrounding context, or a hard negative if `kind` is None."""

    def expand_placeholder(placeholder: re.Match) -> str:
        alphabet, min_len, max_len = placeholder.groups()
        if not alphabet:
            return str(rng.randrange(256))
        return "".join(
            rng.choices(
                _ALPHABETS[alphabet],
                k=rng.randint(int(min_len), int(max_len or min_len)),
            )
        )

    text = _PLACEHOLDER.sub(
        expand_placeholder,
        rng.choice(PII_TEMPLATES[kind] if kind else HARD_NEGATIVE_TEMPLATES),
    )
    if kind == "card":
        digits = re.sub(r"\D", "", text[:-1])
        text = text[:-1] + next(
            check_digit
            for check_digit in string.digits
            if passes_luhn(digits + check_digit)
        )
    prefix, value, suffix = text.split("|") if "|" in text else ("", text, "")
    return Example(
        prefix + value + suffix,
        [Span(kind, len(prefix), len(prefix + value))] if kind else [],
    )


def augment_passages(
    passages: Sequence[Example], count: int, seed: int = 0
) -> list[Example]:
    """Build `count` examples by cycling through the passages, adding two PII values and two hard negatives to each."""
    rng = Random(seed)
    examples = []
    for index in range(count):
        example = passages[index % len(passages)] if passages else Example("", [])
        for kind in (*rng.choices(list(PII_TEMPLATES), k=2), None, None):
            example = _insert_value(example, random_value(kind, rng), rng)
        examples.append(example)
    return examples


def _insert_value(passage: Example, value: Example, rng: Random) -> Example:
    text, spans = passage
    pos = text.rfind(" ", 0, rng.randint(0, len(text))) + 1
    # Avoid splitting an existing value or separating it from its context prefix.
    if any(span.start - 12 <= pos <= span.end for span in spans):
        pos = 0
    insertion = value.text + rng.choice([" ", " ", " ", ", ", ". ", "\n", "! "])
    shifted = [
        _shift_span(span, len(insertion) if span.start >= pos else 0) for span in spans
    ]
    return Example(
        text[:pos] + insertion + text[pos:],
        shifted + [_shift_span(span, pos) for span in value.spans],
    )


def _shift_span(span: Span, offset: int) -> Span:
    return Span(span.kind, span.start + offset, span.end + offset)
