"""Tests for PII detection. All addresses, numbers and credentials are synthetic."""

import re
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakemirror.llm.pii.augmentation import augment_passages
from lakemirror.llm.pii.network import Network
from lakemirror.llm.pii.patterns import Span, sort_spans, pattern_spans
from lakemirror.llm.pii.scan import find_personal_data, train_tagger
from lakemirror.llm.pii.tagger import CORE, Example, merge_spans
from tests.comparing import rows_of
from tests.llm.corpora import DOCS_SCHEMA, prose, with_clashing_columns

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    " ",
    *"a _ @ b.c . - +1 ( 0 256 1.2 0255.3. 4111111111111111 55501 é".split(),
]


def is_valid_match(kind, value):
    digits = [int(character) for character in value if character.isdigit()]
    passes_luhn = (
        sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and passes_luhn,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    assert pattern_spans(text) == sort_spans(
        Span(kind, *m.span()) for kind, m in matches if is_valid_match(kind, m[0])
    )


@pytest.fixture
def tiny():
    rng = np.random.default_rng(1)
    network = Network(
        *(rng.normal(0, 1, array.shape) for array in Network.untrained(3, 2, 3, rng))
    )
    return network, rng.integers(4, size=(5, 6)), rng.integers(3, size=(5, 6))


def test_decoding_and_likelihood_match_brute_force(tiny):
    network, symbols, tags = tiny
    scores = network.emissions(symbols)
    paths = list(product(range(3), repeat=5))
    loss = 0
    for window, decoded in enumerate(network.decode(symbols).T):
        path_scores = [
            scores[range(5), path, window].sum()
            + network.transitions[path[:-1], path[1:]].sum()
            for path in paths
        ]
        assert tuple(decoded) == paths[np.argmax(path_scores)]
        loss += (
            np.logaddexp.reduce(path_scores)
            - path_scores[paths.index(tuple(tags[:, window]))]
        )
    assert network.gradient(symbols, tags)[0] == pytest.approx(loss / 6)


def test_gradients_match_finite_differences(tiny):
    network, symbols, tags = tiny
    for name, gradient in network.gradient(symbols, tags)[1]._asdict().items():
        step = np.random.default_rng(2).normal(0, 1e-6, gradient.shape)
        perturbed = (
            network._replace(**{name: getattr(network, name) + sign * step})
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            model.gradient(symbols, tags)[0] for model in perturbed
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        ), name


def test_merges_spans_across_windows_using_most_common_kind():
    text = 'key "abc123-def456-ghi789", then 10.0.0.1'
    partial_spans = [
        Span("secret", 7, 16),
        Span("card", 14, 19),
        Span("secret", 19, 23),
        Span("ip", 33, 60),
    ]
    assert merge_spans(partial_spans, text) == [
        Span("secret", 5, 25),
        Span("ip", 33, 41),
    ]


@pytest.fixture(scope="module")
def tagger(frame):
    rng = Random(1)
    docs = [(doc_id, " ".join(prose(rng, 30)), []) for doc_id in range(300)]
    docs += [
        (None, None, None),
        (1, "to ann@mail.test", [("email", 3, 16), ("other", 0, 1), ("ip", None, 2)]),
    ]
    return train_tagger(
        frame(
            docs,
            f"{DOCS_SCHEMA}, marked array<struct<kind: string, start: int, end: int>>",
        ),
        "marked",
    )


def test_tagger_finds_exact_held_out_spans_and_ignores_clean_text(tagger):
    rng = Random(2)
    negatives = [Example(" ".join(prose(rng, 100)), []) for _ in range(300)]
    examples = augment_passages(negatives, 300, seed=99)
    predicted = {
        (i, span)
        for i, spans in enumerate(tagger.tag([e.text for e in examples]))
        for span in spans
    }
    expected = {
        (i, span) for i, example in enumerate(examples) for span in example.spans
    }
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected))
    assert not any(tagger.tag([example.text for example in negatives]))


def test_tagger_finds_full_span_across_window_boundaries(tagger):
    filler = " ".join(prose(Random(3), 200))
    starts = range(CORE - 30, CORE + 10)
    predicted = tagger.tag(
        [f"{filler[: start - 1]} (415) 555-0134 {filler}" for start in starts]
    )
    assert predicted == [[Span("phone", start, start + 14)] for start in starts]


def test_redaction_combines_tagger_and_patterns_on_edge_case_rows(frame, tagger):
    long_text = "🌿 " + " ".join(prose(Random(4), 50_000))
    cases = {
        None: ("from 10.20.30.40 on", "from [IP] on", 1),
        1: (None, "", 0),
        2: ("", "", 0),
        3: (f"{long_text} ann.lee@mail.test", f"{long_text} [EMAIL]", 1),
        4: ("on (415) 555-0134 in an", "on [PHONE] in an", 0),
        5: ("an password=3fa81c09b7d2e4f6a1 in", "an password=[SECRET] in", 0),
        6: (
            "an 4111111111111112 in 4111111111111111",
            "an 4111111111111112 in [CARD]",
            1,
        ),
    }
    docs_df = with_clashing_columns(
        frame(
            [(doc_id, text) for doc_id, (text, _, _) in cases.items()] * 2, DOCS_SCHEMA
        )
    )
    actual = rows_of(
        find_personal_data(docs_df, tagger, redact=True),
        "doc_id",
        "redacted",
        "size(pattern_spans)",
    )
    assert actual == [
        (doc_id, redacted, count)
        for doc_id, (_, redacted, count) in cases.items()
        for _ in range(2)
    ]
