"""Tag full texts by decoding overlapping sliding windows and merging the predicted spans."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lakemirror.llm.pii.network import NUM_SYMBOLS, Network
from lakemirror.llm.pii.patterns import KINDS, Span

# Each window predicts spans for its core region. The margins on either side overlap adjacent cores to provide context.
CORE, MARGIN = 208, 24
WINDOWS_PER_BATCH = 1024

TRAINING_CHARS, TRAINING_WINDOWS = 80, 32
EMBEDDING_WIDTH, HIDDEN_UNITS = 8, 12
LEARNING_RATE = 0.04


class Example(NamedTuple):
    """A training passage and all of its labelled PII spans."""

    text: str
    spans: Sequence[Span]


@dataclass(frozen=True)
class Tagger:
    network: Network

    @classmethod
    def fit(cls, examples: Sequence[Example], steps: int, seed: int = 0) -> Tagger:
        """Train on `steps` batches of windows sampled randomly from the examples."""
        rng = np.random.default_rng(seed)
        symbols = _encode_chars(
            " ".join([*(example.text for example in examples), " " * TRAINING_CHARS])
        )
        tags, offset = np.zeros_like(symbols), 0
        for text, spans in examples:
            for kind, start, end in spans:
                tags[offset + start : offset + end] = KINDS.index(kind) + 1
            offset += len(text) + 1

        def sample_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            while True:
                starts = rng.integers(
                    len(symbols) - TRAINING_CHARS + 1, size=TRAINING_WINDOWS
                )
                indices = starts + np.arange(TRAINING_CHARS)[:, None]
                yield symbols[indices], tags[indices]

        learning_rates = LEARNING_RATE * np.minimum(1, np.linspace(2, 0.02, steps))
        initial_network = Network.untrained(
            len(KINDS) + 1, EMBEDDING_WIDTH, HIDDEN_UNITS, rng
        )
        return cls(initial_network.trained(sample_batches(), learning_rates.tolist()))

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans of each text. Texts are tagged independently and are never truncated."""
        padded = [
            " " * MARGIN + text + " " * (-len(text) % CORE + MARGIN) for text in texts
        ]
        offsets = np.cumsum([0, *map(len, padded)]).tolist()
        cores = [
            (text_idx, start)
            for text_idx, text in enumerate(texts)
            for start in range(0, len(text), CORE)
        ]
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        if not cores:
            return spans_by_text
        windows = sliding_window_view(_encode_chars("".join(padded)), CORE + 2 * MARGIN)
        window_starts = np.array(
            [offsets[text_idx] + start for text_idx, start in cores]
        )
        for batch in np.array_split(
            np.arange(len(cores)), -(-len(cores) // WINDOWS_PER_BATCH)
        ):
            tags = self.network.decode(
                np.ascontiguousarray(windows[window_starts[batch]].T, np.intp)
            )
            for window_idx in np.flatnonzero(tags.any(axis=0)):
                text_idx, start = cores[batch[window_idx]]
                spans_by_text[text_idx] += _spans_overlapping_core(
                    tags[:, window_idx], start - MARGIN
                )
        return [
            merge_spans(spans, text)
            for spans, text in zip(spans_by_text, texts, strict=True)
        ]


def merge_spans(spans: Sequence[Span], text: str) -> list[Span]:
    """Merge the predictions from all windows of a text into non-overlapping spans.

    Spans are expanded to cover whole alphanumeric runs. Overlapping or adjacent spans are then merged and assigned the
    kind predicted for the most characters, so a value is detected in full even if no single window contains it.
    """
    groups: list[tuple[int, int, Counter]] = []
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        start, end, prev_end = (
            max(start, 0),
            min(end, len(text)),
            groups[-1][1] if groups else 0,
        )
        if start >= end:
            continue
        votes = Counter({kind: end - start})
        while start > prev_end and text[start - 1 : start + 1].isalnum():
            start -= 1
        if groups and start <= prev_end:
            start, _, prev_votes = groups.pop()
            end, votes = max(end, prev_end), prev_votes + votes
        while end < len(text) and text[end - 1 : end + 1].isalnum():
            end += 1
        groups.append((start, end, votes))
    trimmed = (
        _trim_span(Span(votes.most_common(1)[0][0], start, end), text)
        for start, end, votes in groups
    )
    return [span for span in trimmed if span.start < span.end]


def _trim_span(span: Span, text: str) -> Span:
    """Trim leading and trailing quotes, whitespace and punctuation from a span."""
    value = text[span.start : span.end]
    strip_chars = " \t\r\n\"'.,;=!"
    return Span(
        span.kind,
        span.end - len(value.lstrip(strip_chars)),
        span.start + len(value.rstrip(strip_chars)),
    )


def _encode_chars(text: str) -> np.ndarray:
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), NUM_SYMBOLS - 1
    ).astype(np.uint8)


def _spans_overlapping_core(tags: np.ndarray, offset: int) -> Iterator[Span]:
    boundaries = np.flatnonzero(tags[1:] != tags[:-1]) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(tags)]):
        if tags[start] and start < MARGIN + CORE and end > MARGIN:
            yield Span(KINDS[tags[start] - 1], offset + start, offset + end)
