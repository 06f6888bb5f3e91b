"""Train a PII tagger on a corpus and apply it to every document."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lakemirror.llm.pii.augmentation import augment_passages
from lakemirror.llm.pii.patterns import (
    KINDS,
    Span,
    sort_spans,
    is_plausible,
    pattern_spans,
)
from lakemirror.llm.pii.tagger import Example, Tagger
from lakemirror.llm.relational import bounded_sample
from lakemirror.llm.tasks import Columns, map_rows, map_texts, text_bytes

PASSAGE_CHARS = 120
AUGMENTED_PASSAGES = 4000

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def train_tagger(
    docs: DataFrame,
    spans: str | None = None,
    max_documents: int = 4000,
    steps: int = 500,
) -> Tagger:
    """Train a tagger on one passage from each of up to `max_documents` documents (`doc_id`, `text`).

    `spans` names a column of labelled spans (kind, start, end); if omitted, the regex patterns provide the labels.
    Synthetic values in other formats are always added, so even an empty DataFrame produces a working tagger. Spans
    with a null field or an unknown kind are ignored.
    """
    labels = col(spans).cast(_SPANS_TYPE) if spans else lit(None).cast(_SPANS_TYPE)
    sample_df = bounded_sample(
        docs.select("doc_id", text_bytes(), labels.alias("spans")),
        "doc_id",
        max_documents,
    )
    rows = map_rows(
        sample_df, _sample_passages, f"text string, spans {_SPANS_TYPE}"
    ).collect()
    passages = sorted(
        Example(row.text, [Span(*span) for span in row.spans]) for row in rows
    )
    return Tagger.fit(
        augment_passages(passages, max(AUGMENTED_PASSAGES, len(passages))), steps
    )


def find_personal_data(
    docs: DataFrame, tagger: Tagger, redact: bool = False
) -> DataFrame:
    """Find emails, IP addresses, card, phone and social security numbers and secrets in documents (`doc_id`, `text`).

    Returns one row per input row: `doc_id`, the regex matches in `pattern_spans`, and `spans`, which combines those
    with the tagger's additional detections. Spans are (kind, start, end) in code points, ordered by start and then
    kind. If `redact` is set, a `redacted` column holds the text with each span replaced by its kind, e.g. `[EMAIL]`.

    Null text is treated as empty and has no spans. Texts are never truncated. Rows are processed independently, so a
    null or duplicate `doc_id` does not affect the result.
    """

    def scan_batch(raw_texts: list[bytes]) -> Columns:
        texts = [text.decode(errors="replace") for text in raw_texts]
        regex_spans = [pattern_spans(text) for text in texts]
        spans = list(map(_combine_spans, texts, regex_spans, tagger.tag(texts)))
        result = {"pattern_spans": regex_spans, "spans": spans}
        return (
            result | {"redacted": list(map(redacted, texts, spans))}
            if redact
            else result
        )

    schema = f"pattern_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}" + (
        ", redacted string" if redact else ""
    )
    return map_texts(
        docs.select(col("doc_id").cast("bigint"), text_bytes()), scan_batch, schema
    )


def redacted(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a `[KIND]` placeholder. Spans must be sorted; overlapping spans share one placeholder."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _combine_spans(text: str, certain: list[Span], tagged: list[Span]) -> list[Span]:
    """Combine the regex spans (`certain`) with the `tagged` spans that pass validation and cover additional text."""
    covered = bytearray(len(text))
    for _, start, end in certain:
        covered[start:end] = b"\1" * (end - start)

    def is_new_valid_span(span: Span) -> bool:
        if any(covered[span.start : span.end]) and span.kind != "secret":
            return False
        return not all(covered[span.start : span.end]) and is_plausible(
            span.kind, text[span.start : span.end]
        )

    return sort_spans([*certain, *filter(is_new_valid_span, tagged)])


def _sample_passages(rows: Iterator) -> Iterator[tuple[str, list[Span]]]:
    """Yield one passage per document, around one of its spans or at a hash-derived offset if it has none."""
    for row in rows:
        text = row.text.decode(errors="replace")
        text_hash = zlib.crc32(row.text)
        if row.spans is None:
            spans = pattern_spans(text)
        else:
            spans = [
                Span(**span)
                for span in row.spans
                if span and span["kind"] in KINDS and None not in span.values()
            ]
        anchor = (
            spans[text_hash % len(spans)].start
            if spans
            else text_hash % (len(text) + 1)
        )
        offset = max(0, min(anchor - PASSAGE_CHARS // 3, len(text) - PASSAGE_CHARS))
        passage = text[offset : offset + PASSAGE_CHARS]
        clipped = (
            Span(kind, max(start - offset, 0), min(end - offset, len(passage)))
            for kind, start, end in spans
        )
        yield passage, [span for span in clipped if span.start < span.end]
