"""Scan documents for license notices using only built-in Spark functions.

Rules are stored in a literal array that each row filters by its own keywords. Most documents contain no keywords and
skip regex evaluation entirely. Only match positions are shuffled, in order to resolve overlapping detections.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    coalesce,
    expr,
    lit,
    split,
    translate,
)
from pyspark.sql.types import StructType

from lakemirror.frames import literal_structs
from lakemirror.llm.licenses.rules import CONFIDENCE, TIERS, Rule, standard_rules
from lakemirror.llm.relational import row_key

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_MAP = (
    string.ascii_uppercase + _SEPARATORS,
    string.ascii_lowercase + " " * len(_SEPARATORS),
)
_RULE_SCHEMA = "number int, label string, priority int, confidence double, keyword string, pattern string"

# Angle brackets cannot occur in a word, so they can mark where matches begin and end.
_MARKED_WORDS = "split(trim(regexp_replace(prose, rule.pattern, ' <$1>')), ' ')"
_DETECTIONS_SQL = f"""
    flatten(transform(
        filter(rules, rule -> array_contains(keywords, rule.keyword) AND prose RLIKE rule.pattern),
        rule -> transform(array({_MARKED_WORDS}), marked -> zip_with(
            array_compact(transform(marked, (word, place) -> if(startswith(word, '<'), place, NULL))),
            array_compact(transform(marked, (word, place) -> if(endswith(word, '>'), place + 1, NULL))),
            (first, stop) -> named_struct(
                'start', bigint(first), 'end', bigint(stop),
                'label', rule.label, 'number', rule.number, 'priority', rule.priority, 'confidence', rule.confidence
            )
        ))[0]
    ))
"""


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Detect licenses that are named or quoted in documents (`doc_id`, `text`).

    Words are runs of digits, letters and non-ASCII characters, indexed from 0. A detection is suppressed if it overlaps
    one of higher priority or is contained in one of equal priority. Returns one row per document: `doc_id`, `n_words`,
    the unsuppressed `detections` and all occurrences of the plain `phrases`, both as sorted (start, end, label), and a
    `score` from 0 to 1, which is the highest confidence among the detections.

    Null text is treated as empty and has no detections. Texts are never truncated. Rows with the same `doc_id` and
    text are deduplicated; otherwise a null or duplicate `doc_id` does not affect the result.
    """
    matches_df = _match_rules(docs, standard_rules() if rules is None else rules)
    span = "struct(start, end, label)"
    per_document = _resolve_overlaps(matches_df).groupBy("row", "n_words")
    return per_document.agg(
        expr(
            f"sort_array(collect_set({span}) FILTER (WHERE stands AND label IS NOT NULL)) AS detections"
        ),
        expr(
            f"sort_array(collect_set({span}) FILTER (WHERE priority = {TIERS.index('phrase')})) AS phrases"
        ),
        expr("coalesce(max(confidence) FILTER (WHERE stands), 0) AS score"),
    ).select("row.doc_id", "n_words", "detections", "phrases", "score")


def _match_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule match, or one row with null match fields for a document with no matches."""
    rule_rows = [
        (
            index,
            rule.label,
            TIERS.index(rule.tier),
            CONFIDENCE[rule.tier],
            rule.keyword,
            f" ({rule.pattern})(?= )",
        )
        for index, rule in enumerate(rules)
    ]
    keywords = literal_structs(
        [[sorted({rule.keyword for rule in rules})]],
        StructType.fromDDL("all array<string>"),
    )
    normalized_text = translate(coalesce("text", lit("")), *_NORMALIZATION_MAP)
    return (
        docs.select(
            row_key(), array_remove(split(normalized_text, " "), "").alias("words")
        )
        .withColumn("keywords", array_intersect("words", keywords[0]["all"]))
        .withColumn(
            "prose",
            expr(
                "if(size(keywords) > 0, concat(' ', array_join(words, ' '), ' '), NULL)"
            ),
        )
        .withColumn(
            "rules", literal_structs(rule_rows, StructType.fromDDL(_RULE_SCHEMA))
        )
        .selectExpr(
            "row",
            "bigint(size(words)) AS n_words",
            f"if(prose IS NULL, NULL, {_DETECTIONS_SQL}) AS found",
        )
        .selectExpr("row", "n_words", "inline_outer(found)")
    )


def _resolve_overlaps(matches_df: DataFrame) -> DataFrame:
    """Flag unsuppressed detections in `stands`, using a forward and a backward window over each document."""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    forward_window = f"(PARTITION BY row ORDER BY start, end DESC, number {frame})"
    backward_window = (
        f"(PARTITION BY row ORDER BY start DESC, end, number DESC {frame})"
    )
    cases = (
        f"""WHEN {priority} THEN max(if(priority = {priority}, end, NULL)) OVER {forward_window} >= end
            OR max(if(priority > {priority}, end, NULL)) OVER {forward_window} > start
            OR min(if(priority > {priority}, start, NULL)) OVER {backward_window} < end"""
        for priority in range(len(TIERS))
    )
    return matches_df.withColumn(
        "stands", expr(f"(CASE priority {' '.join(cases)} END) IS NOT TRUE")
    )
