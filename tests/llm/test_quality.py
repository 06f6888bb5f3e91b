import math
from random import Random

import numpy as np
import pytest

from lakemirror.llm.selection.quality import (
    gumbel_top_k,
    log_importance,
    resample_by_importance,
)
from tests.comparing import rows_of
from tests.llm.corpora import DOCS_SCHEMA, collect_by_id, prose, with_clashing_columns

LABELS_SCHEMA = "doc_id bigint, quality int"

# Deliberately corrupt text to generate low-quality examples.
LOW_QUALITY_TRANSFORMS = (
    " | ".join,
    "!! ".join,
    lambda words: " ".join(words).upper(),
    lambda words: f"{words[0]} " * len(words),
)


def test_filters_unlabelled_docs_by_quality(frame):
    rng = Random(4)
    docs, ground_truth = [], {}
    for doc_id in range(600):
        words = prose(rng, rng.choice([20, 100, 1000]), rng.choice(["en", "de"]))
        ground_truth[doc_id] = rng.random() > 0.2
        docs.append(
            (
                doc_id,
                (
                    " ".join(words)
                    if ground_truth[doc_id]
                    else rng.choice(LOW_QUALITY_TRANSFORMS)(words)
                ),
            )
        )
    labels = [(doc_id, int(ground_truth[doc_id])) for doc_id in range(200)] + [
        (None, 1),
        (300, None),
        (9999, 1),
    ]
    rows_by_id = collect_by_id(
        resample_by_importance(
            frame(docs, DOCS_SCHEMA),
            with_clashing_columns(frame(labels * 2, LABELS_SCHEMA)),
        )
    )
    assert (
        sum(
            rows_by_id[doc_id]["kept"] == ground_truth[doc_id]
            for doc_id in range(200, 600)
        )
        >= 396
    )


def test_keeps_all_non_blank_docs_without_labels(frame):
    docs = [
        (1, None),
        (2, " "),
        (3, "same"),
        (3, "same"),
        (4, "long " * 300_000),
        (None, "no id"),
    ]
    result_df = resample_by_importance(
        with_clashing_columns(frame(docs, DOCS_SCHEMA)), frame([], LABELS_SCHEMA)
    )
    assert rows_of(result_df, "doc_id", "n_words", "draw IS NULL", "kept") == [
        (None, 2, False, True),
        (1, 0, True, False),
        (2, 0, True, False),
        (3, 1, False, True),
        (3, 1, False, True),
        (4, 300_000, False, True),
    ]


def test_gumbel_top_k_samples_in_proportion_to_weights(spark):
    weights_df = spark.range(40_000).selectExpr(
        "id AS doc_id", f"id % 2 * {math.log(3)}D AS log_weight"
    )
    ranked_rows = rows_of(
        gumbel_top_k(weights_df, 2000, seed=1), "-draw", "kept", "doc_id % 2"
    )
    assert [is_selected for _, is_selected, _ in ranked_rows] == [True] * 2000 + [
        False
    ] * 38_000
    high_weight_share = (
        sum(is_high_weight for _, _, is_high_weight in ranked_rows[:2000]) / 2000
    )
    assert high_weight_share == pytest.approx(0.75, abs=0.03)


def test_importance_approximates_frequency_ratio_for_large_counts():
    ratios = np.exp(
        log_importance(np.array([30_000, 10_000, 0]), np.array([100_000, 100_000, 0]))
    )
    assert ratios == pytest.approx([1.5, 0.5, 1], rel=0.01)
