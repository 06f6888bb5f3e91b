import math
import string
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakemirror.llm.selection.lm_scoring import cross_entropy_difference
from lakemirror.llm.selection.ngrams import pack, unpack
from tests.comparing import rows_of
from tests.llm.corpora import DOCS_SCHEMA, prose, with_clashing_columns

IDS_SCHEMA = "doc_id bigint"
PRIOR = 5.0


def brute_force(docs, target_ids, order):
    tokenized = [(text or "").lower().split() for _, text in docs]
    target_mask = [doc_id in target_ids for doc_id, _ in docs]
    word_counts = Counter(
        word
        for words, is_target in zip(tokenized, target_mask, strict=True)
        if is_target
        for word in words
    )
    vocabulary = {word for word, count in word_counts.items() if count >= 2}

    def to_token(word, prev_word):
        if word in vocabulary:
            return word
        return (
            "<repeat>"
            if word == prev_word
            else "<unk>" + ("" if word[-1].isalnum() else word[-1])
        )

    def extract_ngrams(words):
        padded = (
            ["<s>"] * (order - 1)
            + list(map(to_token, words, [None, *words]))
            + ["</s>"]
        )
        ends = range(order - 1, len(padded))
        return [
            [
                (tuple(padded[end - context_len : end]), padded[end])
                for context_len in range(order)
            ]
            for end in ends
        ]

    def count_ngrams(words):
        return Counter(
            key
            for ngrams in extract_ngrams(words)
            for ngram in ngrams
            for key in (ngram, ngram[:1])
        )

    def compute_loss(words, model, prior, leave_one_out):
        doc_counts = count_ngrams(words) if leave_one_out else Counter()
        total = 0
        for ngrams in extract_ngrams(words):
            probability = 1 / len(
                [*vocabulary, "</s>", "<repeat>", "<unk>", *string.punctuation]
            )
            for ngram in ngrams:
                ngram_count, context_count = (
                    model[key] - doc_counts[key] for key in (ngram, ngram[:1])
                )
                weight = (
                    (0.7 if ngram[0] else 1) * context_count / (context_count + prior)
                )
                probability = (
                    weight * ngram_count / max(context_count, 1)
                    + (1 - weight) * probability
                )
            total -= math.log(probability)
        return total / (len(words) + 1)

    target, background = Counter(), Counter()
    for words, is_target in zip(tokenized, target_mask, strict=True):
        background.update(count_ngrams(words))
        target.update(count_ngrams(words) if is_target else {})
    scaled_prior = PRIOR * background[(),] / max(target[(),], 1)
    return [
        (
            doc_id,
            len(words) + 1,
            compute_loss(words, target, PRIOR, is_target),
            compute_loss(words, background, scaled_prior, True),
        )
        for (doc_id, _), words, is_target in zip(
            docs, tokenized, target_mask, strict=True
        )
    ]


@pytest.mark.parametrize(
    ("order", "target_ids"), [(2, range(0, 60, 2)), (3, range(0, 60, 2)), (1, [])]
)
def test_losses_match_brute_force_and_separate_target_from_background(
    frame, order, target_ids
):
    rng = Random(8)
    docs = [
        (None, "th an odd odd end. end! why?"),
        (-3, None),
        (-2, ""),
        (-1, " ".join(prose(rng, 8000, "fr"))),
        *[(0, "Th th")] * 2,
    ]
    docs += [
        (doc_id, " ".join(prose(rng, 80, "de" if doc_id % 2 else "en")))
        for doc_id in range(1, 100)
    ]
    target_df = with_clashing_columns(
        frame([(doc_id,) for doc_id in [*target_ids, *target_ids, None]], IDS_SCHEMA)
    )
    docs_df = with_clashing_columns(frame(docs, DOCS_SCHEMA).repartition(5))
    actual = rows_of(cross_entropy_difference(docs_df, target_df, order, prior=PRIOR))
    for row, expected in zip(
        actual, brute_force(docs, set(target_ids), order), strict=True
    ):
        assert row == pytest.approx((*expected, expected[2] - expected[3]))
    if target_ids:
        held_out_scores = [score for *_, score in actual[-40:]]
        assert max(held_out_scores[::2]) < 0 < min(held_out_scores[1::2])


@pytest.mark.parametrize(("order", "max_vocabulary"), [(2, 0), (3, 40)])
def test_vocabulary_includes_words_beyond_broadcast_limit(frame, order, max_vocabulary):
    rng = Random(9)
    docs = [
        (number, " ".join([*prose(rng, 60), f"pair{number // 2}", "end"]))
        for number in range(120)
    ]
    docs.append((120, None))
    target_df = frame([(doc_id,) for doc_id in range(100)], IDS_SCHEMA)
    scores_df = cross_entropy_difference(
        frame(docs, DOCS_SCHEMA),
        target_df,
        order,
        max_vocabulary=max_vocabulary,
        prior=PRIOR,
    )
    for row, expected in zip(
        rows_of(scores_df), brute_force(docs, set(range(100)), order), strict=True
    ):
        assert row == pytest.approx((*expected, expected[2] - expected[3]))


@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300), min_size=1))
def test_pack_unpack_round_trip(numbers):
    assert unpack(pack(np.array(numbers))).tolist() == numbers
