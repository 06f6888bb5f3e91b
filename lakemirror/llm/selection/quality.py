"""Quality filtering by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models share the same hash buckets: a target model fit on documents labelled high quality, and a raw
model fit on the whole corpus. A document's importance weight is its target-to-raw likelihood ratio. Adding Gumbel noise
to the log weights and taking the top k samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, log, shiftright

from lakemirror.llm.relational import bounded_sample, join_narrow, deterministic_uniform
from lakemirror.llm.selection.counting import count_features
from lakemirror.llm.tasks import Columns, map_texts, text_bytes
from lakemirror.llm.words import TokenizedTexts, combine_hashes, to_buckets
from lakemirror.storage.files import materialize

BUCKET_BITS = 17

# Log weights are normalized to a passage of this many words to avoid length bias.
PASSAGE_WORDS = 128

# Very short texts carry little signal, so they are scored as if padded to this length with neutral words.
MIN_EVIDENCE_WORDS = 6

# Smoothing pseudocount. The target model shrinks towards the raw model in buckets whose expected count is below this.
PRIOR_COUNT = 4.0

# One in this many labelled documents is held out of the target model to estimate how unseen positives score.
HOLDOUT_MODULUS = 4

# If the validation set lacks either class, k is the number of documents with at least this log weight.
DEFAULT_CUTOFF = -0.5 * PASSAGE_WORDS
CUTOFF_MARGIN = 0.125 * PASSAGE_WORDS

_CHARACTER_CLASSES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
).astype(np.uint64)


def resample_by_importance(
    docs: DataFrame,
    labels: DataFrame,
    keep: int | None = None,
    max_examples: int = 100_000,
    seed: int = 1,
) -> DataFrame:
    """Sample documents (`doc_id`, `text`) that resemble those with `quality` 1 in `labels` (`doc_id`, `quality`).

    The raw model is fit on all documents, and the target model on up to `max_examples` positives. `keep` is the sample
    size k. It defaults to the number of documents at or above the cutoff that best separates held-out positives from
    documents labelled 0. Returns one row per input row: `doc_id`, `n_words`, `log_weight`, `draw` (the log weight plus
    Gumbel noise) and `kept`.

    Null or blank text gets a null weight and draw and is not kept. Texts are never truncated. Null labels are ignored,
    conflicting labels resolve to the minimum, and without labels every non-blank text is kept. Rows with a null or
    duplicate `doc_id` are scored normally. All rows tied with the k-th draw are kept.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_bytes())
    doc_labels = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("min(int(quality)) AS quality"))
    )
    doc_labels = doc_labels.withColumn(
        "held_out", expr(f"pmod(hash(bigint(doc_id)), {HOLDOUT_MODULUS}) = 0")
    )
    positives = doc_labels.filter("quality = 1 AND NOT held_out").join(
        texts, "doc_id", "semi"
    )
    target = materialize(
        bounded_sample(
            positives.selectExpr("doc_id", "1 AS label"), "doc_id", max_examples
        )
    )

    labelled_texts = join_narrow(texts, target, "doc_id", "left").fillna({"label": 0})
    other_counts, target_counts = count_features(
        labelled_texts, hashed_ngrams, 2, BUCKET_BITS
    )
    log_ratios = docs.sparkSession.sparkContext.broadcast(
        log_importance(target_counts, other_counts + target_counts)
    )
    weights = materialize(
        map_texts(
            texts,
            partial(_compute_log_weights, log_ratios),
            "n_words bigint, log_weight double",
        )
    )
    if keep is None:
        validation_set = doc_labels.filter("quality = 0 OR (quality = 1 AND held_out)")
        keep = weights.filter(
            col("log_weight")
            >= _find_best_cutoff(weights.join(validation_set, "doc_id"))
        ).count()
    return gumbel_top_k(weights, keep, seed)


def gumbel_top_k(weights: DataFrame, k: int, seed: int) -> DataFrame:
    """Apply Gumbel top-k sampling to `weights` (`doc_id`, `log_weight`), adding the `draw` and `kept` columns."""
    perturbed = weights.withColumn(
        "draw", col("log_weight") - log(-log(deterministic_uniform("doc_id", seed)))
    )
    sort_key = expr("bigint(draw * -1e12)")
    threshold = _kth_smallest(perturbed.select(sort_key.alias("value")).dropna(), k)
    return perturbed.withColumn(
        "kept", coalesce(sort_key <= lit(threshold), lit(False))
    )


def _kth_smallest(values: DataFrame, k: int) -> int | None:
    """Return the k-th smallest `value`, or the maximum if fewer exist. Uses 16-bit radix selection to avoid a sort."""
    selected_prefix = None
    for shift in (48, 32, 16, 0) if k > 0 else ():
        prefix = shiftright("value", shift)
        for selected_prefix, count in sorted(values.groupBy(prefix).count().collect()):
            k -= count
            if k <= 0:
                break
        if selected_prefix is None:
            break
        values = values.filter(prefix == selected_prefix)
        k = k + count
    return selected_prefix


def hashed_ngrams(words: TokenizedTexts) -> list[np.ndarray]:
    """Return the hash buckets of the unigram, bigram and word-shape bigram ending at each word.

    A word's shape encodes the classes of its first two and last characters, and whether it repeats the previous word.
    Shapes generalize to unseen vocabulary, which matters when the target is small.
    """
    raw_bytes = np.frombuffer(words.raw, np.uint8)
    prev_hashes = words.previous(words.hashes)
    shapes = (words.hashes == prev_hashes).astype(np.uint64)
    for offsets in (
        words.starts,
        np.minimum(words.starts + 1, words.ends - 1),
        words.ends - 1,
    ):
        shapes = shapes << 8 | _CHARACTER_CLASSES[raw_bytes[offsets]]
    hashes = (
        words.hashes,
        combine_hashes(prev_hashes, words.hashes),
        combine_hashes(words.previous(shapes), shapes),
    )
    return [to_buckets(values, BUCKET_BITS) for values in hashes]


def log_importance(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of the target model's probability to the raw model's for each bucket."""
    raw_model = (raw_counts + 1e-3) / (raw_counts + 1e-3).sum()
    expected_counts = raw_model * target_counts.sum()
    target_model = (
        raw_model * (target_counts + PRIOR_COUNT) / (expected_counts + PRIOR_COUNT)
    )
    return np.log(target_model / target_model.sum()) - np.log(raw_model)


def _compute_log_weights(log_ratios: Broadcast, texts: list[bytes]) -> Columns:
    words = TokenizedTexts(texts)
    totals = words.totals(
        sum(log_ratios.value[buckets] for buckets in hashed_ngrams(words))
    )
    log_weights = totals * PASSAGE_WORDS / np.maximum(words.counts, MIN_EVIDENCE_WORDS)
    return {
        "n_words": words.counts,
        "log_weight": pa.array(log_weights, mask=words.counts == 0),
    }


def _find_best_cutoff(labelled: DataFrame) -> float:
    """Find the log-weight cutoff that minimizes misclassification. Documents near it count as partial errors."""
    # A log ratio is bounded by the log of the corpus size, so this histogram has a few thousand rows at most.
    histogram = (
        labelled.filter("log_weight IS NOT NULL")
        .groupBy("quality", expr("8 * round(log_weight / 8)"))
        .count()
    )
    quality, weight, count = (
        column.to_numpy() for column in histogram.toArrow().columns
    )
    if len(set(quality)) < 2:
        return DEFAULT_CUTOFF
    sign = np.where(quality == 1, 1, -1)
    cost = count * np.where(quality == 1, HOLDOUT_MODULUS, 1)

    def compute_loss(cutoff: float) -> float:
        return cost @ np.exp(-np.logaddexp(0, sign * (weight - cutoff) / CUTOFF_MARGIN))

    return float(
        min(
            np.linspace(weight.min() - 4 * CUTOFF_MARGIN, weight.max(), 1024),
            key=compute_loss,
        )
    )
