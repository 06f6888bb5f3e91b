"""A naive Bayes classifier that estimates the probability of each domain for a text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from lakemirror.llm.relational import bounded_sample, join_narrow
from lakemirror.llm.selection.counting import count_features
from lakemirror.llm.tasks import text_bytes
from lakemirror.llm.words import TokenizedTexts, to_buckets
from lakemirror.storage.files import materialize

BUCKET_BITS = 16
MAX_DOMAINS = 64
UNKNOWN = "unknown"

# Words are not independent, so cap the effective word count to avoid overconfident posteriors on mixed-domain texts.
EVIDENCE_WORDS = 8
SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model with log priors per domain and log-likelihoods per domain and hashed word."""

    domains: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels_df: DataFrame, max_examples: int = 50_000
    ) -> DomainClassifier:
        """Train on up to `max_examples` rows of `labels_df` (`doc_id`, `domain`), joined to their texts in `docs`.

        Label rows containing nulls are dropped. If none remain, the model has a single domain named `unknown`.
        """
        labels_df = labels_df.selectExpr("doc_id", "string(domain) AS domain").dropna()
        sample_df = materialize(bounded_sample(labels_df, "doc_id", max_examples))
        doc_counts = dict(sample_df.groupBy("domain").count().collect()) or {UNKNOWN: 1}
        if len(doc_counts) > MAX_DOMAINS:
            raise ValueError(
                f"{len(doc_counts)} domains are labelled; merge them into {MAX_DOMAINS} or fewer"
            )
        domains = sorted(doc_counts)
        indexed_df = sample_df.select(
            "doc_id", (array_position(lit(domains), col("domain")) - 1).alias("label")
        )
        training_df = join_narrow(
            docs.select("doc_id", text_bytes()), indexed_df, "doc_id"
        )
        counts = count_features(training_df, _word_buckets, len(domains), BUCKET_BITS)
        # Smoothing towards the pooled distribution gives unseen words the same likelihood in every domain.
        pooled_probs = (counts.sum(axis=0) + 1) / (counts.sum() + counts.shape[1])
        domain_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        priors = np.array([doc_counts[domain] for domain in domains]) / sum(
            doc_counts.values()
        )
        return cls(
            domains,
            np.log(priors),
            np.log((1 - SMOOTHING) * domain_probs + SMOOTHING * pooled_probs),
        )

    def posteriors(self, words: TokenizedTexts) -> np.ndarray:
        """Return one row of domain probabilities per text. Texts with no words fall back to the priors."""
        (buckets,) = _word_buckets(words)
        log_probs = np.stack(
            [
                words.totals(likelihoods[buckets])
                for likelihoods in self.log_likelihoods
            ],
            axis=1,
        )
        scores = (
            self.log_priors
            + log_probs
            * (EVIDENCE_WORDS / np.maximum(words.counts, EVIDENCE_WORDS))[:, None]
        )
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _word_buckets(words: TokenizedTexts) -> list[np.ndarray]:
    return [to_buckets(words.hashes, BUCKET_BITS)]
