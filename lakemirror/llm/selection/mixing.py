"""Compute sampling rates that match a corpus to target weights for sources and soft-assigned domains.

A document with `t` tokens, domain posteriors `p` and sampling rate `r` is expected to contribute `r * t * p` tokens to
the domains. Accelerated projected gradient descent finds the rates, between 0 and a maximum, that minimize the squared
errors between those totals and the targets, each normalized by domain size. With that scaling, a step size of 1 is
always stable. Each weighted source adds another total, in which its documents have a membership of 1. Those documents
then count twice, so the step size is halved.

A document's gradient is the dot product of its memberships with one scalar per total, so its rate can be recomputed
from the short gradient history. Each step is a single aggregation over the materialized memberships, and no table of
rates is rewritten. There can be as many sources as documents, so source sizes, targets and gradients stay in a
DataFrame that is joined to the memberships.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    col,
    element_at,
    expr,
    first,
    floor,
    greatest,
    isnotnull,
    lit,
    map_from_arrays,
    when,
)

from lakemirror.frames import literal_rows, union_all
from lakemirror.llm.relational import join_skewed, deterministic_uniform
from lakemirror.llm.selection.domains import DomainClassifier
from lakemirror.llm.tasks import (
    Batches,
    Columns,
    to_list_array,
    map_batches,
    map_texts,
    text_bytes,
)
from lakemirror.llm.words import TokenizedTexts
from lakemirror.operators.joins import MAX_BROADCAST_ROWS
from lakemirror.storage.files import materialize

MAX_STEPS = 100

# Convergence tolerance, as a fraction of all tokens. Stop once every total is this close to its target, or every total
# changes by at most a tenth of this. Source errors are summed first; otherwise a long tail of small sources would
# appear converged from the start.
TOLERANCE = 1e-4


@dataclass(frozen=True)
class Mixture:
    """Per-document sampling rates, with the target and expected token counts for each domain and source.

    `sources` has one row per weighted source: `source`, `target_tokens` and `expected_tokens`.
    """

    rates: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]
    sources: DataFrame

    @property
    def target_source_tokens(self) -> dict[str, float]:
        """Target token counts by source. Collects one row per source to the driver."""
        return dict(self.sources.select("source", "target_tokens").collect())

    @property
    def expected_source_tokens(self) -> dict[str, float]:
        """Expected token counts by source. Collects one row per source to the driver."""
        return dict(self.sources.select("source", "expected_tokens").collect())


class _DocumentBatch:
    """Posteriors and per-step source gradients for a batch of documents. Unweighted sources have zero gradients."""

    def __init__(self, batch: pa.RecordBatch, n_domains: int, n_steps: int):
        self.posteriors = (
            batch["posteriors"].flatten().to_numpy().reshape(-1, n_domains)
        )
        self.tokens = batch["n_tokens"].to_numpy()
        is_weighted = batch["gradients"].is_valid().to_numpy(zero_copy_only=False)
        self.gradients = np.zeros((batch.num_rows, n_steps))
        self.gradients[is_weighted] = (
            batch["gradients"].flatten().to_numpy().reshape(is_weighted.sum(), n_steps)
        )

    def slopes(self, domain_gradient: np.ndarray, step: int) -> np.ndarray:
        """Return the gradient with respect to the rates at `step`, given the gradient for the domain totals."""
        return self.posteriors @ domain_gradient + self.gradients[:, step]


@dataclass(frozen=True)
class _DescentState:
    """Gradient history that any task can replay to compute the sampling rates of its documents."""

    domains: int
    first_rate: float
    max_rate: float
    gradients: tuple[np.ndarray, ...] = ()

    def members(self, batch: pa.RecordBatch) -> _DocumentBatch:
        return _DocumentBatch(batch, self.domains, len(self.gradients))

    def rates(self, doc_batch: _DocumentBatch) -> np.ndarray:
        rates = prev_rates = np.full(len(doc_batch.tokens), self.first_rate)
        for step, gradient in enumerate(self.gradients):
            unclipped = _nesterov_lookahead(rates, prev_rates, step) - doc_batch.slopes(
                gradient, step
            )
            rates, prev_rates = np.clip(unclipped, 0, self.max_rate), rates
        return rates * (doc_batch.tokens > 0)


@dataclass(frozen=True)
class _SourceState:
    """Optimizer state per weighted `source`: `size`, `target`, `total`, previous total (`earlier`) and `gradients`."""

    rows: DataFrame
    count: int

    def joined(self, memberships: DataFrame, n_steps: int) -> DataFrame:
        gradients = self.rows.select("source", "gradients")
        if self.count * (n_steps + 1) <= MAX_BROADCAST_ROWS:
            return memberships.join(broadcast(gradients), "source", "left")
        return join_skewed(memberships, gradients, "source", "left")


def tempered_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Balance the sources in `docs` (`source`, `text`) by weighting each by its size in bytes raised to `exponent`.

    Returns one row (`source`, `weight`) per source with non-empty text. Null sources are excluded.
    """
    sizes = docs.groupBy(col("source").cast("string")).agg(
        expr("sum(octet_length(string(text))) AS size")
    )
    return sizes.filter("source IS NOT NULL AND size > 0").select(
        "source", F.pow("size", exponent).alias("weight")
    )


def mix_domains(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    epochs: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 2,
    source_weights: DataFrame | Mapping[str, float] | None = None,
) -> Mixture:
    """Compute a sampling rate for each document (`doc_id`, `text`) so that domain proportions match `weights`.

    The token budget is `epochs` times the corpus's whitespace-delimited token count. The returned `rates` has one row
    per input row: `doc_id`, `n_tokens`, the most likely `domain`, `posteriors` by domain, `rate`, `copies` (the rate
    after stochastic rounding), and `source` (null unless the source is weighted).

    If `source_weights` is given, as a mapping or a DataFrame (`source`, `weight`), `docs` also needs a `source` column.
    The listed sources split their combined token share in those proportions. All other sources, including null, keep
    their combined share.

    Domains missing from `weights` get a target of 0. Weights of domains unknown to the classifier are redistributed
    among the rest; if all are unknown, the corpus keeps its proportions. Targets that are infeasible under `max_rate`
    are met as closely as possible. Null or blank text gets rate 0, texts are never truncated, and domain ties resolve
    to the first by name. Rows with a null or duplicate `doc_id` are processed normally.
    """
    weight_table = _build_weight_table(docs.sparkSession, source_weights)
    n_sources, min_weight = weight_table.agg(F.count("*"), F.min("weight")).first()
    if min(epochs, max_rate, *weights.values(), min_weight or 0) < 0:
        raise ValueError("weights, epochs and max_rate cannot be negative")
    domains = classifier.domains
    broadcast_classifier = docs.sparkSession.sparkContext.broadcast(classifier)

    def classify(texts: list[bytes]) -> Columns:
        words = TokenizedTexts(texts)
        return {
            "n_tokens": words.counts,
            "posteriors": to_list_array(broadcast_classifier.value.posteriors(words)),
        }

    source_col = (
        (col("source") if n_sources else lit(None)).cast("string").alias("source")
    )
    texts = docs.select(col("doc_id").cast("bigint"), source_col, text_bytes())
    memberships = materialize(
        map_texts(texts, classify, "n_tokens bigint, posteriors array<double>")
    )
    size_exprs = (
        f"coalesce(sum(n_tokens * posteriors[{i}]), 0)" for i in range(len(domains))
    )
    sizes = np.array(memberships.selectExpr(*size_exprs).first())
    targets = epochs * _allocate_by_weight(
        sizes, [weights.get(domain, 0.0) for domain in domains]
    )
    initial_state = _DescentState(len(domains), float(min(epochs, max_rate)), max_rate)
    sources = _SourceState(
        _compute_source_targets(
            memberships, weight_table, epochs, initial_state.first_rate
        ),
        n_sources,
    )
    state, totals, sources = _run_gradient_descent(
        memberships, sizes, targets, initial_state, sources
    )

    def add_rates(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            rates = state.rates(state.members(batch))
            yield dict(zip(batch.column_names, batch.columns, strict=True)) | {
                "rate": rates
            }

    joined = sources.joined(memberships, len(state.gradients))
    joined = joined.withColumn("source", when(isnotnull("gradients"), col("source")))
    schema = "doc_id bigint, source string, n_tokens bigint, posteriors array<double>, rate double"
    rates = map_batches(joined, add_rates, schema).select(
        "doc_id",
        "n_tokens",
        element_at(
            lit(domains), expr("int(array_position(posteriors, array_max(posteriors)))")
        ).alias("domain"),
        map_from_arrays(lit(domains), "posteriors").alias("posteriors"),
        "rate",
        floor(col("rate") + deterministic_uniform("doc_id", seed)).alias("copies"),
        "source",
    )
    return Mixture(
        rates,
        *(
            dict(zip(domains, tokens.tolist(), strict=True))
            for tokens in (targets, totals)
        ),
        sources.rows.selectExpr(
            "source", "target AS target_tokens", "total AS expected_tokens"
        ),
    )


def _build_weight_table(
    spark: SparkSession, weights: DataFrame | Mapping[str, float] | None
) -> DataFrame:
    """Materialize one row per source, summing the weights of duplicate sources."""
    if not isinstance(weights, DataFrame):
        rows = [(source, float(weight)) for source, weight in (weights or {}).items()]
        weights = literal_rows(spark, rows, "source string, weight double")
    typed = weights.select(
        col("source").cast("string"), col("weight").cast("double")
    ).dropna()
    return materialize(typed.groupBy("source").agg(F.sum("weight").alias("weight")))


def _compute_source_targets(
    memberships: DataFrame, weights: DataFrame, epochs: float, initial_rate: float
) -> DataFrame:
    """Build the initial source state. Non-empty sources split their combined size by weight, as domains do."""
    grouped = union_all([memberships.select("source", "n_tokens"), weights]).groupBy(
        "source"
    )
    stats = grouped.agg(
        expr("double(coalesce(sum(n_tokens), 0)) AS size"),
        F.max("weight").alias("weight"),
    ).dropna()
    stats = materialize(stats.withColumn("weight", expr("if(size > 0, weight, 0)")))
    total_size, total_weight = stats.agg(F.sum("size"), F.sum("weight")).first()
    allocation = (
        col("weight") / total_weight * total_size if total_weight else col("size")
    )
    return stats.select(
        "source",
        "size",
        (allocation * epochs).alias("target"),
        *((col("size") * initial_rate).alias(name) for name in ("total", "earlier")),
        array().cast("array<double>").alias("gradients"),
    )


def _allocate_by_weight(sizes: np.ndarray, weights: Sequence[float]) -> np.ndarray:
    """Split the sum of `sizes` in proportion to `weights`. Return `sizes` unchanged if all weights are 0."""
    return sizes.sum() * np.divide(weights, sum(weights)) if any(weights) else sizes


def _run_gradient_descent(
    memberships: DataFrame,
    sizes: np.ndarray,
    targets: np.ndarray,
    state: _DescentState,
    sources: _SourceState,
) -> tuple[_DescentState, np.ndarray, _SourceState]:
    tol = TOLERANCE * max(targets.sum(), 1)
    step_size = 0.5 if sources.count else 1.0
    totals = prev_totals = sizes * state.first_rate
    source_exprs = [
        f"coalesce(sum(abs(total - {column})), 0)" for column in ("target", "earlier")
    ]
    domain_exprs = [
        f"coalesce(sum(total) FILTER (WHERE domain = {i}), 0)"
        for i in range(state.domains)
    ]
    error, delta = sources.rows.selectExpr(*source_exprs).first()
    for step in range(MAX_STEPS):
        if max(error, *abs(totals - targets)) <= tol or (
            step and max(delta, *abs(totals - prev_totals)) <= tol / 10
        ):
            break
        gradient = (
            step_size
            * (_nesterov_lookahead(totals, prev_totals, step) - targets)
            / np.maximum(sizes, 1)
        )
        state = replace(state, gradients=(*state.gradients, gradient))
        residual = _nesterov_lookahead(col("total"), col("earlier"), step) - col(
            "target"
        )
        source_gradients = array_append(
            "gradients", step_size * residual / greatest("size", lit(1))
        )
        sources = replace(
            sources, rows=sources.rows.withColumn("gradients", source_gradients)
        )
        expected_tokens = _compute_expected_tokens(memberships, state, sources)
        sources = replace(
            sources, rows=expected_tokens.filter("domain IS NULL").drop("domain")
        )
        error, delta, *new_totals = expected_tokens.selectExpr(
            *source_exprs, *domain_exprs
        ).first()
        totals, prev_totals = np.array(new_totals), totals
    return state, totals, sources


def _nesterov_lookahead(
    current: np.ndarray | Column, earlier: np.ndarray | Column, step: int
) -> np.ndarray | Column:
    """Apply Nesterov extrapolation. It is linear, so it works on both the rates and their totals."""
    return current + step / (step + 3) * (current - earlier)


def _compute_expected_tokens(
    memberships: DataFrame, state: _DescentState, sources: _SourceState
) -> DataFrame:
    """Return the source state rows after the latest step, plus one row per `domain` with its expected `total`."""

    def sum_tokens(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            doc_batch = state.members(batch)
            expected = state.rates(doc_batch) * doc_batch.tokens
            names = batch["source"].dictionary_encode(null_encoding="encode")
            yield {
                "domain": [*range(state.domains), *[None] * len(names.dictionary)],
                "source": [*[None] * state.domains, *names.dictionary.to_pylist()],
                "tokens": np.append(
                    expected @ doc_batch.posteriors,
                    np.bincount(names.indices.to_numpy(), expected),
                ),
            }

    joined = sources.joined(memberships.drop("doc_id"), len(state.gradients))
    partial_sums = map_batches(
        joined, sum_tokens, "domain int, source string, tokens double"
    )
    passthrough = (
        first(name, ignorenulls=True).alias(name)
        for name in ("size", "target", "gradients")
    )
    grouped = union_all([partial_sums, sources.rows]).groupBy("domain", "source")
    totals = grouped.agg(
        expr("coalesce(sum(tokens), 0) AS total"),
        F.max("total").alias("earlier"),
        *passthrough,
    )
    return materialize(totals.filter("domain IS NOT NULL OR target IS NOT NULL"))
