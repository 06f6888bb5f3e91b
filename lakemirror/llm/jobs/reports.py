"""Report jobs, one per operator. Each takes `(spark, data_dir)` and reports on every row of the operator's table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from lakemirror.llm.chat.formatting import audit_conversations, turns_to_records
from lakemirror.llm.corpus import Corpus
from lakemirror.llm.decontamination import benchmark_overlap
from lakemirror.llm.dedup.exact import exact_duplicates
from lakemirror.llm.dedup.near import near_duplicates
from lakemirror.llm.licenses.scan import scan_licenses
from lakemirror.llm.pii.patterns import PATTERN_KINDS
from lakemirror.llm.pii.scan import find_personal_data, train_tagger
from lakemirror.llm.selection.domains import DomainClassifier
from lakemirror.llm.selection.lm_scoring import cross_entropy_difference
from lakemirror.llm.selection.mixing import Mixture, mix_domains, tempered_weights
from lakemirror.llm.selection.quality import resample_by_importance
from lakemirror.llm.web.extraction import extract_main_text

# Target fraction of training tokens per language.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether the document is kept."""
    return near_duplicates(Corpus(spark, data_dir).documents())


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and whether the document is kept."""
    return exact_duplicates(Corpus(spark, data_dir).documents())


def conversation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation and report digests of the round-tripped turns and training text."""
    return audit_conversations(
        turns_to_records(Corpus(spark, data_dir).conversations())
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing site boilerplate."""
    return extract_main_text(Corpus(spark, data_dir).pages())


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's importance weight and whether resampling keeps it."""
    corpus = Corpus(spark, data_dir)
    return resample_by_importance(corpus.documents(), corpus.labels())


def training_mixture(docs: DataFrame, labels: DataFrame) -> Mixture:
    """Build a mixture that weights languages by `LANGUAGE_WEIGHTS` and sources by the square root of their size.

    The language tag is trusted only for documents present in `labels`.
    """
    trusted_labels = docs.selectExpr("doc_id", "lang AS domain").join(
        labels, "doc_id", "semi"
    )
    classifier = DomainClassifier.fit(docs, trusted_labels)
    return mix_domains(
        docs, classifier, LANGUAGE_WEIGHTS, source_weights=tempered_weights(docs)
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-document sampling rates that give every language and source its target share of tokens."""
    corpus = Corpus(spark, data_dir)
    return training_mixture(corpus.documents(), corpus.labels()).rates.withColumn(
        "posteriors", to_json("posteriors")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between models of high-quality, non-toxic text and of all text."""
    corpus = Corpus(spark, data_dir)
    return cross_entropy_difference(
        corpus.documents(), corpus.labels().filter("quality = 1 AND toxic = 0")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's literal license phrase matches, and all labels from the phrases and signature rules."""
    return scan_licenses(Corpus(spark, data_dir).documents()).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.start) AS first_word",
        "array_max(phrases.start) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(phrases.label, detections.label)), ',') AS labels",
        "score",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern matches, plus all spans including the tagger's."""
    docs = Corpus(spark, data_dir).documents()
    spans_sql_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    return find_personal_data(docs, train_tagger(docs)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(pattern_spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({spans_sql_template.format('pattern_spans')}, 256) AS base_sha256",
        f"{spans_sql_template.format('spans')} AS spans",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap in words, the matching items, and whether it is contaminated."""
    corpus = Corpus(spark, data_dir)
    return benchmark_overlap(corpus.documents(), corpus.benchmark()).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


JOBS = (
    near_duplicate_groups,
    exact_duplicate_groups,
    conversation_audit,
    page_texts,
    quality_selection,
    mixing_rates,
    language_model_scores,
    license_report,
    personal_data_report,
    contamination_report,
)
