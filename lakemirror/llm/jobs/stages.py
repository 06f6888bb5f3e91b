"""Pipeline stages: functions that take `(spark, docs, data_dir)` and apply an operator's results to the documents.

Filter stages return the retained rows with all input columns, regardless of column names. Results are joined back on
`doc_id`, so rows with a null `doc_id` are dropped. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lakemirror.llm.corpus import Corpus
from lakemirror.llm.decontamination import benchmark_overlap
from lakemirror.llm.dedup.exact import exact_duplicates
from lakemirror.llm.dedup.near import near_duplicates
from lakemirror.llm.jobs.reports import training_mixture
from lakemirror.llm.relational import join_narrow
from lakemirror.llm.selection.quality import resample_by_importance
from lakemirror.storage.files import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents selected by importance resampling. Null and blank texts are dropped."""
    return _exclude_rejected(
        docs,
        resample_by_importance(docs, Corpus(spark, data_dir).labels()).filter(
            "NOT kept"
        ),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest `doc_id`. If that ID has multiple rows, keep only one."""
    id_stats = (
        exact_duplicates(docs)
        .groupBy("doc_id")
        .agg(count("*").alias("rows"), F.max("kept").alias("kept"))
    )
    duplicate_ids = materialize(id_stats.filter("rows > 1 OR NOT kept"))
    deduplicated = join_narrow(
        docs, duplicate_ids.filter("kept"), "doc_id", "semi"
    ).dropDuplicates(["doc_id"])
    return _exclude_rejected(docs, duplicate_ids).unionByName(deduplicated)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest `doc_id` in each near-duplicate group."""
    return _exclude_rejected(docs, near_duplicates(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents with less than 5% benchmark overlap."""
    return _exclude_rejected(
        docs,
        benchmark_overlap(docs, Corpus(spark, data_dir).benchmark()).filter(
            "contaminated"
        ),
    )


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the training mixture, repeating each document as many times as it was sampled (possibly zero).

    Adds `mix_domain` (most likely domain), `mix_rate` and `mix_copy` (1-based copy number), replacing any existing
    columns with those names.
    """
    rates = training_mixture(docs, Corpus(spark, data_dir).labels()).rates
    rates = rates.filter("copies > 0").dropDuplicates(["doc_id"])
    samples = materialize(
        rates.selectExpr(
            "doc_id", "domain AS mix_domain", "rate AS mix_rate", "copies AS mix_copy"
        )
    )
    sampled_docs = join_narrow(docs.drop(*samples.columns[1:]), samples, "doc_id")
    return sampled_docs.withColumn("mix_copy", expr("explode(sequence(1, mix_copy))"))


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_ids = materialize(rejected.select("doc_id"))
    return join_narrow(
        docs.filter("doc_id IS NOT NULL"),
        rejected_ids,
        docs["doc_id"] == rejected_ids["doc_id"],
        "anti",
    )
