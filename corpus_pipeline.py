"""Build a training mixture from raw documents: quality filtering, deduplication, decontamination and mixing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemirror.llm.corpus import Corpus
from lakemirror.llm.jobs import stages
from lakemirror.storage.files import materialize

STAGES = [
    ("quality", stages.drop_low_quality),
    ("exact_dedup", stages.drop_exact_copies),
    ("near_dedup", stages.drop_near_copies),
    ("decontamination", stages.drop_contaminated),
    ("mixing", stages.mix_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the corpus in `sf_dir`, materializing the output of each."""
    docs = Corpus(spark, sf_dir).documents()
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
