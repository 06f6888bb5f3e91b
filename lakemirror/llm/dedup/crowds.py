"""Pruning of oversized MinHash buckets without pairwise document comparisons."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from lakemirror.llm.dedup.minhash import MinHash
from lakemirror.llm.relational import join_narrow, join_skewed
from lakemirror.llm.tasks import Columns, map_texts
from lakemirror.storage.files import materialize


def find_unmatchable_members(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the members that cannot be near duplicates of any document from another group in the same bucket.

    `members` has `bucket`, `doc_id` and the group `label`; `texts` has `doc_id` and `content`. A shingle is private if
    it occurs in only one group. For two documents in different groups, the symmetric difference includes the private
    shingles of both, and the intersection is bounded by the non-private shingles of either. A member is unmatchable
    if this similarity bound is below the threshold even against the bucket member with the fewest private shingles.
    """
    labelled_texts = join_narrow(
        texts, materialize(members.select("doc_id", "label").distinct()), "doc_id"
    )
    shingle_counts = members.join(
        materialize(_count_private_shingles(labelled_texts, minhash)), "doc_id"
    )
    min_private = shingle_counts.groupBy("bucket").agg(F.min("private").alias("fewest"))
    min_difference = col("private") + col("fewest")
    may_match = minhash.is_similar(2 * col("common") + min_difference, min_difference)
    return materialize(
        join_skewed(shingle_counts, min_private, "bucket")
        .filter(~may_match)
        .select("bucket", "doc_id")
    )


def _count_private_shingles(labelled_texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Count `private` and `common` shingles per document, using the loosest bound if an ID has multiple texts."""
    texts = labelled_texts.selectExpr(
        "doc_id", "label", "xxhash64(content) AS text_hash", "content AS text"
    ).distinct()
    shingle_sets = map_texts(
        texts, partial(_compute_shingle_sets, minhash), "shingles array<bigint>"
    )
    shingles = shingle_sets.selectExpr(
        "* EXCEPT (shingles)", "explode(shingles) AS shingle"
    )
    common = (
        shingles.groupBy("shingle")
        .agg(expr("min(label) < max(label) AS is_common"))
        .filter("is_common")
    )
    flagged_shingles = join_skewed(
        shingles.drop("label"), materialize(common), "shingle", "left"
    )
    counts_per_text = flagged_shingles.groupBy("doc_id", "text_hash").agg(
        expr("count_if(is_common IS NULL) AS private"),
        expr("count(is_common) AS common"),
    )
    return counts_per_text.groupBy("doc_id").agg(
        F.min("private").alias("private"), F.max("common").alias("common")
    )


def _compute_shingle_sets(minhash: MinHash, texts: list[bytes]) -> Columns:
    return {
        "shingles": [shingles.view(np.int64) for shingles in minhash.hashed_sets(texts)]
    }
