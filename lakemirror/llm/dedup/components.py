"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from lakemirror.llm.relational import join_skewed
from lakemirror.storage.files import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (`doc_id`, `other`), return each document with the minimum ID in its component as `other`.

    The document with the minimum ID has no output row. Neighbours are only ever aggregated to their minimum, so no
    task holds a whole component. Every iteration is materialized, so losing an executor recomputes at most one.
    """
    oriented_edges = input_edges.filter("doc_id != other").selectExpr(
        "greatest(doc_id, other) AS doc_id", "least(doc_id, other) AS other"
    )
    edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _find_min_neighbour(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(col("doc_id").alias(key_alias)).agg(
        F.min("other").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour."""
    with_min_neighbour = join_skewed(
        edges, _find_min_neighbour(edges, "other"), "other", "left"
    )
    return with_min_neighbour.selectExpr("doc_id", "coalesce(lowest, other) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each document and all its smaller neighbours to its minimum neighbour."""
    with_min_neighbour = join_skewed(
        edges, _find_min_neighbour(edges, "doc_id"), "doc_id"
    )
    return with_min_neighbour.selectExpr(
        "if(other = lowest, doc_id, other) AS doc_id", "lowest AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every document with a smaller neighbour has exactly one edge."""
    nodes = edges.selectExpr("stack(2, doc_id, true, other, false) AS (node, is_upper)")
    return (
        nodes.groupBy("node")
        .agg(expr("count(*) > 1 AND any(is_upper) AS tangled"))
        .filter("tangled")
        .count()
        == 0
    )
