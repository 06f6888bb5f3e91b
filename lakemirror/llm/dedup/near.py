"""Near-duplicate detection with MinHash buckets and star-shaped candidate edges.

1. Compute a sketch for every document, and pick one representative for documents with identical sketches.
2. Generate one candidate edge from each representative to the most central document in any of its buckets.
3. Stars around hubs can miss an edge between two spokes, so in a bucket that still spans multiple components, each
   document outside the largest becomes the centre of its own star. An exact bitmap bound prunes most of its edges
   within the task, and the top-ranked remaining edges become candidates. This repeats until no edges are deferred.
   A passage shared by many different documents fills a bucket with non-duplicates. These are pruned first using an
   exact bound on the shingles unique to their group, which takes one count and no pairwise comparisons.

Every edge is verified against the full shingle sets before it merges two components. The result is therefore the same
as an all-pairs comparison within each bucket, while the edge count stays close to the document count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import groupby
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, struct

from lakemirror.frames import shuffle_partitions
from lakemirror.llm.dedup.components import connected_components
from lakemirror.llm.dedup.crowds import find_unmatchable_members
from lakemirror.llm.dedup.minhash import (
    MinHash,
    fingerprint,
    folded_bitmaps,
    parity_bitmap,
)
from lakemirror.llm.relational import join_narrow, join_skewed
from lakemirror.llm.tasks import Columns, to_list_array, map_rows, map_texts, text_bytes
from lakemirror.storage.files import materialize

# Large buckets are split into tiles of about TILE_SIDE centres by TILE_SIDE members, which can run in separate tasks.
TILE_SIDE = 256

# Candidate edge limit per star in the first iteration, and the factor by which it grows in each later iteration.
EDGES_PER_STAR = 32


def near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Group documents (`doc_id`, `text`) that are near duplicates of each other, directly or transitively.

    Words are split on ASCII whitespace, with A-Z lowercased. Returns one row per input row with `doc_id`,
    `n_shingles`, `component_id` (the group's smallest ID) and `kept` (true for the document with that ID).

    A null or blank text has no shingles and forms its own group. Texts are never truncated. Rows with the same
    `doc_id` belong to the same group, and rows with a null `doc_id` are dropped.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), text_bytes()
    )
    sketch_schema = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
    sketches = materialize(
        map_texts(texts, partial(_compute_sketches, minhash), sketch_schema)
    )
    non_empty = sketches.filter("n_shingles > 0")
    members = materialize(_find_shared_buckets(non_empty))
    star_edges = materialize(
        _edges_to_hubs(members).unionByName(_edges_to_representatives(non_empty))
    )

    linked = join_narrow(texts, star_edges, "doc_id", "semi").withColumn(
        "content", col("text")
    )
    candidates = materialize(
        map_texts(
            linked,
            partial(_compute_bitmaps, minhash),
            "n_shingles bigint, bitmap binary",
        )
    )
    groups = connected_components(
        _verify_candidate_edges(
            star_edges.filter("doc_id != other"), candidates, minhash
        )
    )
    quota, has_deferred_edges = EDGES_PER_STAR, True
    while has_deferred_edges:
        edges = materialize(
            _edges_between_groups(members, groups, candidates, minhash, quota)
        )
        n_edges, has_deferred_edges = edges.selectExpr(
            "count(*)", "any(held_back)"
        ).first()
        if n_edges:
            groups = connected_components(
                groups.unionByName(_verify_candidate_edges(edges, candidates, minhash))
            )
        quota *= EDGES_PER_STAR

    return sketches.join(groups, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(other, doc_id) AS component_id",
        "other IS NULL AS kept",
    )


def _compute_sketches(minhash: MinHash, texts: list[bytes]) -> Columns:
    sets = minhash.hashed_sets(texts)
    return {
        "n_shingles": [len(hashes) for hashes in sets],
        "fingerprint": [fingerprint(hashes) for hashes in sets],
        "buckets": to_list_array(minhash.buckets(minhash.signatures(sets))),
    }


def _compute_bitmaps(minhash: MinHash, texts: list[bytes]) -> Columns:
    sets = minhash.hashed_sets(texts)
    return {
        "n_shingles": [len(hashes) for hashes in sets],
        "bitmap": [parity_bitmap(hashes) for hashes in sets],
    }


def _edges_to_representatives(sketches: DataFrame) -> DataFrame:
    """Return an edge from each document with a duplicate fingerprint to the smallest ID with that fingerprint."""
    representatives = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("other"), count("*").alias("copies")
    )
    return join_skewed(
        sketches, representatives.filter("copies > 1"), "fingerprint"
    ).select("doc_id", "other")


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the representatives in buckets with more than one. `reach` is the sum of a document's bucket sizes."""
    representatives = sketches.groupBy("fingerprint", "buckets").agg(
        F.min("doc_id").alias("doc_id")
    )
    members = representatives.select("doc_id", explode("buckets").alias("bucket"))
    bucket_sizes = (
        members.groupBy("bucket").agg(count("doc_id").alias("size")).filter("size > 1")
    )
    centrality = F.sum("size").over(Window.partitionBy("doc_id"))
    return join_skewed(members, bucket_sizes, "bucket").select(
        "bucket", "doc_id", centrality.alias("reach")
    )


def _edges_to_hubs(members: DataFrame) -> DataFrame:
    """Return an edge from each member to the most central document (highest `reach`) in any of its buckets."""
    hubs = members.groupBy("bucket").agg(F.max(struct("reach", "doc_id")).alias("hub"))
    return (
        join_skewed(members, hubs, "bucket")
        .groupBy("doc_id")
        .agg(F.max("hub")["doc_id"].alias("other"))
    )


def _edges_between_groups(
    members: DataFrame,
    groups: DataFrame,
    candidates: DataFrame,
    minhash: MinHash,
    quota: int,
) -> DataFrame:
    """Return candidate edges that could still merge two groups in a bucket, up to `quota` per centre and tile."""
    labelled = members.join(groups, "doc_id", "left").selectExpr(
        "bucket", "doc_id", "coalesce(other, doc_id) AS label"
    )
    oversized = materialize(
        join_skewed(
            labelled, _plan_tiles(labelled).filter("height > 1"), "bucket", "semi"
        )
    )
    if not oversized.isEmpty():
        labelled = labelled.join(
            find_unmatchable_members(oversized, candidates, minhash),
            ["bucket", "doc_id"],
            "anti",
        )
    with_coordinates = join_skewed(
        labelled, _plan_tiles(labelled).filter("height > 0"), "bucket"
    ).selectExpr(
        "*",
        "if(label != largest, pmod(xxhash64(doc_id), height), -1) AS y",
        "pmod(hash(doc_id), width) AS x",
    )
    # Replicate each member to every tile in its column, and each centre to every tile in its row as well.
    replicated = with_coordinates.join(candidates.drop("content"), "doc_id").selectExpr(
        "*",
        """explode(array_union(
            sequence(x, height * width - 1, width), if(y < 0, array(), sequence(y * width, (y + 1) * width - 1))
        )) AS tile""",
    )
    role_flags = ["tile div width = y AS is_centre", "tile % width = x AS is_member"]
    tiles = replicated.selectExpr(
        "bucket", "tile", "doc_id", "label", "n_shingles", "bitmap", *role_flags
    )
    tiles = tiles.repartition(
        shuffle_partitions(members.sparkSession), "bucket", "tile"
    )
    edges = map_rows(
        tiles.sortWithinPartitions("bucket", "tile"),
        partial(_filter_tile_candidates, minhash, quota),
        "doc_id bigint, other bigint, held_back boolean",
    )
    return edges.groupBy("doc_id", "other").agg(F.max("held_back").alias("held_back"))


def _plan_tiles(labelled: DataFrame) -> DataFrame:
    """Return each bucket's `largest` group and the tile grid's `height` (for centres) and `width` (for members)."""
    group_sizes = labelled.groupBy("bucket", "label").agg(count("*").alias("size"))
    return group_sizes.groupBy("bucket").agg(
        expr("max(struct(size, label)).label AS largest"),
        expr(f"ceil((sum(size) - max(size)) / {TILE_SIDE}) AS height"),
        expr(f"ceil(sum(size) / {TILE_SIDE}) AS width"),
    )


def _filter_tile_candidates(
    minhash: MinHash, quota: int, rows: Iterator
) -> Iterator[tuple[int, int, bool]]:
    for _, tile in groupby(rows, attrgetter("bucket", "tile")):
        _, _, ids, labels, sizes, bitmaps, is_centre, is_member = zip(
            *tile, strict=True
        )
        labels = np.array(labels)
        sizes = np.array(sizes)
        is_member = np.array(is_member)
        widths = np.array([len(bitmap) for bitmap in bitmaps])
        fold_to_width = cache(partial(folded_bitmaps, bitmaps))
        for centre in np.flatnonzero(is_centre):
            centre_size = sizes[centre]
            passes_size_filter = minhash.is_similar(
                sizes + centre_size, abs(sizes - centre_size)
            )
            candidates = np.flatnonzero(
                is_member & passes_size_filter & (labels != labels[centre])
            )
            if not candidates.size:
                continue
            matrix = fold_to_width(min(widths[candidates].min(), widths[centre]))
            min_difference = np.bitwise_count(matrix[candidates] ^ matrix[centre]).sum(
                axis=1, dtype=np.int64
            )
            may_match = minhash.is_similar(
                sizes[candidates] + centre_size, min_difference
            )
            ranked = candidates[may_match][np.argsort(min_difference[may_match])]
            for other in ranked[:quota]:
                yield max(ids[centre], ids[other]), min(ids[centre], ids[other]), len(
                    ranked
                ) > quota


def _verify_candidate_edges(
    edges: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the edges whose texts pass the exact Jaccard similarity check."""
    edges = edges.select("doc_id", "other")
    texts = candidates.select("doc_id", "content")
    other_texts = join_narrow(
        texts.toDF("other", "other_content"), edges, "other", "semi"
    )
    pairs = join_narrow(texts, edges, "doc_id").join(other_texts.hint("merge"), "other")

    def verify_pairs(rows: Iterator) -> Iterator[tuple[int, int]]:
        return (
            (row.doc_id, row.other)
            for row in rows
            if minhash.are_near_copies(row.content, row.other_content)
        )

    return map_rows(pairs, verify_pairs, "doc_id bigint, other bigint")
