from itertools import combinations
from random import Random

import numpy as np
import pytest

from lakemirror.llm import relational
from lakemirror.llm.dedup import near
from lakemirror.llm.dedup.components import connected_components
from lakemirror.llm.dedup.crowds import find_unmatchable_members
from lakemirror.llm.dedup.minhash import MinHash, folded_bitmaps, parity_bitmap
from lakemirror.llm.words import mix64
from tests.comparing import rows_of
from tests.llm.corpora import DOCS_SCHEMA, prose, with_clashing_columns


def brute_force(docs):
    shingles = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, min(len(words), 1)))
        }
    clusters = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 75 * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted([clusters[left], clusters[right]])
            clusters = {
                doc_id: low if label == high else label
                for doc_id, label in clusters.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), clusters[doc_id], clusters[doc_id] == doc_id)
        for doc_id, _ in docs
    )


def make_edge_case_documents():
    """Build variants around the Jaccard threshold, a long near-duplicate chain, exact duplicates and edge cases."""
    rng = Random(3)
    original = prose(rng, 120)
    chain_words = prose(rng, 400)
    book = prose(rng, 60_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "one two",
        "ONE\ttwo ",
        "two one",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
    ]
    texts += ["p q r s t u v", "p q r s t u v w", "g h i j k l", "g h i j k l m"]
    texts += [" ".join(book), " ".join(book[:50_000]), " ".join(book[:30_000])]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [" ".join(prose(Random(9), 30))] * 150
    for _ in range(150):
        edited = list(original)
        for position in rng.sample(range(0, 120, 8), rng.randint(2, 6)):
            edited[position] = "edit"
        texts.append(" ".join(edited))
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    return docs + docs[4:6]


def test_clusters_match_brute_force(frame):
    docs = make_edge_case_documents()
    docs_df = with_clashing_columns(frame([*docs, (None, "one two")], DOCS_SCHEMA))
    assert rows_of(near.near_duplicates(docs_df)) == brute_force(docs)


def test_clusters_unchanged_with_small_tiles_low_edge_limit_and_shuffle_joins(
    frame, monkeypatch
):
    monkeypatch.setattr(near, "TILE_SIDE", 16)
    monkeypatch.setattr(near, "EDGES_PER_STAR", 2)
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)
    docs = make_edge_case_documents()[-152:]
    assert rows_of(near.near_duplicates(frame(docs, DOCS_SCHEMA))) == brute_force(docs)


def make_docs_with_shared_prefix(suffix_lengths):
    """Build documents with a shared 120-shingle prefix, each followed by the given number of unique words."""
    prefix = [f"shared{position}" for position in range(124)]
    return [
        (
            doc_id,
            " ".join(prefix + [f"own{doc_id}-{position}" for position in range(count)]),
        )
        for doc_id, count in enumerate(suffix_lengths)
    ]


@pytest.mark.parametrize(
    ("own_words", "ruled_out"),
    [([21, 21, 30], [0, 1, 2]), ([20, 20, 21], [2]), ([0, 40, 41, 500], [2, 3])],
)
def test_prunes_hot_bucket_members_only_below_threshold(frame, own_words, ruled_out):
    docs = make_docs_with_shared_prefix(own_words)
    texts_df = frame(docs * 2, DOCS_SCHEMA).selectExpr(
        "doc_id", "binary(text) AS content"
    )
    members_df = frame(
        [(1, doc_id, doc_id) for doc_id, _ in docs],
        "bucket bigint, doc_id bigint, label bigint",
    )
    assert rows_of(find_unmatchable_members(members_df, texts_df, MinHash())) == [
        (1, doc_id) for doc_id in ruled_out
    ]


def test_finds_near_duplicates_among_docs_with_shared_prefix(frame, monkeypatch):
    monkeypatch.setattr(near, "TILE_SIDE", 16)
    docs = make_docs_with_shared_prefix([18, 20, 22, *range(23, 120)])
    docs += [(1000 + doc_id, f"{text} and more") for doc_id, text in docs[::9]]
    assert rows_of(near.near_duplicates(frame(docs, DOCS_SCHEMA))) == brute_force(docs)


def test_connected_components_handles_long_paths_and_large_stars(frame):
    path = Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(100, 900)),
        (7, 7),
        (1000, 1000),
    ]
    actual = rows_of(connected_components(frame(edges, "doc_id bigint, other bigint")))
    assert actual == [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in range(101, 900)
    ]


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_signatures_estimate_jaccard_similarity_even_with_sparse_bins(size):
    unions = mix64(np.arange(200 * size, dtype=np.uint64)).reshape(200, size)
    full_sigs = MinHash().signatures(list(unions))
    subset_sigs = MinHash().signatures(list(unions[:, size // 4 :]))
    assert (full_sigs == subset_sigs).mean() == pytest.approx(0.75, abs=0.015)
    assert (
        (MinHash().buckets(full_sigs) == MinHash().buckets(subset_sigs))
        .any(axis=1)
        .all()
    )


def test_bitmap_distance_is_lower_bound_on_symmetric_difference():
    hashes = mix64(np.arange(300, dtype=np.uint64))
    for size in range(100, 300, 7):
        bitmaps = [parity_bitmap(hashes[:size]), parity_bitmap(hashes[10:])]
        left, right = folded_bitmaps(bitmaps, min(map(len, bitmaps)))
        assert 0.7 * (310 - size) <= np.bitwise_count(left ^ right).sum() <= 310 - size
