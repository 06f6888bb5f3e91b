"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

A target model and a background model of the whole corpus share the same vocabulary, order and smoothing. Exact n-gram
counts for both are stored in a table that is sharded by n-gram and never collected or broadcast. Documents are encoded
in blocks. Each block sends one deduplicated lookup request per shard, so frequent n-grams do not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, monotonically_increasing_id

from lakemirror.frames import shuffle_partitions, union_all
from lakemirror.llm.relational import join_narrow, join_skewed
from lakemirror.llm.selection.ngrams import (
    BOUNDARY,
    FIRST_HASHED_ID,
    FIRST_WORD_ID,
    MAX_ORDER,
    REPEATED_UNKNOWN,
    UNKNOWN_BY_LAST_BYTE,
    WORD_BITS,
    NgramBlock,
    Smoothing,
    hashes_to_token_ids,
    pack,
    unpack,
)
from lakemirror.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_rows,
    chunk_batches,
    text_bytes,
)
from lakemirror.llm.words import TokenizedTexts
from lakemirror.storage.files import materialize

BLOCK_BYTES = 3 * 2**20
TOKENS_PER_SHARD = 2_000_000
MAX_SHARDS = 2**14

# A shard merges its buffered partial counts once they exceed both this many entries and the size of its merged table.
MERGE_ENTRIES = 500_000

_BLOCK_SCHEMA = "doc_ids array<bigint>, in_target array<boolean>, tokens binary, size bigint, target_size bigint"


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    min_count: int = 2,
    max_vocabulary: int = 1_000_000,
    prior: float = 200.0,
) -> DataFrame:
    """Score documents (`doc_id`, `text`) by their similarity to those in `target_ids`, relative to the whole corpus.

    The vocabulary contains every word that occurs at least `min_count` times in the target. Both models map
    out-of-vocabulary words to a few word-shape classes. Up to `max_vocabulary` words are broadcast and the rest are
    looked up with a join, so that setting does not affect scores. The background model's `prior` is scaled by its size
    to smooth both models equally. A document's own n-grams are excluded when scoring it (leave-one-out).

    Returns one row per input row: `doc_id`, `n_tokens` (including an end-of-document token), `target_loss` and
    `background_loss` in nats per token, and their difference, `score`. Lower scores are closer to the target.

    Null or blank text is encoded as just the end-of-document token. Texts are never truncated. Rows with a null or
    duplicate `doc_id` are scored normally; nulls and duplicates in `target_ids` are ignored. If the target is empty,
    every word is out of vocabulary and scores reflect only word shapes.
    """
    if not 1 <= order <= MAX_ORDER or max_vocabulary + FIRST_WORD_ID > 2**WORD_BITS:
        raise ValueError(
            f"order must be 1 to {MAX_ORDER}, and max_vocabulary must fit {WORD_BITS} bits"
        )
    spark = docs.sparkSession
    target = materialize(
        target_ids.selectExpr("doc_id", "true AS in_target").dropna().distinct()
    )
    texts = docs.select(col("doc_id").cast("bigint"), text_bytes())
    vocabulary = _build_vocabulary(
        join_narrow(texts, target, "doc_id", "semi"), min_count
    )
    vocabulary_size = vocabulary.count()
    common_hashes, rare_words = _split_vocabulary(vocabulary, min_count, max_vocabulary)
    has_rare = vocabulary_size > len(common_hashes)

    flagged_texts = join_narrow(texts, target, "doc_id", "left").fillna(
        {"in_target": False}
    )
    encode = partial(
        _encode_blocks, spark.sparkContext.broadcast(common_hashes), has_rare
    )
    encoded = map_batches(flagged_texts, encode, f"{_BLOCK_SCHEMA}, unresolved binary")
    stored = materialize(encoded.withColumn("block", monotonically_increasing_id()))
    stored = (
        materialize(_resolve_rare_words(stored, rare_words))
        if has_rare
        else stored.drop("unresolved")
    )
    totals = stored.selectExpr(
        "sum(size)",
        "sum(size(doc_ids))",
        "sum(target_size)",
        "sum(size(array_remove(in_target, false)))",
    )
    n_tokens, n_docs, n_target_tokens, n_target_docs = (
        total or 0 for total in totals.first()
    )
    n_token_types = vocabulary_size + FIRST_WORD_ID - 1
    target_model = Smoothing(n_target_tokens, n_target_docs, n_token_types, prior)
    background_model = Smoothing(
        n_tokens,
        n_docs,
        n_token_types,
        prior * max(n_tokens, 1) / max(n_target_tokens, 1),
    )

    blocks = stored.drop("size", "target_size")
    shards = min(
        max(n_tokens // TOKENS_PER_SHARD, shuffle_partitions(spark)), MAX_SHARDS
    )
    ngram_counts = materialize(_build_ngram_counts(blocks, order, shards))
    responses = _look_up_ngram_counts(blocks, ngram_counts, order, shards)
    colocated = (
        union_all([blocks, responses])
        .repartition(shards, "block")
        .sortWithinPartitions("block", "shard")
    )
    scores = map_rows(
        colocated,
        partial(_score_blocks, order, shards, target_model, background_model),
        "doc_id bigint, n_tokens bigint, target_loss double, background_loss double",
    )
    return scores.withColumn("score", expr("target_loss - background_loss"))


def _build_vocabulary(target_docs: DataFrame, min_count: int) -> DataFrame:
    """Return the hash (`word`) and count (`uses`) of each word occurring at least `min_count` times in the target."""

    def count_words(batches: Batches) -> Iterator[Columns]:
        for chunk in chunk_batches(batches, BLOCK_BYTES):
            hashes, counts = np.unique(
                TokenizedTexts(chunk["text"].to_pylist()).hashes, return_counts=True
            )
            yield {"word": hashes.view(np.int64), "uses": counts}

    by_word = map_batches(
        target_docs.select("text"), count_words, "word bigint, uses bigint"
    ).groupBy("word")
    return materialize(
        by_word.agg(F.sum("uses").alias("uses")).where(col("uses") >= min_count)
    )


def _split_vocabulary(
    vocabulary: DataFrame, min_count: int, max_common: int
) -> tuple[np.ndarray, DataFrame]:
    """Return up to `max_common` common word hashes, most frequent first, and a DataFrame of the remaining words."""
    while (
        common_words := vocabulary.where(col("uses") >= min_count)
    ).count() > max_common:
        min_count += 1 + min_count // 2
    ranked = common_words.toArrow().sort_by(
        [("uses", "descending"), ("word", "ascending")]
    )
    return ranked["word"].to_numpy(), vocabulary.where(col("uses") < min_count)


def _encode_blocks(
    common: Broadcast, has_rare: bool, batches: Batches
) -> Iterator[Columns]:
    """Encode words as token IDs, yielding one row per block of documents.

    If `has_rare` is true, `unresolved` holds a candidate hashed ID for each word missing from the broadcast
    vocabulary, and 0 for every other token.
    """
    common_index = pd.Index(common.value)
    for chunk in chunk_batches(batches, BLOCK_BYTES):
        words = TokenizedTexts(chunk["text"].to_pylist())
        ranks = common_index.get_indexer(words.hashes.view(np.int64))
        unknown_ids = UNKNOWN_BY_LAST_BYTE[
            np.frombuffer(words.raw, np.uint8)[words.ends - 1]
        ]
        unknown_ids[words.hashes == words.previous(words.hashes)] = REPEATED_UNKNOWN
        tokens = np.insert(
            np.where(ranks < 0, unknown_ids, ranks + FIRST_WORD_ID),
            words.bounds[1:],
            BOUNDARY,
        )
        unresolved = None
        if has_rare:
            unresolved = pack(
                np.insert(
                    hashes_to_token_ids(words.hashes) * (ranks < 0), words.bounds[1:], 0
                )
            )
        in_target = chunk["in_target"].to_pylist()
        yield {
            "doc_ids": [chunk["doc_id"].to_pylist()],
            "in_target": [in_target],
            "tokens": [pack(tokens)],
            "size": [len(tokens)],
            "target_size": [(words.counts + 1)[in_target].sum()],
            "unresolved": [unresolved],
        }


def _resolve_rare_words(blocks: DataFrame, rare_words: DataFrame) -> DataFrame:
    """Assign token IDs to the vocabulary words that were not broadcast. Lookups are deduplicated per block."""

    def build_requests(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for block_id, unresolved in zip(
                batch["block"].to_pylist(), batch["unresolved"].to_pylist(), strict=True
            ):
                token_ids = np.unique(unpack(unresolved))
                yield {
                    "block": np.full(np.count_nonzero(token_ids), block_id),
                    "number": token_ids[token_ids > 0],
                }

    def resolve(rows: Iterator) -> Iterator[tuple]:
        for row in rows:
            token_ids = unpack(row.unresolved)
            tokens = np.where(
                np.isin(token_ids, np.array(row.found or [], np.int64)),
                token_ids,
                unpack(row.tokens),
            )
            yield row.doc_ids, row.in_target, pack(
                tokens
            ), row.size, row.target_size, row.block

    requests = map_batches(
        blocks.select("block", "unresolved"),
        build_requests,
        "block bigint, number bigint",
    )
    rare_ids = rare_words.selectExpr(
        f"shiftrightunsigned(word, 2) | {FIRST_HASHED_ID} AS number"
    )
    hits = (
        join_skewed(requests, rare_ids, "number", "semi")
        .groupBy("block")
        .agg(collect_list("number").alias("found"))
    )
    return map_rows(
        blocks.join(hits.hint("merge"), "block", "left"),
        resolve,
        f"{_BLOCK_SCHEMA}, block bigint",
    )


def _build_ngram_counts(blocks: DataFrame, order: int, shards: int) -> DataFrame:
    """Return one row per shard with its sorted, delta-encoded n-gram keys and their corpus and target counts."""

    def count_ngrams(rows: Iterator) -> Iterator[tuple]:
        for row in rows:
            block = NgramBlock(unpack(row.tokens), order)
            in_target = np.array(row.in_target)
            background = block.counts(np.ones_like(in_target))
            target = block.counts(in_target)
            for shard, indices in block.by_shard(shards).items():
                yield shard, _pack_sorted(block.keys[indices]), pack(
                    background[indices]
                ), pack(target[indices])

    def merge_counts(rows: Iterator) -> Iterator[tuple]:
        for shard, shard_rows in groupby(rows, attrgetter("shard")):
            tables, n_buffered = [], 0
            for row in shard_rows:
                tables.append(
                    np.stack(
                        [
                            unpack(row.gaps).cumsum(),
                            unpack(row.background),
                            unpack(row.target),
                        ]
                    )
                )
                n_buffered += tables[-1].shape[1]
                if n_buffered > max(MERGE_ENTRIES, tables[0].shape[1]):
                    tables, n_buffered = [_merged(tables)], 0
            keys, background, target = _merged(tables)
            yield shard, _pack_sorted(keys), pack(background), pack(target)

    schema = "shard int, gaps binary, background binary, target binary"
    partial_counts = map_rows(
        blocks.select("tokens", "in_target"), count_ngrams, schema
    )
    return map_rows(
        partial_counts.repartitionById(shards, "shard").sortWithinPartitions("shard"),
        merge_counts,
        schema,
    )


def _look_up_ngram_counts(
    blocks: DataFrame, counts: DataFrame, order: int, shards: int
) -> DataFrame:
    """Look up the global counts of each block's n-grams, returning one row per block and shard."""

    def build_requests(rows: Iterator) -> Iterator[tuple]:
        for row in rows:
            block = NgramBlock(unpack(row.tokens), order)
            for shard, indices in block.by_shard(shards).items():
                yield shard, row.block, _pack_sorted(block.keys[indices])

    def look_up_counts(rows: Iterator) -> Iterator[tuple]:
        for shard, shard_rows in groupby(rows, attrgetter("shard")):
            table = next(shard_rows)
            keys = unpack(table.gaps).cumsum()
            background = unpack(table.background)
            target = unpack(table.target)
            for request in shard_rows:
                indices = np.searchsorted(keys, unpack(request.gaps).cumsum())
                yield request.block, shard, pack(background[indices]), pack(
                    target[indices]
                )

    requests = map_rows(
        blocks.select("block", "tokens"),
        build_requests,
        "shard int, block bigint, gaps binary",
    )
    # A shard's counts row has a null `block`, so it sorts before the lookup requests.
    colocated = (
        union_all([counts, requests])
        .repartitionById(shards, "shard")
        .sortWithinPartitions("shard", "block")
    )
    return map_rows(
        colocated,
        look_up_counts,
        "block bigint, shard int, background binary, target binary",
    )


def _score_blocks(
    order: int,
    shards: int,
    target_model: Smoothing,
    background_model: Smoothing,
    rows: Iterator,
) -> Iterator:
    for _, block_rows in groupby(rows, attrgetter("block")):
        documents = next(block_rows)
        block = NgramBlock(unpack(documents.tokens), order)
        in_target = np.array(documents.in_target)
        indices_by_shard = block.by_shard(shards)
        background, target = np.zeros((2, len(block.keys)), np.int64)
        for response in block_rows:
            indices = indices_by_shard.pop(response.shard)
            background[indices], target[indices] = unpack(response.background), unpack(
                response.target
            )
        in_doc_counts = block.own_counts()
        yield from zip(
            documents.doc_ids,
            np.bincount(block.owners).tolist(),
            block.losses(target, in_doc_counts, in_target, target_model).tolist(),
            block.losses(
                background, in_doc_counts, np.ones_like(in_target), background_model
            ).tolist(),
            strict=True,
        )


def _pack_sorted(keys: np.ndarray) -> bytes:
    deltas = keys.copy()
    deltas[1:] -= keys[:-1]
    return pack(deltas)


def _merged(tables: list[np.ndarray]) -> np.ndarray:
    """Sum counts by key across tables. The first row of each table holds keys and the other rows hold counts."""
    combined = np.concatenate(tables, axis=1)
    combined = combined.take(np.argsort(combined[0]), axis=1)
    group_starts = np.flatnonzero(np.diff(combined[0], prepend=0))
    return np.vstack(
        [combined[0, group_starts], np.add.reduceat(combined[1:], group_starts, axis=1)]
    )
