"""Exact deduplication with an extendible hash index on shared storage, using only built-in Spark functions.

Each text is hashed to a short key. The directory is doubled until every bucket (a key range) is small enough for a
single task. That task compares texts with the same key byte for byte, resolves hash collisions by chaining, and
writes the bucket's file. Texts are shuffled only if their key occurs more than once.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    lower,
    octet_length,
    row_number,
    shiftright,
    translate,
    when,
)

from lakemirror.frames import literal_rows, shuffle_partitions, union_all
from lakemirror.llm.dedup.directory import HashDirectory
from lakemirror.llm.relational import join_narrow, join_skewed
from lakemirror.storage.files import Location, materialize, resolve_work_folder

# The directory is broadcast, so it is capped at 2**MAX_DEPTH slots. Beyond that, buckets grow instead of splitting.
MAX_DEPTH = 20
ENTRY_BYTES = 64

# Keys with more rows than this are pre-aggregated map-side, so the bucket's task receives each text only once.
HOT_KEY_ROWS = 32


def exact_duplicates(
    docs: DataFrame,
    index_dir: str | None = None,
    bucket_bytes: int = 64 * 2**20,
    key_bits: int = 60,
) -> DataFrame:
    """Group documents (`doc_id`, `text`) whose texts are identical after lowercasing A-Z.

    Returns one row per input row with `doc_id`, `keep_id` (the group's largest ID), `group_size`, `kept` and
    `text_sha256` (of the lowercased text). The index is written to the new folder `index_dir`, or to scratch storage
    by default. `key_bits` must be at most 60; lower values lengthen the collision chains but give the same result.

    Null texts are treated as empty. Texts are never truncated. Every duplicate row counts towards `group_size`, and
    rows with a null `doc_id` are dropped.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), "text"
    )
    fingerprints = materialize(_with_fingerprints(texts, key_bits).drop("text"))
    key_aggs = (
        count("*").alias("group_size"),
        F.max("doc_id").alias("keep_id"),
        F.max("size").alias("size"),
    )
    key_stats = materialize(fingerprints.groupBy("key").agg(*key_aggs))

    candidate_keys = (
        join_skewed(fingerprints, key_stats.filter("group_size > 1"), "key")
        .groupBy("doc_id")
        .agg(
            expr("collect_set(key) AS contested_keys"),
            expr(f"max(group_size) > {HOT_KEY_ROWS} AS crowded"),
        )
    )
    candidates = _with_fingerprints(
        join_narrow(texts, materialize(candidate_keys), "doc_id"), key_bits
    )
    candidates = materialize(candidates).filter("array_contains(contested_keys, key)")

    directory = _build_directory(key_stats, bucket_bytes, key_bits)
    index = _write_index(
        key_stats,
        candidates,
        directory,
        key_bits,
        resolve_work_folder(docs.sparkSession, index_dir),
    )

    chained = index.filter("chain_length > 1")
    colliding = join_narrow(candidates, chained.select("key"), "key", "semi")
    dfs = [
        join_skewed(fingerprints, index.filter("chain_length = 1"), "key"),
        colliding.join(chained, ["key", "text"]),
    ]
    output_columns = [
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        "text_sha256",
    ]
    return union_all(df.selectExpr(*output_columns) for df in dfs)


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. `lower` is much faster than `translate`, but would also change non-ASCII letters."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _with_fingerprints(texts: DataFrame, key_bits: int) -> DataFrame:
    normalized = texts.withColumn(
        "text", _ascii_lower(coalesce("text", lit(""))).cast("binary")
    )
    hashed = normalized.selectExpr(
        "*", "sha2(text, 256) AS text_sha256", "length(text) AS size"
    )
    return hashed.selectExpr(
        "*",
        f"shiftright(bigint(conv(left(text_sha256, 15), 16, 10)), {60 - key_bits}) AS key",
    )


def _build_directory(
    key_stats: DataFrame, bucket_bytes: int, key_bits: int
) -> HashDirectory:
    """Build a directory whose buckets fit in `bucket_bytes` and provide enough parallelism for the whole cluster."""
    shuffled_count_sql = f"CASE WHEN group_size = 1 THEN 0 WHEN group_size > {HOT_KEY_ROWS} THEN 1 ELSE group_size END"
    load_bytes = expr(f"sum({ENTRY_BYTES} + size * {shuffled_count_sql})")
    total_bytes = key_stats.select(load_bytes).first()[0] or ENTRY_BYTES
    capacity = min(
        bucket_bytes, 2 * total_bytes / shuffle_partitions(key_stats.sparkSession)
    )
    resolution = min(
        math.ceil(math.log2(total_bytes / capacity)) + 3, MAX_DEPTH, key_bits
    )
    prefix_loads = (
        key_stats.groupBy(shiftright("key", key_bits - resolution))
        .agg(load_bytes)
        .collect()
    )
    return HashDirectory.fitting(dict(prefix_loads), resolution, capacity)


def _write_index(
    key_stats: DataFrame,
    candidates: DataFrame,
    directory: HashDirectory,
    key_bits: int,
    index_dir: Location,
) -> DataFrame:
    """Write the directory and one sorted file of entries per bucket. Text is stored only for hash collisions."""
    spans = [bucket.span(directory.depth) for bucket in directory.buckets]
    ranges = [(bucket_id, span[0], span[-1]) for bucket_id, span in enumerate(spans)]
    slots = literal_rows(
        key_stats.sparkSession, ranges, "bucket int, low bigint, high bigint"
    )
    slots = materialize(
        slots.selectExpr("explode(sequence(low, high)) AS slot", "bucket"),
        index_dir / "directory",
    )

    merge_aggs = F.max("keep_id").alias("keep_id"), F.sum("group_size").alias(
        "group_size"
    )
    candidate_entries = candidates.selectExpr(
        "key", "text", "doc_id AS keep_id", "1L AS group_size", "crowded"
    )
    partial_entries = union_all(
        [
            key_stats.filter("group_size = 1").drop("size"),
            candidate_entries.filter("NOT crowded").drop("crowded"),
            candidate_entries.filter("crowded").groupBy("key", "text").agg(*merge_aggs),
        ]
    ).withColumn("slot", shiftright("key", key_bits - directory.depth))
    bucketed = partial_entries.join(broadcast(slots), "slot")
    distinct_texts = (
        bucketed.repartitionById(len(ranges), "bucket")
        .groupBy("bucket", "key", "text")
        .agg(*merge_aggs)
    )
    chain = Window.partitionBy("bucket", "key").orderBy("text")
    entries = distinct_texts.withColumns(
        {
            "link": row_number().over(chain),
            "chain_length": count("*").over(
                chain.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    return materialize(
        entries.withColumn("text", expr("if(chain_length > 1, text, NULL)")),
        index_dir / "buckets",
    )
