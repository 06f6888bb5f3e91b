"""Benchmark contamination detection using a prefix-filtered set join.

Each benchmark window is a set of short shingles, ordered by ascending corpus frequency. A document that contains the
window contains all of its shingles, so the prefix filter only needs the rarest one. That shingle is the join key
between documents and windows. Its position determines where the window must start, and the words at that position
are compared to verify the match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr

from lakemirror.llm.bloom import BloomFilter
from lakemirror.llm.relational import join_skewed, row_key
from lakemirror.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_rows,
    chunk_batches,
    text_bytes,
)
from lakemirror.llm.words import PUNCTUATION_AND_SPACE, TokenizedTexts
from lakemirror.storage.files import materialize

_PROBE_SCHEMA = """
    row struct<doc_id: bigint, text_hash: bigint>, n_words bigint,
    shingle bigint, position bigint, context_start bigint, context binary
"""


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shingle_words: int = 4,
    min_percent: int = 5,
) -> DataFrame:
    """Measure the overlap between each document (`doc_id`, `text`) and a benchmark (`item_id`, `text`).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is `window_words`
    consecutive words of an item, or the whole item if it is shorter. Returns one row per input row with `doc_id`,
    `n_words`, `matches` (start and length, in words), `n_hit` (number of matched words), `item_ids` (sorted strings)
    and `contaminated` (true if at least one word and at least `min_percent` percent of all words match).

    Null and empty texts have no words and never match. Texts are never truncated. Duplicate items count once, and an
    item with a null ID produces matches but is omitted from `item_ids`. Rows with a null or duplicate `doc_id` are
    processed like any other.
    """
    docs = docs.select(col("doc_id").cast("bigint"), text_bytes())
    items = benchmark.select(col("item_id").cast("string"), text_bytes())
    window_schema = "item_id string, phrase binary, length int, shingles array<bigint>"
    windows = materialize(
        map_rows(
            items,
            partial(_generate_windows, window_words, shingle_words),
            window_schema,
        )
    )
    widths = [
        row[0]
        for row in windows.selectExpr(f"least(length, {shingle_words})")
        .distinct()
        .collect()
    ]
    prefixes = materialize(_select_rarest_shingles(windows, docs, widths))

    prefix_filter = docs.sparkSession.sparkContext.broadcast(
        BloomFilter.of(prefixes, "shingle")
    )
    probe_fn = partial(_generate_probes, prefix_filter, widths, window_words)
    probes = materialize(
        map_batches(docs.select(row_key(), "text"), probe_fn, _PROBE_SCHEMA)
    )
    candidates = probes.join(prefixes, "shingle").withColumn(
        "start", expr("position - offset")
    )
    in_bounds = candidates.filter(
        "length <= n_words AND start BETWEEN 0 AND n_words - length"
    )
    candidate_words_sql = "slice(split(string(context), ' '), int(greatest(start - context_start, 0)) + 1, length)"
    verified = in_bounds.filter(f"{candidate_words_sql} = split(string(phrase), ' ')")
    doc_matches = verified.groupBy("row").agg(
        expr("sort_array(collect_set(struct(start, length))) AS matches"),
        expr("sort_array(collect_set(item_id)) AS item_ids"),
    )

    all_docs = probes.filter("shingle IS NULL").join(doc_matches, "row", "left")
    hit_positions_sql = "array_distinct(flatten(transform(matches, m -> sequence(m.start, m.start + m.length - 1))))"
    return (
        all_docs.select("row.doc_id", "n_words", "matches", "item_ids")
        .withColumns(
            {name: coalesce(name, array()) for name in ("matches", "item_ids")}
        )
        .withColumn("n_hit", expr(f"bigint(size({hit_positions_sql}))"))
        .withColumn(
            "contaminated",
            expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"),
        )
    )


def _generate_windows(
    window_words: int, shingle_words: int, items: Iterator
) -> Iterator[tuple]:
    for item in items:
        words = TokenizedTexts([item.text], PUNCTUATION_AND_SPACE)
        n_words = len(words.starts)
        if not n_words:
            continue
        length = min(window_words, n_words)
        width = min(shingle_words, length)
        shingles = words.shingles(width)[1].view(np.int64).tolist()
        for start in range(n_words - length + 1):
            stop = start + length
            yield item.item_id, words.phrase(start, stop), length, shingles[
                start : stop - width + 1
            ]


def _select_rarest_shingles(
    windows: DataFrame, docs: DataFrame, widths: list[int]
) -> DataFrame:
    """Return each window with its least frequent shingle in the corpus and that shingle's `offset`."""
    shingles = windows.selectExpr(
        "item_id", "phrase", "length", "posexplode(shingles) AS (offset, shingle)"
    )
    shingle_filter = docs.sparkSession.sparkContext.broadcast(
        BloomFilter.of(shingles, "shingle")
    )

    def count_shingles(batches: Batches) -> Iterator[Columns]:
        for chunk in chunk_batches(batches):
            words = TokenizedTexts(chunk["text"].to_pylist(), PUNCTUATION_AND_SPACE)
            for width in widths:
                _, hashes = words.shingles(width)
                unique_hashes, counts = np.unique(
                    hashes[shingle_filter.value.matches(hashes)], return_counts=True
                )
                yield {"shingle": unique_hashes.view(np.int64), "frequency": counts}

    partial_counts = map_batches(
        docs.select("text"), count_shingles, "shingle bigint, frequency bigint"
    )
    frequencies = partial_counts.groupBy("shingle").agg(
        F.sum("frequency").alias("frequency")
    )
    rarest = expr(
        "min(struct(coalesce(frequency, 0) AS frequency, shingle, offset)) AS rarest"
    )
    prefixes = (
        join_skewed(shingles, frequencies, "shingle", "left")
        .groupBy("item_id", "phrase", "length")
        .agg(rarest)
    )
    return prefixes.select("item_id", "phrase", "length", "rarest.*").filter(
        "frequency > 0"
    )


def _generate_probes(
    wanted: Broadcast, widths: list[int], window_words: int, batches: Batches
) -> Iterator[Columns]:
    """Yield one row per document, plus one per prefix shingle occurrence with the context needed to verify a match."""
    for chunk in chunk_batches(batches):
        words = TokenizedTexts(chunk["text"].to_pylist(), PUNCTUATION_AND_SPACE)
        null_columns = dict.fromkeys(
            ["shingle", "position", "context_start", "context"], [None] * chunk.num_rows
        )
        yield {"row": chunk["row"], "n_words": words.counts} | null_columns
        for width in widths:
            starts, hashes = words.shingles(width)
            is_candidate = wanted.value.matches(hashes)
            starts = starts[is_candidate]
            doc_indices = words.owners[starts]
            context_starts = np.maximum(
                starts - (window_words - width), words.bounds[doc_indices]
            )
            context_stops = np.minimum(
                starts + window_words, words.bounds[doc_indices + 1]
            )
            yield {
                "row": chunk["row"].take(doc_indices),
                "n_words": words.counts[doc_indices],
                "shingle": hashes[is_candidate].view(np.int64),
                "position": starts - words.bounds[doc_indices],
                "context_start": context_starts - words.bounds[doc_indices],
                "context": list(map(words.phrase, context_starts, context_stops)),
            }
