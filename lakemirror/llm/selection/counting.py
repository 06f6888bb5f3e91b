"""Count hashed features per class across a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemirror.llm.tasks import Batches, Columns, map_batches, chunk_batches
from lakemirror.llm.words import TokenizedTexts


def count_features(
    df: DataFrame,
    extract_features: Callable[[TokenizedTexts], list[np.ndarray]],
    num_classes: int,
    bits: int,
) -> np.ndarray:
    """Count occurrences of each of 2**bits hash buckets per class, given binary `text` and a class index `label`.

    `extract_features` returns arrays with one bucket per word. Each task computes partial counts, Spark sums them, and
    only the fixed-size result is collected to the driver.
    """

    def count_partition(batches: Batches) -> Iterator[Columns]:
        local_counts = np.zeros(num_classes << bits, np.int64)
        for chunk in chunk_batches(batches):
            words = TokenizedTexts(chunk["text"].to_pylist())
            offsets = np.repeat(
                chunk["label"].to_numpy().astype(np.int64) << bits, words.counts
            )
            for buckets in extract_features(words):
                np.add.at(local_counts, buckets + offsets, 1)
        nonzero_indices = np.flatnonzero(local_counts)
        yield {"cell": nonzero_indices, "occurrences": local_counts[nonzero_indices]}

    partial_counts = map_batches(
        df.select("text", "label"), count_partition, "cell bigint, occurrences bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("occurrences")).toArrow()
    counts = np.zeros(num_classes << bits, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts.reshape(num_classes, 2**bits)
