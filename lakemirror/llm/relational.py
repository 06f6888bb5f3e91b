"""Join and sampling helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, shiftrightunsigned, struct, xxhash64

from lakemirror.operators.joins import MAX_BROADCAST_ROWS


def join_narrow(
    wide: DataFrame, narrow: DataFrame, on: str | Column, how: str = "inner"
) -> DataFrame:
    """Join a wide DataFrame containing text to a narrow DataFrame, which must be cheap to count.

    Broadcasts `narrow` if its row count is small enough, to avoid shuffling the text. Otherwise uses a shuffle join.
    """
    return wide.join(
        broadcast(narrow) if narrow.count() <= MAX_BROADCAST_ROWS else narrow, on, how
    )


def join_skewed(
    many: DataFrame, one: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one join that lets adaptive query execution (AQE) split a skewed key across tasks.

    Spark only does this if both sides are shuffled for the join itself. The `one` side usually comes from an
    aggregation on the join key, so it is rebalanced first to discard that partitioning.
    """
    return many.join(one.hint("rebalance"), on, how)


def row_key() -> Column:
    """Build a composite key of `doc_id` and text hash, to distinguish documents with a null or duplicate `doc_id`."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row")


def deterministic_uniform(key: str, seed: int) -> Column:
    """Return a uniform value in (0, 1) that depends only on the key and seed, so it is stable across retries."""
    return (shiftrightunsigned(xxhash64(key, lit(seed)), 12) + 0.5) / float(2**52)


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by the hash of `key`. Returns all rows if the input is within the limit."""
    uniform = deterministic_uniform(key, seed=0)
    # Pre-filter so that the final top-k does not receive `max_rows` rows from every partition.
    return (
        rows.filter(uniform < (2 * max_rows + 100) / max(rows.count(), 1))
        .orderBy(uniform)
        .limit(max_rows)
    )
