"""Many-to-one joins that handle key skew, such as a guest account with a third of all orders.

AQE skew join optimization does not apply here: the dimension side comes directly from an aggregation on the join key,
and Spark only splits skewed partitions when both sides read directly from a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, xxhash64

from lakemirror.frames import literal_rows, shuffle_partitions

MAX_BROADCAST_ROWS = 500_000

# Hot keys are detected by sampling one row in SAMPLE_ONE_IN, then salted into buckets of about ROWS_PER_SALT rows.
SAMPLE_ONE_IN = 128
ROWS_PER_SALT = 20_000

# Keys outside the top MAX_SALTED_KEYS each have less than 1 / MAX_SALTED_KEYS of the rows and are joined unsalted.
MAX_SALTED_KEYS = 10_000


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    row_id: str,
    how: str = "left",
    outline: DataFrame | None = None,
) -> DataFrame:
    """Join rows to a dimension of any size that has one row per `key`, salting hot keys.

    The salt is derived from the `row_id` column or columns, and only the dimension rows of hot keys are replicated.
    `how` can be any join type that drops unmatched dimension rows. If given, `outline` is used to detect hot keys:
    a DataFrame with the same keys and IDs as `rows` that is cheaper to read.
    """
    salt_counts = _salts_per_hot_key(rows if outline is None else outline, key, row_id)
    if not salt_counts:
        return rows.join(dimension, key, how)
    hot_keys = broadcast(
        literal_rows(rows.sparkSession, salt_counts, "_hot bigint, _salts bigint")
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined = df.join(hot_keys, expr(f"xxhash64({key}) = _hot"), "left")
        return joined.selectExpr("*", f"{salt_sql} AS _salt").drop("_hot", "_salts")

    salted_rows = add_salt(rows, f"pmod(xxhash64({row_id}), coalesce(_salts, 1))")
    replicated_dimension = add_salt(
        dimension, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    return salted_rows.join(replicated_dimension, [key, "_salt"], how).drop("_salt")


def lookup_small_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    row_id: str,
    how: str = "left",
    repeats: bool = False,
) -> DataFrame:
    """Broadcast join a narrow, usually small dimension, falling back to a salted `lookup` if it has too many rows.

    Set `repeats` if `rows` contains exact duplicates that may be dropped. Salting cannot spread identical rows.
    """
    if dimension.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(dimension), key, how)
    return lookup(rows.distinct() if repeats else rows, dimension, key, row_id, how)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into those whose `key` may be in `keys` and those where it definitely is not.

    The keys are broadcast as a Bloom filter of bounded size, so the false positive rate grows with the number of keys.
    """
    word_index = f"pmod(xxhash64({key}), {MAX_BROADCAST_ROWS}) AS _word"
    bitmask = " | ".join(
        f"shiftleft(1L, int(xxhash64({key}, {seed}) & 63))" for seed in range(3)
    )
    bloom_filter = keys.groupBy(expr(word_index)).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    joined = rows.selectExpr("*", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    may_match = expr(f"(({bitmask}) & ~coalesce(_bits, 0)) = 0")
    return joined.filter(may_match).select(*rows.columns), joined.filter(
        ~may_match
    ).select(*rows.columns)


def _salts_per_hot_key(rows: DataFrame, key: str, row_id: str) -> list[tuple[int, int]]:
    """Return the hash and number of salt buckets for each hot key. Keys may be null or of any type."""
    # Unlike `sample`, a filter on the row ID is pushed down below decoding and version deduplication.
    sampled = rows.filter(
        f"xxhash64({row_id}) < {-(2**63) + 2**64 // SAMPLE_ONE_IN - 1}"
    )
    max_salts = 4 * shuffle_partitions(rows.sparkSession)
    counts = sampled.groupBy(xxhash64(key)).agg(
        expr(f"count(*) * {SAMPLE_ONE_IN} div {ROWS_PER_SALT} AS salts")
    )
    hot_keys = counts.filter("salts > 1").orderBy(desc("salts")).limit(MAX_SALTED_KEYS)
    return [
        (key_hash, min(num_salts, max_salts))
        for key_hash, num_salts in hot_keys.collect()
    ]
