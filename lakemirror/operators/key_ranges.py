"""Split tables into key ranges with nearly equal row counts, regardless of key distribution."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from lakemirror.frames import parallel_map, union_all
from lakemirror.operators.ordered import Cuts

# Each range merges this many sampled slices, which keeps range sizes within a fraction of a percent of each other.
SLICES_PER_RANGE = 128


def compute_balanced_ranges(
    keys_by_table: Mapping[str, DataFrame], num_ranges: int
) -> DataFrame:
    """Split each table's unique key column into up to `num_ranges` non-empty ranges with exact bounds and counts.

    Keys are compared directly, because percentile sketches would round those that need more than 53 bits. Only
    the bounds and counts of each slice are shuffled.
    """

    def compute_slice_stats(table_name: str) -> DataFrame:
        df = keys_by_table[table_name].toDF("key")
        stats = df.groupBy(
            Cuts.sample(df, num_ranges * SLICES_PER_RANGE).slice_number().alias("slice")
        ).agg(
            expr("min(key) AS low_key"),
            expr("max(key) AS high_key"),
            expr("count(*) AS row_count"),
        )
        return stats.withColumn("table_name", lit(table_name))

    spark = next(iter(keys_by_table.values())).sparkSession
    slice_offsets = union_all(
        parallel_map(spark, compute_slice_stats, keys_by_table)
    ).selectExpr(
        "*",
        "sum(row_count) OVER (PARTITION BY table_name ORDER BY slice) - row_count AS rows_before",
        "sum(row_count) OVER (PARTITION BY table_name) AS table_rows",
    )
    range_no = expr(
        f"int(rows_before * least(table_rows, {num_ranges}) div table_rows) + 1 AS range_no"
    )
    return slice_offsets.groupBy("table_name", range_no).agg(
        expr("min(low_key) AS low_key"),
        expr("max(high_key) AS high_key"),
        expr("sum(row_count) AS row_count"),
        expr("max(table_rows) AS table_rows"),
    )
