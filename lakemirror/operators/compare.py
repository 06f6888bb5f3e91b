"""Exact table comparisons that are null-safe and independent of row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when, xxhash64


def diff_rows(source: DataFrame, mirror: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ between source and mirror, using a single shuffle.

    Adds the counts `source_copies` and `mirror_copies`, the `side` with more copies, and the difference as `surplus`.
    """
    return diff_unioned_rows(_union_sides(source, mirror), "_in_source")


def tables_equal(source: DataFrame, mirror: DataFrame) -> bool:
    """Check whether two stored tables are equal. Rows are only shuffled and compared if the checksums match."""
    row_hash = xxhash64(*(col(f"`{name}`") for name in source.columns)).cast(
        "decimal(19, 0)"
    )
    hash_diff = _union_sides(source, mirror).agg(
        F.sum(when(col("_in_source"), row_hash).otherwise(-row_hash))
    )
    return not hash_diff.first()[0] and diff_rows(source, mirror).isEmpty()


def _union_sides(source: DataFrame, mirror: DataFrame) -> DataFrame:
    return source.selectExpr("*", "true AS _in_source").unionByName(
        mirror.selectExpr("*", "false AS _in_source")
    )


def diff_unioned_rows(unioned: DataFrame, source_flag: str) -> DataFrame:
    """Compute `diff_rows` on a union of both sides, where the boolean column `source_flag` marks source rows."""
    counts = unioned.groupBy(*unioned.drop(source_flag).columns).agg(
        expr(f"count_if({source_flag}) AS source_copies"),
        expr(f"count_if(NOT {source_flag}) AS mirror_copies"),
    )
    return counts.filter("source_copies <> mirror_copies").selectExpr(
        "*",
        "IF(source_copies > mirror_copies, 'source', 'mirror') AS side",
        "abs(source_copies - mirror_copies) AS surplus",
    )


def align_by_key(
    key_cols: Sequence[str], compare_cols: Sequence[str], **sides: DataFrame
) -> DataFrame:
    """Full outer join two tables that each have one row per key.

    Returns the key columns, one struct of `compare_cols` per side, and a `differs` flag. Each struct is named after
    its side and is null where the key is missing from that side.
    """
    (left_name, left), (right_name, right) = sides.items()
    struct_sql = f"struct({', '.join(f'`{name}`' for name in compare_cols)})"
    joined = left.selectExpr(*key_cols, f"{struct_sql} AS {left_name}").join(
        right.selectExpr(*key_cols, f"{struct_sql} AS {right_name}"),
        list(key_cols),
        "full",
    )
    return joined.selectExpr("*", f"NOT ({left_name} <=> {right_name}) AS differs")


def find_mismatched_ranges(
    aligned: DataFrame, key: str, width_bits: Sequence[int]
) -> DataFrame:
    """Find progressively narrower key ranges where the `source` and `mirror` sides of `align_by_key` differ.

    Round `round_no` uses ranges of 2 ** `width_bits[round_no - 1]` keys. Both tables need one full scan anyway, so
    all widths are rolled up from one exact comparison rather than from checksums and repeated scans.
    """
    range_starts = ", ".join(
        f"shiftleft(shiftright({key}, {bits}), {bits})" for bits in width_bits
    )
    ranges = aligned.selectExpr(
        f"posexplode(array({range_starts})) AS (step, range_start)",
        "source IS NOT NULL AS in_source",
        "mirror IS NOT NULL AS in_mirror",
        "differs",
    )
    if 0 in width_bits:
        ranges = ranges.filter(f"differs OR step <> {list(width_bits).index(0)}")
    range_stats = ranges.groupBy("step", "range_start").agg(
        expr("count_if(in_source) AS source_rows"),
        expr("count_if(in_mirror) AS mirror_rows"),
        expr("bool_or(differs) AS differs"),
    )
    return range_stats.filter("differs").selectExpr(
        "step + 1 AS round_no", "range_start", "source_rows", "mirror_rows"
    )
