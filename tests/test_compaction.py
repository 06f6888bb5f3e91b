"""Tests that compaction shuffles each retained row only once. Category names are synthetic hash strings."""

from lakemirror.operators.changes import snapshot_versions
from lakemirror.shop import CATEGORIES, SHOP
from lakemirror.streaming.mirror import Mirror
from tests.comparing import rows_of
from tests.measuring import measure_shuffle_bytes


def build_mirror(spark, root, num_rows, key_expr):
    categories_df = spark.range(num_rows, numPartitions=2).selectExpr(
        f"{key_expr} AS category_id",
        "sha2(string(id), 512) AS name",
        "timestamp_seconds(id) AS created_at",
    )
    versions_df = snapshot_versions(categories_df, CATEGORIES)
    mirror = Mirror(root, SHOP.only("categories"))
    mirror.load(
        lambda name: versions_df.withColumn(
            "_version", versions_df.created_at.cast("bigint")
        )
    )
    return mirror, measure_shuffle_bytes(
        spark, mirror.read().versions("categories").repartition(2).toArrow
    )


def test_deduplicates_and_sorts_in_single_shuffle(spark, home):
    mirror, full_shuffle_bytes = build_mirror(spark, home, 5000, "id % 4900")
    assert measure_shuffle_bytes(spark, mirror.compact) < 1.3 * full_shuffle_bytes
    compacted_df = mirror.read().versions("categories")
    assert rows_of(compacted_df, "_version") == [
        (version,) for version in range(100, 5000)
    ]
    rows_in_file_order = rows_of(
        compacted_df, "_metadata.file_name", "_metadata.row_index", "category_id"
    )
    assert [key for *_, key in rows_in_file_order] == list(range(4900))


def test_hot_key_versions_are_not_shuffled_to_single_task(spark, home):
    mirror, full_shuffle_bytes = build_mirror(spark, home, 20_000, "least(id, 2)")
    assert measure_shuffle_bytes(spark, mirror.compact) < 0.1 * full_shuffle_bytes
    assert rows_of(mirror.read().versions("categories"), "category_id", "_version") == [
        (0, 0),
        (1, 1),
        (2, 19_999),
    ]
