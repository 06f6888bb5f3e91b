"""Tests for the query plan properties that jobs need to scale to very large tables."""

import re

import pytest
from pyspark.errors import PySparkException

from lakemirror.jobs.catalog import all_jobs
from lakemirror.operators.constraints import assert_unique
from lakemirror.sources.source import Source


def get_formatted_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_payload_is_parsed_once_with_multiple_predicates(spark, shop_dir):
    versions_df = (
        Source(spark, shop_dir)
        .change_versions("orders")
        .filter("status = 'paid' AND order_total_cents > 5")
    )
    assert get_formatted_plan(versions_df).count("from_json(") == 1


def test_only_referenced_fields_are_extracted_from_payload(spark, shop_dir):
    plan = get_formatted_plan(
        Source(spark, shop_dir).live("orders").select("customer_id", "status")
    )
    assert re.findall(r'regexp_extract\(payload#\d+, "(\w+)', plan) == [
        "customer_id",
        "status",
    ]


def test_key_filter_is_pushed_down_to_both_scans(spark, shop_dir):
    plan = get_formatted_plan(
        Source(spark, shop_dir).latest("orders").filter("order_id = 1")
    )
    assert "EqualTo(order_id,1)" in plan
    assert (
        "EqualTo(row_key,1)" in plan and "EqualTo(source_table,public.orders)" in plan
    )


def test_version_deduplication_uses_column_pruning_and_partial_aggregation(
    spark, shop_dir
):
    plan = get_formatted_plan(
        Source(spark, shop_dir).live("products").select("category_id")
    )
    assert "ReadSchema: struct<product_id:bigint,category_id:bigint>" in plan
    assert "partial_max_by" in plan and "SortAggregate" not in plan


@pytest.mark.parametrize(
    "job",
    [
        "customers_by_value",
        "version_history",
        "row_sync_lag",
        "silent_outages",
        "category_move_impact",
    ],
)
def test_ordered_jobs_avoid_cross_joins_and_use_sliced_windows(spark, shop_dir, job):
    plan = get_formatted_plan(all_jobs()[job](spark, shop_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)
    windows = re.findall(r"windowspecdefinition\((\w+)#\d+, (\w+)#", plan)
    assert len(windows) == plan.count("windowspecdefinition") > 0
    assert all("_slice" in window for window in windows)


@pytest.mark.parametrize("job", ["table_change_counts", "row_sync_lag"])
def test_deduplication_and_batch_assignment_share_one_shuffle(spark, shop_dir, job):
    plan = get_formatted_plan(all_jobs()[job](spark, shop_dir))
    assert "hashpartitioning(_group#" in plan
    assert not re.search(r"hashpartitioning\([^)]*\blsn#", plan)


def test_uniqueness_assertion_is_not_optimized_away(spark):
    with pytest.raises(PySparkException, match="several rows have id 1"):
        assert_unique(spark.range(2).union(spark.range(1, 3)), "id").count()
