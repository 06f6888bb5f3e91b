"""Test that a refresh shuffles only the data its views need."""

from datetime import date

import pytest

from lakemirror.operators import joins
from lakemirror.plans.shared import SharedInputs
from lakemirror.plans.views import SHOP_VIEWS, daily_revenue
from lakemirror.sources.source import Source
from tests.comparing import rows_of
from tests.datasets import write_dataset


def test_shared_inputs_keep_timestamp_columns_only_for_orders(spark, tmp_path):
    with SharedInputs(
        Source(spark, write_dataset(tmp_path)).snapshot_only(), SHOP_VIEWS
    ) as inputs:
        assert inputs.live("customers").columns == ["customer_id", "email", "country"]
        assert "created_at" not in inputs.live("order_items").columns
        assert {"created_at", "updated_at"} <= set(inputs.live("orders").columns)


@pytest.mark.parametrize("rows_per_salt", [500, joins.ROWS_PER_SALT])
def test_large_order_is_counted_once_with_or_without_salting(
    spark, monkeypatch, rows_per_salt
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", rows_per_salt)
    items = spark.range(5001).selectExpr(
        "id AS order_item_id",
        "id div 5000 AS order_id",
        "id AS product_id",
        "2 AS quantity",
        "3 AS unit_price_cents",
    )
    orders = spark.range(2).selectExpr(
        "id AS order_id", "'paid' AS status", "timestamp_seconds(id) AS created_at"
    )
    products = spark.range(5001).selectExpr(
        "id AS product_id", "id div 9999 AS category_id"
    )
    revenue = daily_revenue(
        items,
        orders,
        products,
        spark.range(1).selectExpr("id AS category_id", "'Tea' AS name"),
    )
    assert rows_of(revenue) == [(date(1970, 1, 1), "Tea", 2, 10_002, 30_006)]
