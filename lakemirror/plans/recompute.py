"""Independent implementations of the gold views, used to reconcile stored gold tables against the source.

Reusing the views' code would hide their bugs from the comparison. Timestamps and an order's customer id are
excluded, as they are when gold is exported for comparison with another system.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemirror.frames import union_all
from lakemirror.operators.joins import lookup
from lakemirror.operators.versions import VersionedTables
from lakemirror.plans.views import CUSTOMER_LTV, DAILY_REVENUE, ORDERS_ENRICHED


def select_comparable_columns(name: str, gold_df: DataFrame) -> DataFrame:
    """Select the columns of a gold view that are used for reconciliation."""
    timestamp_columns = [
        column for column, type_ in gold_df.dtypes if type_ == "timestamp"
    ]
    return gold_df.drop(
        *timestamp_columns, *(["customer_id"] if name == ORDERS_ENRICHED.name else [])
    )


def _recompute_orders_enriched(source: VersionedTables) -> DataFrame:
    customers = source.live("customers").select("customer_id", "email", "country")
    orders = source.live("orders").select(
        "order_id", "customer_id", "status", "order_total_cents"
    )
    facts = union_all(
        [
            lookup(orders, customers, "customer_id", "order_id"),
            source.live("order_items").select(
                "order_id", "quantity", "unit_price_cents"
            ),
            source.live("payments").selectExpr(
                "order_id", "IF(status = 'succeeded', amount_cents, 0) AS paid"
            ),
        ]
    )
    per_order = facts.groupBy("order_id").agg(
        expr("ifnull(max(email), '') AS customer_email"),
        expr("ifnull(max(country), '') AS customer_country"),
        expr("max(status) AS status"),
        expr("sum(order_total_cents) AS order_total_cents"),
        expr("count(quantity) AS item_count"),
        expr("ifnull(sum(quantity), 0) AS units"),
        expr(
            "ifnull(sum(quantity * bigint(unit_price_cents)), 0) AS items_total_cents"
        ),
        expr("ifnull(sum(paid), 0) AS paid_cents"),
    )
    return per_order.filter("status IS NOT NULL")


def _recompute_customer_ltv(source: VersionedTables) -> DataFrame:
    facts = union_all(
        [
            source.live("customers").select("customer_id", "email", "country"),
            source.live("orders").selectExpr(
                "customer_id",
                "IF(status = 'cancelled', NULL, order_total_cents) AS cents",
            ),
        ]
    )
    per_customer = facts.groupBy("customer_id").agg(
        expr("max(email) AS email"),
        expr("max(country) AS country"),
        expr("count(cents) AS orders"),
        expr("ifnull(sum(cents), 0) AS lifetime_value_cents"),
        expr(
            "IF(count(cents) = 0, 0, sum(cents) div count(cents)) AS avg_order_value_cents"
        ),
    )
    return per_customer.filter("email IS NOT NULL")


def _recompute_daily_revenue(source: VersionedTables) -> DataFrame:
    parents = {
        "order_id": source.live("orders").selectExpr(
            "order_id",
            "status",
            "date_add(DATE '1970-01-01', int(floor(unix_seconds(created_at) / 86400))) AS day",
        ),
        "product_id": source.live("products").select("product_id", "category_id"),
        "category_id": source.live("categories").selectExpr(
            "category_id", "name AS category"
        ),
    }
    items = source.live("order_items")
    for join_key, parent in parents.items():
        items = lookup(items, parent, join_key, "order_item_id", "inner")
    return (
        items.filter("status != 'cancelled'")
        .groupBy("day", "category")
        .agg(
            expr("count(DISTINCT order_id) AS orders"),
            expr("sum(quantity) AS units"),
            expr("sum(quantity * bigint(unit_price_cents)) AS revenue_cents"),
        )
    )


_RECOMPUTE = {
    ORDERS_ENRICHED.name: _recompute_orders_enriched,
    CUSTOMER_LTV.name: _recompute_customer_ltv,
    DAILY_REVENUE.name: _recompute_daily_revenue,
}


def recompute(name: str, source: VersionedTables) -> DataFrame:
    """Return the expected output of `select_comparable_columns` for a view that is up to date with the source."""
    return _RECOMPUTE[name](source)
