"""Business reports built from live rows and their version history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lakemirror.functions.scalars import line_total
from lakemirror.functions.times import utc_day
from lakemirror.operators.joins import lookup
from lakemirror.operators.ordered import position, previous, running, total
from lakemirror.operators.versions import get_live_rows_as_of
from lakemirror.plans.views import (
    IS_SALE,
    CUSTOMER_LTV,
    DAILY_REVENUE,
    join_categories,
    with_order_totals,
)
from lakemirror.sources.source import Source

OPEN_STATUSES = ("pending", "paid", "shipped")
NOTHING_DUE_STATUSES = ("pending", "cancelled")
CUTOFFS = (
    datetime(2026, 3, 8, tzinfo=UTC),
    datetime(2026, 3, 22, tzinfo=UTC),
    datetime(2026, 4, 5, tzinfo=UTC),
)


def customers_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by descending lifetime value, with a running total.

    The running total shows how concentrated revenue is among the top customers. Ties are broken by lowest customer ID,
    so ranks have no gaps.
    """
    customers = CUSTOMER_LTV.over(
        CUSTOMER_LTV.decoded(Source(spark, data_dir))
    ).selectExpr(
        "customer_id",
        "email",
        "lifetime_value_cents",
        "-lifetime_value_cents AS highest_first",
    )
    ranked = running(
        customers,
        [],
        ["highest_first", "customer_id"],
        value_rank=position(),
        running_cents=total("lifetime_value_cents"),
    )
    return ranked.drop("highest_first")


def top_products_per_category(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the top products by revenue in each category.

    Items are counted exactly as in daily revenue, so the two reports reconcile. Ties are broken by lowest product ID.
    """
    source = DAILY_REVENUE.decoded(Source(spark, data_dir), "sku")
    sales = source.live("orders").filter(IS_SALE).select("order_id")
    items = lookup(
        source.live("order_items"), sales, "order_id", "order_item_id", "left_semi"
    )
    product_sales = items.groupBy("product_id").agg(
        expr("count(DISTINCT order_id) AS orders"),
        expr("sum(quantity) AS units"),
        F.sum(line_total()).alias("revenue_cents"),
    )
    products = join_categories(source.live("products"), source.live("categories"))
    # Spark applies the rank limit before the shuffle, so a large category does not overload a single task.
    ranked = product_sales.join(products, "product_id").selectExpr(
        "category",
        "row_number() OVER (PARTITION BY category ORDER BY revenue_cents DESC, product_id) AS revenue_rank",
        "product_id",
        "sku",
        "orders",
        "units",
        "revenue_cents",
    )
    return ranked.filter(f"revenue_rank <= {top}")


def open_orders_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open orders by status and the customer's current country, which is null if the customer is missing.

    This is the fulfilment backlog. When a customer's country changes, all their open orders count toward the new one.
    """
    source = CUSTOMER_LTV.decoded(Source(spark, data_dir))
    # Pre-aggregate by customer and status to avoid hot keys in the join and a distinct count of customers.
    per_customer = (
        source.live("orders")
        .filter(f"status IN {OPEN_STATUSES}")
        .groupBy("customer_id", "status")
        .agg(
            expr("count(*) AS orders"),
            expr("sum(order_total_cents) AS cents"),
            expr("min(created_at) AS created_at"),
        )
    )
    countries = source.live("customers").select("customer_id", "country")
    return (
        per_customer.join(countries, "customer_id", "left")
        .groupBy("country", "status")
        .agg(
            expr("sum(orders) AS orders"),
            expr("count(*) AS customers"),
            expr("sum(cents) AS total_cents"),
            expr("min(created_at) AS oldest_created_at"),
        )
    )


def order_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose total, items and payments do not reconcile.

    These explain discrepancies between lifetime value, revenue and cash. Nothing is due on a pending or cancelled
    order, so a cancelled order that is still paid shows a positive payment gap. Balanced orders are omitted.
    """
    fields = (
        "status",
        "order_total_cents",
        "order_id",
        "quantity",
        "unit_price_cents",
        "amount_cents",
    )
    source = Source(spark, data_dir).decoded(
        "orders", "order_items", "payments", fields=fields
    )
    orders = with_order_totals(
        source.live("orders"), source.live("order_items"), source.live("payments")
    )
    balances = orders.selectExpr(
        "order_id",
        "status",
        "bigint(order_total_cents) AS order_total_cents",
        "items_total_cents",
        "paid_cents",
        "order_total_cents - items_total_cents AS items_gap_cents",
        f"paid_cents - IF(status IN {NOTHING_DUE_STATUSES}, 0, order_total_cents) AS payment_gap_cents",
    )
    return balances.filter("items_gap_cents <> 0 OR payment_gap_cents <> 0")


def customer_ltv_as_of(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = CUTOFFS
) -> DataFrame:
    """Compute point-in-time lifetime value using only the changes committed before each cutoff.

    Gold is overwritten on every refresh; this reproduces its earlier values, for example at period close. Later
    cancellations do not affect an earlier cutoff's rows.
    """
    source = CUSTOMER_LTV.decoded(Source(spark, data_dir))
    customers = get_live_rows_as_of(
        source.deliveries("customers"), "customer_id", cutoffs
    )
    orders = get_live_rows_as_of(source.deliveries("orders"), "order_id", cutoffs)
    customer_totals = (
        orders.filter(IS_SALE)
        .groupBy("cutoff", "customer_id")
        .agg(expr("count(*) AS orders"), expr("sum(order_total_cents) AS cents"))
    )
    return customers.join(customer_totals, ["cutoff", "customer_id"], "left").select(
        utc_day("cutoff").alias("as_of"),
        "customer_id",
        "country",
        expr("coalesce(orders, 0) AS orders"),
        expr("coalesce(cents, 0) AS lifetime_value_cents"),
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order status transitions per day, including intermediate states only visible in the change log.

    A null status means the order did not exist yet or was deleted.
    """
    source = Source(spark, data_dir)
    order_history = running(
        source.versions("orders", "status", "order_total_cents", "_committed_at"),
        by=["order_id"],
        order=["_version"],
        outline=source.outline("orders"),
        before=previous("struct(status, order_total_cents)"),
    )
    transitions = order_history.filter(
        "_committed_at IS NOT NULL AND before.status IS DISTINCT FROM status"
    )
    return transitions.groupBy(
        utc_day("_committed_at").alias("day"),
        expr("before.status AS from_status"),
        expr("status AS to_status"),
    ).agg(
        expr("count(*) AS transitions"),
        expr("count(DISTINCT order_id) AS orders"),
        expr(
            "sum(coalesce(order_total_cents, before.order_total_cents)) AS total_cents"
        ),
    )
