"""The shop's gold views. Each is a pure function of live rows, so updates and deletes leave no stale data."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lakemirror.frames import parallel_map
from lakemirror.functions.scalars import int_div_or_zero, line_total
from lakemirror.functions.times import utc_day
from lakemirror.operators.joins import lookup, lookup_small_dimension
from lakemirror.operators.versions import VersionedTables
from lakemirror.sources.source import Source

# Only cancelled orders are excluded from lifetime value and revenue; pending and unknown statuses are included.
IS_SALE = "status <> 'cancelled'"


@dataclass(frozen=True)
class View:
    """A gold table definition. `build` takes the live rows of `inputs`, in order, and returns one row per `key`.

    If `fields` is set, only those fields need to be decoded. A view that uses only those fields and the keys (no
    version columns) can set `shares_inputs` to share cached inputs with the other views in a refresh. When several
    inputs have a field of the same name, `ignores` lists the unused ones as `table.field`.
    """

    name: str
    key: tuple[str, ...]
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    fields: tuple[str, ...] | None = None
    shares_inputs: bool = False
    ignores: tuple[str, ...] = ()

    def over(self, tables: VersionedTables) -> DataFrame:
        return self.build(*parallel_map(tables.spark, tables.live, self.inputs))

    def decoded(self, source: Source, *extra_fields: str) -> Source:
        """Return a source with this view's required tables and fields decoded in a single pass over the feed."""
        return source.decoded(
            *self.inputs, fields=self.fields and (*self.fields, *extra_fields)
        )

    @classmethod
    def from_sql(
        cls, name: str, key: tuple[str, ...], inputs: tuple[str, ...], query: str
    ) -> View:
        """Create a view from Spark SQL, where a placeholder such as `{orders}` refers to that input's live rows."""

        def build(*dfs: DataFrame) -> DataFrame:
            return dfs[0].sparkSession.sql(query, **dict(zip(inputs, dfs, strict=True)))

        return cls(name, key, inputs, build)


def with_order_totals(
    orders: DataFrame, order_items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Add item totals and the amount paid to each order. Both are aggregated before the join to avoid fan-out."""
    items = order_items.select(
        "order_id", expr("1 AS items"), "quantity", line_total().alias("line_cents")
    )
    paid = payments.filter("status = 'succeeded'").select("order_id", "amount_cents")
    totals = (
        items.unionByName(paid, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            expr("sum(items) AS item_count"),
            expr("sum(quantity) AS units"),
            expr("sum(line_cents) AS items_total_cents"),
            expr("sum(amount_cents) AS paid_cents"),
        )
    )
    return orders.join(totals, "order_id", "left").fillna(
        0, ["item_count", "units", "items_total_cents", "paid_cents"]
    )


def enrich_orders(
    orders: DataFrame, customers: DataFrame, order_items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Enrich all orders, including cancelled ones, with current customer details, item totals and the amount paid."""
    totals = with_order_totals(orders, order_items, payments)
    return lookup(
        totals,
        customers.select("customer_id", "email", "country"),
        "customer_id",
        "order_id",
    ).selectExpr(
        "order_id",
        "customer_id",
        "coalesce(email, '') AS customer_email",
        "coalesce(country, '') AS customer_country",
        "status",
        "bigint(order_total_cents) AS order_total_cents",
        "item_count",
        "units",
        "items_total_cents",
        "paid_cents",
        "created_at",
        "updated_at",
    )


def lifetime_value(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each customer's order count, value and first/last order times; zeros and null times without orders."""
    order_stats = (
        orders.filter(IS_SALE)
        .groupBy("customer_id")
        .agg(
            expr("count(*) AS orders"),
            expr("sum(order_total_cents) AS value_cents"),
            expr("min(created_at) AS first_order_at"),
            expr("max(created_at) AS last_order_at"),
        )
    )
    return customers.join(order_stats, "customer_id", "left").select(
        "customer_id",
        "email",
        "country",
        expr("coalesce(orders, 0) AS orders"),
        expr("coalesce(value_cents, 0) AS lifetime_value_cents"),
        int_div_or_zero("value_cents", "orders").alias("avg_order_value_cents"),
        "first_order_at",
        "last_order_at",
    )


def join_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Inner-join products to categories, adding the current category name as `category`."""
    category_names = categories.selectExpr("category_id", "name AS category")
    return lookup_small_dimension(
        products, category_names, "category_id", "product_id", "inner"
    )


def sale_days(orders: DataFrame) -> DataFrame:
    """Return the UTC `day` on which each non-cancelled order was created."""
    return orders.filter(IS_SALE).select("order_id", utc_day("created_at").alias("day"))


def daily_revenue(
    order_items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Aggregate orders, units and revenue by UTC day and category name, using prices at the time of sale."""
    product_categories = join_categories(products, categories).select(
        "product_id", "category"
    )
    categorized_items = lookup(
        order_items, product_categories, "product_id", "order_item_id", "inner"
    )
    sales = lookup(
        categorized_items,
        sale_days(orders),
        "order_id",
        "order_item_id",
        "inner",
        outline=order_items,
    )
    # The join co-locates each order's items, so this needs no shuffle and avoids a distinct count of orders below.
    per_order = sales.groupBy("order_id", "day", "category").agg(
        expr("sum(quantity) AS units"), F.sum(line_total()).alias("revenue_cents")
    )
    return per_order.groupBy("day", "category").agg(
        expr("count(*) AS orders"),
        expr("sum(units) AS units"),
        expr("sum(revenue_cents) AS revenue_cents"),
    )


_ORDER_FIELDS = (
    "customer_id",
    "email",
    "country",
    "status",
    "order_total_cents",
    "created_at",
)
_ITEM_FIELDS = ("order_id", "quantity", "unit_price_cents")
_OTHER_TIMESTAMP_COLUMNS = (
    "customers.created_at",
    "customers.updated_at",
    "order_items.created_at",
)

ORDERS_ENRICHED = View(
    "orders_enriched",
    ("order_id",),
    ("orders", "customers", "order_items", "payments"),
    enrich_orders,
    (*_ORDER_FIELDS, *_ITEM_FIELDS, "updated_at", "amount_cents"),
    shares_inputs=True,
    ignores=_OTHER_TIMESTAMP_COLUMNS,
)
CUSTOMER_LTV = View(
    "customer_ltv",
    ("customer_id",),
    ("customers", "orders"),
    lifetime_value,
    _ORDER_FIELDS,
    shares_inputs=True,
    ignores=_OTHER_TIMESTAMP_COLUMNS,
)
DAILY_REVENUE = View(
    "daily_revenue_by_category",
    ("day", "category"),
    ("order_items", "orders", "products", "categories"),
    daily_revenue,
    (*_ITEM_FIELDS, "product_id", "status", "created_at", "category_id", "name"),
    shares_inputs=True,
    ignores=_OTHER_TIMESTAMP_COLUMNS,
)
SHOP_VIEWS = (ORDERS_ENRICHED, CUSTOMER_LTV, DAILY_REVENUE)

# The amount column that summarizes each view in reports.
HEADLINE_CENTS = {
    ORDERS_ENRICHED.name: "paid_cents",
    CUSTOMER_LTV.name: "lifetime_value_cents",
    DAILY_REVENUE.name: "revenue_cents",
}
