"""Measure the drift that simpler ways of building gold would introduce, which is why gold is fully recomputed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lakemirror.functions.scalars import line_total
from lakemirror.operators.joins import lookup
from lakemirror.operators.ordered import as_of_join, highest_after, highest_before
from lakemirror.plans.views import IS_SALE, DAILY_REVENUE
from lakemirror.sources.source import Source

_MIN_TIMESTAMP = -(2**63)


def incremental_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-customer error from summing every order version as it arrives instead of only the latest.

    An order of 1,000 that is paid, shipped and cancelled adds 2,000 to the naive sum and 0 to the correct one.
    """
    versions = Source(spark, data_dir).versions(
        "orders", "customer_id", "status", "order_total_cents"
    )
    version_amounts = versions.selectExpr(
        "*", f"IF({IS_SALE}, order_total_cents, NULL) AS cents"
    )
    latest_amounts = version_amounts.groupBy("order_id").agg(
        expr("max_by(customer_id, _version) AS customer_id"),
        expr("max_by(cents, _version) AS true_cents"),
    )
    combined = version_amounts.select("customer_id", "cents").unionByName(
        latest_amounts.drop("order_id"), allowMissingColumns=True
    )
    customer_totals = combined.groupBy("customer_id").agg(
        expr("count(cents) AS naive_orders"),
        expr("sum(cents) AS naive_cents"),
        expr("count(true_cents) AS true_orders"),
        expr("coalesce(sum(true_cents), 0) AS true_cents"),
    )
    return customer_totals.filter("naive_orders > 0").selectExpr(
        "*", "naive_cents - true_cents AS drift_cents"
    )


def stale_join_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose customer attributes would be stale if they were only joined when the order is written.

    A customer update does not rewrite any order, so a write-time join misses it. Each row has the attributes as of the
    order's version and their current values.
    """
    source = Source(spark, data_dir).decoded(
        "orders", "customers", fields=("customer_id", "email", "country")
    )
    orders = source.live("orders").select("order_id", "customer_id", "_version")
    customer_versions = source.versions("customers", "email", "country").selectExpr(
        "customer_id", "_version", "struct(_version, email, country) AS customer"
    )
    joined = as_of_join(
        orders,
        customer_versions,
        by=["customer_id"],
        at="_version",
        tie="order_id",
        written=highest_before("customer"),
        newer=highest_after("customer"),
    )
    comparison = joined.selectExpr(
        "order_id",
        "customer_id",
        "_version AS order_version",
        "coalesce(written.email, '') AS written_email",
        "coalesce(written.country, '') AS written_country",
        "coalesce(coalesce(newer, written).email, '') AS current_email",
        "coalesce(coalesce(newer, written).country, '') AS current_country",
    )
    return comparison.filter(
        "written_email <> current_email OR written_country <> current_country"
    )


def category_move_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by product category at the time of sale and by current category, which is the one gold uses.

    Rows where the two categories differ show revenue restated by recategorizing products. The category at the time of
    sale is null if the item predates every version of its product.
    """
    source = DAILY_REVENUE.decoded(Source(spark, data_dir))
    sales = source.live("orders").filter(IS_SALE).select("order_id")
    items = lookup(
        source.live("order_items"), sales, "order_id", "order_item_id", "left_semi"
    ).select(
        "product_id",
        expr("unix_micros(created_at) AS at"),
        expr("order_item_id AS tie"),
        line_total().alias("cents"),
    )
    category_history = (
        source.versions("products", "category_id", "_committed_at")
        .filter("NOT _is_deleted")
        .selectExpr(
            "product_id",
            f"coalesce(unix_micros(_committed_at), {_MIN_TIMESTAMP}) AS at",
            "_version AS tie",
            "struct(_version, category_id) AS placement",
        )
    )
    sold_items = as_of_join(
        items,
        category_history,
        ["product_id"],
        "at",
        "tie",
        sold=highest_before("placement"),
    )
    per_product = sold_items.groupBy(
        "product_id", expr("sold.category_id AS sold_category_id")
    ).agg(expr("count(*) AS items"), expr("sum(cents) AS cents"))
    current_categories = source.live("products").selectExpr(
        "product_id", "category_id AS current_category_id"
    )
    return (
        per_product.join(current_categories, "product_id")
        .groupBy("sold_category_id", "current_category_id")
        .agg(
            expr("sum(items) AS item_count"),
            expr("count(*) AS products"),
            expr("sum(cents) AS revenue_cents"),
        )
    )
