"""Read patterns for versioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lakemirror.operators.ordered import following, position, running
from lakemirror.operators.versions import latest, live, filter_versions_by_values
from lakemirror.sources.source import Source
from lakemirror.storage.files import materialize


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each product, including tombstones for deleted products.

    Use this instead of the live rows when deletes must be visible. Ordering is by version number only, not timestamp.
    """
    return (
        Source(spark, data_dir)
        .latest("products")
        .selectExpr(
            "product_id",
            "_version AS version",
            "_is_deleted AS is_deleted",
            "sku",
            "name",
            "category_id",
            "bigint(price_cents) AS price_cents",
            "updated_at",
        )
    )


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of the source orders table.

    All columns come from the order's latest version. Deleted orders are excluded rather than falling back to an older
    version, and an update to an unknown key is treated as an insert.
    """
    return (
        Source(spark, data_dir)
        .live("orders")
        .selectExpr(
            "order_id",
            "customer_id",
            "status",
            "bigint(order_total_cents) AS order_total_cents",
            "created_at",
            "updated_at",
            "_version AS version",
        )
    )


def deleted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently deleted keys of all tables, so that deletes can be propagated downstream.

    `last_live_version` is the version with the row's final values; it is null if the mirror only received deletes.
    """
    key_summary = (
        Source(spark, data_dir)
        .key_versions(repeats=True)
        .groupBy("table_name", "row_key")
        .agg(
            expr("max(_version) AS deleted_version"),
            expr("max_by(_committed_at, _version) AS deleted_at"),
            expr("max(_version) FILTER (WHERE NOT _is_deleted) AS last_live_version"),
        )
    )
    return key_summary.filter("last_live_version IS DISTINCT FROM deleted_version")


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of every product with its price, category and validity period.

    This is a type 2 slowly changing dimension for point-in-time price lookups. `valid_from` is null for snapshot rows,
    and `valid_to` is null for the latest version.
    """
    source = Source(spark, data_dir)
    periods = running(
        source.versions("products", "category_id", "price_cents", "_committed_at"),
        by=["product_id"],
        order=["_version"],
        outline=source.outline("products"),
        version_no=position(),
        valid_to=following("_committed_at"),
    )
    return periods.selectExpr(
        "product_id",
        "_version AS version",
        "version_no",
        "_is_deleted AS is_deleted",
        "category_id",
        "bigint(price_cents) AS price_cents",
        "_committed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AND NOT _is_deleted AS is_current",
    )


def point_lookup(
    spark: SparkSession, data_dir: str, order_id: int = 1, customer_id: int = 2
) -> DataFrame:
    """Look up one order by primary key, even if deleted, and the live orders of one customer.

    Only orders that have ever belonged to the customer are deduplicated to their latest version. The customer filter
    is then reapplied to exclude orders that have since been reassigned.
    """
    source = Source(spark, data_dir).decoded(
        "orders", fields=("customer_id", "status", "order_total_cents")
    )
    orders = source.deliveries("orders")
    candidate_ids = materialize(
        orders.filter(col("customer_id") == customer_id).select("order_id").distinct()
    )

    def format_result(lookup_type: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            f"'{lookup_type}' AS lookup",
            "order_id",
            "_version AS version",
            "_is_deleted AS is_deleted",
            "customer_id",
            "status",
            "bigint(order_total_cents) AS order_total_cents",
        )

    by_key = latest(orders.filter(col("order_id") == order_id), "order_id")
    candidate_orders = live(
        filter_versions_by_values(orders, "order_id", candidate_ids, repeats=True),
        "order_id",
    )
    by_value = candidate_orders.filter(col("customer_id") == customer_id)
    return format_result("key", by_key).unionByName(format_result("value", by_value))
