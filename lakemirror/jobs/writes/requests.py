"""Validate order requests and insert their orders, items and payments with sequential keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lakemirror.frames import run_concurrently, union_all
from lakemirror.functions.scalars import line_total, matching_names_sql
from lakemirror.model import Table
from lakemirror.operators.changes import get_valid_changes, decoded_column, to_feed
from lakemirror.operators.dml import VersionMetadata, insert
from lakemirror.operators.joins import lookup
from lakemirror.operators.ordered import position, running, total
from lakemirror.shop import ORDER_ITEMS, ORDERS, PAYMENTS, SHOP, VALUE_RULES
from lakemirror.sources.schemas import FEED_SCHEMA
from lakemirror.sources.source import Source
from lakemirror.storage.files import resolve_work_folder
from lakemirror.storage.store import TableStore
from lakemirror.warehouse import Warehouse

DEFAULT_STATUS = "'pending'"

# Each change records its originating request so that reruns can skip rows that were already inserted.
_OUTBOX_SCHEMA = f"{FEED_SCHEMA}, request_id bigint"


def _violates_constraints_sql(table: str, **values: str) -> str:
    """Build a SQL predicate that is true if the values are null or violate the table's constraints."""
    constraints_sql = " AND ".join(
        f"{values[column]} {rule}" for column, rule in VALUE_RULES[table].items()
    )
    return f"({constraints_sql}) IS NOT TRUE"


# The SQL predicate for each validation error, in alphabetical order.
_VALIDATION_ERROR_CONDITIONS = {
    "customer": "known_customer IS NULL",
    "line": "exists(order_lines, line -> "
    + _violates_constraints_sql(
        "order_items",
        quantity="line.quantity",
        unit_price_cents="line.unit_price_cents",
    )
    + ")",
    "payment": "payment IS NOT NULL AND "
    + _violates_constraints_sql(
        "payments",
        amount_cents="payment.amount_cents",
        method="payment.method",
        status=f"coalesce(payment.status, {DEFAULT_STATUS})",
    ),
    "product": "unknown_product",
    "status": _violates_constraints_sql(
        "orders", status=f"coalesce(status, {DEFAULT_STATUS})"
    ),
}


def with_validation_errors(
    requests: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Deduplicate requests, validate them against live customers and products, and list their errors in `faults`."""
    requests = requests.dropDuplicates(["request_id"])
    requested_products = requests.selectExpr(
        "request_id", "explode(array_distinct(order_lines.product_id)) AS product_id"
    )
    unknown_products = lookup(
        requested_products,
        products.select("product_id"),
        "product_id",
        "request_id",
        "left_anti",
    )
    flagged_requests = requests.join(
        unknown_products.selectExpr("request_id", "true AS unknown_product").distinct(),
        "request_id",
        "left",
    )
    flagged_requests = lookup(
        flagged_requests,
        customers.selectExpr("customer_id", "true AS known_customer"),
        "customer_id",
        "request_id",
    )
    return flagged_requests.selectExpr(
        *requests.columns,
        f"{matching_names_sql(_VALIDATION_ERROR_CONDITIONS)} AS faults",
    )


def build_order_changes(
    numbered_requests: DataFrame, max_keys: dict[str, int], last_lsn: int, last_txn: int
) -> DataFrame:
    """Build insert changes from requests with the running counters `txn_no`, `order_no`, `item_no` and `payment_no`.

    Each request is one transaction: the order (unless `stored_order_id` is set), items in list order, then the payment.
    """
    requests = numbered_requests.selectExpr(
        "*",
        f"coalesce(stored_order_id, {max_keys.get('orders', 0)} + order_no) AS order_id",
        "item_no - coalesce(array_size(order_lines), 0) AS items_before",
        f"{last_lsn} + order_no + items_before + payment_no - int(payment IS NOT NULL) AS order_lsn",
    )

    def build_inserts(
        df: DataFrame, table: Table, lsn: str, **values: str
    ) -> DataFrame:
        metadata = VersionMetadata(
            lsn, f"{last_txn} + txn_no", "submitted_at", kept=["request_id"]
        )
        return to_feed(insert(df, table, metadata, **values), table, "request_id")

    orders = build_inserts(
        requests.filter("stored_order_id IS NULL"),
        ORDERS,
        "order_lsn",
        status=f"coalesce(status, {DEFAULT_STATUS})",
        order_total_cents="coalesce(order_total_cents, 0)",
        created_at="coalesce(created_at, submitted_at)",
        updated_at="submitted_at",
    )
    items = build_inserts(
        requests.selectExpr("*", "posexplode(order_lines) AS (line_no, line)"),
        ORDER_ITEMS,
        "order_lsn + line_no + 1",
        order_item_id=f"{max_keys.get('order_items', 0)} + items_before + line_no + 1",
        product_id="line.product_id",
        quantity="line.quantity",
        unit_price_cents="line.unit_price_cents",
        created_at="submitted_at",
    )
    payments = build_inserts(
        requests.filter("payment IS NOT NULL"),
        PAYMENTS,
        "order_lsn + item_no - items_before + 1",
        payment_id=f"{max_keys.get('payments', 0)} + payment_no",
        amount_cents="payment.amount_cents",
        method="payment.method",
        status=f"coalesce(payment.status, {DEFAULT_STATUS})",
        processed_at="payment.processed_at",
    )
    return union_all([orders, items, payments])


def write_order_requests(warehouse: Warehouse, with_children: bool) -> None:
    """Write the rows not yet inserted for valid requests to the source in a single batch.

    If an order was previously inserted without child rows, they are added under its existing key.
    """
    source = warehouse.source

    def number_pending_requests() -> DataFrame:
        valid_requests = _validate_requests(source).filter("size(faults) = 0")
        if not with_children:
            valid_requests = valid_requests.withColumns(
                {
                    name: expr(f"IF(false, {name}, NULL)")
                    for name in ("order_lines", "payment")
                }
            )
        inserted_requests = (
            warehouse.outbox.read(_OUTBOX_SCHEMA)
            .groupBy("request_id")
            .agg(
                expr(
                    f"max(row_key) FILTER (WHERE source_table = '{ORDERS.source}') AS stored_order_id"
                ),
                expr("count(*) AS stored_rows"),
            )
        )
        is_pending = "stored_rows IS NULL OR (stored_rows = 1 AND (array_size(order_lines) > 0 OR payment IS NOT NULL))"
        return running(
            valid_requests.join(inserted_requests, "request_id", "left").filter(
                is_pending
            ),
            by=[],
            order=["request_id"],
            txn_no=position(),
            order_no=total("int(stored_order_id IS NULL)"),
            item_no=total("array_size(order_lines)"),
            payment_no=total("int(payment IS NOT NULL)"),
        )

    def get_max_keys() -> dict[str, int]:
        return source.highest_keys(
            *(("orders", "order_items", "payments") if with_children else ("orders",))
        )

    requests, max_keys, log_end = run_concurrently(
        warehouse.spark, number_pending_requests, get_max_keys, source.log_end
    )
    warehouse.outbox.deliver(build_order_changes(requests, max_keys, *log_end))


def validate_order_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate order requests, store the valid ones, quarantine the rest, and return each request's errors.

    Validation applies the source's constraints, using its live customers and products. Each request is accepted or
    rejected as a whole.
    """
    published = TableStore(
        resolve_work_folder(spark, work_dir) / "requests"
    ).publish_split(
        ["valid", "quarantine"],
        _validate_requests(Source(spark, data_dir)),
        expr("IF(size(faults) = 0, 'valid', 'quarantine')"),
    )
    requests = published.read("valid").unionByName(published.read("quarantine"))
    return requests.selectExpr("request_id", "size(faults) = 0 AS valid", "faults")


def insert_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert one order per valid request, with sequential keys and column defaults, and return the new orders.

    Keys are deterministic: they are assigned in request ID order, starting above the highest order key ever used.
    Requests already inserted in `work_dir` are skipped.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    write_order_requests(warehouse, with_children=False)
    return _read_inserted_rows(warehouse, ORDERS).selectExpr(
        "row_key AS order_id",
        "request_id",
        "customer_id",
        "status",
        "bigint(order_total_cents) AS order_total_cents",
        "created_at",
        "updated_at",
    )


def insert_related(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert each valid request's order together with its items and payment, and return all new rows.

    Each request is one transaction in which the order is inserted first and its child rows reference the new key.
    All three tables are written atomically, so readers never see an order without its items.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    write_order_requests(warehouse, with_children=True)
    orders = _read_inserted_rows(warehouse, ORDERS).selectExpr(
        "*", "row_key AS order_id", "order_total_cents AS amount_cents"
    )
    items = _read_inserted_rows(warehouse, ORDER_ITEMS).withColumn(
        "amount_cents", line_total()
    )
    return union_all([orders, items, _read_inserted_rows(warehouse, PAYMENTS)]).select(
        "table_name",
        "row_key",
        "request_id",
        "order_id",
        "product_id",
        "amount_cents",
        "status",
    )


def _validate_requests(source: Source) -> DataFrame:
    reference_keys = source.decoded("customers", "products", fields=())
    return with_validation_errors(
        source.read("order_requests"),
        reference_keys.live("customers"),
        reference_keys.live("products"),
    )


def _read_inserted_rows(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read the rows that requests inserted into a table, decoding the outbox changes the same way as the mirror."""
    changes = warehouse.outbox.read(_OUTBOX_SCHEMA).filter("request_id IS NOT NULL")
    field_exprs = (
        f"{decoded_column(table, name)} AS {name}" for name in table.field_names
    )
    return get_valid_changes(changes, SHOP.only(table.name)).selectExpr(
        "table_name", "row_key", "request_id", *field_exprs
    )
