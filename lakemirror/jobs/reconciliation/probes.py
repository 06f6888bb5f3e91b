"""Probes: real writes to the source that the acceptance checks use to verify change propagation."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from lakemirror.frames import run_concurrently, union_all
from lakemirror.functions.times import instant
from lakemirror.model import Table
from lakemirror.operators.changes import to_feed
from lakemirror.operators.dml import VersionMetadata, delete, insert, update
from lakemirror.plans.views import IS_SALE
from lakemirror.shop import CATEGORIES, CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS
from lakemirror.sources.source import Source
from lakemirror.warehouse import Warehouse

# The rows that the probes modify, and the values for the single-item order that they insert.
PROBE_TIME = datetime(2026, 4, 13, tzinfo=UTC)
CANCELLED_ORDER_ID = 1
RELOCATED_CUSTOMER_ID = 2
NEW_ORDER_CUSTOMER_ID = 3
NEW_ORDER_PRODUCT_ID = 10
PRICE_CENTS = 4499

_PROBE_TIMESTAMP = instant(PROBE_TIME)


def sync_and_decode(warehouse: Warehouse, *table_names: str) -> Source:
    """Sync the mirror to the end of the feed while independently decoding the given source tables (default: all)."""
    _, source = run_concurrently(
        warehouse.spark, warehouse.sync, lambda: warehouse.source.decoded(*table_names)
    )
    return source


class _StatementBatch:
    """DML statements of at most one row each, assigned LSNs after the end of the source log and delivered together."""

    def __init__(self, source: Source) -> None:
        self._source = source
        self._lsn, self._txn_id = source.log_end()
        self._changes: list[DataFrame] = []

    def add(
        self,
        statement: Callable,
        table: Table,
        df: DataFrame,
        same_transaction: bool = False,
        **values: str | int,
    ) -> None:
        self._lsn += 1
        self._txn_id += not same_transaction
        self._changes.append(
            to_feed(
                statement(
                    df,
                    table,
                    VersionMetadata(self._lsn, self._txn_id, _PROBE_TIMESTAMP),
                    **values,
                ),
                table,
            )
        )

    def deliver(self) -> DataFrame:
        return self._source.outbox.deliver(union_all(self._changes))


def probe_mirror(
    source: Source,
    category_name: str,
    cancel_where: str = f"order_id = {CANCELLED_ORDER_ID}",
) -> dict[str, int]:
    """Insert a category, cancel the first order matching `cancel_where`, and delete the item with the highest ID.

    Returns the affected key per table. An update or delete whose target does not exist is a no-op.
    """
    new_category = source.deliveries("categories").selectExpr(
        "coalesce(max(category_id), 0) + 1 AS category_id"
    )
    order = source.live("orders").filter(cancel_where).orderBy("order_id").limit(1)
    batch = _StatementBatch(source)
    batch.add(
        insert,
        CATEGORIES,
        new_category.withColumn("name", lit(category_name)),
        created_at=_PROBE_TIMESTAMP,
    )
    batch.add(update, ORDERS, order, status="'cancelled'", updated_at=_PROBE_TIMESTAMP)
    batch.add(
        delete, ORDER_ITEMS, _get_max_key_row(source.live("order_items"), ORDER_ITEMS)
    )
    written_keys = dict(batch.deliver().select("source_table", "row_key").collect())
    return {
        table.name: written_keys[table.source]
        for table in source.publication.tables
        if table.source in written_keys
    }


def probe_gold(source: Source) -> None:
    """Write four changes that a view maintained only from inserts would handle incorrectly.

    They cancel an order that has revenue, change the country of a customer with existing orders, delete an item from a
    multi-item order, and insert a new order with its item and payment in a single transaction.
    """
    order_id, item_id = _find_gold_probe_keys(source)
    order = source.live("orders").filter(col("order_id") == order_id)
    item = source.live("order_items").filter(col("order_item_id") == item_id)
    customer = source.live("customers").filter(f"customer_id = {RELOCATED_CUSTOMER_ID}")
    new_order = source.spark.range(1, numPartitions=1).withColumn(
        "id", lit(_next_unused_id(source))
    )
    new_order = new_order.selectExpr(
        *(f"id AS {table.key}" for table in (ORDERS, ORDER_ITEMS, PAYMENTS)),
        *(
            f"{PRICE_CENTS} AS {name}"
            for name in ("order_total_cents", "unit_price_cents", "amount_cents")
        ),
        *(
            f"{_PROBE_TIMESTAMP} AS {name}"
            for name in ("created_at", "updated_at", "processed_at")
        ),
    )
    batch = _StatementBatch(source)
    batch.add(update, ORDERS, order, status="'cancelled'", updated_at=_PROBE_TIMESTAMP)
    batch.add(
        update,
        CUSTOMERS,
        customer,
        country="IF(country = 'XA', 'XB', 'XA')",
        updated_at=_PROBE_TIMESTAMP,
    )
    batch.add(delete, ORDER_ITEMS, item)
    batch.add(
        insert, ORDERS, new_order, customer_id=NEW_ORDER_CUSTOMER_ID, status="'paid'"
    )
    batch.add(
        insert,
        ORDER_ITEMS,
        new_order,
        same_transaction=True,
        product_id=NEW_ORDER_PRODUCT_ID,
        quantity=1,
    )
    batch.add(
        insert,
        PAYMENTS,
        new_order,
        same_transaction=True,
        method="'card'",
        status="'succeeded'",
    )
    batch.deliver()


def _find_gold_probe_keys(source: Source) -> tuple[int | None, int | None]:
    """Return the highest IDs of an order with revenue and of an item in a multi-item order, scanning each table once."""
    item_candidates = (
        source.live("order_items")
        .groupBy("order_id")
        .agg(expr("IF(count(*) > 1, max(order_item_id), NULL) AS spare_item_id"))
    )
    sales = (
        source.live("orders")
        .filter(IS_SALE)
        .selectExpr("order_id", "order_id AS sale_id")
    )
    return tuple(
        item_candidates.join(sales, "order_id", "left")
        .agg(F.max("sale_id"), F.max("spare_item_id"))
        .first()
    )


def _get_max_key_row(df: DataFrame, table: Table) -> DataFrame:
    return df.orderBy(desc(table.key)).limit(1)


def _next_unused_id(source: Source) -> int:
    """Return an ID greater than every order, item and payment ID, including order IDs referenced by orphaned rows."""
    used_ids = [source.feed().selectExpr("row_key AS id")]
    for table in (ORDERS, ORDER_ITEMS, PAYMENTS):
        used_ids.append(
            source.deliveries(table.name).selectExpr(
                f"greatest({table.key}, order_id) AS id"
            )
        )
    return union_all(used_ids).selectExpr("coalesce(max(id), 0) + 1").first()[0]
