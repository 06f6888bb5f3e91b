"""Bulk DML statements: INSERT ... SELECT, UPDATE and DELETE."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by

from lakemirror.frames import run_concurrently
from lakemirror.functions.scalars import line_total
from lakemirror.functions.times import instant
from lakemirror.model import EDIT_FLOW, Table
from lakemirror.operators.dml import VersionMetadata, delete, update
from lakemirror.operators.ordered import position, running
from lakemirror.shop import ORDER_ITEMS, ORDERS, PAYMENT_METHODS, VALUE_RULES
from lakemirror.sources.source import Source
from lakemirror.storage.files import materialize, resolve_work_folder
from lakemirror.storage.store import TableStore
from lakemirror.streaming.mirror_state import MirrorState
from lakemirror.warehouse import Warehouse

STATEMENT_TIME = datetime(2026, 4, 13, tzinfo=UTC)
STALE_AFTER = timedelta(days=14)
PROCESSING_DELAY = timedelta(minutes=5)


def build_payments(orders: DataFrame) -> DataFrame:
    """Build one full payment per order, assigning methods round-robin by key and deriving status from the order."""
    delay_micros = PROCESSING_DELAY // timedelta(microseconds=1)
    return orders.selectExpr(
        "order_id AS payment_id",
        "order_id",
        "bigint(order_total_cents) AS amount_cents",
        f"array{PAYMENT_METHODS}[int(pmod(order_id, {len(PAYMENT_METHODS)}))] AS method",
        "CASE status WHEN 'cancelled' THEN 'refunded' WHEN 'pending' THEN 'pending' ELSE 'succeeded' END AS status",
        f"IF(status = 'pending', NULL, timestamp_micros(unix_micros(created_at) + {delay_micros})) AS processed_at",
    )


def derive_payments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Derive a payments table from live orders and return all rows, flagging those that satisfy its constraints.

    This backfills payments for orders imported without any. Rows with a negative amount are quarantined.
    """
    payments = build_payments(Source(spark, data_dir).live("orders"))
    is_valid = f"amount_cents {VALUE_RULES['payments']['amount_cents']}"
    published = TableStore(
        resolve_work_folder(spark, work_dir) / "derived"
    ).publish_split(
        ["payments", "refused"],
        payments,
        expr(f"IF({is_valid}, 'payments', 'refused')"),
    )
    return (
        published.read("payments")
        .unionByName(published.read("refused"))
        .selectExpr("* EXCEPT (payment_id)", f"{is_valid} AS insertable")
    )


def cancel_stale_orders(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    clock: datetime = STATEMENT_TIME,
) -> DataFrame:
    """Cancel orders in the mirror that have items and have been pending for over 14 days, and return the updated rows.

    The update only appends full row versions. It is idempotent: a rerun on its result matches no orders.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    state = warehouse.sync()
    pending_orders = state.live("orders").filter(
        f"status = 'pending' AND created_at < {instant(clock - STALE_AFTER)}"
    )
    stale_orders = pending_orders.join(
        state.live("order_items").select("order_id").distinct(), "order_id", "left_semi"
    )

    def cancel_orders(
        df: DataFrame, table: Table, metadata: VersionMetadata
    ) -> DataFrame:
        return update(
            df, table, metadata, status="'cancelled'", updated_at=instant(clock)
        )

    return _execute_statement(
        warehouse.source, state, ORDERS.name, stale_orders, cancel_orders, clock
    ).selectExpr(
        "order_id",
        "new.customer_id",
        "new.status",
        "bigint(new.order_total_cents) AS order_total_cents",
        "new.created_at",
        "new.updated_at",
        "old._version AS replaced_version",
        "new._version AS version",
    )


def delete_last_items(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    clock: datetime = STATEMENT_TIME,
) -> DataFrame:
    """Delete the item with the highest key from each multi-item order in the mirror, and return the deleted items.

    The delete appends tombstones and retains all stored versions. Target rows are selected before any are deleted,
    and order totals are not adjusted.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    state = warehouse.sync()
    last_items = (
        state.live("order_items")
        .groupBy("order_id")
        .agg(
            expr("max(order_item_id) AS order_item_id"),
            max_by(line_total(), "order_item_id").alias("removed_cents"),
            expr("count(*) - 1 AS items_left"),
        )
    )
    deleted = _execute_statement(
        warehouse.source,
        state,
        ORDER_ITEMS.name,
        last_items.filter("items_left > 0"),
        delete,
        clock,
    )
    return deleted.selectExpr(
        "order_item_id",
        "old.order_id",
        "removed_cents",
        "items_left",
        "new._version AS version",
    )


def _execute_statement(
    source: Source,
    state: MirrorState,
    table_name: str,
    target_rows: DataFrame,
    statement: Callable[[DataFrame, Table, VersionMetadata], DataFrame],
    clock: datetime,
) -> DataFrame:
    """Append a statement's rows above all existing versions, and join each target (`old`) to its result (`new`)."""
    table = state.publication[table_name]
    target_rows, (last_lsn, last_txn), max_stored_version = run_concurrently(
        source.spark,
        lambda: materialize(target_rows),
        source.log_end,
        lambda: state.key_versions()
        .selectExpr("coalesce(max(_version), 0)")
        .first()[0],
    )
    numbered_rows = running(
        target_rows, [], [table.key], outline=target_rows, number=position()
    )
    passthrough_columns = {"_overflow"} & set(target_rows.columns)
    metadata = VersionMetadata(
        f"{max(last_lsn, max_stored_version)} + number",
        last_txn + 1,
        instant(clock),
        list(passthrough_columns),
        EDIT_FLOW,
    )
    new_versions = state.append(table_name, statement(numbered_rows, table, metadata))
    state.has_local_writes = True
    state.commit()
    return target_rows.alias("old").join(new_versions.alias("new"), table.key)
