"""Tests for rerunning write jobs against their own output."""

import pytest

from lakemirror.jobs.writes.requests import insert_orders, insert_related
from lakemirror.jobs.writes.statements import cancel_stale_orders, delete_last_items
from lakemirror.operators.dml import VersionMetadata, update
from lakemirror.shop import ORDERS, SNAPSHOT_LSN
from lakemirror.sources.schemas import FEED_SCHEMA
from lakemirror.streaming.batches import Batch
from lakemirror.warehouse import Warehouse
from tests.comparing import rows_of
from tests.datasets import change, row, write_dataset


def test_each_request_is_inserted_once_in_one_transaction_with_order_first(
    spark, shop_dir, tmp_path
):
    inserted_rows = rows_of(insert_related(spark, shop_dir, tmp_path))
    assert rows_of(insert_related(spark, shop_dir, tmp_path)) == inserted_rows
    warehouse = Warehouse(spark, shop_dir, tmp_path)
    outbox_df = warehouse.outbox.read(f"{FEED_SCHEMA}, request_id bigint")
    changes = rows_of(outbox_df, "lsn", "txn_id", "request_id", "source_table")
    [(last_lsn,)] = rows_of(warehouse.source.read("change_feed"), "max(lsn)")
    assert [lsn for lsn, *_ in changes] == list(
        range(last_lsn + 1, last_lsn + 1 + len(inserted_rows))
    )
    first_table_by_txn = {}
    for _, txn_id, request_id, table in changes:
        first_table_by_txn.setdefault((txn_id, request_id), table)
    assert set(first_table_by_txn.values()) == {"public.orders"}
    txn_ids, request_ids = map(set, zip(*first_table_by_txn, strict=True))
    assert len(first_table_by_txn) == len(txn_ids) == len(request_ids)


def test_insert_related_backfills_child_rows_for_existing_orders(
    spark, shop_dir, tmp_path
):
    insert_orders(spark, shop_dir, tmp_path)
    assert rows_of(insert_related(spark, shop_dir, tmp_path)) == rows_of(
        insert_related(spark, shop_dir)
    )
    outbox_df = Warehouse(spark, shop_dir, tmp_path).outbox.read()
    [(change_count, distinct_lsn_count)] = rows_of(
        outbox_df, "count(*)", "count(DISTINCT lsn)"
    )
    assert change_count == distinct_lsn_count


def test_source_changes_are_stored_and_supersede_dml_with_same_lsn(
    spark, frame, tmp_path
):
    orders = [row("orders", 1, status="pending")]
    items = [row("order_items", key) for key in (1, 2)]
    data_dir = write_dataset(
        tmp_path / "data", shop_orders=orders, shop_order_items=items
    )
    dml_lsns = [
        rows_of(job(spark, data_dir, tmp_path), "version")
        for job in (cancel_stale_orders, delete_last_items)
    ]
    assert dml_lsns == [[(SNAPSHOT_LSN + 1,)], [(SNAPSHOT_LSN + 2,)]]
    mirror = Warehouse(spark, data_dir, tmp_path).mirror
    for _ in range(2):
        mirror.sync(
            Batch(
                frame(
                    [
                        change(1, "customers", "I", 1),
                        change(2, "order_items", "U", 2, quantity=9),
                    ]
                )
            )
        )
    assert rows_of(mirror.read().versions("customers"), "customer_id") == [(1,)]
    assert rows_of(
        mirror.compact().live("order_items"), "order_item_id", "quantity"
    ) == [(1, 1), (2, 9)]


def test_stale_orders_are_cancelled_only_once(spark, shop_dir, tmp_path):
    cancelled = cancel_stale_orders(spark, shop_dir, tmp_path).count()
    assert cancelled > 0
    assert cancel_stale_orders(spark, shop_dir, tmp_path).isEmpty()
    warehouse = Warehouse(spark, shop_dir, tmp_path)
    assert (
        warehouse.mirror.read().versions("orders").count()
        == warehouse.source.versions("orders").count() + cancelled
    )


def test_delete_appends_key_only_tombstones_and_preserves_history(
    spark, shop_dir, tmp_path
):
    deleted_ids = rows_of(delete_last_items(spark, shop_dir, tmp_path), "order_item_id")
    warehouse = Warehouse(spark, shop_dir, tmp_path)
    mirror_df = warehouse.mirror.read().versions("order_items")
    source_df = warehouse.source.versions("order_items")
    new_df = mirror_df.join(source_df, ["order_item_id", "_version"], "left_anti")
    assert rows_of(new_df, "order_item_id", "_is_deleted", "order_id") == [
        (key, True, None) for (key,) in deleted_ids
    ]
    assert mirror_df.count() == source_df.count() + len(deleted_ids)


@pytest.mark.parametrize("column", ["order_id", "no_such_column"])
def test_update_rejects_primary_key_and_unknown_columns(frame, column):
    with pytest.raises(ValueError):
        update(
            frame([], ORDERS.schema),
            ORDERS,
            VersionMetadata(1, 1, "now()"),
            **{column: 1},
        )
