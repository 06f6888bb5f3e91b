"""Incremental maintenance of the enriched orders view.

A change to any join input can alter an enriched order, so each batch is mapped to the orders it may affect
and only those are recomputed. Every step is a key lookup in a table sorted by that key.
The view and its inputs are committed in the same transaction.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from lakemirror.frames import parallel_map, run_concurrently, union_all
from lakemirror.model import Publication
from lakemirror.operators.versions import VersionedTables, latest
from lakemirror.plans.views import ORDERS_ENRICHED
from lakemirror.sources.split import split_by_table
from lakemirror.storage.files import Location, materialize, temporary_folder
from lakemirror.storage.store import StoreTransaction, TableStore
from lakemirror.streaming.batches import Batch, process_available
from lakemirror.streaming.ranged import RangePartitionedTable
from lakemirror.streaming.upserts import UpsertTable

# Columns the view requires from each input, primary key first.
_INPUT_COLUMNS = {
    "orders": (
        "order_id",
        "customer_id",
        "status",
        "order_total_cents",
        "created_at",
        "updated_at",
    ),
    "customers": ("customer_id", "email", "country"),
    "order_items": ("order_item_id", "order_id", "quantity", "unit_price_cents"),
    "payments": ("payment_id", "order_id", "amount_cents", "status"),
}

# Inputs also looked up by foreign key, using a secondary index of each row's current and past parent keys.
_PARENT_KEYS = {
    "orders": "customer_id",
    "order_items": "order_id",
    "payments": "order_id",
}


class EnrichedOrders:
    """The `orders_enriched` materialized view, stored under `root` with the row versions needed to maintain it."""

    def __init__(self, root: Location, publication: Publication) -> None:
        self.spark = root.spark
        self.store = TableStore(root)
        self._publication = publication.only(*_INPUT_COLUMNS)

    def create(self, tables: VersionedTables) -> EnrichedOrders:
        """Initialize the view from `tables`, such as a snapshot, unless it already exists."""
        txn = self.store.open()
        if txn.number == 0:
            run_concurrently(
                self.spark,
                lambda: _result_table(txn).upsert(ORDERS_ENRICHED.over(tables)),
                *(
                    partial(
                        _input_table(txn, name).create,
                        _select_input_columns(name, tables.versions(name)),
                    )
                    for name in _INPUT_COLUMNS
                ),
                *(
                    partial(
                        _index_table(txn, name).create,
                        _select_index_entries(name, tables.versions(name)),
                    )
                    for name in _PARENT_KEYS
                ),
            )
            txn.commit()
        return self

    def follow(self, feed_df: DataFrame) -> EnrichedOrders:
        process_available(feed_df, self.store.root / "checkpoint", self.apply)
        return self

    def apply(self, batch: Batch) -> None:
        """Atomically upsert or delete the orders affected by a batch of feed rows."""
        txn = self.store.open()
        if not batch.claim(txn):
            return
        with temporary_folder(self.spark) as folder:
            changes = split_by_table(
                batch.rows,
                self._publication,
                folder / "changes",
                ORDERS_ENRICHED.fields,
            )
            stored_changes = dict(
                parallel_map(
                    self.spark,
                    lambda name: (name, _store(txn, name, changes[name])),
                    _INPUT_COLUMNS,
                )
            )
            order_id_dfs = parallel_map(
                self.spark,
                lambda name: _find_linked_orders(txn, name, stored_changes[name]),
                _INPUT_COLUMNS,
            )
            affected_df = materialize(
                union_all(order_id_dfs).dropna().distinct(), folder / "affected"
            )
            (orders_df, customers_df), items_df, payments_df = run_concurrently(
                self.spark,
                partial(_read_orders_and_customers, txn, affected_df, folder),
                *(
                    partial(_read_child_rows, txn, name, affected_df, folder)
                    for name in ("order_items", "payments")
                ),
            )
            deleted_df = affected_df.join(orders_df, "order_id", "left_anti")
            updates_df = union_all(
                [
                    ORDERS_ENRICHED.build(
                        orders_df, customers_df, items_df, payments_df
                    ),
                    deleted_df,
                ]
            )
            _result_table(txn).upsert(updates_df, delete_if="status IS NULL")
        txn.commit()

    def rows(self) -> DataFrame:
        return _result_table(self.store.open()).rows()


def _primary_key(name: str) -> str:
    return _INPUT_COLUMNS[name][0]


def _result_table(edition: StoreTransaction) -> UpsertTable:
    return UpsertTable(edition, ORDERS_ENRICHED.name, "order_id")


def _input_table(edition: StoreTransaction, name: str) -> UpsertTable:
    return UpsertTable(edition, name, _primary_key(name))


def _index_table(edition: StoreTransaction, name: str) -> RangePartitionedTable:
    return RangePartitionedTable(edition, f"{name}-by-parent", _PARENT_KEYS[name])


def _select_input_columns(name: str, versions_df: DataFrame) -> DataFrame:
    return versions_df.select(*_INPUT_COLUMNS[name], "_version", "_is_deleted")


def _select_index_entries(name: str, versions_df: DataFrame) -> DataFrame:
    return versions_df.select(_PARENT_KEYS[name], _primary_key(name)).dropna()


def _store(edition: StoreTransaction, name: str, changes_df: DataFrame) -> DataFrame:
    stored_df = _input_table(edition, name).add(
        latest(_select_input_columns(name, changes_df), _primary_key(name))
    )
    if name in _PARENT_KEYS:
        _index_table(edition, name).add(_select_index_entries(name, stored_df))
    return stored_df


def _find_linked_orders(
    edition: StoreTransaction, name: str, changes_df: DataFrame
) -> DataFrame:
    """Return the IDs of orders currently or previously linked to an input's changed rows."""
    if name == "customers":
        return _index_table(edition, "orders").matching(changes_df).select("order_id")
    return (
        changes_df
        if name == "orders"
        else _input_table(edition, name).matching(changes_df)
    ).select("order_id")


def _read_orders_and_customers(
    edition: StoreTransaction, affected: DataFrame, folder: Location
) -> tuple[DataFrame, DataFrame]:
    orders_df = materialize(
        _input_table(edition, "orders").rows(affected), folder / "orders"
    )
    return orders_df, _input_table(edition, "customers").rows(orders_df)


def _read_child_rows(
    edition: StoreTransaction, name: str, affected: DataFrame, folder: Location
) -> DataFrame:
    """Read non-deleted items or payments ever linked to an affected order. The join drops any moved to unaffected orders."""
    return _input_table(edition, name).rows(
        materialize(_index_table(edition, name).matching(affected), folder / name)
    )
