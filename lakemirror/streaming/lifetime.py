"""Incrementally maintained customer lifetime value.

Summing versions as they arrive would count an order once per update. Instead, for every order that a batch actually
changes, the previous contribution is retracted and the new one is added, possibly to a different customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemirror.frames import run_concurrently
from lakemirror.functions.scalars import int_div_or_zero
from lakemirror.model import Publication
from lakemirror.operators.changes import get_table_versions
from lakemirror.operators.versions import latest
from lakemirror.plans.views import IS_SALE
from lakemirror.storage.files import Location, materialize, temporary_folder
from lakemirror.storage.store import StoreTransaction, TableStore
from lakemirror.streaming.batches import Batch, process_available
from lakemirror.streaming.upserts import UpsertTable


class LifetimeTotals:
    """Order count and value per customer, stored under `root` with the order versions needed to update them."""

    def __init__(self, root: Location, publication: Publication) -> None:
        self.store = TableStore(root)
        self._publication = publication

    def create(self, order_versions: DataFrame) -> LifetimeTotals:
        """Initialize the totals from one version per order, such as a snapshot. No-op if they already exist."""
        txn = self.store.open()
        if txn.number == 0:
            contributions = _compute_contributions(order_versions)
            totals = _sum_by_customer(
                contributions.filter("NOT _is_deleted").selectExpr("*", "1 AS orders")
            )
            run_concurrently(
                self.store.spark,
                lambda: _orders_table(txn).create(contributions),
                lambda: _totals_table(txn).upsert(totals),
            )
            txn.declare("corrections", totals.selectExpr("0L AS batch_id", "*").schema)
            txn.commit()
        return self

    def follow(self, feed: DataFrame) -> LifetimeTotals:
        process_available(feed, self.store.root / "checkpoint", self.apply)
        return self

    def apply(self, batch: Batch) -> None:
        """Atomically update the totals of the customers affected by a batch of feed rows."""
        txn = self.store.open()
        if not batch.claim(txn):
            return
        orders = _orders_table(txn)
        totals = _totals_table(txn)
        changes = latest(
            _compute_contributions(
                get_table_versions(batch.rows, self._publication, "orders")
            ),
            "order_id",
        )
        with temporary_folder(self.store.spark) as folder:
            incoming = materialize(changes, folder)
            deltas = _compute_deltas(orders.matching(incoming), incoming)
            deltas = deltas.selectExpr(f"{txn.number + 1}L AS batch_id", "*")
            corrections = txn.append("corrections", deltas).drop("batch_id")
            orders.add(incoming)
        totals.upsert(
            _sum_by_customer(totals.rows(corrections).unionByName(corrections)),
            delete_if="orders = 0",
        )
        txn.commit()

    def totals(self) -> DataFrame:
        """Return one row per customer with at least one qualifying order."""
        totals = (
            _totals_table(self.store.open())
            .rows()
            .withColumnRenamed("cents", "lifetime_value_cents")
        )
        return totals.withColumn(
            "avg_order_value_cents", int_div_or_zero("lifetime_value_cents", "orders")
        )

    def corrections(self) -> DataFrame:
        """Return the signed deltas of `orders` and `cents` per batch and customer, for downstream consumers."""
        return self.store.open().read("corrections")


def _orders_table(txn: StoreTransaction) -> UpsertTable:
    return UpsertTable(txn, "orders", "order_id")


def _totals_table(txn: StoreTransaction) -> UpsertTable:
    return UpsertTable(txn, "totals", "customer_id")


def _compute_contributions(order_versions: DataFrame) -> DataFrame:
    """Return each version's contribution to its customer's totals. Cancelled orders are treated as deleted."""
    return order_versions.selectExpr(
        "order_id",
        "customer_id",
        "order_total_cents AS cents",
        "_version",
        f"_is_deleted OR NOT ({IS_SALE}) AS _is_deleted",
    )


def _compute_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the net change in order count and value per customer.

    A duplicate or stale change leaves an order's latest version unchanged, so its retraction and addition cancel out.
    """
    previous = existing.selectExpr("*", "true AS known")
    contribution = "IF(_is_deleted, NULL, struct(customer_id, bigint(cents) AS cents))"
    transitions = (
        previous.unionByName(incoming.selectExpr("*", "false AS known"))
        .groupBy("order_id")
        .agg(
            expr(f"max_by({contribution}, _version) FILTER (WHERE known) AS old"),
            expr(f"max_by({contribution}, _version) AS new"),
        )
    )
    deltas = transitions.selectExpr(
        "stack(2, old.customer_id, -1, -old.cents, new.customer_id, 1, new.cents) AS (customer_id, orders, cents)"
    )
    return _sum_by_customer(deltas.filter("customer_id IS NOT NULL")).filter(
        "orders <> 0 OR cents <> 0"
    )


def _sum_by_customer(df: DataFrame) -> DataFrame:
    return df.groupBy("customer_id").agg(
        expr("sum(orders) AS orders"), expr("sum(cents) AS cents")
    )
