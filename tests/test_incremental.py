"""Tests for incrementally maintained results. Each `follow` call simulates a restart with a new instance and stream."""

import pytest

from lakemirror.operators.changes import (
    get_valid_changes,
    snapshot_versions,
    to_versions,
)
from lakemirror.plans.views import ORDERS_ENRICHED
from lakemirror.shop import CUSTOMERS, ORDERS, SHOP
from lakemirror.sources.outbox import Outbox
from lakemirror.sources.source import Source
from lakemirror.storage import store
from lakemirror.storage.store import TableStore
from lakemirror.streaming import ranged, rates, upserts
from lakemirror.streaming.batches import Batch
from lakemirror.streaming.current import CurrentTable
from lakemirror.streaming.enriched import EnrichedOrders
from lakemirror.streaming.lifetime import LifetimeTotals
from lakemirror.streaming.state import follow_latest_state
from tests.comparing import rows_of
from tests.datasets import change, row, write_dataset


@pytest.fixture
def arrive(home, frame):
    """Return a function that delivers changes and returns a stream of all changes delivered so far."""
    inbox = Outbox(home / "inbox")

    def deliver_changes(*changes):
        inbox.deliver(frame(changes))
        return inbox.stream()

    return deliver_changes


def test_state_persists_across_restart_and_emits_only_keys_in_batch(home, arrive):
    follow_latest_state(
        arrive(change(5, "payments", "D", 1), change(6, "payments", "I", 2)),
        SHOP,
        "payments",
        home / "state",
    )
    state_df = follow_latest_state(
        arrive(change(2, "payments", "I", 1)), SHOP, "payments", home / "state"
    )
    assert rows_of(state_df, "payment_id", "_is_deleted") == [(1, True), (2, False)]
    emitted_df = TableStore(home / "state").open().read("payments")
    assert rows_of(emitted_df, "payment_id", "_is_deleted") == [
        (1, True),
        (1, True),
        (2, False),
    ]


def test_corrections_retract_previous_order_contribution(home, frame, arrive):
    orders = [
        row("orders", key, customer_id=key, order_total_cents=100 * key)
        for key in (1, 2, 3)
    ]
    snapshot_df = snapshot_versions(frame(orders, ORDERS.schema), ORDERS)

    def run_stream(*changes):
        return (
            LifetimeTotals(home / "totals", SHOP)
            .create(snapshot_df)
            .follow(arrive(*changes))
        )

    reassignment = change(5, "orders", "U", 1, customer_id=2, order_total_cents=101)
    run_stream(reassignment)
    totals = run_stream(
        reassignment,
        change(4, "orders", "D", 1),
        change(6, "orders", "U", 2, customer_id=2, status="cancelled"),
    )
    assert rows_of(totals.totals()) == [(2, 1, 101, 101), (3, 1, 300, 300)]
    assert rows_of(totals.corrections()) == [
        (2, 1, -1, -100),
        (2, 2, 1, 101),
        (3, 2, -1, -200),
    ]
    assert totals.store.open().read("totals").filter("customer_id = 3").count() == 1


def test_change_to_any_join_input_rewrites_only_affected_orders(
    spark, tmp_path, home, arrive
):
    data_dir = write_dataset(
        tmp_path / "data",
        shop_customers=[row("customers", key, country="DE") for key in (1, 2)],
        shop_orders=[
            row("orders", 1, customer_id=1),
            *(row("orders", key, customer_id=2) for key in (2, 3, 4, 5)),
        ],
        shop_order_items=[row("order_items", 1, order_id=2)],
    )

    def run_stream(*changes):
        orders = EnrichedOrders(home / "orders", SHOP).create(
            Source(spark, data_dir).snapshot_only()
        )
        return orders.follow(arrive(*changes))

    run_stream(
        change(1, "customers", "U", 1, country="XA"),
        change(2, "payments", "I", 1, order_id=9, status="succeeded"),
    )
    orders = run_stream(
        change(3, "order_items", "U", 1, order_id=3),
        change(4, "orders", "I", 9),
        change(5, "orders", "D", 4),
    )
    assert rows_of(
        orders.rows(), "order_id", "customer_country", "item_count", "paid_cents"
    ) == [
        (1, "XA", 0, 0),
        (2, "DE", 0, 0),
        (3, "DE", 1, 0),
        (5, "DE", 0, 0),
        (9, "XA", 0, 1),
    ]
    assert (
        orders.store.open().read(ORDERS_ENRICHED.name).filter("order_id = 5").count()
        == 1
    )


def test_duplicate_counts_as_redelivery_after_restart_and_compaction(
    home, arrive, monkeypatch
):
    monkeypatch.setattr(store, "MAX_APPENDS", 2)
    monkeypatch.setattr(ranged, "MAX_APPENDS", 1)
    valid = change(1, "orders", "I", 1)
    invalid = change(2, "orders", "U", None)
    for feed in (
        [valid, valid, invalid],
        [invalid, change(3, "orders", "D", 1)],
        [valid],
    ):
        change_rates = rates.ChangeRates(home / "rates", SHOP).follow(arrive(*feed))
    assert rows_of(
        change_rates.rates(),
        "inserts",
        "updates",
        "deletes",
        "rejected",
        "redeliveries",
    ) == [(1, 0, 1, 1, 3)]


def test_replayed_batch_is_not_counted_twice(home, frame):
    change_rates = rates.ChangeRates(home, SHOP)
    batch = Batch(frame([change(1, "orders", "I", 1)]), position="stream-0")
    change_rates.apply(batch)
    change_rates.apply(batch)
    assert rows_of(change_rates.rates(), "inserts", "redeliveries") == [(1, 0)]


def test_merge_retains_tombstones_and_rewrites_only_affected_key_ranges(
    home, frame, monkeypatch
):
    monkeypatch.setattr(ranged, "ROWS_PER_FILE", 10)
    snapshot_df = snapshot_versions(
        frame([row("customers", key) for key in range(40)], CUSTOMERS.schema), CUSTOMERS
    )
    table = CurrentTable(home, CUSTOMERS).create(snapshot_df)
    files_before = set(table.rows().inputFiles())
    for feed in ([change(9, "customers", "D", 7)], [change(2, "customers", "U", 7)]):
        table.merge(to_versions(get_valid_changes(frame(feed), SHOP), CUSTOMERS))
    assert rows_of(table.rows(), "customer_id") == [
        (key,) for key in range(40) if key != 7
    ]
    compacted_df = table.compact()
    assert rows_of(compacted_df) == rows_of(table.rows())
    assert (
        len(files_before) == 4
        and len(files_before - set(compacted_df.inputFiles())) == 1
    )


def test_upsert_table_compacts_appends_without_losing_rows(spark, home, monkeypatch):
    monkeypatch.setattr(ranged, "MAX_APPENDS", 2)
    transaction = TableStore(home).open()
    table = upserts.UpsertTable(transaction, "numbers", "id")
    for step in range(4):
        table.upsert(
            spark.range(step, 5).selectExpr("id", f"{step} AS step"),
            delete_if="id = 1 AND step = 1",
        )
        transaction.commit()
    assert rows_of(table.rows()) == [(0, 0), (2, 2), (3, 3), (4, 3)]
    assert len(transaction.paths("numbers", ["appends"])) == 1
    table.compact()
    assert rows_of(table.read(), "id", "_is_deleted") == [
        (key, key == 1) for key in range(5)
    ]
