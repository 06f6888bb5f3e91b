from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from lakemirror.operators.changes import get_table_versions
from lakemirror.operators.evolution import blanks_column
from lakemirror.shop import SHOP, SNAPSHOT_LSN
from lakemirror.sources import feed as feed_files
from lakemirror.sources.feed import replay_feed
from lakemirror.sources.outbox import Outbox
from lakemirror.sources.schemas import SchemaMismatchError
from lakemirror.streaming import ranged
from lakemirror.streaming.batches import Batch, process_available
from lakemirror.streaming.events import MirrorPaused
from lakemirror.streaming.mirror import Mirror
from lakemirror.warehouse import Warehouse
from tests.comparing import rows_of
from tests.datasets import change, row, write_dataset, write_table


@pytest.fixture
def mirror(home):
    return Mirror(home / "mirror", SHOP).create()


@pytest.fixture
def inbox(home):
    return Outbox(home / "inbox")


def numbers(state, table_name):
    return [
        offset
        for (offset,) in rows_of(
            state.versions(table_name), f"_version - {SNAPSHOT_LSN}"
        )
    ]


def test_crash_between_write_and_commit_causes_no_data_loss_or_duplicates(
    mirror, inbox, frame
):
    inbox.deliver(
        frame([change(offset, "orders", "I", offset) for offset in range(1, 1001)])
    )
    mirror.follow(inbox.stream())
    inbox.deliver(
        frame([change(offset, "orders", "I", offset) for offset in range(900, 2001)])
    )

    def crash_before_commit(batch):
        mirror.prepare(batch)
        raise ConnectionError("lost")

    with pytest.raises(ConnectionError):
        process_available(inbox.stream(), mirror.checkpoint(), crash_before_commit)
    assert numbers(mirror.read(), "orders") == list(range(1, 1001))
    assert numbers(mirror.follow(inbox.stream()), "orders") == list(range(1, 2001))
    assert rows_of(mirror.batch_log(), "rows_in_batch") == [(1000,), (1000,)]


def test_replaying_committed_batch_is_idempotent(mirror, inbox, frame):
    inbox.deliver(frame([change(1, "orders", "I", 1), change(2, "orders", "X", 1)]))

    def crash_after_commit(batch):
        mirror.sync(batch)
        raise ConnectionError("lost")

    with pytest.raises(ConnectionError):
        process_available(inbox.stream(), mirror.checkpoint(), crash_after_commit)
    committed_edition = mirror.read().edition.number
    state = mirror.follow(inbox.stream())
    assert state.edition.number == committed_edition
    assert rows_of(state.change_counts(), "inserts") == [(1,)]
    assert rows_of(state.quarantine(), "reason", "deliveries") == [("unknown_op", 1)]


def test_sync_stores_late_changes_and_drops_duplicates(mirror, frame):
    early_change = change(9, "orders", "U", 1, status="new")
    late_change = change(3, "orders", "U", 1)
    invalid_change = change(5, "orders", "U", None)
    mirror.sync(Batch(frame([early_change, early_change, invalid_change])))
    state = mirror.sync(Batch(frame([late_change, early_change, invalid_change])))
    assert numbers(state, "orders") == [3, 9]
    assert rows_of(state.live("orders"), "status") == [("new",)]
    assert rows_of(state.quarantine(), "payload", "deliveries") == [
        (invalid_change["payload"], 2)
    ]


def test_very_late_change_scans_only_matching_history_files(home, frame, monkeypatch):
    monkeypatch.setattr(ranged, "ROWS_PER_FILE", 100)
    history_df = frame(
        [change(offset, "products", "U", -offset % 7) for offset in range(1, 1001)]
    )
    mirror = Mirror(home, SHOP.only("products"))
    mirror.load(lambda name: get_table_versions(history_df, SHOP, name))
    state = mirror.rename_column("products", "description", "summary")
    unseen_df = state.unseen(
        frame([change(offset, "products", "U", 1) for offset in (3, 1000, 1001)])
    )
    assert len(unseen_df.inputFiles()) == 2
    assert rows_of(unseen_df, "lsn") == [(SNAPSHOT_LSN + 1001,)]


def test_compaction_retains_tombstone_that_supersedes_late_change(mirror, frame):
    feed = [change(1, "orders", "I", 1), change(5, "orders", "D", 1)]
    feed += [change(6, "orders", "I", 2), change(7, "orders", "U", 2)]
    initial_state = mirror.sync(Batch(frame(feed)))
    compacted_state = mirror.compact()
    assert numbers(compacted_state, "orders") == [5, 7]
    assert rows_of(compacted_state.live("orders")) == rows_of(
        initial_state.live("orders")
    )
    final_state = mirror.sync(Batch(frame([*feed, change(3, "orders", "U", 1)])))
    assert numbers(final_state, "orders") == [3, 5, 7]
    assert rows_of(final_state.live("orders"), "order_id") == [(2,)]


def test_new_columns_are_added_with_inferred_types_and_logged(mirror, frame):
    mirror.sync(
        Batch(
            frame(
                [
                    change(1, "customers", "I", 1),
                    change(2, "customers", "I", 2, tier=None),
                ]
            )
        )
    )
    assert "tier" not in mirror.read().versions("customers").columns
    invalid_fields = {"Email": "differs by case", "not plain": 1, "_version": 1}
    evolved_feed = [
        change(
            3, "customers", "I", 3, tier="gold", score=1, member=True, **invalid_fields
        ),
        change(4, "customers", "I", 4, score=2),
        change(5, "customers", "I", 5, score=0.5),
        change(6, "customers", "I", 6),
        change(7, "customers", "I", None, from_a_rejected_change=1),
    ]
    mirror.sync(Batch(frame(evolved_feed)))
    state = mirror.sync(Batch(frame([change(8, "customers", "U", 2, tier="plus")])))
    assert rows_of(
        state.live("customers"), "customer_id", "tier", "score", "member"
    ) == [
        (1, None, None, None),
        (2, "plus", None, None),
        (3, "gold", 1.0, True),
        (4, None, 2.0, None),
        (5, None, 0.5, None),
        (6, None, None, None),
    ]
    assert rows_of(mirror.schema_log(), "column_name", "delta") == [
        ("Email", "overflow"),
        ("_version", "overflow"),
        ("member", "added"),
        ("not plain", "overflow"),
        ("score", "added"),
        ("tier", "added"),
        ("tier", "overflow"),
    ]


def test_column_rename_pauses_migrates_and_resumes_without_data_loss(
    home, inbox, frame
):
    mirror = Mirror(home / "mirror", SHOP, pause_when=blanks_column).create()
    feed = [
        change(1, "products", "I", 1, description="kept"),
        change(2, "products", "I", 2, description=None),
        change(3, "products", "I", 3, description=..., summary="renamed"),
        change(4, "products", "I", 4, description="straggler"),
    ]
    inbox.deliver(frame(feed))
    with pytest.raises(MirrorPaused):
        mirror.follow(inbox.stream())
    assert numbers(mirror.read(), "products") == [1, 2]
    migrated_edition = mirror.rename_column(
        "products", "description", "summary"
    ).edition.number
    assert (
        mirror.rename_column("products", "description", "summary").edition.number
        == migrated_edition
    )
    products_df = mirror.follow(inbox.stream()).versions("products")
    assert "description" not in products_df.columns
    assert rows_of(products_df, "product_id", "summary") == [
        (1, "kept"),
        (2, None),
        (3, "renamed"),
        (4, "straggler"),
    ]
    assert rows_of(mirror.schema_log(), "column_name", "delta") == [
        ("summary", "renamed")
    ]


def test_blanked_values_are_counted_and_become_null_after_rename(mirror, frame):
    feed = [
        change(1, "products", "I", 1, description=""),
        change(2, "products", "I", 2, description=...),
    ]
    state = mirror.sync(Batch(frame([*feed, change(3, "products", "D", 3)])))
    assert rows_of(state.change_counts(), "inserts", "deletes", "blanked") == [
        (2, 1, 1)
    ]
    renamed_df = mirror.rename_column("products", "description", "summary").live(
        "products"
    )
    assert rows_of(renamed_df, "product_id", "summary") == [(1, ""), (2, None)]


def test_late_rename_merges_automatically_added_column(mirror, frame):
    feed = [
        change(1, "products", "I", 1, description="old"),
        change(2, "products", "I", 2, description=..., summary="new"),
        change(3, "products", "I", 3, description="overruled", summary=None),
    ]
    mirror.sync(Batch(frame(feed)))
    df = mirror.rename_column("products", "description", "summary").live("products")
    assert "description" not in df.columns
    assert rows_of(df, "summary", "_carried") == [
        (None, ["summary"]),
        ("new", ["summary"]),
        ("old", ["summary"]),
    ]


def test_quarantined_changes_are_recovered_after_required_column_rename(mirror, frame):
    renamed = change(2, "customers", "I", 2, country=..., region="XA")
    mirror.sync(
        Batch(
            frame(
                [
                    change(1, "customers", "I", 1, country="DE"),
                    renamed,
                    change(3, "customers", "X", 3),
                ]
            )
        )
    )
    mirror.rename_column("customers", "country", "region")
    state = mirror.retry_quarantined()
    assert rows_of(state.live("customers"), "customer_id", "region") == [
        (1, "DE"),
        (2, "XA"),
    ]
    assert rows_of(state.quarantine(), "reason") == [("unknown_op",)]


def test_restart_is_idempotent_and_resync_keeps_gold_readable(spark, frame, tmp_path):
    data_dir = write_dataset(
        tmp_path / "data",
        shop_customers=[row("customers", 1)],
        change_feed=[change(1, "orders", "I", 7)],
    )
    warehouse = Warehouse(spark, data_dir, tmp_path / "work")
    initial_state = warehouse.sync()
    assert (
        Warehouse(spark, data_dir, tmp_path / "work").sync().edition.number
        == initial_state.edition.number
    )
    warehouse.deploy_gold()
    gold_tables = warehouse.gold.store.open().tables
    warehouse.mirror.sync(Batch(frame([change(99, "orders", "D", 7)])))
    warehouse.resync()
    assert numbers(warehouse.sync(), "orders") == [1]
    assert warehouse.gold.store.open().tables == gold_tables
    assert rows_of(warehouse.gold.read("customer_ltv"), "customer_id", "orders") == [
        (1, 1)
    ]


def test_schema_mismatch_aborts_snapshot_load(spark, tmp_path):
    warehouse = Warehouse(spark, write_dataset(tmp_path))
    write_table(
        tmp_path / "shop_categories.parquet", [], "category_id string, name string"
    )
    with pytest.raises(
        SchemaMismatchError,
        match="category_id should be bigint but is string; created_at .* missing",
    ):
        warehouse.sync()
    assert not warehouse.mirror.exists()


def test_null_in_required_column_aborts_snapshot_load(spark, tmp_path):
    warehouse = Warehouse(
        spark, write_dataset(tmp_path, shop_orders=[row("orders", 1, status=None)])
    )
    with pytest.raises(PySparkException, match="a required column of orders is null"):
        warehouse.sync()
    assert not warehouse.mirror.exists()


@pytest.mark.parametrize(("max_bytes", "sizes"), [(2**30, [2, 2]), (1, [1, 1, 1, 1])])
def test_feed_directory_is_replayed_in_place_in_bounded_batches(
    mirror, home, monkeypatch, max_bytes, sizes
):
    monkeypatch.setattr(feed_files, "MAX_BATCH_BYTES", max_bytes)
    for offset in range(1, 5):
        write_table(
            Path(home.path) / "feed" / f"{offset}.parquet",
            [change(offset, "orders", "I", offset)],
        )
    mirror.follow(replay_feed(home / "feed", home / "copy", batches=2))
    assert not (home / "copy").exists()
    assert rows_of(mirror.batch_log(), "rows_in_batch") == [(size,) for size in sizes]
