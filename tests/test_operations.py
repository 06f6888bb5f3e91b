"""Tests for warehouse operations: pausing, resyncing, adding tables and views, and streaming health checks."""

import pytest
from lakemirror.jobs.reconciliation.probes import probe_mirror
from lakemirror.jobs.reconciliation.running_check import (
    await_probes,
    check_running_mirror,
    send_probes,
)
from lakemirror.plans.gold import InvalidViewError
from lakemirror.plans.view_files import load_views
from lakemirror.shop import PAYMENTS, PRODUCTS, SHOP, SNAPSHOT_LSN
from lakemirror.streaming.events import MirrorPaused
from lakemirror.streaming.mirror_state import MirrorState
from lakemirror.warehouse import Warehouse
from tests.comparing import rows_of
from tests.datasets import change, row, write_dataset, write_table


@pytest.fixture
def open_warehouse(spark, tmp_path):
    """Return a factory that reopens the same small warehouse on each call to simulate a restart."""
    tables = {
        f"shop_{name}": [row(name, key) for key in (1, 2)]
        for name in ("orders", "order_items")
    }
    data_dir = write_dataset(
        tmp_path / "data",
        shop_products=[row("products", 1, description="old")],
        **tables,
    )
    (tmp_path / "feed").mkdir()
    return lambda **options: Warehouse(
        spark, data_dir, tmp_path / "work", feed_dir=tmp_path / "feed", **options
    )


@pytest.fixture
def arrive(tmp_path):
    return lambda *changes: write_table(
        tmp_path / "feed" / f"{changes[0]['lsn']}.parquet", changes
    )


def test_status_reports_lag_and_batch_failure_without_treating_pause_as_error(
    open_warehouse, arrive, monkeypatch
):
    def get_section(name):
        return rows_of(
            open_warehouse().status().filter(f"section = '{name}'"), "amount", "detail"
        )

    def raise_disk_full(*_):
        raise OSError("no space left")

    arrive(
        change(7, "orders", "D", 1),
        change(9, "orders", "I", 1) | {"source_table": "unpublished"},
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(MirrorState, "append", raise_disk_full)
        open_warehouse(publication=SHOP.only("orders")).sync()
    open_warehouse().pause()
    with pytest.raises(MirrorPaused):
        open_warehouse().sync()
    assert get_section("lag") == [(9, None)]
    assert open_warehouse().resume().live("orders").count() == 1
    assert (get_section("lag"), get_section("error")) == (
        [(0, None)],
        [(None, "OSError: no space left")],
    )


def test_resync_preserves_column_rename_and_starts_from_new_lsn(
    open_warehouse, arrive, tmp_path
):
    arrive(change(1, "products", "I", 2, description="later", weight=5))
    warehouse = open_warehouse(publication=SHOP.only("products"))
    warehouse.sync()
    warehouse.rename_column("products", "description", "summary")
    products_df = warehouse.resync().live("products")
    assert "description" not in products_df.columns
    assert rows_of(products_df, "summary", "weight") == [("later", 5), ("old", None)]

    renamed_schema = PRODUCTS.renamed("description", "summary").schema
    write_table(
        tmp_path / "data" / "shop_products.parquet",
        [row("products", 3, summary="fresh")],
        renamed_schema,
    )
    write_table(
        tmp_path / "data" / "shop_log_position.parquet",
        [(SNAPSHOT_LSN + 5,)],
        "lsn bigint",
    )
    warehouse.resync()
    arrive(
        change(5, "products", "D", 3),
        change(6, "products", "I", 4, description=..., summary="new"),
    )
    assert rows_of(
        open_warehouse().sync().live("products"), "product_id", "summary"
    ) == [(3, "fresh"), (4, "new")]


def test_add_table_backfills_already_consumed_changes(open_warehouse, arrive):
    arrive(change(1, "payments", "I", 1), change(2, "orders", "U", 1))
    before = open_warehouse(publication=SHOP.only("orders")).sync()
    after = open_warehouse().add_table(PAYMENTS)
    assert not before.has("payments") and after.edition.paths(
        "orders"
    ) == before.edition.paths("orders")
    assert open_warehouse().add_table(PAYMENTS).edition.number == after.edition.number
    arrive(change(3, "payments", "I", 2), change(1, "payments", "I", 1))
    assert rows_of(open_warehouse().sync().versions("payments"), "payment_id") == [
        (1,),
        (2,),
    ]


def test_source_change_is_stored_and_supersedes_probe_with_same_lsn(
    open_warehouse, arrive
):
    warehouse = open_warehouse()
    probe_mirror(warehouse.source, "probe")
    warehouse.sync()
    arrive(
        *[change(1, "customers", "I", 1), change(2, "orders", "U", 1, status="shipped")]
        * 2
    )
    for state in warehouse.sync(), warehouse.resync(), warehouse.source:
        assert rows_of(state.versions("customers"), "customer_id") == [(1,)]
        assert rows_of(state.versions("orders").filter("_version > 0"), "status") == [
            ("cancelled",),
            ("shipped",),
        ]
        assert rows_of(state.live("orders"), "order_id", "status") == [
            (1, "shipped"),
            (2, "x"),
        ]


def test_running_mirror_check_times_out_when_stream_is_stopped(spark, open_warehouse):
    warehouse = open_warehouse(
        publication=SHOP.only("categories", "orders", "order_items")
    )
    columns = ("probe", "row_key", "arrived", "mirror_rows")
    with warehouse.following(0.2):
        running_results = rows_of(check_running_mirror(warehouse), *columns)
    assert running_results == [
        ("delete", 2, True, 1),
        ("insert", 1, True, 1),
        ("update", 1, True, 2),
    ]
    probes = send_probes(warehouse.source)
    assert (
        rows_of(
            await_probes(warehouse.mirror, probes, 1000), "arrived", "waited_ms >= 1000"
        )
        == [(False, True)] * 3
    )
    with warehouse.following(0.2):
        restart_results = rows_of(
            await_probes(warehouse.mirror, probes, 60_000), *columns
        )
    assert restart_results == [
        ("delete", 1, True, 0),
        ("insert", 2, True, 2),
        ("update", 2, True, 2),
    ]
    assert send_probes(warehouse.source).keys() == {"categories"}
    assert not spark.streams.active


def test_view_files_are_validated_and_redeployed_when_edited(open_warehouse, tmp_path):
    def deploy(query):
        (tmp_path / "1_totals.sql").write_text(query)
        warehouse = open_warehouse(
            publication=SHOP.only("orders"), views=load_views(tmp_path)
        )
        warehouse.mirror.create(warehouse.snapshots)
        warehouse.deploy_gold()
        return rows_of(warehouse.gold.read("totals"))

    assert deploy("-- key: n\nSELECT count(*) AS n FROM {orders}") == [(2,)]
    for invalid_sql in (
        "SELECT 1 AS n FROM {orders}",
        "-- key: n\nSELECT n FROM {orders}",
        "-- key: n\nSEL {orders}",
    ):
        with pytest.raises(InvalidViewError):
            deploy(invalid_sql)
    assert deploy("-- key: n\nSELECT sum(order_id) AS n FROM {orders}") == [(3,)]
