"""Test that the acceptance checks pass on a healthy warehouse, report accurate metrics and detect injected faults."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakemirror.jobs.expected import with_live_rows_ctes
from lakemirror.jobs.reconciliation.end_to_end import smoke_end_to_end
from lakemirror.jobs.reconciliation.gold_check import (
    live_convergence_probe,
    verify_gold,
)
from lakemirror.jobs.reconciliation.mirror_check import verify_mirror
from lakemirror.storage.store import TableStore
from lakemirror.streaming.batches import Batch
from lakemirror.warehouse import Warehouse
from tests.comparing import INPUT_TABLES, rows_of, run_sql
from tests.datasets import EdgeCaseShop, change


def query_live_rows(data_dir, query):
    return [
        tuple(row.values())
        for row in run_sql(data_dir, with_live_rows_ctes(query)).to_pylist()
    ]


def gold_rows(data_dir):
    """Return the expected gold rows as {view: {key: (amount in cents, compared columns)}}."""
    rows = query_live_rows(
        data_dir,
        "SELECT view_name, view_key, cents, fields FROM gold_rows WHERE state = 'source'",
    )
    return {
        view: {
            key: (cents, fields) for name, key, cents, fields in rows if name == view
        }
        for view, *_ in rows
    }


def copy_inputs_with_probes(warehouse, output_dir):
    """Copy the input tables to `output_dir`, appending the checks' probe writes to the change feed."""
    output_dir.mkdir()
    for name in INPUT_TABLES:
        table = pq.read_table(Path(warehouse.source.data_dir) / f"{name}.parquet")
        if name == "change_feed":
            table = pa.concat_tables(
                [table, warehouse.outbox.read().toArrow().cast(table.schema)]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return output_dir


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return EdgeCaseShop(seed=1).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark, data_dir, tmp_path):
    return Warehouse(spark, data_dir, tmp_path / "work")


def test_gold_check_reports_metrics_before_and_after_probes(
    spark, data_dir, warehouse, tmp_path
):
    report = rows_of(verify_gold(spark, data_dir, warehouse.home.path))
    before = gold_rows(data_dir)
    after = gold_rows(copy_inputs_with_probes(warehouse, tmp_path / "after"))

    def build_expected_row(phase, view, rows):
        changed_count = sum(
            rows.get(key) != before[view].get(key)
            for key in rows.keys() | before[view].keys()
        )
        return (
            phase,
            view,
            len(rows),
            sum(cents for cents, _ in rows.values()),
            changed_count,
            True,
        )

    assert report == sorted(
        build_expected_row(phase, *view)
        for phase, gold in (("before", before), ("after", after))
        for view in gold.items()
    )
    sales_sql = (
        "live_orders SEMI JOIN live_items USING (order_id) WHERE status <> 'cancelled'"
    )
    [(cancelled_order_id,)] = query_live_rows(
        data_dir, f"SELECT max(order_id) FROM {sales_sql}"
    )
    self_join_sql = "live_items a JOIN live_items b ON a.order_id = b.order_id AND a.row_key <> b.row_key"
    [(deleted_item_key,)] = query_live_rows(
        data_dir, f"SELECT max(a.row_key) FROM {self_join_sql}"
    )
    probe_writes = rows_of(
        warehouse.outbox.read(), "op", "source_table", "row_key", "txn_id"
    )
    assert [write[:3] for write in probe_writes if write[0] != "I"] == [
        ("D", "public.order_items", deleted_item_key),
        ("U", "public.customers", 2),
        ("U", "public.orders", cancelled_order_id),
    ]
    assert (
        len(probe_writes) == 6
        and len({txn_id for op, *_, txn_id in probe_writes if op == "I"}) == 1
    )


def test_smoke_run_passes_and_reports_stage_metrics(
    spark, data_dir, warehouse, tmp_path
):
    report = rows_of(
        smoke_end_to_end(spark, data_dir, warehouse.home.path), "* EXCEPT (elapsed_ms)"
    )

    def get_gold_totals(data_dir):
        gold = gold_rows(data_dir)
        return sum(map(len, gold.values())), sum(
            cents for cents, _ in gold["daily_revenue_by_category"].values()
        )

    [(live_row_count,)] = query_live_rows(data_dir, "SELECT count(*) FROM live")
    assert report == [
        (1, "mirror_stream", True, live_row_count, None),
        (2, "gold_redeploy", True, *get_gold_totals(data_dir)),
        (3, "verify_mirror", True, live_row_count, None),
        (
            4,
            "verify_gold",
            True,
            *get_gold_totals(copy_inputs_with_probes(warehouse, tmp_path / "after")),
        ),
    ]


def test_row_count_mismatch_stops_checks_before_probes(
    spark, data_dir, warehouse, frame
):
    warehouse.sync()
    warehouse.mirror.sync(Batch(frame([change(1, "payments", "I", -1)])))
    checks = rows_of(
        verify_mirror(spark, data_dir, warehouse.home.path),
        "passed",
        "check_name",
        "table_name",
    )
    assert len(checks) == 6 and [check for check in checks if not check[0]] == [
        (False, "count", "payments")
    ]
    stages_df = smoke_end_to_end(spark, data_dir, warehouse.home.path)
    assert rows_of(stages_df, "stage_no", "passed") == [
        (1, True),
        (2, True),
        (3, False),
    ]
    assert warehouse.outbox.is_empty()


def test_probe_category_name_is_unaffected_by_earlier_writes(
    spark, data_dir, warehouse, frame
):
    warehouse.outbox.deliver(frame([change(10**9, "payments", "D", -1)]))
    verify_mirror(spark, data_dir, warehouse.home.path)
    assert (
        warehouse.mirror.read()
        .live("categories")
        .filter("name = 'mirror-probe'")
        .count()
        == 1
    )


def test_value_mismatch_fails_gold_check_and_is_recorded_by_side(
    spark, data_dir, warehouse, frame
):
    warehouse.sync()
    warehouse.mirror.sync(Batch(frame([change(1, "customers", "I", -1)])))
    failed_df = verify_gold(spark, data_dir, warehouse.home.path).filter("NOT matches")
    assert rows_of(failed_df, "phase", "view_name") == [
        ("after", "customer_ltv"),
        ("before", "customer_ltv"),
    ]
    mismatches_df = (
        TableStore(warehouse.home / "mismatches" / "customer_ltv").open().read("before")
    )
    assert rows_of(mismatches_df, "customer_id", "side") == [(-1, "mirror")]


def test_running_streams_propagate_write_to_gold(spark, data_dir, warehouse, tmp_path):
    report = rows_of(
        live_convergence_probe(spark, data_dir, warehouse.home.path),
        "view_name",
        "gold_rows",
        "matches",
    )
    after = gold_rows(copy_inputs_with_probes(warehouse, tmp_path / "after"))
    assert report == sorted((view, len(rows), True) for view, rows in after.items())
    assert not spark.streams.active
