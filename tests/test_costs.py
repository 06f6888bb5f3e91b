"""Tests for how job I/O scales with table size. They measure file I/O, so nothing else may run concurrently."""

from pathlib import Path
from random import Random

import pytest

from lakemirror.jobs.catalog import all_jobs
from lakemirror.operators.changes import get_table_versions
from lakemirror.shop import CUSTOMERS, SHOP
from lakemirror.sources.source import Source
from lakemirror.streaming import ranged
from lakemirror.streaming.batches import Batch
from lakemirror.streaming.current import CurrentTable
from lakemirror.streaming.enriched import EnrichedOrders
from lakemirror.streaming.lifetime import LifetimeTotals
from tests.datasets import change, row, write_dataset
from tests.measuring import measure_file_io


@pytest.fixture(scope="module")
def bulky_feed(tmp_path_factory):
    """Write a dataset whose size is dominated by large random feed payloads from an unpublished table."""
    feed = [change(seq, name, "I", 1) for seq, name in enumerate(SHOP.names, 1)]
    blobs = (
        {"source_table": "audit.blobs", "payload": Random(seed).randbytes(40_000).hex()}
        for seed in range(100)
    )
    feed += [change(seq, "orders", "I", 1) | blob for seq, blob in enumerate(blobs, 10)]
    return Path(write_dataset(tmp_path_factory.mktemp("bulky"), change_feed=feed))


@pytest.mark.parametrize(
    "job",
    [
        "orders_enriched",
        "daily_revenue_by_category",
        "check_domain",
        "verify_propagation",
        "top_products_per_category",
        "category_move_impact",
        "gold_tsv_export",
        "point_lookup",
    ],
)
def test_multi_table_job_scans_payloads_once(spark, bulky_feed, job):
    feed_bytes = (bulky_feed / "change_feed.parquet").stat().st_size
    Source(spark, bulky_feed).feed().count()
    bytes_read, _ = measure_file_io(
        spark, lambda: all_jobs()[job](spark, str(bulky_feed)).collect()
    )
    assert 0.9 * feed_bytes < bytes_read < 1.5 * feed_bytes


def merge_customers(root, source):
    table = CurrentTable(root, CUSTOMERS).create(source.snapshot_versions("customers"))
    return lambda batch: (
        table.merge(get_table_versions(batch.rows, SHOP, "customers")),
        table.compact(),
    )


def correct_totals(root, source):
    return LifetimeTotals(root, SHOP).create(source.snapshot_versions("orders")).apply


def enrich_orders(root, source):
    return EnrichedOrders(root, SHOP).create(source.snapshot_only()).apply


@pytest.mark.parametrize("start", [merge_customers, correct_totals, enrich_orders])
def test_small_batch_io_does_not_grow_with_state_size(
    spark, frame, home, tmp_path, monkeypatch, start
):
    monkeypatch.setattr(ranged, "ROWS_PER_FILE", 200)
    names = ("customers", "orders", "order_items", "payments")
    batch = Batch(
        frame([change(seq, name, "U", 5) for seq, name in enumerate(names, 1)])
    )

    def measure_batch_io(num_rows):
        tables = {
            f"shop_{name}": [
                row(name, key, customer_id=key, order_id=key) for key in range(num_rows)
            ]
            for name in names
        }
        apply_batch = start(
            home / str(num_rows),
            Source(spark, write_dataset(tmp_path / str(num_rows), **tables)),
        )
        return measure_file_io(spark, lambda: apply_batch(batch))

    assert measure_batch_io(2000) == pytest.approx(measure_batch_io(200), rel=0.25)
