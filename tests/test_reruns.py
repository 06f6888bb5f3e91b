"""Tests for the persisted output and rerun behavior of jobs that take a `work_dir`."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from lakemirror.frames import parallel_map
from lakemirror.jobs.catalog import all_jobs
from lakemirror.shop import ORDERS, SHOP
from lakemirror.storage.store import TableStore
from tests.comparing import assert_same_rows, rows_of

JOBS = all_jobs()

IDEMPOTENT_JOBS = (
    "changes_to_versions",
    "column_rename_migration",
    "feed_quarantine",
    "load_staged",
    "merge_current_customers",
    "snapshot_load",
    "stage_batches",
    "stream_change_rates",
    "stream_gold_refresh",
    "stream_ltv_retractions",
)


def test_jobs_are_idempotent(spark, shop_dir, tmp_path):
    def run_twice(job):
        first, second = (
            JOBS[job](spark, shop_dir, tmp_path / job).drop("synced_at").toArrow()
            for _ in range(2)
        )
        assert first.num_rows > 0, job
        assert_same_rows(second, first)

    parallel_map(spark, run_twice, IDEMPOTENT_JOBS)


def test_refresh_without_new_changes_updates_no_rows(spark, shop_dir, home):
    assert not JOBS["gold_refresh"](spark, shop_dir, home.path).isEmpty()
    assert JOBS["gold_refresh"](spark, shop_dir, home.path).isEmpty()


def test_second_compaction_drops_no_versions(spark, shop_dir, home):
    sum_exprs = ("sum(rows_after)", "sum(versions_dropped)")
    [(retained_count, dropped_count)] = rows_of(
        JOBS["compact_versions"](spark, shop_dir, home.path), *sum_exprs
    )
    assert dropped_count > 0
    assert rows_of(
        JOBS["compact_versions"](spark, shop_dir, home.path), *sum_exprs
    ) == [(retained_count, 0)]


def test_routing_follows_configured_mapping(spark, shop_dir, home):
    publication = replace(
        SHOP, tables=(replace(ORDERS, name="old_orders", source="archive.orders"),)
    )
    report = JOBS["publication_routing"](spark, shop_dir, home.path, publication)
    [(source, destination, count)] = rows_of(
        report.filter("routed > 0"), "source_table", "destination_table", "routed"
    )
    assert (source, destination) == ("archive.orders", "old_orders")
    assert (
        rows_of(TableStore(home / "routed").open().read("old_orders"), "source_table")
        == [(source,)] * count
    )


def test_gold_reconciliation_logs_one_result_per_view(spark, shop_dir, home):
    diff_counts = dict(
        rows_of(
            JOBS["reconcile_gold"](spark, shop_dir, home.path)
            .groupBy("view_name")
            .count()
        )
    )
    log = TableStore(home / "reconciliation").log(
        "verdict", "view_name string, verdict string, differing_rows bigint"
    )
    assert rows_of(log.drop("commit_no")) == sorted(
        (view, "MISMATCH", count) for view, count in diff_counts.items()
    )


@pytest.fixture
def shop_without_gold(shop_dir, tmp_path):
    for name in ("change_feed", "sync_batches", "slot_samples", "flow_log"):
        shutil.copy(Path(shop_dir) / f"{name}.parquet", tmp_path)
    return str(tmp_path)


def test_mirror_status_is_reported_without_gold_layer(spark, shop_without_gold):
    sections_df = (
        JOBS["mirror_status"](spark, shop_without_gold).select("section").distinct()
    )
    assert rows_of(sections_df) == [
        ("batch",),
        ("error",),
        ("lag",),
        ("slot",),
        ("table",),
    ]
