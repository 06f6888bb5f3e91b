"""Tests that compare each job with its reference SQL on the sample shop, edge-case and empty datasets.

Approximate results and nondeterministic columns are checked against invariants instead of exact values.
"""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from lakemirror.jobs.catalog import all_jobs
from lakemirror.jobs.expected import with_live_rows_ctes
from lakemirror.shop import SHOP
from tests.comparing import run_sql
from tests.datasets import EdgeCaseShop, write_dataset

JOBS = all_jobs()

pytestmark = pytest.mark.parametrize("dataset", ["shop", "awkward", "empty"])


def parametrize_jobs(*names):
    return pytest.mark.parametrize("job", names)


@pytest.fixture(scope="module")
def data_dirs(spark, shop_dir, tmp_path_factory):
    return {
        "shop": shop_dir,
        "awkward": EdgeCaseShop(seed=1).write(tmp_path_factory.mktemp("awkward")),
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def runs(request, spark, data_dirs):
    """Run each (job, dataset) pair needed by the selected tests once and yield the futures.

    Jobs this small spend most of their time waiting, so several run concurrently.
    """
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    required_runs = dict.fromkeys(
        (params["job"], params["dataset"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(6)
    yield {
        (job, dataset): pool.submit(
            lambda job_fn, path: job_fn(spark, path).toArrow(),
            JOBS[job],
            data_dirs[dataset],
        )
        for job, dataset in required_runs
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(runs, job, dataset):
    return runs[job, dataset].result()


@pytest.fixture
def ask(data_dirs, dataset):
    """Return a function that runs a DuckDB query with the live-row CTEs and returns the rows as tuples."""
    return lambda query: [
        tuple(row.values())
        for row in run_sql(data_dirs[dataset], with_live_rows_ctes(query)).to_pylist()
    ]


@parametrize_jobs("changes_to_versions", "snapshot_load")
def test_stored_rows_have_sync_timestamp(result):
    assert all(
        row["synced_at"] is not None
        for row in result.to_pylist()
        if row.get("row_count") != 0
    )


@parametrize_jobs("cancel_stale_orders", "delete_last_items")
def test_written_versions_are_unique_and_exceed_max_feed_lsn(result, ask):
    [(max_lsn,)] = ask("SELECT coalesce(max(lsn), 0) FROM change_feed")
    versions = result["version"].to_pylist()
    assert len(set(versions)) == len(versions)
    assert all(version > max_lsn for version in versions)


@parametrize_jobs("gold_last_good")
def test_exception_is_recorded_if_and_only_if_refresh_failed(result):
    assert all(
        row["succeeded"] == (row["exception"] == "") for row in result.to_pylist()
    )


@parametrize_jobs("gold_redeploy")
def test_next_refresh_is_within_ten_seconds_of_last_success(result):
    for row in result.to_pylist():
        assert (
            timedelta(0)
            < row["next_refresh_time"] - row["last_success_time"]
            <= timedelta(seconds=10)
        )


@parametrize_jobs("micro_batch_sync")
def test_feed_is_synced_in_multiple_batches(result):
    batch_counts = result["batches"].to_pylist()
    assert not batch_counts or 1 <= min(batch_counts) and max(batch_counts) > 1


@parametrize_jobs("stage_batches")
def test_small_batches_are_staged_as_one_file(result):
    assert set(result["files"].to_pylist()) <= {1}


@parametrize_jobs("schema_delta_audit")
def test_delta_info_json_matches_row_values(result):
    for row in result.to_pylist():
        assert json.loads(row["delta_info"]).items() <= row.items()


@parametrize_jobs("changed_keys_estimate")
def test_distinct_key_estimates_are_within_tolerance(result, ask):
    changes = ask("SELECT table_name, commit_ts::DATE AS day, row_key FROM accepted")
    for row in result.to_pylist():
        keys = [
            (day, key)
            for table, day, key in changes
            if table == row["table_name"] and day <= row["day"]
        ]
        daily_count = len({key for day, key in keys if day == row["day"]})
        cumulative_count = len({key for _, key in keys})
        assert row["keys_estimate"] == pytest.approx(daily_count, rel=0.05, abs=2)
        assert row["keys_to_date_estimate"] == pytest.approx(
            cumulative_count, rel=0.05, abs=2
        )


@parametrize_jobs("sync_lag_percentiles")
def test_lag_percentiles_are_within_rank_error_tolerance(result, ask):
    groups = ask(
        "SELECT table_name, commit_ts::DATE AS day, list(lag_ms ORDER BY lag_ms) FROM synced WHERE applied GROUP BY ALL"
    )
    lags_by_group = {(table, day): lags for table, day, lags in groups}
    for row in result.to_pylist():
        lags = lags_by_group[row["table_name"], row["day"]]
        for column, quantile in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            ranks = [
                rank for rank, lag in enumerate(lags, start=1) if lag == row[column]
            ]
            assert (
                min(abs(rank - quantile * len(lags)) for rank in ranks)
                <= 0.005 * len(lags) + 1
            )


@parametrize_jobs("batch_duration_model")
def test_duration_model_holdout_error_is_comparable_to_linear_baseline(result, ask):
    training_rows = ask(
        """SELECT rows_in_batch, floor((epoch_us(end_time) - epoch_us(start_time)) / 1000) AS ms
        FROM finished_batches WHERE start_time < '2026-04-01'"""
    )
    if not training_rows:
        assert result["predicted_ms"].null_count == result.num_rows
        return
    sizes, actual, predicted = (
        result[name].to_numpy()
        for name in ("rows_in_batch", "actual_ms", "predicted_ms")
    )
    baseline = np.polyval(np.polyfit(*zip(*training_rows, strict=True), deg=1), sizes)
    assert np.abs(predicted - actual).mean() <= 1.1 * np.abs(baseline - actual).mean()


@parametrize_jobs("snapshot_key_ranges")
def test_key_ranges_cover_each_table_evenly(result, ask):
    for name in SHOP.names:
        keys = [key for (key,) in ask(f"SELECT {SHOP[name].key} FROM shop_{name}")]
        ranges = [
            row
            for row in result.sort_by("range_no").to_pylist()
            if row["table_name"] == name
        ]
        assert [row["range_no"] for row in ranges] == list(
            range(1, min(16, len(keys)) + 1)
        )
        assert sum(row["row_count"] for row in ranges) == len(keys)
        assert all(
            lower["high_key"] < upper["low_key"] for lower, upper in pairwise(ranges)
        )
        for row in ranges:
            range_keys = [
                key for key in keys if row["low_key"] <= key <= row["high_key"]
            ]
            assert (row["low_key"], row["high_key"], row["row_count"]) == (
                min(range_keys),
                max(range_keys),
                len(range_keys),
            )
            assert row["table_rows"] == len(keys)
            assert abs(len(range_keys) - len(keys) / 16) <= 0.01 * len(keys) + 1


@parametrize_jobs("mirror_schema")
def test_mirror_schema_profiles_declared_and_added_columns(result, ask):
    columns = {
        (row["table_name"], row["column_name"]): row for row in result.to_pylist()
    }
    positions = ask("SELECT table_name, column_name, position FROM source_columns")
    declared_positions = {
        (table, name): position + 1 for table, name, position in positions
    }
    assert {
        name: row["position"] for name, row in columns.items() if not row["added_later"]
    } == declared_positions
    [(*expected_counts, has_weights)] = ask(
        """SELECT count(*), count(*) - count(description) AS nulls, count(*) FILTER (description = '') AS blanks,
            count(*) FILTER (NOT json_exists(doc, '$.description')) AS left_out, count(doc ->> 'weight_grams') > 0
        FROM live_products"""
    )
    profile = columns["products", "description"]
    assert [
        profile[name]
        for name in ("live_rows", "null_rows", "blank_rows", "left_out_rows")
    ] == expected_counts
    assert (("products", "weight_grams") in columns) == has_weights


@parametrize_jobs("warehouse_status")
def test_warehouse_status_reconciles_with_feed(result, ask):
    def get_section(name):
        return {
            row["subject"]: row["amount"]
            for row in result.to_pylist()
            if row["section"] == name
        }

    rejected_sql = """SELECT table_name || '/' || reason, count(*) FROM judged
        WHERE lsn > 1e14 AND reason IS NOT NULL GROUP BY 1"""
    assert get_section("backlog") == {}
    assert get_section("table") == dict(
        ask("SELECT table_name, count(*) FROM accepted GROUP BY 1")
    )
    assert sum(get_section("batch").values()) == sum(get_section("table").values())
    assert get_section("quarantine") == dict(ask(rejected_sql))
    assert list(get_section("refresh").values()) == [0, 0, 0]
