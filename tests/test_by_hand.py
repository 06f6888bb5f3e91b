"""Test the reporting and monitoring jobs against hand-computed results on a small synthetic shop dataset."""

from datetime import timedelta

import pytest

from lakemirror.frames import parallel_map
from lakemirror.jobs.catalog import all_jobs
from lakemirror.shop import SNAPSHOT_LSN
from tests.comparing import rows_of
from tests.datasets import START, change, row, write_dataset

SECONDS_PER_DAY = 86_400


def at(seconds):
    return START + timedelta(seconds=seconds)


# Each change's sequence number is also its commit time in seconds. Order 1 is shipped and then cancelled, customers 2
# and 3 change country, and product 2 changes category. The first three changes are synced.
TABLES = {
    "shop_categories": [
        row("categories", 1, name="Tea"),
        row("categories", 2, name="Pots"),
    ],
    "shop_customers": [
        row("customers", key, country=country)
        for key, country in enumerate(["DE", "FR", "ES"], 1)
    ],
    "shop_products": [row("products", 1), row("products", 2)],
    "shop_orders": [
        row("orders", 1, customer_id=1, status="paid", order_total_cents=1000),
        row("orders", 2, customer_id=2, status="pending", order_total_cents=300),
        row("orders", 3, customer_id=1, status="paid", order_total_cents=500),
    ],
    "shop_order_items": [
        row(
            "order_items",
            1,
            order_id=1,
            product_id=1,
            quantity=1,
            unit_price_cents=1000,
        ),
        row(
            "order_items", 2, order_id=2, product_id=1, quantity=3, unit_price_cents=100
        ),
        row(
            "order_items", 3, order_id=3, product_id=2, quantity=2, unit_price_cents=200
        ),
    ],
    "shop_payments": [
        row("payments", 1, order_id=1, amount_cents=1000, status="succeeded"),
        row("payments", 2, order_id=3, amount_cents=500, status="succeeded"),
    ],
    "change_feed": [
        *[change(10, "orders", "U", 1, status="shipped", order_total_cents=1000)] * 2,
        change(20, "orders", "U", 1, status="cancelled", order_total_cents=1000),
        change(30, "customers", "U", 2, country="XA"),
        change(200, "products", "U", 2, category_id=2),
        change(10 * SECONDS_PER_DAY, "customers", "U", 3, country="PT"),
    ],
    "sync_batches": [
        (1, "main", 2, SNAPSHOT_LSN, SNAPSHOT_LSN + 20, at(21), at(24)),
        (2, "main", 1, SNAPSHOT_LSN, SNAPSHOT_LSN + 30, at(118), at(120)),
        (3, "main", 1, SNAPSHOT_LSN, SNAPSHOT_LSN + 200, at(201), None),
        (
            4,
            "idle",
            4,
            SNAPSHOT_LSN,
            SNAPSHOT_LSN,
            at(40 * SECONDS_PER_DAY),
            at(40 * SECONDS_PER_DAY + 5),
        ),
    ],
    "flow_log": [
        (1, at(50), "main", "error", "lost"),
        (2, at(300), "main", "info", "paused"),
    ],
    "slot_samples": [
        (hour, "main", "slot", "shop", size, "reserved", at(3600 * hour))
        for hour, size in enumerate([300_000, 400_000, 1000, 2000, 3000], 1)
    ],
    "view_refreshes": [
        (
            refresh_id,
            "main",
            "gold",
            "customer_ltv",
            at(start),
            at(end),
            row_count,
            error,
        )
        for refresh_id, (start, end, row_count, error) in enumerate(
            [
                (30, 31, 100, ""),
                (40, 41, None, "a"),
                (50, 51, None, "b"),
                (130, 133, 300, ""),
                (140, 141, None, "c"),
            ],
            1,
        )
    ],
}

# Maps each job name to the columns to check and their expected rows.
EXPECTED_RESULTS = {
    "customers_by_value": (
        "customer_id value_rank running_cents",
        [(1, 1, 500), (2, 2, 800), (3, 3, 800)],
    ),
    "top_products_per_category": (
        "category product_id units revenue_cents",
        [("Pots", 2, 2, 400), ("Tea", 1, 3, 300)],
    ),
    "open_orders_by_country": (
        "country status total_cents",
        [("DE", "paid", 500), ("XA", "pending", 300)],
    ),
    "order_balance_audit": (
        "order_id items_gap_cents payment_gap_cents",
        [(1, 0, 1000), (3, 100, 0)],
    ),
    "customer_ltv_as_of": (
        "country lifetime_value_cents",
        [*[("DE", 500)] * 3, ("ES", 0), *[("PT", 0)] * 2, *[("XA", 300)] * 3],
    ),
    "order_status_transitions": (
        "from_status to_status orders",
        [("paid", "shipped", 1), ("shipped", "cancelled", 1)],
    ),
    "incremental_drift": (
        "customer_id naive_cents true_cents drift_cents",
        [(1, 2500, 500, 2000), (2, 300, 300, 0)],
    ),
    "stale_join_drift": ("order_id written_country current_country", [(2, "FR", "XA")]),
    "category_move_impact": (
        "sold_category_id current_category_id revenue_cents",
        [(1, 1, 300), (1, 2, 400)],
    ),
    "replication_lag": ("flow_name lsn_lag", [("idle", None), ("main", 863_970)]),
    "recent_batches": (
        "batch_id duration_ms",
        [(1, 3000), (2, 2000), (3, None), (4, 5000)],
    ),
    "table_change_counts": (
        "table_name updates_count total_count",
        [("customers", 1, 1), ("orders", 2, 2)],
    ),
    "retained_backlog": (
        "backlog_rows oldest_commit_ts slot_size",
        [(0, None, None), (2, at(200), 3000)],
    ),
    "recent_errors": ("log_id message", [(1, "lost")]),
    "refresh_health": (
        "status last_ms retry exception next_refresh_time",
        [("failed", 3000, 1, "c", at(150))],
    ),
    "mirror_status": (
        "section amount",
        [
            *(("batch", row_count) for row_count in (1, 1, 2, 4)),
            ("error", None),
            ("lag", None),
            ("lag", 863_970),
        ]
        + [("refresh", 1), ("slot", 3000), ("table", 1), ("table", 2)],
    ),
    "row_sync_lag": (
        "batch_id lag_ms",
        [(None, None), (None, None), (1, 4000), (1, 14_000), (2, 90_000)],
    ),
    "sync_lag_percentiles": (
        "table_name changes max_ms",
        [("customers", 1, 90_000), ("orders", 2, 14_000)],
    ),
    "convergence_report": (
        "on_time late not_reached max_delay_ms",
        [*[(0, 0, 5, None)] * 2, (2, 1, 2, 103_000)],
    ),
    "silent_outages": (
        "batch_id waiting_since changes silent",
        [(None, at(200), 2, True), (2, at(30), 1, False)],
    ),
    "gold_stale_periods": (
        "first_refresh_id failures stale_ms",
        [(2, 2, 92_000), (5, 1, None)],
    ),
    "slot_growth_alerts": (
        "first_sample_id samples peak_bytes cleared_at",
        [(1, 2, 400_000, at(3 * 3600))],
    ),
    "slot_growth_forecast": (
        "samples round(bytes_per_hour) round(hours_to_limit)",
        [(3, 1000, 1_073_739)],
    ),
    "backlog_drain_rounds": ("round_no transactions changes remaining", [(1, 2, 2, 0)]),
    "batch_duration_model": (
        "batch_id actual_ms round(predicted_ms)",
        [(4, 5000, 5000)],
    ),
    "refresh_cost_model": (
        "round(base_ms) round(ms_per_row) round(rows_at_interval)",
        [(0, 10, 1000)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_dataset(tmp_path_factory.mktemp("by-hand"), **TABLES)
    jobs = all_jobs()
    outputs = parallel_map(
        spark,
        lambda job: rows_of(
            jobs[job](spark, data_dir), *EXPECTED_RESULTS[job][0].split()
        ),
        EXPECTED_RESULTS,
    )
    return dict(zip(EXPECTED_RESULTS, outputs, strict=True))


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_matches_hand_computed_result(results, job):
    assert results[job] == EXPECTED_RESULTS[job][1]
