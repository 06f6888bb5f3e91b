"""Incremental jobs that process the available feed in batches and resume when rerun with the same `work_dir`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lakemirror.frames import run_concurrently
from lakemirror.functions.times import instant
from lakemirror.plans.gold import REFRESH_INTERVAL_SECONDS
from lakemirror.plans.views import DAILY_REVENUE
from lakemirror.shop import CUSTOMERS, SHOP
from lakemirror.sources.source import Source
from lakemirror.storage.files import resolve_work_folder
from lakemirror.streaming.batches import Batch, process_available
from lakemirror.streaming.current import CurrentTable
from lakemirror.streaming.enriched import EnrichedOrders
from lakemirror.streaming.gold import GoldRefresher
from lakemirror.streaming.lifetime import LifetimeTotals
from lakemirror.streaming.rates import ChangeRates
from lakemirror.streaming.state import follow_latest_state
from lakemirror.warehouse import Warehouse

MERGE_BOUNDARIES = (
    datetime(2026, 3, 15, tzinfo=UTC),
    datetime(2026, 3, 29, tzinfo=UTC),
)


def stream_gold_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    refresh_seconds: float = REFRESH_INTERVAL_SECONDS,
) -> DataFrame:
    """Refresh all three gold tables as batches are synced to the mirror, and return the last published daily revenue.

    Gold is refreshed at most once per `refresh_seconds` and once more at the end, always from a single commit of the
    mirror. A failed refresh is logged and does not stop the stream.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    source = warehouse.source
    mirror, feed = run_concurrently(
        spark,
        lambda: warehouse.mirror.create(source.snapshots()),
        lambda: source.replay(warehouse.home),
    )
    refresher = GoldRefresher(mirror, warehouse.gold, refresh_seconds)

    def sync_and_refresh(batch: Batch) -> None:
        mirror.sync(batch)
        refresher.catch_up_if_due()

    process_available(feed, mirror.checkpoint("replay"), sync_and_refresh)
    refresher.catch_up()
    return warehouse.gold.read(DAILY_REVENUE.name)


def stream_latest_state(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the latest version of every changed payment in streaming state, handling out-of-order changes.

    This is for consumers that need per-key state updates without an initial snapshot. Deleted keys are retained as
    tombstones.
    """
    work_path = resolve_work_folder(spark, work_dir)
    state = follow_latest_state(
        Source(spark, data_dir).replay(work_path),
        SHOP,
        "payments",
        work_path / "payment-state",
    )
    return state.selectExpr(
        "payment_id",
        "_version AS version",
        "_is_deleted AS is_deleted",
        "order_id",
        "bigint(amount_cents) AS amount_cents",
        "method",
        "status",
        "processed_at",
    )


def stream_ltv_retractions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain lifetime value by applying signed deltas as orders are updated, reassigned, cancelled or deleted.

    Each batch reads only the key ranges of the orders and customers it affects. The result has one row per customer ID
    with a qualifying order, whether or not that customer exists.
    """
    work_path = resolve_work_folder(spark, work_dir)
    source = Source(spark, data_dir)
    totals = LifetimeTotals(work_path / "lifetime-totals", SHOP)
    _, feed = run_concurrently(
        spark,
        lambda: totals.create(source.snapshot_versions("orders")),
        lambda: source.replay(work_path),
    )
    return totals.follow(feed).totals()


def stream_orders_enriched(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain enriched orders by rewriting only those affected by an order, customer, item or payment change.

    The result matches a full refresh. Items and payments that arrive before their order are counted once it arrives.
    """
    work_path = resolve_work_folder(spark, work_dir)
    source = Source(spark, data_dir)
    orders = EnrichedOrders(work_path / "enriched-orders", SHOP)
    _, feed = run_concurrently(
        spark,
        lambda: orders.create(source.snapshot_only()),
        lambda: source.replay(work_path),
    )
    return (
        orders.follow(feed)
        .rows()
        .select(
            "order_id",
            "customer_id",
            "customer_country",
            "status",
            "item_count",
            "items_total_cents",
            "paid_cents",
        )
    )


def stream_change_rates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count inserts, updates, deletes, rejects and redeliveries per table and UTC hour as the feed arrives.

    A spike in rejects suggests a schema change, and a spike in redeliveries suggests a producer restart. The five
    counts sum to the number of rows delivered, and late rows are counted in their commit hour.
    """
    work_path = resolve_work_folder(spark, work_dir)
    return (
        ChangeRates(work_path / "change-rates", SHOP)
        .follow(Source(spark, data_dir).replay(work_path))
        .rates()
    )


def merge_current_customers(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    boundaries: Sequence[datetime] = MERGE_BOUNDARIES,
) -> DataFrame:
    """Merge customer changes into a table with one row per customer, in batches split at `boundaries`.

    The first batch is merged again at the end to simulate a retry. The merge must be idempotent.
    """
    source = Source(spark, data_dir)
    table = CurrentTable(
        resolve_work_folder(spark, work_dir) / "current-customers", CUSTOMERS
    )
    _, decoded = run_concurrently(
        spark,
        lambda: table.create(source.snapshot_versions("customers")),
        lambda: source.decoded("customers"),
    )
    batch_id_expr = " + ".join(
        [
            "0",
            *(f"int(_committed_at >= {instant(boundary)})" for boundary in boundaries),
        ]
    )
    for batch_id in [*range(len(boundaries) + 1), 0]:
        table.merge(
            decoded.change_versions("customers").filter(f"{batch_id_expr} = {batch_id}")
        )
    return table.compact().withColumnRenamed("_version", "version")
