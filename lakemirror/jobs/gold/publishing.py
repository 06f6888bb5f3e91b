"""Jobs that compute and publish the gold tables and keep them readable during refreshes."""

from __future__ import annotations

from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lakemirror.frames import parallel_map, run_concurrently, union_all
from lakemirror.functions.times import instant, next_interval_boundary
from lakemirror.operators.compare import align_by_key
from lakemirror.operators.ordered import position, running
from lakemirror.plans.daily import DailyRevenueByDay, find_affected_days
from lakemirror.plans.gold import REFRESH_INTERVAL_SECONDS, GoldLayer
from lakemirror.plans.recompute import select_comparable_columns
from lakemirror.plans.view_files import load_views
from lakemirror.plans.views import (
    CUSTOMER_LTV,
    DAILY_REVENUE,
    HEADLINE_CENTS,
    ORDERS_ENRICHED,
    SHOP_VIEWS,
    View,
)
from lakemirror.shop import SHOP
from lakemirror.sources.source import Source
from lakemirror.sources.tsv import read_lines, write_tsv
from lakemirror.storage.files import resolve_work_folder
from lakemirror.streaming.batches import Batch
from lakemirror.streaming.mirror_state import MirrorState
from lakemirror.warehouse import Warehouse

LAST_FULL_REFRESH = datetime(2026, 4, 11, tzinfo=UTC)
EXAMPLE_VIEWS = Path(__file__).with_name("views")


def orders_enriched(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish every live order with its customer's current attributes, its item totals and the amount paid.

    This is the denormalized table behind most dashboards. Cancelled orders are included, a missing customer yields
    empty strings, and only successful payments count as paid.
    """
    return _publish_view(spark, data_dir, work_dir, ORDERS_ENRICHED)


def customer_ltv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish each customer's order count and lifetime value, excluding cancelled and deleted orders.

    Lifetime value is the sum of order totals, including pending orders, and the average is truncated toward zero.
    Customers without orders are included, so the table always has one row per live customer.
    """
    return _publish_view(spark, data_dir, work_dir, CUSTOMER_LTV)


def daily_revenue_by_category(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish orders, units and revenue per UTC day and current category.

    Revenue is the sum of line totals at the prices charged, attributed to the order's creation date. An order counts
    once in each of its categories, so order counts are not additive across categories.
    """
    return _publish_view(spark, data_dir, work_dir, DAILY_REVENUE)


def _publish_view(
    spark: SparkSession, data_dir: str, work_dir: str | None, view: View
) -> DataFrame:
    gold = GoldLayer(resolve_work_folder(spark, work_dir) / "gold", [view])
    gold.deploy(view.decoded(Source(spark, data_dir)))
    return gold.read(view.name)


def gold_redeploy(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    deployments: int = 2,
) -> DataFrame:
    """Deploy all gold views from the mirror `deployments` times and report each view's refresh status.

    Gold contains only derived data, so redeploying is also how a changed definition is rolled out. Deployment fails
    before writing anything if a mirror table is missing or a view is invalid.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    warehouse.sync()
    for _ in range(deployments):
        warehouse.deploy_gold()
    view_stats = union_all(
        warehouse.gold.read(name).selectExpr(
            f"'{name}' AS view_name",
            "count(*) AS written_rows",
            f"coalesce(sum({cents_column}), 0) AS total_cents",
        )
        for name, cents_column in HEADLINE_CENTS.items()
    )
    refresh_status = (
        warehouse.gold.refresh_log()
        .groupBy("view_name")
        .agg(
            expr("IF(max_by(error_text, refresh_id) = '', 'ok', 'failed') AS status"),
            expr(
                "max(finished_at) FILTER (WHERE error_text = '') AS last_success_time"
            ),
        )
    )
    return view_stats.join(refresh_status, "view_name").select(
        "view_name",
        "status",
        "written_rows",
        "total_cents",
        "last_success_time",
        next_interval_boundary("last_success_time", REFRESH_INTERVAL_SECONDS).alias(
            "next_refresh_time"
        ),
    )


def gold_custom_view(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    views_dir: str | Path = EXAMPLE_VIEWS,
    view: str = "daily_payments_by_method",
) -> DataFrame:
    """Deploy the SQL views in `views_dir` with the built-in views, sync the feed, refresh gold, and return `view`.

    Custom views need only a SQL file. They are validated on deployment, and refreshed and logged like built-in views.
    """
    warehouse = Warehouse(
        spark, data_dir, work_dir, views=SHOP_VIEWS + load_views(views_dir)
    )
    warehouse.mirror.create(warehouse.snapshots)
    warehouse.deploy_gold()
    if error := warehouse.gold.refresh(warehouse.sync()).get(view):
        raise error
    return warehouse.gold.read(view)


def gold_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh lifetime value and return the customers that were added, removed or changed.

    If nothing is published yet, the snapshot is used as the baseline.
    """
    gold = GoldLayer(resolve_work_folder(spark, work_dir) / "gold", [CUSTOMER_LTV])
    source = Source(spark, data_dir)
    if CUSTOMER_LTV.name not in gold.store.open():
        gold.deploy(source.snapshot_only())
    previous_ltv = gold.read(CUSTOMER_LTV.name)
    gold.deploy(CUSTOMER_LTV.decoded(source))
    aligned = align_by_key(
        CUSTOMER_LTV.key,
        ["orders", "lifetime_value_cents"],
        old=previous_ltv,
        new=gold.read(CUSTOMER_LTV.name),
    )
    return aligned.filter("differs").selectExpr(
        "customer_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        "old.orders AS old_orders",
        "new.orders AS new_orders",
        "old.lifetime_value_cents AS old_value_cents",
        "new.lifetime_value_cents AS new_value_cents",
    )


def gold_last_good(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an outage by removing a mirror table for two of four refreshes, and report the data served after each.

    Because it removes a table, the simulation always runs on an isolated mirror in a temporary directory.
    """
    warehouse = Warehouse(
        spark, data_dir, None, SHOP.only(*DAILY_REVENUE.inputs), [DAILY_REVENUE]
    )
    mirror, gold = warehouse.mirror, warehouse.gold

    def attempt_refresh(state: MirrorState) -> DataFrame:
        gold.refresh(state)
        published = gold.store.open()
        return published.read(DAILY_REVENUE.name).selectExpr(
            f"{published.number} AS refresh_id",
            "count(*) AS served_rows",
            "coalesce(sum(revenue_cents), 0) AS served_revenue_cents",
        )

    snapshot = mirror.load_snapshot(warehouse.snapshots)
    first_attempt, state = run_concurrently(
        spark,
        lambda: attempt_refresh(snapshot),
        lambda: mirror.sync(Batch(warehouse.source.feed())),
    )
    removed_table = state.edition.tables.pop("order_items")
    state.commit()
    failed_attempts = [attempt_refresh(mirror.read()), attempt_refresh(mirror.read())]
    state.edition.tables["order_items"] = removed_table
    state.commit()
    served_stats = union_all(
        [first_attempt, *failed_attempts, attempt_refresh(mirror.read())]
    )
    return (
        gold.refresh_log()
        .join(served_stats, "refresh_id")
        .selectExpr(
            "int(refresh_id) AS attempt",
            "error_text = '' AS succeeded",
            "retry",
            "served_rows",
            "served_revenue_cents",
            "error_text AS exception",
        )
    )


def gold_refresh_changed_days(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    since: datetime = LAST_FULL_REFRESH,
) -> DataFrame:
    """Refresh daily revenue from its state at `since`, overwriting only affected days, and return old and new revenue.

    A full refresh scans the entire history. This produces the same table, even though a change can affect any past
    day: a redated order is removed from its old day, and a recategorized product restates every day it was sold on.
    """
    current = DAILY_REVENUE.decoded(Source(spark, data_dir))
    before_cutoff = f"_committed_at < {instant(since)}"
    baseline = current.keeping(lambda changes: changes.filter(before_cutoff))
    new_changes = {
        name: current.change_versions(name).filter(f"NOT ({before_cutoff})")
        for name in DAILY_REVENUE.inputs
    }
    table = DailyRevenueByDay(resolve_work_folder(spark, work_dir) / "revenue-by-day")
    baseline_revenue, affected_days = run_concurrently(
        spark,
        lambda: table.create(baseline).read(),
        lambda: find_affected_days(baseline, current, new_changes),
    )
    table.restate(current, affected_days)
    previous_revenue = baseline_revenue.selectExpr(
        "day", "category", "revenue_cents AS previous_revenue_cents"
    )
    return table.read().join(previous_revenue, ["day", "category"], "left")


def gold_tsv_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export each gold table to `<work_dir>/export/<view>` as sorted TSV and return the numbered lines.

    Existing exports are never overwritten, so the output directory must not already exist.
    """
    export_dir = resolve_work_folder(spark, work_dir) / "export"
    source = Source(spark, data_dir).decoded()

    def export_view(view: View) -> DataFrame:
        write_tsv(
            select_comparable_columns(view.name, view.over(source)),
            export_dir / view.name,
        )
        return read_lines(export_dir / view.name).selectExpr(
            f"'{view.name}' AS view_name", "line"
        )

    lines = union_all(parallel_map(spark, export_view, SHOP_VIEWS))
    numbered = running(
        lines, ["view_name"], ["line"], outline=lines, line_no=position()
    )
    return numbered.select("view_name", "line_no", "line")
