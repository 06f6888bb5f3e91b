"""Daily revenue partitioned by day, so that incremental updates rewrite only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakemirror.frames import run_concurrently
from lakemirror.functions.times import utc_day
from lakemirror.operators.compare import diff_rows
from lakemirror.operators.versions import live, filter_versions_by_values
from lakemirror.plans.views import (
    DAILY_REVENUE,
    join_categories,
    daily_revenue,
    sale_days,
)
from lakemirror.sources.history import ChangeHistory
from lakemirror.storage.files import Location, materialize
from lakemirror.storage.store import TableStore

# Pre-filtering to the affected days is only worthwhile when they are at most this fraction of all days.
FEW_DAYS = 0.25

_ITEM_COLUMNS = ("order_id", "product_id", "quantity", "unit_price_cents")


class DailyRevenueByDay:
    """The `daily_revenue_by_category` view, stored under `root` and partitioned by day."""

    def __init__(self, root: Location) -> None:
        self.store = TableStore(root)

    def read(self) -> DataFrame:
        return self.store.open().read(DAILY_REVENUE.name)

    def create(self, tables: ChangeHistory) -> DailyRevenueByDay:
        """Run the initial full load if the store has no commits yet."""
        if self.store.open().number == 0:
            self._replace(DAILY_REVENUE.over(tables), [])
        return self

    def restate(self, tables: ChangeHistory, days: list[str]) -> None:
        """Fully recompute the given days and atomically overwrite their partitions. Idempotent."""
        if not days:
            return
        day_filter = utc_day("created_at").cast("string").isin(days)
        orders = tables.deliveries("orders")
        items = tables.deliveries("order_items")
        if len(days) <= FEW_DAYS * len(self.store.open().parts(DAILY_REVENUE.name)):
            order_ids = _materialize_keys(orders.filter(day_filter), "order_id")
            item_ids = _materialize_keys(
                _filter_deliveries(items, "order_item_id", order_ids), "order_item_id"
            )
            orders = _filter_deliveries(orders, "order_id", order_ids)
            items = _filter_deliveries(items, "order_item_id", item_ids)
        sales = live(items, "order_item_id"), live(orders, "order_id").filter(
            day_filter
        )
        self._replace(
            daily_revenue(*sales, tables.live("products"), tables.live("categories")),
            days,
        )

    def _replace(self, rows: DataFrame, days: list[str]) -> None:
        txn = self.store.open()
        txn.replace_parts(
            DAILY_REVENUE.name, rows, col("day"), order=["category"], emptied=days
        )
        txn.commit()


def find_affected_days(
    before: ChangeHistory, after: ChangeHistory, changes: Mapping[str, DataFrame]
) -> list[str]:
    """Return the days whose revenue may differ between two states, given the `changes` that arrived in between.

    Changes irrelevant to revenue, such as a new list price, affect no days. Only the orders and items involved are
    deduplicated, and the collected result has at most one entry per calendar day.
    """

    def get_live_rows(
        tables: ChangeHistory, name: str, keys_df: DataFrame
    ) -> DataFrame:
        key = tables.publication[name].key
        return live(
            _filter_deliveries(
                tables.deliveries(name), key, keys_df.select(key).distinct()
            ),
            key,
        )

    def diff_table(name: str, project: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return diff_rows(
            *(
                project(get_live_rows(tables, name, changes[name]))
                for tables in (before, after)
            )
        )

    def get_category_mapping(tables: ChangeHistory) -> DataFrame:
        return join_categories(
            tables.live("products"), tables.live("categories")
        ).select("product_id", "category")

    def get_recategorized_items() -> DataFrame:
        keys_df = _materialize_keys(
            diff_rows(get_category_mapping(before), get_category_mapping(after)),
            "product_id",
        )
        return _filter_deliveries(
            after.deliveries("order_items"), "order_item_id", keys_df
        )

    orders, items, recategorized_items = run_concurrently(
        after.spark,
        lambda: diff_table("orders", sale_days),
        lambda: diff_table("order_items", lambda rows: rows.select(*_ITEM_COLUMNS)),
        get_recategorized_items,
    )
    order_ids = _materialize_keys(
        items.select("order_id").union(recategorized_items.select("order_id")),
        "order_id",
    )
    days = orders.select("day").union(
        sale_days(get_live_rows(after, "orders", order_ids)).select("day")
    )
    return sorted(day for (day,) in days.distinct().selectExpr("string(day)").collect())


def _filter_deliveries(
    deliveries: DataFrame, key: str, values_df: DataFrame
) -> DataFrame:
    return filter_versions_by_values(deliveries, key, values_df, repeats=True)


def _materialize_keys(rows: DataFrame, key: str) -> DataFrame:
    return materialize(rows.select(key).distinct())
