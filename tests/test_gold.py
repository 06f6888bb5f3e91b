from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest

from lakemirror.functions.times import instant
from lakemirror.plans import daily
from lakemirror.plans.gold import GoldLayer, InvalidViewError
from lakemirror.plans.views import CUSTOMER_LTV, DAILY_REVENUE, ORDERS_ENRICHED, View
from lakemirror.shop import SHOP
from lakemirror.sources.source import Source
from lakemirror.sources.tsv import write_tsv
from lakemirror.storage.store import TableNotFoundError
from lakemirror.streaming.batches import Batch
from lakemirror.streaming.gold import GoldRefresher
from lakemirror.streaming.mirror import Mirror
from tests.comparing import rows_of
from tests.datasets import START, change, row, write_dataset

ONE_AM = datetime(2026, 2, 10, 1, tzinfo=UTC)
ORDER_IDS = View.from_sql(
    "order_ids", ("order_id",), ("orders",), "SELECT order_id FROM {orders}"
)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Return a decoded source covering several order lifecycles.

    Order 1 is paid, shipped and cancelled; 2 is deleted; 3 is deleted and reinserted; 5 has its customer deleted.
    """

    def order_change(seq, op, key, customer_id, status, total_cents):
        return change(
            seq,
            "orders",
            op,
            key,
            customer_id=customer_id,
            status=status,
            order_total_cents=total_cents,
            created_at=ONE_AM,
        )

    def item_row(key, order_id, product_id, quantity, price):
        return row(
            "order_items",
            key,
            order_id=order_id,
            product_id=product_id,
            quantity=quantity,
            unit_price_cents=price,
        )

    def payment_row(key, order_id, amount, status):
        return row(
            "payments", key, order_id=order_id, amount_cents=amount, status=status
        )

    category_names = {1: "Tea", 2: "Maps", 3: "Tea", 4: "Old"}
    data_dir = write_dataset(
        tmp_path_factory.mktemp("shop"),
        shop_categories=[
            row("categories", key, name=name) for key, name in category_names.items()
        ],
        shop_products=[row("products", key, category_id=key) for key in (1, 2, 3, 4)],
        shop_customers=[row("customers", key, country="DE") for key in (1, 2, 3, 4)],
        shop_order_items=[
            item_row(1, 1, 1, 1, 1000),
            item_row(2, 3, 1, 70_000, 70_000),
            item_row(3, 3, 3, 1, 5),
            item_row(4, 3, 4, 2, 10),
            item_row(5, 3, 2, 1, 9),
        ],
        shop_payments=[
            payment_row(1, 1, 1000, "succeeded"),
            payment_row(2, 3, 700, "succeeded"),
            payment_row(3, 3, 1, "succeeded"),
            payment_row(4, 3, 701, "failed"),
        ],
        change_feed=[
            order_change(1, "I", 1, 1, "paid", 1000),
            order_change(2, "U", 1, 1, "shipped", 1000),
            order_change(3, "U", 1, 1, "cancelled", 1000),
            order_change(4, "I", 2, 2, "paid", 501),
            change(5, "orders", "D", 2),
            order_change(6, "I", 3, 2, "paid", 700),
            change(7, "orders", "D", 3),
            order_change(8, "I", 3, 2, "paid", 701),
            order_change(9, "I", 4, 2, "pending", 300),
            order_change(9, "I", 4, 2, "pending", 300),
            order_change(10, "I", 5, 4, "paid", 1),
            change(11, "customers", "D", 4),
            change(12, "customers", "U", 2, country="XA"),
            change(13, "products", "U", 4, category_id=2),
            change(14, "order_items", "D", 5),
        ],
    )
    return Source(spark, data_dir).decoded()


def test_lifetime_value_excludes_cancelled_and_deleted_orders(shop):
    columns = (
        "customer_id",
        "orders",
        "lifetime_value_cents",
        "avg_order_value_cents",
        "first_order_at",
    )
    assert rows_of(CUSTOMER_LTV.over(shop), *columns) == [
        (1, 0, 0, 0, None),
        (2, 2, 1001, 500, ONE_AM),
        (3, 0, 0, 0, None),
    ]


def test_enriched_orders_use_current_customer_and_avoid_join_fanout(shop):
    columns = (
        "order_id",
        "customer_country",
        "status",
        "item_count",
        "items_total_cents",
        "paid_cents",
    )
    assert rows_of(ORDERS_ENRICHED.over(shop), *columns) == [
        (1, "DE", "cancelled", 1, 1000, 1000),
        (3, "XA", "paid", 3, 4_900_000_025, 701),
        (4, "XA", "pending", 0, 0, 0),
        (5, "", "paid", 0, 0, 0),
    ]


def test_revenue_uses_utc_date_and_current_category_name(shop):
    assert rows_of(DAILY_REVENUE.over(shop)) == [
        (date(2026, 2, 10), "Maps", 1, 2, 20),
        (date(2026, 2, 10), "Tea", 1, 70_001, 4_900_000_005),
    ]


def test_refresh_deduplicates_each_table_once_and_releases_cache(
    spark, shop, home, monkeypatch
):
    gold = GoldLayer(home)
    live_calls = []
    original_live = Source.live
    expected = [rows_of(view.over(shop)) for view in gold.views]
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    monkeypatch.setattr(
        Source,
        "live",
        lambda source, name: live_calls.append(name) or original_live(source, name),
    )
    assert gold.refresh(shop) == {}
    assert sorted(live_calls) == sorted(SHOP.names)
    assert [rows_of(gold.read(view.name)) for view in gold.views] == expected
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_deploy_fails_when_input_tables_are_missing(home):
    mirror = Mirror(
        home / "mirror", SHOP.only("orders", "customers", "products", "categories")
    ).create()
    with pytest.raises(TableNotFoundError, match="order_items, payments"):
        GoldLayer(home / "gold").deploy(mirror.read())


def test_deploy_rejects_invalid_view_before_writing(shop, home):
    gold = GoldLayer(
        home,
        [
            ORDER_IDS,
            View.from_sql("broken", ("id",), ("orders",), "SELECT id FROM {orders}"),
        ],
    )
    with pytest.raises(InvalidViewError, match="broken"):
        gold.deploy(shop)
    assert not home.exists()


def test_failing_view_serves_last_good_result_without_blocking_other_views(home, frame):
    failing_view = View(
        "fussy",
        ("order_id",),
        ("orders",),
        lambda orders: orders.selectExpr(
            "order_id", "IF(order_id = 13, raise_error('unlucky'), 1) AS one"
        ),
    )
    mirror = Mirror(home / "mirror", SHOP.only("orders")).create()
    gold = GoldLayer(home / "gold", [failing_view, ORDER_IDS])
    refresher = GoldRefresher(mirror, gold)

    def refresh_and_count(*changes):
        if changes:
            mirror.sync(Batch(frame(changes)))
        refresher.catch_up()
        return gold.read("fussy").count(), gold.read("order_ids").count()

    assert refresh_and_count(change(1, "orders", "I", 1)) == (1, 1)
    assert refresh_and_count(
        change(2, "orders", "I", 13), change(3, "orders", "I", 2)
    ) == (1, 3)
    assert refresh_and_count() == (1, 3)
    assert refresh_and_count(change(4, "orders", "D", 13)) == (2, 2)
    assert refresh_and_count() == (2, 2)
    log_rows = rows_of(
        gold.refresh_log().filter("view_name = 'fussy'"),
        "refresh_id",
        "retry",
        "contains(error_text, 'unlucky')",
    )
    assert log_rows == [(1, 0, False), (2, 1, True), (3, 2, True), (4, 0, False)]


def test_overwrites_only_affected_day_partitions(spark, tmp_path, home, monkeypatch):
    days = [datetime(2026, 1, day, tzinfo=UTC) for day in range(1, 7)]
    data_dir = write_dataset(
        tmp_path / "data",
        shop_categories=[
            row("categories", 1, name="Tea"),
            row("categories", 2, name="Maps"),
        ],
        shop_products=[row("products", 1), row("products", 2, category_id=2)],
        shop_orders=[
            row("orders", key, created_at=day) for key, day in enumerate(days[:5])
        ],
        shop_order_items=[
            row("order_items", key, order_id=key, product_id=2 if key == 3 else 1)
            for key in range(5)
        ],
        change_feed=[
            change(1, "products", "U", 1, price_cents=999),
            change(2, "orders", "U", 0, created_at=days[0], status="shipped"),
            change(3, "orders", "U", 1, created_at=days[5]),
            change(4, "order_items", "D", 2),
            change(5, "categories", "U", 2, name="Globes"),
        ],
    )
    after = Source(spark, data_dir).decoded()
    before = after.keeping(
        lambda changes_df: changes_df.filter(
            f"_committed_at < {instant(START - timedelta(1))}"
        )
    )
    table = daily.DailyRevenueByDay(home).create(before)
    unaffected_paths = table.store.open().paths(
        DAILY_REVENUE.name, ["2026-01-01", "2026-01-05"]
    )
    affected_days = daily.find_affected_days(
        before,
        after,
        {name: after.change_versions(name) for name in DAILY_REVENUE.inputs},
    )
    assert affected_days == ["2026-01-02", "2026-01-03", "2026-01-04", "2026-01-06"]
    for day_threshold in (1, 0):
        monkeypatch.setattr(daily, "FEW_DAYS", day_threshold)
        table.restate(after, affected_days)
        assert rows_of(table.read()) == rows_of(DAILY_REVENUE.over(after))
    assert (
        table.store.open().paths(DAILY_REVENUE.name, ["2026-01-01", "2026-01-05"])
        == unaffected_paths
    )


def test_tsv_lines_are_escaped_and_sorted_bytewise(frame, home):
    rows = [(9, "a\tb\\t"), (10, 'two\r\n"lines"'), (11, ""), (12, None)]
    write_tsv(frame(rows, "id bigint, text string"), home)
    tsv_bytes = b"".join(
        path.read_bytes() for path in sorted(Path(home.path).glob("part-*"))
    )
    assert tsv_bytes == b'10\ttwo\\r\\n"lines"\n11\t\n12\t\\N\n9\ta\\tb\\\\t\n'
