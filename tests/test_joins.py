import pytest

from lakemirror.operators import joins
from lakemirror.operators.compare import diff_rows
from lakemirror.plans.views import ORDERS_ENRICHED
from lakemirror.sources.source import Source
from tests.comparing import rows_of
from tests.datasets import row, write_dataset


@pytest.fixture(autouse=True)
def few_rows_make_a_key_hot(monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1000)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: 1/3 of the rows have join key 2, 1/6 a null key and 1/6 the unmatched key -1."""
    key_expr = "CASE WHEN id < 20000 THEN 2 WHEN id < 30000 THEN NULL WHEN id < 40000 THEN -1 ELSE id - 40000 END"
    return spark.range(60_000).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture
def dimension(spark):
    return spark.range(15_000).selectExpr("id AS key", "string(id) AS label")


def get_optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(facts, dimension, how):
    salted_df = joins.lookup(facts, dimension, "key", "id", how)
    assert "_salt" in get_optimized_plan(salted_df)
    assert diff_rows(facts.join(dimension, "key", how), salted_df).isEmpty()


def test_order_enrichment_salts_skewed_customer_key(spark, tmp_path):
    orders = [
        row("orders", key, customer_id=key if key % 3 else -1) for key in range(15_000)
    ]
    data_dir = write_dataset(
        tmp_path,
        shop_orders=orders,
        shop_customers=[row("customers", -1, country="XA")],
    )
    enriched_df = ORDERS_ENRICHED.over(ORDERS_ENRICHED.decoded(Source(spark, data_dir)))
    assert "_salt" in get_optimized_plan(enriched_df)
    assert rows_of(enriched_df.groupBy("customer_country").count()) == [
        ("", 10_000),
        ("XA", 5000),
    ]


def test_uniformly_distributed_keys_are_not_salted(facts, dimension):
    assert "_salt" not in get_optimized_plan(
        joins.lookup(facts.filter("id >= 40000"), dimension, "key", "id")
    )


def test_broadcasts_dimension_only_within_row_limit(facts, dimension, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    small_dim_plan = get_optimized_plan(
        joins.lookup_small_dimension(facts, dimension.filter("key < 100"), "key", "id")
    )
    assert "broadcast" in small_dim_plan and "_salt" not in small_dim_plan
    assert "_salt" in get_optimized_plan(
        joins.lookup_small_dimension(facts, dimension, "key", "id")
    )


def test_deduplicates_before_shuffle_join_when_requested(spark, dimension, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    duplicated_df = spark.range(9000).selectExpr("least(id, 2) AS id", "7L AS key")
    assert (
        joins.lookup_small_dimension(
            duplicated_df, dimension, "key", "id", repeats=True
        ).count()
        == 3
    )
    assert (
        joins.lookup_small_dimension(duplicated_df, dimension, "key", "id").count()
        == 9000
    )
