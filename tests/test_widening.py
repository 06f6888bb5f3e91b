"""Test that schema evolution stores every payload field, either in its own column or in `_overflow`."""

import json

import pytest

from lakemirror.jobs.schema.evolution import schema_add_column
from lakemirror.shop import SHOP
from lakemirror.streaming import widening
from lakemirror.streaming.batches import Batch
from lakemirror.streaming.mirror import Mirror
from tests.comparing import rows_of
from tests.datasets import change, write_dataset


@pytest.fixture
def mirror(home):
    return Mirror(home, SHOP.only("customers")).create()


def read_overflow(state, table_name="customers"):
    return [
        json.loads(text or "{}")
        for _, text in rows_of(state.versions(table_name), "_version", "_overflow")
    ]


def test_declared_column_is_added_despite_earlier_unknown_fields(spark, home, tmp_path):
    unknown_fields = {f"member_{i}": None for i in range(1000)} | {"Weight_Grams": 1}
    payloads = [unknown_fields, {"weight_grams": 85}, {"weight_grams": 8.5}]
    feed = [
        change(key, "products", "I", key, **fields)
        for key, fields in enumerate(payloads, 1)
    ]
    result_df = schema_add_column(
        spark, write_dataset(tmp_path / "data", change_feed=feed), home.path
    )
    stored_rows = rows_of(result_df, "product_id", "weight_grams", "carries_column")
    assert stored_rows == [(1, None, False), (2, 85, True), (3, None, True)]
    mirror = Mirror(home / "widened-products", SHOP)
    assert read_overflow(mirror.read(), "products") == [
        unknown_fields,
        {},
        {"weight_grams": 8.5},
    ]
    expected_log = [
        ("added", "weight_grams"),
        *(("overflow", name) for name in [*unknown_fields, "weight_grams"]),
    ]
    assert rows_of(mirror.schema_log(), "delta", "column_name") == sorted(expected_log)


@pytest.mark.parametrize("batches", [[[1, 0.5]], [[1], [0.5]], [[0.5], [1]]], ids=str)
def test_fractional_value_is_preserved_regardless_of_batch_boundaries(
    mirror, frame, batches
):
    for scores in batches:
        mirror.sync(
            Batch(
                frame(
                    [
                        change(int(2 * score), "customers", "I", 1, score=score)
                        for score in scores
                    ]
                )
            )
        )
    assert rows_of(mirror.read().versions("customers"), "score", "_overflow") == [
        (0.5, None),
        (1.0, None),
    ]


def test_compaction_preserves_overflow_fields(mirror, frame, monkeypatch):
    monkeypatch.setattr(widening, "MAX_GUESSED_COLUMNS", 1)
    overflow_fields = {
        "größe": 3,
        "tags": ["a", {"b": None}],
        "late": "no room",
        "serial": 0.5,
    }
    mirror.sync(Batch(frame([change(1, "customers", "I", 1, serial=2**60 + 1)])))
    mirror.sync(Batch(frame([change(2, "customers", "I", 2, **overflow_fields)])))
    state = mirror.compact()
    assert rows_of(state.live("customers"), "customer_id", "serial") == [
        (1, 2**60 + 1),
        (2, None),
    ]
    assert read_overflow(state) == [{}, overflow_fields]
