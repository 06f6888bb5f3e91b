"""Tests that syncing a large batch avoids shuffling payloads. All changes, valid or malformed, are synthetic."""

from random import Random

import pytest

from lakemirror.frames import with_default_settings
from lakemirror.model import OUTBOX_FLOW
from lakemirror.operators import joins
from lakemirror.shop import SHOP
from lakemirror.streaming import mirror_state
from lakemirror.streaming.batches import Batch
from lakemirror.streaming.mirror import Mirror
from tests.comparing import rows_of
from tests.datasets import change
from tests.measuring import measure_shuffle_bytes

TEXT_BYTES = 20_000


def make_large_changes(sequence_numbers):
    return [
        change(n, "categories", "I", n, name=Random(n).randbytes(TEXT_BYTES // 2).hex())
        for n in sequence_numbers
    ]


@pytest.fixture
def mirror(home, monkeypatch):
    monkeypatch.setattr(mirror_state, "LARGE_BATCH_ROWS", 1)
    return Mirror(home, SHOP.only("categories")).create()


def test_sync_shuffles_only_duplicates_and_stores_each_change_once(
    spark, mirror, frame
):
    malformed = change(500, "categories", "I", 500) | {"payload": "{"}
    outbox_change = change(1, "categories", "I", 0) | {"flow_name": OUTBOX_FLOW}
    mirror.sync(Batch(frame([*make_large_changes([1, 2]), malformed])))
    batch = Batch(
        frame(
            [
                *make_large_changes([*range(2, 101), 7, 7]),
                malformed,
                malformed,
                outbox_change,
            ]
        )
    )
    assert (
        0 < measure_shuffle_bytes(spark, lambda: mirror.sync(batch)) < 20 * TEXT_BYTES
    )
    assert rows_of(mirror.read().versions("categories"), "category_id") == [
        (key,) for key in range(101)
    ]
    assert rows_of(mirror.read().quarantine(), "row_key", "deliveries") == [(500, 3)]


def test_undersized_bloom_filter_preserves_rows_without_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 4)
    candidates, unmatched = map(
        rows_of,
        joins.split_by_bloom_filter(
            spark.range(-500, 500), spark.range(-500, 500, 10), "id"
        ),
    )
    assert sorted(candidates + unmatched) == [(key,) for key in range(-500, 500)]
    assert unmatched and all(key % 10 for (key,) in unmatched)


def test_default_settings_do_not_override_or_leak_into_session_config(spark):
    unset_key = "spark.sql.maxConcurrentOutputFileWriters"
    configured_key = "spark.sql.shuffle.partitions"
    df = with_default_settings(spark.range(2), {unset_key: "3", configured_key: "3"})
    assert rows_of(df) == [(0,), (1,)]
    assert (
        with_default_settings(df, {unset_key: "3"}).sparkSession.conf.get(
            configured_key
        )
        == "8"
    )
    assert df.sparkSession.conf.get(unset_key) == "3"
    assert spark.conf.get(unset_key, None) is None
