"""Tests for backlog reporting. All change events are synthetic."""

from lakemirror.shop import SHOP
from lakemirror.streaming.batches import Batch
from lakemirror.streaming.mirror import Mirror
from tests.comparing import rows_of
from tests.measuring import measure_shuffle_bytes
from tests.test_large_batches import TEXT_BYTES, make_large_changes


def test_backlog_does_not_shuffle_stored_payloads(spark, home, frame):
    state = (
        Mirror(home, SHOP.only("categories"))
        .create()
        .sync(Batch(frame(make_large_changes(range(1, 100)))))
    )
    feed_df = frame(make_large_changes([*range(1, 102), 101]))
    actual = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: actual.extend(rows_of(state.backlog(feed_df), "row_key", "deliveries")),
    )
    assert actual == [(100, 1), (101, 2)]
    assert 0 < shuffle_bytes < 20 * TEXT_BYTES
