"""Test that version deduplication stays efficient and correct when the source has local writes."""

from lakemirror.model import EDIT_FLOW, OUTBOX_FLOW
from lakemirror.operators.versions import SOURCE_PRIORITY_RANK, VersionedTables, latest
from lakemirror.shop import SHOP
from tests.comparing import rows_of
from tests.measuring import measure_shuffle_bytes


class WrittenOrders(VersionedTables):
    publication, has_local_writes = SHOP, True

    def __init__(self, versions):
        self._versions = versions

    def versions(self, name):
        return self._versions


def test_tie_breaking_does_not_shuffle_a_rank_per_column(spark):
    value_exprs = (f"{i} AS value{i}" for i in range(8))
    versions = spark.range(5000, numPartitions=2).selectExpr(
        "id % 4000 AS order_id",
        "shiftrightunsigned(xxhash64(id), 1) AS _version",
        "'main' AS _flow",
        *value_exprs,
    )
    baseline_bytes = measure_shuffle_bytes(
        spark, latest(versions, "order_id", order=SOURCE_PRIORITY_RANK).toArrow
    )
    assert (
        measure_shuffle_bytes(spark, WrittenOrders(versions).latest("orders").toArrow)
        < 0.8 * baseline_bytes
    )


def test_source_wins_ties_at_max_lsn(frame):
    max_lsn = 2**63 - 1
    expected = [
        (1, max_lsn, "main"),
        (2, max_lsn, OUTBOX_FLOW),
        (3, max_lsn, EDIT_FLOW),
        (4, 0, None),
    ]
    stale = [
        (1, max_lsn, OUTBOX_FLOW),
        (1, max_lsn, EDIT_FLOW),
        (2, max_lsn, EDIT_FLOW),
        (3, max_lsn - 1, "main"),
    ]
    versions = frame(
        [*stale, *expected, *expected, *stale],
        "order_id bigint, _version bigint, _flow string",
    )
    assert rows_of(WrittenOrders(versions).latest("orders")) == expected


def test_hot_key_is_reduced_before_shuffle(spark):
    versions = spark.range(50_000, numPartitions=2).selectExpr(
        "id div 49999 AS order_id",
        "id AS _version",
        "string(id) AS _flow",
        "id = 7 AS _is_deleted",
        "-id AS value",
    )
    live_df = WrittenOrders(versions).live("orders").select("value")
    assert measure_shuffle_bytes(spark, live_df.toArrow) < 2000
    assert rows_of(live_df) == [(-49_999,), (-49_998,)]
