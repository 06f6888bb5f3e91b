"""Test that polling a gold view shuffles rows only when they could match the expected result."""

from types import SimpleNamespace

import pytest

from lakemirror.jobs.reconciliation import gold_check
from lakemirror.operators import compare
from lakemirror.plans.gold import GoldLayer
from lakemirror.plans.views import CUSTOMER_LTV
from tests.measuring import measure_shuffle_bytes


def test_polling_stale_view_does_not_shuffle_rows(spark, home):
    gold, results = GoldLayer(home), []
    gold.store.publish(CUSTOMER_LTV.name, spark.range(20_000, numPartitions=2))
    expected_df = spark.range(1, 20_001, numPartitions=2)

    def poll():
        results.append(
            gold_check._poll_until_converged(
                SimpleNamespace(gold=gold), [], CUSTOMER_LTV, expected_df, 0, 0
            )
        )

    assert measure_shuffle_bytes(spark, poll) < 2000
    assert not results[0].matches


@pytest.mark.parametrize(
    ("left", "right", "equal"),
    [
        ([], [], True),
        ([(1, None), (2, 3), (2, 3)], [(2, 3), (1, None), (2, 3)], True),
        ([(2, 3)] * 3, [(2, 3)], False),
        # Spark's hash skips nulls, so these have the same checksum.
        ([(1, None)], [(None, 1)], False),
    ],
)
def test_tables_equal_requires_identical_rows(frame, left, right, equal):
    assert (
        compare.tables_equal(
            frame(left, "a int, b int"), frame(right, "a bigint, b bigint")
        )
        is equal
    )
