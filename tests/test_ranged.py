"""Tests for pruning files by the keys in a batch."""

from bisect import bisect_right

import pytest

from lakemirror.streaming import ranged
from tests.comparing import rows_of
from tests.test_plans import get_formatted_plan


@pytest.mark.parametrize("count", [1, 7, 8, 300])
def test_bucketize_keys_uses_codegen_compatible_binary_search(spark, count):
    boundaries = [-(2**63), *range(-9, 3 * count, 3)][:count]
    bucketed_df = ranged._bucketize_keys(spark.range(-20, 1000), "id", boundaries)
    plan = get_formatted_plan(bucketed_df)
    assert (
        "lambdafunction" not in plan and plan.count("element_at(") <= count.bit_length()
    )
    assert rows_of(bucketed_df) == [
        (key, bisect_right(boundaries, key)) for key in range(-20, 1000)
    ]


def test_prune_files_keeps_only_ranges_containing_a_key(frame):
    file_ranges = {
        "low": (-(2**63), -5),
        "gap": (-4, 6),
        "one": (7, 7),
        "wide": (0, 50),
        "high": (99, 2**63 - 1),
    }
    matched, count = ranged._prune_files(
        file_ranges, frame([(-5,), (7,), (7,), (None,), (2**63 - 1,)], "id bigint")
    )
    assert (list(matched), count) == (["low", "one", "wide", "high"], 4)
