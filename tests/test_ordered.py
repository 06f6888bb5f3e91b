"""The sliced operators against plain loops, on data in which one group holds most of the rows."""

import random
from collections import Counter
from itertools import groupby

import pytest

from lakemirror.operators import ordered, packing
from lakemirror.operators.key_ranges import compute_balanced_ranges
from lakemirror.operators.ordered import (
    Cuts,
    as_of_join,
    following,
    highest_after,
    highest_before,
    position,
    previous,
    running,
    total,
    total_after,
)
from tests.comparing import rows_of

GROUPS = ["hot"] * 12 + ["", "cold", "Cold", None]


def make_skewed_rows(count):
    """Rows of group, time, id and value. Times tie, and values are null for long stretches."""
    chance = random.Random(count)
    return [
        (
            chance.choice(GROUPS),
            chance.choice([0, 0, 0, -5, 2**62, number]),
            number,
            chance.randint(-9, 9) if chance.random() < 0.1 else None,
        )
        for number in range(count)
    ]


@pytest.mark.parametrize(
    ("count", "by"), [(900, ["name"]), (900, []), (1, ["name"]), (0, [])]
)
def test_running_values_equal_a_loop(frame, count, by):
    rows, expected = make_skewed_rows(count), {}

    def group_of(row):
        return repr(row[0]) if by else ""

    for _, members in groupby(
        sorted(rows, key=lambda row: (group_of(row), row[1], row[2])), group_of
    ):
        members = list(members)
        for index, (_, _, number, value) in enumerate(members):
            before = [row[3] for row in members[:index] if row[3] is not None]
            after = [row[3] for row in members[index + 1 :] if row[3] is not None]
            expected[number] = (
                index + 1,
                sum(before) + (value or 0),
                sum(after),
                before[-1] if before else None,
                after[0] if after else None,
                max(before, default=None),
                max(after, default=None),
            )
    kinds = (total, total_after, previous, following, highest_before, highest_after)
    wanted = {"place": position()} | {kind.__name__: kind("value") for kind in kinds}
    result = running(
        frame(rows, "name string, at bigint, id bigint, value int"),
        by,
        ["at", "id"],
        **wanted,
    )
    assert {row[0]: row[1:] for row in rows_of(result, "id", *wanted)} == expected


@pytest.mark.parametrize("equal_marks_are_later", [False, True])
def test_as_of_join_equals_a_search_even_with_a_misleading_outline(
    frame, equal_marks_are_later
):
    chance = random.Random(3)
    rows = [
        (chance.choice(GROUPS), chance.randrange(60), number) for number in range(600)
    ]
    marks = [
        (chance.choice(GROUPS), chance.randrange(10, 50), number, number)
        for number in range(25)
    ]

    def neighbours(name, at):
        own = sorted(mark[1:3] for mark in marks if mark[0] == name)
        earlier = [
            tag
            for place, tag in own
            if place < at or (place == at and not equal_marks_are_later)
        ]
        later = [tag for _, tag in own[len(earlier) :]]
        return earlier[-1] if earlier else None, later[0] if later else None

    schema = "name string, at bigint, id bigint"
    joined = as_of_join(
        frame(rows, schema),
        frame(marks, f"{schema}, tag bigint"),
        ["name"],
        "at",
        "id",
        equal_marks_are_later=equal_marks_are_later,
        outline=frame(
            [(name, at // 2, 0) for name, at, _ in rows] + [("stranger", 1, 1)] * 100,
            schema,
        ),
        earlier=previous("tag"),
        later=following("tag"),
    )
    assert rows_of(joined, "id", "earlier", "later") == [
        (number, *neighbours(name, at)) for name, at, number in rows
    ]


def test_a_hot_group_is_cut_into_small_slices(spark):
    rows = spark.range(40_000).selectExpr("IF(id < 30000, 0, id) AS key", "id")
    sizes = Counter(
        number for (number,) in rows.select(Cuts.sample(rows).slice_number()).collect()
    )
    assert max(sizes.values()) < 5000


@pytest.mark.parametrize("repeats", [False, True])
def test_more_rows_get_more_tasks_instead_of_larger_ones(spark, monkeypatch, repeats):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 1000)
    rows = spark.range(40_000).selectExpr("id % 2 AS flow", "id")
    result = running(rows, ["flow"], ["id"], rows, repeats, next_id=following("id"))
    found = result.selectExpr(
        "spark_partition_id() AS task", "next_id - id AS step"
    ).collect()
    assert Counter(row.step for row in found) == {2: 39_998, None: 2}
    assert max(Counter(row.task for row in found).values()) < 4000


def test_key_ranges_stay_even_across_gaps_and_beyond_53_bits(spark):
    keys = spark.range(50_000).selectExpr(
        f"IF(id < 20000, -id * id, {2**62} + id) AS id"
    )
    ranges = rows_of(
        compute_balanced_ranges({"things": keys}, 16), "range_no", "row_count"
    )
    assert [number for number, _ in ranges] == list(range(1, 17))
    assert all(abs(count - 50_000 / 16) <= 500 for _, count in ranges)


@pytest.mark.parametrize("fan_out", [7, packing.FAN_OUT])
def test_packing_equals_the_greedy_loop(frame, monkeypatch, fan_out):
    monkeypatch.setattr(packing, "FAN_OUT", fan_out)
    chance, items, expected = random.Random(5), [], []
    for name, count in (("hot", 340), ("single", 1), ("small", 9)):
        bin_no = filled = 0
        for number in range(1, count + 1):
            size = chance.choice([1, 1, 1, 2, 3, 9, 10, 11, 400])
            if bin_no == 0 or filled + size > 10:
                bin_no, filled = bin_no + 1, 0
            filled += size
            items.append((name, number, size))
            expected.append((name, number, size, bin_no))
    packed = packing.pack_bins(
        frame(items, "name string, number bigint, size bigint"),
        ["name"],
        "number",
        "size",
        10,
        340,
    )
    assert rows_of(packed) == expected
