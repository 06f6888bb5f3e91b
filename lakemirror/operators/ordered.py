"""Running totals, lag/lead lookups and as-of joins that stay parallel regardless of group size.

A standard window sends a whole group to one task, which does not scale to a hot key, a flow or a ranking of all
customers. This module range-partitions rows into slices at sampled boundaries and evaluates windows within each slice.
The few groups that span a boundary also get one partial aggregate per slice, which supplies the contribution of
preceding or following slices. Sampling only affects partitioning; results are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    expr,
    lit,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from lakemirror.frames import literal_structs, shuffle_partitions, union_all
from lakemirror.storage.files import materialize

# Sampled slices vary in size, so each task gets several to balance the load.
SLICES_PER_PARTITION = 32
MAX_SLICES = 50_000

# Tasks deduplicate and sort in memory, so the task count scales with the row count regardless of the session setting.
ROWS_PER_TASK = 200_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of the SQL expression `value` over a group's preceding rows, or its following rows if `later`."""

    function: str
    value: str
    later: bool = False
    own_row: bool = False

    def over(
        self, column: str, partition_by: str, order: Sequence[str], own_row: bool
    ) -> str:
        """Build the SQL window expression for this aggregate."""
        agg = (
            f"last({column}, true)"
            if self.function == "nearest"
            else f"{self.function}({column})"
        )
        order_by = ", ".join(f"{name} DESC" if self.later else name for name in order)
        end = "CURRENT ROW" if own_row else "1 PRECEDING"
        return f"{agg} OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND {end})"

    def summary(self, column: str, order: Sequence[str]) -> str:
        """Build the SQL for the partial aggregate that a slice contributes to other slices."""
        if self.function != "nearest":
            return f"{self.function}({column})"
        agg_function = "min_by" if self.later else "max_by"
        return f"{agg_function}({column}, struct({', '.join(order)})) FILTER (WHERE {column} IS NOT NULL)"

    def combined(self, within_slice: str, other_slices: str) -> str:
        """Build the SQL that merges the aggregate within a row's slice with the aggregate over the other slices."""
        if self.function == "sum":
            return f"coalesce({within_slice}, 0) + coalesce({other_slices}, 0)"
        return f"{'greatest' if self.function == 'max' else 'coalesce'}({within_slice}, {other_slices})"


def total(value: str) -> RunningAggregate:
    """Return an aggregate for the cumulative sum up to and including the current row."""
    return RunningAggregate("sum", value, own_row=True)


def total_after(value: str) -> RunningAggregate:
    return RunningAggregate("sum", value, later=True)


def position() -> RunningAggregate:
    """Return an aggregate for the 1-based row number within a group."""
    return total("1")


def previous(value: str) -> RunningAggregate:
    """Return an aggregate for the last non-null value before the current row."""
    return RunningAggregate("nearest", value)


def following(value: str) -> RunningAggregate:
    """Return an aggregate for the first non-null value after the current row."""
    return RunningAggregate("nearest", value, later=True)


def highest_before(value: str) -> RunningAggregate:
    return RunningAggregate("max", value)


def highest_after(value: str) -> RunningAggregate:
    return RunningAggregate("max", value, later=True)


@dataclass(frozen=True)
class Cuts:
    """Ascending boundaries, sampled from `row_count` rows, that divide a sort order into slices of similar size."""

    points: list[tuple]
    schema: StructType
    row_count: int = 0

    @classmethod
    def sample(cls, rows: DataFrame, size: int | None = None) -> Cuts:
        """Sample about `size` boundaries, capped at a small multiple of that. Defaults to enough for all tasks."""
        count = rows.count()
        size = size or min(
            SLICES_PER_PARTITION * _get_task_count(rows.sparkSession, count),
            MAX_SLICES,
            isqrt(count),
        )
        sampled = rows.sample(fraction=min(1.0, size / max(count, 1)), seed=1)
        points = sampled.orderBy(*rows.columns).limit(2 * size + 16).collect()
        return cls(list(dict.fromkeys(map(tuple, points))), rows.schema, count)

    def groups(self) -> Counter:
        """Count the boundaries for each value of the first column."""
        return Counter(point[0] for point in self.points)

    def within_large_groups(self) -> Cuts:
        """Keep only boundaries of groups that have several, since a group with one is barely larger than a slice."""
        counts = self.groups()
        return Cuts(
            [point for point in self.points if counts[point[0]] > 1],
            self.schema,
            self.row_count,
        )

    def array(self) -> Column:
        return literal_structs(self.points, self.schema)

    def slice_number(self) -> Column:
        """Return the number of boundaries at or below a row's sort key, using binary search."""
        points = self.array()
        steps = expr(
            f"array({', '.join(str(2**power) for power in range(len(self.points).bit_length(), -1, -1))})"
        )

        def binary_search(sort_key: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                next_index = index + step
                return when(
                    try_element_at(points, next_index) <= sort_key, next_index
                ).otherwise(index)

            return aggregate(steps, lit(0), advance)

        return transform(F.array(struct(*self.schema.names)), binary_search)[0]


def running(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    outline: DataFrame | None = None,
    repeats: bool = False,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add a column for each running aggregate in `aggs`, partitioned by `by` and sorted ascending by `order`.

    `order` must uniquely identify a row within its group. Both lists must name integer, string or timestamp columns.

    The input is read more than once, so it is first materialized to scratch storage. If it is cheap to reread, skip
    this by passing an `outline`: any DataFrame with a similar distribution of the `by` and `order` columns.

    With `repeats`, exact duplicates are dropped within each slice, which avoids a separate shuffle. Duplicates must
    not contribute to a sum.
    """
    if outline is None:
        rows = outline = materialize(rows)
    # Put the group hash first so that most binary search steps only compare a single number.
    group_keys = {"_hash": f"xxhash64({', '.join(by) or '0'})"} | _sort_keys(
        rows, by, "_by"
    )
    order_keys = _sort_keys(rows, order, "_order")
    key_exprs = _alias_expressions(group_keys | order_keys)
    bounds = Cuts.sample(outline.selectExpr(*key_exprs)).within_large_groups()

    is_split = expr(
        f"_hash IN ({', '.join(f'{group_hash}L' for group_hash in bounds.groups()) or 'NULL'})"
    )
    value_exprs = _alias_expressions(
        {f"_value_{name}": spec.value for name, spec in aggs.items()}
    )
    sliced = rows.selectExpr("*", *key_exprs, *value_exprs).withColumns(
        {
            "_group": struct(*group_keys),
            "_slice": when(is_split, bounds.slice_number()).otherwise(0),
        }
    )
    windows = {
        f"_inside_{name}": spec.over(
            f"_value_{name}", "_group, _slice", list(order_keys), spec.own_row
        )
        for name, spec in aggs.items()
    }
    # Without an explicit partition count, AQE may coalesce partitions based on their compressed size.
    num_partitions = (
        [_get_task_count(rows.sparkSession, bounds.row_count)]
        if bounds.row_count > ROWS_PER_TASK
        else []
    )
    repartitioned = sliced.repartition(*num_partitions, "_group", "_slice")
    deduplicated = repartitioned.distinct() if repeats else repartitioned
    within_slice = deduplicated.selectExpr("*", *_alias_expressions(windows))
    other_slices = _aggregate_other_slices(
        sliced.filter(is_split), bounds, list(group_keys), list(order_keys), aggs
    )
    results = {
        name: spec.combined(f"_inside_{name}", f"_outside_{name}")
        for name, spec in aggs.items()
    }
    # Broadcast to avoid reshuffling and re-sorting at the session's partition count. The boundary count caps its size.
    joined = within_slice.join(broadcast(other_slices), ["_group", "_slice"], "left")
    return joined.selectExpr(*rows.columns, *_alias_expressions(results))


def _get_task_count(spark: SparkSession, row_count: int) -> int:
    return max(
        shuffle_partitions(spark), min(ceil(row_count / ROWS_PER_TASK), MAX_SLICES)
    )


def _sort_keys(rows: DataFrame, columns: Sequence[str], prefix: str) -> dict[str, str]:
    """Map numbered aliases to sort keys. Timestamps use epoch microseconds to avoid time zone conversion in Python."""
    dtypes = dict(rows.dtypes)
    keys = (
        f"unix_micros({name})" if dtypes[name] == "timestamp" else name
        for name in columns
    )
    return {f"{prefix}{index}": key for index, key in enumerate(keys)}


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def _aggregate_other_slices(
    df: DataFrame,
    bounds: Cuts,
    group_by: list[str],
    order_by: list[str],
    aggs: dict[str, RunningAggregate],
) -> DataFrame:
    """For each slice of a split group, aggregate over its other slices. Returns at most two rows per boundary."""
    non_null = df.filter(" OR ".join(f"_value_{name} IS NOT NULL" for name in aggs))
    # Include both slices adjacent to each boundary, since an all-null slice still needs values from its neighbours.
    points = (
        df.sparkSession.range(1, numPartitions=1)
        .select(posexplode(bounds.array()))
        .select("pos", "col.*")
    )
    adjacent = points.selectExpr(
        f"struct({', '.join(group_by)}) AS _group",
        "explode(array(pos, pos + 1)) AS _slice",
    )
    partials = {
        name: spec.summary(f"_value_{name}", order_by) for name, spec in aggs.items()
    }
    slices = (
        union_all([non_null, adjacent])
        .groupBy("_group", "_slice")
        .agg(*map(expr, _alias_expressions(partials)))
    )
    windows = {
        f"_outside_{name}": spec.over(name, "_group", ["_slice"], own_row=False)
        for name, spec in aggs.items()
    }
    return slices.selectExpr("_group", "_slice", *_alias_expressions(windows))


def as_of_join(
    rows: DataFrame,
    right_df: DataFrame,
    by: Sequence[str],
    at: str,
    tie: str,
    *,
    equal_marks_are_later: bool = False,
    outline: DataFrame | None = None,
    repeats: bool = False,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add values to each row from the preceding or following `right_df` rows in its group, ordered by `at`.

    `aggs` must use columns that exist only in `right_df`. A right row with an equal `at` value counts as preceding
    unless `equal_marks_are_later` is set. The `tie` column breaks ties between right rows. If many left rows can share
    an `at` value, they need that column too so that they can be split across slices. The join never fans out rows.

    With an `outline`, `rows` is evaluated exactly once and nothing is materialized. See `running` for details on
    `outline` and `repeats`.
    """
    right_df = right_df.selectExpr(
        "*", f"{1 if equal_marks_are_later else -1} AS _side"
    )

    def union_with_right(df: DataFrame) -> DataFrame:
        return union_all([df.selectExpr("*", "0 AS _side"), right_df])

    unioned_outline = None if outline is None else union_with_right(outline)
    aggregated = running(
        union_with_right(rows), by, [at, "_side", tie], unioned_outline, repeats, **aggs
    )
    return aggregated.filter("_side = 0").select(*rows.columns, *aggs)
