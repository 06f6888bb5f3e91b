"""Next-fit bin packing as a parallel prefix scan, so that a large group is not processed by a single task.

Bins are treated as consecutive offset ranges. An item's placement depends on earlier items only through the fill level
of the current bin, which has `capacity` possible values. A block of items can therefore be summarized as `moves`: the
offset increment for each initial fill level. Blocks are combined recursively until one remains, then the actual start
offsets are propagated back down the tree. No task ever holds more than FAN_OUT rows of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemirror.storage.files import materialize

FAN_OUT = 128


def pack_bins(
    items: DataFrame,
    by: Sequence[str],
    number: str,
    size: str,
    capacity: int,
    most_items: int,
) -> DataFrame:
    """Add a 1-based `bin_no` per group. Items are packed in order of `number`, which must be consecutive from 1.

    A bin accepts its first item regardless of size, then further items while its total stays within `capacity`.
    `most_items` is any upper bound on the number of items in a group.
    """
    capped_size = f"least({size}, {capacity})"
    padding = f"IF(fill + {capped_size} > {capacity}, {capacity} - fill, 0)"
    increments = (
        f"transform(sequence(0, {capacity - 1}), fill -> {padding} + {capped_size})"
    )
    nodes = items.selectExpr(
        *by, f"{number} - 1 AS node", f"{increments} AS moves", "struct(*) AS item"
    )
    with_offsets = _with_start_offsets(nodes, list(by), capacity, most_items)
    return with_offsets.selectExpr(
        "item.*",
        f"(start + moves[int(start % {capacity})] + {capacity - 1}) div {capacity} AS bin_no",
    )


def _with_start_offsets(
    nodes: DataFrame, by: list[str], capacity: int, max_nodes: int
) -> DataFrame:
    """Add `start`, the offset at which each node begins within its group."""

    def end_offset_sql(children: str, start: str) -> str:
        return f"aggregate({children}, bigint({start}), (at, child) -> at + child.moves[int(at % {capacity})])"

    child_cols = ", ".join(name for name in nodes.columns if name not in by)
    blocks = nodes.groupBy(*by, expr(f"node div {FAN_OUT} AS block")).agg(
        expr(f"sort_array(collect_list(struct({child_cols}))) AS children")
    )
    if max_nodes <= FAN_OUT:
        blocks = blocks.selectExpr("*", "0 AS start")
    else:
        blocks = materialize(blocks)
        increments = f"transform(sequence(0, {capacity - 1}), fill -> {end_offset_sql('children', 'fill')} - fill)"
        parents = blocks.selectExpr(*by, "block AS node", f"{increments} AS moves")
        parent_offsets = _with_start_offsets(
            parents, by, capacity, -(-max_nodes // FAN_OUT)
        )
        blocks = blocks.join(
            parent_offsets.selectExpr(*by, "node AS block", "start"), [*by, "block"]
        )
    offsets = f"transform(children, (own, n) -> struct(own, {end_offset_sql('slice(children, 1, n)', 'start')} AS start))"
    return blocks.selectExpr(*by, f"inline({offsets})").select(*by, "own.*", "start")
