"""Replication progress per flow and arrival time per change, derived from the sync batch log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemirror.operators.joins import lookup_small_dimension
from lakemirror.operators.ordered import as_of_join, following


def filter_finished_batches(batches: DataFrame) -> DataFrame:
    """Exclude running and crashed batches, which have no end time and do not confirm an LSN."""
    return batches.filter("end_time IS NOT NULL")


def get_confirmed_positions(batches: DataFrame) -> DataFrame:
    """Return the `confirmed_lsn` of each flow that has a finished batch."""
    return (
        filter_finished_batches(batches)
        .groupBy("flow_name")
        .agg(expr("max(end_lsn) AS confirmed_lsn"))
    )


def get_pending_changes(
    feed: DataFrame, confirmed_lsns: DataFrame, snapshot_lsn: int
) -> DataFrame:
    """Return the feed rows after their flow's confirmed LSN, or after `snapshot_lsn` if it has none."""
    joined = lookup_small_dimension(
        feed, confirmed_lsns, "flow_name", "lsn", repeats=True
    )
    return joined.filter(f"lsn > coalesce(confirmed_lsn, {snapshot_lsn})").drop(
        "confirmed_lsn"
    )


def mark_applied(
    versions: DataFrame, confirmed_lsns: DataFrame, key: str = "_version"
) -> DataFrame:
    """Flag versions that have reached the mirror as `applied`. Snapshot rows always have; `key` distinguishes them."""
    flow_lsns = confirmed_lsns.withColumnRenamed("flow_name", "_flow")
    joined = lookup_small_dimension(
        versions, flow_lsns, "_flow", f"{key}, _version", repeats=True
    )
    return joined.selectExpr(
        *versions.columns, "_version <= coalesce(confirmed_lsn, 0) AS applied"
    )


def with_batch(
    changes: DataFrame,
    batches: DataFrame,
    feed: DataFrame,
    details: Sequence[str] = ("batch_id", "end_time"),
) -> DataFrame:
    """Add `batch`: the `details` of the flow's first finished batch that covers the change's LSN, or null if pending.

    Redelivered changes are deduplicated. `feed` is the source of `changes` and is only used to estimate their
    distribution.
    """
    batch_ends = filter_finished_batches(batches).selectExpr(
        "flow_name",
        "end_lsn AS lsn",
        "batch_id",
        f"struct({', '.join(details)}) AS details",
    )
    return as_of_join(
        changes,
        batch_ends,
        by=["flow_name"],
        at="lsn",
        tie="batch_id",
        equal_marks_are_later=True,
        outline=feed.select("flow_name", "lsn"),
        repeats=True,
        batch=following("details"),
    )
