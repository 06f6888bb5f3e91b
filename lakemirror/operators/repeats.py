"""Deduplication for change feeds with at-least-once delivery."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lakemirror.model import OUTBOX_FLOW

# Outbox writes are assigned LSNs independently of the source, so they may collide with later source LSNs.
CHANGE_ID = ["lsn", "is_local"]


def with_origin(feed: DataFrame) -> DataFrame:
    """Add `is_local`, which together with `lsn` uniquely identifies a change."""
    return feed.withColumn("is_local", col("flow_name").eqNullSafe(OUTBOX_FLOW))


def deduplicate_changes(feed: DataFrame) -> DataFrame:
    """Return one row per change with `is_local` and a `deliveries` count. Duplicates are merged before the shuffle."""
    non_key_aggs = (
        expr(f"any_value({name}) AS {name}")
        for name in feed.columns
        if name not in CHANGE_ID
    )
    return (
        with_origin(feed)
        .groupBy(*CHANGE_ID)
        .agg(*non_key_aggs, expr("count(*) AS deliveries"))
    )
