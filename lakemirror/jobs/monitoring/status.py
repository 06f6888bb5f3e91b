"""Jobs that report the current replication status. None of them modifies its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemirror.operators import status
from lakemirror.operators.progress import with_batch
from lakemirror.plans.gold import REFRESH_INTERVAL_SECONDS
from lakemirror.shop import SNAPSHOT_LSN
from lakemirror.sources.source import Source
from lakemirror.warehouse import Warehouse


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flow's replication lag as the difference between the source LSN and the applied LSN.

    Only finished batches confirm an LSN; a flow without one defaults to the snapshot LSN.
    """
    source = Source(spark, data_dir)
    return status.lag_per_flow(source.feed(), source.read("sync_batches"), SNAPSHOT_LSN)


def recent_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest sync batches with their size and duration.

    A batch without a duration is still running or has crashed.
    """
    return status.get_latest_batches(Source(spark, data_dir).read("sync_batches"))


def table_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserts, updates and deletes synced into each table so far.

    A table whose `last_updated_at` lags behind the others is either idle or stalled. Pending changes are
    excluded.
    """
    source = Source(spark, data_dir)
    changes = source.accepted("flow_name", "table_name", "op")
    return status.counts_per_table(
        with_batch(changes, source.read("sync_batches"), source.feed())
    )


def retained_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the unconsumed log that the source retains per flow. Alert on this, as it can fill the source's disk.

    The source retains every record, so unpublished and invalid ones are included. The latest sample of the flow's
    replication slot is reported alongside the backlog measured from the feed.
    """
    source = Source(spark, data_dir)
    return status.backlog_per_flow(
        source.feed(),
        source.read("sync_batches"),
        source.read("slot_samples"),
        SNAPSHOT_LSN,
    )


def recent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest log entries, excluding informational ones.

    An empty result does not guarantee health, because a killed worker logs nothing; see `silent_outages`.
    """
    return status.get_latest_errors(Source(spark, data_dir).read("flow_log"))


def refresh_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gold view's last successful refresh, retries and exception.

    Alert on this: a view whose refreshes fail keeps serving its last result, so readers do not see the failure.
    """
    return status.health_per_view(
        Source(spark, data_dir).read("view_refreshes"), REFRESH_INTERVAL_SECONDS
    )


def mirror_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report of lag, recent batches, change counts, slot size, errors and, if gold exists, refresh health.

    Each row has a section and a subject, plus an amount, time and detail where applicable. Empty sections produce
    no rows.
    """
    source = Source(spark, data_dir)
    sections = {
        "lag": replication_lag(spark, data_dir),
        "batch": recent_batches(spark, data_dir),
        "table": table_change_counts(spark, data_dir),
        "slot": status.get_latest_slot_sample(source.read("slot_samples")),
        "error": recent_errors(spark, data_dir),
    }
    if source.location("view_refreshes").exists():
        sections["refresh"] = refresh_health(spark, data_dir)
    return status.build_status_report(**sections)


def warehouse_status(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sync the mirror and refresh gold once, then report the status of both from their own logs.

    The report has the same schema as `mirror_status`, with additional sections for the backlog, rejected changes,
    nulled values and schema changes.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    warehouse.gold.refresh(warehouse.sync())
    return warehouse.status()
