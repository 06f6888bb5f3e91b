"""Monitoring metrics computed from the change feed and the batch, slot, error and refresh logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from lakemirror.frames import union_all
from lakemirror.functions.times import millis_between, next_interval_boundary
from lakemirror.operators.joins import lookup_small_dimension
from lakemirror.operators.progress import get_confirmed_positions, get_pending_changes

IS_ERROR = "error_type <> 'info'"
IS_GOLD_REFRESH = "database_name = 'gold'"
IS_SUCCESSFUL = "finished_at IS NOT NULL AND error_text = ''"
IS_FAILED = "finished_at IS NOT NULL AND error_text <> ''"

# Reports truncate error messages and refresh exceptions to this many characters.
MAX_MESSAGE_LENGTH = 120
MAX_EXCEPTION_LENGTH = 80


def lag_per_flow(feed: DataFrame, batches: DataFrame, snapshot_lsn: int) -> DataFrame:
    """Compute each flow's replication lag as its latest source LSN minus its confirmed LSN."""
    confirmed_lsns = batches.selectExpr(
        "flow_name", "IF(end_time IS NULL, NULL, end_lsn) AS end_lsn"
    )
    latest_lsns = (
        union_all([feed.select("flow_name", "lsn"), confirmed_lsns])
        .groupBy("flow_name")
        .agg(
            expr("max(lsn) AS latest_lsn_at_source"),
            expr(f"coalesce(max(end_lsn), {snapshot_lsn}) AS latest_lsn_at_target"),
        )
    )
    return latest_lsns.selectExpr(
        "*", "latest_lsn_at_source - latest_lsn_at_target AS lsn_lag"
    )


def get_latest_batches(batches: DataFrame, limit: int = 5) -> DataFrame:
    latest = batches.orderBy(desc("batch_id")).limit(limit)
    duration = millis_between("start_time", "end_time").alias("duration_ms")
    return latest.select(
        "batch_id", "flow_name", "rows_in_batch", "start_time", duration
    )


def get_latest_errors(flow_log: DataFrame, limit: int = 10) -> DataFrame:
    latest = (
        flow_log.filter(IS_ERROR)
        .orderBy(desc("error_timestamp"), desc("log_id"))
        .limit(limit)
    )
    message = f"left(error_message, {MAX_MESSAGE_LENGTH}) AS message"
    return latest.selectExpr(
        "log_id", "error_timestamp", "flow_name", "error_type", message
    )


def get_latest_slot_sample(slot_samples: DataFrame) -> DataFrame:
    return slot_samples.orderBy(desc("updated_at"), desc("sample_id")).limit(1)


def counts_per_table(changes_with_batch: DataFrame) -> DataFrame:
    """Return each table's counts of synced inserts, updates and deletes, and its last sync time."""
    return (
        changes_with_batch.filter("batch IS NOT NULL")
        .groupBy("table_name")
        .agg(
            expr("count_if(op = 'I') AS inserts_count"),
            expr("count_if(op = 'U') AS updates_count"),
            expr("count_if(op = 'D') AS deletes_count"),
            expr("count(*) AS total_count"),
            expr("max(batch.end_time) AS last_updated_at"),
        )
    )


def backlog_per_flow(
    feed: DataFrame, batches: DataFrame, slot_samples: DataFrame, snapshot_lsn: int
) -> DataFrame:
    """Report the WAL backlog the source must retain per flow, from both the feed and the latest slot sample."""
    confirmed_lsns = get_confirmed_positions(batches)
    change_sizes = feed.selectExpr(
        "flow_name", "lsn", "commit_ts", "coalesce(octet_length(payload), 0) AS bytes"
    )
    backlog = (
        get_pending_changes(change_sizes, confirmed_lsns, snapshot_lsn)
        .distinct()
        .groupBy("flow_name")
        .agg(
            expr("count(*) AS changes"),
            expr("sum(bytes) AS bytes"),
            expr("min(commit_ts) AS commit_ts"),
        )
    )
    samples = slot_samples.selectExpr(
        "flow_name", "struct(updated_at, sample_id, slot_size, wal_status) AS sample"
    )
    flows = union_all(
        [feed.select("flow_name"), batches.select("flow_name")]
    ).distinct()
    flow_stats = (
        union_all([flows, confirmed_lsns, backlog, samples])
        .groupBy("flow_name")
        .agg(
            expr(f"coalesce(max(confirmed_lsn), {snapshot_lsn}) AS confirmed_lsn"),
            expr("coalesce(sum(changes), 0) AS backlog_rows"),
            expr("coalesce(sum(bytes), 0) AS backlog_bytes"),
            expr("min(commit_ts) AS oldest_commit_ts"),
            expr("max(sample) AS sample"),
        )
    )
    return flow_stats.selectExpr(
        "* EXCEPT (sample)",
        "sample.slot_size",
        "sample.wal_status",
        "sample.updated_at AS sampled_at",
    )


def health_per_view(view_refreshes: DataFrame, interval_seconds: int) -> DataFrame:
    """Return the refresh status of each flow's gold views.

    A view keeps serving data after a failed refresh, so this is the only indication that it is stale.
    """
    attempts = view_refreshes.filter(IS_GOLD_REFRESH).selectExpr(
        "*",
        "struct(flow_name, view_name) AS view",
        "struct(started_at, refresh_id, finished_at, written_rows, "
        f"left(error_text, {MAX_EXCEPTION_LENGTH}) AS exception) AS attempt",
    )
    latest = attempts.groupBy("view").agg(
        expr("max(attempt) AS newest"),
        expr("max(attempt) FILTER (WHERE finished_at IS NOT NULL) AS ended"),
        expr(f"max(attempt) FILTER (WHERE {IS_SUCCESSFUL}) AS success"),
    )
    failures = lookup_small_dimension(
        attempts.filter(IS_FAILED),
        latest.select("view", "success"),
        "view",
        "refresh_id",
    )
    retries = (
        failures.filter("success IS NULL OR attempt > success")
        .groupBy("view")
        .agg(expr("count(*) AS retry"))
    )
    return latest.join(retries, "view", "left").select(
        "view.*",
        expr(
            "IF(newest.finished_at IS NULL, 'running', IF(newest.exception = '', 'ok', 'failed')) AS status"
        ),
        expr("success.finished_at AS last_success_time"),
        millis_between("success.started_at", "success.finished_at").alias("last_ms"),
        "success.written_rows",
        expr("coalesce(retry, 0) AS retry"),
        expr("coalesce(ended.exception, '') AS exception"),
        next_interval_boundary("newest.started_at", interval_seconds).alias(
            "next_refresh_time"
        ),
    )


# SQL expressions for the subject, amount, seen_at and detail columns of each status report section.
_SECTIONS = {
    "lag": ("flow_name", "lsn_lag", "NULL", "NULL"),
    "batch": ("batch_id", "rows_in_batch", "start_time", "flow_name"),
    "table": ("table_name", "total_count", "last_updated_at", "NULL"),
    "slot": ("slot_name", "slot_size", "updated_at", "wal_status"),
    "error": ("log_id", "NULL", "error_timestamp", "message"),
    "refresh": (
        "flow_name || '/' || view_name",
        "retry",
        "last_success_time",
        "exception",
    ),
    "backlog": ("flow_name", "changes", "oldest_commit_ts", "NULL"),
    "blanked": (
        "table_name",
        "blanked",
        "last_updated_at",
        "'changes left out a column'",
    ),
    "quarantine": (
        "table_name || '/' || reason",
        "changes",
        "latest_commit_ts",
        "NULL",
    ),
    "schema": (
        "table_name || '/' || column_name",
        "NULL",
        "recorded_at",
        "delta || ': ' || detail",
    ),
}


def build_status_report(**sections: DataFrame) -> DataFrame:
    """Union several reports, keyed by section name, into one DataFrame with a common schema."""

    def format_section(
        section: str, subject: str, amount: str, seen_at: str, detail: str
    ) -> DataFrame:
        return sections[section].selectExpr(
            f"'{section}' AS section",
            f"string({subject}) AS subject",
            f"bigint({amount}) AS amount",
            f"CAST({seen_at} AS timestamp) AS seen_at",
            f"string({detail}) AS detail",
        )

    return union_all(
        format_section(section, *_SECTIONS[section]) for section in sections
    )
