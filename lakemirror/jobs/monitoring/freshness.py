"""Data freshness monitoring for the mirror and gold layer: replication lag, outages and stale views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from lakemirror.frames import union_all
from lakemirror.functions.times import micros_between, millis_between, utc_day
from lakemirror.operators.ordered import as_of_join, following, previous, running, total
from lakemirror.operators.progress import filter_finished_batches, with_batch
from lakemirror.operators.status import IS_GOLD_REFRESH, IS_ERROR, IS_SUCCESSFUL
from lakemirror.plans.views import SHOP_VIEWS
from lakemirror.sources.source import Source
from lakemirror.storage.files import materialize

# Accuracy for `percentile_approx`; the relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def row_sync_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted change's lag from commit to the end of its sync batch, or null while it is pending.

    A change is assigned to the first finished batch of its flow that covers its LSN, so a crashed batch and its retry
    are never double-counted.
    """
    lags = _compute_replication_lag(Source(spark, data_dir), "table_name", "row_key")
    return lags.selectExpr(
        "lsn",
        "flow_name",
        "table_name",
        "row_key",
        "batch.batch_id",
        "batch.end_time AS synced_at",
        "lag_ms",
    )


def sync_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of commit-to-sync lag per table and UTC day.

    Upper percentiles expose outages that averages hide. The count and maximum are exact, and pending changes are
    excluded.
    """
    lags = _compute_replication_lag(Source(spark, data_dir), "table_name").filter(
        "lag_ms IS NOT NULL"
    )
    daily_stats = lags.groupBy("table_name", utc_day("commit_ts").alias("day")).agg(
        expr("count(*) AS changes"),
        expr(
            f"percentile_approx(lag_ms, array(0.5, 0.95, 0.99), {PERCENTILE_ACCURACY}) AS p"
        ),
        expr("max(lag_ms) AS max_ms"),
    )
    return daily_stats.selectExpr(
        "table_name",
        "day",
        "changes",
        "p[0] AS p50_ms",
        "p[1] AS p95_ms",
        "p[2] AS p99_ms",
        "max_ms",
    )


def _compute_replication_lag(source: Source, *columns: str) -> DataFrame:
    accepted = source.accepted("flow_name", "commit_ts", *columns)
    changes = with_batch(accepted, source.read("sync_batches"), source.feed())
    return changes.withColumn("lag_ms", millis_between("commit_ts", "batch.end_time"))


def convergence_report(
    spark: SparkSession, data_dir: str, deadline_ms: int = 90_000
) -> DataFrame:
    """Count the changes that propagated within the deadline, late or not at all, per flow and gold view.

    A change propagates to a view in the first successful refresh that starts at or after the end of its batch.
    """
    source = Source(spark, data_dir)
    view_names = [view.name for view in SHOP_VIEWS]
    batches = filter_finished_batches(source.read("sync_batches")).selectExpr(
        "flow_name", "batch_id", "end_lsn", "end_time", "batch_id AS id"
    )
    refreshes = (
        source.read("view_refreshes")
        .filter(f"{IS_GOLD_REFRESH} AND {IS_SUCCESSFUL}")
        .selectExpr(
            "flow_name",
            "started_at AS end_time",
            "refresh_id AS id",
            "view_name",
            "finished_at",
        )
    )
    # Join batches to refreshes first, so that the much larger set of changes is sorted only once.
    batch_refreshes = as_of_join(
        batches,
        refreshes,
        by=["flow_name"],
        at="end_time",
        tie="id",
        equal_marks_are_later=True,
        outline=batches,
        **{
            name: following(f"IF(view_name = '{name}', finished_at, NULL)")
            for name in view_names
        },
    )
    changes = with_batch(
        source.accepted("flow_name", "commit_ts"),
        materialize(batch_refreshes),
        source.feed(),
        details=view_names,
    )
    stack_args = ", ".join(f"'{name}', batch.{name}" for name in view_names)
    delays = changes.selectExpr(
        "flow_name",
        "commit_ts",
        f"stack({len(view_names)}, {stack_args}) AS (view_name, reached_at)",
    )
    delays = delays.withColumn("delay_ms", millis_between("commit_ts", "reached_at"))
    return delays.groupBy("flow_name", "view_name").agg(
        expr("count(*) AS changes"),
        expr(f"count_if(delay_ms <= {deadline_ms}) AS on_time"),
        expr(f"count_if(delay_ms > {deadline_ms}) AS late"),
        expr("count_if(delay_ms IS NULL) AS not_reached"),
        expr("max(delay_ms) AS max_delay_ms"),
    )


def silent_outages(
    spark: SparkSession, data_dir: str, stall_seconds: int = 60
) -> DataFrame:
    """Detect replication stalls and flag them `silent` if no error was logged, e.g. when a worker is killed.

    Each row is a batch whose oldest change waited longer than `stall_seconds`. A null `batch_id` represents a flow's
    changes that are still pending at the end of the feed.
    """
    source = Source(spark, data_dir)
    changes = with_batch(
        source.accepted("flow_name", "commit_ts"),
        source.read("sync_batches"),
        source.feed(),
    )
    max_commit_ts = source.feed().agg(F.max("commit_ts")).scalar()
    wait_intervals = (
        changes.groupBy("flow_name", "batch.batch_id")
        .agg(
            expr("min(commit_ts) AS waiting_since"),
            expr("max(batch.end_time) AS waited_until"),
            expr("count(*) AS changes"),
        )
        .withColumn("waited_until", coalesce("waited_until", max_commit_ts))
    )
    stalls = wait_intervals.filter(
        micros_between("waiting_since", "waited_until") > stall_seconds * 1_000_000
    )

    # Stalls may overlap, so avoid a range join: take the difference of the cumulative error counts at both boundaries.
    stall_boundaries = stalls.selectExpr(
        "*",
        "batch_id AS id",
        "stack(2, waiting_since, -1, waited_until, 1) AS (at, sign)",
    )
    errors = (
        source.read("flow_log")
        .filter(IS_ERROR)
        .selectExpr("flow_name", "error_timestamp AS at", "0 AS sign", "log_id AS id")
    )
    cumulative_errors = running(
        union_all([stall_boundaries, errors]),
        ["flow_name"],
        ["at", "sign", "id"],
        errors=total("int(sign = 0)"),
    )
    errors_per_stall = (
        cumulative_errors.filter("sign <> 0")
        .groupBy(*stalls.columns)
        .agg(expr("sum(sign * errors) AS errors_logged"))
    )
    return errors_per_stall.selectExpr("*", "errors_logged = 0 AS silent")


def gold_stale_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a gold view served stale data because its refreshes failed.

    Each row is a run of consecutive failures between the last successful refresh and the recovery, if any. Use it to
    identify reports that were based on stale data.
    """
    attempts = (
        Source(spark, data_dir)
        .read("view_refreshes")
        .filter(f"{IS_GOLD_REFRESH} AND finished_at IS NOT NULL")
    )
    attempts = attempts.selectExpr(
        "flow_name",
        "view_name",
        "started_at",
        "refresh_id",
        "finished_at",
        "error_text = '' AS ok",
    )
    success_expr = "IF(ok, struct(refresh_id, finished_at), NULL)"
    with_adjacent_successes = running(
        attempts,
        by=["flow_name", "view_name"],
        order=["started_at", "refresh_id"],
        outline=attempts,
        last_good=previous(success_expr),
        recovery=following(success_expr),
    )
    stale_periods = (
        with_adjacent_successes.filter("NOT ok")
        .groupBy("flow_name", "view_name", "last_good", "recovery")
        .agg(
            expr("min(struct(started_at, refresh_id, finished_at)) AS first"),
            expr("count(*) AS failures"),
        )
    )
    return stale_periods.select(
        "flow_name",
        "view_name",
        expr("first.refresh_id AS first_refresh_id"),
        expr("first.finished_at AS failed_since"),
        "failures",
        expr("last_good.finished_at AS last_good_at"),
        expr("recovery.finished_at AS recovered_at"),
        millis_between("first.finished_at", "recovery.finished_at").alias("stale_ms"),
    )
