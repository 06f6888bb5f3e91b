"""Capacity planning: replication slot growth, backlog catch-up estimates and view refresh scalability."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from lakemirror.functions.times import instant, micros_between, millis_between
from lakemirror.operators.changes import get_valid_changes
from lakemirror.operators.joins import lookup_small_dimension
from lakemirror.operators.ordered import (
    following,
    position,
    previous,
    running,
    total_after,
)
from lakemirror.operators.packing import pack_bins
from lakemirror.operators.progress import (
    get_confirmed_positions,
    filter_finished_batches,
    get_pending_changes,
)
from lakemirror.operators.regression import fit_linear_regression
from lakemirror.operators.status import IS_GOLD_REFRESH, IS_SUCCESSFUL
from lakemirror.plans.gold import REFRESH_INTERVAL_SECONDS
from lakemirror.shop import SHOP
from lakemirror.sources.source import Source
from lakemirror.storage.files import materialize

ALERT_BYTES = 256 * 2**10
DISK_BUDGET_BYTES = 2**30
TRAIN_BEFORE = datetime(2026, 4, 1, tzinfo=UTC)

# A per-flow regression is applied only if the flow has at least this many training batches and the fit is
# statistically significant, i.e. its F statistic exceeds this threshold.
MIN_FLOW_BATCHES = 30
MIN_F_STATISTIC = 5

_MICROS_PER_HOUR = 3_600_000_000


def slot_growth_alerts(
    spark: SparkSession, data_dir: str, alert_bytes: int = ALERT_BYTES
) -> DataFrame:
    """Return one alert per run of consecutive samples in which a replication slot exceeds `alert_bytes`.

    Grouping the samples pages once per stall instead of once per sample. `cleared_at` is null while an alert is open.
    Failed samples neither open nor clear an alert.
    """
    samples = _read_slot_samples(Source(spark, data_dir))
    clearing_sample_expr = (
        f"IF(slot_size > {alert_bytes}, NULL, struct(sample_id, updated_at))"
    )
    with_cleared = running(
        samples,
        ["slot_name"],
        ["updated_at", "sample_id"],
        outline=samples,
        cleared=following(clearing_sample_expr),
    )
    alerts = (
        with_cleared.filter(f"slot_size > {alert_bytes}")
        .groupBy("slot_name", "cleared")
        .agg(
            expr("min(struct(updated_at, sample_id)) AS first"),
            expr("count(*) AS samples"),
            expr("max(slot_size) AS peak_bytes"),
        )
    )
    return alerts.selectExpr(
        "slot_name",
        "first.sample_id AS first_sample_id",
        "first.updated_at AS started_at",
        "cleared.updated_at AS cleared_at",
        "samples",
        "peak_bytes",
    )


def slot_growth_forecast(
    spark: SparkSession, data_dir: str, budget_bytes: int = DISK_BUDGET_BYTES
) -> DataFrame:
    """Fit each slot's growth since it last shrank and forecast the hours until it reaches the source's disk budget.

    A stalled consumer causes unbounded log retention at the source, so this estimates the time left to react. The
    forecast is null unless the slot is growing.
    """
    samples = materialize(
        _read_slot_samples(Source(spark, data_dir))
        .groupBy("slot_name", "updated_at")
        .agg(expr("max_by(slot_size, sample_id) AS slot_size"))
    )
    with_previous_size = running(
        samples,
        ["slot_name"],
        ["updated_at"],
        outline=samples,
        before=previous("slot_size"),
    )
    resets = with_previous_size.filter("before IS NULL OR slot_size < before")
    latest_resets = resets.groupBy("slot_name").agg(expr("max(updated_at) AS since"))
    samples_since_reset = lookup_small_dimension(
        samples, latest_resets, "slot_name", "updated_at", "inner"
    ).filter("updated_at >= since")
    with_elapsed_hours = samples_since_reset.withColumn(
        "hours", micros_between("since", "updated_at") / _MICROS_PER_HOUR
    )
    slot_fits = with_elapsed_hours.groupBy("slot_name").agg(
        *fit_linear_regression("slot_size", "hours"),
        expr("max_by(slot_size, updated_at) AS latest_bytes"),
    )
    return slot_fits.selectExpr(
        "slot_name",
        "points AS samples",
        "latest_bytes",
        "slope AS bytes_per_hour",
        f"IF(slope > 0, greatest(({budget_bytes} - latest_bytes) / slope, 0), NULL) AS hours_to_limit",
    )


def _read_slot_samples(source: Source) -> DataFrame:
    return (
        source.read("slot_samples")
        .filter("slot_size IS NOT NULL")
        .select("slot_name", "updated_at", "sample_id", "slot_size")
    )


def backlog_drain_rounds(
    spark: SparkSession, data_dir: str, batch_changes: int = 25
) -> DataFrame:
    """Plan how each flow drains its backlog in batches of up to `batch_changes` without splitting a transaction.

    Transactions are packed in LSN order, and one that exceeds the limit gets its own batch. `last_lsn` and
    `remaining` report the flow's progress after each batch.
    """
    source = Source(spark, data_dir)
    backlog = get_pending_changes(
        source.feed(),
        get_confirmed_positions(source.read("sync_batches")),
        SHOP.snapshot_lsn,
    )
    changes = (
        get_valid_changes(backlog, SHOP).select("flow_name", "txn_id", "lsn").distinct()
    )
    transactions = materialize(
        changes.groupBy("flow_name", "txn_id")
        .agg(
            expr("min(lsn) AS first_lsn"),
            expr("max(lsn) AS last_lsn"),
            expr("count(*) AS changes"),
        )
        .drop("txn_id")
    )
    ordered_transactions = running(
        transactions,
        ["flow_name"],
        ["first_lsn"],
        outline=transactions,
        number=position(),
        remaining=total_after("changes"),
    )
    packed = pack_bins(
        ordered_transactions,
        ["flow_name"],
        "number",
        "changes",
        batch_changes,
        most_items=transactions.count(),
    )
    return packed.groupBy("flow_name", expr("bin_no AS round_no")).agg(
        expr("count(*) AS transactions"),
        expr("sum(changes) AS changes"),
        expr("max(last_lsn) AS last_lsn"),
        expr("min(remaining) AS remaining"),
    )


def predict_durations(training: DataFrame, batches: DataFrame) -> DataFrame:
    """Add `predicted_ms` to `batches`, fitted on the `rows_in_batch`, `flow_name` and `actual_ms` of `training`.

    A pooled linear regression over all flows gives the baseline. Flows that deviate significantly are corrected by a
    regression on their residuals, weighted by its significance. All other flows, even unseen ones, use the baseline.
    """
    pooled_fit = training.agg(
        *fit_linear_regression("actual_ms", "rows_in_batch"),
        expr("avg(actual_ms) AS mean"),
    ).first()
    intercept, slope = (
        (pooled_fit.mean, 0.0)
        if pooled_fit.slope is None
        else (pooled_fit.intercept, pooled_fit.slope)
    )
    baseline = lit(intercept).cast("double") + col("rows_in_batch") * slope
    residual_fits = (
        training.withColumn("residual", col("actual_ms") - baseline)
        .groupBy("flow_name")
        .agg(
            *fit_linear_regression("residual", "rows_in_batch"),
            expr("sum(residual * residual) AS base_error"),
            expr("regr_syy(residual, rows_in_batch) AS variation"),
            expr("regr_sxy(residual, rows_in_batch) AS covariation"),
        )
    )
    corrections = residual_fits.filter(f"points >= {MIN_FLOW_BATCHES}").selectExpr(
        "flow_name",
        "slope",
        "intercept",
        "greatest(variation - slope * covariation, 0) AS own_error",
        "greatest(base_error - own_error, 0) AS gain",
        f"1 - {MIN_F_STATISTIC} * try_divide(own_error / (points - 2), gain / 2) AS weight",
    )
    with_corrections = lookup_small_dimension(
        batches, corrections.filter("weight > 0"), "flow_name", "batch_id"
    )
    # Round off floating-point noise, which depends on the order in which partial sums were merged.
    prediction = F.round(
        baseline + expr("coalesce(weight * (intercept + slope * rows_in_batch), 0)"), 3
    )
    return with_corrections.select(*batches.columns, prediction.alias("predicted_ms"))


def batch_duration_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Train on sync batches started before `train_before` and return predicted and actual durations for the rest.

    Combined with the plan from `backlog_drain_rounds`, this estimates catch-up time. The returned batches are held
    out from training.
    """
    batches = filter_finished_batches(
        Source(spark, data_dir).read("sync_batches")
    ).select(
        "batch_id",
        "flow_name",
        "rows_in_batch",
        millis_between("start_time", "end_time").alias("actual_ms"),
        "start_time",
    )
    is_training = expr(f"start_time < {instant(train_before)}")
    return predict_durations(
        batches.filter(is_training), batches.filter(~is_training).drop("start_time")
    )


def refresh_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each view's refresh time on row count and estimate the size at which it equals the refresh interval.

    Beyond that size full refreshes fall behind schedule, and the view should be maintained incrementally instead.
    """
    refreshes = (
        Source(spark, data_dir)
        .read("view_refreshes")
        .filter(f"{IS_GOLD_REFRESH} AND {IS_SUCCESSFUL} AND written_rows IS NOT NULL")
    )
    with_duration = refreshes.withColumn(
        "ms", micros_between("started_at", "finished_at") / 1000
    )
    return (
        with_duration.groupBy("view_name")
        .agg(*fit_linear_regression("ms", "written_rows"))
        .selectExpr(
            "view_name",
            "points AS refreshes",
            "intercept AS base_ms",
            "slope AS ms_per_row",
            f"IF(slope > 0, ({REFRESH_INTERVAL_SECONDS * 1000} - intercept) / slope, NULL) AS rows_at_interval",
        )
    )
