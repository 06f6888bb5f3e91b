"""End-to-end smoke test of the pipeline, from raw input to verified gold views."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from lakemirror.frames import literal_rows, union_all
from lakemirror.jobs.reconciliation.gold_check import check_gold
from lakemirror.jobs.reconciliation.mirror_check import check_mirror
from lakemirror.jobs.reconciliation.probes import sync_and_decode
from lakemirror.operators.versions import latest
from lakemirror.plans.views import DAILY_REVENUE, HEADLINE_CENTS
from lakemirror.warehouse import Warehouse

STAGES = ("mirror_stream", "gold_redeploy", "verify_mirror", "verify_gold")

_SCHEMA = "stage_no int, stage string, passed boolean, row_count bigint, revenue_cents bigint, elapsed_ms bigint"

logger = logging.getLogger(__name__)


def smoke_end_to_end(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sync the mirror, deploy gold and verify both on a single warehouse, stopping at the first failed stage.

    Returns one row per executed stage, with the mirror's live row count or gold's row count and revenue after that
    stage. Each stage runs on the state left by earlier stages, including their probe writes.
    """
    stage_results = _run_stages(Warehouse(spark, data_dir, work_dir))
    report = []
    for stage_no, stage in enumerate(STAGES, start=1):
        started_at = time.monotonic()
        try:
            passed, row_count, revenue_cents = next(stage_results)
        except Exception:
            logger.exception("stage %s did not finish", stage)
            passed, row_count, revenue_cents = False, None, None
        report.append(
            (
                stage_no,
                stage,
                passed,
                row_count,
                revenue_cents,
                round((time.monotonic() - started_at) * 1000),
            )
        )
        if not passed:
            break
    return literal_rows(spark, report, _SCHEMA)


def _run_stages(warehouse: Warehouse) -> Iterator[tuple[bool, int, int | None]]:
    """Run the stages lazily, yielding `(passed, row_count, revenue_cents)` after each."""
    source = sync_and_decode(warehouse)
    yield True, _count_mirror_rows(warehouse), None
    warehouse.deploy_gold()
    yield True, *_compute_gold_totals(warehouse)
    yield all(
        check.passed for check in check_mirror(warehouse, source)
    ), _count_mirror_rows(warehouse), None
    yield all(
        check.matches for check in check_gold(warehouse, source)
    ), *_compute_gold_totals(warehouse)


def _count_mirror_rows(warehouse: Warehouse) -> int:
    mirror_state = warehouse.mirror.read()
    latest_versions = latest(
        mirror_state.key_versions(),
        "table_name",
        "row_key",
        order=mirror_state.version_order,
    )
    return latest_versions.filter("NOT _is_deleted").count()


def _compute_gold_totals(warehouse: Warehouse) -> tuple[int, int]:
    """Return the row count across all gold views and the total revenue in cents."""
    gold = warehouse.gold.store.open()
    view_amounts = union_all(
        gold.read(name).select(cents_column)
        for name, cents_column in HEADLINE_CENTS.items()
    )
    return tuple(
        view_amounts.selectExpr(
            "count(*)", f"coalesce(sum({HEADLINE_CENTS[DAILY_REVENUE.name]}), 0)"
        ).first()
    )
