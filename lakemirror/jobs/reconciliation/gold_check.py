"""Acceptance checks for the stored gold layer. They write real probe changes to the source's outbox."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakemirror.frames import parallel_map, literal_rows, run_concurrently, union_all
from lakemirror.jobs.reconciliation.probes import probe_gold, sync_and_decode
from lakemirror.operators.compare import diff_rows, align_by_key, tables_equal
from lakemirror.plans.recompute import select_comparable_columns, recompute
from lakemirror.plans.shared import SharedInputs
from lakemirror.plans.views import HEADLINE_CENTS, SHOP_VIEWS, View
from lakemirror.sources.source import Source
from lakemirror.storage.files import TABLE_CODEC, materialize
from lakemirror.storage.store import StoreTransaction, TableStore
from lakemirror.warehouse import Warehouse

POLL_SECONDS = 2
DEADLINE_SECONDS = 90

_CHECK_SCHEMA = """
    phase string, view_name string, gold_rows bigint, total_cents bigint, changed_rows bigint, matches boolean"""
_CONVERGENCE_SCHEMA = """
    view_name string, gold_rows bigint, matches boolean, elapsed_ms bigint, within_deadline boolean, polls int"""

logger = logging.getLogger(__name__)


class GoldCheckResult(NamedTuple):
    phase: str
    view_name: str
    gold_rows: int
    total_cents: int
    changed_rows: int
    matches: bool


class ConvergenceResult(NamedTuple):
    view_name: str
    gold_rows: int
    matches: bool
    elapsed_ms: int
    within_deadline: bool
    polls: int


def verify_gold(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Verify that every gold view matches the source row for row, before and after four edge-case probe changes.

    `changed_rows` shows that the probes propagated to each view. The probes are real writes and are not rolled back, so
    pass a `work_dir` only if that warehouse is safe to modify.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    return literal_rows(
        spark, check_gold(warehouse, sync_and_decode(warehouse)), _CHECK_SCHEMA
    )


def check_gold(warehouse: Warehouse, source: Source) -> list[GoldCheckResult]:
    """Deploy gold and compare it with the source, then replicate the probes through the mirror and compare again.

    Mismatched rows are tagged by side and written to `<work_dir>/mismatches/<view>`, in a table named after the phase.
    """
    spark, gold = warehouse.spark, warehouse.gold

    def build_expected_views(inputs: SharedInputs) -> dict[View, DataFrame]:
        """Build each view's query plan, pinned to the current source files so that later writes do not affect it."""
        return dict(
            parallel_map(
                spark, lambda view: (view, recompute(view.name, inputs)), SHOP_VIEWS
            )
        )

    def compare_views(
        phase: str, snapshot: StoreTransaction, expected: dict[View, DataFrame]
    ) -> list[GoldCheckResult]:
        return parallel_map(
            spark,
            lambda view: _compare_view(
                warehouse, phase, view, expected[view], snapshot, baseline
            ),
            expected,
        )

    def probe_and_compare() -> list[GoldCheckResult]:
        probe_gold(source)
        with SharedInputs(source, SHOP_VIEWS) as inputs_after:
            _, expected_after = run_concurrently(
                spark,
                lambda: gold.refresh(warehouse.sync()),
                lambda: build_expected_views(inputs_after),
            )
            return compare_views("after", gold.store.open(), expected_after)

    with SharedInputs(source, SHOP_VIEWS) as inputs_before:
        _, expected_before = run_concurrently(
            spark, warehouse.deploy_gold, lambda: build_expected_views(inputs_before)
        )
        baseline = gold.store.open()
        results_before, results_after = run_concurrently(
            spark,
            lambda: compare_views("before", baseline, expected_before),
            probe_and_compare,
        )
    return results_before + results_after


def _compare_view(
    warehouse: Warehouse,
    phase: str,
    view: View,
    expected: DataFrame,
    snapshot: StoreTransaction,
    baseline: StoreTransaction,
) -> GoldCheckResult:
    actual = snapshot.read(view.name)
    mismatches = diff_rows(expected, select_comparable_columns(view.name, actual))
    metric_inputs = [
        actual.selectExpr(f"{HEADLINE_CENTS[view.name]} AS cents", "false AS differs"),
        mismatches.select("side"),
    ]
    if snapshot is not baseline:
        metric_inputs.append(
            align_by_key(
                view.key, actual.columns, old=baseline.read(view.name), new=actual
            ).select("differs")
        )
    metric_exprs = (
        "count(cents)",
        "coalesce(sum(cents), 0)",
        "count_if(differs)",
        "count(side) = 0",
    )
    result = GoldCheckResult(
        phase, view.name, *union_all(metric_inputs).selectExpr(*metric_exprs).first()
    )
    if not result.matches:
        TableStore(warehouse.home / "mismatches" / view.name).publish(phase, mismatches)
        logger.warning(
            "view %s differs from the source %s the probes", view.name, phase
        )
    return result


def live_convergence_probe(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval_seconds: float = 1,
    deadline_seconds: float = DEADLINE_SECONDS,
) -> DataFrame:
    """Write probes while the mirror and gold streams run, then poll each view until it matches the source or times out.

    `elapsed_ms` is measured from the write to the first matching poll, or to the last poll if none matched.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    source = sync_and_decode(warehouse)
    warehouse.deploy_gold()
    with warehouse.running(interval_seconds, interval_seconds) as streams, SharedInputs(
        source, SHOP_VIEWS
    ) as inputs:
        probe_gold(source)
        written_at = time.monotonic()

        def await_convergence(view: View) -> ConvergenceResult:
            expected = materialize(recompute(view.name, inputs), codec=TABLE_CODEC)
            return _poll_until_converged(
                warehouse, streams, view, expected, written_at, deadline_seconds
            )

        return literal_rows(
            spark,
            parallel_map(spark, await_convergence, SHOP_VIEWS),
            _CONVERGENCE_SCHEMA,
        )


def _poll_until_converged(
    warehouse: Warehouse,
    streams: Sequence[StreamingQuery],
    view: View,
    expected: DataFrame,
    written_at: float,
    deadline_seconds: float,
) -> ConvergenceResult:
    last_compared_commit = None
    for poll_count in count(1):
        polled_at = time.monotonic()
        snapshot = warehouse.gold.store.open()
        actual = snapshot.read(view.name)
        within_deadline = polled_at - written_at <= deadline_seconds
        matches = snapshot.number != last_compared_commit and tables_equal(
            expected, select_comparable_columns(view.name, actual)
        )
        if matches or not within_deadline:
            elapsed_ms = round((polled_at - written_at) * 1000)
            return ConvergenceResult(
                view.name,
                actual.count(),
                matches,
                elapsed_ms,
                matches and within_deadline,
                poll_count,
            )
        for stream in streams:
            if error := stream.exception():
                raise error
        last_compared_commit = snapshot.number
        time.sleep(max(0.0, polled_at + POLL_SECONDS - time.monotonic()))
