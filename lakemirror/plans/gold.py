"""Materialized gold tables. A refresh fully recomputes and replaces a view; a failure keeps the last good result."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from lakemirror.frames import parallel_map
from lakemirror.functions.times import now_micros
from lakemirror.operators.versions import VersionedTables
from lakemirror.plans.shared import SharedInputs
from lakemirror.plans.views import SHOP_VIEWS, View
from lakemirror.storage.files import Location
from lakemirror.storage.store import StoreTransaction, TableNotFoundError, TableStore

REFRESH_INTERVAL_SECONDS = 10

logger = logging.getLogger(__name__)


class InvalidViewError(ValueError):
    """Raised when a view definition is malformed or cannot be resolved against its input tables."""


class GoldLayer:
    """Gold tables, stored in a separate directory so that they survive a rebuild of the mirror.

    If several views have the same name, the last one is used.
    """

    def __init__(self, root: Location, views: Sequence[View] = SHOP_VIEWS) -> None:
        self.spark = root.spark
        self.store = TableStore(root)
        self.views = tuple({view.name: view for view in views}.values())

    def read(self, name: str) -> DataFrame:
        """Return a view's last successful result. Later refreshes do not affect the returned DataFrame."""
        return self.store.open().read(name)

    def deploy(self, tables: VersionedTables) -> None:
        """Create or replace all views and refresh them immediately. Unlike `refresh`, this raises on any failure."""
        missing = sorted(
            {
                name
                for view in self.views
                for name in view.inputs
                if not tables.has(name)
            }
        )
        if missing:
            raise TableNotFoundError(
                f"cannot deploy gold before the mirror has these tables: {', '.join(missing)}"
            )
        with SharedInputs(tables, self.views) as inputs:
            plans = dict(
                parallel_map(
                    self.spark,
                    lambda view: (view, _build_validated_plan(view, inputs.of(view))),
                    self.views,
                )
            )
            if failures := self._refresh(plans.get):
                raise next(iter(failures.values()))

    def refresh(self, tables: VersionedTables) -> dict[str, Exception]:
        """Recompute every view, commit those that succeed, log all attempts, and return the failures by view name."""
        with SharedInputs(tables, self.views) as inputs:
            failures = self._refresh(
                lambda view: view.over(inputs.of(view)).orderBy(*view.key)
            )
        for name, failure in failures.items():
            logger.warning(
                "view %s keeps serving its last result, because its refresh failed: %s",
                name,
                failure,
            )
        return failures

    def refresh_log(self) -> DataFrame:
        """Return one row per attempt in the `view_refreshes` schema; `retry` counts consecutive failures."""
        entries = self.store.log(
            "refresh",
            "view_name string, started bigint, finished bigint, written_rows bigint, error_text string, retry bigint",
        )
        return entries.selectExpr(
            "commit_no AS refresh_id",
            "'mirror' AS flow_name",
            "'gold' AS database_name",
            "view_name",
            "timestamp_micros(started) AS started_at",
            "timestamp_micros(finished) AS finished_at",
            "written_rows",
            "error_text",
            "retry",
        )

    def _refresh(self, get_plan: Callable[[View], DataFrame]) -> dict[str, Exception]:
        txn = self.store.open()
        results = parallel_map(
            self.spark, lambda view: _try_refresh_view(txn, view, get_plan), self.views
        )
        txn.commit()
        return {
            view.name: failure
            for view, failure in zip(self.views, results, strict=True)
            if failure
        }


def _build_validated_plan(view: View, tables: VersionedTables) -> DataFrame:
    try:
        return view.over(tables).orderBy(*view.key)
    except AnalysisException as error:
        raise InvalidViewError(f"view {view.name} is not valid: {error}") from error


def _try_refresh_view(
    txn: StoreTransaction, view: View, get_plan: Callable[[View], DataFrame]
) -> Exception | None:
    started = now_micros()
    written_rows = None
    failure = None
    try:
        written_rows = txn.replace(view.name, get_plan(view)).count()
    except Exception as error:
        failure = error
    retries = txn.settings.setdefault("retries", {})
    retries[view.name] = retries.get(view.name, 0) + 1 if failure else 0
    txn.record(
        "refresh",
        view_name=view.name,
        started=started,
        finished=now_micros(),
        written_rows=written_rows,
        error_text=f"{type(failure).__name__}: {failure}" if failure else "",
        retry=retries[view.name],
    )
    return failure
