"""Operational event log for a mirror: starts, pauses and failures."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from lakemirror.functions.times import now_micros
from lakemirror.storage.files import Location
from lakemirror.storage.store import TableStore

MAX_MESSAGE_CHARS = 4000

logger = logging.getLogger(__name__)


class MirrorPaused(RuntimeError):
    """Raised when the mirror pauses on request or at a change that requires a migration. Earlier changes are committed."""


class EventLog:
    """Event log stored separately from the mirror's tables, so it is writable when they are not and during streaming."""

    def __init__(self, root: Location) -> None:
        self._store = TableStore(root)
        self._last_failure: Exception | None = None

    def info(self, message: str, **settings: object) -> None:
        self._record("info", message, settings)

    def is_paused(self) -> bool:
        return self._store.open().settings.get("paused", False)

    def set_paused(self, paused: bool) -> None:
        if paused != self.is_paused():
            self.info("paused" if paused else "resumed", paused=paused)

    @contextmanager
    def attempt(self) -> Iterator[None]:
        """Raise `MirrorPaused` if paused. Otherwise run the block, logging each failure once even across nested attempts."""
        if self.is_paused():
            raise MirrorPaused("the mirror is paused; resume it to go on")
        try:
            yield
        except Exception as exc:
            if exc is not self._last_failure:
                self._last_failure = exc
                self._record_failure(exc)
            raise

    def read(self) -> DataFrame:
        """Return all events using the `flow_log` schema."""
        return self._store.log(
            "event", "micros bigint, level string, message string"
        ).selectExpr(
            "commit_no AS log_id",
            "timestamp_micros(micros) AS error_timestamp",
            "'mirror' AS flow_name",
            "level AS error_type",
            "message AS error_message",
        )

    def _record_failure(self, exc: Exception) -> None:
        level = "info" if isinstance(exc, MirrorPaused) else "error"
        try:
            self._record(level, f"{type(exc).__name__}: {exc}", {})
        except Exception:
            logger.exception("a failed sync could not be logged")

    def _record(self, level: str, message: str, settings: dict) -> None:
        txn = self._store.open()
        txn.settings.update(settings)
        txn.record(
            "event",
            micros=now_micros(),
            level=level,
            message=message[:MAX_MESSAGE_CHARS],
        )
        txn.commit()
