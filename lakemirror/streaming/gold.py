"""Keep the gold layer in sync with the mirror."""

from __future__ import annotations

import time

from pyspark.sql.streaming import StreamingQuery

from lakemirror.plans.gold import REFRESH_INTERVAL_SECONDS, GoldLayer
from lakemirror.storage.files import new_scratch_folder
from lakemirror.streaming.batches import start
from lakemirror.streaming.mirror import Mirror


class GoldRefresher:
    """Refreshes the gold layer from one mirror commit at a time. Failed views are logged and retried on the next refresh."""

    def __init__(
        self,
        mirror: Mirror,
        gold: GoldLayer,
        interval_seconds: float = REFRESH_INTERVAL_SECONDS,
    ) -> None:
        self._mirror = mirror
        self._gold = gold
        self._interval_seconds = interval_seconds
        self._reflected_commit: int | None = None
        self._due = time.monotonic()

    def catch_up(self) -> None:
        """Refresh now, unless the gold layer already reflects the mirror's latest commit."""
        state = self._mirror.read()
        if state.edition.number != self._reflected_commit:
            self._due = time.monotonic() + self._interval_seconds
            failures = self._gold.refresh(state)
            self._reflected_commit = None if failures else state.edition.number

    def catch_up_if_due(self) -> None:
        if time.monotonic() >= self._due:
            self.catch_up()

    def start(self) -> StreamingQuery:
        """Start a periodic refresh query, separate from the mirror's stream so that neither blocks the other."""
        spark = self._gold.spark
        trigger_df = (
            spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return start(
            trigger_df,
            new_scratch_folder(spark),
            lambda _batch: self.catch_up(),
            self._interval_seconds,
        )
