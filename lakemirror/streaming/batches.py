"""Helpers for processing a stream's micro-batches with `foreachBatch`."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakemirror.storage.files import Location
from lakemirror.storage.store import StoreTransaction


@dataclass(frozen=True)
class Batch:
    """A micro-batch of rows. `position` identifies it within a stream and is stable across replays."""

    rows: DataFrame
    position: str | None = None

    def claim(self, txn: StoreTransaction) -> bool:
        """Record this batch's position in the transaction. Return False if the batch was already committed.

        Spark can replay its last batch after a restart. The position is committed atomically with the batch's writes,
        so a replay is skipped if and only if those writes were committed.
        """
        if self.position is None:
            return True
        is_replay = txn.settings.get("position") == self.position
        txn.settings["position"] = self.position
        return not is_replay


def start(
    stream_df: DataFrame,
    checkpoint: Location,
    handler: Callable[[Batch], object],
    interval_seconds: float | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler` per micro-batch, triggered every `interval_seconds` or, if None, `availableNow`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so batch IDs that restart under a new one are not mistaken for replays.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(Batch(batch_df, f"{query_id}-{batch_id}"))

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint.path
    )
    if interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{round(interval_seconds * 1000)} milliseconds"
        )
    return writer.foreachBatch(process_batch).start()


def process_available(
    stream_df: DataFrame,
    checkpoint: Location,
    handler: Callable[[Batch], object],
    interval_seconds: float | None = None,
    output_mode: str = "append",
) -> None:
    """Process all available data, then stop the query. If `handler` fails, re-raise its original exception."""
    errors = []

    def run_and_capture_errors(batch: Batch) -> None:
        try:
            handler(batch)
        except Exception as exc:
            errors.append(exc)
            raise

    query = start(
        stream_df, checkpoint, run_and_capture_errors, interval_seconds, output_mode
    )
    try:
        if interval_seconds is None:
            query.awaitTermination()
        else:
            query.processAllAvailable()
    except Exception:
        if errors:
            raise errors[0] from None
        raise
    finally:
        query.stop()
