"""Streaming readers for a change feed stored as Parquet or JSON Lines files."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

from lakemirror.functions.payload import JSON_TIME_OPTIONS
from lakemirror.sources.schemas import FEED_SCHEMA
from lakemirror.storage.files import Location

REPLAY_BATCHES = 3

# Process a large backlog in micro-batches of this size, so that a failure only requires reprocessing one of them.
MAX_BATCH_BYTES = 256 * 2**30

# By default Spark ignores files a week older than the newest one, but late-arriving changes must never be dropped.
_MAX_FILE_AGE = "36500d"

# A batch of one small file would be read by a single task.
_MIN_FILES_PER_BATCH = 4

# A malformed line is a transport error, not a single bad change, and must not be mistaken for an unpublished row.
_FORMAT_OPTIONS = {"parquet": {}, "json": {**JSON_TIME_OPTIONS, "mode": "FAILFAST"}}


def stream_feed(
    location: Location, file_format: str = "parquet", batch_bytes: int | None = None
) -> DataFrame:
    """Stream a feed directory or single file in micro-batches capped by `batch_bytes` and `MAX_BATCH_BYTES`."""
    limits = {
        "maxFileAge": _MAX_FILE_AGE,
        "maxBytesPerTrigger": min(batch_bytes or MAX_BATCH_BYTES, MAX_BATCH_BYTES),
    }
    reader = location.spark.readStream.format(file_format).schema(FEED_SCHEMA)
    return reader.options(**limits, **_FORMAT_OPTIONS[file_format]).load(location.glob)


def replay_feed(
    feed: Location,
    replay_dir: Location,
    batches: int = REPLAY_BATCHES,
    file_format: str = "parquet",
) -> DataFrame:
    """Replay a stored Parquet feed in roughly `batches` micro-batches, or more if its size requires it.

    A feed with enough files is read in place. Otherwise, or if another format is requested, it is first rewritten as
    multiple files in `replay_dir`. This happens only once, so a restarted stream sees the files it has already read.
    """
    df = feed.read_parquet(FEED_SCHEMA)
    if not replay_dir.exists():
        if file_format == "parquet" and len(df.inputFiles()) >= batches:
            return stream_feed(feed, batch_bytes=_get_bytes_per_batch(feed, batches))
        staging_dir = Location(replay_dir.spark, f"{replay_dir.path}-drafts").fresh()
        writer = df.write.option(
            "maxRecordsPerFile", ceil(df.count() / (batches * _MIN_FILES_PER_BATCH))
        )
        writer.options(**_FORMAT_OPTIONS[file_format]).save(
            staging_dir.path, file_format
        )
        staging_dir.move_to(replay_dir)
    return stream_feed(
        replay_dir, file_format, _get_bytes_per_batch(replay_dir, batches)
    )


def _get_bytes_per_batch(location: Location, batches: int) -> int:
    """Return the average batch size in bytes plus some headroom, since files cannot be split across batches."""
    return ceil(1.15 * location.size() / batches)
