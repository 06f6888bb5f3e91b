"""Writes to the source, stored as change files alongside its feed so that the input tables are never modified."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakemirror.sources.schemas import FEED_SCHEMA
from lakemirror.storage.files import Location, materialize, read_folders


@dataclass(frozen=True)
class Outbox:
    """An append-only directory of feed rows. Deliveries are atomic, so readers never see a partial transaction."""

    root: Location

    @property
    def _delivered(self) -> Location:
        return self.root / "delivered"

    def is_empty(self) -> bool:
        return not self._delivered.names()

    def deliver(self, feed: DataFrame) -> DataFrame:
        """Append feed rows, which may have extra columns, and return the stored rows."""
        staging_dir = (self.root / "drafts").fresh()
        materialize(feed, staging_dir)
        delivery_dir = self._delivered.make_folder().fresh()
        staging_dir.move_to(delivery_dir)
        return delivery_dir.read_parquet(feed.schema)

    def read(self, schema: str = FEED_SCHEMA) -> DataFrame:
        """Read all deliveries so far. Explicit paths stop Spark from treating reads at different times as identical."""
        paths = [(self._delivered / name).path for name in self._delivered.names()]
        return read_folders(self.root.spark, paths, schema)

    def stream(self) -> DataFrame:
        reader = self.root.spark.readStream.schema(FEED_SCHEMA)
        return reader.parquet(
            self._delivered.make_folder().path, recursiveFileLookup=True
        )
