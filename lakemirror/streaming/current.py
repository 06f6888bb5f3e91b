"""Current-state table holding the latest row per key, without history (SCD Type 1)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakemirror.model import Table
from lakemirror.operators.versions import latest, live
from lakemirror.storage.files import Location
from lakemirror.storage.store import TableStore
from lakemirror.streaming.upserts import UpsertTable


class CurrentTable:
    """A merge-on-read table: merges append changed rows, and compaction rewrites only the affected key ranges.

    Deleted keys are kept as tombstones, so replayed or out-of-order batches cannot restore them.
    """

    def __init__(self, root: Location, table: Table) -> None:
        self.store = TableStore(root)
        self._table = table
        self._columns = [*table.columns, "_version", "_is_deleted"]

    def create(self, versions_df: DataFrame) -> CurrentTable:
        """Initialize the table from one version per key, such as a snapshot, unless it already exists."""
        target = self._open()
        if target.edition.number == 0:
            target.create(versions_df.select(*self._columns))
            target.edition.commit()
        return self

    def merge(self, versions_df: DataFrame) -> None:
        """Apply inserts, updates and deletes atomically, keeping the highest stored or incoming version per key."""
        target = self._open()
        target.add(latest(versions_df.select(*self._columns), self._table.key))
        target.edition.commit()

    def compact(self) -> DataFrame:
        """Compact to one stored row per key and return the non-deleted rows. Merges also compact periodically."""
        target = self._open()
        target.compact()
        target.edition.commit()
        return target.read().filter("NOT _is_deleted").drop("_is_deleted")

    def rows(self) -> DataFrame:
        return live(self._open().read(), self._table.key).drop("_is_deleted")

    def _open(self) -> UpsertTable:
        return UpsertTable(self.store.open(), self._table.name, self._table.key)
