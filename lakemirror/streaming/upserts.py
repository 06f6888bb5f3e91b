"""A merge-on-read keyed table. Upserts are appended, so a batch reads and writes only the rows it affects."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakemirror.operators.versions import latest, latest_by_rank
from lakemirror.streaming.ranged import RangePartitionedTable


class UpsertTable(RangePartitionedTable):
    """Row versions with `_version` and `_is_deleted`, as in the mirror. The highest version per `key` is current."""

    def rows(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to `keys`."""
        versions = self.read() if keys is None else self.matching(keys)
        value_columns = versions.drop(self.key, "_version", "_is_deleted").columns
        return (
            latest_by_rank(versions, self.key)
            .filter("NOT _is_deleted")
            .select(self.key, *value_columns)
        )

    def upsert(self, updates: DataFrame, delete_if: str = "false") -> None:
        """Insert or update rows by key, and delete those that match the SQL predicate `delete_if`."""
        versions = updates.selectExpr(
            "*",
            f"{self.edition.number + 1}L AS _version",
            f"{delete_if} AS _is_deleted",
        )
        if self.name in self.edition:
            self.add(versions)
        else:
            self.create(versions)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return latest(rows, self.key)
