"""Tables represented as an initial snapshot plus the versions produced by later changes."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame

from lakemirror.operators.versions import VersionedTables


class ChangeHistory(VersionedTables):
    @abstractmethod
    def snapshot_versions(self, name: str) -> DataFrame:
        """Return a table's snapshot as version 0."""

    @abstractmethod
    def change_versions(self, name: str) -> DataFrame:
        """Return the versions produced by a table's accepted changes, including duplicate deliveries."""

    def versions(self, name: str, *columns: str) -> DataFrame:
        """Return deduplicated versions. Pass `columns` to prune the others before the deduplication shuffle."""
        snapshot = self.snapshot_versions(name)
        changes = self.change_versions(name)
        projection = (
            [self.publication[name].key, "_version", "_is_deleted", *columns]
            if columns
            else changes.columns
        )
        return snapshot.select(*projection).unionByName(
            changes.select(*projection).distinct()
        )

    def deliveries(self, name: str) -> DataFrame:
        changes = self.change_versions(name)
        return (
            self.snapshot_versions(name).select(*changes.columns).unionByName(changes)
        )

    def keeping(
        self, filter_changes: Callable[[DataFrame], DataFrame]
    ) -> ChangeHistory:
        """Return a partial history with `filter_changes` applied to each table's `change_versions`."""
        return _PartialHistory(
            self, lambda name: filter_changes(self.change_versions(name))
        )

    def snapshot_only(self) -> ChangeHistory:
        """Return the tables as of the snapshot, with no changes applied."""
        return _PartialHistory(self, lambda name: self.snapshot_versions(name).limit(0))


class _PartialHistory(ChangeHistory):
    def __init__(
        self, full_history: ChangeHistory, get_changes: Callable[[str], DataFrame]
    ) -> None:
        self.spark = full_history.spark
        self.publication = full_history.publication
        self._whole = full_history
        self._changes = get_changes

    def snapshot_versions(self, name: str) -> DataFrame:
        return self._whole.snapshot_versions(name)

    def change_versions(self, name: str) -> DataFrame:
        return self._changes(name)
