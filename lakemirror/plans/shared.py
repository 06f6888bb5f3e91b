"""Caching of live rows that multiple views read, so that each shared input is deduplicated only once."""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakemirror.operators.versions import VersionedTables
from lakemirror.plans.views import View


class SharedInputs(VersionedTables):
    """Context manager around `tables` that caches inputs shared by multiple views and unpersists them on exit."""

    def __init__(self, tables: VersionedTables, views: Sequence[View]) -> None:
        self.spark = tables.spark
        self.publication = tables.publication
        self.has_local_writes = tables.has_local_writes
        self._tables = tables
        self._views = [view for view in views if view.shares_inputs and view.fields]
        self._cached: dict[str, DataFrame] = {}
        self._lock = threading.Lock()

    def __enter__(self) -> SharedInputs:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for df in self._cached.values():
            df.unpersist()

    def of(self, view: View) -> VersionedTables:
        """Return this wrapper if the view shares its inputs, otherwise the underlying tables."""
        return self if view in self._views else self._tables

    def versions(self, name: str) -> DataFrame:
        return self._tables.versions(name)

    def live(self, name: str) -> DataFrame:
        consumers = [view for view in self._views if name in view.inputs]
        if len(consumers) < 2:
            return self._tables.live(name)
        with self._lock:
            if name not in self._cached:
                df = self._tables.live(name)
                fields = (
                    field
                    for view in consumers
                    for field in view.fields
                    if f"{name}.{field}" not in view.ignores
                )
                required = {self.publication[name].key, *fields}
                self._cached[name] = df.select(
                    *(column for column in df.columns if column in required)
                ).persist()
            return self._cached[name]
