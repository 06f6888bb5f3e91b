"""Sources of full table snapshots for a mirror."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from lakemirror.model import Table
from lakemirror.sources.schemas import check_schema
from lakemirror.storage.files import Location


class SnapshotSource(Protocol):
    """A file or database source. Call `position` first; a snapshot taken afterwards includes every change up to it."""

    def position(self) -> int:
        """Return the source's current log position (LSN)."""

    def copy(self, table: Table) -> DataFrame:
        """Read a table snapshot using its current column names. Added columns missing from the source are omitted."""


@dataclass(frozen=True)
class SnapshotFiles:
    """Table snapshots exported to `<prefix><table>.parquet` in a directory.

    The log position is the `lsn` in `<prefix>log_position.parquet`, or `default_lsn` if that file does not exist.
    """

    folder: Location
    prefix: str
    default_lsn: int

    def position(self) -> int:
        position_file = self._file("log_position")
        return (
            position_file.read_parquet("lsn bigint").first().lsn
            if position_file.exists()
            else self.default_lsn
        )

    def copy(self, table: Table) -> DataFrame:
        file = self._file(table.name)
        file_schema = file.spark.read.parquet(file.path).schema
        column_mapping = table.names_among(file_schema.names)
        types = {
            stored_name: table.types[name]
            for name, stored_name in column_mapping.items()
        }
        check_schema(file.path, file_schema, types)
        return file.read_parquet(
            ", ".join(f"`{name}` {type_}" for name, type_ in types.items())
        ).toDF(*column_mapping)

    def _file(self, name: str) -> Location:
        return self.folder / f"{self.prefix}{name}.parquet"
