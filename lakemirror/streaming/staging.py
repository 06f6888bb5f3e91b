"""Staging: decode a batch in one pass into files partitioned by table, so each table can be loaded in one write."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from lakemirror.frames import union_all
from lakemirror.model import Publication, Table
from lakemirror.operators.changes import to_versions, validate_changes
from lakemirror.operators.evolution import blanks_column, overflow
from lakemirror.sources.schemas import FEED_SCHEMA
from lakemirror.storage.files import Location, read_folders, write_decoded

# Partition folders are named `<kind>-<table>-<origin>`.
_FITTING = "fitting"
_OVERFLOWING = "overflowing"
_REJECTED = "rejected"


@dataclass(frozen=True)
class StagedBatch:
    """Decoded changes partitioned by table. Only invalid changes and those with overflow fields keep their payload.

    Methods return None when there is nothing to read, which saves the caller a Spark job.
    """

    spark: SparkSession
    publication: Publication
    folders: dict[tuple[str, ...], Location]
    schema: StructType

    @classmethod
    def write(
        cls, changes: DataFrame, publication: Publication, root: Location
    ) -> StagedBatch:
        kind = f"IF(reason IS NULL, IF(_overflow IS NULL, '{_FITTING}', '{_OVERFLOWING}'), '{_REJECTED}')"
        decoded = _decoded(changes, publication.tables).withColumns(
            {
                "blanks_column": expr(blanks_column(publication) or "false"),
                "payload": expr(
                    "IF(reason IS NULL AND _overflow IS NULL, NULL, payload)"
                ),
            }
        )
        partition = expr(
            f"concat_ws('-', {kind}, table_name, IF(is_local, 'local', 'source'))"
        )
        folders = {
            tuple(name.split("-")): folder
            for name, folder in write_decoded(decoded, partition, root).items()
        }
        return cls(root.spark, publication, folders, decoded.schema)

    def has_local_writes(self) -> bool:
        return any(origin == "local" for _, _, origin in self.folders)

    def rejected(self) -> DataFrame | None:
        return self._read([_REJECTED])

    def accepted(self) -> DataFrame | None:
        return self._read([_FITTING, _OVERFLOWING])

    def overflowing(self, name: str) -> DataFrame | None:
        """Return a table's accepted changes that have payload fields that do not fit its schema."""
        return self._read([_OVERFLOWING], name)

    def versions(self, table: Table) -> DataFrame | None:
        """Return a table's accepted changes as versions.

        If its schema has evolved since staging, changes with overflow fields are decoded again.
        """
        staged_table = self.publication[table.name]
        dfs = []
        if (
            df := self._read(
                [_FITTING, _OVERFLOWING] if table == staged_table else [_FITTING],
                table.name,
            )
        ) is not None:
            dfs.append(to_versions(df, staged_table, "_overflow"))
        if table != staged_table:
            raw_changes = self.overflowing(table.name).select(
                *StructType.fromDDL(FEED_SCHEMA).names, "table_name"
            )
            dfs.insert(
                0, to_versions(_decoded(raw_changes, [table]), table, "_overflow")
            )
        return union_all(dfs) if dfs else None

    def _read(self, kinds: Sequence[str], name: str | None = None) -> DataFrame | None:
        paths = [
            folder.path
            for (kind, table, _), folder in self.folders.items()
            if kind in kinds and name in (table, None)
        ]
        return read_folders(self.spark, paths, self.schema) if paths else None


def _decoded(changes: DataFrame, tables: Sequence[Table]) -> DataFrame:
    return validate_changes(changes, tables).withColumn("_overflow", overflow(tables))
