"""Parquet table store with atomic multi-table commits.

Neither overwriting a Parquet folder nor appending to several is atomic. Each write therefore goes to a new folder,
and a small numbered commit file lists the folders that make up each table. Readers use the latest commit and
never see partial writes. A store supports one writer at a time; a concurrent writer fails on commit.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from lakemirror.frames import literal_rows, empty_frame
from lakemirror.storage.files import (
    TABLE_CODEC,
    Location,
    ManagedFolder,
    materialize,
    read_folders,
    write_partitions,
)

# Retention period for replaced files, so queries started on an earlier commit can finish.
READER_GRACE_SECONDS = 3600

# Each append adds a folder, often a small one. They are compacted into one at this threshold.
MAX_APPENDS = 64

# Number of commits whose log entries are consolidated into one file, so log reads open fewer files.
COMMITS_PER_LOG_FILE = 256

_DEFAULT_PARTITION = "whole"
_RECENT = "recent"

# Data folders created by the current run, keyed by store root. Only these are ever deleted.
_own_folders: dict[str, dict[str, ManagedFolder]] = {}


class TableNotFoundError(LookupError):
    """Raised when the requested table does not exist in the store."""


class RetiredFolder(NamedTuple):
    """A replaced data folder whose retention period has expired."""

    table: str
    path: str
    bytes: int
    removed: bool


class TableStore:
    def __init__(
        self, root: Location, reader_grace_seconds: float = READER_GRACE_SECONDS
    ) -> None:
        self.spark = root.spark
        self.root = root
        self.data = root / "tables"
        self._commits = root / "commits"
        self._logs = root / "logs"
        self._reader_grace_seconds = reader_grace_seconds
        self._known_number = 0
        self._own_folders = _own_folders.setdefault(root.path, {})
        self._replaced_at: dict[str, float] = {}

    def open(self) -> StoreTransaction:
        """Open a transaction on the latest commit."""
        number = self._latest_number()
        if number == 0:
            return StoreTransaction(self)
        commit = json.loads(self._commit_file(number).read_text())
        return StoreTransaction(self, number, commit["tables"], commit["settings"])

    def publish(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite one table in its own commit and return the stored rows."""
        txn = self.open()
        stored_df = txn.replace(table, rows)
        txn.commit()
        return stored_df

    def publish_split(
        self, tables: Sequence[str], rows: DataFrame, table: Column
    ) -> StoreTransaction:
        """Overwrite several tables in one pass and one commit, routing each row by the `table` expression."""
        txn = self.open()
        partition_folders = write_partitions(rows, table, self._new_folder("split"))
        for name in tables:
            txn.tables[name] = {
                "parts": (
                    {_DEFAULT_PARTITION: [self._relative(partition_folders[name])]}
                    if name in partition_folders
                    else {}
                )
            }
            txn.declare(name, rows.schema)
        txn.commit()
        return txn

    def log(self, kind: str, schema: str) -> DataFrame:
        """Return all committed log entries of the given kind, each with its `commit_no`."""
        files, compacted_logs, latest_number = (
            [],
            set(self._logs.names()),
            self._latest_number(),
        )
        for first in range(1, latest_number + 1, COMMITS_PER_LOG_FILE):
            commit_files = map(
                self._commit_file,
                range(first, min(first + COMMITS_PER_LOG_FILE, latest_number + 1)),
            )
            files += (
                [self._logs / f"{first}.json"]
                if f"{first}.json" in compacted_logs
                else commit_files
            )
        if not files:
            return empty_frame(self.spark, f"commit_no bigint, {schema}")
        reader = self.spark.read.schema(
            f"number bigint, log struct<{kind}: array<struct<{schema}>>>"
        )
        return reader.json([file.path for file in files]).selectExpr(
            "number AS commit_no", f"inline(log.{kind})"
        )

    def vacuum(self, grace_seconds: float) -> list[RetiredFolder]:
        """List folders replaced at least `grace_seconds` ago and delete those created by the current run.

        Folders from earlier runs are only reported, for manual cleanup. Active folders and in-progress writes
        have never been replaced, so they are not eligible.
        """
        active_folders = self.open().folders()
        all_folders = (
            f"{table}/{name}"
            for table in self.data.names()
            for name in (self.data / table).names()
        )
        unused_df = literal_rows(
            self.spark,
            [(folder,) for folder in all_folders if folder not in active_folders],
            "folder string",
        )
        replacements = (
            self.log("replaced", "folder string, time double")
            .join(unused_df, "folder")
            .groupBy("folder")
        )
        cutoff = time.time() - grace_seconds
        return [
            self._retire(folder)
            for folder, replaced_at in sorted(replacements.max("time").collect())
            if replaced_at <= cutoff
        ]

    def _commit_file(self, number: int) -> Location:
        return self._commits / f"{number:020d}.json"

    def _latest_number(self) -> int:
        """Find the latest commit number by exponential search. Numbers are contiguous, so no listing is needed."""
        number, step = self._known_number, 1
        while step:
            if self._commit_file(number + step).exists():
                number, step = number + step, step * 2
            else:
                step //= 2
        self._known_number = number
        return number

    def _new_folder(self, table: str) -> ManagedFolder:
        folder = (self.data / table).fresh()
        self._own_folders[self._relative(folder)] = folder
        return folder

    def _relative(self, folder: Location) -> str:
        return folder.path.removeprefix(f"{self.data.path}/")

    def _commit(self, txn: StoreTransaction) -> None:
        number = txn.number + 1
        now = time.time()
        active_folders = txn.folders()
        replaced_folders = sorted(self.open().folders() - active_folders)
        log = txn._log | {
            "replaced": [{"folder": folder, "time": now} for folder in replaced_folders]
        }
        commit = {
            "number": number,
            "tables": txn.tables,
            "settings": txn.settings,
            "log": log,
        }
        self._publish_file(self._commit_file(number), json.dumps(commit))
        if number % COMMITS_PER_LOG_FILE == 0:
            self._gather_log(range(number - COMMITS_PER_LOG_FILE + 1, number + 1))
        for folder, replaced_at in list(self._replaced_at.items()):
            if now - replaced_at >= self._reader_grace_seconds:
                del self._replaced_at[folder]
                if folder in self._own_folders and folder not in active_folders.union(
                    replaced_folders
                ):
                    self._own_folders.pop(folder).remove()
        self._replaced_at.update(dict.fromkeys(replaced_folders, now))

    def _publish_file(self, file: Location, text: str) -> None:
        temp_file = self._commits.fresh(".")
        temp_file.write_text(text)
        temp_file.move_to(file)

    def _gather_log(self, commit_numbers: range) -> None:
        commits = (
            json.loads(self._commit_file(number).read_text())
            for number in commit_numbers
        )
        lines = (
            json.dumps({"number": commit["number"], "log": commit["log"]})
            for commit in commits
        )
        self._publish_file(
            self._logs.make_folder() / f"{commit_numbers[0]}.json", "\n".join(lines)
        )

    def _retire(self, folder: str) -> RetiredFolder:
        location = self.data / folder
        managed_folder = self._own_folders.pop(folder, None)
        size = location.size()
        if managed_folder:
            managed_folder.remove()
        return RetiredFolder(
            folder.partition("/")[0],
            location.path,
            size,
            removed=managed_folder is not None,
        )


@dataclass
class StoreTransaction:
    """A consistent snapshot of a store, isolated from later commits. Its writes are invisible to others until `commit`."""

    store: TableStore
    number: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    settings: dict = field(default_factory=dict)
    _log: dict[str, list[dict]] = field(default_factory=dict)

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def parts(self, table: str) -> dict[str, list[str]]:
        """Return the folders of each table partition, relative to the store's data folder."""
        if table not in self.tables:
            raise TableNotFoundError(
                f"there is no table {table} in {self.store.root.path}"
            )
        return self.tables[table]["parts"]

    def paths(self, table: str, parts: Iterable[str] | None = None) -> list[str]:
        partition_folders = self.parts(table)
        selected = partition_folders if parts is None else parts
        return [
            (self.store.data / folder).path
            for partition in selected
            for folder in partition_folders.get(partition, ())
        ]

    def folders(self) -> set[str]:
        """Return the top-level folder of every write still referenced by a table."""
        referenced = (
            folder
            for table in self.tables
            for folders in self.parts(table).values()
            for folder in folders
        )
        return {"/".join(folder.split("/")[:2]) for folder in referenced}

    def read(self, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a table or selected partitions. Columns added after a file was written are null for its rows."""
        return read_folders(
            self.store.spark, self.paths(table, parts), self.schema(table)
        )

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self.tables[table]["schema"])

    def declare(self, table: str, schema: StructType | str) -> None:
        """Set a table's schema, creating an empty table if it does not exist."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.tables.setdefault(table, {"parts": {}})[
            "schema"
        ] = schema.toNullable().jsonValue()

    def add(
        self,
        table: str,
        rows: DataFrame,
        partition: str,
        rows_per_file: int | None = None,
    ) -> DataFrame:
        """Append `rows` to a partition as a new folder and return the stored rows."""
        folder = self.store._new_folder(table)
        stored_df = materialize(rows, folder, rows_per_file, TABLE_CODEC)
        self.declare(table, rows.schema)
        self.parts(table).setdefault(partition, []).append(self.store._relative(folder))
        return stored_df

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append `rows`, which may add columns to the schema, and return the stored rows."""
        if table in self and len(self.paths(table, [_RECENT])) >= MAX_APPENDS:
            self.add(
                table, self.read(table, [_RECENT]).hint("rebalance"), _DEFAULT_PARTITION
            )
            del self.parts(table)[_RECENT]
        return self.add(table, rows, _RECENT)

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table as a single partition and return the stored rows. A failed write leaves it unchanged."""
        stored_df = self.add(table, rows, _DEFAULT_PARTITION)
        self.tables[table]["parts"] = {
            _DEFAULT_PARTITION: self.parts(table)[_DEFAULT_PARTITION][-1:]
        }
        return stored_df

    def replace_parts(
        self,
        table: str,
        rows: DataFrame,
        partition_expr: Column,
        order: Sequence[str],
        emptied: Iterable[str] = (),
    ) -> None:
        """Overwrite the partitions present in `rows`, sorted by `order`. Others are kept unless listed in `emptied`."""
        partition_folders = write_partitions(
            rows, partition_expr, self.store._new_folder(table), order
        )
        self.declare(table, rows.schema)
        for name in emptied:
            self.parts(table).pop(name, None)
        self.parts(table).update(
            {
                name: [self.store._relative(folder)]
                for name, folder in partition_folders.items()
            }
        )

    def record(self, kind: str, **entry: object) -> None:
        """Stage a log entry to be committed atomically with the table changes."""
        self._log.setdefault(kind, []).append(entry)

    def commit(self) -> None:
        """Commit all pending writes and log entries."""
        self.store._commit(self)
        self.number += 1
        self._log = {}
