"""Keyed streaming state, range-partitioned so that a batch reads only the files that may contain its keys."""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    from_json,
    lit,
    try_element_at,
    when,
)

from lakemirror.operators.joins import MAX_BROADCAST_ROWS, lookup
from lakemirror.storage.files import read_folders
from lakemirror.storage.store import StoreTransaction

ROWS_PER_FILE = 2_000_000

# An append may span all keys, so every lookup may have to read it. At this limit, appends are compacted into the base.
MAX_APPENDS = 16

# A base folder is retained while any of its files is referenced. At this limit, the whole base is rewritten.
MAX_BASE_FOLDERS = 256

_BASE, _APPENDS = "base", "appends"
_RANGES_FILE = "_ranges.json"

# The min and max key of each file.
FileKeyRanges = dict[str, tuple[int, int]]


@dataclass(frozen=True)
class RangePartitionedTable:
    """The table `name` in a store transaction: a set of rows, sorted by the non-null integer column `key`."""

    edition: StoreTransaction
    name: str
    key: str

    def read(self) -> DataFrame:
        return self._read(self._base() | self._appends())

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose key appears in `keys`. Small key sets are broadcast to avoid a shuffle."""
        keys = keys.select(self.key)
        files, key_count = _prune_files(self._base() | self._appends(), keys)
        rows = self._read(files)
        if key_count <= MAX_BROADCAST_ROWS:
            return rows.join(broadcast(keys), self.key, "left_semi")
        return lookup(
            rows, keys.distinct(), self.key, ", ".join(rows.columns), "left_semi"
        )

    def add(self, rows: DataFrame) -> DataFrame:
        """Append rows and return them as stored."""
        if len(self._folders(_APPENDS)) >= MAX_APPENDS:
            self.compact()
        return self._write(rows, _APPENDS, {})

    def compact(self) -> None:
        """Merge the appends into the base files whose key ranges they fall into, leaving other files untouched."""
        base, appends = self._base(), self._appends()
        if appends:
            files_to_rewrite = base
            if len(self._folders(_BASE)) < MAX_BASE_FOLDERS:
                files_to_rewrite, _ = _prune_files(
                    base, self._read(appends).select(self.key)
                )
            retained_files = {
                file: key_range
                for file, key_range in base.items()
                if file not in files_to_rewrite
            }
            self._set_base(
                self._merged(self._read(files_to_rewrite | appends)), retained_files
            )
        self._folders(_APPENDS).clear()

    def create(self, rows: DataFrame) -> None:
        """Initialize the table with rows that are already deduplicated."""
        self._set_base(rows, {})

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.distinct()

    def _set_base(self, rows: DataFrame, kept: FileKeyRanges) -> None:
        self._write(rows, _BASE, kept)
        self._folders(_BASE)[:-1] = sorted({file.rpartition("/")[0] for file in kept})

    def _write(self, rows: DataFrame, part: str, kept: FileKeyRanges) -> DataFrame:
        """Write rows to a new folder, with a key range index of its files and those `kept` from earlier folders."""
        stored = self.edition.add(
            self.name, rows.orderBy(self.key), part, ROWS_PER_FILE
        )
        folder = self._folders(part)[-1]
        file_stats = (
            stored.groupBy("_metadata.file_name")
            .agg(F.min(self.key), F.max(self.key))
            .collect()
        )
        ranges = kept | {
            f"{folder}/{file}": (low, high) for file, low, high in file_stats
        }
        (self.edition.store.data / folder / _RANGES_FILE).write_text(json.dumps(ranges))
        return stored

    def _folders(self, part: str) -> list[str]:
        return (
            self.edition.parts(self.name).get(part, [])
            if self.name in self.edition
            else []
        )

    def _base(self) -> FileKeyRanges:
        return self._ranges(self._folders(_BASE)[-1:])

    def _appends(self) -> FileKeyRanges:
        return self._ranges(self._folders(_APPENDS))

    def _ranges(self, folders: list[str]) -> FileKeyRanges:
        indexes = (
            json.loads((self.edition.store.data / folder / _RANGES_FILE).read_text())
            for folder in folders
        )
        return {
            file: tuple(key_range)
            for ranges in indexes
            for file, key_range in ranges.items()
        }

    def _read(self, files: FileKeyRanges) -> DataFrame:
        store = self.edition.store
        return read_folders(
            store.spark,
            [(store.data / file).path for file in files],
            self.edition.schema(self.name),
        )


def _prune_files(files: FileKeyRanges, keys: DataFrame) -> tuple[FileKeyRanges, int]:
    """Return the files whose range contains any of the keys, and the key count. Collects about two rows per file."""
    if not files:
        return {}, 0
    (key,) = keys.columns
    bounds = sorted(
        {
            bound
            for low, high in files.values()
            for bound in (low, high + 1)
            if bound < 2**63
        }
    )
    # All keys between two adjacent bounds map to the same files, so one sample key per bucket is enough.
    buckets = (
        _bucketize_keys(keys.dropna(), key, bounds)
        .groupBy("_below")
        .agg(F.min(key), count("*"))
        .collect()
    )
    samples = sorted(row[1] for row in buckets)
    matched = (
        file
        for file, (low, high) in files.items()
        if bisect_left(samples, low) < bisect_right(samples, high)
    )
    return {file: files[file] for file in matched}, sum(row[2] for row in buckets)


def _bucketize_keys(keys: DataFrame, key: str, bounds: list[int]) -> DataFrame:
    """Add the bucket index `_below`: the number of ascending `bounds` less than or equal to the key.

    The binary search is unrolled into projections, since Spark compiles those but would interpret a loop.
    """
    bounds_array = from_json(lit(json.dumps(bounds)), "array<bigint>")
    bucketed = keys.withColumn("_below", lit(0))
    for power in reversed(range(len(bounds).bit_length())):
        next_index = col("_below") + 2**power
        should_advance = try_element_at(bounds_array, next_index) <= col(key)
        bucketed = bucketed.withColumn(
            "_below", when(should_advance, next_index).otherwise(col("_below"))
        )
    return bucketed
