"""Hadoop file system utilities and scratch tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from lakemirror.frames import empty_frame, with_default_settings

_PARTITION_COLUMN = "table_part"

# Compresses mirrored and staged data much better than Spark's default codec.
TABLE_CODEC = "zstd"

_DECODING_SETTINGS = {
    # One open writer per partition avoids sorting wide rows. Above this limit, a task falls back to sorting.
    "spark.sql.maxConcurrentOutputFileWriters": "40",
    # Each open writer buffers a row group in memory.
    "parquet.block.size": str(16 * 2**20),
}


@dataclass(frozen=True)
class Location:
    """A file or folder accessed using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def glob(self) -> str:
        """An escaped glob pattern that matches only this path."""
        parent, _, name = re.sub(
            r"([\\*?\[\]{}])", r"\\\1", self.path.rstrip("/")
        ).rpartition("/")
        return f"{parent}/{{{name}}}"

    @property
    def uri(self) -> str:
        """The fully qualified URI of this path."""
        return self._file_system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._path).getLength()

    def make_folder(self) -> Location:
        self._file_system.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        statuses = self._file_system.listStatus(self._path) if self.exists() else ()
        return sorted(status.getPath().getName() for status in statuses)

    def move_to(self, target: Location) -> None:
        """Move to `target` with a single rename, failing if it already exists."""
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot create {target.path}; another writer got there first"
            )

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_parquet(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path)

    def fresh(self, prefix: str = "") -> ManagedFolder:
        """Return a unique path under this folder."""
        return ManagedFolder(self.spark, (self / f"{prefix}{uuid.uuid4().hex}").path)


class ManagedFolder(Location):
    """A uniquely named folder owned by the current run. This is the only location type that supports deletion."""

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)


_scratch_roots: dict[tuple[str, str], ManagedFolder] = {}
_scratch_lock = threading.Lock()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakemirror-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """An unused name under `spark.checkpoint.dir`. Whatever is written there lasts until the application ends."""
    with _scratch_lock:
        checkpoint_dir = _get_checkpoint_dir(spark)
        cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
        if cache_key not in _scratch_roots:
            root = Location(spark, checkpoint_dir).fresh("lakemirror-")
            root.make_folder()
            root.remove_on_exit()
            _scratch_roots[cache_key] = root
    return _scratch_roots[cache_key].fresh()


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[ManagedFolder]:
    """Yield a scratch folder and delete it after use, so long-running streams do not accumulate files."""
    folder = new_scratch_folder(spark)
    try:
        yield folder
    finally:
        folder.remove()


def resolve_work_folder(spark: SparkSession, path: str | None) -> Location:
    """Return the folder for a job's tables: `path` if given, otherwise a new scratch folder."""
    return Location(spark, str(path)) if path else new_scratch_folder(spark)


def read_folders(
    spark: SparkSession, paths: list[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet folders in a single scan. Return an empty DataFrame if `paths` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_frame(spark, schema)
    )


def _create_writer(df: DataFrame, codec: str | None) -> DataFrameWriter:
    """Create a writer that skips the _SUCCESS marker, since folders are only read after the write returns."""
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    return writer.option("compression", codec) if codec else writer


def materialize(
    df: DataFrame,
    folder: Location | None = None,
    rows_per_file: int | None = None,
    codec: str | None = None,
) -> DataFrame:
    """Write `df` to a new folder (default: scratch) and read it back, so it is computed once and survives executor loss."""
    folder = folder or new_scratch_folder(df.sparkSession)
    write_options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    _create_writer(df, codec).options(**write_options).parquet(folder.path)
    return folder.read_parquet(df.schema)


def write_partitions(
    df: DataFrame,
    partition_expr: Column,
    folder: Location,
    sort_columns: Sequence[str] = (),
) -> dict[str, Location]:
    """Write `df` partitioned by `partition_expr` in a single pass and return each partition's location.

    Partition values must be valid file names, such as dates, numbers or table names. With `sort_columns`, rows are
    rebalanced to produce a few sorted files per partition; large partitions are still split across tasks.
    """
    df = df.withColumn(_PARTITION_COLUMN, partition_expr)
    if sort_columns:
        df = df.hint("rebalance", _PARTITION_COLUMN).sortWithinPartitions(
            _PARTITION_COLUMN, *sort_columns
        )
    _create_writer(df, TABLE_CODEC).partitionBy(_PARTITION_COLUMN).parquet(folder.path)
    prefix = f"{_PARTITION_COLUMN}="
    return {
        name.removeprefix(prefix): folder / name
        for name in folder.names()
        if name.startswith(prefix)
    }


def write_decoded(
    df: DataFrame, partition_expr: Column, folder: Location
) -> dict[str, Location]:
    """Call `write_partitions` with settings tuned for decoded changes: wide multi-table rows and few partitions."""
    return write_partitions(
        with_default_settings(df, _DECODING_SETTINGS), partition_expr, folder
    )
