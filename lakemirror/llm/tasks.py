"""Helpers for running NumPy code on Arrow batches inside Spark tasks, in chunks of bounded size."""

from __future__ import annotations

import ctypes
import gc
import io
import sys
import threading
import zipfile
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakemirror.storage.files import new_scratch_folder

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, object]

# Small enough that the arrays built from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 2**19
OUTPUT_ROWS = 4096
OUTPUT_BYTES = 2**22

# Lower Spark's 64 MB default because the JVM and Python both hold off-heap copies of each batch.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"

_applications_with_library: set[str] = set()
_distribution_lock = threading.Lock()


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, aliased as `text`. Nulls become empty byte strings."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary").alias("text")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each partition. It takes Arrow batches and yields mappings of column name to values."""
    spark = df.sparkSession
    _distribute_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def _release_memory() -> None:
    """Return unused memory to the OS. Workers are reused, so their allocators would otherwise stay at peak usage."""
    gc.collect(1)
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_texts(
    df: DataFrame, func: Callable[[list[bytes]], Columns], added_schema: str
) -> DataFrame:
    """Replace the binary `text` column with the `added_schema` columns, which `func` computes from a list of texts."""
    passthrough = [field for field in df.schema if field.name != "text"]

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for chunk in chunk_batches(batches):
            yield {field.name: chunk[field.name] for field in passthrough} | dict(
                func(chunk["text"].to_pylist())
            )

    return map_batches(
        df,
        process_partition,
        ", ".join(
            [
                *(f"{f.name} {f.dataType.simpleString()}" for f in passthrough),
                added_schema,
            ]
        ),
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each partition. It takes an iterator of named tuples and yields tuples."""
    output_columns = StructType.fromDDL(schema).names
    input_columns = df.columns

    def iter_rows(batches: Batches) -> Iterator:
        row_type = namedtuple("Row", input_columns)
        for batch in batches:
            step = max(1, batch.num_rows * OUTPUT_BYTES // max(batch.nbytes, 1))
            for start in range(0, batch.num_rows, step):
                yield from map(
                    row_type,
                    *(
                        column.to_pylist()
                        for column in batch.slice(start, step).columns
                    ),
                )

    def process_partition(batches: Batches) -> Iterator[Columns]:
        buffer, buffer_bytes = [], 0
        for row in func(iter_rows(batches)):
            buffer.append(row)
            buffer_bytes += sum(map(_estimate_bytes, row))
            if len(buffer) >= OUTPUT_ROWS or buffer_bytes >= OUTPUT_BYTES:
                yield dict(zip(output_columns, zip(*buffer, strict=True), strict=True))
                buffer, buffer_bytes = [], 0
        if buffer:
            yield dict(zip(output_columns, zip(*buffer, strict=True), strict=True))

    return map_batches(df, process_partition, schema)


def _estimate_bytes(value: object) -> int:
    if isinstance(value, (str, bytes)):
        return len(value)
    return 32 * len(value) if isinstance(value, (list, np.ndarray)) else 0


def chunk_batches(batches: Batches, chunk_bytes: int = CHUNK_BYTES) -> Batches:
    """Split batches into chunks with about `chunk_bytes` bytes in their `text` column. Rows are never split."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 64, dtype=np.int64
        )
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(end_offsets, end_offsets[start] + chunk_bytes))
            yield batch.slice(start, stop - start)
            start = stop


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so they can import it without installing it."""
    sc = spark.sparkContext
    with _distribution_lock:
        if sc.applicationId not in _applications_with_library:
            zip_path = new_scratch_folder(spark) / f"library-{sc.applicationId}.zip"
            zip_path.write_bytes(_zip_package(Path(__file__).resolve().parents[1]))
            sc.addPyFile(zip_path.uri)
            _applications_with_library.add(sc.applicationId)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    return buffer.getvalue()
