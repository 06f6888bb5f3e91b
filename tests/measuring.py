"""Helpers for measuring file I/O and shuffle writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_file_io(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Return the local file bytes read and written while `action` runs. Task I/O is only counted in local mode."""

    def get_io_totals() -> tuple[int, int]:
        counters = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
                "file"
            )
        )
        return counters.getLong("bytesRead"), counters.getLong("bytesWritten")

    # Disable vectored reads because they bypass the Hadoop FileSystem counters.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    try:
        read_before, written_before = get_io_totals()
        action()
        return get_io_totals()[0] - read_before, get_io_totals()[1] - written_before
    finally:
        spark.conf.unset("parquet.hadoop.vectored.io.enabled")


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written while `action` runs."""
    context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    before = get_shuffle_write_bytes()
    action()
    return get_shuffle_write_bytes() - before
