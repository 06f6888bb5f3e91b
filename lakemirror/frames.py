"""Helpers for building DataFrames and running independent Spark jobs concurrently."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_structs(rows: Iterable[Sequence], schema: StructType) -> Column:
    """Build a constant array of structs, sent to Spark as a single literal regardless of row count."""
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return from_json(lit(rows_json), ArrayType(schema))


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literal rows. Unlike `createDataFrame`, reading it starts no Python workers."""
    return spark.range(1, numPartitions=1).select(
        inline(literal_structs(rows, StructType.fromDDL(schema)))
    )


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(inline(lit(None).cast(ArrayType(struct)))).limit(0)


def join_metrics(
    key_column: str, keys: Sequence[str], *metric_dfs: DataFrame
) -> DataFrame:
    """Combine metric DataFrames on `key_column`, with a row for each of `keys`. Missing metrics default to 0."""
    keys_df = literal_rows(
        metric_dfs[0].sparkSession, [(key,) for key in keys], f"{key_column} string"
    )
    combined = union_all([keys_df, *metric_dfs])
    return combined.groupBy(key_column).agg(
        *(expr(f"coalesce(max({name}), 0) AS {name}") for name in combined.columns[1:])
    )


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to each item in a thread pool so that the Spark jobs it submits run concurrently.

    The threads inherit the caller's job group, so cancelling the group cancels their jobs too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order."""
    return parallel_map(spark, lambda step: step(), steps)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def with_default_settings(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Rebind `df` to a copy of its session, using `defaults` for unset configs. Other jobs are unaffected."""
    spark = df.sparkSession
    isolated_session = spark.newSession()
    view_name = f"rows_{uuid.uuid4().hex}"
    for name, value in (defaults | spark.conf.getAll).items():
        if isolated_session.conf.isModifiable(name) or not name.startswith("spark."):
            isolated_session.conf.set(name, value)
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
