"""Helpers for comparing Spark results with DuckDB results."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lakemirror.shop import SHOP
from lakemirror.sources.schemas import SCHEMAS

INPUT_TABLES = [*(f"shop_{name}" for name in SHOP.names), *SCHEMAS]


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(query))


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the given SQL expressions over it, as tuples sorted with nulls first."""
    table = (frame.selectExpr(*columns) if columns else frame).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _type_family(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "instant" if data_type.tz else "local time"
    return (
        f"list of {_type_family(data_type.value_type)}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    rows = zip(*(column.to_pylist() for column in columns), strict=True)
    return [
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    ]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding differences."""
    assert [(f.name, _type_family(f.type)) for f in actual.schema] == [
        (f.name, _type_family(f.type)) for f in expected.schema
    ]
    actual_rows = Counter(_to_tuples(actual))
    expected_rows = Counter(_to_tuples(expected))
    extra = sorted((actual_rows - expected_rows).elements(), key=repr)
    missing = sorted((expected_rows - actual_rows).elements(), key=repr)
    within_tolerance = len(extra) == len(missing) and all(
        a == b
        or (
            isinstance(a, float)
            and isinstance(b, float)
            and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        )
        for pair in zip(extra, missing, strict=True)
        for a, b in zip(*pair, strict=True)
    )
    assert (
        within_tolerance
    ), f"{len(extra)} unexpected rows {extra[:3]}; {len(missing)} missing rows {missing[:3]}"
