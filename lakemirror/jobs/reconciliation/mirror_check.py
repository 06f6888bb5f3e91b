"""Acceptance check for a stored mirror. It writes real probe changes to the source's outbox."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit

from lakemirror.frames import join_metrics, literal_rows, union_all
from lakemirror.jobs.reconciliation.probes import (
    CANCELLED_ORDER_ID,
    probe_mirror,
    sync_and_decode,
)
from lakemirror.operators.versions import VersionedTables
from lakemirror.shop import SHOP
from lakemirror.sources.source import Source
from lakemirror.warehouse import Warehouse

PROBE_CATEGORY = "mirror-probe"
PROBED_TABLES = {"insert": "categories", "update": "orders", "delete": "order_items"}

_SCHEMA = "check_name string, table_name string, row_key bigint, source_rows bigint, mirror_rows bigint, passed boolean"


class MirrorCheckResult(NamedTuple):
    check_name: str
    table_name: str
    row_key: int | None
    source_rows: int
    mirror_rows: int
    passed: bool


def verify_mirror(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    category: str = PROBE_CATEGORY,
) -> DataFrame:
    """Verify that the mirror's row counts match the source and that an insert, update and delete are replicated.

    Source counts come from its own snapshot and feed. The probes are real writes and are not rolled back, so pass a
    `work_dir` only if that warehouse is safe to modify, and use a `category` name that is new to it on each run.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    return literal_rows(
        spark, check_mirror(warehouse, sync_and_decode(warehouse), category), _SCHEMA
    )


def check_mirror(
    warehouse: Warehouse, source: Source, category: str = PROBE_CATEGORY
) -> list[MirrorCheckResult]:
    """Compare every table's row count with the source, then run the three probes only if all counts match."""
    counts = _count_rows(
        source, warehouse.mirror.read(), dict.fromkeys(SHOP.names, lit(False))
    )
    checks = [
        MirrorCheckResult(
            "count",
            table_name,
            None,
            row.source_rows,
            row.mirror_rows,
            row.source_rows == row.mirror_rows,
        )
        for table_name, row in counts.items()
    ]
    return (
        checks + _check_probes(warehouse, source, category)
        if all(check.passed for check in checks)
        else checks
    )


def _check_probes(
    warehouse: Warehouse, source: Source, category: str
) -> list[MirrorCheckResult]:
    written_keys = probe_mirror(source, category)
    probe_conditions = {
        "categories": col("name") == category,
        "orders": expr(
            f"order_id = {written_keys.get('orders', 'NULL')} AND status = 'cancelled'"
        ),
        "order_items": expr(
            f"order_item_id = {written_keys.get('order_items', 'NULL')} AND _is_deleted"
        ),
    }
    counts = _count_rows(source, warehouse.sync(), probe_conditions)
    probed_keys = written_keys | {"orders": CANCELLED_ORDER_ID}

    def build_result(operation: str, table_name: str) -> MirrorCheckResult:
        row = counts[table_name]
        return MirrorCheckResult(
            operation,
            table_name,
            probed_keys.get(table_name),
            row.source_rows,
            row.mirror_rows,
            passed=row.hits == 1,
        )

    return [
        build_result(operation, table_name)
        for operation, table_name in PROBED_TABLES.items()
    ]


def _count_rows(
    source: Source, mirror: VersionedTables, conditions: Mapping[str, Column]
) -> dict[str, Row]:
    """Count each table's live source and mirror rows, and the latest mirror versions matching its condition (`hits`)."""
    count_inputs = []
    for table_name, condition in conditions.items():
        table_name_expr = f"'{table_name}' AS table_name"
        count_inputs.append(
            source.live(table_name).selectExpr(table_name_expr, "true AS in_source")
        )
        latest_versions = mirror.latest(table_name).withColumn("hit", condition)
        count_inputs.append(
            latest_versions.selectExpr(
                table_name_expr, "NOT _is_deleted AS in_mirror", "hit"
            )
        )
    counts = (
        union_all(count_inputs)
        .groupBy("table_name")
        .agg(
            expr("count_if(in_source) AS source_rows"),
            expr("count_if(in_mirror) AS mirror_rows"),
            expr("count_if(hit) AS hits"),
        )
    )
    return {
        row.table_name: row
        for row in join_metrics("table_name", list(conditions), counts).collect()
    }
