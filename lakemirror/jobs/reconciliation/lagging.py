"""Reconciliation of the source against a lagging mirror, which contains only the changes its flows have confirmed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lakemirror.frames import join_metrics, parallel_map, union_all
from lakemirror.model import Table
from lakemirror.operators.compare import (
    find_mismatched_ranges,
    align_by_key,
    diff_unioned_rows,
)
from lakemirror.operators.progress import get_confirmed_positions, mark_applied
from lakemirror.plans.gold import GoldLayer
from lakemirror.plans.recompute import select_comparable_columns, recompute
from lakemirror.plans.views import SHOP_VIEWS, View
from lakemirror.shop import ORDER_ITEMS, ORDERS, SHOP
from lakemirror.sources.history import ChangeHistory
from lakemirror.sources.source import Source
from lakemirror.storage.files import resolve_work_folder
from lakemirror.storage.store import TableStore

# Each step of `reconcile_key_ranges` uses ranges of 2 ** bits keys, narrowing down to single rows.
RANGE_BITS = (32, 24, 16, 8, 0)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's live row count between the source and the mirror. Column values are not compared.

    This is the cheapest check, so run it first. A table with equal numbers of missed deletes and inserts still passes.
    """
    source = Source(spark, data_dir)
    versions = mark_applied(
        source.key_versions(repeats=True), _read_confirmed_positions(source), "row_key"
    )
    key_presence = versions.groupBy("table_name", "row_key").agg(
        expr("NOT max_by(_is_deleted, _version) AS in_source"),
        expr("NOT max_by(_is_deleted, _version) FILTER (WHERE applied) AS in_mirror"),
    )
    counts = key_presence.groupBy("table_name").agg(
        expr("count_if(in_source) AS source_rows"),
        expr("count_if(in_mirror) AS mirror_rows"),
    )
    return join_metrics("table_name", SHOP.names, counts).selectExpr(
        "*",
        "source_rows - mirror_rows AS difference",
        "IF(source_rows = mirror_rows, 'OK', 'MISMATCH') AS verdict",
    )


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order items by value rather than key and return those that occur more often on one side.

    Rows are not deduplicated, so the result is empty if and only if the source and mirror are equal as multisets.
    """
    value_columns = ("order_id", "product_id", "quantity", "unit_price_cents")
    paired = _pair_source_and_mirror(
        Source(spark, data_dir), ORDER_ITEMS, value_columns
    )
    unpivoted = paired.selectExpr(
        "stack(2, source, true, mirror, false) AS (row, in_source)"
    ).filter("row IS NOT NULL")
    return diff_unioned_rows(
        unpivoted.selectExpr(
            *(f"bigint(row.{name}) AS {name}" for name in value_columns), "in_source"
        ),
        "in_source",
    )


def reconcile_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find progressively narrower key ranges with mismatched orders, so that a repair can copy only those ranges.

    Each range is nested in one from the previous step, and the last step lists the mismatched keys. A mismatched
    range may still have equal row counts.
    """
    return find_mismatched_ranges(
        _pair_source_and_mirror(Source(spark, data_dir), ORDERS, ORDERS.field_names),
        ORDERS.key,
        RANGE_BITS,
    )


def verify_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each changed key as propagated, stale or missing in the mirror.

    Keys are counted per table and latest operation, which shows whether inserts, updates or deletes fail to propagate.
    An older version with the same values counts as propagated.
    """
    source = Source(spark, data_dir).decoded()

    def compare_changed_keys(table: Table) -> DataFrame:
        changed_keys = _pair_source_and_mirror(source, table, table.field_names).filter(
            "op IS NOT NULL"
        )
        return changed_keys.selectExpr(
            f"'{table.name}' AS table_name",
            "op",
            "IF(mirror_knows_key, NOT differs, NULL) AS agrees",
        )

    counts = (
        union_all(parallel_map(spark, compare_changed_keys, SHOP.tables))
        .groupBy("table_name", "op")
        .agg(
            expr("count(*) AS keys_checked"),
            expr("count_if(agrees) AS propagated"),
            expr("count_if(NOT agrees) AS stale"),
            expr("count_if(agrees IS NULL) AS missing"),
        )
    )
    return counts.selectExpr("*", "propagated = keys_checked AS passed")


def reconcile_gold(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build gold from the mirror, recompute it from the source, and return the mismatched keys.

    Writes a table per view with both sides of each mismatched row, and a `verdict` log, to `<work_dir>/reconciliation`.
    """
    work_path = resolve_work_folder(spark, work_dir)
    source = Source(spark, data_dir).decoded()
    gold = GoldLayer(work_path / "lagging-gold")
    results_txn = TableStore(work_path / "reconciliation").open()
    gold.deploy(_build_mirror_history(source))

    def reconcile_view(view: View) -> DataFrame:
        actual = select_comparable_columns(view.name, gold.read(view.name))
        value_columns = [name for name in actual.columns if name not in view.key]
        paired = align_by_key(
            view.key, value_columns, source=recompute(view.name, source), gold=actual
        )
        mismatches = results_txn.replace(
            view.name, paired.filter("differs").drop("differs")
        )
        gold_row_count = actual.count()
        mismatch_count = mismatches.count()
        verdict = "MISMATCH" if mismatch_count else "OK"
        results_txn.record(
            "verdict",
            view_name=view.name,
            verdict=verdict,
            gold_rows=gold_row_count,
            differing_rows=mismatch_count,
        )
        return mismatches.selectExpr(
            f"'{view.name}' AS view_name",
            f"concat_ws('|', {', '.join(f'string({name})' for name in view.key)}) AS view_key",
            "IF(gold IS NULL, 'source_only', IF(source IS NULL, 'gold_only', 'different')) AS difference",
        )

    report = union_all(parallel_map(spark, reconcile_view, SHOP_VIEWS))
    results_txn.commit()
    return report


def _read_confirmed_positions(source: Source) -> DataFrame:
    return get_confirmed_positions(source.read("sync_batches"))


def _pair_source_and_mirror(
    source: Source, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Pair live source and mirror rows as `align_by_key` does, adding each key's latest `op` and `mirror_knows_key`.

    The mirror's versions are a subset of the source's, so a single aggregation deduplicates both without a join.
    """

    def build_live_row_expr(predicate: str) -> str:
        field_exprs = ", ".join(
            f"max_by({name}, _version) FILTER (WHERE {predicate}) AS {name}"
            for name in columns
        )
        return f"IF(NOT max_by(_is_deleted, _version) FILTER (WHERE {predicate}), struct({field_exprs}), NULL)"

    paired = (
        mark_applied(
            source.deliveries(table.name), _read_confirmed_positions(source), table.key
        )
        .groupBy(table.key)
        .agg(
            expr(f"{build_live_row_expr('true')} AS source"),
            expr(f"{build_live_row_expr('applied')} AS mirror"),
            expr("max_by(_op, _version) AS op"),
            expr("bool_or(applied) AS mirror_knows_key"),
        )
    )
    return paired.selectExpr("*", "NOT (source <=> mirror) AS differs")


def _build_mirror_history(source: Source) -> ChangeHistory:
    confirmed_positions = _read_confirmed_positions(source)
    return source.keeping(
        lambda changes: mark_applied(changes, confirmed_positions)
        .filter("applied")
        .drop("applied")
    )
