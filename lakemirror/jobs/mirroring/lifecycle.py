"""Mirror lifecycle jobs: initial load, handoff to streaming, continuous sync, compaction and resync."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lakemirror.frames import join_metrics, literal_rows, union_all
from lakemirror.model import Table
from lakemirror.operators.changes import get_table_versions
from lakemirror.operators.compare import align_by_key
from lakemirror.operators.key_ranges import compute_balanced_ranges
from lakemirror.shop import SHOP
from lakemirror.sources.source import Source
from lakemirror.storage.files import materialize, resolve_work_folder
from lakemirror.streaming.mirror import Mirror
from lakemirror.streaming.mirror_state import MirrorState
from lakemirror.warehouse import Warehouse

# Use the minimum snapshot LSN so that the publication accepts all changes, including those before the snapshot.
_SHOP_FULL_REPLAY = replace(SHOP, snapshot_lsn=-(2**63))


def mirror_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the snapshot, process the available feed, and return each key's latest version and version count.

    All other jobs build on this one. It is safe to rerun at any time: an existing mirror resumes from its checkpoint,
    and the result does not depend on feed ordering, duplicate deliveries or batch boundaries.
    """
    return _summarize_by_key(Warehouse(spark, data_dir, work_dir).sync())


def _summarize_by_key(state: MirrorState) -> DataFrame:
    return (
        state.key_versions()
        .groupBy("table_name", "row_key")
        .agg(
            expr("max(_version) AS version"),
            expr(f"max_by(_is_deleted, {state.version_order}) AS is_deleted"),
            expr("count(*) AS version_count"),
        )
    )


def snapshot_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Create a snapshot-only mirror, replacing any existing one, and profile each stored table.

    Use it for static tables, or to validate the initial load before streaming starts. All six tables are committed
    atomically, and nothing is committed if any of them does not match its declared schema.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    state = warehouse.mirror.load_snapshot(warehouse.snapshots)

    def profile_table(table: Table) -> DataFrame:
        null_count_expr = " + ".join(
            f"count(*) - count({column})" for column in table.columns
        )
        return state.versions(table.name).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"min({table.key}) AS min_key",
            f"max({table.key}) AS max_key",
            f"{null_count_expr} AS null_values",
            f"array{tuple(table.columns)} AS source_columns",
            "max(_synced_at) AS synced_at",
        )

    return union_all(map(profile_table, SHOP.tables))


def snapshot_key_ranges(
    spark: SparkSession, data_dir: str, ranges: int = 16
) -> DataFrame:
    """Split each snapshot table into key ranges with roughly equal row counts for a parallel load.

    Keys are sparse, so equal-width ranges would be heavily skewed toward one reader. Split points come from a sample,
    but each range's bounds and row count are exact.
    """
    source = Source(spark, data_dir)
    return compute_balanced_ranges(
        {
            table.name: source.snapshot(table.name).select(table.key)
            for table in SHOP.tables
        },
        ranges,
    )


def snapshot_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the snapshot-to-stream handoff: count changes already in the snapshot and keys affected by the rest.

    The result has one row per table, where `live_rows` equals `snapshot_rows` plus `keys_added` minus `keys_removed`.
    This shows that no change was lost or applied twice at the handoff.
    """
    events = Source(spark, data_dir, _SHOP_FULL_REPLAY).key_versions()
    is_streamed = f"_op IS NOT NULL AND _version > {SHOP.snapshot_lsn}"
    key_stats = events.groupBy("table_name", "row_key").agg(
        expr("bool_or(_op IS NULL) AS in_snapshot"),
        expr(f"count(_op) - count_if({is_streamed}) AS skipped"),
        expr(f"count_if({is_streamed}) AS streamed"),
        expr(
            f"max_by(_is_deleted, _version) FILTER (WHERE {is_streamed}) AS ends_deleted"
        ),
    )
    table_stats = (
        key_stats.selectExpr("*", "coalesce(NOT ends_deleted, in_snapshot) AS is_live")
        .groupBy("table_name")
        .agg(
            expr("count_if(in_snapshot) AS snapshot_rows"),
            expr("sum(skipped) AS skipped_changes"),
            expr("sum(streamed) AS streamed_changes"),
            expr("count_if(is_live AND NOT in_snapshot) AS keys_added"),
            expr("count_if(in_snapshot AND NOT is_live) AS keys_removed"),
            expr(
                "count_if(in_snapshot AND is_live AND streamed > 0) AS keys_rewritten"
            ),
            expr("count_if(is_live) AS live_rows"),
        )
    )
    return join_metrics("table_name", SHOP.names, table_stats)


def micro_batch_sync(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval_seconds: float = 0.1,
) -> DataFrame:
    """Sync the feed in one micro-batch per interval and aggregate the change counts the mirror logged for each batch.

    Batching combines individual changes into one bulk write per table. The result has one row per flow and table; only
    `batches` depends on the batch boundaries.
    """
    work_path = resolve_work_folder(spark, work_dir)
    mirror = Mirror(work_path / "changes-only", SHOP).create()
    state = mirror.follow(Source(spark, data_dir).replay(work_path), interval_seconds)
    return (
        state.change_counts()
        .groupBy("flow_name", "table_name")
        .agg(
            expr("sum(inserts) AS inserts"),
            expr("sum(updates) AS updates"),
            expr("sum(deletes) AS deletes"),
            expr("max(last_lsn) AS last_lsn"),
            expr("count(*) AS batches"),
        )
    )


def compact_versions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact the mirror to the latest version of each key, including tombstones, and report the versions dropped.

    Every read has to skip superseded versions, so compaction makes later reads cheaper. Live rows are unchanged, but
    version history is lost. Readers see the old tables until all new ones are complete.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    version_counts = (
        warehouse.sync().key_versions().groupBy("table_name", "row_key").count()
    )
    compacted_state = warehouse.compact()
    stats_before = version_counts.groupBy("table_name").agg(
        expr("sum(count) AS versions_before"), expr("max(count) AS longest_history")
    )
    stats_after = (
        compacted_state.key_versions()
        .groupBy("table_name")
        .agg(
            expr("count(*) AS rows_after"),
            expr("count_if(_is_deleted) AS tombstones_kept"),
        )
    )
    return join_metrics("table_name", SHOP.names, stats_before, stats_after).selectExpr(
        "*", "versions_before - rows_after AS versions_dropped"
    )


def resync(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the mirror from the snapshot and the feed, and count the rows added, removed and changed.

    If `work_dir` has no mirror, a stale one from an earlier run is simulated by loading the feed's pre-snapshot
    changes.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    pre_snapshot_changes = warehouse.source.feed().filter(f"lsn <= {SHOP.snapshot_lsn}")

    def get_pre_snapshot_versions(table_name: str) -> DataFrame:
        return get_table_versions(
            pre_snapshot_changes, _SHOP_FULL_REPLAY, table_name
        ).distinct()

    mirror = warehouse.mirror
    old_state = (
        mirror.read() if mirror.exists() else mirror.load(get_pre_snapshot_versions)
    )
    new_state = warehouse.resync()

    def compare_table(table: Table) -> DataFrame:
        aligned = align_by_key(
            [table.key],
            table.field_names,
            old=old_state.live(table.name),
            new=new_state.live(table.name),
        )
        return aligned.selectExpr(
            f"'{table.name}' AS table_name",
            "old IS NOT NULL AS was",
            "new IS NOT NULL AS now",
            "differs",
        )

    diff_counts = (
        union_all(map(compare_table, SHOP.tables))
        .groupBy("table_name")
        .agg(
            expr("count_if(was) AS old_rows"),
            expr("count_if(now) AS new_rows"),
            expr("count_if(NOT was) AS added"),
            expr("count_if(NOT now) AS removed"),
            expr("count_if(was AND now AND differs) AS changed"),
        )
    )
    return join_metrics("table_name", SHOP.names, diff_counts)


def migrate_and_resync(
    warehouse: Warehouse, table: str, old_column: str, new_column: str
) -> DataFrame:
    """Rename a column in an active mirror with a full resync: pause, rename, reload the snapshot, and resume.

    The resync replaces every stored version, so it also repairs any bad data from before the pause. The result matches
    `mirror_stream`, plus each key's `paused_version`, the renamed column for live rows and the new `snapshot_lsn`.
    """
    warehouse.pause()
    paused_versions = _summarize_by_key(
        warehouse.rename_column(table, old_column, new_column)
    )
    paused_versions = materialize(
        paused_versions.selectExpr("table_name", "row_key", "version AS paused_version")
    )
    warehouse.resync(catch_up=False)
    state = warehouse.resume()
    key = state.publication[table].key
    column_values = state.live(table).selectExpr(
        f"'{table}' AS table_name", f"`{key}` AS row_key", f"`{new_column}`"
    )
    join_keys = ["table_name", "row_key"]
    key_summary = (
        _summarize_by_key(state)
        .join(paused_versions, join_keys, "left")
        .join(column_values, join_keys, "left")
    )
    return key_summary.selectExpr(
        "*", f"{state.publication.snapshot_lsn}L AS snapshot_lsn"
    )


def extend_publication(warehouse: Warehouse, table: Table) -> DataFrame:
    """Add a table to an active mirror, catch up with the feed, and report version counts for every table.

    Only the new table is snapshotted, at its own start LSN; existing tables keep their versions and feed position.
    """
    stats_before = (
        warehouse.mirror.read()
        .key_versions()
        .groupBy("table_name")
        .agg(expr("count(*) AS versions_before"))
    )
    warehouse.add_table(table)
    state = warehouse.sync()
    key_stats = (
        state.key_versions()
        .groupBy("table_name", "row_key")
        .agg(
            expr("count_if(_version = 0) AS copied"),
            expr("count_if(_version <> 0) AS streamed"),
            expr(f"NOT max_by(_is_deleted, {state.version_order}) AS is_live"),
        )
    )
    stats_after = key_stats.groupBy("table_name").agg(
        expr("sum(copied) AS copied_rows"),
        expr("sum(streamed) AS streamed_changes"),
        expr("count_if(is_live) AS live_rows"),
    )
    table_names = state.publication.names
    start_lsn_rows = [(name, state.publication.start_lsn(name)) for name in table_names]
    start_lsns = literal_rows(
        state.spark, start_lsn_rows, "table_name string, start_lsn bigint"
    )
    return join_metrics(
        "table_name", table_names, start_lsns, stats_before, stats_after
    )
