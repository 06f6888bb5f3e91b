"""Backfills: stage the feed as files partitioned by date, then load the batches into the mirror sequentially."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, input_file_name

from lakemirror.frames import run_concurrently, union_all
from lakemirror.functions.times import utc_day, utc_week
from lakemirror.model import Publication
from lakemirror.operators.changes import route_changes, to_versions, validate_changes
from lakemirror.operators.repeats import deduplicate_changes
from lakemirror.shop import SHOP
from lakemirror.sources.source import Source
from lakemirror.storage.files import resolve_work_folder
from lakemirror.storage.store import StoreTransaction, TableStore
from lakemirror.streaming.mirror import Mirror

_LOAD_LOG_SCHEMA = "batch string, loaded_rows bigint, tombstones bigint, stored_versions bigint, live_rows bigint"


def stage(
    feed: DataFrame, publication: Publication, batch_date: Column, store: TableStore
) -> StoreTransaction:
    """Write accepted changes unmodified to the `changes` table and return the uncommitted transaction.

    Each table's batch is an independently readable partition named `<date>.<table>`. Restaging it overwrites it.
    """
    changes = deduplicate_changes(route_changes(feed, publication)).drop(
        "is_local", "deliveries"
    )
    accepted = (
        validate_changes(changes, publication.tables)
        .filter("reason IS NULL")
        .select(*changes.columns)
    )
    transaction = store.open()
    partition_key = expr("concat(batch_date, '.', table_name)")
    transaction.replace_parts(
        "changes",
        accepted.withColumn("batch_date", batch_date),
        partition_key,
        order=["lsn"],
    )
    return transaction


def load(
    mirror: Mirror, table_name: str, staged: StoreTransaction, batches: list[str]
) -> None:
    """Append staged batches to a mirror table in date order, one commit each, skipping those already loaded."""
    state = mirror.read()
    table = state.publication[table_name]
    loaded_batches = state.edition.settings.setdefault("loaded_batches", [])
    pending_batches = sorted(set(batches) - set(loaded_batches))
    if not pending_batches:
        return
    stats = _compute_batch_stats(
        state.versions(table_name).withColumnRenamed(table.key, "row_key"),
        staged.read("changes", pending_batches),
    )
    stored_versions, live_rows = (
        (stats[None].versions, stats[None].live_rows) if None in stats else (0, 0)
    )
    for batch in pending_batches:
        changes = staged.read("changes", [batch])
        versions = to_versions(validate_changes(changes, [table]), table)
        run_concurrently(
            mirror.spark,
            partial(state.append, table_name, versions),
            partial(state.remember, changes),
        )
        batch_stats = stats[batch.partition(".")[0]]
        stored_versions += batch_stats.versions
        live_rows += batch_stats.live_rows
        loaded_batches.append(batch)
        state.edition.record(
            "load",
            batch=batch,
            loaded_rows=batch_stats.versions,
            tombstones=batch_stats.tombstones,
            stored_versions=stored_versions,
            live_rows=live_rows,
        )
        state.commit()


def _compute_batch_stats(
    existing_versions: DataFrame, changes: DataFrame
) -> dict[str | None, Row]:
    """Return each batch's row count deltas keyed by batch date, with the table's current counts under None.

    Computing these up front scans the table once, instead of once after every batch load.
    """
    staged_versions = changes.selectExpr(
        "row_key", "lsn AS _version", "op = 'D' AS _is_deleted", "batch_date"
    )
    versions = union_all(
        [
            existing_versions.select("row_key", "_version", "_is_deleted"),
            staged_versions,
        ]
    )
    key_stats = versions.groupBy("row_key", "batch_date").agg(
        expr("max(_version) AS version"),
        expr("max_by(int(NOT _is_deleted), _version) AS is_live"),
        expr("count(*) AS versions"),
        expr("count_if(_is_deleted) AS tombstones"),
    )
    # Each key has at most one row per batch here, so hot keys do not skew the window.
    is_live_template = "max_by(is_live, version) OVER (PARTITION BY row_key ORDER BY batch_date ROWS BETWEEN {} AND {})"
    live_after, live_before = (
        is_live_template.format("UNBOUNDED PRECEDING", end)
        for end in ("CURRENT ROW", "1 PRECEDING")
    )
    live_delta = f"{live_after} - coalesce({live_before}, 0) AS gained"
    batch_stats = (
        key_stats.selectExpr("*", live_delta)
        .groupBy(expr("string(batch_date) AS batch_date"))
        .agg(
            expr("sum(versions) AS versions"),
            expr("sum(tombstones) AS tombstones"),
            expr("sum(gained) AS live_rows"),
        )
    )
    return {row.batch_date: row for row in batch_stats.collect()}


def stage_batches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage accepted changes partitioned by UTC day and table, and return the manifest.

    The manifest describes each partition for bulk loading. It is computed from the written files and committed in
    the same transaction. Late-arriving changes are assigned to their commit date.
    """
    store = TableStore(resolve_work_folder(spark, work_dir) / "staged-daily")
    staged = stage(Source(spark, data_dir).feed(), SHOP, utc_day("commit_ts"), store)
    staged_changes = staged.read("changes").withColumn("file", input_file_name())
    file_stats = staged_changes.groupBy("batch_date", "table_name", "file").agg(
        expr("count(*) AS changes"),
        expr("min(lsn) AS first_lsn"),
        expr("max(lsn) AS last_lsn"),
        expr("sum(coalesce(octet_length(payload), 0)) AS payload_bytes"),
    )
    manifest = file_stats.groupBy(expr("batch_date AS batch_day"), "table_name").agg(
        expr("sum(changes) AS changes"),
        expr("min(first_lsn) AS first_lsn"),
        expr("max(last_lsn) AS last_lsn"),
        expr("sum(payload_bytes) AS payload_bytes"),
        expr("count(*) AS files"),
    )
    stored_manifest = staged.replace("manifest", manifest)
    staged.commit()
    return stored_manifest


def load_staged(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage order item changes by week, load each week exactly once, and return the load log.

    The table is initialized from the snapshot. Each log row contains a week's change counts and the table's total
    versions and live rows after that load.
    """
    work_path = resolve_work_folder(spark, work_dir)
    source = Source(spark, data_dir, SHOP.only("order_items"))
    staged, mirror = run_concurrently(
        spark,
        lambda: stage(
            source.feed(),
            source.publication,
            utc_week("commit_ts"),
            TableStore(work_path / "staged-weekly"),
        ),
        lambda: Mirror(work_path / "backfilled-items", source.publication).create(
            source.snapshots()
        ),
    )
    staged.commit()
    batches = sorted(staged.parts("changes"))
    load(mirror, "order_items", staged, batches)
    # Simulate a retry. Loading is idempotent, so the already loaded batch is skipped.
    load(mirror, "order_items", staged, batches[:1])
    load_log = mirror.store.log("load", _LOAD_LOG_SCHEMA)
    return load_log.selectExpr(
        "date(substring_index(batch, '.', 1)) AS batch_week",
        "* EXCEPT (commit_no, batch)",
    )
