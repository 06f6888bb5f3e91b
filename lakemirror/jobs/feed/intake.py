"""Change feed ingestion: decode changes, route them to tables and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lakemirror.frames import union_all
from lakemirror.model import Publication
from lakemirror.operators.changes import destination, route_changes, validate_changes
from lakemirror.operators.repeats import deduplicate_changes
from lakemirror.shop import SHOP
from lakemirror.sources.source import Source
from lakemirror.storage.files import resolve_work_folder
from lakemirror.storage.store import TableStore
from lakemirror.streaming.batches import Batch
from lakemirror.streaming.mirror import Mirror

# The hyphen prevents a collision with any destination table name.
_QUARANTINE = "set-aside"


def change_source(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the feed from JSON Lines files and return each accepted payment change as a typed row.

    This is the ingestion path for CDC tools that emit text. The stored feed is first exported in that format. Deletes
    contain only the key, and invalid changes are quarantined without stopping the stream.
    """
    work_path = resolve_work_folder(spark, work_dir)
    feed = Source(spark, data_dir).replay(work_path, file_format="json")
    state = (
        Mirror(work_path / "payment-changes", SHOP.only("payments"))
        .create()
        .follow(feed)
    )
    return state.versions("payments").selectExpr(
        "_version AS lsn",
        "_txn_id AS txn_id",
        "_committed_at AS commit_ts",
        "_op AS op",
        "payment_id",
        "order_id",
        "bigint(amount_cents) AS amount_cents",
        "method",
        "status",
        "processed_at",
    )


def changes_to_versions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append accepted order item changes to a mirror table as full rows or tombstones, and return the versions.

    Each version is self-contained and superseded versions are retained, which allows changes to arrive out of
    order.
    """
    mirror = Mirror(
        resolve_work_folder(spark, work_dir) / "item-changes", SHOP.only("order_items")
    ).create()
    state = mirror.sync(Batch(Source(spark, data_dir).feed()))
    return state.versions("order_items").selectExpr(
        "_version AS version",
        "order_item_id",
        "_is_deleted AS is_deleted",
        "order_id",
        "product_id",
        "bigint(quantity) AS quantity",
        "bigint(unit_price_cents) AS unit_price_cents",
        "created_at",
        "_synced_at AS synced_at",
    )


def publication_routing(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    publication: Publication = SHOP,
) -> DataFrame:
    """Route each published table's valid changes to its destination and return routing counts for the whole feed.

    The result has one row per source table in the feed. Tables outside the publication have no destination and their
    changes are not written, so a new source table is never replicated by accident.
    """
    feed = Source(spark, data_dir).feed()
    output_tables = [*publication.names, _QUARANTINE]
    routed = TableStore(resolve_work_folder(spark, work_dir) / "routed").publish_split(
        output_tables,
        _validate_changes(feed, publication),
        expr(f"IF(reason IS NULL, table_name, '{_QUARANTINE}')"),
    )
    written_changes = union_all(map(routed.read, output_tables)).selectExpr(
        "source_table", "reason IS NULL AS sound"
    )
    delivery_counts = feed.groupBy("source_table", "lsn").count()
    counts = (
        union_all([delivery_counts, written_changes])
        .groupBy("source_table")
        .agg(
            expr("sum(count) AS delivered_rows"),
            expr("count(lsn) AS changes"),
            expr(f"count_if(lsn <= {publication.snapshot_lsn}) AS old"),
            expr("count_if(sound) AS routed"),
            expr("count_if(NOT sound) AS quarantined"),
        )
    )
    return counts.withColumn("destination_table", destination(publication)).selectExpr(
        "source_table",
        "destination_table",
        "delivered_rows",
        "changes",
        "IF(destination_table IS NULL, 0, old) AS before_snapshot",
        "routed",
        "quarantined",
    )


def feed_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split the feed into accepted and quarantined changes, and return the latter with their reason and raw payload.

    An invalid record must not stop replication or be silently dropped. Each published change after the snapshot is
    written to exactly one of the two tables, regardless of duplicate deliveries.
    """
    output_tables = TableStore(
        resolve_work_folder(spark, work_dir) / "checked"
    ).publish_split(
        ["accepted", "quarantine"],
        _validate_changes(Source(spark, data_dir).feed(), SHOP),
        expr("IF(reason IS NULL, 'accepted', 'quarantine')"),
    )
    return output_tables.read("quarantine").select(
        "lsn",
        "table_name",
        "op",
        "row_key",
        "payload",
        "reason",
        "column_name",
        "deliveries",
    )


def _validate_changes(feed: DataFrame, publication: Publication) -> DataFrame:
    """Deduplicate published post-snapshot changes and return their raw columns with the validation result."""
    changes = deduplicate_changes(route_changes(feed, publication)).drop("is_local")
    return validate_changes(changes, publication.tables).select(
        *changes.columns, "reason", "column_name"
    )
