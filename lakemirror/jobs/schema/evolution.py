"""Schema evolution: added columns propagate automatically; dropped or renamed columns lose values unless migrated."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lakemirror.frames import union_all
from lakemirror.model import Publication, Table
from lakemirror.operators.evolution import schema_deltas
from lakemirror.operators.joins import lookup
from lakemirror.shop import PRODUCTS, SHOP
from lakemirror.sources.source import Source
from lakemirror.storage.files import materialize, resolve_work_folder
from lakemirror.storage.store import TableStore
from lakemirror.streaming.events import MirrorPaused
from lakemirror.streaming.mirror import Mirror
from lakemirror.warehouse import Warehouse

OLD_NAME = "description"
NEW_NAME = "product_description"


def schema_add_column(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Add `weight_grams` to the products mirror from the change feed, and report which live rows include it.

    This requires no new snapshot and rewrites no files. `carries_column` distinguishes rows that predate the column
    from rows where the source sent an explicit null.
    """
    source = Source(spark, data_dir, SHOP.only("products"))
    column_types = {"products": {"weight_grams": "bigint"}}
    mirror = Mirror(
        resolve_work_folder(spark, work_dir) / "widened-products",
        source.publication,
        column_types,
    )
    products = (
        mirror.create(source.snapshots()).follow(source.stream()).live("products")
    )
    return products.selectExpr(
        "product_id",
        "sku",
        "bigint(price_cents) AS price_cents",
        (
            "weight_grams"
            if "weight_grams" in products.columns
            else "bigint(NULL) AS weight_grams"
        ),
        "array_contains(_carried, 'weight_grams') AS carries_column",
        "_version AS version",
    )


def schema_missing_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live products after the source silently stops sending `description`.

    Each version replaces the entire row, so updated rows lose their description while unchanged rows keep it.
    `column_missing` distinguishes a lost description from one that was empty at the source.
    """
    return (
        Source(spark, data_dir)
        .live("products")
        .selectExpr(
            "product_id",
            "sku",
            OLD_NAME,
            f"NOT array_contains(_carried, '{OLD_NAME}') AS column_missing",
            "_version AS version",
        )
    )


def column_rename_migration(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rename `description` in the mirror without data loss by pausing, migrating and resuming.

    The mirror pauses just before the first change that uses the new name, renames the column in all stored versions,
    and resumes from that position, accepting either name. The migration is idempotent.
    """
    warehouse = Warehouse(spark, data_dir, work_dir, pause_when=_premature_rename_sql)
    with suppress(MirrorPaused):
        warehouse.sync()
    warehouse.rename_column("products", OLD_NAME, NEW_NAME)
    return (
        warehouse.sync()
        .live("products")
        .selectExpr("product_id", "sku", NEW_NAME, "_version AS version")
    )


def _premature_rename_sql(mirrored: Publication) -> str | None:
    if OLD_NAME not in mirrored["products"].columns:
        return None
    return f"table_name = 'products' AND op <> 'D' AND array_contains(json_object_keys(payload), '{NEW_NAME}')"


def schema_delta_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write an audit log of the columns added to or dropped from each table, with their position in the change feed.

    The source emits no schema change events, so changes are inferred from payload keys. A rename appears as one
    dropped column and one added column.
    """
    upserts = Source(spark, data_dir).validated().filter("reason IS NULL AND op <> 'D'")
    payload_columns = upserts.selectExpr(
        "table_name",
        "lsn",
        "commit_ts",
        "array_distinct(json_object_keys(payload)) AS carried",
    )
    return TableStore(resolve_work_folder(spark, work_dir) / "audit").publish(
        "schema_deltas", schema_deltas(payload_columns.distinct(), SHOP)
    )


def schema_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products that lost their description in the unannounced rename, with the last good value for recovery.

    `blanked_version` is the version that erased the value. If `same_under_new_name` is true, the source still holds
    the same text under the new name and only the mirror lost it.
    """
    source = Source(
        spark, data_dir, SHOP.with_table(PRODUCTS.widened({NEW_NAME: "string"}))
    )
    versions = materialize(
        source.deliveries("products").selectExpr(
            "product_id",
            "_version",
            "_is_deleted",
            "_committed_at",
            OLD_NAME,
            NEW_NAME,
            f"array_contains(_carried, '{OLD_NAME}') AS has_column",
        )
    )
    products = versions.groupBy("product_id").agg(
        expr("max(_version) FILTER (WHERE has_column) AS last_good_version"),
        expr(
            f"max_by({OLD_NAME}, _version) FILTER (WHERE has_column) AS lost_description"
        ),
        expr("max_by(NOT _is_deleted AND NOT has_column, _version) AS is_blanked"),
        expr(f"max_by({NEW_NAME}, _version) AS under_new_name"),
    )
    affected_products = products.filter("is_blanked AND lost_description <> ''")
    versions_without_column = versions.filter(
        "NOT _is_deleted AND NOT has_column"
    ).select("product_id", "_version", "_committed_at")
    first_blank_versions = (
        lookup(
            versions_without_column,
            affected_products.select("product_id", "last_good_version"),
            "product_id",
            "_version",
            "inner",
        )
        .filter("_version > last_good_version")
        .groupBy("product_id")
        .agg(
            expr("min(_version) AS blanked_version"),
            expr("min_by(_committed_at, _version) AS blanked_at"),
        )
    )
    return affected_products.join(first_blank_versions, "product_id").selectExpr(
        "product_id",
        "last_good_version",
        "lost_description",
        "blanked_version",
        "blanked_at",
        "under_new_name <=> lost_description AS same_under_new_name",
    )


def mirror_schema(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sync the mirror and list its columns, with counts of the live rows where each is null, empty or missing.

    A column missing from a growing number of rows has been dropped or renamed at the source.
    """
    state = Warehouse(spark, data_dir, work_dir).sync()

    def profile_table(table: Table) -> DataFrame:
        optional_columns = [field.name for field in table.fields if not field.required]
        stats_exprs = (f"""named_struct(
                'position', {position}, 'column_name', '{name}', 'column_type', '{type_}',
                'added_later', {name not in SHOP[table.name].columns},
                'live_rows', count(*),
                'null_rows', count(*) - count(`{name}`),
                'blank_rows', {f"count_if(`{name}` = '')" if type_ == "string" else "0L"},
                'left_out_rows', {f"count_if(NOT array_contains(_carried, '{name}'))" if name in optional_columns else "0L"}
            )""" for position, (name, type_) in enumerate(table.types.items(), start=1))
        column_stats = state.live(table.name).selectExpr(
            f"array({', '.join(stats_exprs)}) AS columns"
        )
        return column_stats.selectExpr(
            f"'{table.name}' AS table_name", "inline(columns)"
        )

    return union_all(map(profile_table, state.publication.tables))
