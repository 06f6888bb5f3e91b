"""Spark reader for the source database's snapshot, CDC feed and log tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakemirror.frames import parallel_map, union_all
from lakemirror.model import Publication, Table
from lakemirror.operators.changes import (
    decoded_column,
    route_changes,
    snapshot_versions,
    validate_changes,
    get_table_versions,
)
from lakemirror.operators.versions import select_version_keys
from lakemirror.shop import SHOP
from lakemirror.sources.feed import REPLAY_BATCHES, replay_feed, stream_feed
from lakemirror.sources.history import ChangeHistory
from lakemirror.sources.outbox import Outbox
from lakemirror.sources.schemas import FEED_SCHEMA, SCHEMAS
from lakemirror.sources.snapshots import SnapshotFiles
from lakemirror.sources.split import split_by_table
from lakemirror.storage.files import Location, new_scratch_folder


@dataclass(frozen=True)
class Source(ChangeHistory):
    """Source tables in `data_dir`, each stored as a Parquet file or folder named `<table>.parquet`.

    Results are derived lazily from these inputs, independently of any mirror, so they also serve as the source of truth
    for mirror validation. `feed_dir` overrides the feed location. Changes in the optional `outbox` are part of the feed.
    """

    spark: SparkSession
    data_dir: str
    publication: Publication = SHOP
    outbox: Outbox | None = None
    feed_dir: str | None = None
    _decoded: Mapping[str, DataFrame] = field(default_factory=dict)

    def location(self, name: str) -> Location:
        return Location(self.spark, str(self.data_dir)) / f"{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read one of the inputs declared in `SCHEMAS`."""
        return self.location(name).read_parquet(SCHEMAS[name])

    def snapshot(self, name: str) -> DataFrame:
        return self.location(self.publication.snapshot_prefix + name).read_parquet(
            self.publication[name].schema
        )

    def snapshots(self) -> SnapshotFiles:
        """Return the snapshot reader used for a mirror's initial load, which validates columns."""
        folder = Location(self.spark, str(self.data_dir))
        return SnapshotFiles(
            folder, self.publication.snapshot_prefix, self.publication.snapshot_lsn
        )

    @property
    def has_local_writes(self) -> bool:
        return self.outbox is not None and not self.outbox.is_empty()

    def feed(self) -> DataFrame:
        """Read the raw change feed, including duplicate, unpublished and invalid rows."""
        return union_all(
            [self._feed_files().read_parquet(FEED_SCHEMA), *self._written()]
        )

    def stream(self) -> DataFrame:
        """Read the raw change feed as a streaming DataFrame."""
        feed_df = stream_feed(self._feed_files())
        return feed_df.unionByName(self.outbox.stream()) if self.outbox else feed_df

    def replay(
        self,
        work_folder: Location,
        batches: int = REPLAY_BATCHES,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Replay the stored feed in micro-batches, splitting it into files under `work_folder` if needed."""
        return replay_feed(
            self._feed_files(),
            work_folder / f"feed-{file_format}",
            batches,
            file_format,
        )

    def routed(self) -> DataFrame:
        """Return the post-snapshot feed rows for published tables."""
        return route_changes(self.feed(), self.publication)

    def validated(self) -> DataFrame:
        """Decode and validate the `routed` rows, setting a rejection `reason` on invalid ones."""
        return validate_changes(self.routed(), self.publication.tables)

    def accepted(self, *columns: str) -> DataFrame:
        """Select `lsn` and the given SQL expressions from valid changes, including duplicate deliveries."""
        return self.validated().filter("reason IS NULL").selectExpr("lsn", *columns)

    def changes(self, *columns: str) -> DataFrame:
        """Return the `accepted` rows, deduplicated to one row per change."""
        return self.accepted(*columns).distinct()

    def snapshot_versions(self, name: str) -> DataFrame:
        return snapshot_versions(self.snapshot(name), self.publication[name])

    def change_versions(self, name: str) -> DataFrame:
        if name not in self._decoded:
            return get_table_versions(self.feed(), self.publication, name)
        decoded_df = self._decoded[name]
        outbox_dfs = (
            get_table_versions(df, self.publication, name).select(*decoded_df.columns)
            for df in self._written()
        )
        return union_all([decoded_df, *outbox_dfs])

    def decoded(
        self,
        *table_names: str,
        fields: Collection[str] | None = None,
        until_lsn: int | None = None,
    ) -> Source:
        """Return a copy with changes for the given tables (default: all) decoded to scratch storage in one pass.

        Use this when a job reads several tables or reads one table repeatedly. `fields` limits the columns kept.
        The decoded tables do not pick up feed files that arrive later, but do pick up later outbox writes.
        With `until_lsn`, they reflect the feed as of that LSN, and later feed changes are not decoded.
        """
        feed_df = self._feed_files().read_parquet(FEED_SCHEMA)
        if until_lsn is not None:
            feed_df = feed_df.filter(col("lsn") <= until_lsn)
        publication = (
            self.publication.only(*table_names) if table_names else self.publication
        )
        return replace(
            self,
            _decoded=split_by_table(
                feed_df, publication, new_scratch_folder(self.spark), fields
            ),
        )

    def key_versions(
        self, repeats: bool = False, **expr_builders: Callable[[Table], str]
    ) -> DataFrame:
        """Return the row versions of all tables, keyed by `table_name` and `row_key`, in one pass over the feed.

        Each of `expr_builders` adds a column. It takes a table and returns SQL over that table's `decoded_column`s.
        """
        tables = self.publication.tables

        def select_snapshot_keys(table: Table) -> DataFrame:
            column_mapping = {
                name: decoded_column(table, name) for name in table.field_names
            }
            df = self.snapshot_versions(table.name).withColumnsRenamed(column_mapping)
            return select_version_keys(
                df,
                table,
                *(
                    f"{build_expr(table)} AS {name}"
                    for name, build_expr in expr_builders.items()
                ),
            )

        def build_case_expr(build_expr: Callable[[Table], str]) -> str:
            branches = " ".join(
                f"WHEN '{table.name}' THEN {build_expr(table)}" for table in tables
            )
            return f"CASE table_name {branches} END"

        valid_df = self.validated().filter("reason IS NULL")
        changes_df = valid_df.selectExpr(
            "table_name",
            "row_key",
            "lsn AS _version",
            "op = 'D' AS _is_deleted",
            "op AS _op",
            "flow_name AS _flow",
            "commit_ts AS _committed_at",
            *(
                f"{build_case_expr(build_expr)} AS {name}"
                for name, build_expr in expr_builders.items()
            ),
        )
        return union_all(
            [
                *parallel_map(self.spark, select_snapshot_keys, tables),
                changes_df if repeats else changes_df.distinct(),
            ]
        )

    def outline(self, name: str | None = None) -> DataFrame:
        """Return the table name, key and version of each change, for one table or all, without reading payloads."""
        publication = self.publication.only(name) if name else self.publication
        key = publication[name].key if name else "row_key"
        return route_changes(self.feed(), publication).selectExpr(
            "table_name", f"row_key AS `{key}`", "lsn AS _version"
        )

    def highest_keys(self, *table_names: str) -> dict[str, int]:
        """Return the maximum key ever used in each table. Tables with no row versions are omitted."""
        keys_df = replace(
            self, publication=self.publication.only(*table_names)
        ).key_versions(repeats=True)
        return dict(keys_df.groupBy("table_name").agg(F.max("row_key")).collect())

    def log_end(self) -> tuple[int, int]:
        """Return the maximum LSN and transaction ID. New writes are assigned higher values."""
        max_lsn_expr = f"greatest(max(lsn), {self.publication.snapshot_lsn})"
        return tuple(
            self.feed().selectExpr(max_lsn_expr, "coalesce(max(txn_id), 0)").first()
        )

    def _feed_files(self) -> Location:
        return (
            Location(self.spark, str(self.feed_dir))
            if self.feed_dir
            else self.location("change_feed")
        )

    def _written(self) -> list[DataFrame]:
        return [self.outbox.read()] if self.has_local_writes else []
