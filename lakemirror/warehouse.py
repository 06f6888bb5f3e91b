"""Manage a source, its mirror and the gold layer under a single working directory."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from lakemirror.frames import literal_rows
from lakemirror.model import Publication, Table
from lakemirror.operators.status import (
    health_per_view,
    get_latest_batches,
    get_latest_errors,
    build_status_report,
)
from lakemirror.plans.gold import REFRESH_INTERVAL_SECONDS, GoldLayer
from lakemirror.plans.views import SHOP_VIEWS, View
from lakemirror.shop import SHOP
from lakemirror.sources.outbox import Outbox
from lakemirror.sources.snapshots import SnapshotSource
from lakemirror.sources.source import Source
from lakemirror.storage.files import resolve_work_folder
from lakemirror.storage.store import READER_GRACE_SECONDS
from lakemirror.streaming.gold import GoldRefresher
from lakemirror.streaming.mirror import Mirror
from lakemirror.streaming.mirror_state import MirrorState

SYNC_INTERVAL_SECONDS = 10


class Warehouse:
    """Reads the tables in `data_dir` and writes all output to `work_dir` (a temporary directory by default).

    Full snapshots come from `snapshots`, such as a `Database`, and the change feed from `feed_dir`; both default to the
    files in `data_dir`. `mirror_options` are forwarded to `Mirror`.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None = None,
        publication: Publication = SHOP,
        views: Sequence[View] = SHOP_VIEWS,
        snapshots: SnapshotSource | None = None,
        feed_dir: str | None = None,
        **mirror_options: object,
    ) -> None:
        self.spark = spark
        self.home = resolve_work_folder(spark, work_dir)
        self.outbox = Outbox(self.home / "outbox")
        self.source = Source(spark, data_dir, publication, self.outbox, feed_dir)
        self.snapshots = snapshots or self.source.snapshots()
        self.mirror = Mirror(self.home / "mirror", publication, **mirror_options)
        self.gold = GoldLayer(self.home / "gold", views)

    def sync(self) -> MirrorState:
        """Load the initial snapshot if the mirror does not exist, then apply all pending changes from the feed."""
        return self.mirror.create(self.snapshots).follow(self.source.stream())

    def pause(self) -> None:
        """Pause replication until resumed. A running streaming query stops at its next batch."""
        self.mirror.events.set_paused(True)

    def resume(self) -> MirrorState:
        """Resume replication and drain the backlog."""
        self.mirror.events.set_paused(False)
        return self.sync()

    def resync(self, catch_up: bool = True) -> MirrorState:
        """Rebuild the mirror from a fresh snapshot and swap it in atomically, preserving renames and the gold layer.

        With `catch_up`, changes after the snapshot are applied before the swap, so readers never see an older state.
        """
        return self.mirror.load_snapshot(
            self.snapshots, self.source.feed() if catch_up else None
        )

    def add_table(self, table: Table) -> MirrorState:
        """Backfill a new table into the existing mirror and include it in ongoing replication."""
        return self.mirror.create(self.snapshots).add_table(
            table, self.snapshots, self.source.feed()
        )

    def vacuum(self, grace_seconds: float = READER_GRACE_SECONDS) -> DataFrame:
        """List superseded mirror and gold data past the grace period, deleting only what this run wrote."""
        stores = {"mirror": self.mirror.store, "gold": self.gold.store}
        rows = [
            (layer, *entry)
            for layer, store in stores.items()
            for entry in store.vacuum(grace_seconds)
        ]
        schema = "layer string, object_name string, path string, bytes bigint, removed boolean"
        return literal_rows(self.spark, rows, schema)

    def compact(self) -> MirrorState:
        """Drop superseded row versions from the mirror and merge its files."""
        return self.mirror.compact()

    def rename_column(self, table: str, old_name: str, new_name: str) -> MirrorState:
        """Apply a source column rename to the mirror, preserving the column's values."""
        return self.mirror.rename_column(table, old_name, new_name)

    def retry_quarantined(self) -> MirrorState:
        """Replay quarantined changes that have become valid after a migration."""
        return self.mirror.retry_quarantined()

    def deploy_gold(self) -> None:
        """Create or replace the gold views over the mirror and refresh them immediately."""
        self.gold.deploy(self.mirror.read())

    def status(self) -> DataFrame:
        """Report lag, backlog, batches, counts, errors, quarantine, schema changes and gold health. Read-only."""
        state = self.mirror.read()
        batches_df = self.mirror.batch_log()
        backlog_df = (
            state.backlog(self.source.feed())
            .groupBy("flow_name")
            .agg(
                expr("count(*) AS changes"), expr("min(commit_ts) AS oldest_commit_ts")
            )
        )
        table_stats_df = (
            state.change_counts()
            .join(batches_df, "batch_id")
            .groupBy("table_name")
            .agg(
                expr("sum(inserts + updates + deletes) AS total_count"),
                expr("sum(blanked) AS blanked"),
                expr("max(end_time) AS last_updated_at"),
            )
        )
        quarantine_stats_df = (
            state.quarantine()
            .groupBy("table_name", "reason")
            .agg(
                expr("count(*) AS changes"), expr("max(commit_ts) AS latest_commit_ts")
            )
        )
        return build_status_report(
            lag=state.lag(self.source.feed()),
            error=get_latest_errors(self.mirror.events.read()),
            backlog=backlog_df,
            batch=get_latest_batches(batches_df),
            table=table_stats_df,
            blanked=table_stats_df.filter("blanked > 0"),
            quarantine=quarantine_stats_df,
            schema=self.mirror.schema_log(),
            refresh=health_per_view(self.gold.refresh_log(), REFRESH_INTERVAL_SECONDS),
        )

    @contextmanager
    def following(
        self, sync_seconds: float = SYNC_INTERVAL_SECONDS
    ) -> Iterator[StreamingQuery]:
        """Stream the change feed into the mirror until the context exits."""
        sync_query = self.mirror.create(self.snapshots).start(
            self.source.stream(), sync_seconds
        )
        try:
            yield sync_query
        finally:
            sync_query.stop()

    @contextmanager
    def running(
        self,
        sync_seconds: float = SYNC_INTERVAL_SECONDS,
        refresh_seconds: float = REFRESH_INTERVAL_SECONDS,
    ) -> Iterator[list[StreamingQuery]]:
        """Run the mirror sync and gold refresh streaming queries until the context exits."""
        with self.following(sync_seconds) as sync_query:
            refresh_query = GoldRefresher(
                self.mirror, self.gold, refresh_seconds
            ).start()
            try:
                yield [sync_query, refresh_query]
            finally:
                refresh_query.stop()

    def register_views(self) -> None:
        """Register the current state as temp views: `<table>` (live rows), `<table>_versions` and the gold views."""
        state = self.mirror.read()
        gold = self.gold.store.open()
        for name in filter(state.has, state.publication.names):
            state.live(name).createOrReplaceTempView(name)
            state.versions(name).createOrReplaceTempView(f"{name}_versions")
        for name in gold.tables:
            gold.read(name).createOrReplaceTempView(name)
