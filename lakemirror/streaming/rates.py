"""Streaming counts of feed changes per table and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, lit

from lakemirror.functions.times import floor_to_interval
from lakemirror.model import Publication
from lakemirror.operators.changes import route_changes, validate_changes
from lakemirror.storage.files import Location, materialize, temporary_folder
from lakemirror.storage.store import StoreTransaction, TableStore
from lakemirror.streaming.batches import Batch, process_available
from lakemirror.streaming.ranged import RangePartitionedTable

_COUNT_COLUMNS = ("inserts", "updates", "deletes", "rejected", "redeliveries")
_RATES_SCHEMA = "table_name string, hour_start timestamp, " + ", ".join(
    f"{name} bigint" for name in _COUNT_COLUMNS
)


class ChangeRates:
    """Hourly change counts stored under `root`.

    Duplicates can arrive arbitrarily late, so every LSN must be retained. They are stored in a Parquet table, where a
    batch reads only the ranges it needs, rather than in streaming state that no watermark could ever evict.
    """

    def __init__(self, root: Location, publication: Publication) -> None:
        self.store = TableStore(root)
        self._publication = publication

    def follow(self, feed: DataFrame) -> ChangeRates:
        process_available(feed, self.store.root / "checkpoint", self.apply)
        return self

    def apply(self, batch: Batch) -> None:
        txn = self._open()
        if not batch.claim(txn):
            return
        routed = route_changes(batch.rows, self._publication)
        changes = (
            validate_changes(routed, self._publication.tables)
            .groupBy(
                "lsn",
                "table_name",
                floor_to_interval("commit_ts", 3600).alias("hour_start"),
                expr("IF(reason IS NULL, op, 'rejected') AS outcome"),
            )
            .agg(expr("count(*) AS deliveries"))
        )
        seen_table = RangePartitionedTable(txn, "seen", "lsn")
        with temporary_folder(self.store.spark) as folder:
            changes = materialize(changes, folder)
            known_lsns = seen_table.matching(changes).withColumn("known", lit(True))
            flagged = changes.join(known_lsns, "lsn", "left").withColumn(
                "is_new", isnull("known")
            )
            txn.append("rates", _compute_increments(flagged))
            seen_table.add(flagged.filter("is_new").select("lsn"))
        txn.commit()

    def rates(self) -> DataFrame:
        return _sum_increments(self._open().read("rates"))

    def _open(self) -> StoreTransaction:
        txn = self.store.open()
        if txn.number == 0:
            txn.declare("seen", "lsn bigint")
            txn.declare("rates", _RATES_SCHEMA)
        return txn


def _compute_increments(changes: DataFrame) -> DataFrame:
    return changes.groupBy("table_name", "hour_start").agg(
        expr("count_if(is_new AND outcome = 'I') AS inserts"),
        expr("count_if(is_new AND outcome = 'U') AS updates"),
        expr("count_if(is_new AND outcome = 'D') AS deletes"),
        expr("count_if(is_new AND outcome = 'rejected') AS rejected"),
        expr("sum(deliveries) - count_if(is_new) AS redeliveries"),
    )


def _sum_increments(increments: DataFrame) -> DataFrame:
    return increments.groupBy("table_name", "hour_start").agg(
        *(expr(f"sum({name}) AS {name}") for name in _COUNT_COLUMNS)
    )
