"""Decode changes for multiple tables in a single pass over the feed."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakemirror.model import Publication
from lakemirror.operators.changes import get_valid_changes, decoded_column, to_versions
from lakemirror.storage.files import Location, read_folders, write_decoded

_ENVELOPE_COLUMNS = (
    "table_name",
    "row_key",
    "lsn",
    "op",
    "txn_id",
    "flow_name",
    "commit_ts",
)


def split_by_table(
    feed_df: DataFrame,
    publication: Publication,
    folder: Location,
    fields: Collection[str] | None = None,
) -> dict[str, DataFrame]:
    """Write valid changes to a new `folder`, partitioned by table, and return each table's row versions.

    Tables are interleaved in the feed, so reading them separately would scan every payload once per table.
    Duplicates are preserved. If given, `fields` limits the columns kept.
    """
    tables = [table.keeping(fields) for table in publication.tables]
    payload_columns = (
        decoded_column(table, name)
        for table in tables
        for name in [*table.field_names, "_carried"]
    )
    changes_df = get_valid_changes(feed_df, publication).select(
        *_ENVELOPE_COLUMNS, *payload_columns
    )
    paths = {
        name: [partition.path]
        for name, partition in write_decoded(
            changes_df, col("table_name"), folder
        ).items()
    }
    return {
        table.name: to_versions(
            read_folders(folder.spark, paths.get(table.name, []), changes_df.schema),
            table,
        )
        for table in tables
    }
