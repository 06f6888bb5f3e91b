"""Explicit schemas for all inputs except the snapshot. Schema inference is never used."""

from pyspark.sql.types import StructType

SCHEMAS = {
    # One row per delivery. `lsn` identifies and orders changes; `payload` is the row's after-image as JSON.
    "change_feed": """
        lsn bigint, txn_id bigint, flow_name string, commit_ts timestamp,
        source_table string, op string, row_key bigint, payload string""",
    # New orders that have not been validated yet. A retry produces an exact duplicate row.
    "order_requests": """
        request_id bigint, submitted_at timestamp, customer_id bigint, status string,
        order_total_cents int, created_at timestamp,
        order_lines array<struct<product_id: bigint, quantity: int, unit_price_cents: int>>,
        payment struct<amount_cents: int, method: string, status: string, processed_at: timestamp>""",
    # One row per batch attempt. `end_time` is null if the batch is still running or has crashed.
    "sync_batches": """
        batch_id bigint, flow_name string, rows_in_batch bigint, start_lsn bigint, end_lsn bigint,
        start_time timestamp, end_time timestamp""",
    # Bytes of WAL retained by a flow's replication slot. The size is null if the measurement failed.
    "slot_samples": """
        sample_id bigint, flow_name string, slot_name string, peer_name string,
        slot_size bigint, wal_status string, updated_at timestamp""",
    "flow_log": """
        log_id bigint, error_timestamp timestamp, flow_name string, error_type string, error_message string""",
    # One row per view refresh attempt. `error_text` is empty unless the attempt failed.
    "view_refreshes": """
        refresh_id bigint, flow_name string, database_name string, view_name string,
        started_at timestamp, finished_at timestamp, written_rows bigint, error_text string""",
}

FEED_SCHEMA = SCHEMAS["change_feed"]

# Stored types that can be read losslessly as the declared type. Timestamps without a time zone are treated as UTC.
_COMPATIBLE_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "double": ("float",),
    "timestamp": ("timestamp_ntz",),
}


class SchemaMismatchError(ValueError):
    """Raised when an input does not match its declared schema."""


def check_schema(
    name: str, actual_schema: StructType, expected_types: dict[str, str]
) -> None:
    """Raise if an expected column is missing or has an incompatible type. Spark would read a missing column as null."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{column} should be {type_} but is {actual_types.get(column, 'missing')}"
        for column, type_ in expected_types.items()
        if actual_types.get(column) not in (type_, *_COMPATIBLE_TYPES.get(type_, ()))
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
