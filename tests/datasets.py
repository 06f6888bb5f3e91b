"""Builders for small test input tables. All names, addresses and malformed payloads are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakemirror.model import Table
from lakemirror.shop import (
    ORDER_STATUSES,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
    SHOP,
    SNAPSHOT_LSN,
)
from lakemirror.sources.schemas import FEED_SCHEMA, SCHEMAS

START = datetime(2026, 3, 1, tzinfo=UTC)
INPUT_SCHEMAS = {f"shop_{table.name}": table.schema for table in SHOP.tables} | SCHEMAS

_DEFAULT_VALUES = {"string": "x", "bigint": 1, "int": 1, "timestamp": START}


def to_arrow(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def write_table(path: Path, rows: Iterable[dict], schema: str = FEED_SCHEMA) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(rows, schema), path)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        write_table(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def row(table: str, key: int, **overrides: object) -> dict:
    """Build a source row, using default values for unspecified columns."""
    return (
        {SHOP[table].key: key}
        | {field.name: _DEFAULT_VALUES[field.type] for field in SHOP[table].fields}
        | overrides
    )


def change(
    number: int, table: str, op: str, key: int | None, **overrides: object
) -> dict:
    """Build a change event at LSN `SNAPSHOT_LSN + number`. Pass `...` to omit a field from the payload."""
    payload = {
        name: value
        for name, value in row(table, key, **overrides).items()
        if value is not ...
    }
    del payload[SHOP[table].key]
    return {
        "lsn": SNAPSHOT_LSN + number,
        "txn_id": number,
        "flow_name": "main",
        "commit_ts": START + timedelta(seconds=number),
        "source_table": SHOP[table].source,
        "op": op,
        "row_key": key,
        "payload": (
            None if op == "D" else json.dumps(payload, default=datetime.isoformat)
        ),
    }


class EdgeCaseShop:
    """Generates random tables that guarantee only unique keys and non-null required columns.

    Changes are concentrated on a few keys. The data includes negative and 64-bit keys, tied and out-of-order
    timestamps, and text with tabs and line breaks. About one change in seven is invalid.
    """

    FLOWS = ("east", "East", "west ", "no batches")
    TEXTS = (
        "",
        " ",
        "NA",
        "Tea",
        "tea",
        "Tea ",
        "a\tb",
        "two\nlines\r",
        'q"\\',
        "折り紙",
        "é",
        "é",
        "🌿",
        "12",
    )
    SIZES = {
        "categories": 6,
        "customers": 12,
        "products": 14,
        "orders": 40,
        "order_items": 90,
        "payments": 40,
    }

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.keys = {
            name: [*range(1, size - 3), 0, -7, 2**53 + 1, 2**53 + 2]
            for name, size in self.SIZES.items()
        }

    def write(self, folder: Path) -> str:
        snapshots = {
            f"shop_{table.name}": [
                {table.key: key} | self._values(table)
                for key in self.keys[table.name]
                if self._chance(0.7)
            ]
            for table in SHOP.tables
        }
        return write_dataset(
            folder,
            **snapshots,
            change_feed=self._feed(),
            order_requests=self._with_copies(
                [self._request(number * 3 - 20) for number in range(120)]
            ),
            sync_batches=[self._batch(number) for number in range(60)],
            slot_samples=[self._sample(number) for number in range(150)],
            flow_log=[self._log_entry(number) for number in range(80)],
            view_refreshes=[self._refresh(number) for number in range(400)],
        )

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _pick(self, *options: object) -> object:
        return self.random.choice(options)

    def _mostly(self, common_value: object, *rare_values: object) -> object:
        return common_value if self._chance(0.9) else self._pick(*rare_values)

    def _time(self) -> datetime:
        offset = timedelta(
            seconds=self._pick(0, 0, 60, 90, 43_200),
            microseconds=self._pick(0, 0, -1, 999, 1500),
        )
        return (
            START
            + timedelta(days=self._pick(-20, 0, 1, 7, 14, 21, 28, 29, 31, 35, 41, 42))
            + offset
        )

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 5)
            + rows[-1:] * (len(rows) // 3)
        )
        self.random.shuffle(rows)
        return rows

    def _value(self, table: Table, name: str, data_type: str) -> object:
        if data_type == "timestamp":
            return self._mostly(
                self._time(), datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
            )
        if data_type == "bigint":
            parent_table = next(
                candidate.name for candidate in SHOP.tables if candidate.key == name
            )
            return self._mostly(self._pick(2, *self.keys[parent_table]), 2, 2, 999)
        if name == "quantity":
            return self._mostly(self._pick(1, 2), 0, -3, 70_000)
        if data_type == "int":
            return self._mostly(self._pick(100, 999), 0, -1001, 2**31 - 1)
        if name == "status":
            valid_statuses = (
                ORDER_STATUSES if table.name == "orders" else PAYMENT_STATUSES
            )
            return self._mostly(
                self._pick(*valid_statuses), "Cancelled", "succeeded ", ""
            )
        return (
            self._mostly(self._pick(*PAYMENT_METHODS), "Card")
            if name == "method"
            else self._pick(*self.TEXTS)
        )

    def _values(self, table: Table) -> dict:
        return {
            field.name: (
                self._value(table, field.name, field.type)
                if field.required or self._chance(0.8)
                else None
            )
            for field in table.fields
        }

    def _payload(self, table: Table, number: int) -> str | None:
        payload = self._values(table)
        if table.name == "products":
            if number > 150:
                payload["weight_grams"] = self._pick(85, 2**40, None, "heavy", 1.5)
            if number > 300 and self._chance(0.8):
                payload["product_description"] = self._mostly(
                    self._pick(*self.TEXTS[:4]), None, 7
                )
            if self._chance(0.8 if number > 300 else 0.2):
                del payload["description"]
        if table.name == "customers" and 100 < number < 400:
            payload |= {"newsletter": True, "Email": "X", "odd name.": {"nested": [1]}}
        if self._chance(0.08):
            payload[self._pick(*payload)] = self._pick(
                None, "7", 2.5, 2**31, True, [], "2026-03-01T00:00:00"
            )
        if self._chance(0.02):
            del payload[self._pick(*payload)]
        tz = timezone(timedelta(minutes=self._pick(0, 330, -480)))
        text = json.dumps(
            dict(self.random.sample(list(payload.items()), len(payload))),
            default=lambda timestamp: timestamp.astimezone(tz).isoformat(),
            ensure_ascii=self._chance(0.5),
            indent=self._pick(None, 1),
        )
        return (
            self._pick(None, "", "[]", "null", text[:-1], text[:20], f"{text} x")
            if self._chance(0.04)
            else text
        )

    def _feed(self) -> list[dict]:
        changes = []
        for number in range(-40, 600):
            (table,) = self.random.choices(SHOP.tables, self.SIZES.values())
            op = (
                self._pick("u", "T")
                if self._chance(0.02)
                else self._pick("I", "I", "U", "U", "U", "U", "D")
            )
            changes.append(
                {
                    "lsn": SNAPSHOT_LSN + number * 10,
                    "txn_id": self._mostly(self.random.randrange(150), 7),
                    "flow_name": self._pick("east", *self.FLOWS),
                    "commit_ts": self._time(),
                    "source_table": self._mostly(
                        table.source, table.source, "archive.orders", "public.Orders"
                    ),
                    "op": op,
                    "row_key": (
                        None
                        if self._chance(0.02)
                        else self._pick(*self.keys[table.name])
                    ),
                    "payload": (
                        self._mostly(None, "ignored")
                        if op == "D"
                        else self._payload(table, number)
                    ),
                }
            )
        return self._with_copies(changes)

    def _request(self, request_id: int) -> dict:
        def make_order_line() -> dict | None:
            values = {
                "product_id": self._pick(*self.keys["products"]),
                "quantity": 70_000,
                "unit_price_cents": 99_999,
            }
            return self._mostly(
                values, None, values | {"quantity": 0}, values | {"product_id": None}
            )

        payment = {
            "amount_cents": 5,
            "method": "card",
            "status": self._pick(None, "failed"),
            "processed_at": START,
        }
        return {
            "request_id": request_id,
            "submitted_at": self._time(),
            "customer_id": self._mostly(self._pick(*self.keys["customers"]), None, 999),
            "status": self._mostly(self._pick(None, "paid"), "Paid"),
            "order_total_cents": self._pick(None, -5, 700),
            "created_at": self._pick(None, self._time()),
            "order_lines": self._mostly(
                [make_order_line() for _ in range(self._pick(0, 1, 2))]
                * self._pick(1, 2),
                None,
            ),
            "payment": self._mostly(
                self._pick(None, payment),
                dict.fromkeys(payment),
                payment | {"status": ""},
            ),
        }

    def _batch(self, batch_id: int) -> dict:
        return {
            "batch_id": batch_id,
            "flow_name": self._pick(*self.FLOWS[:3], "no changes"),
            "rows_in_batch": self.random.randrange(50),
            "start_lsn": 0,
            "end_lsn": SNAPSHOT_LSN + self.random.randrange(-2, 20) * 250,
            "start_time": self._time(),
            "end_time": self._mostly(self._time(), None),
        }

    def _sample(self, sample_id: int) -> dict:
        flow = self._pick(*self.FLOWS[1:], "only sampled")
        return {
            "sample_id": sample_id,
            "flow_name": flow,
            "slot_name": self._mostly(f"slot {flow}", "shared", f"single {sample_id}"),
            "peer_name": "source",
            "slot_size": self._pick(None, 0, 262_144, 262_145, 262_145, 900_000, 2**31),
            "wal_status": self._pick(None, "reserved"),
            "updated_at": START + timedelta(minutes=self.random.randrange(30)),
        }

    def _log_entry(self, log_id: int) -> dict:
        return {
            "log_id": log_id,
            "error_timestamp": self._time(),
            "flow_name": self._pick(*self.FLOWS),
            "error_type": self._pick("info", "INFO", "warn", "error"),
            "error_message": self._pick(*self.TEXTS) * self._pick(1, 130),
        }

    def _refresh(self, refresh_id: int) -> dict:
        started_at = self._time()
        return {
            "refresh_id": refresh_id,
            "flow_name": self._pick(*self.FLOWS),
            "database_name": self._mostly("gold", "Gold", "sandbox"),
            "view_name": self._mostly(
                self._pick(
                    "orders_enriched", "customer_ltv", "daily_revenue_by_category"
                ),
                f"draft {refresh_id % 20}",
            ),
            "started_at": started_at,
            "finished_at": self._mostly(
                started_at
                + timedelta(microseconds=self.random.randrange(-2000, 9_000_000)),
                None,
            ),
            "written_rows": self._mostly(self.random.randrange(1000), None),
            "error_text": self._pick("", "", "", " ", "🌿 failed\n" * 20),
        }
