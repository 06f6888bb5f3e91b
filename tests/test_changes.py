"""Tests for decoding and validating change feed rows. The malformed payloads are synthetic."""

import random
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from lakemirror.functions import plain_payload
from lakemirror.model import FIELD_TYPES, Field, Publication, Table
from lakemirror.operators.changes import (
    get_valid_changes,
    decoded_column,
    route_changes,
    to_feed,
    to_versions,
    validate_changes,
)
from lakemirror.operators.repeats import deduplicate_changes
from lakemirror.shop import PAYMENTS, PRODUCTS, SHOP, SNAPSHOT_LSN
from tests.comparing import rows_of
from tests.datasets import change

THINGS = Table(
    "things",
    "public.orders",
    "thing_id",
    (
        Field("n", "int"),
        Field("label", "string"),
        Field("at", "timestamp"),
        Field("ratio", "double", required=False),
    ),
)


def payload(n="1", label='"a"', at='"2026-03-01T00:00:00Z"'):
    return f'{{"n": {n}, "label": {label}, "at": {at}}}'


def validate_payloads(frame, payloads):
    feed_df = frame(
        [
            change(seq, "orders", "U", 1) | {"payload": text}
            for seq, text in enumerate(payloads, start=1)
        ]
    )
    return validate_changes(
        route_changes(feed_df, Publication((THINGS,), SNAPSHOT_LSN)), [THINGS]
    )


def test_payload_must_be_single_valid_json_object(frame):
    valid = payload()
    malformed = [
        None,
        "",
        "null",
        "[]",
        "7",
        f"[{valid}]",
        valid[:-1],
        valid + "}",
        valid + "]",
        valid + " x",
        valid + valid,
    ]
    malformed += [
        f"{valid},{valid}",
        valid.replace('"', "'"),
        valid[:-1] + ",}",
        payload(n="01"),
        payload(n="NaN"),
    ]
    malformed += [valid + ",null] junk", valid + ',{"_end":"0"}]']
    reasons = dict(
        rows_of(
            validate_payloads(frame, [valid, f" \n{valid}\t", *malformed]),
            "payload",
            "reason",
        )
    )
    assert reasons == {valid: None, f" \n{valid}\t": None} | dict.fromkeys(
        malformed, "bad_payload"
    )


def test_rejects_missing_or_mistyped_required_columns(frame):
    invalid_values = {
        "n": ["null", '"1"', '""', "1.5", "true", "[1]", str(2**31)],
        "label": ["null", "12", "false", '["a"]', '{"a": 1}'],
        "at": [
            "null",
            "1772323200",
            '"now"',
            '"2026-03-01"',
            '"2026-03-01T00:00:00"',
            '"2026-02-30T00:00:00Z"',
        ],
    }
    expected = {
        payload(**{column: value}): column
        for column, values in invalid_values.items()
        for value in values
    }
    expected |= {
        "{}": "n",
        payload().replace("label", "Label"): "label",
        payload(label="1", at="1"): "label",
    }
    assert rows_of(
        validate_payloads(frame, expected), "payload", "column_name", "reason"
    ) == sorted((text, column, "bad_column") for text, column in expected.items())


def test_timestamp_formats_and_offsets_decode_to_same_instant(frame):
    timestamps = [
        "01:30:00Z",
        "01:30Z",
        "07:00:00.000000+05:30",
        "07:00:00+0530",
        "00:30:00-01",
        "01:30:00.0000009Z",
    ]
    timestamps = [f"2026-03-08T{text}" for text in [*timestamps, "01:30:00,0Z"]]
    timestamps += ["20260308T013000Z", "20260308T0230+01"]
    decoded_df = validate_payloads(
        frame, [payload(at=f'"{text}"') for text in timestamps]
    )
    expected = datetime(2026, 3, 8, 1, 30, tzinfo=UTC)
    assert rows_of(decoded_df, decoded_column(THINGS, "at")) == [(expected,)] * len(
        timestamps
    )


def test_plain_payload_fast_path_matches_json_parser(frame, monkeypatch):
    optional_fields = [Field(type_, type_, required=False) for type_ in FIELD_TYPES]
    table = replace(
        THINGS,
        fields=(
            *THINGS.fields[:2],
            Field("note", "string", False, True, ("memo",)),
            THINGS.fields[2],
            *optional_fields,
        ),
    )
    values = [
        "null",
        "true",
        "0",
        "-0",
        "-0.0",
        "007",
        "12",
        "1.25",
        "1e3",
        "2147483647",
        "2147483648",
    ]
    values += [
        "9" * 18,
        "9" * 19,
        '""',
        '" a, b}"',
        '"null"',
        r'"\"n\":5"',
        '"折\u2028"',
    ]
    values += [
        '"2026-01-31T23:59:59.5-08:00"',
        '"2026-04-31T00:00:00Z"',
        '"2024-02-29T00:00:00Z"',
    ]
    values += [
        '"2026-02-29T00:00:00Z"',
        '"2026-03-01T00:00:00+05"',
        '"2026-03-01T24:00:00Z"',
    ]
    names = [*FIELD_TYPES, "note", "memo", "other", "n"]
    rng = random.Random(2)
    payloads = []
    for _ in range(4000):
        members = [("n", "7"), ("label", '"a"'), ("at", '"2026-03-01T00:00:00Z"')]
        members = [
            (name, rng.choice(values) if rng.random() < 0.2 else value)
            for name, value in members
        ]
        for _ in range(rng.randrange(4)):
            members.insert(
                rng.choice([0, 2, 2, 9, 9]), (rng.choice(names), rng.choice(values))
            )
        colon, comma = rng.choice([":", ": ", ": ", " :"]), rng.choice([",", ", "])
        payloads.append(
            "{" + comma.join(f'"{name}"{colon}{value}' for name, value in members) + "}"
        )
    feed_df = frame(
        [
            change(seq, "orders", "U", 1) | {"payload": text}
            for seq, text in enumerate(payloads, start=1)
        ]
    )
    routed_df = route_changes(feed_df, Publication((table,), SNAPSHOT_LSN))
    assert routed_df.filter(plain_payload.is_plain_sql(table)).count() > 500
    fast_path_df = validate_changes(routed_df, [table])
    monkeypatch.setattr(plain_payload, "is_plain_sql", lambda table: "false")
    assert rows_of(fast_path_df) == rows_of(validate_changes(routed_df, [table]))


def test_rejection_reasons_follow_precedence_and_deletes_require_only_key(frame):
    feed = [
        change(1, "orders", "u", None) | {"payload": "{"},
        change(2, "orders", "U", None) | {"payload": "{"},
        change(3, "orders", "D", 1) | {"payload": "{"},
        change(4, "orders", "U", 1, status="no such status", order_total_cents=-5),
    ]
    results = rows_of(
        validate_changes(route_changes(frame(feed), SHOP), SHOP.tables), "lsn", "reason"
    )
    assert [reason for _, reason in results] == [
        "unknown_op",
        "missing_key",
        None,
        None,
    ]


def test_routes_only_published_tables_after_snapshot_lsn(frame):
    unpublished_tables = ["archive.orders", "public.Orders", "public.orders ", "orders"]
    feed = [change(seq, "orders", "I", 1) for seq in (-1, 0, 1)]
    feed += [
        change(seq, "orders", "I", 1) | {"source_table": name}
        for seq, name in enumerate(unpublished_tables, 2)
    ]
    assert rows_of(route_changes(frame(feed), SHOP), "lsn", "table_name") == [
        (SNAPSHOT_LSN + 1, "orders")
    ]


def test_description_is_empty_when_omitted_and_null_when_null_or_mistyped(frame):
    descriptions = {1: "text", 2: ..., 3: None, 4: 7}
    feed = [
        change(key, "products", "U", key, description=value)
        for key, value in descriptions.items()
    ]
    assert rows_of(
        to_versions(get_valid_changes(frame(feed), SHOP), PRODUCTS),
        "product_id",
        "description",
        "_carried",
    ) == [
        (1, "text", ["description"]),
        (2, "", []),
        (3, None, ["description"]),
        (4, None, ["description"]),
    ]


def test_versions_round_trip_through_feed_encoding(frame):
    feed = [
        change(
            1, "payments", "I", 2**62, method='tab\t"quote" \\ 🌿', processed_at=None
        ),
        change(
            2,
            "payments",
            "U",
            -4,
            processed_at=datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
        ),
        change(3, "payments", "D", 5),
    ]
    versions_df = to_versions(get_valid_changes(frame(feed), SHOP), PAYMENTS)
    assert versions_df.count() == 3
    assert rows_of(
        to_versions(get_valid_changes(to_feed(versions_df, PAYMENTS), SHOP), PAYMENTS)
    ) == rows_of(versions_df)


def test_deduplicates_changes_and_counts_deliveries(frame):
    feed = [change(1, "orders", "D", None)] * 3 + [change(2, "orders", "I", 1)]
    assert rows_of(deduplicate_changes(frame(feed)), "row_key", "deliveries") == [
        (None, 3),
        (1, 1),
    ]


@pytest.mark.parametrize(
    "build",
    [
        lambda: Table("public.orders", "public.orders", "order_id", ()),
        lambda: Table(
            "orders", "public.orders", "order_id", (Field("Order_Id", "int"),)
        ),
        lambda: Field("_version", "bigint"),
        lambda: Field("price", "money"),
        lambda: Publication((THINGS, SHOP["orders"]), 0),
        lambda: THINGS.renamed("missing", "other"),
    ],
)
def test_rejects_invalid_configuration(build):
    with pytest.raises(ValueError):
        build()
