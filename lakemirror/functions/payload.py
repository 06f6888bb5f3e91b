"""Strict conversion between the JSON in a change's `payload` column and a typed row.

Spark's JSON parser is lenient: it ignores trailing content, coerces any value to a string on request, and treats
timestamps without an offset as local time. These expressions add validation so the mirror never stores ambiguous data.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct, to_json

from lakemirror.functions.scalars import matching_names_sql
from lakemirror.model import Field, Table

# JSON timestamp serialization options. Spark's defaults would drop microseconds and use the session time zone.
JSON_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_STANDARD_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"

# Components of an ISO 8601 timestamp with a UTC offset, with or without separators.
_DATE_HOUR_MINUTE_PATTERN = r"^(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)"
_SECONDS_PATTERN = r":?(\d\d(?:[.,]\d+)?)"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(?::?\d\d)?)\z"

# Maps each column type to a predicate on the `schema_of_variant` result that matches compatible JSON values.
_JSON_TYPE_PREDICATES = {
    "bigint": "= 'BIGINT'",
    "int": "= 'BIGINT'",
    "double": "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'",
    "boolean": "= 'BOOLEAN'",
    "string": "= 'STRING'",
}

MAX_EXACT_IN_DOUBLE = 2**53

# Types that the JSON parser already validates strictly. Parsing them directly is much faster than using a variant.
_STRICT_IN_READER = ("bigint", "int", "boolean")


def _let_sql(name: str, value_sql: str, result_sql: str) -> str:
    """Build SQL that evaluates `value_sql` once and binds it to `name` within `result_sql`."""
    return f"transform(array({value_sql}), {name} -> {result_sql})[0]"


def _parse_object_sql(schema: str, result_sql: str) -> str:
    """Build SQL that parses the payload once and evaluates `result_sql` with the object bound to `parsed[0]`.

    The result is null unless the payload is exactly one complete JSON object. To check this, it is parsed as an array
    element followed by a sentinel. The sentinel's `_end` is the payload's hash, which trailing content cannot forge.
    """
    wrapped = """'[' || payload || ',{"_end":"' || xxhash64(payload) || '"}]'"""
    is_single_object = "size(parsed) = 2 AND parsed[0] IS NOT NULL AND string(get(parsed, 1)._end) = string(xxhash64(payload))"
    parsed = f"from_json({wrapped}, 'array<{schema}>', {_STANDARD_JSON})"
    return _let_sql("parsed", parsed, f"IF({is_single_object}, {result_sql}, NULL)")


def _parsed_type(field: Field) -> str:
    """Return the type to parse a field as. Only a variant distinguishes strings from numbers and missing from null."""
    if field.required and not field.former_names:
        if field.type in _STRICT_IN_READER:
            return field.type
        if field.type == "timestamp":
            return "string"
    return "variant"


def _member_sql(field: Field) -> str:
    members = [f"parsed[0].`{name}`" for name in field.member_names]
    return members[0] if len(members) == 1 else f"coalesce({', '.join(members)})"


def _parse_timestamp_sql(text: str) -> str:
    suffix_by_pattern = {
        _DATE_HOUR_MINUTE_PATTERN + _SECONDS_PATTERN + _UTC_OFFSET_PATTERN: "$6$7",
        _DATE_HOUR_MINUTE_PATTERN + _UTC_OFFSET_PATTERN: "00$6",
    }
    branches = (
        f"WHEN {text} RLIKE r'{pattern}' THEN regexp_replace({text}, r'{pattern}', '$1-$2-$3T$4:$5:{suffix}')"
        for pattern, suffix in suffix_by_pattern.items()
    )
    return f"try_cast(replace(CASE {' '.join(branches)} END, ',', '.') AS timestamp)"


def _cast_variant_sql(variant: str, type_: str) -> str:
    """Build SQL that casts a JSON value to `type_`, returning null if it is incompatible."""
    if type_ == "timestamp":
        return _parse_timestamp_sql(f"try_cast({variant} AS string)")
    return f"IF(schema_of_variant({variant}) {_JSON_TYPE_PREDICATES[type_]}, try_cast({variant} AS {type_}), NULL)"


def _value(field: Field) -> str:
    member = _member_sql(field)
    if _parsed_type(field) == field.type:
        return member
    value = _cast_variant_sql(member, field.type)
    return f"IF({member} IS NULL, '', {value})" if field.blank_if_absent else value


def decode_sql(table: Table) -> str:
    """Build SQL that decodes the payload into a struct of `row` and `unfit`, or null if it is not one JSON object.

    Fields with incompatible values are null, and `unfit` names the first required field that is null. `row._carried`
    lists the optional columns present in the payload, including explicit nulls, which distinguishes a dropped column
    from one set to null.
    """
    schema = "".join(
        f"`{name}`: {_parsed_type(field)}, "
        for field in table.fields
        for name in field.member_names
    )
    present_columns = matching_names_sql(
        {
            field.name: f"{_member_sql(field)} IS NOT NULL"
            for field in table.fields
            if not field.required
        }
    )
    values = "".join(f"{_value(field)} AS `{field.name}`, " for field in table.fields)
    row = _parse_object_sql(
        f"struct<{schema}_end: string>",
        f"struct({values}{present_columns} AS _carried)",
    )
    null_checks = "".join(
        f"IF(row.`{field.name}` IS NULL, '{field.name}', NULL), "
        for field in table.fields
        if field.required
    )
    return _let_sql(
        "row",
        row,
        f"IF(row IS NULL, NULL, struct(row AS row, coalesce({null_checks}string(NULL)) AS unfit))",
    )


def members() -> Column:
    """Return the payload's top-level members as a map of variants, or null if it is not one JSON object."""
    return expr(_parse_object_sql("map<string, variant>", "parsed[0]"))


def rescued_data_sql(table: Table) -> str:
    """Build SQL for the members of a valid payload that the schema cannot store losslessly, as a map of variants."""

    def is_lossless_sql(field: Field) -> str:
        if field.required:
            return "true"
        is_compatible = f"{_cast_variant_sql('value', field.type)} IS NOT NULL"
        if field.type == "double":
            in_exact_range = f"{_cast_variant_sql('value', 'bigint')} BETWEEN {-MAX_EXACT_IN_DOUBLE} AND {MAX_EXACT_IN_DOUBLE}"
            is_compatible += f" AND ({in_exact_range}) IS NOT FALSE"
        return f"value IS NULL OR is_variant_null(value) OR {is_compatible}"

    branches = " ".join(
        f"WHEN '{name}' THEN {is_lossless_sql(field)}"
        for field in table.fields
        for name in field.member_names
    )
    is_stored = f"CASE name WHEN '{table.key}' THEN {_cast_variant_sql('value', 'bigint')} <=> row_key {branches} ELSE false END"
    return _parse_object_sql(
        "map<string, variant>",
        f"map_filter(parsed[0], (name, value) -> NOT {is_stored})",
    )


def rescued_data_json_sql(table: Table) -> str:
    """Build SQL that serializes `rescued_data_sql` to JSON: null if empty, or the raw payload if parsing fails."""
    json_sql = (
        "CASE WHEN rest IS NULL THEN payload WHEN size(rest) > 0 THEN to_json(rest) END"
    )
    return _let_sql("rest", rescued_data_sql(table), json_sql)


def infer_column_type(variant: str) -> Column:
    """Infer the narrowest column type for a JSON value. Returns null for nulls, arrays and objects."""
    branches = " ".join(
        f"WHEN schema_of_variant({variant}) {predicate} THEN '{type_}'"
        for type_, predicate in _JSON_TYPE_PREDICATES.items()
    )
    return expr(f"CASE {branches} END")


def encode(table: Table) -> Column:
    """Serialize a row's fields to a JSON payload. Nulls are included because a missing key means a dropped column."""
    return to_json(
        struct(*table.field_names), {"ignoreNullFields": "false", **JSON_TIME_OPTIONS}
    )
