"""Regex fast path for plain payloads, since JSON parsing dominates the cost of most jobs.

A payload is plain if it is a flat object without escapes, whose members are in column order and unambiguously match
their types. A single regex match validates the change, and values are extracted only when a query needs them. All
other payloads fall back to the JSON parser. Both paths produce the same results for plain payloads.
"""

from lakemirror.model import Field, Table

_DATE = r"[1-9]\d\d\d-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_TIME = (
    r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?(?:Z|[+-](?:0\d|1[0-4]):[0-5]\d)"
)

# Values guaranteed to be valid for each type. Edge cases, such as 29 February or a ten-digit int, use the parser.
_PLAIN_VALUE_PATTERNS = {
    "string": r'"[^"\\\x00-\x1f]*+"',
    "bigint": r"-?(?:[1-9]\d{0,17}|0)",
    "int": r"-?(?:[1-9]\d{0,8}|0)",
    "double": r"(?:-?[1-9]\d{0,8}|0)(?:\.\d{1,6})?",
    "boolean": "(?:true|false)",
    "timestamp": f'"{_DATE}T{_TIME}"',
}


def is_plain_sql(table: Table, unknown_members: bool = True) -> str:
    """Build a SQL predicate for plain payloads. Unknown members may appear at the end or wherever optional ones can."""
    if not table.fields or not table.fields[0].required:
        return "false"
    known_names = "|".join(
        name for field in table.fields for name in field.member_names
    )
    scalar_pattern = "|".join(
        _PLAIN_VALUE_PATTERNS[type_]
        for type_ in ("string", "bigint", "double", "boolean")
    )
    optional_patterns = [
        *(
            f'"(?:{"|".join(f.member_names)})": ?(?:{_PLAIN_VALUE_PATTERNS[f.type]}|null)'
            for f in table.fields
            if not f.required
        ),
        (
            rf'"(?!(?:{known_names})")\w++": ?(?:{scalar_pattern}|null)'
            if unknown_members
            else "(?!)"
        ),
    ]
    optional_group = f"(?:, ?(?:{'|'.join(optional_patterns)})(?=[,}}]))*+"
    member_patterns = []
    for field, next_field in zip(table.fields, [*table.fields[1:], None], strict=True):
        if field.required:
            suffix = "" if next_field and next_field.required else optional_group
            member_patterns.append(
                f'"{field.name}": ?{_PLAIN_VALUE_PATTERNS[field.type]}{suffix}'
            )
    return rf"payload RLIKE r'^\{{{', ?'.join(member_patterns)}\}}\z'"


def has_field_sql(field: Field) -> str:
    """Build SQL that checks whether a field is present in a plain payload, even if its value is null."""
    return " OR ".join(map(_contains_key_sql, field.member_names))


def value_sql(field: Field) -> str:
    """Build SQL that extracts a field's value from a plain payload."""
    value_pattern = (
        '"([^"]*+)"' if field.type in ("string", "timestamp") else "(?!null)([^,}]++)"
    )
    if field.required:
        return f"""CAST(regexp_extract(payload, '"{field.name}": ?+{value_pattern}') AS {field.type})"""
    # For duplicate keys, use the last occurrence, as the JSON parser does.
    branches = " ".join(
        f"""WHEN {_contains_key_sql(name)} THEN get(regexp_extract_all(payload, '"{name}": ?+{value_pattern}(?s)(?!.*"{name}":)'), 0)"""
        for name in field.member_names
    )
    default = "''" if field.blank_if_absent else "NULL"
    return f"CAST(CASE {branches} ELSE {default} END AS {field.type})"


def _contains_key_sql(name: str) -> str:
    return f"""contains(payload, '"{name}":')"""
