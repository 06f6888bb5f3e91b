"""Scalar expressions for money arithmetic in integer cents, conditional name arrays and TSV escaping."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, replace

# Escape sequences for TSV special characters. The backslash must come first to avoid double escaping.
TSV_ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}


def line_total() -> Column:
    """Multiply an order item's quantity by its unit price, casting to bigint first to avoid 32-bit overflow."""
    return expr("bigint(quantity) * unit_price_cents")


def int_div_or_zero(dividend: str, divisor: str) -> Column:
    """Return the integer quotient truncated toward zero, or 0 if the divisor is 0 or either operand is null."""
    return expr(f"coalesce(({dividend}) div nullif({divisor}, 0), 0)")


def matching_names_sql(conditions: Mapping[str, str]) -> str:
    """Build SQL for an array of the names whose SQL condition is true, preserving input order."""
    array_args = "".join(
        f", IF({condition}, array('{name}'), array())"
        for name, condition in conditions.items()
    )
    return f"concat(CAST(array() AS array<string>){array_args})"


def escape_tsv_field(text: Column) -> Column:
    for character, escape in TSV_ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    return text
