"""Strict parsers for text fields. Each returns null for malformed input instead of raising an error.

Spark's casts alone are too lenient: they trim whitespace and accept formats such as ``1e3`` or ``2024-1-5``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct, when

# Accepted formats for integers, plain decimals and dates. Year 0000 is not a valid calendar year.
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def int32(text: Column) -> Column:
    """Parse an optional sign followed by ASCII digits as a 32-bit integer."""
    return _cast_if_matches(text, INTEGER_PATTERN, "int")


def int64(text: Column) -> Column:
    """Parse an optional sign followed by ASCII digits as a 64-bit integer."""
    return _cast_if_matches(text, INTEGER_PATTERN, "bigint")


def plain_decimal(text: Column) -> Column:
    """Parse an optional sign, ASCII digits and an optional fractional part as a double."""
    return _cast_if_matches(text, DECIMAL_PATTERN, "double")


def calendar_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, DATE_PATTERN, "date")


def evaluate_once(**columns: Column) -> Column:
    """Wrap named columns for a ``select`` so each is evaluated once per row, even if downstream filters reuse it.

    The optimizer inlines a plain projection into every downstream filter, but won't push filters through a generator.
    """
    return inline(
        array(struct(*[column.alias(name) for name, column in columns.items()]))
    )
