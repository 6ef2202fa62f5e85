"""Strict parsers for text fields. Each returns null for malformed input.

Spark's casts alone are too lenient: they trim whitespace and accept ``1d``, ``NaN`` or ``0x1p3``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.columns import is_finite

INTEGER_PATTERN = r"-?[0-9]++"
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer (optional minus sign, then ASCII digits) that fits in ``data_type``."""
    return F.when(matches(text, INTEGER_PATTERN), text.try_cast(data_type))


def decimal_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    number = text.try_cast("double")
    return F.when(matches(text, DECIMAL_PATTERN) & is_finite(number), number)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def unquote(text: Column) -> Column:
    """Remove all double quotes, including embedded ones."""
    return F.replace(text, F.lit('"'))
