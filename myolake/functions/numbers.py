"""Strict parsing of numeric strings. Invalid input returns null instead of raising an error.

Each function validates the format before casting, because Spark's casts also accept padding,
exponents and special values such as `NaN`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when
from pyspark.sql.types import DecimalType

from myolake.functions.text import matches, strip
from myolake.schemas import DECIMAL, LONG, UNSIGNED_MAX

_PLAIN_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def parse_unsigned(text: Column) -> Column:
    """Parse ASCII digits as an integer in the unsigned 32-bit range."""
    number = text.try_cast(LONG)
    return when(matches(text, "[0-9]+") & (number <= UNSIGNED_MAX), number)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, allowing a sign, leading zeros and surrounding whitespace."""
    stripped = strip(text)
    return when(matches(stripped, "[+-]?[0-9]+"), stripped.try_cast(LONG))


def parse_truncated(text: Column) -> Column:
    """Truncate a plain decimal string toward zero to a 64-bit integer without casting to double."""
    return when(
        matches(text, _PLAIN_DECIMAL_PATTERN),
        substring_index(text, ".", 1).try_cast(LONG),
    )


def parse_rounded_decimal(text: Column, kind: DecimalType = DECIMAL) -> Column:
    """Parse a plain decimal that fits `kind` (by default ±999.99) after rounding half up."""
    return when(matches(text, _PLAIN_DECIMAL_PATTERN), text.try_cast(kind))


def parse_exact_decimal(text: Column) -> Column:
    """Parse a plain decimal within ±999.99 with at most two decimal places."""
    return when(matches(text, r"-?[0-9]+(?:\.[0-9]{1,2})?"), text.try_cast(DECIMAL))
