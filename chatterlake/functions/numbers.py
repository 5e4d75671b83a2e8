"""Exact integer arithmetic, and parsers for numbers and booleans in dirty text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatterlake.functions.text import WHITESPACE_PATTERN

_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_BIGINT_BOUND = 2.0**63


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide by a positive integer. The result is exact over the full 64-bit range."""
    truncated = F.call_function("div", value, F.lit(divisor))
    return truncated - (value % divisor < 0).cast("bigint")


def ceil_div(value: Column, divisor: int) -> Column:
    """Divide by a positive integer, rounding toward positive infinity."""
    return floor_div(value - 1, divisor) + 1


def to_bigint(number: Column) -> Column:
    """Cast a double to bigint, truncating toward zero; return null for NaN or overflow."""
    return F.when(number < _BIGINT_BOUND, number.try_cast("bigint"))


def parse_count(text: Column) -> Column:
    """Parse decimal or scientific notation as a bigint, truncating toward zero.

    Invalid input and 64-bit overflow yield null. A plain cast is too permissive: it also accepts
    ``12d``, ``NaN`` and hexadecimal floats.
    """
    number = F.regexp_extract(
        text, rf"\A{WHITESPACE_PATTERN}*+({_NUMBER_PATTERN}){WHITESPACE_PATTERN}*+\z", 1
    ).try_cast("double")
    return to_bigint(number)


def parse_flag(text: Column) -> Column:
    """Check whether the text is ``true``, ignoring case and surrounding whitespace.

    Other values, including ``yes`` and ``1``, parse as false.
    """
    return text.rlike(rf"\A{WHITESPACE_PATTERN}*+(?i:true){WHITESPACE_PATTERN}*+\z")
