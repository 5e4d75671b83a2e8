"""Date and timestamp helpers. Sessions run in UTC; see :func:`chatterlake.session.configure`."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatterlake.functions.numbers import floor_div
from chatterlake.functions.text import WHITESPACE_PATTERN

SECONDS_PER_DAY = 86_400

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799

_X_TIMESTAMP_PATTERN = rf"\A{WHITESPACE_PATTERN}*+(?!0000)\d{{4}}-\d\d?-\d\d?{WHITESPACE_PATTERN}++\d\d?:\d\d?:\d\d?{WHITESPACE_PATTERN}*+\z"


def yesterday() -> dt.date:
    """Return yesterday's UTC date, which is the default run day."""
    return dt.datetime.now(dt.UTC).date() - dt.timedelta(days=1)


def is_valid_epoch(epoch_seconds: Column) -> Column:
    """Check whether epoch seconds fall within the years 1 to 9999."""
    return epoch_seconds.between(FIRST_SECOND, LAST_SECOND)


def epoch_to_utc(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; return null outside the years 1 to 9999."""
    return F.timestamp_seconds(F.when(is_valid_epoch(epoch_seconds), epoch_seconds))


def parse_x_time(text: Column) -> Column:
    """Parse a timestamp like ``2020-7-5 1:02:03``, padded or not; return null for other formats."""
    normalized = F.regexp_replace(text, f"{WHITESPACE_PATTERN}+", " ")
    return F.when(text.rlike(_X_TIMESTAMP_PATTERN), normalized.try_cast("timestamp"))


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601, e.g. ``2024-01-05T03:04:05Z``."""
    return F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.to_date(timestamp)


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def days_before(day: Column, epoch_seconds: Column) -> Column:
    """Count calendar days from ``epoch_seconds`` to ``day``; extreme values do not overflow."""
    return F.unix_date(day) - floor_div(epoch_seconds, SECONDS_PER_DAY)


def date_array(days: Collection[dt.date]) -> Column:
    """Build an ``array<date>`` literal from ``days``."""
    return F.lit(list(days)).cast("array<date>")


def is_on_days(timestamp: Column, days: Collection[dt.date]) -> Column:
    """Check whether a timestamp falls on one of ``days``.

    The additional range filter enables Parquet predicate pushdown.
    """
    if not days:
        return F.lit(False)
    start = F.lit(min(days)).cast("timestamp")
    end = F.date_add(F.lit(max(days)), 1).cast("timestamp")
    return (timestamp >= start) & (timestamp < end) & utc_day(timestamp).isin(*days)


def day_partition_columns(day: Column) -> dict[str, Column]:
    """Return the zero-padded ``year``, ``month`` and ``day`` partition columns for a date."""
    patterns = {"year": "yyyy", "month": "MM", "day": "dd"}
    return {name: F.date_format(day, pattern) for name, pattern in patterns.items()}


def day_path(day: Column) -> Column:
    """The folder of a day, like ``year=2024/month=01/day=05``."""
    return F.date_format(day, "'year='yyyy'/month='MM'/day='dd")
