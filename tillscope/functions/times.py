"""Column functions for timestamps without a time zone (``timestamp_ntz``).

These are independent of the session time zone. ``timestampdiff`` and ``unix_timestamp`` are not,
and would shift a purchase timestamp that falls in a daylight saving time gap.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, when

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Match exactly yyyy-MM-dd HH:mm:ss. Year 0000 is rejected because it is not a valid calendar year.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

_EPOCH = datetime(1970, 1, 1)


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, returning null for other formats or invalid timestamps."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def time_literal(value: date | datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal, treating a date as 00:00 on that day."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def days_between(start: Column, end: Column) -> Column:
    """Return the number of 24-hour days from ``start`` to ``end``, floored (-1 hour gives -1)."""
    return floor(seconds_between(start, end) / SECONDS_PER_DAY)


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to epoch seconds so it can be ranked and averaged."""
    return seconds_between(time_literal(_EPOCH), timestamp)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert floored epoch seconds to a timestamp; the inverse of :func:`to_epoch_seconds`."""
    return time_literal(_EPOCH) + floor(seconds).cast("bigint").cast("interval second")
