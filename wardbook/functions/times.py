"""Arithmetic and formatting for timestamps without a time zone (`timestamp_ntz`).

Spark's `date_format`, `unix_micros` and `timestamp_diff` use the session time zone, which shifts
timestamps that fall in a daylight saving gap. These functions are independent of that time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# Input date format. Excludes year 0000, which Spark accepts but is not a valid calendar year.
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

_FULL_TIMESTAMP_LENGTH = len("YYYY-MM-DDTHH:MM:SS.ffffff")


def timestamp_literal(text: str) -> Column:
    """Return a `timestamp_ntz` literal."""
    return F.lit(text).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return ((end - start).cast("decimal(20,6)") * MICROS_PER_SECOND).cast("long")


def epoch_micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(timestamp_literal("1970-01-01"), time)


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional number of 86,400-second days from `start` to `end`."""
    return micros_between(start, end) / MICROS_PER_DAY


def add_days(time: Column, days: Column) -> Column:
    """Add a decimal number of days exactly; null if the result is outside years 1 to 9999."""
    shifted = time + F.make_dt_interval(secs=days * SECONDS_PER_DAY)
    min_ts = timestamp_literal("0001-01-01")
    max_ts = timestamp_literal("9999-12-31 23:59:59.999999")
    return F.when(shifted.between(min_ts, max_ts), shifted)


def shortest_iso_text(time: Column) -> Column:
    """Format a timestamp as ISO 8601, omitting trailing zeros from the fractional seconds."""
    return F.replace(time.cast("string"), F.lit(" "), F.lit("T"))


def iso_text(time: Column) -> Column:
    """Format a timestamp as ISO 8601 with six fractional digits, or none for a whole second."""
    text = shortest_iso_text(time)
    return F.when(
        text.contains("."), F.rpad(text, _FULL_TIMESTAMP_LENGTH, "0")
    ).otherwise(text)
