"""Timestamp parsing and arithmetic.

All timestamps are `timestamp_ntz` values in UTC. Unlike `timestampdiff` and `date_trunc`, these functions do not
depend on the session time zone. Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.columns import quote_identifier

ZERO_DURATION = timedelta(0)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_CLOCK_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d++)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
# Aligned to midnight and earlier than any parseable timestamp, so block indices are never negative.
_BLOCK_ORIGIN = "TIMESTAMP_NTZ '0000-01-01'"


def read_time(name: str) -> Column:
    """Parse the named string column as a UTC timestamp, returning null for invalid values.

    Accepts `YYYY-MM-DD`, optionally followed by `T` or a space and `hh:mm:ss` with an optional fraction and an
    optional `Z`, `+hh:mm` or `-hh:mm`. Surrounding spaces are ignored and the offset defaults to UTC. The patterns
    exclude the many other formats that a cast would accept; the cast then rejects invalid dates.
    """
    column = quote_identifier(name)
    return F.expr(rf"""CASE
            WHEN {column} RLIKE r'^ *{DATE_PATTERN}{_CLOCK_PATTERN}{_OFFSET_PATTERN} *\z'
                THEN timestampadd(MICROSECOND, unix_micros(try_cast({column} AS TIMESTAMP)), {_EPOCH})
            WHEN {column} RLIKE r'^ *{DATE_PATTERN}(?:{_CLOCK_PATTERN})? *\z'
                THEN try_cast({column} AS TIMESTAMP_NTZ)
        END""")


def to_timestamp_ntz(timestamp: str) -> Column:
    """Convert a `timestamp_ltz` to a `timestamp_ntz` in UTC."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({timestamp}), {_EPOCH})")


def to_timestamp_ltz(timestamp: str) -> Column:
    """Convert a `timestamp_ntz` in UTC to a `timestamp_ltz`."""
    return F.timestamp_micros(count_full_intervals(_EPOCH, timestamp, MICROSECOND))


def interval_literal(interval: timedelta) -> str:
    """Format a timedelta as a SQL interval literal."""
    return f"INTERVAL {interval // MICROSECOND} MICROSECONDS"


def count_full_intervals(start: str, end: str, interval: timedelta) -> Column:
    """Count the full intervals between two timestamps, truncating towards zero."""
    return F.expr(f"(({end}) - ({start})) div {interval_literal(interval)}")


def count_started_intervals(start: str, end: str, interval: timedelta) -> Column:
    """Count the intervals from `start` to a later `end`, rounding up."""
    return count_full_intervals(
        start, f"({end}) + {interval_literal(interval - MICROSECOND)}", interval
    )


def elapsed(start: str, end: str, unit: timedelta) -> Column:
    """Return the time from `start` to `end` as a fractional number of units."""
    return count_full_intervals(start, end, MICROSECOND) / (unit / MICROSECOND)


def time_block_index(timestamp: str, width: timedelta) -> Column:
    """Return the index of the fixed-width time block that contains the timestamp."""
    return count_full_intervals(_BLOCK_ORIGIN, timestamp, width)


def overlapping_blocks(
    timestamp: str, width: timedelta, lookback: timedelta, lookahead: timedelta
) -> Column:
    """Return the indices of all blocks that overlap [timestamp - lookback, timestamp + lookahead]."""
    start = f"({timestamp}) - {interval_literal(lookback)}"
    end = f"({timestamp}) + {interval_literal(lookahead)}"
    return F.sequence(time_block_index(start, width), time_block_index(end, width))


def block_start(block_index: str, width: timedelta) -> Column:
    """Return the start timestamp of a block, given its `time_block_index`."""
    return add_intervals(_BLOCK_ORIGIN, block_index, width)


def add_intervals(timestamp: str, count: str, interval: timedelta) -> Column:
    """Add `count` intervals to a timestamp."""
    return F.expr(f"({timestamp}) + ({count}) * {interval_literal(interval)}")


def truncate_to_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(f"CAST({timestamp} AS DATE)")


def truncate_to_month(timestamp: str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(truncate_to_day(timestamp), "month")
