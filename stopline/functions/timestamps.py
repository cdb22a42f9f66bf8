"""Parsing and formatting of feed and detector timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    length,
    lit,
    replace,
    substring,
    to_utc_timestamp,
    when,
)

UTC = "UTC"
MICROS_PER_SECOND = 1_000_000

# The feed's timestamp format. Fractional seconds may be shorter, but need at least one digit.
FEED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def parse_feed_time(text: Column, zone: str = UTC) -> Column:
    """Parse a feed timestamp, returning null for any other format or an invalid time.

    Nearly every job runs this on every row, so it uses a cast, which is much faster than parsing
    with a pattern. A cast accepts more formats than the feed allows, so three separator positions
    are checked and zeros are appended. The padding leaves fractional seconds unchanged but makes
    the cast fail on a trailing time zone or space.
    """
    text_bytes = text.cast("binary")
    matches_format = length(text_bytes).between(
        FEED_TIME_FORMAT.index("S") + 1, len(FEED_TIME_FORMAT)
    )
    for separator in "- .":
        position = FEED_TIME_FORMAT.index(separator) + 1
        matches_format &= substring(text_bytes, position, 1) == separator.encode()
    padded = when(
        matches_format & ~text.startswith("0000"), concat(text, lit("0000000"))
    )
    return _local_time_to_instant(padded.try_cast("timestamp"), zone)


def parse_iso_time(text: Column, zone: str = UTC) -> Column:
    """Parse a detector ISO 8601 timestamp; fractional seconds are optional."""
    return _local_time_to_instant(text.try_cast("timestamp"), zone)


def format_iso_time(ts: Column) -> Column:
    """Format a timestamp as ISO 8601 with microseconds, omitting them when zero."""
    return replace(date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), lit(".000000"))


def _local_time_to_instant(local_ts: Column, zone: str) -> Column:
    """Convert to UTC. DST overlaps use the earlier instant; DST gaps use the preceding offset."""
    return local_ts if zone == UTC else to_utc_timestamp(local_ts, zone)
