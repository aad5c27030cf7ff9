"""Arithmetic on timezone-naive UTC timestamps. Requires the time zone set by `session.configure_session`."""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"[0-9]{2}:[0-9]{2}"
# Seconds are optional in ISO-8601.
ISO_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}(:[0-9]{{2}}(\.[0-9]+)?)?(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)"
SQL_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN} {_HOUR_MINUTE_PATTERN}:[0-9]{{2}}"
_SECONDS_POSITION = len("yyyy-MM-dd HH:mm") + 1

TIME_FORMATS = {"second": "yyyy-MM-dd HH:mm:ss", "day": "yyyy-MM-dd"}


def parse_utc(
    text: Column,
    patterns: tuple[str, ...] = (ISO_TIMESTAMP_PATTERN, SQL_TIMESTAMP_PATTERN),
) -> Column:
    """Parse text matching one of `patterns` as a UTC timestamp; null for other formats and invalid times."""
    is_well_formed = text.rlike(rf"^({'|'.join(patterns)})\z")
    with_seconds = F.when(text.substr(_SECONDS_POSITION, 1) == ":", text).otherwise(
        F.overlay(text, F.lit(":00"), _SECONDS_POSITION, 0)
    )
    return F.when(
        is_well_formed, with_seconds.try_cast("timestamp").cast("timestamp_ntz")
    )


def format_time(time: Column, grain: str) -> Column:
    """Format a timestamp at `second` or `day` granularity."""
    return F.date_format(time, TIME_FORMATS[grain])


def time_bucket(time: Column, unit: str) -> Column:
    """Truncate a timestamp to the second, minute, hour or day."""
    return F.date_trunc(unit, time).cast("timestamp_ntz")


def epoch_seconds(time: Column) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return F.unix_seconds(time.cast("timestamp"))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a timestamp."""
    return F.timestamp_seconds(seconds).cast("timestamp_ntz")


def time_bucket_index(time: Column, bucket_seconds: int) -> Column:
    """Return the timestamp's bucket index, using epoch-aligned buckets of `bucket_seconds`."""
    return F.floor(epoch_seconds(time) / bucket_seconds)


def time_bucket_start(time: Column, bucket_seconds: int) -> Column:
    """Return the start of the timestamp's bucket, using epoch-aligned buckets of `bucket_seconds`."""
    return from_epoch_seconds(time_bucket_index(time, bucket_seconds) * bucket_seconds)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return epoch_seconds(end) - epoch_seconds(start)


def hours_between(start: Column, end: Column) -> Column:
    """Return the signed number of hour boundaries crossed from `start` to `end`: 10:59 to 16:00 is 6."""
    return time_bucket_index(end, HOUR) - time_bucket_index(start, HOUR)


def shift_hours(hours: Iterable[str], offsets: Sequence[int]) -> list[str]:
    """Shift each timestamp by each hour offset and deduplicate. Input and output use Spark's string format."""
    shifted = {
        np.datetime64(hour) + np.timedelta64(offset, "h")
        for hour in hours
        for offset in offsets
    }
    return [str(hour).replace("T", " ") for hour in sorted(shifted)]


def hour_gap(one: Column, other: Column) -> Column:
    """Return the absolute number of hour boundaries between two timestamps."""
    return F.abs(hours_between(one, other))
