"""Timestamp truncation in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_seconds,
)

_HOUR_SECONDS = 3600
_DAY_SECONDS = 86400


def utc_hour(col: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(col) / _HOUR_SECONDS) * _HOUR_SECONDS)


def utc_day(col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(col) / _DAY_SECONDS).cast("int"))
