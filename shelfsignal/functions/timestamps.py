"""Timestamp, epoch and time zone conversions, all independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    date_from_unix_date,
    floor,
    lit,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    unix_micros,
    unix_millis,
    unix_seconds,
)

from shelfsignal.functions.text import ColumnLike, as_column

EPOCH_UNITS = {
    "seconds": (unix_seconds, timestamp_seconds),
    "millis": (unix_millis, timestamp_millis),
    "micros": (unix_micros, timestamp_micros),
}
_SECONDS_PER_PERIOD = {"second": 1, "minute": 60, "hour": 3600}


def timestamp_or_now(now: datetime | None = None) -> Column:
    """Return ``now`` or the current timestamp. Jobs accept ``now`` so runs are reproducible."""
    if now is None:
        return current_timestamp()
    if now.tzinfo is None:
        raise ValueError(f"{now} has no time zone, so it names no instant")
    return lit(now)


def to_epoch(timestamp: ColumnLike, unit: str = "seconds") -> Column:
    """Convert a timestamp to Unix epoch ``seconds``, ``millis`` or ``micros``, rounding down."""
    return EPOCH_UNITS[unit][0](timestamp)


def from_epoch(epoch_value: ColumnLike, unit: str = "seconds") -> Column:
    """Convert a Unix epoch value to a timestamp."""
    return EPOCH_UNITS[unit][1](epoch_value)


def utc_date(timestamp: ColumnLike) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))


def convert_timezone(local_time: ColumnLike, source_tz: str, target_tz: str) -> Column:
    """Convert ``local_time`` from the source time zone to the target time zone."""
    return F.convert_timezone(lit(source_tz), lit(target_tz), local_time)


def to_local_timestamp(timestamp: ColumnLike, tz: str) -> Column:
    """Convert a timestamp to local time in ``tz``, as a ``timestamp_ntz``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return convert_timezone(
        timestamp_add("MICROSECOND", unix_micros(timestamp), epoch), "UTC", tz
    )


def today(tz: str = "UTC", now: datetime | None = None) -> Column:
    """Return the date in ``tz`` as of ``now``, which defaults to the current time."""
    return to_local_timestamp(timestamp_or_now(now), tz).cast("date")


def clock_text(local_time: ColumnLike) -> Column:
    """Format a local timestamp as ``yyyy-MM-dd HH:mm:ss``.

    Avoids ``date_format``, which converts via the session time zone and shifts times in a DST gap.
    """
    return substring(as_column(local_time).cast("string"), 1, 19)


def round_to_nearest_day(local_time: ColumnLike) -> Column:
    """Round a local timestamp to the nearest date. Noon rounds up."""
    return timestamp_add("HOUR", lit(12), local_time).cast("date")


def time_periods_between(start: ColumnLike, end: ColumnLike, period: str) -> Column:
    """Count the UTC ``hour``, ``minute`` or ``second`` boundaries between two timestamps."""
    period_seconds = _SECONDS_PER_PERIOD[period]
    return floor(unix_seconds(end) / period_seconds) - floor(
        unix_seconds(start) / period_seconds
    )
