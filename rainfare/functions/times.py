"""Date and time functions that are independent of the session time zone.

Trips use wall-clock times (`timestamp_ntz`) and weather uses instants (`timestamp`). A direct
cast between the two depends on the session time zone, so the library never uses one.
"""

from datetime import UTC, date, datetime, timedelta
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    date_format,
    expr,
    floor,
    lit,
    make_date,
    month,
    pmod,
    substring,
    timestamp_seconds,
    translate,
    try_add,
    try_multiply,
    unix_micros,
    unix_timestamp,
    when,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_SECONDS_FROM_YEAR_ONE_TO_EPOCH = 62_135_596_800
_EPOCH_DAYS_AFTER_SUNDAY = 4
_LAST_SECOND_OF_YEAR_9999 = 253_402_300_799
_ISO_DATE_TIME = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
_ISO_OFFSET = r"(?:Z|[+-]\d{2}:\d{2})"


def day_range(start: date, end: date) -> list[date]:
    """Return the dates from `start` to `end` inclusive, or an empty list if the range is reversed."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Create a `timestamp_ntz` literal, discarding any time zone."""
    return expr(f"TIMESTAMP_NTZ '{dt.replace(tzinfo=None).isoformat()}'")


def load_time_column(load_time: datetime | None) -> Column:
    """Return a load's audit timestamp: `load_time` (treated as UTC if naive), or the current time if it is None."""
    if load_time is None:
        return current_timestamp()
    return lit(load_time if load_time.tzinfo else load_time.replace(tzinfo=UTC))


@cache
def _epoch() -> Column:
    return timestamp_ntz_literal(datetime(1970, 1, 1))


def epoch_seconds(timestamp_ntz: Column) -> Column:
    """Convert a `timestamp_ntz` to wall-clock seconds since 1970, rounding down.

    `unix_timestamp` truncates toward the epoch, which rounds up when a meter's clock was reset to before 1970.
    """
    shifted = unix_timestamp(
        timestamp_ntz + expr(f"INTERVAL '{_SECONDS_FROM_YEAR_ONE_TO_EPOCH}' SECOND")
    )
    return when(timestamp_ntz >= _epoch(), unix_timestamp(timestamp_ntz)).otherwise(
        shifted - _SECONDS_FROM_YEAR_ONE_TO_EPOCH
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a `timestamp_ntz`. The inverse of `epoch_seconds`."""
    return _epoch() + expr("INTERVAL '1' SECOND") * seconds


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a `timestamp_ntz` in UTC."""
    return _epoch() + expr("INTERVAL '0.000001' SECOND") * unix_micros(timestamp)


def to_local_ntz(timestamp: Column | str, utc_offset_seconds: Column | str) -> Column:
    """Convert a timestamp to a `timestamp_ntz` at the given UTC offset; return null on overflow."""
    return try_add(
        to_utc_ntz(timestamp),
        try_multiply(expr("INTERVAL '1' SECOND"), utc_offset_seconds),
    )


def floor_to(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of `step`."""
    return floor(value / step) * step


def hour_of_day(seconds: Column) -> Column:
    """Return the hour (0 to 23) from epoch seconds. Using plain arithmetic halves the cost of a scan."""
    return pmod(floor(seconds / SECONDS_PER_HOUR), 24).cast("int")


def day_of_week(seconds: Column, sunday_index: int = 1) -> Column:
    """Return the day of the week from epoch seconds, numbered from `sunday_index` for Sunday."""
    return (
        pmod(floor(seconds / SECONDS_PER_DAY) + _EPOCH_DAYS_AFTER_SUNDAY, 7).cast("int")
        + sunday_index
    )


def hour_start(timestamp_ntz: Column) -> Column:
    """Truncate a `timestamp_ntz` to the hour."""
    return from_epoch_seconds(floor_to(epoch_seconds(timestamp_ntz), SECONDS_PER_HOUR))


def month_number(date_col: Column | str) -> Column:
    """Convert a date or `timestamp_ntz` to months since year 0, so that consecutive months differ by 1."""
    return year(date_col) * 12 + month(date_col) - 1


def parse_month(label: Column | str) -> Column:
    """Parse a `YYYY-MM` label into a `month_number`."""
    return (
        substring(label, 1, 4).cast("int") * 12 + substring(label, 6, 2).cast("int") - 1
    )


def format_month(month_index: Column) -> Column:
    """Format a `month_number` as `YYYY-MM`."""
    return month_label(make_date(floor(month_index / 12), month_index % 12 + 1, lit(1)))


def month_label(date_col: Column) -> Column:
    """Format a date or `timestamp_ntz` as `YYYY-MM`."""
    return date_format(date_col.cast("date"), "yyyy-MM")


def utc_month(timestamp: Column | str) -> Column:
    """Format a timestamp as `YYYY-MM` in UTC."""
    return month_label(to_utc_ntz(timestamp))


def parse_stamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset; return null for invalid input."""
    with_offset = when(text.rlike(rf"{_ISO_DATE_TIME}{_ISO_OFFSET}\z"), text).when(
        text.rlike(rf"{_ISO_DATE_TIME}\z"), concat(text, lit("Z"))
    )
    return with_offset.try_cast("timestamp")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as an ISO-8601 string in UTC that round-trips exactly through `parse_stamp`."""
    return concat(
        translate(to_utc_ntz(timestamp).cast("string"), " ", "T"), lit("+00:00")
    )


def parse_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; return null outside the years 1970 to 9999."""
    return timestamp_seconds(
        when(seconds.between(0, _LAST_SECOND_OF_YEAR_9999), seconds)
    )
