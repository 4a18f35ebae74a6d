"""Date and time arithmetic on wall-clock (`timestamp_ntz`) values.

Readings have local timestamps with no time zone. Spark's `date_trunc`, `unix_micros` and `timestamp_diff`
first convert these to the session time zone, which shifts them around daylight-saving transitions.
The functions in this module are independent of the session time zone.
"""

import calendar
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    hour,
    lit,
    timestamp_add,
    timestamp_micros,
    to_date,
    trunc,
    unix_date,
    unix_micros,
    weekday,
)

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the stored tables."""
    return datetime.now(UTC).replace(tzinfo=None)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def time_literal(moment: datetime) -> Column:
    """Create a `timestamp_ntz` literal. `F.lit` would interpret the value in the Python process's time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def lookback_start(as_of: datetime, lookback: timedelta) -> Column:
    """Return the start of the `lookback` window ending at `as_of`."""
    return time_literal(as_of - lookback)


def reading_date(time: Column | str) -> Column:
    """Extract the calendar date from a timestamp."""
    return to_date(time)


def reading_hour(time: Column | str) -> Column:
    """Extract the hour of day (0 to 23) from a timestamp."""
    return hour(time)


def hour_bit(time: Column | str) -> Column:
    """Encode the hour of day in a 24-bit mask, so `bit_or` collects a day's hours without a distinct aggregation."""
    return call_function("shiftleft", lit(1), hour(time))


def is_weekend(date: Column | str) -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return weekday(date) >= int(calendar.SATURDAY)


def month_start(time: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(to_date(time), "month")


def epoch_day(time: Column | str) -> Column:
    """Convert a timestamp or date to whole days since 1970-01-01."""
    return unix_date(to_date(time))


def epoch_hour(time: Column | str) -> Column:
    """Convert a timestamp to whole hours since 1970-01-01, so consecutive clock hours differ by one."""
    return epoch_day(time).cast("long") * 24 + hour(time)


def hour_start(hours_since_epoch: Column | str) -> Column:
    """Convert an `epoch_hour` value to the timestamp at the start of that hour."""
    return timestamp_add("HOUR", hours_since_epoch, time_literal(EPOCH))


def epoch_micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01."""
    return call_function(
        "div", time - time_literal(EPOCH), expr("INTERVAL '0.000001' SECOND")
    )


def as_instant(time: Column) -> Column:
    """Interpret a `timestamp_ntz` as UTC and convert it to `timestamp`, the only type watermarks accept."""
    return timestamp_micros(epoch_micros(time))


def as_wall_clock(instant: Column) -> Column:
    """Convert a `timestamp` to a `timestamp_ntz` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(instant), time_literal(EPOCH))
