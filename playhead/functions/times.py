"""UTC timestamp arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# The last millisecond of year 9999, in epoch milliseconds.
MAX_EPOCH_MILLIS = 253_402_300_799_999

# ISO 8601 timestamp with seconds and a UTC offset. Spark's cast also accepts bare dates and years.
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?"
    r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, truncating to microseconds. Return null for other input."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Create a timestamp literal from epoch microseconds."""
    return F.timestamp_micros(F.lit(epoch_micros).cast("bigint"))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift `timestamp` by `offset`, which may be negative."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def arrived_within(max_delay: timedelta) -> Column:
    """Check whether an event arrived at most `max_delay` after its event time."""
    return F.col("record_ts") <= shift_timestamp("event_ts", max_delay)


def floor_to(timestamp: Column | str, interval: timedelta) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned interval."""
    return F.timestamp_micros(_round_down(F.unix_micros(timestamp), interval))


def timestamp_sequence(
    start: Column | str, end: Column | str, step: timedelta
) -> Column:
    """Generate a timestamp array from `start` to `end` inclusive. `step` must be under a day."""
    return F.sequence(start, end, F.lit(step))


def periods_between(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return `end` minus `start` in whole units, rounded toward negative infinity."""
    return _whole_units(F.unix_micros(end) - F.unix_micros(start), unit)


def periods_since_epoch(timestamp: Column | str, unit: timedelta) -> Column:
    """Return the index of the epoch-aligned period of length `unit` containing `timestamp`."""
    return _whole_units(F.unix_micros(timestamp), unit)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(periods_since_epoch(timestamp, DAY).cast("int"))


def _round_down(microseconds: Column, unit: timedelta) -> Column:
    return microseconds - F.pmod(microseconds, F.lit(to_micros(unit)))


def _whole_units(microseconds: Column, unit: timedelta) -> Column:
    return F.call_function(
        "div", _round_down(microseconds, unit), F.lit(to_micros(unit))
    )
