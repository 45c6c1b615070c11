"""Timestamp and calendar period functions, always in UTC."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period labels are prefixes of "YYYY-MM-DDTHH". This maps each grain to its prefix length.
LABEL_LENGTHS = {"hour": 13, "day": 10, "month": 7, "year": 4}

MICROSECOND = timedelta(microseconds=1)

_LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"


def parse_time(text: Column) -> Column:
    """Parse a full date and time string into a timestamp, or null if it is malformed.

    Fractional seconds and the offset (UTC by default) are optional. The format is validated first
    because a plain cast would also accept a bare year or a padded string.
    """
    with_offset = F.when(
        text.rlike(_LOCAL_TIME_PATTERN + r"\z"), F.concat(text, F.lit("Z"))
    ).when(text.rlike(_LOCAL_TIME_PATTERN + _UTC_OFFSET_PATTERN + r"\z"), text)
    return with_offset.try_cast("timestamp_ltz")


def format_time(time: Column, pattern: str) -> Column:
    """Format a timestamp in UTC, unlike ``date_format``, which always uses the session time zone."""
    return F.to_csv(F.struct(time), {"timeZone": "UTC", "timestampFormat": pattern})


def micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / 1e6


def window_start(time: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window of ``duration`` containing ``time``."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(micros(duration)))
    )


def truncate_to_hour(time: Column | str) -> Column:
    return window_start(time, timedelta(hours=1))


def day_of(time: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def week_of(time: Column | str) -> Column:
    """Return the Monday that starts the week containing ``time``."""
    return F.trunc(day_of(time), "week")


def period_label(time: Column | str, grain: str) -> Column:
    """Format the hour, day, month or year of ``time`` as a label that sorts chronologically."""
    day = day_of(time).cast("string")
    if grain != "hour":
        return F.substring(day, 1, LABEL_LENGTHS[grain])
    hour = F.pmod(F.floor(F.unix_seconds(time) / 3600), F.lit(24))
    return F.concat(day, F.lit("T"), F.lpad(hour.cast("string"), 2, "0"))


def month_of(time: Column | str) -> Column:
    return period_label(time, "month")


def start_of_day(day: date) -> Column:
    """Return a timestamp literal for 00:00 UTC on ``day``."""
    return F.lit(datetime(day.year, day.month, day.day, tzinfo=UTC))
