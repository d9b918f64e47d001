"""Date and time arithmetic, parsing and formatting in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from myolake.functions.text import matches
from myolake.schemas import INT, TIME

SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Sentinel timestamp reported by a device whose clock has not been set.
UNSET_TIMESTAMP = EPOCH

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_LENIENT_TIMESTAMP_PATTERN = (
    _YEAR_PATTERN + r"(?:-[0-9]{1,2}){2} [0-9]{1,2}(?::[0-9]{1,2}){2}(?:\.[0-9]{1,6})?"
)
_ISO_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}[T ]{_TIME_OF_DAY_PATTERN}(?:\.[0-9]+)?"
_ISO_OFFSET_PATTERN = "(?:Z|[+-][0-9]{2}:[0-9]{2})"


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def datetime_to_utc_date(dt: datetime) -> date:
    """Return the UTC date of a Python datetime."""
    return dt.astimezone(UTC).date()


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of `time`."""
    return date_from_unix_date(floor(unix_seconds(time) / SECONDS_PER_DAY).cast(INT))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of `day`."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def floor_time(time: Column | str, interval: timedelta) -> Column:
    """Round `time` down to a multiple of `interval` since the Unix epoch."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def truncate_to_seconds(time: Column | str) -> Column:
    """Truncate `time` to whole seconds."""
    return timestamp_seconds(unix_seconds(time))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def utc_time_parts(time: Column | str) -> tuple[Column, Column, Column]:
    """Return the UTC hour, minute and whole second of `time`."""
    seconds = pmod(unix_seconds(time), lit(SECONDS_PER_DAY))
    return floor(seconds / 3600), floor(seconds / 60) % 60, seconds % 60


def parse_exact_time(text: Column) -> Column:
    """Parse a strict `yyyy-MM-dd HH:mm:ss` timestamp, returning null if it is invalid."""
    return when(
        matches(text, f"{_DATE_PATTERN} {_TIME_OF_DAY_PATTERN}"),
        _cast_utc_timestamp(text),
    )


def parse_loose_time(text: Column) -> Column:
    """Parse like `parse_exact_time`, but allow single-digit fields and fractional seconds."""
    return when(matches(text, _LENIENT_TIMESTAMP_PATTERN), _cast_utc_timestamp(text))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, returning null if it is invalid.

    Date-only values, with or without hyphens, parse as midnight. Timestamps without an offset
    are treated as UTC. Fractional seconds are truncated to six digits.
    """
    date_text = regexp_replace(text, "([0-9]{4})([0-9]{2})([0-9]{2})", "$1-$2-$3")
    midnight = concat(date_text, lit(" 00:00:00"))
    return (
        when(matches(text, _ISO_TIMESTAMP_PATTERN), _cast_utc_timestamp(text))
        .when(
            matches(text, _ISO_TIMESTAMP_PATTERN + _ISO_OFFSET_PATTERN),
            text.try_cast(TIME),
        )
        .when(
            matches(text, f"{_DATE_PATTERN}|{_YEAR_PATTERN}[0-9]{{4}}"),
            _cast_utc_timestamp(midnight),
        )
    )


def iso_text(time: Column) -> Column:
    """Format `time` as `yyyy-MM-ddTHH:mm:ss` in UTC, adding six fractional digits if nonzero."""
    micros = pmod(unix_micros(time), lit(1_000_000))
    return concat(
        utc_date(time).cast("string"),
        format_string("T%02d:%02d:%02d", *utc_time_parts(time)),
        when(micros != 0, format_string(".%06d", micros)).otherwise(""),
    )


def _cast_utc_timestamp(text: Column) -> Column:
    return concat(text, lit("Z")).try_cast(TIME)
