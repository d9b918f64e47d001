"""Human-readable formatting of report values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_format,
    floor,
    format_string,
    lit,
    regexp_replace,
    when,
)

from myolake.functions.times import utc_time_parts, utc_date


def duration_text(seconds: Column) -> Column:
    """Format seconds like `1h 0m 5.5s`, omitting leading zero units.

    Negative and non-finite values return null.
    """
    total = _round_half_up(seconds, 2)
    hours = floor(total / 3600)
    minutes = floor(total % 3600 / 60)
    seconds_text = regexp_replace((total % 60).cast("string"), r"\.00$|0$", "")
    text = concat_ws(
        " ",
        when(total >= 3600, concat(hours.cast("string"), lit("h"))),
        when(total >= 60, concat(minutes.cast("string"), lit("m"))),
        concat(seconds_text, lit("s")),
    )
    return when((seconds >= 0) & total.isNotNull(), text)


def percent_text(ratio: Column) -> Column:
    """Format a ratio as a percentage with one decimal place, like `87.0%`."""
    return concat(_round_half_up(ratio * 100, 1).cast("string"), lit("%"))


def time_text(time: Column) -> Column:
    """Format a timestamp in UTC and US English, like `Jan 5, 2024, 03:07 PM`."""
    hour, minute, _ = utc_time_parts(time)
    am_pm = when(hour < 12, "AM").otherwise("PM")
    return concat(
        date_format(utc_date(time), "MMM d, yyyy"),
        format_string(", %02d:%02d %s", (hour + 11) % 12 + 1, minute, am_pm),
    )


def _round_half_up(value: Column, scale: int) -> Column:
    """Round half up, first casting to nine decimal places to remove floating-point error."""
    return F.round(value.try_cast("decimal(38,9)"), scale)
