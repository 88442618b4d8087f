"""Date and time expressions. Weeks start on Monday, and timestamps are timezone-naive UTC."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    octet_length,
    sequence,
    substring,
    trunc,
    unix_date,
    when,
)

from usagemill.functions.columns import ColumnOrName, as_column, coalesce_zero

MILLIS_PER_DAY = 86_400_000

# yyyy-MM-dd, optionally followed by THH:mm:ss, optionally followed by Z or an offset.
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_8601_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d(?:T{_HOUR_MINUTE}:[0-5]\d(?:Z|[+-]{_HOUR_MINUTE})?)?\z"


def date_literal(day: date | None) -> Column:
    """Return a date literal, or a null date for None."""
    return lit(day and day.isoformat()).cast("date")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(as_column(day).cast("date"), "week")


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(as_column(day).cast("date"), "month")


def date_range(start: ColumnOrName, end: ColumnOrName, step: int = 1) -> Column:
    """Return an array of epoch days from `start` to `end` inclusive, `step` days apart."""
    return sequence(unix_date(start), unix_date(end), lit(step))


def start_of_day(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight at the start of a date."""
    return as_column(day).cast("timestamp_ntz")


def to_seconds(duration: Column) -> Column:
    """Convert a timestamp interval to fractional seconds."""
    return duration.cast("decimal(18,6)").cast("double")


def to_epoch_millis(day: ColumnOrName) -> Column:
    """Convert a date to epoch milliseconds at midnight UTC."""
    return unix_date(day).cast("long") * MILLIS_PER_DAY


def to_utc_date(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor(as_column(millis) / MILLIS_PER_DAY).cast("int"))


def parse_epoch_millis(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 string to epoch milliseconds, or null if the date or time is invalid.

    The time defaults to midnight and the zone to UTC. Spark's built-in cast is too lenient: it
    trims whitespace, accepts partial dates and defaults to the session time zone.
    """
    text = as_column(text)

    def parse_two_digits(position: int) -> Column:
        digits = when(octet_length(text) > position, substring(text, position, 2))
        return coalesce_zero(digits.try_cast("long"))

    seconds_of_day = (
        parse_two_digits(12) * 3600 + parse_two_digits(15) * 60 + parse_two_digits(18)
    )
    offset_sign = when(substring(text, 20, 1) == "-", -1).otherwise(1)
    offset_seconds = offset_sign * (
        parse_two_digits(21) * 3600 + parse_two_digits(24) * 60
    )
    day = substring(text, 1, 10).try_cast("date")
    millis = to_epoch_millis(day) + (seconds_of_day - offset_seconds) * 1000
    return when(text.rlike(_ISO_8601_PATTERN), millis)
