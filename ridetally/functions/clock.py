"""Date and time expressions.

Trips have timezone-naive timestamp strings, while log records have UTC timestamps. Both are converted
to epoch days and seconds, so results are unaffected by the session time zone and DST transitions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_LENGTH = 10
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATETIME_PATTERN = _DATE_PATTERN + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def has_date(text: Column | str) -> Column:
    """Return whether a start time is long enough to extract a date key; never null."""
    return F.coalesce(F.length(text) >= DATE_LENGTH, F.lit(False))


def date_key(text: Column | str) -> Column:
    """Return the first ten characters of a start time without validation, so even ``not-a-date`` is a key."""
    return F.substring(text, 1, DATE_LENGTH)


def parse_date(text: Column | str) -> Column:
    """Parse a leading yyyy-MM-dd date, returning null if it is missing or invalid."""
    return F.when(F.rlike(text, F.lit(_DATE_PATTERN)), date_key(text).try_cast("date"))


def parse_epoch_seconds(text: Column | str) -> Column:
    """Parse a strict yyyy-MM-dd HH:mm:ss timestamp to epoch seconds, returning null if it is invalid."""
    hour, minute, second = (
        F.substring(text, pos, 2).try_cast("int") for pos in (12, 15, 18)
    )
    seconds = (
        date_to_epoch_seconds(date_key(text).try_cast("date"))
        + hour * SECONDS_PER_HOUR
        + minute * 60
        + second
    )
    return F.when(F.rlike(text, F.lit(_DATETIME_PATTERN)), seconds)


def date_to_epoch_seconds(date: Column | str) -> Column:
    """Convert a date to epoch seconds at the start of that day."""
    return F.unix_date(date).cast("bigint") * SECONDS_PER_DAY


def epoch_seconds_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a date."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def epoch_seconds_to_hour(seconds: Column) -> Column:
    """Extract the hour of the day (0 to 23) from epoch seconds."""
    return F.floor(F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast(
        "int"
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_seconds_to_date(F.unix_seconds(timestamp))


def format_time(seconds: Column) -> Column:
    """Format epoch seconds as HH:mm:ss."""
    minute = F.floor(F.pmod(seconds, F.lit(SECONDS_PER_HOUR)) / 60)
    parts = (epoch_seconds_to_hour(seconds), minute, F.pmod(seconds, F.lit(60)))
    return F.concat_ws(":", *(F.lpad(part.cast("string"), 2, "0") for part in parts))


def format_datetime(seconds: Column) -> Column:
    """Format epoch seconds as yyyy-MM-dd HH:mm:ss; the inverse of :func:`parse_epoch_seconds`."""
    return F.concat(
        epoch_seconds_to_date(seconds).cast("string"), F.lit(" "), format_time(seconds)
    )
