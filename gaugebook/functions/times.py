"""Column functions for timezone-naive timestamps (``TIMESTAMP_NTZ``).

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone,
which shifts timestamps that fall in a daylight saving gap. These functions avoid that shift.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTER_HOUR = 900
HOUR = 3_600
DAY = 86_400

_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z"
_CLOCK_START = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def parse_timestamp(text: Column, pattern: str | None = None) -> Column:
    """Parse a string as a timezone-naive timestamp, returning null if it is invalid.

    Without ``pattern``, only ``yyyy-MM-dd HH:mm:ss`` is accepted, with a space or ``T`` separator.
    """
    if pattern is None:
        return F.when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))
    is_parseable = F.try_to_timestamp(text, F.lit(pattern)).isNotNull()
    return F.when(is_parseable, F.to_timestamp_ntz(text, F.lit(pattern)))


def format_timestamp(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss``."""
    return F.replace(F.substring(time.cast("string"), 1, 19), F.lit(" "), F.lit("T"))


def clock_seconds(time: Column) -> Column:
    """Return whole seconds since 0001-01-01, so that division rounds down for every valid timestamp."""
    return (time - F.expr(_CLOCK_START)).cast("long")


def from_clock_seconds(seconds: Column) -> Column:
    """Convert seconds since 0001-01-01 to a timestamp; the inverse of :func:`clock_seconds`."""
    return F.expr(_CLOCK_START) + seconds.cast("long").cast("interval second")


def clock_hour(time: Column) -> Column:
    """Return the number of whole hours since 0001-01-01."""
    return F.floor(clock_seconds(time) / HOUR)


def round_to_hour(time: Column) -> Column:
    """Round a timestamp to the nearest hour, with ties rounded to the even hour."""
    return from_clock_seconds(F.rint(clock_seconds(time) / HOUR) * HOUR)


def add_hours(time: Column, hours: int) -> Column:
    """Add the given number of hours to a timestamp."""
    return time + F.make_dt_interval(hours=F.lit(hours))


def on_quarter_hour(time: Column) -> Column:
    """Check whether a timestamp is aligned to a 15-minute boundary."""
    return clock_seconds(time) % QUARTER_HOUR == 0
