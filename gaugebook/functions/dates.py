"""Date functions, including incremental load start dates and cutoffs for finalized data."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugebook.defaults import METER_START, WEATHER_START


def month_start(day: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(day), "month")


def month_label(day: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.substring(F.to_date(day).cast("string"), 1, 7)


def month_span_end(start: Column) -> Column:
    """Return the last day of the one-month period beginning on ``start``, which may be mid-month."""
    return F.date_sub(F.add_months(start, 1), 1)


def month_range(start: Column, end: Column) -> Column:
    """Return the first day of each month from the month of ``start`` to the month of ``end``, inclusive."""
    month_diff = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return F.transform(
        F.sequence(F.lit(0), month_diff), lambda n: F.add_months(month_start(start), n)
    )


def is_weekend(day: Column | str) -> Column:
    """Check whether a date or timestamp falls on a Saturday or Sunday."""
    return F.weekday(F.to_date(day)) >= 5


def day_count(start: Column | str, end: Column | str) -> Column:
    """Count the days from ``start`` to ``end``, inclusive."""
    return F.datediff(end, start) + 1


def format_date(day: Column, pattern: str = "yyyy-MM-dd") -> Column:
    """Format a date as a string, using ISO format by default."""
    return F.date_format(day, pattern)


def resume_date(mark: Column, default: date = WEATHER_START) -> Column:
    """Return the day after the watermark, or ``default`` if the watermark is null."""
    return F.coalesce(F.date_add(F.to_date(mark), 1), F.lit(default))


def resume_month(mark: Column, min_date: date = METER_START) -> Column:
    """Return the watermark plus one month if the watermark is after ``min_date``, else ``min_date``."""
    return F.when(mark > F.lit(min_date), F.add_months(mark, 1)).otherwise(
        F.lit(min_date)
    )


def last_settled_day(as_of: Column) -> Column:
    """Return the last day of the previous month, since meter data is only final after month end."""
    return F.date_sub(month_start(as_of), 1)
