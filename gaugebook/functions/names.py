"""Column functions for station IDs, request URLs and download file names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugebook.functions.dates import format_date


def station_id(awsmsc: Column | str = "awsmsc", wban: Column | str = "wban") -> Column:
    """Build the service's station ID by concatenating the two catalog identifiers."""
    return F.concat(awsmsc, wban)


def request_url(
    base_url: str,
    dataset: str,
    measures: Iterable[str],
    station: Column,
    start: Column,
    end: Column,
) -> Column:
    """Build the request URL for a station's measures over a date range. Values are not URL-encoded."""
    url_prefix = "&".join(
        [f"{base_url}?dataset={dataset}", *(f"dataTypes={name}" for name in measures)]
    )
    row_params = F.format_string(
        "&stations=%s&startDate=%s&endDate=%s",
        station,
        format_date(start),
        format_date(end),
    )
    return F.concat(F.lit(url_prefix), row_params)


def batch_name(*parts: Column) -> Column:
    """Build a download name by joining ``parts`` with underscores and appending ``.csv``."""
    return F.concat(F.concat_ws("_", *parts), F.lit(".csv"))


def dated_name(day: Column) -> Column:
    """Build the ``yyyyMMdd.csv`` name of the meter file that starts on ``day``."""
    return batch_name(format_date(day, "yyyyMMdd"))


def date_from_name(file_name: Column) -> Column:
    """Parse the date from a ``yyyyMMdd.csv`` name, returning null for other formats or invalid dates."""
    pattern = r"\A(?!0000)(\d{4})(\d\d)(\d\d)\.csv\z"
    iso_date = F.regexp_replace(file_name, pattern, "$1-$2-$3")
    return F.when(file_name.rlike(pattern), iso_date.try_cast("date"))
