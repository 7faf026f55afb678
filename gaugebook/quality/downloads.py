"""Data quality checks for downloaded files, represented as rows with a ``content`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.dates import month_start
from gaugebook.functions.text import first_line, has_data_line, split_unquoted_fields
from gaugebook.operators.series import fill_missing_months
from gaugebook.sources.meter_files import filter_dated_files


def profile_headers(
    files: DataFrame, feed: str, expected_columns: Sequence[str]
) -> DataFrame:
    """Return each distinct header in a feed's files with its missing and extra columns."""
    header = F.col("header")
    expected = F.lit(list(expected_columns))
    actual = F.when(header == "", F.array()).otherwise(
        split_unquoted_fields(F.lower(F.replace(header, F.lit('"'))))
    )

    def format_difference(left: Column, right: Column) -> Column:
        return F.array_join(F.array_sort(F.array_except(left, right)), ",")

    return (
        files.groupBy(first_line(F.col("content")).alias("header"))
        .agg(F.count("*").alias("files"))
        .select(
            F.lit(feed).alias("feed"),
            header,
            "files",
            format_difference(expected, actual).alias("missing_columns"),
            format_difference(actual, expected).alias("extra_columns"),
        )
    )


def find_missing_months(meter_files: DataFrame) -> DataFrame:
    """Return the months with no data between each folder's first and last dated file.

    The monthly import resumes from the latest file name and never backfills these. ``issue`` is
    ``no_file`` or ``empty_file``.
    """
    has_data = F.col("has_data")
    monthly = (
        filter_dated_files(meter_files)
        .groupBy("folder", month_start("file_date").alias("month_start"))
        .agg(F.bool_or(has_data_line(F.col("content"))).alias("has_data"))
    )
    return (
        fill_missing_months(monthly, "folder")
        .filter(~has_data.eqNullSafe(True))
        .select(
            "folder",
            "month_start",
            F.last_day("month_start").alias("month_end"),
            F.when(has_data.isNull(), "no_file").otherwise("empty_file").alias("issue"),
        )
    )


def summarize_meter_files(readings: DataFrame) -> DataFrame:
    """Return the row count, time range and total kWh for each meter file."""
    return readings.groupBy("folder", "file_name").agg(
        F.count("*").alias("row_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("kwh").alias("kwh_sum"),
    )
