"""Per-series high watermarks and partial-day handling for incremental loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.names import date_from_name
from gaugebook.operators.joins import join_lookup


def high_watermarks(
    stored: DataFrame, key: str = "station", time_col: str = "date"
) -> DataFrame:
    """Return the latest stored timestamp for each key as ``mark``."""
    return stored.groupBy(key).agg(F.max(time_col).alias("mark"))


def file_watermark(files: DataFrame) -> DataFrame:
    """Return the latest date in the ``yyyyMMdd.csv`` file names of each ``folder`` as ``mark``."""
    return files.groupBy("folder").agg(
        F.max(date_from_name(F.col("file_name"))).alias("mark")
    )


def attach_watermarks(
    series: DataFrame, watermarks: DataFrame, key: str = "station"
) -> DataFrame:
    """Join ``mark`` onto stations or meters; it is null for those never loaded."""
    return series.join(watermarks, key, "left")


def last_days(
    batch: DataFrame, keys: Sequence[str] = ("station",), time_col: str = "date"
) -> DataFrame:
    """Return the last calendar day for each key in a batch as ``last_day``."""
    return batch.groupBy(*keys).agg(F.to_date(F.max(time_col)).alias("last_day"))


def drop_last_day(
    batch: DataFrame, keys: Sequence[str] = ("station",), time_col: str = "date"
) -> DataFrame:
    """Drop each key's last calendar day, which may be incomplete.

    The next load resumes on the day after the last stored one, so a partially stored day would
    never be completed.
    """
    with_last_day = join_lookup(batch, last_days(batch, keys, time_col), keys)
    return with_last_day.filter(F.to_date(time_col) < F.col("last_day")).select(
        *batch.columns
    )


def summarize_load(loaded: DataFrame) -> DataFrame:
    """Return the time range and row count that a load added for each station."""
    return loaded.groupBy("station", "station_name").agg(
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.count("*").alias("rows_added"),
    )
