"""Views of stored weather and meter data shared by the reports and models."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.defaults import BALANCE_TEMPERATURE
from gaugebook.functions.dates import last_settled_day
from gaugebook.functions.times import (
    DAY,
    QUARTER_HOUR,
    clock_hour,
    clock_seconds,
    on_quarter_hour,
)
from gaugebook.operators.dedupe import top_per_key
from gaugebook.operators.joins import join_lookup

TEMPERATURE = "hourlydrybulbtemperature"
INTERVALS_PER_HOUR = 4
INTERVALS_PER_DAY = DAY // QUARTER_HOUR


def dedupe_observations(observations_df: DataFrame) -> DataFrame:
    """Deduplicate by station and timestamp, keeping the greatest station name, and add ``day``.

    The result is partitioned by station and day, so hourly and daily rollups need no further
    shuffle. Rows per station and day are bounded, because the table is unique on name and second.
    """
    partitioned_df = observations_df.withColumn("day", F.to_date("date")).repartition(
        "station", "day"
    )
    return top_per_key(partitioned_df, ["date", "station", "day"], "station_name")


def temperatures(observations_df: DataFrame) -> DataFrame:
    """Return one ``temperature`` per station and timestamp, excluding zeros, which mean missing."""
    valid_df = dedupe_observations(observations_df).filter(F.col(TEMPERATURE) != 0)
    return valid_df.select(
        "station", "day", "date", F.col(TEMPERATURE).alias("temperature")
    )


def hourly_temperatures(observations_df: DataFrame) -> DataFrame:
    """Return the mean ``temperature`` per station and clock ``hour`` index."""
    return (
        temperatures(observations_df)
        .groupBy("station", "day", clock_hour(F.col("date")).alias("hour"))
        .agg(F.avg("temperature").alias("temperature"))
    )


def day_temperatures(observations_df: DataFrame) -> DataFrame:
    """Return the midpoint of the minimum and maximum ``temperature`` per station and ``day``."""
    temperature = F.col(TEMPERATURE).cast("double")
    return (
        observations_df.filter(F.col(TEMPERATURE) != 0)
        .groupBy("station", F.to_date("date").alias("day"))
        .agg(((F.min(temperature) + F.max(temperature)) / 2).alias("temperature"))
    )


def daily_median_temperatures(observations_df: DataFrame) -> DataFrame:
    """Return the median ``temperature`` per station and ``day``, which is robust to sensor spikes."""
    return (
        observations_df.filter(F.col(TEMPERATURE) != 0)
        .groupBy("station", F.to_date("date").alias("day"))
        .agg(F.median(TEMPERATURE).alias("temperature"))
    )


def heating_degrees(temperature: Column) -> Column:
    """Return how far a daily temperature is below the balance temperature, floored at zero."""
    return F.greatest(BALANCE_TEMPERATURE - temperature, F.lit(0.0))


def cooling_degrees(temperature: Column) -> Column:
    """Return how far a daily temperature is above the balance temperature, floored at zero."""
    return F.greatest(temperature - BALANCE_TEMPERATURE, F.lit(0.0))


def is_estimated() -> Column:
    """Return whether a published reading is flagged as an estimate."""
    return F.col("flag").eqNullSafe("E")


def latest_revision_aggs() -> list[Column]:
    """Return aggregates for the ``kwh`` and ``estimated`` flag of an interval's latest revision."""
    return [
        F.max_by("kwh", "seq").alias("kwh"),
        F.max_by(is_estimated(), "seq").alias("estimated"),
    ]


def get_latest_readings(intervals_df: DataFrame) -> DataFrame:
    """Return the latest revision per meter and ``ts``, excluding withdrawn (null) readings."""
    latest_df = intervals_df.groupBy("meter_id", "ts").agg(*latest_revision_aggs())
    return latest_df.filter(F.col("kwh").isNotNull())


def get_closed_month_readings(intervals_df: DataFrame, as_of: date) -> DataFrame:
    """Return the latest readings for months that have ended as of the run date."""
    first_open_day = F.date_add(last_settled_day(F.lit(as_of)), 1)
    return get_latest_readings(
        intervals_df.filter(F.col("ts") < first_open_day.cast("timestamp_ntz"))
    )


def interval_of_day(timestamp: Column) -> Column:
    """Return the index of the 15-minute interval within the day, from 0 to 95."""
    return (clock_seconds(timestamp) % DAY / QUARTER_HOUR).cast("int")


def get_aligned_readings(intervals_df: DataFrame) -> DataFrame:
    """Return the latest readings that start exactly on a quarter hour."""
    return get_latest_readings(intervals_df.filter(on_quarter_hour(F.col("ts"))))


def consumed_kwh(kwh: Column) -> Column:
    """Return the energy drawn from the grid, treating exports (negative ``kwh``) as zero."""
    return F.greatest(kwh, F.lit(0.0))


def aggregate_daily_usage(
    intervals_df: DataFrame, min_readings: int = INTERVALS_PER_DAY
) -> DataFrame:
    """Aggregate signed ``kwh_net`` and non-negative ``kwh_used`` per meter and day.

    Days with fewer than ``min_readings`` readings are dropped; the default keeps only complete days.
    """
    return (
        get_aligned_readings(intervals_df)
        .groupBy("meter_id", F.to_date("ts").alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.sum("kwh").alias("kwh_net"),
            F.sum(consumed_kwh(F.col("kwh"))).alias("kwh_used"),
        )
        .filter(F.col("readings") >= min_readings)
    )


def with_day_temperature(
    meter_days_df: DataFrame,
    meters_df: DataFrame,
    station_days_df: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join daily meter rows to their station's ``temperature`` from ``station_days_df``.

    Unmatched rows are dropped, or kept with a null if ``how`` is ``"left"``.
    """
    with_station_df = join_lookup(meter_days_df, meters_df, ["meter_id"], how)
    return join_lookup(with_station_df, station_days_df, ["station", "day"], how)
