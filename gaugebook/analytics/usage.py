"""Electricity usage by month, time of day and weather."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.dates import is_weekend, month_start
from gaugebook.functions.times import HOUR
from gaugebook.operators.joins import asof_join, join_lookup
from gaugebook.operators.readings import (
    INTERVALS_PER_HOUR,
    TEMPERATURE,
    consumed_kwh,
    get_latest_readings,
    day_temperatures,
    interval_of_day,
    aggregate_daily_usage,
    get_closed_month_readings,
    with_day_temperature,
)


def monthly_usage(intervals: DataFrame, as_of: date) -> DataFrame:
    """Aggregate consumption, exports and peak demand per meter and closed month.

    If the peak occurs more than once, ``peak_at`` is the earliest timestamp.
    """
    kwh = F.col("kwh")
    return (
        get_closed_month_readings(intervals, as_of)
        .groupBy("meter_id", month_start("ts").alias("month_start"))
        .agg(
            F.count("*").alias("readings"),
            F.sum(consumed_kwh(kwh)).alias("kwh_used"),
            F.sum(consumed_kwh(-kwh)).alias("kwh_exported"),
            F.count_if("estimated").alias("estimated_readings"),
            (F.max(kwh) * INTERVALS_PER_HOUR).alias("peak_kw"),
            F.min(F.struct(-kwh, "ts"))["ts"].alias("peak_at"),
        )
    )


def load_profile(intervals: DataFrame) -> DataFrame:
    """Compute each meter's weekday and weekend load profile: median, min and max kWh per 15 minutes."""
    day_type = F.when(is_weekend("ts"), "weekend").otherwise("weekday")
    return (
        get_latest_readings(intervals)
        .groupBy(
            "meter_id",
            day_type.alias("day_type"),
            interval_of_day(F.col("ts")).alias("slot"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.median("kwh").alias("kwh_median"),
            F.min("kwh").alias("kwh_min"),
            F.max("kwh").alias("kwh_max"),
        )
    )


def readings_with_temperature(
    intervals: DataFrame,
    meters: DataFrame,
    observations: DataFrame,
    max_age_hours: int = 3,
) -> DataFrame:
    """As-of join each reading to its station's latest temperature within ``max_age_hours``, if any."""
    readings = join_lookup(get_latest_readings(intervals), meters, ["meter_id"], "left")
    temperature_history = observations.filter(F.col(TEMPERATURE) != 0).select(
        "station",
        "station_name",
        F.col("date").alias("observed_at"),
        F.col(TEMPERATURE).alias("temperature"),
    )
    return asof_join(
        readings,
        temperature_history,
        key="station",
        time="ts",
        history_time="observed_at",
        tolerance_seconds=max_age_hours * HOUR,
        tie_break="station_name",
    ).select("meter_id", "ts", "kwh", "station", "observed_at", "temperature")


def usage_per_band(
    intervals: DataFrame,
    meters: DataFrame,
    observations: DataFrame,
    band_degrees: int = 5,
) -> DataFrame:
    """Aggregate each meter's daily consumption by outdoor temperature band, using complete days only."""
    band_start = F.floor(F.col("temperature") / band_degrees) * band_degrees
    return (
        with_day_temperature(
            aggregate_daily_usage(intervals), meters, day_temperatures(observations)
        )
        .groupBy("meter_id", band_start.alias("band_start"))
        .agg(
            F.count("*").alias("days"),
            F.avg("kwh_used").alias("usage_mean"),
            F.max("kwh_used").alias("usage_max"),
        )
    )
