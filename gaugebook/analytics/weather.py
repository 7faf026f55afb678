"""Daily, monthly and hourly aggregations of weather observations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.functions.dates import month_start
from gaugebook.functions.times import HOUR, clock_hour, from_clock_seconds
from gaugebook.operators.joins import join_lookup
from gaugebook.operators.readings import (
    TEMPERATURE,
    cooling_degrees,
    day_temperatures,
    dedupe_observations,
    heating_degrees,
    hourly_temperatures,
)
from gaugebook.operators.series import find_runs, repeat_rows, with_next_row
from gaugebook.operators.stations import Selection, select_stations

_HOURS_PER_BUCKET = 8_192


def daily_summary(observations: DataFrame) -> DataFrame:
    """Aggregate temperature, precipitation and maximum wind speed per station and day.

    Reports within an hour overlap, so daily precipitation is the sum of the hourly maximums.
    """
    temperature = F.nullif(F.col(TEMPERATURE), F.lit(0))
    hourly = (
        dedupe_observations(observations)
        .groupBy("station", "day", F.hour("date"))
        .agg(
            F.count("*").alias("reports"),
            F.count(temperature).alias("measured"),
            F.sum(temperature.cast("double")).alias("degrees"),
            F.min(temperature).alias("least"),
            F.max(temperature).alias("greatest"),
            F.min(
                F.when(temperature.isNotNull(), F.struct(-temperature, "date"))
            ).alias("warmest"),
            F.max("hourlyprecipitation").alias("rain"),
            F.max(F.greatest("hourlywindspeed", "hourlywindgustspeed")).alias("wind"),
        )
    )
    return hourly.groupBy("station", "day").agg(
        F.sum("reports").alias("reports"),
        F.min("least").alias("temp_min"),
        F.max("greatest").alias("temp_max"),
        F.try_divide(F.sum("degrees"), F.sum("measured")).alias("temp_mean"),
        F.min("warmest")["date"].alias("temp_max_at"),
        F.sum("rain").alias("precipitation"),
        F.max("wind").alias("wind_max"),
    )


def degree_days(observations: DataFrame) -> DataFrame:
    """Compute heating and cooling degree days per station and month, with year-to-date totals."""
    temperature = F.col("temperature")
    ytd_window = Window.partitionBy("station", F.year("month_start")).orderBy(
        "month_start"
    )
    return (
        day_temperatures(observations)
        .groupBy("station", month_start("day").alias("month_start"))
        .agg(
            F.count("*").alias("days"),
            F.sum(heating_degrees(temperature)).alias("heating_degree_days"),
            F.sum(cooling_degrees(temperature)).alias("cooling_degree_days"),
        )
        .select(
            "*",
            F.sum("heating_degree_days").over(ytd_window).alias("heating_ytd"),
            F.sum("cooling_degree_days").over(ytd_window).alias("cooling_ytd"),
        )
    )


def temperature_anomalies(
    observations: DataFrame, trailing_days: int = 30
) -> DataFrame:
    """Compare daily temperatures with the trailing mean and the calendar month's mean across all years."""
    temperature = F.col("temperature")
    trailing_window = (
        Window.partitionBy("station")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-trailing_days, -1)
    )
    month_window = Window.partitionBy("station", F.month("day"))
    preceding_window = month_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        day_temperatures(observations)
        .select(
            "*",
            F.count("*").over(trailing_window).alias("trailing_days"),
            F.avg(temperature).over(trailing_window).alias("trailing_mean"),
        )
        .withColumn("month_normal", F.avg(temperature).over(month_window))
        .withColumn("anomaly", temperature - F.col("month_normal"))
        .withColumn(
            "record_high",
            (temperature > F.max(temperature).over(preceding_window)).eqNullSafe(True),
        )
    )


def hourly_grid(observations: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample each station's temperature to an hourly grid from its first to its last observed hour.

    ``origin`` is ``observed``, ``interpolated`` (for gaps of up to ``max_gap_hours``) or ``missing``.
    """
    hour = F.col("hour")
    step = F.col("step")
    span = F.col("span")
    temperature = F.col("temperature")
    observed = with_next_row(
        hourly_temperatures(observations).drop("day"),
        "station",
        "hour",
        _HOURS_PER_BUCKET,
    )
    spans = observed.withColumn("span", F.coalesce(F.col("next.hour") - hour, F.lit(1)))
    interpolated = temperature + (F.col("next.temperature") - temperature) * step / span
    can_interpolate = span - 1 <= max_gap_hours
    origin = (
        F.when(step == 0, "observed")
        .when(can_interpolate, "interpolated")
        .otherwise("missing")
    )
    return repeat_rows(spans, span, "step").select(
        "station",
        from_clock_seconds((hour + step) * HOUR).alias("hour_start"),
        F.when(step == 0, temperature)
        .when(can_interpolate, interpolated)
        .alias("temperature"),
        origin.alias("origin"),
    )


def area_temperatures(
    observations: DataFrame, stations: DataFrame, area: Selection
) -> DataFrame:
    """Aggregate an area's hourly temperatures, weighting stations equally regardless of report frequency."""
    area_stations = select_stations(stations, area).select("station").distinct()
    return (
        hourly_temperatures(
            join_lookup(observations, area_stations, ["station"], "left_semi")
        )
        .groupBy(from_clock_seconds(F.col("hour") * HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("station_count"),
            F.avg("temperature").alias("temp_mean"),
            F.median("temperature").alias("temp_median"),
            F.min("temperature").alias("temp_min"),
            F.max("temperature").alias("temp_max"),
        )
    )


def rain_spells(observations: DataFrame, dry_hours: int = 6) -> DataFrame:
    """Sessionize each station's wet hours into rain events that end after ``dry_hours`` without rain."""
    max_precipitation = F.max("hourlyprecipitation")
    wet_hours = (
        observations.filter(F.col("hourlyprecipitation") > 0)
        .groupBy("station", clock_hour(F.col("date")).alias("hour"))
        .agg(max_precipitation.alias("total"), F.lit(1).alias("wet_hours"))
        .withColumn("wettest", F.struct((-F.col("total")).alias("negated"), "hour"))
    )
    events = find_runs(
        wet_hours,
        "station",
        F.col("hour"),
        max_gap=dry_hours,
        bucket_size=_HOURS_PER_BUCKET,
        totals=[
            F.sum("wet_hours").alias("wet_hours"),
            F.sum("total").alias("total"),
            F.min("wettest").alias("wettest"),
        ],
    )
    return events.select(
        "station",
        from_clock_seconds(F.col("run_start") * HOUR).alias("first_hour"),
        from_clock_seconds(F.col("run_end") * HOUR).alias("last_hour"),
        "wet_hours",
        "total",
        (-F.col("wettest.negated")).alias("peak"),
        from_clock_seconds(F.col("wettest.hour") * HOUR).alias("peak_hour"),
    )
