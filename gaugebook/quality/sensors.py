"""Detect implausible readings and stuck sensors in the stored observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.times import DAY, HOUR, clock_seconds, from_clock_seconds
from gaugebook.operators.readings import TEMPERATURE, temperatures
from gaugebook.operators.series import find_runs


def find_rule_violations(stored: DataFrame) -> DataFrame:
    """Return one row per observation and violated plausibility rule, with the invalid ``reading``.

    Comparisons between measures ignore zeros, because missing values are stored as zero.
    """
    air_temp = F.col(TEMPERATURE)
    dew_point = F.col("hourlydewpointtemperature")
    humidity = F.col("hourlyrelativehumidity")
    direction = F.col("hourlywinddirection")
    gust_speed = F.col("hourlywindgustspeed")
    wind_speed = F.col("hourlywindspeed")
    violations = {
        "temperature_range": F.when(~air_temp.between(-80, 135), air_temp),
        "humidity_range": F.when(~humidity.between(0, 100), humidity),
        "direction_range": F.when(~direction.between(0, 360), direction),
        "dew_above_air": F.when(
            (dew_point > air_temp) & (dew_point != 0) & (air_temp != 0), dew_point
        ),
        "gust_below_wind": F.when(
            (gust_speed != 0) & (gust_speed < wind_speed), gust_speed
        ),
    }
    return (
        stored.withColumns(violations)
        .unpivot(
            ["station", "station_name", "date"],
            list(violations),
            "rule_name",
            "reading",
        )
        .filter(F.col("reading").isNotNull())
    )


def find_stuck_temperatures(
    stored: DataFrame, min_hours: int = 12, max_gap_hours: int = 3
) -> DataFrame:
    """Return periods of at least ``min_hours`` in which a station reports a constant temperature."""
    runs = find_runs(
        temperatures(stored).withColumn("readings", F.lit(1)),
        "station",
        clock_seconds(F.col("date")),
        max_gap=max_gap_hours * HOUR,
        bucket_size=16 * DAY,
        same=["temperature"],
        totals=[F.sum("readings").alias("readings")],
        min_length=min_hours * HOUR,
    )
    return runs.select(
        "station",
        from_clock_seconds(F.col("run_start")).alias("start_time"),
        from_clock_seconds(F.col("run_end")).alias("end_time"),
        "temperature",
        "readings",
    )
