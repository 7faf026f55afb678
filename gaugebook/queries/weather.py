"""Weather summary queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gaugebook.analytics import weather
from gaugebook.analytics.clipping import clipped_monthly_temperatures
from gaugebook.analytics.sites import site_histories
from gaugebook.queries.workbench import get_area_selection
from gaugebook.sources.dataset import read_table, read_tables


def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize temperature, precipitation and maximum wind speed per station and day."""
    return weather.daily_summary(read_table(spark, data_dir, "stored_observations"))


def monthly_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating and cooling degree days per station and month, with year-to-date totals."""
    return weather.degree_days(read_table(spark, data_dir, "stored_observations"))


def hourly_grid_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's temperature to an hourly grid, interpolating short gaps."""
    return weather.hourly_grid(read_table(spark, data_dir, "stored_observations"))


def area_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the configured area's stations into one hourly temperature series."""
    stored, stations = read_tables(spark, data_dir, "stored_observations", "stations")
    return weather.area_temperatures(
        stored, stations, get_area_selection(spark, data_dir)
    )


def daily_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily temperatures with the trailing 30-day mean and the long-term monthly mean."""
    return weather.temperature_anomalies(
        read_table(spark, data_dir, "stored_observations")
    )


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's rain events with their duration and total and peak precipitation."""
    return weather.rain_spells(read_table(spark, data_dir, "stored_observations"))


def temperature_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly temperature statistics after iterative sigma clipping of sensor spikes."""
    return clipped_monthly_temperatures(
        read_table(spark, data_dir, "stored_observations")
    )


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group renumbered stations into sites, with each site's combined observation time range."""
    return site_histories(
        *read_tables(spark, data_dir, "stations", "stored_observations")
    )
