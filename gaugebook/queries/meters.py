"""Queries that summarize electricity usage in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gaugebook.analytics import usage
from gaugebook.models.degree_days import fit_degree_days
from gaugebook.queries.workbench import RUN_DATE
from gaugebook.sources.dataset import read_table, read_tables

METER_WEATHER_TABLES = ("meter_intervals", "meters", "stored_observations")


def meter_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's energy consumption and peak demand for every settled month."""
    return usage.monthly_usage(read_table(spark, data_dir, "meter_intervals"), RUN_DATE)


def meter_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's weekday and weekend load profiles at 15-minute resolution."""
    return usage.load_profile(read_table(spark, data_dir, "meter_intervals"))


def meter_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each meter reading to the latest temperature observed at the meter's station."""
    return usage.readings_with_temperature(
        *read_tables(spark, data_dir, *METER_WEATHER_TABLES)
    )


def usage_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each meter's daily consumption by outdoor temperature band."""
    return usage.usage_per_band(*read_tables(spark, data_dir, *METER_WEATHER_TABLES))


def meter_degree_day_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a degree-day model of each meter's daily base, heating and cooling consumption."""
    return fit_degree_days(*read_tables(spark, data_dir, *METER_WEATHER_TABLES))
