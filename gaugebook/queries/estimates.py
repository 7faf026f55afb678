"""Approximate aggregations and ML models on a data directory. Results are estimates, so have no reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from gaugebook.analytics import sketches
from gaugebook.models.forecast import forecast_day_ahead
from gaugebook.models.load_shapes import cluster_load_shapes
from gaugebook.models.sensor_shifts import adjust_history, detect_shifts
from gaugebook.models.usage_anomalies import score_days
from gaugebook.models.wet_bulb import estimate_wet_bulb
from gaugebook.queries.meters import METER_WEATHER_TABLES
from gaugebook.queries.workbench import RUN_DATE, new_report
from gaugebook.sources.dataset import read_table, read_tables


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lower, median and upper quantiles per station and measure, as thresholds for new loads."""
    return sketches.measure_quantiles(
        read_table(spark, data_dir, "stored_observations")
    )


def approx_archive_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the archive's monthly station and observation counts, for sizing a backfill."""
    return sketches.archive_cardinality(read_table(spark, data_dir, "raw_observations"))


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate report arrival delays per station, for choosing how long to wait for late data."""
    return sketches.arrival_delays(read_table(spark, data_dir, "raw_observations"))


def approx_meter_load_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each meter's load duration curve, from base load to near peak."""
    return sketches.load_duration(read_table(spark, data_dir, "meter_intervals"))


def meter_load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group daily meter load shapes into four clusters and write the mean shapes as a report."""
    clusters = cluster_load_shapes(read_table(spark, data_dir, "meter_intervals"))
    new_report(spark).write("mean_shapes", clusters.means)
    return clusters.days


def impute_wet_bulb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate wet-bulb temperatures for stored observations that lack them and for holdout days."""
    return estimate_wet_bulb(read_table(spark, data_dir, "stored_observations"))


def meter_day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast day-ahead hourly consumption with a model trained on the settled months."""
    intervals = read_table(spark, data_dir, "meter_intervals")
    return forecast_day_ahead(intervals, first_forecast_day=RUN_DATE.replace(day=1))


def sensor_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored temperatures, adjusted for persistent sensor shifts relative to similar stations."""
    observations = read_table(spark, data_dir, "stored_observations")
    return adjust_history(observations, detect_shifts(observations))


def meter_usage_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each meter's daily usage against its expected usage for the day type and weather."""
    return score_days(*read_tables(spark, data_dir, *METER_WEATHER_TABLES))
