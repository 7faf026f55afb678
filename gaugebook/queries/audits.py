"""Data quality queries over the stored data in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gaugebook.quality import coverage, sensors
from gaugebook.queries.workbench import RUN_DATE
from gaugebook.sources.dataset import read_table, read_tables


def station_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far each station's stored data lags behind the run date and the archive."""
    tables = read_tables(
        spark, data_dir, "stations", "stored_observations", "raw_observations"
    )
    return coverage.compute_freshness(*tables, RUN_DATE)


def missing_day_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps before each station's resume date, which the daily import never backfills."""
    return coverage.find_day_gaps(read_table(spark, data_dir, "stored_observations"))


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of hours with a stored report, per station and month."""
    return coverage.compute_hourly_coverage(
        read_table(spark, data_dir, "stored_observations")
    )


def missed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving and corrected reports that incremental loads have missed."""
    return coverage.find_missed_reports(
        *read_tables(spark, data_dir, "raw_observations", "stored_observations")
    )


def meter_month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each meter has all its 15-minute readings for each closed month."""
    return coverage.compute_interval_coverage(
        read_table(spark, data_dir, "meter_intervals"), RUN_DATE
    )


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored values that are outside physical limits or inconsistent with each other."""
    return sensors.find_rule_violations(
        read_table(spark, data_dir, "stored_observations")
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of at least 12 hours in which a station reports a constant temperature."""
    return sensors.find_stuck_temperatures(
        read_table(spark, data_dir, "stored_observations")
    )
