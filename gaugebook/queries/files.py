"""Queries that fetch, read and land the files in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.operators.ranges import slice_observations
from gaugebook.quality.downloads import profile_headers, find_missing_months
from gaugebook.queries import workbench
from gaugebook.schemas import METER_COLUMNS, REPORT_COLUMNS
from gaugebook.sources import service
from gaugebook.sources.dataset import read_table, read_tables
from gaugebook.sources.landing import LANDING_LAYOUT, observation_month, read_landing
from gaugebook.sources.meter_files import read_readings
from gaugebook.sources.observation_files import add_record_numbers, read_observations
from gaugebook.sources.recordings import RecordedService


def fetch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every recorded request with bounded retries and return each outcome."""
    responses = read_table(spark, data_dir, "service_responses")
    outcomes = service.fetch_payloads(
        responses, RecordedService(responses), workbench.new_file_tree(spark)
    )
    workbench.new_report(spark).write(
        "failed_requests", service.failed_requests(outcomes)
    )
    return outcomes.drop("reason", "path", "url")


def read_observation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all downloaded observation files into a common string schema, numbering records in line order."""
    downloads = workbench.restore_weather_downloads(spark, data_dir)
    reports = read_observations(downloads, workbench.new_quarantine_path(spark))
    response_id = F.col("seq.file_no").alias("response_id")
    return add_record_numbers(reports).select(response_id, "record_no", *REPORT_COLUMNS)


def meter_folder_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all meter CSV files by column name into one typed DataFrame."""
    return read_readings(
        workbench.restore_meter_downloads(spark, data_dir),
        workbench.new_quarantine_path(spark),
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct header in the downloaded files with its missing and extra columns."""
    responses, meter_files = read_tables(
        spark, data_dir, "service_responses", "meter_files"
    )
    weather_csvs = responses.filter(F.col("status") == 200).select(
        F.col("body").alias("content")
    )
    meter_csvs = meter_files.filter(F.col("file_name").endswith(".csv"))
    return profile_headers(weather_csvs, "weather", REPORT_COLUMNS).unionByName(
        profile_headers(meter_csvs, "meter", METER_COLUMNS)
    )


def meter_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months with a failed or empty download, up to each folder's latest file."""
    return find_missing_months(read_table(spark, data_dir, "meter_files"))


def slice_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw temperature and wind speed for the manually requested stations and date ranges."""
    raw, requests = read_tables(spark, data_dir, "raw_observations", "range_requests")
    return slice_observations(
        raw, requests, ["hourlydrybulbtemperature", "hourlywindspeed"]
    )


def land_raw_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive as CSV partitioned by month, overwrite December 2023, and read all rows back."""
    raw = read_table(spark, data_dir, "raw_observations")
    landing = workbench.new_table(spark, LANDING_LAYOUT)
    landing.replace(raw)
    landing.replace(raw.filter(observation_month() == "2023-12"))
    landing.drop_own_retired()
    return read_landing(landing)
