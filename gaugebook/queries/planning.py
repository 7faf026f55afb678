"""Queries that plan import requests for a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gaugebook.operators import stations as catalog
from gaugebook.plans import months, requests
from gaugebook.queries.workbench import RUN_DATE, SERVICE_URL, get_area_selection
from gaugebook.sources.dataset import read_table, read_tables

SEARCH_PATTERNS = ("HOUSTON", "SUGAR", "^HOUSTON[ /]")


def plan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's missing date range with its request URL and batch name."""
    stations, stored = read_tables(spark, data_dir, "stations", "stored_observations")
    plan = requests.plan_requests(
        stations, stored, RUN_DATE, get_area_selection(spark, data_dir)
    )
    labeled_plan = requests.label_requests(requests.address_requests(plan, SERVICE_URL))
    return labeled_plan.select(
        "station", "start_date", "end_date", "selected", "url", "batch_name"
    )


def plan_monthly_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each station's missing date range into calendar months."""
    stations, stored = read_tables(spark, data_dir, "stations", "stored_observations")
    return requests.split_into_monthly_chunks(
        requests.plan_requests(stations, stored, RUN_DATE)
    )


def plan_meter_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settled months still to download per meter, based on its existing file names."""
    watermarks = months.get_meter_watermarks(
        *read_tables(spark, data_dir, "meters", "meter_files")
    )
    return months.plan_months(watermarks, RUN_DATE)


def plan_requested_backfills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal set of date ranges covering manually requested days not yet stored."""
    return requests.find_missing_ranges(
        *read_tables(spark, data_dir, "range_requests", "stored_observations")
    )


def search_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog entries with a matching name for each pattern in ``SEARCH_PATTERNS``."""
    matches = catalog.search_stations(
        read_table(spark, data_dir, "stations"), *SEARCH_PATTERNS
    )
    return matches.select("pattern", "row_no", "station", "name")
