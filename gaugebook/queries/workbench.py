"""Shared settings and scratch data helpers for the predefined queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugebook.functions.names import station_id
from gaugebook.jobs.downloads import Download
from gaugebook.jobs.report import RunReport
from gaugebook.operators.stations import Selection
from gaugebook.sources.catalog_file import export_catalog
from gaugebook.sources.dataset import read_table
from gaugebook.sources.file_tree import FileTree
from gaugebook.sources.observation_files import export_responses
from gaugebook.sources.recordings import RecordedMonths, build_recorded_page
from gaugebook.sources.service import Service
from gaugebook.sources.table import OBSERVATION_LAYOUT, STATION_LAYOUT, Layout, Table
from gaugebook.workspace import scratch_path

RUN_DATE = date(2024, 1, 10)
AREA_PATTERN = "HOUSTON"
SERVICE_URL = "https://weather.example/data/v1"
STATION_LIST_URL = "https://weather.example/stations.txt"


def read_extra_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the IDs of the manually listed stations, which are always included."""
    return read_table(spark, data_dir, "extra_stations").select(
        station_id().alias("station")
    )


def get_area_selection(spark: SparkSession, data_dir: str) -> Selection:
    """Return the daily import's station selection: area name matches plus the extra stations."""
    return Selection([AREA_PATTERN], read_extra_station_ids(spark, data_dir))


def new_report(spark: SparkSession) -> RunReport:
    """Return an empty run report at a new scratch path."""
    return RunReport(scratch_path(spark, "report"))


def new_quarantine_path(spark: SparkSession) -> str:
    """Return a new scratch path for rejected lines."""
    return scratch_path(spark, "quarantine")


def new_download(spark: SparkSession, service: Service) -> Download:
    """Return a download config that targets a new scratch path."""
    return Download(service, scratch_path(spark, "downloads"))


def create_recorded_service(spark: SparkSession, data_dir: str) -> RecordedMonths:
    """Create a service stub that replays the recorded monthly responses and station catalog."""
    station_list = build_recorded_page(
        STATION_LIST_URL, read_table(spark, data_dir, "catalog_lines")
    )
    return RecordedMonths(
        read_table(spark, data_dir, "monthly_responses"), station_list, SERVICE_URL
    )


def new_table(spark: SparkSession, layout: Layout = OBSERVATION_LAYOUT) -> Table:
    """Return a handle to a scratch table that does not exist yet."""
    return Table(spark, scratch_path(spark, "table"), layout)


def new_file_tree(spark: SparkSession) -> FileTree:
    """Return a file tree rooted at a scratch download directory that does not exist yet."""
    return FileTree(spark, scratch_path(spark, "downloads"))


def copy_observation_table(spark: SparkSession, data_dir: str) -> Table:
    """Create a writable copy of the stored observations."""
    table = new_table(spark)
    table.append(read_table(spark, data_dir, "stored_observations"))
    return table


def copy_station_table(spark: SparkSession, data_dir: str) -> Table:
    """Create a writable copy of the stored station catalog."""
    table = new_table(spark, STATION_LAYOUT)
    table.append(read_table(spark, data_dir, "stations"))
    return table


def restore_meter_downloads(spark: SparkSession, data_dir: str) -> FileTree:
    """Restore the archived meter downloads as files."""
    downloads = new_file_tree(spark)
    downloads.write(read_table(spark, data_dir, "meter_files"))
    return downloads


def restore_weather_downloads(spark: SparkSession, data_dir: str) -> FileTree:
    """Restore the recorded weather service responses as files."""
    downloads = new_file_tree(spark)
    export_responses(read_table(spark, data_dir, "service_responses"), downloads)
    return downloads


def catalog_file(spark: SparkSession, data_dir: str) -> str:
    """Restore the published station catalog as text and return its path."""
    path = scratch_path(spark, "station-list")
    export_catalog(read_table(spark, data_dir, "catalog_lines"), path)
    return path
