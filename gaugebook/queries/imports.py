"""Queries that run the import and backfill jobs on a data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.jobs import weather_import
from gaugebook.jobs.backfill import backfill
from gaugebook.jobs.catalog import bootstrap_catalog
from gaugebook.jobs.meter_import import monthly_import
from gaugebook.operators.cleaning import CleaningRules
from gaugebook.operators.frames import sort_observations, union_batches
from gaugebook.operators.stations import Selection
from gaugebook.queries import workbench
from gaugebook.queries.workbench import RUN_DATE
from gaugebook.schemas import BIGINT, SERVICE_MEASURES
from gaugebook.sources.dataset import read_table, read_tables
from gaugebook.sources.meter_files import read_dated_readings
from gaugebook.sources.table import STATION_LAYOUT, Table
from gaugebook.workspace import scratch_path


def incremental_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new complete days for the home area and return the date range added per station."""
    result = weather_import.incremental_import(
        *read_tables(spark, data_dir, "raw_observations", "stations"),
        workbench.copy_observation_table(spark, data_dir),
        RUN_DATE,
        selection=workbench.get_area_selection(spark, data_dir),
        compact=True,
    )
    return result.summary.select("station", "station_name", "min_date", "max_date")


def incremental_import_all_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental import for every catalog station and return the updated observation table."""
    raw, stations = read_tables(spark, data_dir, "raw_observations", "stations")
    table = workbench.copy_observation_table(spark, data_dir)
    weather_import.incremental_import(raw, stations, table, RUN_DATE)
    return table.read()


def import_from_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import from the service before and after it recovers, and return the rows added by each run."""
    stations = read_table(spark, data_dir, "stations")
    table = workbench.copy_observation_table(spark, data_dir)
    initial_service = workbench.create_recorded_service(spark, data_dir)
    runs = [
        weather_import.incremental_import(
            workbench.new_download(spark, service), stations, table, RUN_DATE
        )
        for service in (initial_service, initial_service.last_answers())
    ]
    return union_batches(
        *(
            run.loaded.withColumn("run_no", F.lit(run_no))
            for run_no, run in enumerate(runs, 1)
        )
    )


def import_added_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the home area with cloud base as an added measure and return the table with its new column."""
    table = workbench.copy_observation_table(spark, data_dir)
    weather_import.incremental_import(
        workbench.new_download(
            spark, workbench.create_recorded_service(spark, data_dir)
        ),
        read_table(spark, data_dir, "stations"),
        table,
        RUN_DATE,
        selection=workbench.get_area_selection(spark, data_dir),
        rules=CleaningRules(measures={**SERVICE_MEASURES, "HourlyCloudBase": BIGINT}),
    )
    return table.read()


def onboard_new_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add newly published stations to the catalog, load their history, and return a summary per station."""
    return weather_import.onboard_stations(
        workbench.STATION_LIST_URL,
        workbench.new_download(
            spark, workbench.create_recorded_service(spark, data_dir)
        ),
        workbench.copy_station_table(spark, data_dir),
        workbench.copy_observation_table(spark, data_dir),
        RUN_DATE,
    )


def first_import_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load from the station list and downloaded files, and return the observations."""
    output_dir = scratch_path(spark, "tables")
    weather_import.first_import(
        spark,
        workbench.catalog_file(spark, data_dir),
        workbench.restore_weather_downloads(spark, data_dir).root.path,
        output_dir,
        RUN_DATE,
        read_table(spark, data_dir, "extra_stations"),
    )
    return Table(spark, f"{output_dir}/observations").read()


def replay_scheduled_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay six weekly imports into an empty table and return a load summary per run and station."""
    raw, stations = read_tables(spark, data_dir, "raw_observations", "stations")
    run_dates = [RUN_DATE - timedelta(weeks=weeks_ago) for weeks_ago in range(6)]
    return weather_import.replay_imports(
        raw, stations, workbench.new_table(spark), run_dates
    )


def station_catalog_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate an empty catalog from the published list and the manually listed stations."""
    return bootstrap_catalog(
        workbench.new_table(spark, STATION_LAYOUT),
        workbench.catalog_file(spark, data_dir),
        read_table(spark, data_dir, "extra_stations"),
    )


def backfill_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and clean 1980 to 2023 for the manually listed stations, saving the raw rows as CSV."""
    return backfill(
        *read_tables(spark, data_dir, "raw_observations", "stations"),
        Selection(ids=workbench.read_extra_station_ids(spark, data_dir)),
        date(1980, 1, 1),
        date(2023, 12, 31),
        workbench.new_report(spark),
        keep_raw=True,
    )


def backfill_area_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and clean 2020 to 2023 for stations whose name matches the area pattern, sorted by source."""
    observations = backfill(
        *read_tables(spark, data_dir, "raw_observations", "stations"),
        Selection([workbench.AREA_PATTERN]),
        date(2020, 1, 1),
        date(2023, 12, 31),
        workbench.new_report(spark),
    )
    return sort_observations(observations, by=["source", "date", "station"])


def monthly_meter_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each meter's missing settled months into its folder and return the readings from all folders."""
    folders = workbench.restore_meter_downloads(spark, data_dir)
    monthly_import(
        *read_tables(spark, data_dir, "meter_intervals", "meters"), folders, RUN_DATE
    )
    return read_dated_readings(folders, workbench.new_quarantine_path(spark))
