"""Queries that run individual import steps on a data directory to inspect their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.functions.dates import resume_date, resume_month
from gaugebook.operators import cleaning, dedupe, frames, ranges, stations, watermarks
from gaugebook.queries import workbench
from gaugebook.sources import catalog_file, csv_folder
from gaugebook.sources.dataset import read_table, read_tables

_REPORT_KEYS = ("seq", "station", "date", "report_type", "source")


def _read_valid_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_valid_reports(
        read_table(spark, data_dir, "raw_observations")
    )


def read_station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published station catalog entries with their source line numbers."""
    return catalog_file.read_station_catalog(
        spark, workbench.catalog_file(spark, data_dir)
    )


def read_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the meter files as string columns named by their headers."""
    lines = csv_folder.read_csv_folder(
        workbench.restore_meter_downloads(spark, data_dir),
        workbench.new_quarantine_path(spark),
    )
    return lines.select(*sorted(lines.columns))


def select_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog entries that match the daily import's station selection."""
    catalog = read_table(spark, data_dir, "stations")
    return stations.select_stations(
        catalog, workbench.get_area_selection(spark, data_dir)
    )


def filter_report_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw rows to observation report types."""
    raw = read_table(spark, data_dir, "raw_observations")
    return cleaning.filter_report_types(raw).select(*_REPORT_KEYS)


def attach_station_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the station name for each raw row whose station is in the catalog."""
    raw, catalog = read_tables(spark, data_dir, "raw_observations", "stations")
    return stations.attach_station_name(raw, catalog).select(
        "seq", "station", "station_name"
    )


def dedupe_text_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports by station and timestamp using the daily import's source priority."""
    return dedupe.dedupe_text_priority(_read_valid_reports(spark, data_dir)).select(
        *_REPORT_KEYS
    )


def dedupe_numeric_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports by station and timestamp using the backfill's source priority."""
    return dedupe.dedupe_numeric_priority(_read_valid_reports(spark, data_dir)).select(
        *_REPORT_KEYS
    )


def clean_file_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean observations with the legacy per-file scrub, to compare with tables loaded that way."""
    raw, catalog = read_tables(spark, data_dir, "raw_observations", "stations")
    rules = cleaning.CleaningRules(keep_sign=False)
    return cleaning.clean_observations(
        frames.repartition_if_small(raw, "seq"), catalog, rules
    )


def last_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest report date in the raw observations."""
    return watermarks.last_days(_read_valid_reports(spark, data_dir))


def trim_last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated reports, excluding each station's last day, which may be incomplete."""
    trimmed = watermarks.drop_last_day(
        _read_valid_reports(spark, data_dir).select(*_REPORT_KEYS)
    )
    return dedupe.dedupe_text_priority(trimmed)


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows a full load would add per station, without writing anything."""
    catalog = read_table(spark, data_dir, "stations")
    named_reports = stations.attach_station_name(
        trim_last_day(spark, data_dir), catalog
    )
    return watermarks.summarize_load(named_reports)


def high_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored station's high watermark and the start date of its next load."""
    station_watermarks = watermarks.high_watermarks(
        read_table(spark, data_dir, "stored_observations")
    )
    return station_watermarks.withColumn("start_date", resume_date(F.col("mark")))


def file_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter folder's latest file date and the start date of its next download."""
    folder_watermarks = watermarks.file_watermark(
        read_table(spark, data_dir, "meter_files")
    )
    return folder_watermarks.withColumn("start_date", resume_month(F.col("mark")))


def day_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the manual range requests covering each requested station and day."""
    return ranges.count_requests_per_day(read_table(spark, data_dir, "range_requests"))


def month_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each manual range request into calendar months."""
    return ranges.split_ranges_by_month(read_table(spark, data_dir, "range_requests"))


def sort_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the stored observations by timestamp and source for export."""
    return frames.sort_observations(read_table(spark, data_dir, "stored_observations"))
