"""Queries that clean and profile the raw archive in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gaugebook.jobs.screening import clean_archive, quarantine_archive
from gaugebook.operators.cleaning import clean_for_analysis, clean_hourly_observations
from gaugebook.operators.frames import repartition_if_small
from gaugebook.operators.measures import cast_measures, find_dirty_columns
from gaugebook.quality import archive
from gaugebook.queries.workbench import RUN_DATE, new_report
from gaugebook.schemas import MEASURES
from gaugebook.sources.dataset import read_table, read_tables
from gaugebook.workspace import scratch_path


def parse_measures(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast each archive row's measures to numbers. With ``strict``, malformed values raise an error."""
    raw = repartition_if_small(read_table(spark, data_dir, "raw_observations"), "seq")
    return cast_measures(raw, on_error="error" if strict else "null").select(
        "seq", *MEASURES
    )


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive as typed observations with station names, deduplicated by station and time."""
    raw, stations = read_tables(spark, data_dir, "raw_observations", "stations")
    return clean_archive(raw, stations, new_report(spark))


def clean_keep_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean observations, keeping missing values, trace rain and variable wind distinct from zeros."""
    return clean_for_analysis(read_table(spark, data_dir, "raw_observations"))


def clean_hourly_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one report per station and hour, with timestamps rounded to the nearest hour."""
    return clean_hourly_observations(read_table(spark, data_dir, "raw_observations"))


def quarantine_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive into valid and invalid rows, and return every cell that fails validation."""
    raw, stations = read_tables(spark, data_dir, "raw_observations", "stations")
    return quarantine_archive(raw, stations, scratch_path(spark, "quarantine"))


def dirty_columns_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measure columns that contain non-numeric text in each source file."""
    return find_dirty_columns(
        repartition_if_small(read_table(spark, data_dir, "raw_observations"), "file_id")
    )


def scrub_sign_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that the legacy per-file scrub changes by stripping their minus signs."""
    return archive.find_scrub_mismatches(
        read_table(spark, data_dir, "raw_observations")
    )


def source_priority_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys for which the daily import and the backfill would keep different reports."""
    return archive.find_priority_conflicts(
        read_table(spark, data_dir, "raw_observations")
    )


def measure_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the letter codes and invalid tokens that scrubbing removes from each measure."""
    return archive.profile_measure_codes(
        read_table(spark, data_dir, "raw_observations")
    )


def import_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive rows that an import would load, defer or drop, including drop reasons."""
    tables = read_tables(
        spark, data_dir, "raw_observations", "stations", "stored_observations"
    )
    return archive.reconcile_row_counts(*tables, RUN_DATE)
