"""Queries that run appends, merges and repairs on copies of a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession

from gaugebook.jobs import repair
from gaugebook.jobs.catalog import refresh_catalog
from gaugebook.jobs.meter_import import merge_revisions, repair_folders
from gaugebook.operators.frames import repartition_if_small
from gaugebook.operators.stations import add_stations
from gaugebook.queries.workbench import (
    RUN_DATE,
    restore_meter_downloads,
    new_table,
    copy_observation_table,
    copy_station_table,
)
from gaugebook.sources.catalog_file import split_catalog
from gaugebook.sources.csv_files import files_to_blocks
from gaugebook.sources.dataset import read_table, read_tables
from gaugebook.sources.table import READING_LAYOUT


def append_unique_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each station's manually requested days, rejecting batches with duplicate or existing keys."""
    inputs = read_tables(
        spark, data_dir, "raw_observations", "range_requests", "stations"
    )
    return repair.append_requested(*inputs, copy_observation_table(spark, data_dir))


def append_skip_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole archive, inserting only new keys, and count the rows added and skipped."""
    inputs = read_tables(spark, data_dir, "raw_observations", "stations")
    return repair.replay_archive(*inputs, copy_observation_table(spark, data_dir))


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late and corrected reports, and return the table with each row's merge outcome."""
    inputs = read_tables(spark, data_dir, "raw_observations", "stations")
    return repair.merge_corrections(*inputs, copy_observation_table(spark, data_dir))


def unify_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each station's current name and deduplicate by station and timestamp."""
    stations = read_table(spark, data_dir, "stations")
    return repair.unify_names(copy_observation_table(spark, data_dir), stations)


def refresh_station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest station list into the catalog and return the outcome for each station ID."""
    lines, extra_stations = read_tables(
        spark, data_dir, "catalog_lines", "extra_stations"
    )
    _, entries = split_catalog(lines)
    return refresh_catalog(
        copy_station_table(spark, data_dir), add_stations(entries, extra_stations)
    )


def meter_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the portal's revisions into previously downloaded meter readings and return the result."""
    files, portal_readings = read_tables(
        spark, data_dir, "meter_files", "meter_intervals"
    )
    blocks = files_to_blocks(repartition_if_small(files, "folder", "file_name"))
    return merge_revisions(blocks, portal_readings, new_table(spark, READING_LAYOUT))


def repair_meter_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill readings missing from earlier downloads and return the months with added rows."""
    inputs = read_tables(spark, data_dir, "meter_intervals", "meters")
    return repair_folders(*inputs, restore_meter_downloads(spark, data_dir), RUN_DATE)
