"""Replay a data directory through the streaming jobs, restarting them between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugebook.queries.workbench import new_table
from gaugebook.schemas import MEASURES
from gaugebook.sources.dataset import read_table, read_tables
from gaugebook.streaming import meters, observations, outages
from gaugebook.streaming.replay import replay_files, replay_rows
from gaugebook.workspace import scratch_path


def stream_new_meter_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch the download folders and load each new monthly meter file exactly once."""
    target = scratch_path(spark, "readings")
    job = partial(meters.stream_new_files, target=target)
    replay_files(
        read_table(spark, data_dir, "meter_files"), job, scratch_path(spark, "replay")
    )
    return meters.read_file_readings(spark, target)


def stream_complete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each day's deduplicated observations once, after the day has closed."""
    target = scratch_path(spark, "closed-days")
    job = partial(observations.stream_complete_days, target=target)
    replay_rows(
        read_table(spark, data_dir, "raw_observations"),
        job,
        scratch_path(spark, "replay"),
    )
    return spark.read.schema(observations.CLOSED_DAY_SCHEMA).parquet(target)


def stream_upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert observations into a table, applying corrections no matter how late they arrive."""
    raw, stations = read_tables(spark, data_dir, "raw_observations", "stations")
    table = new_table(spark, observations.RANKED_LAYOUT)
    quarantine_table = new_table(spark, observations.QUARANTINE_LAYOUT)
    job = partial(
        observations.stream_upserts,
        stations=stations,
        table=table,
        set_aside=quarantine_table,
    )
    replay_rows(raw, job, scratch_path(spark, "replay"))
    return table.read()


def stream_station_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each station's latest report and resume date."""
    table = new_table(spark, observations.WATERMARK_LAYOUT)
    job = partial(observations.stream_watermarks, table=table)
    without_measures = read_table(spark, data_dir, "raw_observations").drop(*MEASURES)
    replay_rows(without_measures, job, scratch_path(spark, "replay"))
    return table.read()


def stream_settled_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each meter's monthly total once, after the month's revision window has closed."""
    target = scratch_path(spark, "settled-months")
    job = partial(meters.stream_settled_months, target=target)
    replay_rows(
        read_table(spark, data_dir, "meter_intervals"),
        job,
        scratch_path(spark, "replay"),
    )
    return spark.read.schema(meters.SETTLED_MONTH_SCHEMA).parquet(target)


def stream_station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stations that send no data for over four days, including ongoing outages."""
    table = new_table(spark, outages.OUTAGE_LAYOUT)
    job = partial(outages.stream_outages, table=table)
    without_measures = read_table(spark, data_dir, "raw_observations").drop(*MEASURES)
    replay_rows(without_measures, job, scratch_path(spark, "replay"))
    return outages.read_outages(table)
