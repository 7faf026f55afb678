"""Streaming jobs for raw weather reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gaugebook.functions.arrays import deduplicate_keep_last
from gaugebook.functions.dates import resume_date
from gaugebook.functions.times import add_hours
from gaugebook.operators.cleaning import select_best_reports, filter_valid_reports
from gaugebook.operators.measures import cast_measures
from gaugebook.operators.merge import update_if_higher_rank
from gaugebook.operators.stations import attach_station_name
from gaugebook.operators.validation import find_invalid_key_rows
from gaugebook.schemas import (
    BIGINT,
    DATE,
    MEASURES,
    OBSERVATIONS,
    RAW_OBSERVATIONS,
    TEXT,
    TIME,
    build_schema,
)
from gaugebook.sources.table import Layout, Table, monthly_layout
from gaugebook.sources.writes import upsert_changes
from gaugebook.streaming.runtime import Schedule, event_time
from gaugebook.workspace import run_concurrently

CLOSED_DAY_SCHEMA = StructType(
    [column for column in OBSERVATIONS if column.name != "station_name"]
)

# Observations plus their arrival sequence number, used to rank later reports against existing ones.
RANKED_LAYOUT = monthly_layout(
    StructType([*OBSERVATIONS, *build_schema(seq=BIGINT)]), ("station", "date"), "date"
)
QUARANTINE_LAYOUT = monthly_layout(
    StructType([*RAW_OBSERVATIONS, *build_schema(reason=TEXT)]), ("seq",), "received_at"
)
WATERMARK_LAYOUT = Layout(
    build_schema(
        station=TEXT,
        reports=BIGINT,
        first_time=TIME,
        last_time=TIME,
        resume_date=DATE,
        last_seq=BIGINT,
    ),
    keys=("station",),
)


def closed_days(raw_df: DataFrame, delay_hours: int = 72) -> DataFrame:
    """Emit each day's deduplicated observations once, when the day has closed for all stations.

    A day closes when any report's event time reaches its deadline, ``delay_hours`` after the day ends.
    Reports that arrive after their deadline or before their own event time are dropped. As long as
    the stream is in arrival order, the result does not depend on micro-batch boundaries.

    On-time reports are collected in one state entry per station and open day, so they share a single
    state store lookup. The highest-ranked report per timestamp is selected when the day closes.
    """
    observed_at = F.col("date")
    received_at = F.col("received_at")
    deadline = add_hours(F.to_date(observed_at).cast("timestamp_ntz"), 24 + delay_hours)
    # Cast before aggregating: numbers take half as much space as strings in the state store.
    on_time_df = cast_measures(
        filter_valid_reports(raw_df).filter(
            (observed_at <= received_at) & (received_at < deadline)
        )
    )
    sortable_report = F.struct("date", "source", "seq", "report_type", *MEASURES)
    return (
        on_time_df.withColumn("event_time", event_time(observed_at))
        .withWatermark("event_time", f"{delay_hours} hours")
        .groupBy("station", F.window("event_time", "1 day"))
        .agg(F.sort_array(F.collect_list(sortable_report)).alias("reports"))
        .select("station", F.inline(deduplicate_keep_last(F.col("reports"), "date")))
        .select(*CLOSED_DAY_SCHEMA.names)
    )


def stream_complete_days(
    raw_df: DataFrame, schedule: Schedule, target: str, delay_hours: int = 72
) -> StreamingQuery:
    """Append the observations from :func:`closed_days` to the Parquet folder ``target``."""
    return schedule.append_to(closed_days(raw_df, delay_hours), target)


def upsert_reports(raw_df: DataFrame, stations: DataFrame, table: Table) -> None:
    """Upsert raw reports into a :data:`RANKED_LAYOUT` table, writing only what changes.

    An existing report is replaced only by a higher-ranked one, so this is idempotent and order-independent.
    """
    best_reports_df = attach_station_name(
        select_best_reports(filter_valid_reports(raw_df)), stations
    )
    upsert_changes(best_reports_df, table, update_if_higher_rank("source", "seq"))


def stream_upserts(
    raw_df: DataFrame,
    schedule: Schedule,
    stations: DataFrame,
    table: Table,
    set_aside: Table,
) -> StreamingQuery:
    """Upsert reports however late they arrive, and quarantine rows with invalid keys in ``set_aside``."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run_concurrently(
            table.spark,
            lambda: upsert_reports(batch_df, stations, table),
            lambda: upsert_changes(
                find_invalid_key_rows(batch_df, stations), set_aside
            ),
        )

    return schedule.keep_current([table, set_aside], raw_df, process_batch)


def compute_station_watermarks(raw_df: DataFrame) -> DataFrame:
    """Compute each station's report count, first and last timestamps, and resume date.

    Reports timestamped after their arrival are ignored, so that clock skew cannot cause skipped days.
    """
    latest_report = F.max(F.struct("date", "source", "seq"))
    return (
        filter_valid_reports(raw_df)
        .filter(F.col("date") <= F.col("received_at"))
        .groupBy("station")
        .agg(
            F.count("*").alias("reports"),
            F.min("date").alias("first_time"),
            latest_report["date"].alias("last_time"),
            resume_date(latest_report["date"]).alias("resume_date"),
            latest_report["seq"].alias("last_seq"),
        )
    )


def stream_watermarks(
    raw_df: DataFrame, schedule: Schedule, table: Table
) -> StreamingQuery:
    """Upsert changed station watermarks into a :data:`WATERMARK_LAYOUT` table after each micro-batch."""

    def upsert_watermarks(batch_df: DataFrame, _: int) -> None:
        # The report count only increases, so it identifies the newer row even when a batch is replayed.
        upsert_changes(batch_df, table, update_if_higher_rank("reports"))

    return schedule.keep_current(
        [table], compute_station_watermarks(raw_df), upsert_watermarks, mode="update"
    )
