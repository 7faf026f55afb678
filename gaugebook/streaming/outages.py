"""Streaming outage detection for stations that stop sending data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugebook.functions.dates import month_label
from gaugebook.functions.times import HOUR, add_hours, clock_seconds
from gaugebook.schemas import TEXT, TIME, build_schema
from gaugebook.sources.table import Layout, Table
from gaugebook.streaming.runtime import Schedule

_ONGOING = "ongoing"

# The "ongoing" partition holds each station's open gap since its last arrival, with ``alert_at`` set
# once the gap becomes an outage. Closed outages are partitioned by the month in which they ended.
OUTAGE_LAYOUT = Layout(
    build_schema(station=TEXT, silent_since=TIME, alert_at=TIME, resumed_at=TIME),
    keys=("station", "silent_since"),
    partition_name="ended",
    partition_label=lambda: F.coalesce(month_label("resumed_at"), F.lit(_ONGOING)),
)


def update_outages(batch_df: DataFrame, table: Table, limit_hours: int) -> None:
    """Apply a micro-batch of arrivals to an :data:`OUTAGE_LAYOUT` table in a single write.

    Idempotent: arrivals at or before a station's last known arrival never close an outage.
    """
    received_at = F.col("received_at")
    # An outage cannot fit within a bucket of limit_hours, so only its first and last arrivals matter.
    time_bucket = F.floor(clock_seconds(received_at) / (limit_hours * HOUR))
    buckets_df = batch_df.groupBy("station", time_bucket).agg(
        F.min(received_at).alias("first"), F.max(received_at).alias("last")
    )
    buckets_df.persist()
    try:
        stream_time = buckets_df.agg(F.max("last").cast("string")).first()[0]
        if stream_time is not None:
            gaps_df = _detect_outages(
                buckets_df, table.read([_ONGOING]), stream_time, limit_hours
            )
            table.replace_files(table.files([_ONGOING]), gaps_df)
    finally:
        buckets_df.unpersist()


def _detect_outages(
    buckets_df: DataFrame, ongoing_df: DataFrame, stream_time: str, limit_hours: int
) -> DataFrame:
    last_seen_df = ongoing_df.selectExpr(
        "station", "NULL AS first", "silent_since AS last"
    )
    station_window = Window.partitionBy("station").orderBy(F.asc_nulls_first("first"))
    resumed_at = F.col("resumed_at")
    deadline = add_hours(F.col("silent_since"), limit_hours)
    is_outage = (
        F.coalesce(resumed_at, F.lit(stream_time).cast("timestamp_ntz")) > deadline
    )
    return (
        buckets_df.select("station", "first", "last")
        .filter(F.col("station").isNotNull())
        .unionByName(last_seen_df)
        .select(
            "station",
            F.max("last").over(station_window).alias("silent_since"),
            F.lead("first").over(station_window).alias("resumed_at"),
        )
        .filter(is_outage | resumed_at.isNull())
        .withColumn("alert_at", F.when(is_outage, deadline))
    )


def stream_outages(
    raw_df: DataFrame, schedule: Schedule, table: Table, limit_hours: int = 96
) -> StreamingQuery:
    """Open an outage when a station sends no data for over ``limit_hours``, and close it when data resumes.

    The current time is the latest arrival from any station, so the stream must be in arrival order.
    """
    return schedule.keep_current(
        [table],
        raw_df.select("station", "received_at"),
        lambda batch_df, _: update_outages(batch_df, table, limit_hours),
    )


def read_outages(table: Table) -> DataFrame:
    """Return all recorded outages; ``resumed_at`` is null for ongoing ones."""
    return table.read().filter(F.col("alert_at").isNotNull())
