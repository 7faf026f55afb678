"""Streaming jobs for meter downloads and the supplier's published readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugebook.functions.arrays import deduplicate_keep_last
from gaugebook.functions.dates import month_start
from gaugebook.functions.times import add_hours
from gaugebook.operators.frames import with_column_no_inline
from gaugebook.operators.readings import is_estimated
from gaugebook.schemas import BIGINT, DATE, DOUBLE, TEXT, TIME, build_schema
from gaugebook.sources.csv_files import parse_csv, with_field_columns
from gaugebook.sources.file_tree import FileTree
from gaugebook.sources.meter_files import (
    DATED_FILE_GLOB,
    METER_CSV,
    filter_dated_files,
    cast_readings,
)
from gaugebook.streaming.runtime import Schedule, event_time

FILE_READING_SCHEMA = build_schema(
    folder=TEXT, file_date=DATE, ts=TIME, kwh=DOUBLE, flag=TEXT
)
SETTLED_MONTH_SCHEMA = build_schema(
    meter_id=TEXT,
    month_start=DATE,
    readings=BIGINT,
    estimated_readings=BIGINT,
    kwh_sum=DOUBLE,
)


def stream_new_files(
    folders: FileTree, schedule: Schedule, target: str
) -> StreamingQuery:
    """Append the lines of each new monthly file, exactly once, to the Parquet folder ``target``.

    Readings go to the ``rejected=false`` partition. Lines with too many fields go to ``rejected=true``,
    with their raw text in ``line``.
    """
    blocks_df = folders.stream_blocks(
        filter_dated_files(folders.new_files(DATED_FILE_GLOB))
    )
    is_rejected = F.col("reason").isNotNull()
    lines_df = cast_readings(
        with_field_columns(parse_csv(blocks_df, METER_CSV), METER_CSV)
    ).select(
        *FILE_READING_SCHEMA.names,
        F.when(is_rejected, F.col("line")).alias("line"),
        is_rejected.alias("rejected"),
    )
    return schedule.append_to(lines_df, target, "rejected")


def read_file_readings(spark: SparkSession, target: str) -> DataFrame:
    """Read the readings ingested by :func:`stream_new_files`, excluding rejected lines."""
    lines_df = spark.read.schema(
        f"{FILE_READING_SCHEMA.toDDL()}, rejected boolean"
    ).parquet(target)
    return lines_df.filter(~F.col("rejected")).drop("rejected")


def settled_months(intervals_df: DataFrame, delay_hours: int = 72) -> DataFrame:
    """Emit each meter's monthly total once, when the watermark reaches the month's deadline.

    The deadline is ``delay_hours`` after the month ends. Revisions are accepted until then, and later
    ones are dropped. The stream must be in arrival order.

    Calendar months vary in length, so this uses session windows instead of tumbling windows. Each row
    opens a session from its arrival to its month's deadline, so all rows for a meter and month merge
    into one session and one state store entry. Late rows open no session. A month's sessions close and
    are evicted together, and only then is the latest revision of each reading selected.
    """
    deadline = add_hours(
        F.add_months(month_start("ts"), 1).cast("timestamp_ntz"), delay_hours
    )
    gap_duration = F.make_interval(secs=(deadline - F.col("received_at")).cast("long"))
    watermarked_df = intervals_df.withColumn(
        "arrival", event_time(F.col("received_at"))
    ).withWatermark("arrival", "0 seconds")
    revision = F.struct("ts", "seq", "kwh", is_estimated().alias("estimated"))
    monthly_df = watermarked_df.groupBy(
        "meter_id",
        month_start("ts").alias("month_start"),
        F.session_window("arrival", gap_duration),
    ).agg(F.sort_array(F.collect_list(revision)).alias("revisions"))
    latest_readings = F.filter(
        deduplicate_keep_last(F.col("revisions"), "ts"),
        lambda row: row["kwh"].isNotNull(),
    )
    return (
        with_column_no_inline(monthly_df, "current", latest_readings)
        .filter(F.size("current") > 0)
        .select(
            "meter_id",
            "month_start",
            F.size("current").cast("long").alias("readings"),
            F.size(F.filter("current", lambda row: row["estimated"]))
            .cast("long")
            .alias("estimated_readings"),
            F.aggregate(
                "current", F.lit(0.0), lambda total, row: total + row["kwh"]
            ).alias("kwh_sum"),
        )
    )


def stream_settled_months(
    intervals_df: DataFrame, schedule: Schedule, target: str, delay_hours: int = 72
) -> StreamingQuery:
    """Append the totals from :func:`settled_months` to the Parquet folder ``target``."""
    return schedule.append_to(settled_months(intervals_df, delay_hours), target)
