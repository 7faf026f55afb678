"""Operators for inclusive date ranges, given as ``start_date`` and ``end_date``.

A range with a null bound or reversed bounds is empty.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.dates import month_start, month_range
from gaugebook.operators.cleaning import parse_times
from gaugebook.operators.joins import join_lookup
from gaugebook.schemas import MEASURES


def day_spine(
    ranges_df: DataFrame, start_col: str = "start_date", end_col: str = "end_date"
) -> DataFrame:
    """Explode each date range into one row per ``day``."""
    valid_df = ranges_df.filter(F.col(start_col) <= F.col(end_col))
    return valid_df.withColumn("day", F.explode(F.sequence(start_col, end_col)))


def split_ranges_by_month(ranges_df: DataFrame) -> DataFrame:
    """Split each range into one chunk per calendar month, numbered from 1 by ``chunk_no``.

    ``start_date`` and ``end_date`` are clipped to the month; other columns are repeated.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    month = F.col("_month")
    chunks_df = ranges_df.filter(start <= end).select(
        "*", F.posexplode(month_range(start, end)).alias("chunk_no", "_month")
    )
    chunk_exprs = {
        "chunk_no": F.col("chunk_no") + 1,
        "start_date": F.greatest(start, month),
        "end_date": F.least(end, F.last_day(month)),
    }
    return chunks_df.withColumns(chunk_exprs).drop("_month")


def count_requests_per_day(requests_df: DataFrame) -> DataFrame:
    """Count the ``requests`` covering each station and requested ``day``.

    Identical monthly chunks are aggregated before exploding to days, so overlapping requests stay cheap.
    """
    chunks_df = split_ranges_by_month(requests_df.filter(F.col("station").isNotNull()))
    chunk_counts_df = chunks_df.groupBy("station", "start_date", "end_date").count()
    return (
        day_spine(chunk_counts_df)
        .groupBy("station", "day")
        .agg(F.sum("count").alias("requests"))
    )


def filter_by_requests(df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Keep rows whose ``station`` and parsed ``date`` match any request, without duplicating them.

    Requests are aggregated into a bitmask of days per station and month. Every row therefore joins
    to at most one lookup row, however many requests overlap.
    """
    day_mask = F.expr("shiftleft(2L, day(end_date)) - shiftleft(1L, day(start_date))")
    request_masks_df = (
        split_ranges_by_month(requests_df)
        .groupBy("station", month_start("start_date").alias("_month"))
        .agg(F.bit_or(day_mask).alias("_days"))
    )
    return (
        join_lookup(
            df.withColumn("_month", month_start("date")),
            request_masks_df,
            ["station", "_month"],
        )
        .filter(F.getbit("_days", F.dayofmonth("date")) == 1)
        .select(*df.columns)
    )


def slice_observations(
    raw_df: DataFrame, requests_df: DataFrame, measures: Iterable[str] = MEASURES
) -> DataFrame:
    """Return each requested raw row once, with ``date`` parsed and only the given measures."""
    parsed_df = parse_times(
        raw_df.select("seq", "station", "date", "report_type", "source", *measures)
    )
    return filter_by_requests(parsed_df, requests_df)
