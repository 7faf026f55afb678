"""Freshness and completeness checks for the stored time series."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.functions.dates import day_count, month_start
from gaugebook.functions.times import on_quarter_hour
from gaugebook.operators.cleaning import (
    select_best_reports,
    filter_valid_reports,
    raw_date_between,
)
from gaugebook.operators.dedupe import REPORT_KEY, top_per_key
from gaugebook.operators.joins import join_lookup
from gaugebook.operators.readings import (
    INTERVALS_PER_DAY,
    interval_of_day,
    get_closed_month_readings,
)
from gaugebook.operators.series import fill_missing_months
from gaugebook.operators.watermarks import last_days
from gaugebook.plans.requests import plan_requests
from gaugebook.schemas import MEASURES


def compute_freshness(
    stations: DataFrame, stored: DataFrame, raw: DataFrame, as_of: date
) -> DataFrame:
    """Compute how far each catalog station's stored data lags behind the run date and the archive."""
    reported_days = (
        filter_valid_reports(raw.filter(raw_date_between(date.min, as_of)))
        .groupBy("station", F.to_date("date").alias("day"))
        .agg(F.max("date").alias("latest"))
    )
    return (
        plan_requests(stations, stored, as_of)
        .join(reported_days, "station", "left")
        .groupBy(
            "station",
            F.col("mark").alias("last_stored"),
            F.datediff("end_date", F.to_date("mark")).alias("days_behind"),
        )
        .agg(
            F.max("latest").alias("last_reported"),
            F.count_if(F.col("day") >= F.col("start_date")).alias("pending_days"),
        )
    )


def count_rows_per_day(stored: DataFrame) -> DataFrame:
    """Return the row count and the first and last timestamp for each station and day."""
    return stored.groupBy("station", F.to_date("date").alias("day")).agg(
        F.count("*").alias("row_count"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )


def find_day_gaps(stored: DataFrame) -> DataFrame:
    """Return the ranges of missing days between each station's stored days."""
    days = stored.select("station", F.to_date("date").alias("day")).distinct()
    next_stored_day = F.lead("day").over(Window.partitionBy("station").orderBy("day"))
    return (
        days.select(
            "station",
            F.date_add("day", 1).alias("start_date"),
            F.date_sub(next_stored_day, 1).alias("end_date"),
        )
        .withColumn("days", day_count("start_date", "end_date"))
        .filter(F.col("days") > 0)
    )


def compute_hourly_coverage(stored: DataFrame) -> DataFrame:
    """Compute the fraction of clock hours with a report, per station and month.

    Covers each station's first through last stored day, including months with no data.
    """
    hours = F.col("hours")
    month = F.col("month_start")
    monthly = (
        stored.groupBy("station", F.to_date("date").alias("day"))
        .agg(F.expr("bit_count(bit_or(shiftleft(1, hour(date))))").alias("hours"))
        .groupBy("station", month_start("day").alias("month_start"))
        .agg(
            F.sum(hours).alias("observed_hours"),
            F.count_if(hours == 24).alias("complete_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    station_window = Window.partitionBy("station")
    active_days = day_count(
        F.greatest(month, F.min("first_day").over(station_window)),
        F.least(F.last_day(month), F.max("last_day").over(station_window)),
    )
    return (
        fill_missing_months(monthly, "station")
        .fillna(0, ["observed_hours", "complete_days"])
        .withColumn("expected_hours", active_days.cast("long") * 24)
        .select("station", month, "expected_hours", "observed_hours", "complete_days")
        .withColumn("coverage", F.col("observed_hours") / F.col("expected_hours"))
    )


def find_missed_reports(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Return deduplicated reports through the watermark day that are ``absent`` from storage or ``changed``."""
    past_reports = join_lookup(
        filter_valid_reports(raw), last_days(stored), ["station"]
    ).filter(F.to_date("date") <= F.col("last_day"))
    stored_measures = top_per_key(stored, REPORT_KEY, "station_name").select(
        *REPORT_KEY, F.struct(*MEASURES).alias("held")
    )
    changed_measures = (
        F.expr(f"IF({name} <=> held.{name}, NULL, '{name}')") for name in MEASURES
    )
    is_stored = F.col("held").isNotNull()
    return (
        select_best_reports(past_reports)
        .join(stored_measures, list(REPORT_KEY), "left")
        .filter(~F.col("held").eqNullSafe(F.struct(*MEASURES)))
        .select(
            "station",
            "date",
            "seq",
            F.when(is_stored, "changed").otherwise("absent").alias("issue"),
            F.when(is_stored, F.concat_ws(",", *changed_measures)).alias(
                "changed_measures"
            ),
        )
    )


def compute_interval_coverage(intervals: DataFrame, as_of: date) -> DataFrame:
    """Compute 15-minute interval completeness and the longest gap per meter and closed month."""
    ts = F.col("ts")
    slot = (F.dayofmonth(ts) - 1) * INTERVALS_PER_DAY + interval_of_day(ts)
    # A month has at most 2,976 slots, which bounds the collected list.
    monthly = (
        get_closed_month_readings(intervals, as_of)
        .withColumn("slot", F.when(on_quarter_hour(ts), slot))
        .groupBy("meter_id", month_start(ts).alias("month_start"))
        .agg(
            F.count("slot").alias("present_intervals"),
            F.count(F.when(F.col("estimated"), F.col("slot"))).alias(
                "estimated_intervals"
            ),
            F.count_if(F.col("slot").isNull()).alias("off_grid_readings"),
            F.sort_array(F.collect_list("slot")).alias("slots"),
        )
    )
    count_cols = ["present_intervals", "estimated_intervals", "off_grid_readings"]
    expected = (F.dayofmonth(F.last_day("month_start")) * INTERVALS_PER_DAY).cast(
        "long"
    )
    slots = F.coalesce("slots", F.array())
    gaps = F.zip_with(
        F.concat(F.array(F.lit(-1)), slots),
        F.concat(slots, F.array(expected)),
        lambda prev_slot, next_slot: next_slot - prev_slot - 1,
    )
    return (
        fill_missing_months(monthly, "meter_id")
        .fillna(0, count_cols)
        .select(
            "meter_id",
            "month_start",
            expected.alias("expected_intervals"),
            *count_cols,
            F.array_max(gaps).alias("longest_gap"),
            (F.col("present_intervals") == expected).alias("complete"),
        )
    )
