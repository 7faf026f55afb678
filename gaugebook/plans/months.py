"""Plan which closed months to download for each electricity meter."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.defaults import METER_START
from gaugebook.functions.dates import (
    format_date,
    last_settled_day,
    month_span_end,
    resume_month,
)
from gaugebook.functions.names import dated_name
from gaugebook.operators.ranges import split_ranges_by_month
from gaugebook.operators.watermarks import attach_watermarks, file_watermark

# Date format expected by the supplier's portal.
PORTAL_DATE_PATTERN = "MM/dd/yyyy"


def get_meter_watermarks(meters: DataFrame, files: DataFrame) -> DataFrame:
    """Return each meter's ``mark`` from the dated file names in its folder, or null if it has none."""
    watermarks = file_watermark(files).withColumnRenamed("folder", "meter_id")
    return attach_watermarks(meters.select("meter_id"), watermarks, "meter_id")


def filter_pending_ranges(ranges: DataFrame) -> DataFrame:
    """Keep ranges that start strictly before their last settled day; the rest are up to date."""
    return ranges.filter(F.col("start_date") < F.col("end_date"))


def plan_months(
    watermarks: DataFrame, as_of: date, earliest: date = METER_START
) -> DataFrame:
    """Expand each row of ``watermarks`` into one row per closed calendar month still to be loaded.

    A mid-month start produces a partial first chunk. Each chunk includes its ``file_name``, its
    dates in the portal's format, and the ``span_end`` of a full month from its start date.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    ranges = watermarks.withColumns(
        {
            "start_date": resume_month(F.col("mark"), earliest),
            "end_date": last_settled_day(F.lit(as_of)),
        }
    )
    return split_ranges_by_month(filter_pending_ranges(ranges)).select(
        *(name for name in watermarks.columns if name != "mark"),
        start,
        end,
        "mark",
        format_date(start, PORTAL_DATE_PATTERN).alias("start_text"),
        format_date(end, PORTAL_DATE_PATTERN).alias("end_text"),
        dated_name(start).alias("file_name"),
        month_span_end(start).alias("span_end"),
    )
