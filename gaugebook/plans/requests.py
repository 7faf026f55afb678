"""Plan which date ranges to request for each weather station."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.defaults import SERVICE_DATASET, WEATHER_START
from gaugebook.functions.dates import day_count, format_date, resume_date
from gaugebook.functions.names import batch_name, request_url
from gaugebook.operators.pushdown import collect_station_ids, build_station_filter
from gaugebook.operators.ranges import count_requests_per_day, split_ranges_by_month
from gaugebook.operators.series import find_runs
from gaugebook.operators.stations import ALL_STATIONS, Selection, build_station_lookup
from gaugebook.operators.watermarks import attach_watermarks, high_watermarks
from gaugebook.schemas import SERVICE_MEASURES
from gaugebook.sources.table import Table
from gaugebook.workspace import materialize

_RECENT_MONTHS = 2
_DAYS_PER_BUCKET = 4_096


def with_run_date(df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Set ``end_date`` to the run date (default: today), resolved at call time, not per action."""
    return df.withColumn("end_date", F.lit(as_of or date.today()))


def plan_requests(
    stations: DataFrame,
    stored: DataFrame,
    as_of: date | None = None,
    selection: Selection = ALL_STATIONS,
    earliest: date = WEATHER_START,
) -> DataFrame:
    """Return one row per catalog id with the date range to load and a ``selected`` flag.

    The range runs from the day after the station's watermark, or from ``earliest``, through the run
    date. A station that is up to date has its ``start_date`` after its ``end_date``.
    """
    with_watermarks = attach_watermarks(
        build_station_lookup(stations, selection), high_watermarks(stored)
    )
    with_start = with_watermarks.withColumn(
        "start_date", resume_date(F.col("mark"), earliest)
    )
    return with_run_date(with_start, as_of)


def plan_from_table(
    stations: DataFrame,
    table: Table,
    as_of: date,
    selection: Selection,
    earliest: date = WEATHER_START,
) -> DataFrame:
    """Materialize :func:`plan_requests` for a table. Only the ranges of selected stations are valid.

    Scans the latest monthly partitions for watermarks first, and older ones only for stations not found there.
    """

    def materialize_plan(stored: DataFrame) -> DataFrame:
        return materialize(
            plan_requests(stations, stored, as_of, selection, earliest), "plan"
        )

    months = sorted(table.ensure().partitions())
    plan = materialize_plan(table.read(months[-_RECENT_MONTHS:]))
    older_months = set(months[:-_RECENT_MONTHS])
    missing_ids = (
        collect_station_ids(plan.filter("selected AND mark IS NULL"))
        if older_months
        else []
    )
    if missing_ids == []:
        return plan
    history = (
        table.read(older_months)
        .filter(build_station_filter(missing_ids))
        .select("station", "date")
    )
    return materialize_plan(history.union(plan.select("station", "mark")))


def address_requests(
    plan: DataFrame,
    base_url: str,
    dataset: str = SERVICE_DATASET,
    measures: Iterable[str] = SERVICE_MEASURES,
) -> DataFrame:
    """Add the service ``url`` that fetches ``measures`` for each planned request."""
    request_cols = (F.col("station"), F.col("start_date"), F.col("end_date"))
    return plan.withColumn(
        "url", request_url(base_url, dataset, measures, *request_cols)
    )


def label_requests(plan: DataFrame) -> DataFrame:
    """Add ``batch_name``, a human-readable label built from the station name and date range."""
    date_range = (format_date(F.col("start_date")), format_date(F.col("end_date")))
    return plan.withColumn("batch_name", batch_name(F.col("station_name"), *date_range))


def split_into_monthly_chunks(plan: DataFrame) -> DataFrame:
    """Split planned ranges into calendar months so that a failed request is cheap to retry."""
    # An initial load explodes into hundreds of rows, which Spark cannot predict when sizing tasks.
    num_partitions = plan.sparkSession.sparkContext.defaultParallelism
    return split_ranges_by_month(plan.repartition(num_partitions, "station")).select(
        "station",
        "chunk_no",
        "start_date",
        "end_date",
        day_count("start_date", "end_date").alias("days"),
    )


def find_missing_ranges(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each station's requested days that have no stored data, merged into contiguous ranges."""
    stored_days = stored.select("station", F.to_date("date").alias("day")).distinct()
    missing_days = count_requests_per_day(requests).join(
        stored_days, ["station", "day"], "left_anti"
    )
    runs = find_runs(
        missing_days,
        "station",
        F.unix_date("day"),
        max_gap=1,
        bucket_size=_DAYS_PER_BUCKET,
    )
    start = F.date_from_unix_date("run_start")
    end = F.date_from_unix_date("run_end")
    return runs.select(
        "station",
        start.alias("start_date"),
        end.alias("end_date"),
        day_count(start, end).alias("days"),
    )
