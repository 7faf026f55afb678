"""Build pushdown predicates from a request plan to prefilter scans before the exact join.

Join conditions are not pushed down to Parquet. Literal ids and start dates let it skip row groups
using dictionaries and statistics. The id list is capped, so the predicates also pass every row that
the remaining stations need.
"""

from datetime import date
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.operators.cleaning import raw_date_between

MAX_LISTED_STATIONS = 500


def collect_station_ids(stations_df: DataFrame) -> list[str] | None:
    """Collect ids from a table with one row per ``station``; return ``None`` if over the limit."""
    station_ids = [
        row.station
        for row in stations_df.select("station").take(MAX_LISTED_STATIONS + 1)
    ]
    return station_ids if len(station_ids) <= MAX_LISTED_STATIONS else None


def build_station_filter(station_ids: list[str] | None) -> Column:
    """Build a predicate from the result of :func:`collect_station_ids`; ``None`` matches all rows."""
    return F.lit(True) if station_ids is None else F.col("station").isin(station_ids)


def build_request_filter(requests_df: DataFrame, end_date: date) -> Column:
    """Build a predicate passing every raw row from its station's ``start_date`` through ``end_date``.

    The stations furthest behind are listed explicitly and bucketed by lag, so a station that was
    never loaded does not force a scan of every other station's history.
    """
    earliest_requests = (
        requests_df.select("start_date", "station")
        .orderBy("start_date", "station")
        .take(MAX_LISTED_STATIONS + 1)
    )
    listed = earliest_requests[:MAX_LISTED_STATIONS]
    overflow = earliest_requests[MAX_LISTED_STATIONS:]
    conditions = [raw_date_between(row.start_date, end_date) for row in overflow]
    for _, group in groupby(
        listed,
        key=lambda row: max((end_date - row.start_date).days, 0).bit_length() // 3,
    ):
        start_dates, station_ids = zip(*group)
        conditions.append(
            build_station_filter(list(station_ids))
            & raw_date_between(start_dates[0], end_date)
        )
    return reduce(or_, conditions, F.lit(False))
