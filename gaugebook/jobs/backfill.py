"""Fetch and clean observations for a fixed date range, regardless of what is already stored."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.times import parse_timestamp
from gaugebook.jobs.downloads import Download, Source, download_reports
from gaugebook.jobs.report import RunReport
from gaugebook.operators.cleaning import (
    BACKFILL_RULES,
    CleaningRules,
    clean_observations,
    raw_date_between,
)
from gaugebook.operators.frames import lowercase_columns, union_batches
from gaugebook.operators.joins import join_lookup
from gaugebook.operators.pushdown import collect_station_ids, build_station_filter
from gaugebook.operators.stations import Selection, select_stations
from gaugebook.operators.validation import faulty_rows
from gaugebook.sources.landing import write_landing
from gaugebook.sources.service import DownloadError
from gaugebook.workspace import materialize, run_concurrently


def read_archive_range(
    archive: DataFrame, selected_stations: DataFrame, start_date: date, end_date: date
) -> tuple[DataFrame, DataFrame]:
    """Return the selected stations' in-range rows, and their other rows with invalid timestamps.

    The range is matched against the raw timestamp string. Station and date filters are pushed down to
    the scan. Invalid timestamps can occur anywhere, so they are found in a separate scan that reads
    and returns only ``seq``, ``station`` and ``date``.
    """
    station_ids = collect_station_ids(selected_stations)
    raw = lowercase_columns(archive)
    station_rows = raw.filter(build_station_filter(station_ids))
    if station_ids is None:
        station_rows = join_lookup(
            raw, selected_stations, ["station"], "left_semi"
        ).select(*raw.columns)
    in_range = raw_date_between(start_date, end_date)
    has_invalid_ts = (
        ~in_range.eqNullSafe(True) & parse_timestamp(F.col("date")).isNull()
    )
    return station_rows.filter(in_range), station_rows.select(
        "seq", "station", "date"
    ).filter(has_invalid_ts)


def backfill(
    source: Source,
    stations: DataFrame,
    selection: Selection,
    start_date: date,
    end_date: date,
    report: RunReport,
    *,
    rules: CleaningRules = BACKFILL_RULES,
    keep_raw: bool = False,
) -> DataFrame:
    """Return cleaned observations for the selected stations from ``start_date`` to ``end_date``, inclusive.

    Unlike the daily import, this ranks sources numerically, includes the latest day and modifies no table.
    Rows with an invalid timestamp, source or measure are written to the report's ``faulty_rows``. With
    ``keep_raw``, the report also stores the raw rows as CSV under ``raw/<start_date>_<end_date>/station=<id>``.

    Later runs do not fill gaps in a backfill, so any failed request raises :class:`DownloadError`. The report
    lists the failed requests, and a rerun with the same download folder skips months already downloaded.
    """
    selected_stations = (
        select_stations(stations, selection).select("station").distinct()
    )
    if isinstance(source, Download):
        plan = selected_stations.withColumns(
            {"start_date": F.lit(start_date), "end_date": F.lit(end_date)}
        )
        raw, failed = download_reports(source, plan, rules.measures, report)
        if failure_count := failed.count():
            raise DownloadError(
                f"{failure_count} requests failed; see {report.path_of('failed_requests')}"
            )
        rows_to_validate = raw
    else:
        in_range_rows, invalid_ts_rows = read_archive_range(
            source, selected_stations, start_date, end_date
        )
        raw = materialize(in_range_rows, "pulled")
        rows_to_validate = union_batches(raw, invalid_ts_rows)

    write_tasks = [
        lambda: report.write(
            "faulty_rows", faulty_rows(rows_to_validate, stations, rules)
        )
    ]
    if keep_raw:
        raw_folder = report.path_of(f"raw/{start_date}_{end_date}")
        write_tasks.append(lambda: write_landing(raw, raw_folder, by=["station"]))
    run_concurrently(stations.sparkSession, *write_tasks)
    return clean_observations(raw, stations, rules)
