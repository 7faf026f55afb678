"""Daily weather import: incrementally load each station's new, complete days."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.defaults import WEATHER_START
from gaugebook.functions.times import parse_timestamp
from gaugebook.jobs.catalog import bootstrap_catalog, find_new_entries
from gaugebook.jobs.downloads import (
    Download,
    Source,
    download_reports,
    get_earliest_failures,
)
from gaugebook.jobs.report import RunReport
from gaugebook.jobs.screening import ScreeningCheckpoint
from gaugebook.operators.cleaning import (
    DAILY_RULES,
    CleaningRules,
    select_best_reports,
    filter_valid_reports,
)
from gaugebook.operators.frames import lowercase_columns, union_batches
from gaugebook.operators.joins import join_lookup
from gaugebook.operators.pushdown import build_request_filter
from gaugebook.operators.stations import ALL_STATIONS, Selection, add_stations
from gaugebook.operators.validation import faulty_rows
from gaugebook.operators.watermarks import summarize_load
from gaugebook.plans.requests import (
    split_into_monthly_chunks,
    plan_from_table,
    plan_requests,
)
from gaugebook.schemas import observation_schema
from gaugebook.sources.catalog_file import read_station_catalog
from gaugebook.sources.file_tree import FileTree
from gaugebook.sources.observation_files import read_observations
from gaugebook.sources.service import fetch_page
from gaugebook.sources.table import STATION_LAYOUT, Load, Table
from gaugebook.sources.writes import append_unique, merge_small_loads
from gaugebook.workspace import in_background, materialize, run_concurrently


@dataclass(frozen=True)
class ImportResult:
    """The plan, loaded rows and reports of an import run. ``failed`` is only set for download sources."""

    plan: DataFrame
    loaded: DataFrame
    summary: DataFrame
    faulty: DataFrame
    failed: DataFrame | None
    report: RunReport


def _in_range(day: Column) -> Column:
    return day.between(F.col("start_date"), F.col("end_date"))


def _get_completed_ranges(days: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each station's range from its ``first_day`` with reports up to, but excluding, its last."""
    return (
        days.join(plan.filter("selected"), "station")
        .filter(_in_range(F.col("day")))
        .groupBy("station", "station_name", "start_date")
        .agg(
            F.min("day").alias("first_day"),
            F.date_sub(F.max("day"), 1).alias("end_date"),
        )
        .filter(F.col("first_day") <= F.col("end_date"))
    )


def _build_observations(
    reports: DataFrame, ranges: DataFrame, rules: CleaningRules
) -> DataFrame:
    return select_best_reports(
        join_lookup(reports, ranges, ["station"]).filter(_in_range(F.to_date("date"))),
        rules,
    )


def _get_rows_to_validate(
    requested: DataFrame, ranges: DataFrame, new_rows: DataFrame, plan: DataFrame
) -> DataFrame:
    """Return raw rows for the days being loaded, plus new rows with an unknown station or invalid timestamp."""
    day = F.to_date(parse_timestamp(F.col("date")))
    in_range_rows = join_lookup(requested, ranges, ["station"]).filter(_in_range(day))
    rows_with_plan = join_lookup(
        new_rows, plan.select("station", "selected"), ["station"], "left"
    )
    invalid_key_rows = rows_with_plan.filter(
        F.col("selected").isNull() | (F.col("selected") & day.isNull())
    )
    return in_range_rows.select(*requested.columns).union(
        invalid_key_rows.select(*requested.columns)
    )


def incremental_import(
    source: Source,
    stations: DataFrame,
    table: Table,
    as_of: date,
    *,
    selection: Selection = ALL_STATIONS,
    rules: CleaningRules = DAILY_RULES,
    earliest: date = WEATHER_START,
    compact: bool = False,
    report: RunReport | None = None,
) -> ImportResult:
    """Append the selected stations' missing days, through the run date, to the table.

    Each station resumes on the day after its watermark, and its latest day with reports is excluded as
    potentially incomplete. Rows are committed atomically with unique keys, so the import is idempotent
    and safe to retry after an interruption. Run reports are written before the commit, so every
    committed load has them.

    A run reads the days being loaded and any rows added to the archive since the previous run. Malformed
    measures are reported when their day is loaded; rows without a valid key are reported when first seen.

    Args:
        source: An archive of raw reports, or a download configuration. When downloading, a failed month
            ends that station's load for this run and is retried on the next run.
        rules: Cleaning rules whose measures are requested, read and stored. Missing measure columns are
            added to the table.
        compact: Whether to compact small files after the load.
        report: Where to write ``summary`` and ``faulty_rows``. Defaults to the table's ``_reports`` folder.
    """
    report = report or RunReport.beside(table, as_of)
    table.add_columns(observation_schema(rules.measures))
    plan = plan_from_table(stations, table, as_of, selection, earliest)
    # Timestamps just before midnight can round up into the first day of the range.
    lookback_days = int(rules.round_hours)
    requests = plan.filter("selected").withColumn(
        "start_date", F.date_sub("start_date", lookback_days)
    )
    if isinstance(source, Download):
        raw, failed = download_reports(source, requests, rules.measures, report)
    else:
        raw, failed = lowercase_columns(source), None

    # Scan three narrow columns to find the available days, then read only those days in full.
    valid_reports = filter_valid_reports(
        raw.filter(build_request_filter(requests, as_of)), rules
    )
    days = valid_reports.select("station", F.to_date("date").alias("day")).distinct()
    completed_ranges = materialize(_get_completed_ranges(days, plan), "finished")
    scan_ranges = completed_ranges.withColumn(
        "start_date", F.date_sub("first_day", lookback_days)
    )
    requested = raw.filter(build_request_filter(scan_ranges, as_of))
    null_measures = {
        name: F.lit(None)
        for name in table.layout.schema.names
        if name not in rules.columns
    }
    checkpoint = ScreeningCheckpoint(table)
    report_dfs = {}

    def write_invalid_rows() -> DataFrame:
        rows_to_validate = _get_rows_to_validate(
            requested, completed_ranges, checkpoint.unscreened(raw), plan
        )
        return report.write(
            "faulty_rows", faulty_rows(rows_to_validate, stations, rules)
        )

    with in_background(table.spark, write_invalid_rows) as invalid_rows_future:

        def write_reports(load: Load) -> None:
            summary = summarize_load(load.rows).withColumn("run_date", F.lit(as_of))
            report_dfs.update(
                summary=report.write("summary", summary),
                faulty=invalid_rows_future.result(),
            )

        rows = _build_observations(
            filter_valid_reports(requested, rules), completed_ranges, rules
        ).withColumns(null_measures)
        load = append_unique(rows, table, before_commit=write_reports)
    checkpoint.advance()
    if compact:
        merge_small_loads(table)
    return ImportResult(plan, load.rows, failed=failed, report=report, **report_dfs)


def first_import(
    spark: SparkSession,
    catalog_file: str,
    download_folder: str,
    target: str,
    as_of: date,
    *extra_stations: DataFrame,
) -> ImportResult:
    """Bootstrap the ``stations`` and ``observations`` tables under ``target`` from existing files."""
    table = Table(spark, f"{target}/observations")
    catalog = Table(spark, f"{target}/stations", STATION_LAYOUT)
    report = RunReport.beside(table, as_of)
    downloads = FileTree(spark, download_folder)
    stations, raw = run_concurrently(
        spark,
        lambda: bootstrap_catalog(catalog, catalog_file, *extra_stations),
        lambda: read_observations(downloads, report.path_of("rejected_lines")),
    )
    return incremental_import(raw, stations, table, as_of, report=report)


def onboard_stations(
    list_url: str, source: Download, catalog: Table, table: Table, as_of: date
) -> DataFrame:
    """Fetch the published station list, load the history of new stations, and add them to the catalog.

    Raises before anything is written if the list request fails or the response is not a station list.
    The catalog is updated last, so a retry after an interruption finds the same new stations and resumes.

    Returns one row per new station with its number of ``requests``, its ``failed_from`` date, if any,
    and the count and date range of the rows added.
    """
    spark = table.spark
    snapshot = add_stations(
        read_station_catalog(spark, fetch_page(spark, source.service, list_url))
    )
    new_stations = materialize(
        find_new_entries(snapshot, catalog.ensure().read()), "new-stations"
    )
    result = incremental_import(source, new_stations, table, as_of)
    catalog.append(new_stations)
    request_counts = (
        split_into_monthly_chunks(result.plan)
        .groupBy("station")
        .agg(F.count("*").alias("requests"))
    )
    return (
        result.plan.join(request_counts, "station", "left")
        .join(get_earliest_failures(result.failed), "station", "left")
        .join(result.summary.drop("station_name"), "station", "left")
        .select(
            "station",
            "station_name",
            "requests",
            "failed_from",
            "rows_added",
            "min_date",
            "max_date",
        )
        .fillna(0, ["requests", "rows_added"])
    )


def replay_imports(
    archive: DataFrame, stations: DataFrame, table: Table, run_dates: Iterable[date]
) -> DataFrame:
    """Replay past imports in date order, each using only the reports received by the end of its run date.

    Returns one row per run and station with added rows, including the ``start_date`` of its range.
    """
    raw = lowercase_columns(archive)
    arrival_date = F.to_date("received_at")
    by_day = filter_valid_reports(raw).groupBy(
        "station", F.to_date("date").alias("day")
    )
    days = materialize(by_day.agg(F.min(arrival_date).alias("arrival")), "days")
    summaries = []
    for run_date in sorted(run_dates):
        plan = plan_requests(stations, table.ensure().read(), run_date)
        completed_ranges = materialize(
            _get_completed_ranges(
                days.filter(F.col("arrival") <= F.lit(run_date)), plan
            ),
            "finished",
        )
        scan_ranges = completed_ranges.withColumn("start_date", F.col("first_day"))
        received = filter_valid_reports(
            raw.filter(
                build_request_filter(scan_ranges, run_date)
                & (arrival_date <= F.lit(run_date))
            )
        )
        load = table.append(
            _build_observations(received, completed_ranges, DAILY_RULES)
        )
        summaries.append(
            summarize_load(load.rows)
            .join(completed_ranges.select("station", "start_date"), "station")
            .withColumn("run_date", F.lit(run_date))
        )
    return union_batches(*summaries).select(
        "run_date", "station", "start_date", "rows_added", "min_date", "max_date"
    )
