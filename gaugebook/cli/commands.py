"""Subcommand handlers. Each handler's docstring is also its CLI help text."""

import inspect
from argparse import Namespace
from collections.abc import Callable
from dataclasses import replace
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, StructType

from gaugebook import queries, schemas
from gaugebook.jobs import repair
from gaugebook.jobs.backfill import backfill
from gaugebook.jobs.catalog import bootstrap_catalog, refresh_catalog
from gaugebook.jobs.downloads import Download, Source
from gaugebook.jobs.meter_import import merge_revisions, monthly_import, repair_folders
from gaugebook.jobs.report import RunReport
from gaugebook.jobs.screening import quarantine_archive
from gaugebook.jobs.weather_import import (
    ImportResult,
    first_import,
    incremental_import,
    onboard_stations,
)
from gaugebook.operators.cleaning import BACKFILL_RULES, DAILY_RULES, CleaningRules
from gaugebook.operators.frames import sort_observations
from gaugebook.operators.stations import ALL_STATIONS, Selection, add_stations
from gaugebook.sources.catalog_file import read_station_catalog
from gaugebook.sources.file_tree import FileTree
from gaugebook.sources.landing import LANDING_LAYOUT
from gaugebook.sources.meter_files import read_dated_blocks
from gaugebook.sources.service import HttpService, fetch_page
from gaugebook.sources.table import READING_LAYOUT, STATION_LAYOUT, Table
from gaugebook.sources.writes import append_unique, compact_table
from gaugebook.streaming import meters, observations, outages
from gaugebook.streaming.runtime import Schedule, read_parquet_stream
from gaugebook.workspace import scratch_path

STREAM_JOBS = (
    "complete-days",
    "upserts",
    "watermarks",
    "outages",
    "meter-files",
    "settled-months",
)

_MAX_DISPLAY_ROWS = 50


def get_available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = [import_module(f"{queries.__name__}.{topic}") for topic in queries.TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _read_stations(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.stations is None:
        raise SystemExit("this job needs --stations")
    table = Table(spark, args.stations, STATION_LAYOUT)
    if table.exists():
        return table.read()
    return spark.read.schema(schemas.STATIONS).parquet(args.stations)


def _build_extra_stations(spark: SparkSession, args: Namespace) -> DataFrame:
    rows = [(index, *entry) for index, entry in enumerate(args.extra_station)]
    return spark.createDataFrame(rows, schemas.EXTRA_STATIONS)


def _resolve_catalog_file(spark: SparkSession, args: Namespace) -> str:
    uri = args.catalog_file
    return (
        fetch_page(spark, HttpService(uri), uri)
        if uri.startswith(("http://", "https://"))
        else uri
    )


def _read_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    extra_fields = schemas.build_schema(
        **{name.lower(): schemas.TEXT for name, _ in getattr(args, "measure", ())}
    )
    return spark.read.schema(
        StructType([*schemas.RAW_OBSERVATIONS, *extra_fields])
    ).parquet(args.archive)


def _read_portal(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.METER_INTERVALS).parquet(args.portal)


def _build_download_config(
    spark: SparkSession, args: Namespace, label: str
) -> Download:
    root = args.keep_downloads or scratch_path(spark, "downloads")
    return Download(
        HttpService(args.service_url), f"{root}/{label}", args.parallel_requests
    )


def _resolve_source(spark: SparkSession, args: Namespace, label: str) -> Source:
    download_label = "_".join([label, *(name for name, _ in args.measure)])
    return (
        _read_archive(spark, args)
        if args.archive
        else _build_download_config(spark, args, download_label)
    )


def _build_selection(args: Namespace) -> Selection:
    return (
        Selection(args.name, args.station)
        if args.name or args.station
        else ALL_STATIONS
    )


def _build_cleaning_rules(args: Namespace, base_rules: CleaningRules) -> CleaningRules:
    return replace(
        base_rules,
        round_hours=args.round_hours,
        keep_sign=not args.file_scrub,
        missing=None if args.keep_missing else 0,
        strict=args.strict,
        measures={
            **base_rules.measures,
            **{name: DataType.fromDDL(dtype) for name, dtype in args.measure},
        },
    )


def _show_counts(df: DataFrame, group_col: str) -> None:
    df.groupBy(group_col).count().orderBy(group_col).show()


def _show_import_result(result: ImportResult) -> None:
    result.summary.orderBy("station").show(_MAX_DISPLAY_ROWS, truncate=False)
    print(f"{result.faulty.count()} faulty rows. Full report: {result.report.path}")
    if result.failed is not None and (failure_count := result.failed.count()):
        raise SystemExit(
            f"{failure_count} requests failed; their stations resume there in the next run"
        )


def import_weather(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load each station's missing complete days into the observation table."""
    result = incremental_import(
        _resolve_source(spark, args, str(args.run_date)),
        _read_stations(spark, args),
        Table(spark, args.target),
        args.run_date,
        selection=_build_selection(args),
        rules=_build_cleaning_rules(args, DAILY_RULES),
        earliest=args.earliest,
        compact=not args.no_compact,
    )
    _show_import_result(result)


def import_files(spark: SparkSession, args: Namespace) -> None:
    """Build the station and observation tables from a station list and downloaded files."""
    paths = (_resolve_catalog_file(spark, args), args.downloads, args.target)
    _show_import_result(
        first_import(spark, *paths, args.run_date, _build_extra_stations(spark, args))
    )


def onboard(spark: SparkSession, args: Namespace) -> None:
    """Add newly published stations to the catalog table, and load their history from the service."""
    tables = (Table(spark, args.stations, STATION_LAYOUT), Table(spark, args.target))
    new_stations = onboard_stations(
        args.list_url,
        _build_download_config(spark, args, str(args.run_date)),
        *tables,
        args.run_date,
    )
    new_stations.orderBy("station").show(_MAX_DISPLAY_ROWS, truncate=False)


def backfill_range(spark: SparkSession, args: Namespace) -> None:
    """Backfill a date range into a single cleaned dataset sorted by source."""
    report = RunReport(args.output)
    cleaned = backfill(
        _resolve_source(spark, args, f"{args.first_day}_{args.last_day}"),
        _read_stations(spark, args),
        _build_selection(args),
        args.first_day,
        args.last_day,
        report,
        rules=_build_cleaning_rules(args, BACKFILL_RULES),
        keep_raw=args.keep_raw,
    )
    output = report.write(
        "observations", sort_observations(cleaned, ["source", "date", "station"])
    )
    print(f"{output.count()} observations in {report.path_of('observations')}")


def import_meters(spark: SparkSession, args: Namespace) -> None:
    """Add each meter's missing closed months to its download directory."""
    selected_meters = spark.read.schema(schemas.METERS).parquet(args.meters)
    file_tree = FileTree(spark, args.folders)
    file_count = monthly_import(
        _read_portal(spark, args),
        selected_meters,
        file_tree,
        args.run_date,
        args.earliest,
    )
    print(f"{file_count} monthly files written")


def repair_meters(spark: SparkSession, args: Namespace) -> None:
    """Backfill meter directories with readings missed by failed, skipped or truncated downloads."""
    selected_meters = spark.read.schema(schemas.METERS).parquet(args.meters)
    file_tree = FileTree(spark, args.folders)
    repaired = repair_folders(
        _read_portal(spark, args),
        selected_meters,
        file_tree,
        args.run_date,
        args.earliest,
    )
    repaired.orderBy("folder", "month_start").show(_MAX_DISPLAY_ROWS, truncate=False)


def bootstrap(spark: SparkSession, args: Namespace) -> None:
    """Initialize the station catalog from the published list, unless it is already populated."""
    table = Table(spark, args.target, STATION_LAYOUT)
    catalog = bootstrap_catalog(
        table, _resolve_catalog_file(spark, args), _build_extra_stations(spark, args)
    )
    print(f"{catalog.count()} catalog entries")


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge a new snapshot of the published list into the station catalog."""
    published_stations = read_station_catalog(spark, _resolve_catalog_file(spark, args))
    snapshot = add_stations(published_stations, _build_extra_stations(spark, args))
    changes = refresh_catalog(Table(spark, args.target, STATION_LAYOUT), snapshot)
    _show_counts(changes, "outcome")


def append(spark: SparkSession, args: Namespace) -> None:
    """Append clean observations, such as an existing dataset, to the table, enforcing its unique key."""
    on_conflict = "skip" if args.skip_existing else "error"
    result = append_unique(
        spark.read.parquet(args.rows), Table(spark, args.target), on_conflict
    )
    print(f"{result.rows.count()} rows appended")


def merge_corrections(spark: SparkSession, args: Namespace) -> None:
    """Merge late and corrected reports into the observation table."""
    table = Table(spark, args.target)
    merged = repair.merge_corrections(
        _read_archive(spark, args), _read_stations(spark, args), table
    )
    _show_counts(merged, "outcome")


def merge_meter_revisions(spark: SparkSession, args: Namespace) -> None:
    """Merge the portal's latest values into a meter readings table initialized from the downloads."""
    blocks = read_dated_blocks(FileTree(spark, args.folders))
    table = Table(spark, args.target, READING_LAYOUT)
    _show_counts(merge_revisions(blocks, _read_portal(spark, args), table), "outcome")


def land(spark: SparkSession, args: Namespace) -> None:
    """Write raw reports as CSV partitioned by month, overwriting the affected partitions."""
    result = Table(spark, args.target, LANDING_LAYOUT).replace(
        _read_archive(spark, args)
    )
    print("landed", *result.partitions)


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split raw reports into accepted and rejected records using strict validation."""
    _show_counts(
        quarantine_archive(
            _read_archive(spark, args), _read_stations(spark, args), args.output
        ),
        "reason",
    )


def unify_names(spark: SparkSession, args: Namespace) -> None:
    """Give each renamed station a single name and deduplicate its rows by timestamp."""
    repaired = repair.unify_names(
        Table(spark, args.target), _read_stations(spark, args)
    )
    print(f"{repaired.count()} rows remain")


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the observation table's small files, and list the paths no longer in use."""
    table = Table(spark, args.target)
    compact_table(table)
    print(*table.retired_paths(), sep="\n")


def _start_stream(spark: SparkSession, args: Namespace) -> StreamingQuery:
    schedule = Schedule(args.checkpoint, args.every, args.state_partitions)
    target = args.target
    if args.job == "meter-files":
        return meters.stream_new_files(FileTree(spark, args.inbox), schedule, target)
    if args.job == "settled-months":
        intervals = read_parquet_stream(spark, args.inbox, schemas.METER_INTERVALS)
        return meters.stream_settled_months(intervals, schedule, target)

    raw_reports = read_parquet_stream(spark, args.inbox, schemas.RAW_OBSERVATIONS)
    if args.job == "complete-days":
        return observations.stream_complete_days(raw_reports, schedule, target)
    if args.job == "outages":
        return outages.stream_outages(
            raw_reports, schedule, Table(spark, target, outages.OUTAGE_LAYOUT)
        )
    if args.job == "watermarks":
        table = Table(spark, target, observations.WATERMARK_LAYOUT)
        return observations.stream_watermarks(raw_reports, schedule, table)
    table = Table(spark, target, observations.RANKED_LAYOUT)
    quarantine_table = Table(
        spark, f"{target}/_set_aside", observations.QUARANTINE_LAYOUT
    )
    return observations.stream_upserts(
        raw_reports, schedule, _read_stations(spark, args), table, quarantine_table
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that have arrived since it last ran."""
    _start_stream(spark, args).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined report or trial job without modifying the input data directory."""
    result = get_available_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS)
