"""Monthly meter import, plus jobs that repair incomplete downloads and merge later revisions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.defaults import METER_START
from gaugebook.functions.dates import month_start
from gaugebook.functions.names import dated_name
from gaugebook.jobs.report import RunReport
from gaugebook.operators.dedupe import top_per_key
from gaugebook.operators.frames import union_batches
from gaugebook.operators.joins import join_lookup
from gaugebook.operators.watermarks import file_watermark
from gaugebook.plans.months import get_meter_watermarks, plan_months
from gaugebook.schemas import METER_COLUMNS
from gaugebook.sources.file_tree import FileTree
from gaugebook.sources.meter_files import (
    filter_dated_files,
    parse_meter_lines,
    cast_readings,
    write_lines,
    format_readings,
)
from gaugebook.sources.table import Table
from gaugebook.sources.writes import load_or_bootstrap, upsert
from gaugebook.workspace import materialize, materialize_with_aggregate

_READING_KEY = ["ts", "meter_id"]
_FILE_KEY = ["folder", "file_name"]


def _folders_of(meters: DataFrame) -> DataFrame:
    return meters.select(F.col("meter_id").alias("folder"))


def monthly_import(
    portal: DataFrame,
    meters: DataFrame,
    folders: FileTree,
    as_of: date,
    min_date: date = METER_START,
) -> int:
    """Download each meter's finalized months after its watermark and return the number of files written.

    Progress is tracked only by the file names in each folder. Files are written atomically and in month
    order, so an interrupted run is safe to retry. Months without portal rows produce no file.
    """
    folders.root.create()
    watermarks = get_meter_watermarks(meters, folders.listing(_folders_of(meters)))
    monthly_chunks = plan_months(watermarks, as_of, min_date).select(
        "meter_id", month_start("start_date").alias("month"), "start_date", "file_name"
    )
    plan, earliest_start = materialize_with_aggregate(
        monthly_chunks, "plan", F.min("start_date")
    )
    if earliest_start is None:
        return 0
    recent_rows = portal.filter(
        F.col("ts") >= F.lit(earliest_start).cast("timestamp_ntz")
    )
    planned_rows = join_lookup(
        recent_rows.withColumn("month", month_start("ts")), plan, ["meter_id", "month"]
    )
    pending_rows = planned_rows.filter(F.to_date("ts") >= F.col("start_date"))
    output_rows = pending_rows.withColumns(
        {"folder": F.col("meter_id"), "time": F.col("ts")}
    )
    return write_lines(format_readings(output_rows), folders, order=["time", "seq"])


def _find_missing_readings(
    portal: DataFrame,
    files: DataFrame,
    existing: DataFrame,
    as_of: date,
    min_date: date,
) -> DataFrame:
    """Return the latest portal row for each timestamp missing from a folder, with its target ``file_name``."""
    start, end = (
        F.lit(day).cast("timestamp_ntz") for day in (min_date, as_of.replace(day=1))
    )
    finalized = portal.filter((F.col("ts") >= start) & (F.col("ts") < end)).withColumns(
        {"folder": F.col("meter_id"), "month_start": month_start("ts")}
    )
    expected = join_lookup(finalized, file_watermark(files), ["folder"]).filter(
        F.col("month_start") < F.add_months("mark", 1)
    )
    keys = ["ts", "folder"]
    missing = top_per_key(expected, keys, "seq").join(
        existing.select(*keys).distinct(), keys, "left_anti"
    )
    latest_files = files.groupBy(
        "folder", month_start("file_date").alias("month_start")
    ).agg(F.max("file_name").alias("file_name"))
    file_name = F.coalesce("file_name", dated_name(F.col("month_start")))
    return join_lookup(missing, latest_files, ["folder", "month_start"], "left").select(
        "folder", "month_start", file_name.alias("file_name"), *METER_COLUMNS
    )


def repair_folders(
    portal: DataFrame,
    meters: DataFrame,
    folders: FileTree,
    as_of: date,
    min_date: date = METER_START,
) -> DataFrame:
    """Backfill readings missed by failed, skipped or truncated downloads in already processed months.

    Each missing reading is added to the latest file for its month, after the existing lines, whose
    fields are preserved verbatim. Affected files are replaced atomically, and other files are left
    unchanged. Unparseable lines are saved in a report under the root's ``_reports`` folder.

    Returns one row per repaired month: ``folder``, ``month_start``, ``file_name``, ``rows_added``, and
    the ``rows_after`` and ``kwh_after`` computed by reading the file back.
    """
    report = RunReport.start(f"{folders.root.path}/_reports", as_of)
    dated_files = filter_dated_files(folders.listing(_folders_of(meters)))
    files = materialize(dated_files, "meter-files")
    lines = materialize(
        parse_meter_lines(folders.read_blocks(files), report.path_of("rejected_lines")),
        "meter-lines",
    )
    missing = materialize(
        _find_missing_readings(portal, files, cast_readings(lines), as_of, min_date),
        "lacking",
    )
    repaired_months = report.write(
        "repaired_months",
        missing.groupBy("folder", "month_start", "file_name").agg(
            F.count("*").alias("rows_added")
        ),
    )

    existing_lines = join_lookup(
        lines, repaired_months.select(*_FILE_KEY), _FILE_KEY, "left_semi"
    )
    new_lines = format_readings(missing.withColumn("time", F.col("ts")))
    write_lines(
        union_batches(existing_lines, new_lines), folders, order=["time", "line_no"]
    )

    rewritten_blocks = folders.read_blocks(dated_files.join(repaired_months, _FILE_KEY))
    return (
        cast_readings(
            parse_meter_lines(rewritten_blocks, report.path_of("rejected_afterwards"))
        )
        .groupBy(*repaired_months.columns)
        .agg(F.count("*").alias("rows_after"), F.sum("kwh").alias("kwh_after"))
    )


def get_latest_readings(blocks: DataFrame, quarantine_path: str) -> DataFrame:
    """Deduplicate the monthly files' readings by folder and timestamp, keeping the latest file's last line."""
    readings = cast_readings(
        parse_meter_lines(filter_dated_files(blocks), quarantine_path)
    )
    valid_readings = readings.filter(F.col("ts").isNotNull()).withColumn(
        "meter_id", F.col("folder")
    )
    return top_per_key(valid_readings, _READING_KEY, "file_name", "line_no").select(
        *METER_COLUMNS
    )


def merge_revisions(blocks: DataFrame, portal: DataFrame, table: Table) -> DataFrame:
    """Upsert the portal's latest published values, including withdrawals, into a readings table.

    An empty table is first bootstrapped from the downloaded file ``blocks``, with rejected lines written
    to its ``_reports`` folder. Returns the updated table with each reading's ``old_kwh`` and ``outcome``.
    """
    quarantine_path = RunReport.beside(table, date.today()).path_of("rejected_lines")
    load_or_bootstrap(table, lambda: get_latest_readings(blocks, quarantine_path))
    latest_readings = top_per_key(portal, _READING_KEY, "seq").select(*METER_COLUMNS)
    return upsert(latest_readings, table, remember=["kwh"])
