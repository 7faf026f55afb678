"""Read and write observation files in the weather service's CSV format."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.text import CSV_FIELD, CSV_LINE
from gaugebook.functions.times import parse_timestamp
from gaugebook.operators.frames import (
    with_column_no_inline,
    add_row_numbers,
    union_batches,
)
from gaugebook.schemas import MEASURES, report_columns
from gaugebook.sources.csv_files import (
    LOCATION_COLUMNS,
    CsvFormat,
    list_csv_files,
    parse_csv,
    with_field_columns,
)
from gaugebook.sources.file_tree import FileTree
from gaugebook.workspace import materialize

_REQUIRED = ("station", "date")
_LINES_PER_BLOCK_BITS = 18


def get_header_error(body: bytes) -> str | None:
    """Return why this module's readers would reject the body's header, or ``None`` if it is valid."""
    if not body:
        return "empty_file"
    header = (
        re.split(rb"\r?\n", body, maxsplit=1)[0].decode("utf-8-sig", "replace").lower()
    )
    fields = (
        re.findall(f"({CSV_FIELD}),", f"{header},")
        if re.fullmatch(CSV_LINE, header)
        else []
    )
    return (
        None
        if all(name in fields or f'"{name}"' in fields for name in _REQUIRED)
        else "bad_header"
    )


def _parse_files(
    downloads: FileTree, files: DataFrame, measures: Iterable[str]
) -> DataFrame:
    csv_format = CsvFormat(
        report_columns(measures), required=_REQUIRED, ignore_case=True
    )
    return with_field_columns(
        parse_csv(downloads.read_blocks(files), csv_format), csv_format
    )


def _quarantine_invalid_reports(
    lines: DataFrame, files: DataFrame, quarantine_path: str
) -> DataFrame:
    """Quarantine empty files and lines with a rejection ``reason``, and return the valid rows."""
    is_rejected = F.col("reason").isNotNull()
    lines = materialize(
        lines.withColumn("line", F.when(is_rejected, F.col("line"))), "parsed-downloads"
    )
    rejected = lines.filter(is_rejected).select(*LOCATION_COLUMNS, "line", "reason")
    empty_files = files.filter(F.col("size") == 0).selectExpr(
        "path", "folder", "file_name", "'empty_file' AS reason"
    )
    union_batches(rejected, empty_files).write.parquet(quarantine_path)
    digits = F.regexp_extract("file_name", r"\A(-?\d+)\.csv\z", 1)
    file_no = F.nullif(digits, F.lit("")).try_cast("long").alias("file_no")
    return lines.filter(~is_rejected).select(
        F.struct(file_no, "path", "line_no").alias("seq"),
        F.col("path").alias("file_id"),
        *lines.drop(*rejected.columns).columns,
    )


def read_observations(
    downloads: FileTree, quarantine_path: str, measures: Iterable[str] = MEASURES
) -> DataFrame:
    """Read downloaded CSV files as raw reports of the given measures, with all values as strings.

    Rejected lines, empty files and files that are not observation CSVs are recorded with a reason
    in the new folder ``quarantine_path``. ``seq`` orders reports by file and line. Files with
    numeric names sort by that number (``file_no``), and other files sort by path.
    """
    files = materialize(list_csv_files(downloads), "downloads")
    return _quarantine_invalid_reports(
        _parse_files(downloads, files, measures), files, quarantine_path
    )


def read_response_files(
    downloads: FileTree,
    response_files: DataFrame,
    quarantine_path: str,
    measures: Iterable[str] = MEASURES,
) -> DataFrame:
    """Read the listed files like :func:`read_observations`, validating each against its request.

    ``folder`` is the requested station, and ``start_date`` to ``end_date`` is the inclusive date range.
    Lines with a different station, an out-of-range date or an invalid timestamp are also quarantined.
    """
    day = F.col("_day")
    rejection_reason = (
        F.when(~F.col("station").eqNullSafe(F.col("folder")), "other_station")
        .when(day.isNull(), "bad_time")
        .when(~day.between(F.col("start_date"), F.col("end_date")), "other_day")
    )
    lines = with_column_no_inline(
        _parse_files(downloads, response_files, measures),
        "_day",
        F.to_date(parse_timestamp(F.col("date"))),
    )
    validated = lines.withColumn("reason", F.coalesce("reason", rejection_reason)).drop(
        "_day", "start_date", "end_date"
    )
    return _quarantine_invalid_reports(validated, response_files, quarantine_path)


def add_record_numbers(reports: DataFrame) -> DataFrame:
    """Add ``record_no``, a 1-based row number within each file, in line order."""
    line_no = F.col("seq.line_no")
    with_block = reports.withColumns(
        {"_line_no": line_no, "_block": F.shiftright(line_no, _LINES_PER_BLOCK_BITS)}
    )
    numbered = add_row_numbers(
        with_block, "record_no", by=["file_id"], block=["_block"], order="_line_no"
    )
    return numbered.select(*reports.columns, "record_no")


def export_responses(responses: DataFrame, downloads: FileTree) -> int:
    """Write successful recorded responses to ``<response_id>.csv`` files, with 100 IDs per folder."""
    return downloads.write(
        responses.filter(F.col("status") == 200).select(
            F.expr("CAST(response_id div 100 AS string)").alias("folder"),
            F.format_string("%d.csv", "response_id").alias("file_name"),
            F.col("body").alias("content"),
        )
    )
