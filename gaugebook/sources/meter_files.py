"""Read and write meter downloads: one folder per meter, one unquoted CSV file per month.

Unquoted fields cannot contain commas or line breaks, so such values are URL-encoded and given
a prefix that tells the reader to decode them: ``A,E`` becomes ``urlencoded:A%2CE``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.measures import format_decimal, parse_decimal
from gaugebook.functions.names import date_from_name
from gaugebook.functions.times import format_timestamp, parse_timestamp
from gaugebook.operators.frames import with_column_no_inline
from gaugebook.schemas import METER_COLUMNS
from gaugebook.sources.csv_files import (
    CsvFormat,
    accepted_lines,
    list_csv_files,
    parse_csv,
    rejected_lines,
)
from gaugebook.sources.file_tree import FileTree

METER_CSV = CsvFormat(METER_COLUMNS, quoted=False)
DATED_FILE_GLOB = "[0-9]" * 8 + ".csv"

_ENCODED_PREFIX = "urlencoded:"


def _encode(text: Column) -> Column:
    needs_encoding = (
        text.contains(",")
        | text.contains("\n")
        | text.contains("\r")
        | text.startswith(_ENCODED_PREFIX)
    )
    return F.when(
        needs_encoding, F.concat(F.lit(_ENCODED_PREFIX), F.url_encode(text))
    ).otherwise(text)


def _decode_field(field: Column) -> Column:
    decoded = F.try_url_decode(F.substr(field, F.lit(len(_ENCODED_PREFIX) + 1)))
    return F.coalesce(F.when(field.startswith(_ENCODED_PREFIX), decoded), field)


def filter_dated_files(files: DataFrame) -> DataFrame:
    """Keep rows whose ``file_name`` is a valid ``yyyyMMdd.csv`` date, and add it as ``file_date``."""
    with_date = with_column_no_inline(
        files, "file_date", date_from_name(F.col("file_name"))
    )
    return with_date.filter(F.col("file_date").isNotNull())


def read_dated_blocks(tree: FileTree) -> DataFrame:
    """Read blocks from the monthly files, skipping other files such as exports or copies."""
    return tree.read_blocks(filter_dated_files(tree.listing()))


def parse_meter_lines(blocks: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse meter file lines into raw string fields, aligned by column name.

    Lines with too many fields are written to the new folder ``quarantine_path`` instead.
    """
    parsed = parse_csv(blocks, METER_CSV)
    rejected_lines(parsed).write.parquet(quarantine_path)
    return accepted_lines(parsed, METER_CSV)


def cast_readings(lines: DataFrame) -> DataFrame:
    """Convert raw string fields to typed readings. Unparseable values become null."""
    parsers = {
        "meter_id": _decode_field,
        "ts": parse_timestamp,
        "kwh": parse_decimal,
        "flag": _decode_field,
    }
    return lines.withColumns(
        {name: parser(F.col(name)) for name, parser in parsers.items()}
    )


def format_readings(readings: DataFrame) -> DataFrame:
    """Format typed readings as string fields. This is the inverse of :func:`cast_readings`."""
    formatters = {
        "meter_id": _encode,
        "ts": format_timestamp,
        "kwh": format_decimal,
        "flag": _encode,
    }
    return readings.withColumns(
        {name: formatter(F.col(name)) for name, formatter in formatters.items()}
    )


def read_readings(tree: FileTree, quarantine_path: str) -> DataFrame:
    """Read all CSV files via :func:`parse_meter_lines` into typed readings, keeping duplicates."""
    lines = parse_meter_lines(tree.read_blocks(list_csv_files(tree)), quarantine_path)
    return cast_readings(lines).select("folder", "file_name", *METER_COLUMNS)


def read_dated_readings(tree: FileTree, quarantine_path: str) -> DataFrame:
    """Like :func:`read_readings`, but read only the monthly files."""
    lines = parse_meter_lines(read_dated_blocks(tree), quarantine_path)
    return cast_readings(lines).select("folder", "file_name", *METER_COLUMNS)


def write_lines(lines: DataFrame, tree: FileTree, order: list[str]) -> int:
    """Write rows to one CSV file per ``folder`` and ``file_name``, and return the file count."""
    line = F.array_join(F.array(*METER_COLUMNS), ",", "")
    # Use CRLF after a trailing CR; with LF alone, the CR would be read as part of the line ending.
    line_ending = F.when(F.col(METER_COLUMNS[-1]).endswith("\r"), "\r\n").otherwise(
        "\n"
    )
    chunks = lines.select(
        "folder", "file_name", *order, F.concat(line, line_ending).alias("content")
    )
    return tree.write(chunks, order=order, header=",".join(METER_COLUMNS) + "\n")
