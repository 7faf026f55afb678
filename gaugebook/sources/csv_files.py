"""Parse CSV files whose headers differ from file to file.

Spark's CSV reader maps the fields of all files by position, so reordered columns would silently
swap values. This module resolves columns against each file's own header, in one scan over all files.

The same rules apply to files of any size, in batch and streaming: lines end in LF or CRLF, and a
byte-order mark before the header is ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.text import (
    first_line,
    lines_of,
    split_unquoted_fields,
    quoted_fields,
    strip_trailing_newline,
)
from gaugebook.operators.frames import with_column_no_inline
from gaugebook.sources.file_tree import FileTree

LOCATION_COLUMNS = ("path", "folder", "file_name", "line_no")


def _suffix_duplicate_names(names: Column) -> Column:
    def make_unique(name: Column, index: Column) -> Column:
        occurrence = F.size(
            F.filter(F.slice(names, 1, index + 1), lambda other: other == name)
        )
        keep_name = (occurrence == 1) & ~name.rlike(r"\A\z|#\d+\z")
        return F.when(keep_name, name).otherwise(F.concat_ws("#", name, occurrence))

    return F.transform(names, make_unique)


@dataclass(frozen=True)
class CsvFormat:
    """Parsing options for CSV files with one record per line.

    Attributes:
        columns: the columns to read. Missing columns are null; duplicates use the first occurrence.
        required: columns that must be in the header, or the file is rejected.
        quoted: whether fields may be enclosed in double quotes.
        ignore_case: whether header names are lowercased before matching.
        number_repeats: whether duplicate and empty names get a numeric suffix, e.g. ``name#2``.
    """

    columns: Sequence[str]
    required: Sequence[str] = ()
    quoted: bool = True
    ignore_case: bool = False
    number_repeats: bool = False

    def with_columns(self, columns: Sequence[str]) -> "CsvFormat":
        """Return a copy of this format that reads the given columns."""
        return replace(self, columns=columns)

    def fields(self, line: Column) -> Column:
        """Split a line into fields, or return null if its quoting is malformed."""
        return quoted_fields(line) if self.quoted else split_unquoted_fields(line)

    def names(self, header: Column) -> Column:
        """Parse the column names from the first line of ``header``."""
        line = F.regexp_replace(first_line(header), "\\A\ufeff", "")
        names = self.fields(F.lower(line) if self.ignore_case else line)
        # Bind the names to a lambda variable so the header is not split again for each column.
        return (
            F.transform(F.array(names), _suffix_duplicate_names)[0]
            if self.number_repeats
            else names
        )


def list_csv_files(tree: FileTree) -> DataFrame:
    """List the files in ``tree`` whose names end in ``.csv``."""
    return tree.listing().filter(F.col("file_name").endswith(".csv"))


def files_to_blocks(files: DataFrame) -> DataFrame:
    """Convert rows with a whole file in ``content`` to the :meth:`FileTree.read_blocks` format."""
    return files.withColumns(
        {"header": F.col("content"), "lines_before": F.lit(0).cast("long")}
    )


def split_lines(blocks: DataFrame, csv: CsvFormat) -> DataFrame:
    """Explode blocks into one row per ``line``, with its ``line_no`` and its file's header metadata.

    The metadata holds the header's column count, whether it is valid, and the index of each
    requested column (-1 if missing).
    """
    names = F.col("_names")
    required = F.lit(list(csv.required)).cast("array<string>")
    requested = F.lit(list(csv.columns)).cast("array<string>")
    header_metadata = F.struct(
        F.size(names).alias("width"),
        (F.size(F.array_except(required, names)) == 0).eqNullSafe(True).alias("usable"),
        F.transform(
            requested, lambda name: (F.array_position(names, name) - 1).cast("int")
        ).alias("at"),
    )
    blocks_with_names = with_column_no_inline(
        blocks, "_names", csv.names(F.col("header"))
    ).drop("header")
    return (
        with_column_no_inline(blocks_with_names, "_header", header_metadata)
        .select(
            "*",
            F.posexplode(lines_of(strip_trailing_newline(F.col("content")))).alias(
                "line_no", "line"
            ),
        )
        .withColumn("line_no", F.col("lines_before") + F.col("line_no") + 1)
        .drop("_names", "content", "lines_before")
    )


def parse_fields(lines: DataFrame, csv: CsvFormat) -> DataFrame:
    """Parse non-empty data lines from :func:`split_lines` into fields, with any rejection ``reason``."""
    is_header = F.col("line_no") == 1
    has_valid_header = F.col("_header.usable")
    fields = F.col("_fields")
    filtered = lines.filter(
        F.when(has_valid_header, ~is_header & (F.col("line") != "")).otherwise(
            is_header
        )
    )
    reason = (
        F.when(~has_valid_header, "bad_header")
        .when(fields.isNull(), "broken_quoting")
        .when(F.size(fields) > F.col("_header.width"), "too_wide")
    )
    return with_column_no_inline(
        filtered, "_fields", csv.fields(F.col("line"))
    ).withColumn("reason", reason)


def parse_csv(blocks: DataFrame, csv: CsvFormat) -> DataFrame:
    """Parse a batch or stream of blocks for :func:`accepted_lines` and :func:`rejected_lines`.

    Returns one row per non-empty data line, with the block's other columns, ``line_no``, ``line`` and,
    if the line is rejected, a ``reason``. A file with an invalid header yields only its header line.
    """
    return parse_fields(split_lines(blocks, csv), csv)


def with_field_columns(parsed: DataFrame, csv: CsvFormat) -> DataFrame:
    """Expand parsed fields into string columns. Empty fields and missing trailing fields are null."""
    field_exprs = (
        f"nullif(get(_fields, _header.at[{index}]), '') AS `{name.replace('`', '``')}`"
        for index, name in enumerate(csv.columns)
    )
    return parsed.selectExpr(*parsed.drop("_header", "_fields").columns, *field_exprs)


def accepted_lines(parsed: DataFrame, csv: CsvFormat) -> DataFrame:
    """Return the valid parsed lines with their fields as columns."""
    return with_field_columns(
        parsed.filter(F.col("reason").isNull()).drop("line", "reason"), csv
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines and headers with their source location and rejection reason."""
    return parsed.filter(F.col("reason").isNotNull()).drop("_header", "_fields")
