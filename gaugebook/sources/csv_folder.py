"""Read a folder of CSV files into one DataFrame of strings, inferring columns from the headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.text import ends_multiline_record, starts_multiline_record
from gaugebook.operators.frames import add_row_numbers
from gaugebook.operators.joins import join_lookup
from gaugebook.sources.csv_files import (
    LOCATION_COLUMNS,
    CsvFormat,
    accepted_lines,
    parse_fields,
    list_csv_files,
    rejected_lines,
    split_lines,
)
from gaugebook.sources.file_tree import FileTree
from gaugebook.workspace import materialize_with_aggregate

_LINES_PER_BLOCK_BITS = 18


def _find_multiline_records(unbalanced_lines: DataFrame) -> DataFrame:
    """Return ``(path, line_no, first_line)`` for each line of a record with quoted line breaks.

    A multiline record runs from a line that opens a quoted field to the file's next line with
    unbalanced quotes, provided that line closes a field. Ambiguous lines are resolved by their
    position among the unbalanced lines: odd positions open a field and even positions close one.
    """
    with_block = unbalanced_lines.withColumn(
        "block", F.shiftright("line_no", _LINES_PER_BLOCK_BITS)
    )
    numbered = add_row_numbers(
        with_block, "turn", by=["path"], block=["block"], order="line_no"
    )
    opens_quote = F.col("opens")
    closes_quote = F.col("closes")
    is_odd = F.col("turn") % 2 == 1
    starts = numbered.filter(opens_quote & (~closes_quote | is_odd)).selectExpr(
        "path", "turn", "line_no AS first_line"
    )
    ends = numbered.filter(closes_quote & (~opens_quote | ~is_odd)).selectExpr(
        "path", "turn - 1 AS turn", "line_no"
    )
    return starts.join(ends, ["path", "turn"]).select(
        "path",
        F.explode(F.sequence("first_line", "line_no")).alias("line_no"),
        "first_line",
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record into a single row."""
    line = F.col("line")
    quote_flags = lines.select(
        "path",
        "line_no",
        starts_multiline_record(line).alias("opens"),
        ends_multiline_record(line).alias("closes"),
    )
    unbalanced_lines, count = materialize_with_aggregate(
        quote_flags.filter("opens OR closes"), "unbalanced", F.count("*")
    )
    if not count:
        return lines
    tagged_lines = join_lookup(
        lines, _find_multiline_records(unbalanced_lines), ["path", "line_no"], "left"
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
    )
    merged_records = (
        tagged_lines.filter(F.col("first_line").isNotNull())
        .groupBy("first_line", *lines.drop("line_no", "line").columns)
        .agg(record_text.alias("line"))
        .withColumnRenamed("first_line", "line_no")
    )
    return (
        tagged_lines.filter(F.col("first_line").isNull())
        .drop("first_line")
        .unionByName(merged_records)
    )


def read_csv_folder(tree: FileTree, quarantine_path: str | None = None) -> DataFrame:
    """Read all CSV files in a tree as strings, using the union of their header columns.

    Column names are lowercased because Spark resolves them case-insensitively. Duplicate names in
    a header become ``name#2`` and so on, and unnamed columns are numbered from ``#1``.
    Quoted fields may contain line breaks, which are normalized to LF.

    Malformed lines are written to the new folder ``quarantine_path``, or raise ``ValueError`` if
    no path is given.
    """
    blocks = tree.read_blocks(list_csv_files(tree))
    base_format = CsvFormat((), ignore_case=True, number_repeats=True)
    column_positions = (
        blocks.select("header")
        .distinct()
        .select(F.posexplode(base_format.names(F.col("header"))).alias("index", "name"))
        .groupBy("name")
        .agg(F.avg("index").alias("index"))
        .collect()
    )
    csv_format = base_format.with_columns(
        [name for _, name in sorted((index, name) for name, index in column_positions)]
    )
    parsed = parse_fields(
        _merge_multiline_records(split_lines(blocks, csv_format)), csv_format
    )
    if quarantine_path:
        rejected_lines(parsed).write.parquet(quarantine_path)
    elif rejected := rejected_lines(parsed).first():
        raise ValueError(
            f"{rejected.reason} in line {rejected.line_no} of {rejected.path}"
        )
    return accepted_lines(parsed.drop(*LOCATION_COLUMNS), csv_format)
