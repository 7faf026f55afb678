"""Read and write the station catalog: a text file with a preamble, a header and ragged rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.defaults import CATALOG_PREAMBLE_LINES
from gaugebook.operators.stations import drop_unnamed, parse_entries
from gaugebook.sources.text_lines import add_line_numbers

CATALOG_HEADER = ["AWSMSC", "WBAN", "NAME"]


def split_catalog(
    lines: DataFrame, skip_lines: int = CATALOG_PREAMBLE_LINES
) -> tuple[list[str], DataFrame]:
    """Split ``(line_no, line)`` catalog rows into header column names and parsed entries."""
    head_rows = lines.orderBy("line_no").take(skip_lines + 1)
    if len(head_rows) <= skip_lines:
        return [], parse_entries(lines.filter(F.lit(False)))
    body = lines.filter(F.col("line_no") > head_rows[-1]["line_no"])
    return head_rows[-1]["line"].split(), drop_unnamed(parse_entries(body))


def read_station_catalog(
    spark: SparkSession, path: str, skip_lines: int = CATALOG_PREAMBLE_LINES
) -> DataFrame:
    """Read a UTF-8 station catalog from a single file or a directory of ordered part files.

    Raises ``ValueError`` on an unexpected header, e.g. if an error page was saved as the catalog.
    """
    header, entries = split_catalog(add_line_numbers(spark.read.text(path)), skip_lines)
    if header != CATALOG_HEADER:
        raise ValueError(
            f"line {skip_lines + 1} of {path} names {header}, not {CATALOG_HEADER}"
        )
    return entries


def export_catalog(lines: DataFrame, path: str) -> None:
    """Write ``(line_no, line)`` rows as text, in ordered part files if the catalog is large."""
    lines.orderBy("line_no").select("line").write.text(path)
