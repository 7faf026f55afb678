"""Landing zone that stores raw reports unmodified as CSV."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.times import parse_timestamp
from gaugebook.schemas import BIGINT, REPORT_COLUMNS, TEXT, build_schema
from gaugebook.sources.table import Layout, Table

# These options preserve whitespace, quotes, backslashes and line breaks. Empty strings become null.
VERBATIM_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def observation_month() -> Column:
    """Return a raw report's month as ``yyyy-MM``, or ``unknown`` if its timestamp is invalid."""
    is_valid = parse_timestamp(F.col("date")).isNotNull()
    return F.when(is_valid, F.substring("date", 1, 7)).otherwise("unknown")


LANDING_LAYOUT = Layout(
    build_schema(seq=BIGINT, **dict.fromkeys(REPORT_COLUMNS, TEXT)),
    keys=("seq",),
    partition_name="obs_month",
    partition_label=observation_month,
    file_format="csv",
    # Multiline CSV files are not splittable anyway, so gzip does not reduce parallelism.
    options={**VERBATIM_CSV_OPTIONS, "compression": "gzip"},
)


def write_landing(raw_reports: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write raw reports as CSV to a new folder, partitioned by the ``by`` columns.

    Each file holds a contiguous range of one partition's reports in arrival order, so that small
    partitions get a single file and large ones are written by multiple tasks.
    """
    sorted_reports = raw_reports.repartitionByRange(*by, "seq").sortWithinPartitions(
        *by, "seq"
    )
    reports = sorted_reports.select(
        *by, *(name for name in REPORT_COLUMNS if name not in by)
    )
    reports.write.options(**VERBATIM_CSV_OPTIONS).partitionBy(*by).csv(path)


def read_landing(landing_table: Table) -> DataFrame:
    """Read a :data:`LANDING_LAYOUT` table, deriving ``obs_month`` from the partition path."""
    path_suffix = F.substring_index(F.col("_metadata.file_path"), "/obs_month=", -1)
    month = F.substring_index(path_suffix, "/", 1)
    return landing_table.read().select("seq", month.alias("obs_month"), *REPORT_COLUMNS)
