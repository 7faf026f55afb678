"""Distributed line numbering for text files of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.operators.joins import join_lookup
from gaugebook.workspace import materialize


def add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Convert a ``spark.read.text`` scan to ``(path, line_no, line)`` rows, numbered from 1.

    For multi-part input, numbering continues across files in path order. Files are read in splits,
    and only the per-split line counts are shuffled to a single partition.
    """
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    # Positions depend on the scan's partitioning, so materialize them to keep both uses consistent.
    lines_df = materialize(
        text_df.select(
            path.alias("path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line"),
        ),
        "lines",
    )
    preceding_window = Window.orderBy("path", "split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    line_offset = (
        F.coalesce(F.sum("lines").over(preceding_window), F.lit(0)) + 1 - F.col("first")
    )
    offsets_df = (
        lines_df.groupBy("path", "split")
        .agg(F.min("position").alias("first"), F.count("*").alias("lines"))
        .select("path", "split", line_offset.alias("shift"))
    )
    return join_lookup(lines_df, offsets_df, ["path", "split"]).select(
        "path", (F.col("position") + F.col("shift")).alias("line_no"), "line"
    )
