"""Deduplicate rows by key and priority."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.operators.frames import with_column_no_inline

# The timestamp comes first because Spark sorts on a binary prefix of the first key before the rest.
REPORT_KEY = ("date", "station")


def top_per_key(
    df: DataFrame, keys: Sequence[str], *order_cols: Column | str
) -> DataFrame:
    """Keep the first row per key, ordered by ``order_cols`` descending with nulls last.

    Spark drops lower-ranked rows within each task before the shuffle, so duplicate keys are cheap.
    """
    rank_window = Window.partitionBy(*keys).orderBy(
        *(F.desc_nulls_last(col) for col in order_cols)
    )
    ranked_df = df.withColumn("_rank", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("_rank") == 1).drop("_rank")


def parse_source_number(source: Column) -> Column:
    """Parse a feed code of one to nine digits as a long; return null for any other code."""
    return F.when(source.rlike(r"\A\d{1,9}\z"), source.try_cast("long"))


def dedupe_text_priority(
    reports_df: DataFrame,
    keys: Sequence[str] = REPORT_KEY,
    priority_col: str = "source",
) -> DataFrame:
    """Keep one report per key by highest string priority ("7" > "10"), then highest ``seq``."""
    return top_per_key(reports_df, keys, priority_col, "seq")


def dedupe_numeric_priority(
    reports_df: DataFrame,
    keys: Sequence[str] = REPORT_KEY,
    priority_col: str = "source",
    on_error: Literal["drop", "error"] = "drop",
) -> DataFrame:
    """Keep one report per key by highest numeric priority (10 > 7), then highest ``seq``.

    The priority column is cast to a number. Reports without a numeric priority are dropped or fail
    the query, depending on ``on_error``.
    """
    priority = parse_source_number(F.col(priority_col))
    if on_error == "error":
        error_message = F.format_string(
            f"{priority_col} is not a number: %s", priority_col
        )
        priority = F.coalesce(priority, F.raise_error(error_message))
    valid_df = with_column_no_inline(reports_df, priority_col, priority).filter(
        F.col(priority_col).isNotNull()
    )
    return top_per_key(valid_df, keys, priority_col, "seq")
