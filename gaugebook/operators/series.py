"""Order-dependent operators for keyed time series.

A window partitioned only by station would put all of its rows into one task. These operators also
partition by time bucket, and compare only the first and last row of each across buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugebook.functions.dates import month_range


def _continues_run(window: WindowSpec, max_gap: int, same: Sequence[str]) -> Column:
    is_continuation = F.col("run_start") - F.lag("run_end").over(window) <= max_gap
    for name in same:
        is_continuation &= F.col(name) == F.lag(name).over(window)
    return is_continuation


def _assign_run_ids(
    segments_df: DataFrame, window: WindowSpec, is_continuation: Column
) -> DataFrame:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged_df = segments_df.withColumn("_opens_run", ~is_continuation.eqNullSafe(True))
    return flagged_df.withColumn(
        "_run", F.count_if("_opens_run").over(cumulative_window)
    )


def find_runs(
    df: DataFrame,
    key: str,
    position: Column,
    *,
    max_gap: int,
    bucket_size: int,
    same: Sequence[str] = (),
    totals: Sequence[Column] = (),
    min_length: int = 0,
) -> DataFrame:
    """Find maximal runs of consecutive rows per key (gaps and islands).

    Returns one row per run, with ``run_start`` and ``run_end``.

    Args:
        position: an integer expression that orders rows and is unique within each key.
        max_gap: the maximum difference between consecutive positions in a run.
        bucket_size: the number of positions per key in each window partition.
        same: columns that must stay constant throughout a run.
        totals: aggregates over a run. They are reapplied to partial results when segments are merged,
            so each must be aliased to its input column, as in ``sum("n").alias("n")``.
        min_length: the minimum ``run_end - run_start`` of a returned run.
    """
    meets_min_length = F.col("run_end") - F.col("run_start") >= min_length
    bounds = [F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end")]

    bucket_window = Window.partitionBy("_bucket", key).orderBy("run_start")
    bucketed_df = df.withColumns(
        {
            "run_start": position,
            "run_end": position,
            "_bucket": F.floor(position / bucket_size),
        }
    ).withColumn("_last", F.lead("run_start").over(bucket_window).isNull())
    segments_df = (
        _assign_run_ids(
            bucketed_df, bucket_window, _continues_run(bucket_window, max_gap, same)
        )
        .groupBy("_bucket", key, "_run", *same)
        .agg(*bounds, *totals, F.bool_or("_last").alias("_last"))
        .withColumn("_first", F.col("_run") == 1)
    )

    # Move boundary segments to the null bucket for merging; interior segments are already complete.
    is_boundary = F.col("_first") | F.col("_last")
    rebucketed_df = segments_df.filter(is_boundary | meets_min_length).withColumn(
        "_bucket", F.when(~is_boundary, F.col("_bucket"))
    )
    return (
        _assign_run_ids(
            rebucketed_df,
            bucket_window,
            F.col("_first") & _continues_run(bucket_window, max_gap, same),
        )
        .groupBy("_bucket", key, "_run", *same)
        .agg(*bounds, *totals)
        .filter(meets_min_length)
        .drop("_bucket", "_run")
    )


def with_next_row(
    df: DataFrame, key: str, position_col: str, bucket_size: int
) -> DataFrame:
    """Add ``next``, the following row of the same key as a struct, or null for its last row."""
    row_struct = F.struct(
        position_col, *(name for name in df.columns if name not in (key, position_col))
    )
    bucket_window = Window.partitionBy("_bucket", key).orderBy(position_col)
    next_row = F.lead(row_struct).over(bucket_window)
    is_interior = F.col("_previous").isNotNull() & F.col("next").isNotNull()
    return (
        df.withColumn("_bucket", F.floor(F.col(position_col) / bucket_size))
        .withColumns(
            {"_previous": F.lag(position_col).over(bucket_window), "next": next_row}
        )
        # Move each bucket's first and last rows to the null bucket to link rows across buckets.
        .withColumn("_bucket", F.when(is_interior, F.col("_bucket")))
        .select(*df.columns, F.coalesce("next", next_row).alias("next"))
    )


def repeat_rows(
    df: DataFrame, num_copies: Column, index_col: str, chunk: int = 4_096
) -> DataFrame:
    """Repeat each row ``num_copies`` times (at least 1), with a zero-based index in ``index_col``.

    Copies are generated in chunks to avoid building a single array of ``num_copies`` elements.
    """
    chunk_start = F.col("_chunk_start")
    chunks_df = df.withColumn(
        "_chunk_start", F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(chunk)))
    )
    indices = F.sequence(chunk_start, F.least(chunk_start + chunk, num_copies) - 1)
    return chunks_df.withColumn(index_col, F.explode(indices)).drop("_chunk_start")


def fill_missing_months(monthly_df: DataFrame, key: str) -> DataFrame:
    """Add a row of nulls for each month missing between a key's first and last ``month_start``."""
    month = F.col("month_start")
    next_month = F.lead(month).over(Window.partitionBy(key).orderBy(month))
    value_cols = [
        name for name in monthly_df.columns if name not in (key, "month_start")
    ]
    return (
        monthly_df.withColumn(
            "_through", F.coalesce(F.add_months(next_month, -1), month)
        )
        .withColumn("_month", F.explode(month_range(month, F.col("_through"))))
        .select(
            key,
            F.col("_month").alias("month_start"),
            *(
                F.when(F.col("_month") == month, F.col(name)).alias(name)
                for name in value_cols
            ),
        )
    )
