"""DataFrame utilities for column selection, unions, ordering and size estimation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MIN_SCAN_SPLIT_BYTES = 4 * 2**20


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase every column name."""
    lowercase_names = [name.lower() for name in df.columns]
    return df if lowercase_names == df.columns else df.toDF(*lowercase_names)


def select_existing_columns(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Select the columns in ``order``, in that order, skipping any that do not exist."""
    existing_cols = set(df.columns)
    return df.select(*(name for name in order if name in existing_cols))


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union all batches by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def sort_observations(
    df: DataFrame, by: Sequence[str] = ("date", "source", "station")
) -> DataFrame:
    """Sort for output, ascending with nulls last.

    End ``by`` with high-cardinality columns: rows with equal sort keys are sorted by a single task.
    """
    return df.orderBy(*(F.asc_nulls_last(name) for name in by))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any in ``df``, ignoring case."""
    existing_cols = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_cols:
        name += "_"
    return name


def with_column_no_inline(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, without inlining an expensive expression into later filters.

    The optimizer would copy the expression into each filter that references it, but it cannot
    inline a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from the input files without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def input_bytes(df: DataFrame) -> int:
    """Return the total input size, which unlike the plan estimate is not inflated by joins."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )


def repartition_if_small(df: DataFrame, *by: str) -> DataFrame:
    """Repartition an input too small to give every core a split, before expensive per-row work.

    Larger inputs are returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(df) >= parallelism * _MIN_SCAN_SPLIT_BYTES:
        return df
    return df.repartition(parallelism, *by)


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    *,
    block: Sequence[str],
    order: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers from 1 within each group, ordered by ``block``, then ``order``.

    Blocks must be of bounded size and have no null keys. Each is numbered independently and offset
    by the row count of the preceding blocks, so no window partition holds more than one block's rows.
    """
    keys = [*by, *block]
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(*block)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        df.groupBy(*keys)
        .count()
        .select(
            *keys,
            F.coalesce(F.sum("count").over(preceding_window), F.lit(0)).alias(
                "_offset"
            ),
        )
    )
    return (
        df.withColumn(
            output_col, F.row_number().over(Window.partitionBy(*keys).orderBy(order))
        )
        .join(offsets_df, keys)
        .withColumn(output_col, F.col(output_col) + F.col("_offset"))
        .drop("_offset")
    )
