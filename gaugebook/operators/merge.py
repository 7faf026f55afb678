"""Match incoming changes against stored rows for upserts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.operators.frames import unique_column_name
from gaugebook.operators.joins import join_lookup

# Takes a stored row and an incoming row with the same key, as structs, and returns whether to update.
UpdateCondition = Callable[[Column, Column], Column]


def if_different(old: Column, new: Column) -> Column:
    """Update the stored row if any field differs, treating two nulls as equal."""
    return old != new


def update_if_higher_rank(*rank_cols: str) -> UpdateCondition:
    """Build a condition that updates only if the change ranks higher on ``rank_cols``, nulls lowest."""

    def get_rank(row: Column) -> Column:
        return F.struct(*(row[name].alias(name) for name in rank_cols))

    return lambda old, new: get_rank(new) > get_rank(old)


def split_by_time_overlap(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], time_col: str | None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a key in ``other_df`` and rows that can skip the join.

    A series is identified by ``keys`` without ``time_col``. A row can only match if its timestamp
    is between the minimum and maximum timestamps of its series in ``other_df``.
    """
    series_keys = [key for key in keys if key != time_col]
    if time_col not in keys or not series_keys:
        return df, df.limit(0)
    min_time_col = unique_column_name(df, "first")
    max_time_col = unique_column_name(df, "last")
    bounds_df = other_df.groupBy(*series_keys).agg(
        F.min(time_col).alias(min_time_col), F.max(time_col).alias(max_time_col)
    )
    joined_df = join_lookup(df, bounds_df, series_keys, "left")
    in_range = (
        F.col(time_col)
        .between(F.col(min_time_col), F.col(max_time_col))
        .eqNullSafe(True)
    )
    return joined_df.filter(in_range).select(*df.columns), joined_df.filter(
        ~in_range
    ).select(*df.columns)


def match_changes(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    update_condition: UpdateCondition,
    *stored_cols: Column,
) -> DataFrame:
    """Left-join changes to stored rows, adding an ``is_replaced`` flag and ``stored_cols``.

    Both are null for a new key. A change appears once per stored row with the same key. Only the
    columns present in ``changes`` are compared.
    """
    value_cols = [name for name in changes.columns if name not in keys]
    # Unlike a struct, separate columns are pruned before the shuffle if ``update_condition`` ignores them.
    old_names = {name: f"_old_{index}" for index, name in enumerate(value_cols)}
    aliased_cols = (F.col(name).alias(old_name) for name, old_name in old_names.items())
    # Force a sort-merge join: time series compress so well that size on disk understates broadcast cost.
    target_df = stored.select(
        *keys, F.lit(True).alias("_is_stored"), *aliased_cols, *stored_cols
    ).hint("merge")
    old = F.struct(
        *(F.col(old_name).alias(name) for name, old_name in old_names.items())
    )
    return (
        changes.join(target_df, list(keys), "left")
        .withColumn(
            "is_replaced",
            F.when(F.col("_is_stored"), update_condition(old, F.struct(*value_cols))),
        )
        .drop("_is_stored", *old_names.values())
    )
