"""Skew-resistant joins for data where one station or meter has a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from gaugebook.functions.times import DAY, clock_seconds
from gaugebook.operators.frames import (
    estimated_bytes,
    unique_column_name,
    union_batches,
)
from gaugebook.workspace import materialize, materialize_with_aggregate

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SLICE = 500_000

# A lookup read from files this small fits the broadcast limit even if it expands 100x in memory.
_SMALL_LOOKUP_BYTES = BROADCAST_BYTES // 100

# Caps the broadcast list of hot keys. Further keys are joined unsalted, with the same results.
_MAX_HOT_KEYS = 20_000


def _is_small_lookup(lookup_df: DataFrame) -> bool:
    # The optimizer's estimate does not count the rows that a generator adds.
    has_generator = (
        "Generate " in lookup_df._jdf.queryExecution().optimizedPlan().toString()
    )
    return not has_generator and estimated_bytes(lookup_df) <= _SMALL_LOOKUP_BYTES


def _materialize_with_size(lookup_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized lookup and its estimated uncompressed size.

    The estimate counts 8 bytes per field, plus the length of variable-length values.
    """
    variable_length_types = (
        StringType,
        BinaryType,
        ArrayType,
        MapType,
        StructType,
        VariantType,
    )
    string_cols = [
        F.col(c.name).cast("string")
        for c in lookup_df.schema
        if isinstance(c.dataType, variable_length_types)
    ]
    row_bytes = 8 * (len(lookup_df.columns) + 1) + F.octet_length(
        F.concat_ws("", *string_cols)
    )
    return materialize_with_aggregate(
        lookup_df, "lookup", F.coalesce(F.sum(row_bytes), F.lit(0))
    )


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per join key, as an inner, left, semi or anti join.

    Unless it comes from tiny files, the lookup is materialized to measure its size. It is broadcast
    if it fits within :data:`BROADCAST_BYTES`. If it is larger, or the session disables broadcasts,
    the join is salted. Either way the result is not partitioned by key alone, so downstream stages
    do not inherit a skewed partition.
    """
    can_broadcast = (
        rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    if not _is_small_lookup(lookup_df):
        lookup_df, size_bytes = _materialize_with_size(lookup_df)
        can_broadcast &= size_bytes <= BROADCAST_BYTES
    if can_broadcast:
        return rows.join(F.broadcast(lookup_df), list(on), how)
    return salted_join(rows, lookup_df, on, how)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their lookup row for each salt value.

    Costs one extra counting pass over the join keys. The salt derives from the input partition id,
    which spreads even identical rows and, unlike a random number, is stable across task retries.
    """
    join_keys = list(on)
    hot_key_col, salt_count_col, salt_col = (
        unique_column_name(rows, base_name)
        for base_name in ("hot_key", "slices", "salt")
    )
    hot_keys_df = materialize(
        rows.groupBy(*join_keys)
        .agg(F.ceil(F.count("*") / rows_per_slice).alias(salt_count_col))
        .filter(F.col(salt_count_col) > 1)
        .orderBy(F.desc(salt_count_col))
        .limit(_MAX_HOT_KEYS)
        .select(F.struct(*join_keys).alias(hot_key_col), salt_count_col),
        "hot-keys",
    )

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        # Struct equality treats null fields as equal, so a hot null key is salted too.
        joined_df = df.join(
            F.broadcast(hot_keys_df), F.struct(*join_keys) == F.col(hot_key_col), "left"
        )
        return joined_df.withColumn(salt_col, salt_expr).drop(
            hot_key_col, salt_count_col
        )

    salt_count = F.coalesce(salt_count_col, F.lit(1))
    left_df = add_salt(rows, F.pmod(F.xxhash64(F.spark_partition_id()), salt_count))
    right_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), salt_count - 1)))
    return left_df.join(right_df.hint("merge"), [*join_keys, salt_col], how).drop(
        salt_col
    )


def asof_join(
    rows: DataFrame,
    history_df: DataFrame,
    *,
    key: str,
    time: str,
    history_time: str,
    tolerance_seconds: int,
    tie_break: str,
) -> DataFrame:
    """Join each row to the latest history row with the same key at or before its timestamp.

    History older than the tolerance is ignored, and unmatched rows get nulls. Ties between history
    rows with the same timestamp are resolved by the highest ``tie_break``.

    Each distinct key and timestamp is resolved once, in a window partitioned by key and time bucket
    (at least one day), and the matches are joined back. Each row matches at most one history row.
    """
    bucket_seconds = max(DAY, tolerance_seconds)
    value_cols = [name for name in history_df.columns if name != key]
    time_seconds = F.col("_second")
    probe_df = (
        rows.select(key, time)
        .distinct()
        .withColumn("_second", clock_seconds(F.col(time)))
        .withColumn("_bucket", F.floor(time_seconds / bucket_seconds))
    )
    covered_buckets = F.sequence(
        F.floor(time_seconds / bucket_seconds),
        F.floor((time_seconds + tolerance_seconds) / bucket_seconds),
    )
    candidates_df = history_df.withColumn(
        "_second", clock_seconds(F.col(history_time))
    ).select(
        key,
        time_seconds,
        F.explode(covered_buckets).alias("_bucket"),
        F.struct(time_seconds, *value_cols).alias("_match"),
    )
    cumulative_window = (
        Window.partitionBy("_bucket", key)
        .orderBy(time_seconds, F.col(time).isNotNull(), f"_match.{tie_break}")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches_df = (
        union_batches(probe_df, candidates_df)
        .withColumn(
            "_latest", F.last("_match", ignorenulls=True).over(cumulative_window)
        )
        .filter(
            F.col(time).isNotNull()
            & (time_seconds - F.col("_latest._second") <= tolerance_seconds)
        )
        .select(key, time, *(f"_latest.{name}" for name in value_cols))
    )
    return rows.join(matches_df, [key, time], "left")
