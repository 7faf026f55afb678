"""Detect null and duplicate keys without buffering or shuffling an entry for every row."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from gaugebook.functions.times import HOUR, clock_seconds
from gaugebook.operators.frames import unique_column_name

_HOURS_PER_BLOCK = 64


def is_key_complete(keys: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return reduce(and_, (F.col(key).isNotNull() for key in keys))


def _block_and_bit(df: DataFrame, keys: Sequence[str]) -> tuple[list[Column], Column]:
    """Return the columns that identify a row's block, and the row's bit in the block's bitmap."""
    block_cols = [F.col(key) for key in keys]
    bit = F.lit(1).cast("long")
    key_types = [field.dataType for field in df.select(*keys).schema]
    if TimestampNTZType() in key_types:
        seconds = clock_seconds(block_cols.pop(key_types.index(TimestampNTZType())))
        hour_offset = F.pmod(F.floor(seconds / HOUR), _HOURS_PER_BLOCK)
        block_cols.append(seconds - hour_offset * HOUR)
        bit = F.call_function("shiftleft", bit, hour_offset.cast("int"))
    return [
        column.alias(f"part_{index}") for index, column in enumerate(block_cols)
    ], bit


def find_suspect_key_blocks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``block`` that may contain a null or duplicate key, with no false negatives.

    A block groups the timestamps of one series that are whole hours apart within a 64-hour window.
    Each maps to its own bit, so a block is valid if its number of set bits equals its row count.
    Without a timestamp column, each key forms its own block.
    """
    block_cols, bit = _block_and_bit(df, keys)
    bit_count = F.bit_count(F.bit_or(F.when(is_key_complete(keys), bit).otherwise(0)))
    blocks = (
        df.groupBy(*block_cols)
        .agg((F.count("*") > bit_count).alias("suspect"))
        .filter("suspect")
        .drop("suspect")
    )
    return blocks.select(F.struct("*").alias("block"))


def faulty_keys(df: DataFrame, keys: Sequence[str], blocks: DataFrame) -> DataFrame:
    """Return the ``count`` of each null or duplicate key in blocks from :func:`find_suspect_key_blocks`."""
    block_cols, _ = _block_and_bit(df, keys)
    join_key = unique_column_name(df, "block")
    candidates = df.withColumn(join_key, F.struct(*block_cols)).join(
        blocks.toDF(join_key), join_key, "left_semi"
    )
    return (
        candidates.groupBy(*keys)
        .count()
        .filter(~is_key_complete(keys) | (F.col("count") > 1))
    )
