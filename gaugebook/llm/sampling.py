"""Deterministic, size-limited sampling for fitting dictionaries, pivots and classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OVERSAMPLE_ROWS = 64


def hash_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by the hash of ``key``, independently of partitioning.

    A filter in the scan keeps the sort small, oversampling to leave a safe margin above ``max_rows``.
    Rows with the same key are included or excluded together, subject to the limit.
    """
    key_hash = F.xxhash64(key)
    num_buckets = max(1, df.count() // (2 * max_rows + _OVERSAMPLE_ROWS))
    return (
        df.filter(F.pmod(key_hash, F.lit(num_buckets)) == 0)
        .orderBy(key_hash)
        .limit(max_rows)
    )
