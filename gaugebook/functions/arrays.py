"""Array column functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def deduplicate_keep_last(sorted_array: Column, field: str) -> Column:
    """Keep the last struct for each value of ``field``, which must be the array's primary sort key."""
    return F.filter(
        sorted_array,
        lambda x, i: ~x[field].eqNullSafe(F.get(sorted_array, i + 1)[field]),
    )
