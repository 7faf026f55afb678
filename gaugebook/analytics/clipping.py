"""Monthly temperature statistics, sigma-clipped to remove sensor spikes."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType

from gaugebook.functions.dates import month_start
from gaugebook.operators.readings import temperatures
from gaugebook.schemas import BIGINT, DATE, DOUBLE, TEXT, build_schema

_CLIPPED_STATS_SCHEMA = build_schema(
    station=TEXT,
    month_start=DATE,
    kept=BIGINT,
    removed=BIGINT,
    rounds=IntegerType(),
    temp_mean=DOUBLE,
    temp_min=BIGINT,
    temp_max=BIGINT,
)


def _sigma_clip(counts: dict[int, int], deviations: int) -> dict:
    """Sigma-clip a histogram until convergence. Python integer arithmetic keeps comparisons exact."""
    initial_count = sum(counts.values())
    iterations = 0
    while True:
        n = sum(counts.values())
        total = sum(value * count for value, count in counts.items())
        sum_squares = sum(value * value * count for value, count in counts.items())
        threshold = deviations**2 * (n * sum_squares - total**2)
        inliers = {
            value: count
            for value, count in counts.items()
            if (n * value - total) ** 2 <= threshold
        }
        if len(inliers) == len(counts):
            return {
                "kept": n,
                "removed": initial_count - n,
                "rounds": iterations,
                "temp_mean": total / n,
                "temp_min": min(inliers),
                "temp_max": max(inliers),
            }
        counts, iterations = inliers, iterations + 1


def _sigma_clip_batches(
    batches: Iterator[pa.RecordBatch], deviations: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            row | _sigma_clip(dict(row["histogram"]), deviations)
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(_CLIPPED_STATS_SCHEMA))


def clipped_monthly_temperatures(
    observations: DataFrame, deviations: int = 3
) -> DataFrame:
    """Compute temperature statistics per station and month after iterative sigma clipping.

    Equal temperatures are always kept or removed together, so Spark aggregates each month into a
    histogram of whole degrees in one pass, and clipping iterates over that small histogram only.
    """
    histogram = F.map_from_entries(F.collect_list(F.struct("temperature", "count")))
    return (
        temperatures(observations)
        .groupBy("station", month_start("day").alias("month_start"), "temperature")
        .count()
        .groupBy("station", "month_start")
        .agg(histogram.alias("histogram"))
        .mapInArrow(
            partial(_sigma_clip_batches, deviations=deviations), _CLIPPED_STATS_SCHEMA
        )
    )
