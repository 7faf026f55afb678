"""Approximate quantiles and distinct counts using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.functions.dates import month_label, month_start
from gaugebook.operators.cleaning import filter_valid_reports
from gaugebook.operators.readings import INTERVALS_PER_HOUR, get_latest_readings
from gaugebook.schemas import MEASURES

# Quantile rank error is at most 1/1000 of the group size; distinct count error is about 0.4%.
_QUANTILE_ACCURACY = 1_000
_HLL_LG_CONFIG_K = 16


def _approx_percentiles(value: Column, percentiles: Sequence[int]) -> Column:
    return F.percentile_approx(
        value, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )


def _to_percentile_columns(
    estimates_col: str, percentiles: Sequence[int]
) -> list[Column]:
    return [
        F.col(estimates_col)[i].alias(f"p{p:02d}") for i, p in enumerate(percentiles)
    ]


def measure_quantiles(
    observations: DataFrame, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Compute approximate percentiles of non-zero values per station and measure."""

    def summarize_measure(measure: str) -> Column:
        value = F.expr(f"CAST(nullif({measure}, 0) AS double)")
        value_count = F.count(value).alias("value_count")
        return F.struct(
            value_count, _approx_percentiles(value, percentiles).alias("estimates")
        ).alias(measure)

    return (
        observations.groupBy("station")
        .agg(*map(summarize_measure, MEASURES))
        .unpivot("station", list(MEASURES), "measure", "summary")
        .filter(F.col("summary.value_count") > 0)
        .select(
            "station",
            "measure",
            "summary.value_count",
            *_to_percentile_columns("summary.estimates", percentiles),
        )
    )


def archive_cardinality(raw_reports: DataFrame) -> DataFrame:
    """Count reports and estimate distinct stations and observations, per month and overall (``all``)."""
    key_hashes = {
        "stations": F.xxhash64("station"),
        "observations": F.xxhash64("station", "date"),
    }
    monthly = (
        filter_valid_reports(raw_reports)
        .groupBy(month_start("date").alias("month"))
        .agg(
            F.count("*").alias("reports"),
            *(
                F.hll_sketch_agg(key, _HLL_LG_CONFIG_K).alias(name)
                for name, key in key_hashes.items()
            ),
        )
        .select(month_label("month").alias("period"), "reports", *key_hashes)
    )
    overall = monthly.agg(
        F.lit("all").alias("period"),
        F.coalesce(F.sum("reports"), F.lit(0)).alias("reports"),
        *(F.hll_union_agg(name).alias(name) for name in key_hashes),
    )
    return monthly.unionByName(overall).select(
        "period",
        "reports",
        *(F.hll_sketch_estimate(name).alias(f"approx_{name}") for name in key_hashes),
    )


def arrival_delays(
    raw_reports: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of the delay from event time to arrival, in seconds, per station."""
    delay = (F.col("received_at") - F.col("date")).cast("long")
    return (
        filter_valid_reports(raw_reports)
        .filter(F.col("received_at") >= F.col("date"))
        .select("station", delay.alias("delay"))
        .groupBy("station")
        .agg(
            F.count("*").alias("reports"),
            F.max("delay").alias("max_delay"),
            _approx_percentiles(F.col("delay"), percentiles).alias("estimates"),
        )
        .select(
            "station",
            "reports",
            "max_delay",
            *_to_percentile_columns("estimates", percentiles),
        )
    )


def load_duration(
    intervals: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute each meter's load duration curve as approximate percentiles of demand in kW."""
    demand = F.col("kwh") * INTERVALS_PER_HOUR
    curve = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        get_latest_readings(intervals)
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("readings"),
            _approx_percentiles(demand, percentiles).alias("estimates"),
        )
        .select("meter_id", "readings", F.explode(curve).alias("percentile", "kw"))
        .select("meter_id", "percentile", "readings", "kw")
    )
