"""Detect anomalies in daily meter usage, controlling for day type and weather."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugebook.functions.dates import is_weekend
from gaugebook.functions.times import on_quarter_hour
from gaugebook.operators.ranges import day_spine
from gaugebook.operators.readings import (
    INTERVALS_PER_DAY,
    consumed_kwh,
    cooling_degrees,
    heating_degrees,
    latest_revision_aggs,
    daily_median_temperatures,
    with_day_temperature,
)
from gaugebook.schemas import DOUBLE, build_schema

_FEATURES = ("weekend", "heating", "cooling", "no_weather")
_FIT_COLUMNS = build_schema(expected_kwh=DOUBLE, spread=DOUBLE, history_days=DOUBLE)

# A day missing more than four hours of readings is reported as incomplete, even if its usage looks normal.
_MIN_READINGS_PER_DAY = 80
_MIN_DAYS = 14
_IRLS_ITERATIONS = 25
_MAD_SCALE_FACTOR = 1.4826

# Lower bounds on the spread estimate for meters with very regular usage: a fraction of the median
# daily usage and an absolute value in kWh.
_MIN_SPREAD_RATIO = 0.05
_MIN_SPREAD_KWH = 0.05


def _build_daily_usage(intervals: DataFrame) -> DataFrame:
    """Aggregate ``readings`` and ``kwh_used`` for every day from a meter's first published row to its last."""
    is_valid = F.col("kwh").isNotNull() & on_quarter_hour(F.col("ts"))
    daily_usage = (
        intervals.groupBy("meter_id", "ts")
        .agg(*latest_revision_aggs())
        .groupBy("meter_id", F.to_date("ts").alias("day"))
        .agg(
            F.count_if(is_valid).alias("readings"),
            F.sum(F.when(is_valid, consumed_kwh(F.col("kwh")))).alias("kwh_used"),
        )
    )
    date_ranges = daily_usage.groupBy("meter_id").agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date")
    )
    return (
        day_spine(date_ranges)
        .join(daily_usage, ["meter_id", "day"], "left")
        .fillna(0, ["readings"])
    )


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    return values[order][np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)]


def _fit_meter(days: pa.Table) -> pa.Table:
    """Fit one meter's daily usage by least absolute deviations, which is robust to outliers.

    Days are weighted by coverage, so a day with no readings gets a prediction without affecting the fit.
    """
    days = days.sort_by("day")
    usage = np.nan_to_num(days["usage_kwh"].to_numpy())
    coverage = days["coverage"].to_numpy()
    design_matrix = np.column_stack(
        [np.ones(len(usage)), *(days[feature].to_numpy() for feature in _FEATURES)]
    )
    min_spread = max(
        _MIN_SPREAD_RATIO * _weighted_median(usage, coverage), _MIN_SPREAD_KWH
    )
    weights = coverage
    for _ in range(_IRLS_ITERATIONS):
        expected = (
            design_matrix
            @ np.linalg.lstsq(
                design_matrix * weights[:, None], usage * weights, rcond=None
            )[0]
        )
        weights = coverage * np.maximum(np.abs(usage - expected), min_spread) ** -0.5
    spread = max(
        _MAD_SCALE_FACTOR * _weighted_median(np.abs(usage - expected), coverage),
        min_spread,
    )
    return (
        days.append_column("expected_kwh", [np.maximum(expected, 0)])
        .append_column("spread", [np.full(len(usage), spread)])
        .append_column("history_days", [np.full(len(usage), coverage.sum())])
    )


def score_days(
    intervals: DataFrame,
    meters: DataFrame,
    observations: DataFrame,
    threshold: float = 5.0,
) -> DataFrame:
    """Score every day in each meter's date range against its expected usage for the day type and weather.

    ``usage_kwh`` is scaled to a full day. ``score`` is its difference from ``expected_kwh`` in robust
    standard deviations, which are inflated according to the missing fraction of the day. The ``verdict``
    is the first of these that applies:

    - ``no_readings``: the day has no valid readings;
    - ``high`` or ``low``: the score is beyond the threshold, e.g. due to a fault or vacancy;
    - ``incomplete``: over four hours are missing, on a day other than the meter's first or last;
    - ``too_little_history``: the meter has under two weeks of readings, so the score is null;
    - ``normal``.

    All but the last two are flagged as ``abnormal``.
    """
    temperature = F.col("temperature")
    score = F.col("score")
    readings = F.col("readings")
    days = with_day_temperature(
        _build_daily_usage(intervals),
        meters,
        daily_median_temperatures(observations),
        "left",
    ).select(
        "meter_id",
        "day",
        temperature,
        readings,
        F.col("day").isin(F.col("start_date"), F.col("end_date")).alias("is_edge"),
        (readings / INTERVALS_PER_DAY).alias("coverage"),
        F.try_divide(F.col("kwh_used") * INTERVALS_PER_DAY, readings).alias(
            "usage_kwh"
        ),
        is_weekend("day").cast("double").alias("weekend"),
        heating_degrees(temperature).alias("heating"),
        cooling_degrees(temperature).alias("cooling"),
        temperature.isNull().cast("double").alias("no_weather"),
    )
    has_history = F.col("history_days") >= _MIN_DAYS
    adjusted_spread = F.hypot("spread", F.col("expected_kwh") * (1 - F.col("coverage")))
    verdict = (
        F.when(readings == 0, "no_readings")
        .when(score > threshold, "high")
        .when(score < -threshold, "low")
        .when((readings < _MIN_READINGS_PER_DAY) & ~F.col("is_edge"), "incomplete")
        .when(~has_history, "too_little_history")
        .otherwise("normal")
    )
    return (
        days.groupBy("meter_id")
        .applyInArrow(_fit_meter, StructType([*days.schema, *_FIT_COLUMNS]))
        .withColumn(
            "score",
            F.when(
                has_history,
                (F.col("usage_kwh") - F.col("expected_kwh")) / adjusted_spread,
            ),
        )
        .withColumn("verdict", verdict)
        .select(
            "meter_id",
            "day",
            temperature,
            readings,
            "usage_kwh",
            "expected_kwh",
            score,
            "verdict",
        )
        .withColumn("abnormal", ~F.col("verdict").isin("too_little_history", "normal"))
    )
