"""Day-ahead forecasts of hourly electricity usage."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.functions.dates import is_weekend
from gaugebook.models.linear import fit_linear
from gaugebook.operators.readings import INTERVALS_PER_HOUR, get_aligned_readings
from gaugebook.workspace import materialize

_HISTORY_DAYS = 28
_READINGS_PER_TASK = 500_000


def _repartition_by_meter(intervals: DataFrame) -> DataFrame:
    """Repartition by meter to avoid downstream shuffles, scaling the partition count with the row count.

    Unlike stations, meters cannot cause much skew: each has 96 intervals a day.
    """
    cores = intervals.sparkSession.sparkContext.defaultParallelism
    return intervals.repartition(
        cores * (intervals.count() // (cores * _READINGS_PER_TASK) + 1), "meter_id"
    )


def _aggregate_complete_hours(intervals: DataFrame) -> DataFrame:
    return (
        get_aligned_readings(intervals)
        .groupBy("meter_id", F.to_date("ts").alias("day"), F.hour("ts").alias("hour"))
        .agg(
            F.min("ts").alias("hour_start"),
            F.sum("kwh").alias("actual_kwh"),
            F.count("*").alias("readings"),
        )
        .filter(F.col("readings") == INTERVALS_PER_HOUR)
    )


def _with_history(hours: DataFrame) -> DataFrame:
    """Add lag features for each hour: the previous day's usage and two rolling medians."""
    day_number = F.unix_date("day")
    hour_window = Window.partitionBy("meter_id", "hour").orderBy(day_number)
    day_type_window = Window.partitionBy("meter_id", "hour", is_weekend("day")).orderBy(
        day_number
    )
    median = F.percentile("actual_kwh", 0.5)
    return hours.withColumns(
        {
            "naive_kwh": F.max("actual_kwh").over(hour_window.rangeBetween(-1, -1)),
            "usual": median.over(hour_window.rangeBetween(-_HISTORY_DAYS, -1)),
        }
    ).withColumn(
        "usual_for_type", median.over(day_type_window.rangeBetween(-_HISTORY_DAYS, -1))
    )


def _with_level(hours: DataFrame) -> DataFrame:
    """Add ``level``: the previous day's median residual of hourly usage against its rolling median."""
    daily_residual = F.median(F.col("actual_kwh") - F.col("usual")).over(
        Window.partitionBy("meter_id", "day")
    )
    previous_day_window = (
        Window.partitionBy("meter_id").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    return hours.withColumn("level", daily_residual).withColumn(
        "level", F.max("level").over(previous_day_window)
    )


def forecast_day_ahead(intervals: DataFrame, first_forecast_day: date) -> DataFrame:
    """Return predicted, actual and previous-day usage for complete hours from ``first_forecast_day`` on.

    The baseline is the hour's rolling median, corrected for the day type, the same hour's usage on the
    previous day and the previous day's overall level. The three weights are shared by all meters and
    trained on the days before ``first_forecast_day``.
    """
    actual = F.col("actual_kwh")
    baseline = F.col("usual")
    hours = materialize(
        _with_level(
            _with_history(_aggregate_complete_hours(_repartition_by_meter(intervals)))
        ),
        "hours",
    )
    features = {
        "for_type": F.coalesce(F.col("usual_for_type") - baseline, F.lit(0.0)),
        "for_yesterday": F.col("naive_kwh") - baseline,
        "for_level": F.coalesce("level", F.lit(0.0)),
    }
    features_df = hours.filter(F.col("naive_kwh").isNotNull()).withColumns(
        {**features, "surprise": actual - baseline}
    )

    # Normalize each row by its L1 norm so that spikes and high-usage meters do not dominate the fit.
    training_cols = [*features, "surprise"]
    row_norm = sum(map(F.abs, training_cols), F.abs(baseline))
    is_training = F.col("day") < F.lit(first_forecast_day)
    training_df = features_df.filter(is_training).select(
        *(F.try_divide(c, row_norm).alias(c) for c in training_cols)
    )
    predicted = baseline + fit_linear(
        training_df, list(features), "surprise", ridge=0.01
    )
    return features_df.filter(~is_training).select(
        "meter_id", "hour_start", actual, "naive_kwh", predicted.alias("predicted_kwh")
    )
