"""Degree-day regression that decomposes each meter's consumption into base load, heating and cooling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.operators.readings import (
    cooling_degrees,
    day_temperatures,
    heating_degrees,
    aggregate_daily_usage,
    with_day_temperature,
)

_MIN_DAYS = 7
_MIN_TEMPERATURES = 3


def _slope(term: str, other_term: str) -> Column:
    """Solve the normal equations for the slope of ``term``, excluding any zero-variance term from the fit."""
    term_var = F.col(f"{term}_variance")
    other_var = F.col(f"{other_term}_variance")
    term_usage_cov = F.col(f"{term}_usage")
    other_usage_cov = F.col(f"{other_term}_usage")
    cov = F.col("covariance")
    joint_slope = F.try_divide(
        term_usage_cov * other_var - other_usage_cov * cov,
        term_var * other_var - cov * cov,
    )
    return (
        F.when(term_var == 0, 0.0)
        .when(other_var == 0, term_usage_cov / term_var)
        .otherwise(joint_slope)
    )


def fit_degree_days(
    intervals: DataFrame, meters: DataFrame, observations: DataFrame
) -> DataFrame:
    """Fit ``usage = base + heating slope * heating degrees + cooling slope * cooling degrees``.

    Uses each meter's complete days that have a temperature. Meters with fewer than seven such days or
    three distinct temperatures are dropped.
    """
    usage = F.col("kwh_net")
    heating = F.col("heating")
    cooling = F.col("cooling")
    temperature = F.col("temperature")
    meter_window = Window.partitionBy("meter_id")
    moments = {
        "heating_variance": F.var_pop(heating),
        "cooling_variance": F.var_pop(cooling),
        "covariance": F.covar_pop(heating, cooling),
        "heating_usage": F.covar_pop(heating, usage),
        "cooling_usage": F.covar_pop(cooling, usage),
    }
    slopes = {
        "heating_slope": _slope("heating", "cooling"),
        "cooling_slope": _slope("cooling", "heating"),
    }
    base_load = (
        usage - F.col("heating_slope") * heating - F.col("cooling_slope") * cooling
    )
    return (
        with_day_temperature(
            aggregate_daily_usage(intervals), meters, day_temperatures(observations)
        )
        .withColumn("heating", heating_degrees(temperature))
        .withColumn("cooling", cooling_degrees(temperature))
        .withColumns(
            {name: moment.over(meter_window) for name, moment in moments.items()}
        )
        .withColumns(slopes)
        .groupBy("meter_id", *slopes)
        .agg(
            F.count("*").alias("days"),
            F.count_distinct(temperature).alias("temperatures"),
            F.avg(base_load).alias("base_kwh"),
            F.stddev_pop(base_load).alias("rmse"),
        )
        .filter(
            (F.col("days") >= _MIN_DAYS) & (F.col("temperatures") >= _MIN_TEMPERATURES)
        )
        .select("meter_id", "days", "base_kwh", *slopes, "rmse")
    )
