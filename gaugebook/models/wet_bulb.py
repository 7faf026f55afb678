"""Estimate wet-bulb temperature from dry-bulb temperature, dew point and humidity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.models.linear import fit_linear
from gaugebook.operators.readings import TEMPERATURE

HOLDOUT_DAYS = (5, 10, 15, 20, 25, 30)

# Labels further than this from the baseline estimate are physically implausible and indicate a sensor fault.
_FAULT_THRESHOLD_DEGREES = 12


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def estimate_wet_bulb(observations: DataFrame) -> DataFrame:
    """Predict wet-bulb temperature for rows where it is ``missing`` and for ``holdout`` evaluation rows.

    The model is the one-third rule baseline (a third of the way from dry bulb to dew point) plus a
    polynomial correction. It is trained on the remaining rows, never on those from :data:`HOLDOUT_DAYS`.
    """
    dry_bulb = F.col(TEMPERATURE).cast("double")
    dew_point = F.col("hourlydewpointtemperature")
    humidity = F.col("hourlyrelativehumidity")
    actual = F.nullif(F.col("hourlywetbulbtemperature"), F.lit(0))
    baseline = (2 * dry_bulb + dew_point) / 3

    # Clamp inputs to their physical range so that spikes cannot make the polynomial extrapolate.
    spread = _clamp(dry_bulb - dew_point, 0, 70) / 10
    scaled_dry_bulb = _clamp(dry_bulb, -60, 130) / 50 - 1
    humidity_deficit = 1 - _clamp(humidity, 0, 100) / 100
    features = {
        "constant": F.lit(1.0),
        "spread": spread,
        "warmth": scaled_dry_bulb,
        "dryness": humidity_deficit,
        "spread_squared": spread * spread,
        "spread_warmth": spread * scaled_dry_bulb,
        "dryness_warmth": humidity_deficit * scaled_dry_bulb,
        "spread_squared_warmth": spread * spread * scaled_dry_bulb,
    }
    row_kind = F.when(actual.isNull(), "missing").when(
        F.dayofmonth("date").isin(*HOLDOUT_DAYS), "holdout"
    )
    features_df = observations.filter(
        (dry_bulb != 0) & (dew_point != 0) & (humidity != 0)
    ).withColumns(
        {**features, "row_kind": row_kind, "actual": actual, "error": actual - baseline}
    )
    training_df = features_df.filter(
        F.col("row_kind").isNull() & (F.abs("error") <= _FAULT_THRESHOLD_DEGREES)
    )
    predicted = baseline + fit_linear(training_df, list(features), "error", ridge=1e-6)
    return features_df.filter(F.col("row_kind").isNotNull()).select(
        "station",
        "station_name",
        "date",
        "row_kind",
        "actual",
        predicted.alias("predicted"),
    )
