"""Detect persistent level shifts in station temperature, such as those from a moved or replaced sensor.

Weather variation is much larger than a sensor shift, so each station is compared with stations that
have similar weather. If there are too few, it is compared with the temperature implied by its own
dew point and humidity, which are measured by separate instruments.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gaugebook.models.weather_groups import group_stations_by_weather
from gaugebook.operators.joins import join_lookup
from gaugebook.operators.readings import TEMPERATURE, dedupe_observations, temperatures
from gaugebook.workspace import materialize

_PRESSURE_COLUMNS = (
    "hourlyaltimetersetting",
    "hourlysealevelpressure",
    "hourlystationpressure",
)

# Constants of the Magnus formula for vapour pressure over water (Alduchov and Eskridge, 1996).
_MAGNUS_SLOPE, _MAGNUS_CELSIUS = 17.625, 243.04

# With only two stations, a divergence cannot be attributed to either one.
_MIN_GROUP_SIZE = 3
_MIN_LEVEL_DAYS = 7
_MIN_SIGNIFICANCE = 6.0
# Lower bound on the noise estimate, because readings are quantized to whole degrees.
_NOISE_FLOOR = 0.5
# Prefer the neighbour series if it has at least this fraction of the humidity series' day count.
_NEIGHBOUR_SHARE = 0.9

_FINDING_SCHEMA = pa.schema(
    {
        "station": pa.string(),
        "compared_with": pa.string(),
        "first_day": pa.date32(),
        "last_day": pa.date32(),
        "present_bias": pa.float64(),
        "shifts": pa.list_(
            pa.struct({"shift_day": pa.date32(), "shift": pa.float64()})
        ),
    }
)


def implied_temperature() -> Column:
    """Derive the temperature from dew point and relative humidity; null if either is missing or out of range."""
    dew_point = F.col("hourlydewpointtemperature")
    humidity = F.col("hourlyrelativehumidity")
    dew_celsius = (dew_point - 32) / 1.8
    saturation = _MAGNUS_SLOPE * dew_celsius / (_MAGNUS_CELSIUS + dew_celsius) - F.log(
        humidity / 100
    )
    is_valid = (
        (dew_point != 0) & dew_point.between(-100, 100) & humidity.between(1, 100)
    )
    return F.when(
        is_valid, 32 + 1.8 * _MAGNUS_CELSIUS * saturation / (_MAGNUS_SLOPE - saturation)
    )


def _aggregate_station_days(observations: DataFrame) -> DataFrame:
    """Compute the daily temperature anomaly, excess over implied temperature and pressure change per station.

    Only days with a temperature are included. Hourly temperatures are centred on the station's mean for
    that hour, so that days with few observations are not biased by the time of day they were taken.
    """
    day_window = Window.partitionBy("station").orderBy("day")
    is_consecutive = F.datediff("day", F.lag("day").over(day_window)) == 1
    change = F.coalesce(
        *(F.col(name) - F.lag(name).over(day_window) for name in _PRESSURE_COLUMNS)
    )
    means = [
        F.expr(f"avg(nullif({name}, 0))").alias(name) for name in _PRESSURE_COLUMNS
    ]
    measured = F.col(TEMPERATURE)
    hourly_mean = F.col("temperature")
    return (
        dedupe_observations(observations)
        .where(measured != 0)
        .groupBy("station", "day", F.hour("date").alias("hour"))
        .agg(
            F.avg(measured).alias("temperature"),
            F.avg(measured - implied_temperature()).alias("excess"),
            *means,
        )
        .withColumn(
            "temperature",
            hourly_mean
            - F.avg(hourly_mean).over(Window.partitionBy("station", "hour")),
        )
        .groupBy("station", "day")
        .agg(
            F.median("temperature").alias("temperature"),
            F.median("excess").alias("excess"),
            *means,
        )
        .select(
            "station",
            "day",
            "temperature",
            "excess",
            F.when(is_consecutive, change).alias("pressure_change"),
        )
    )


def _compute_group_medians(members: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Compute each group's daily median after subtracting each member's median offset from ``reference_df``."""
    temperature = F.col("temperature")
    member_window = Window.partitionBy("station", "anchor")
    median_offset = F.median(temperature - F.col("typical")).over(member_window)
    return (
        members.join(
            reference_df.select("anchor", "day", "typical"), ["anchor", "day"], "left"
        )
        .withColumn("aligned", temperature - median_offset)
        .groupBy("anchor", "day")
        .agg(
            F.median(F.round("aligned", 2)).alias("typical"),
            F.count("aligned").alias("stations"),
        )
    )


def _compute_neighbour_departures(days: DataFrame) -> DataFrame:
    """Compute each station's ``departure`` from its group median, on days when enough members report."""
    members = materialize(
        days.join(group_stations_by_weather(days), "station"), "members"
    )
    anchors = days.selectExpr("station AS anchor", "day", "temperature AS typical")
    # The anchor itself may have shifted, so it is only the reference for a first estimate of the group medians.
    group_medians = _compute_group_medians(
        members, _compute_group_medians(members, anchors)
    )
    # Pick each station's group by support: the number of reporting stations, capped per day and summed.
    support = F.sum(F.least("stations", F.lit(2 * _MIN_GROUP_SIZE)))
    best_anchor = F.max(F.struct("backing", "anchor")).over(
        Window.partitionBy("station")
    )["anchor"]
    return (
        members.join(
            group_medians.where(F.col("stations") >= _MIN_GROUP_SIZE), ["anchor", "day"]
        )
        .repartition("station")
        .withColumn("backing", support.over(Window.partitionBy("station", "anchor")))
        .withColumn("best_anchor", best_anchor)
        .where(F.col("anchor") == F.col("best_anchor"))
        .select(
            "station",
            "day",
            (F.col("temperature") - F.col("typical")).alias("departure"),
        )
    )


def _find_change_points(series: np.ndarray) -> list[int]:
    """Find significant change points by binary segmentation and return the start index of each new level."""
    change_points, stack = [], [(0, len(series))]
    while stack:
        start, end = stack.pop()
        segment = series[start:end]
        splits = np.arange(_MIN_LEVEL_DAYS, len(segment) - _MIN_LEVEL_DAYS + 1)
        if not len(splits):
            continue
        # Winsorize so that a day or two of stuck or spiking readings cannot create or mask a step.
        segment = np.clip(segment, *np.sort(segment)[[2, -3]])
        weights = np.sqrt(splits * (len(segment) - splits) / len(segment))
        best_index = np.argmax(
            np.abs(np.cumsum(segment - segment.mean())[splits - 1]) / weights
        )
        before, after = np.split(segment, [splits[best_index]])
        step = min(
            abs(np.median(after) - np.median(before)), abs(after.mean() - before.mean())
        )
        noise = max(
            np.concatenate([before - before.mean(), after - after.mean()]).std(),
            _NOISE_FLOOR,
        )
        if step * weights[best_index] >= _MIN_SIGNIFICANCE * noise:
            change_points.append(start + len(before))
            stack += [(start, change_points[-1]), (change_points[-1], end)]
    return sorted(change_points)


def _compute_step_sizes(series: pa.Table, shift_days: np.ndarray) -> np.ndarray:
    """Return the change in median of a ``(day, value)`` series at each shift day; NaN if either side is empty."""
    segments = np.split(
        series[1].to_numpy(), np.searchsorted(series[0].to_numpy(), shift_days)
    )
    return np.diff(
        [np.median(segment) if len(segment) else np.nan for segment in segments]
    )


def _detect_station_shifts(days: pa.Table) -> pa.Table:
    days = days.sort_by("day")
    departures, excesses = (
        days.select(["day", name]).drop_null() for name in ("departure", "excess")
    )
    use_neighbours = len(departures) >= _NEIGHBOUR_SHARE * len(excesses)
    series = departures if use_neighbours else excesses
    finding = {"station": days["station"][0].as_py(), "shifts": []}
    if len(excesses) >= _MIN_LEVEL_DAYS:
        finding["present_bias"] = np.median(
            excesses["excess"].to_numpy()[-_MIN_LEVEL_DAYS:]
        )
    if len(series) >= 2 * _MIN_LEVEL_DAYS:
        shift_days = series[0].to_numpy()[_find_change_points(series[1].to_numpy())]
        steps = _compute_step_sizes(series, shift_days)
        humidity_steps = _compute_step_sizes(excesses, shift_days)
        # A shifted station biases its group's median, so prefer the humidity-based size when the two roughly agree.
        sizes = np.where(
            np.abs(humidity_steps - steps) < np.abs(steps) / 2, humidity_steps, steps
        )
        finding |= {
            "compared_with": "neighbours" if use_neighbours else "humidity",
            "first_day": series[0][0].as_py(),
            "last_day": series[0][-1].as_py(),
            "shifts": [
                {"shift_day": day, "shift": size}
                for day, size in zip(shift_days.tolist(), sizes)
            ],
        }
    return pa.Table.from_pylist([finding], _FINDING_SCHEMA)


def detect_shifts(observations: DataFrame) -> DataFrame:
    """Return one row per station with temperature data, listing significant ``shifts`` lasting a week or more.

    A shift's ``shift_day`` is the first day at the new level. ``compared_with`` is the reference used
    from ``first_day`` through ``last_day``: ``neighbours`` or ``humidity``. These three columns are null
    for stations with under two weeks of reference data. ``present_bias`` is the latest week's median excess
    over the humidity-implied temperature, which also reveals shifts that predate the stored data.
    """
    days = materialize(_aggregate_station_days(observations), "station-days")
    joined_df = days.join(
        _compute_neighbour_departures(days), ["station", "day"], "left"
    )
    return joined_df.groupBy("station").applyInArrow(
        _detect_station_shifts, from_arrow_schema(_FINDING_SCHEMA)
    )


def adjust_history(observations: DataFrame, findings: DataFrame) -> DataFrame:
    """Return every temperature with the ``adjustment`` that aligns it with the sensor's current level.

    The adjustment is the sum of the station's later shifts, of which ``next_shift`` is the first.
    ``status`` is ``adjusted`` or ``sound`` within the evaluated date range. Outside it, the status is
    ``unjudged`` and the adjustment is null unless a later shift is known.
    """
    later_shifts = F.filter("shifts", lambda shift: shift["shift_day"] > F.col("day"))
    total_shift = F.aggregate("later.shift", F.lit(0.0), lambda acc, shift: acc + shift)
    is_evaluated = F.col("day").between(F.col("first_day"), F.col("last_day"))
    has_later_shift = F.size("later") > 0
    status = (
        F.when(is_evaluated & has_later_shift, "adjusted")
        .when(is_evaluated, "sound")
        .otherwise("unjudged")
    )
    return (
        join_lookup(temperatures(observations), findings, ["station"], "left")
        .withColumn("later", later_shifts)
        .select(
            "station",
            "date",
            "temperature",
            status.alias("status"),
            "compared_with",
            F.get("later.shift_day", 0).alias("next_shift_day"),
            F.get("later.shift", 0).alias("next_shift"),
            "present_bias",
            F.when(is_evaluated | has_later_shift, total_shift).alias("adjustment"),
        )
        .withColumn(
            "adjusted_temperature",
            F.col("temperature") + F.coalesce("adjustment", F.lit(0.0)),
        )
    )
