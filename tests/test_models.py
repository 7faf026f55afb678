"""Test the models using holdout accuracy on sample data and known patterns in synthetic series."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugebook.analytics.clipping import clipped_monthly_temperatures
from gaugebook.models.degree_days import fit_degree_days
from gaugebook.models.forecast import forecast_day_ahead
from gaugebook.models.load_shapes import (
    cluster_load_shapes,
    daily_shapes,
    refine_clusters,
)
from gaugebook.models.sensor_shifts import adjust_history, detect_shifts
from gaugebook.models.usage_anomalies import score_days
from gaugebook.models.wet_bulb import HOLDOUT_DAYS, estimate_wet_bulb
from gaugebook.queries import estimates
from gaugebook.queries.common_sql import READINGS
from gaugebook.schemas import METERS
from gaugebook.sources.dataset import read_table
from gaugebook.workspace import materialize
from tests.builders import (
    at,
    make_df,
    make_observation,
    portal,
    reading,
    store,
    collect_sorted,
)
from tests.comparison import run_sql

START = at("2023-10-02")


def make_day_of_readings(
    meter_id: str, day_offset: int, kwh: float, hours=range(24)
) -> list[dict]:
    """Build a full day of 15-minute readings with `kwh` spread evenly over `hours`."""
    interval_kwh = kwh / len(hours) / 4
    return [
        reading(
            meter_id,
            START + timedelta(days=day_offset, minutes=15 * slot),
            interval_kwh * (slot // 4 in hours),
        )
        for slot in range(96)
    ]


def mean_absolute_error(df, predicted_col, actual_col) -> float:
    return df.agg(F.avg(F.abs(F.col(predicted_col) - F.col(actual_col)))).first()[0]


def test_wet_bulb_beats_baseline_on_holdout_days(spark, medium_dir):
    baseline = F.expr("(2 * hourlydrybulbtemperature + hourlydewpointtemperature) / 3")
    holdout_df = (
        estimates.impute_wet_bulb(spark, medium_dir)
        .filter("row_kind = 'holdout'")
        .join(
            read_table(spark, medium_dir, "stored_observations"),
            ["station", "station_name", "date"],
        )
        .withColumn("rule", baseline)
    )
    assert (
        mean_absolute_error(holdout_df, "predicted", "actual")
        < mean_absolute_error(holdout_df, "rule", "actual") / 2
    )


def test_wet_bulb_returns_exactly_the_missing_and_holdout_rows(spark, awkward_dir):
    expected = run_sql(
        """SELECT station, station_name, date, if(actual IS NULL, 'missing', 'holdout'), actual
           FROM (SELECT *, nullif(hourlywetbulbtemperature, 0) AS actual FROM stored_observations)
           WHERE 0 NOT IN (hourlydrybulbtemperature, hourlydewpointtemperature, hourlyrelativehumidity)
             AND (actual IS NULL OR day(date) % 5 = 0) ORDER BY ALL""",
        awkward_dir,
    )
    actual = collect_sorted(estimates.impute_wet_bulb(spark, awkward_dir))
    assert [row[:-1] for row in actual] == [
        tuple(row.values()) for row in expected.to_pylist()
    ]
    assert np.isfinite([row[-1] for row in actual]).all()


def test_wet_bulb_does_not_leak_holdout_labels(spark, small_dir):
    stored_df = read_table(spark, small_dir, "stored_observations")
    label_col = "hourlywetbulbtemperature"
    holdout_offset = F.dayofmonth("date").isin(*HOLDOUT_DAYS).cast("long") * 3
    before, after = (
        [row[-1] for row in collect_sorted(estimate_wet_bulb(df))]
        for df in (
            stored_df,
            stored_df.withColumn(label_col, F.col(label_col) + holdout_offset),
        )
    )
    assert after == pytest.approx(before)


def test_wet_bulb_falls_back_to_baseline_without_training_rows(spark):
    row = make_observation(
        "A", "2024-01-01", 70, hourlydewpointtemperature=40, hourlyrelativehumidity=33
    )
    assert collect_sorted(
        estimate_wet_bulb(store(spark, [row])), "row_kind", "predicted"
    ) == [("missing", 60)]


def test_forecast_beats_naive_previous_day_baseline(spark, medium_dir):
    forecast_df = estimates.meter_day_ahead_forecast(spark, medium_dir)
    naive_error = mean_absolute_error(forecast_df, "naive_kwh", "actual_kwh")
    assert (
        mean_absolute_error(forecast_df, "predicted_kwh", "actual_kwh")
        < 0.85 * naive_error
    )


def test_forecast_covers_hours_complete_on_both_target_and_previous_day(
    spark, awkward_dir
):
    expected = run_sql(
        f"""WITH {READINGS}, hours AS (
                SELECT meter_id, date_trunc('hour', ts) AS start, sum(kwh) AS kwh
                FROM readings WHERE on_grid GROUP BY ALL HAVING count(*) = 4)
            SELECT a.*, b.kwh AS naive FROM hours a JOIN hours b USING (meter_id)
            WHERE a.start = b.start + INTERVAL 1 DAY AND year(a.start) >= 2024 ORDER BY ALL""",
        awkward_dir,
    ).to_pylist()
    actual = collect_sorted(estimates.meter_day_ahead_forecast(spark, awkward_dir))
    assert [row[:2] for row in actual] == [
        (row["meter_id"], row["start"]) for row in expected
    ]
    assert np.allclose(
        [row[2:4] for row in actual], [(r["kwh"], r["naive"]) for r in expected]
    )
    assert np.isfinite([row[4] for row in actual]).all()


def test_forecast_does_not_leak_target_day_readings(spark, small_dir):
    intervals_df = read_table(spark, small_dir, "meter_intervals")
    target_day = date(2024, 1, 5)
    perturbed_df = intervals_df.withColumn(
        "kwh", F.col("kwh") + (F.to_date("ts") >= target_day).cast("int")
    )
    before, after = (
        [
            row[-1]
            for row in collect_sorted(forecast_day_ahead(df, date(2024, 1, 1)))
            if row[1].day <= 5
        ]
        for df in (intervals_df, perturbed_df)
    )
    assert before
    assert after == pytest.approx(before)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_days_are_assigned_to_nearest_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    days = run_sql(
        f"""WITH {READINGS} SELECT meter_id, ts::DATE AS day, list(greatest(kwh, 0) ORDER BY ts) AS kwh
            FROM readings WHERE on_grid GROUP BY ALL HAVING count(*) = 96 AND max(kwh) > 0
            ORDER BY 1, 2""",
        data_dir,
    ).to_pydict()
    hourly_kwh = np.array(days["kwh"]).reshape(-1, 24, 4).sum(axis=2)
    shapes = hourly_kwh / hourly_kwh.sum(axis=1, keepdims=True)

    meter_ids, dates, cluster_ids, distances = zip(
        *collect_sorted(estimates.meter_load_shape_clusters(spark, data_dir))
    )
    assert (list(meter_ids), list(dates)) == (days["meter_id"], days["day"])
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [
            shapes[np.array(cluster_ids) == cluster_id].mean(axis=0)
            for cluster_id in range(4)
        ]
    )
    centroid_distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assert np.allclose(
        distances, centroid_distances[np.arange(len(cluster_ids)), cluster_ids]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == cluster_ids) >= 0.99


@pytest.mark.parametrize("distinct", [0, 1, 3, 4])
def test_each_distinct_shape_gets_own_cluster_up_to_cluster_limit(spark, distinct):
    active_hours = [0] * 20 * bool(distinct) + list(range(distinct))
    rows = [
        row
        for n, hour in enumerate(active_hours)
        for row in make_day_of_readings("M", n, 4, [hour])
    ]
    clusters = cluster_load_shapes(
        portal(spark, rows + make_day_of_readings("exporter", 0, -1))
    )
    assert (
        len(set(collect_sorted(clusters.days, "cluster_id")))
        == clusters.means.count()
        == distinct
    )
    assert collect_sorted(clusters.days, "distance") == [(0,)] * len(active_hours)


def test_clustering_reseeds_empty_clusters_and_is_scale_invariant(spark):
    active_hours = [[0, 1, 2], [6, 7, 8], [12, 13, 14], [18, 19, 20]] * 3
    rows = [
        row
        for n, hours in enumerate(active_hours)
        for row in make_day_of_readings("M", n, 0.7 + n, hours)
    ]
    clusters = refine_clusters(
        daily_shapes(portal(spark, rows)), {2: [1 / 24] * 24}, clusters=4
    )
    cluster_ids = [
        cluster_id
        for _, cluster_id in collect_sorted(clusters.days, "day", "cluster_id")
    ]
    assert sorted(cluster_ids[:4]) == [0, 1, 2, 3]
    assert cluster_ids == cluster_ids[:4] * 3


def test_degree_day_fit_recovers_known_slopes(spark):
    temperatures_by_station = {
        "both": [40, 50, 60, 70, 80, 65, 55],
        "cold": [40, 50, 60] * 3,
        "flat": [40, 50] * 4,
        "undetermined": [61, 69],
    }
    observations, readings = [], []
    for station, temperatures in temperatures_by_station.items():
        for day, temperature in enumerate(temperatures):
            observations.append(
                make_observation(station, START + timedelta(day), temperature)
            )
            usage = 10 + 0.5 * max(65 - temperature, 0) + 2 * max(temperature - 65, 0)
            readings += make_day_of_readings(station, day, usage)
    meters_df = make_df(
        spark, METERS, [(station, station) for station in temperatures_by_station]
    )

    heating_cooling_fit, heating_fit = collect_sorted(
        fit_degree_days(portal(spark, readings), meters_df, store(spark, observations))
    )
    assert heating_cooling_fit[1:] == pytest.approx((7, 10, 0.5, 2, 0), abs=1e-9)
    assert heating_fit[1:] == pytest.approx((9, 10, 0.5, 0, 0), abs=1e-9)
    assert heating_fit[4] == 0


def test_clipping_iterates_and_keeps_value_at_exactly_three_sigma(spark):
    series = {"edge": [50] * 9 + [61], "nested": [50] * 30 + [60, 500, 10**14]}
    rows = [
        make_observation(station, START + timedelta(hours=hour), temperature)
        for station, temperatures in series.items()
        for hour, temperature in enumerate(temperatures)
    ]
    clipped_df = clipped_monthly_temperatures(store(spark, rows))
    assert collect_sorted(clipped_df, "station", "removed", "rounds") == [
        ("edge", 0, 0),
        ("nested", 3, 3),
    ]


def test_flags_usage_anomalies_but_not_cold_days_weekends_or_sensor_spikes(spark):
    rng = np.random.default_rng(1)
    anomaly_factors = {10: 2.5, 30: 0.2, 31: 0.2, 32: 0.2}
    observations = []
    readings = make_day_of_readings("new", 0, 500)
    for day in range(56):
        temperature = 15 if day == 20 else int(rng.integers(35, 80))
        usage = 20 + max(65 - temperature, 0) + 15 * (day % 7 >= 5) + rng.normal()
        temperatures_with_spike = [
            temperature,
            temperature,
            -60 if day == 40 else temperature,
        ]
        observations += [
            make_observation("A", START + timedelta(day, hours=n), t)
            for n, t in enumerate(temperatures_with_spike)
        ]
        readings += make_day_of_readings(
            "home", day, usage * anomaly_factors.get(day, 1)
        )[day % 3 :]
        readings += make_day_of_readings("no station", day, 0 if day == 5 else 10)
    meters_df = make_df(spark, METERS, [("home", "A"), ("new", "A")])

    scored_df = score_days(
        portal(spark, readings), meters_df, store(spark, observations)
    )
    day_offset = F.datediff("day", F.lit(START.date()))
    assert collect_sorted(
        scored_df.filter("verdict != 'normal'"), "meter_id", day_offset, "verdict"
    ) == [
        ("home", 10, "high"),
        *(("home", day, "low") for day in (30, 31, 32)),
        ("new", 0, "too_little_history"),
        ("no station", 5, "low"),
    ]


def test_classifies_every_meter_day_including_days_without_readings(spark):
    readings_by_day = {day: make_day_of_readings("M", day, 10) for day in range(30)}
    readings_by_day |= {
        0: readings_by_day[0][90:],
        5: [],
        9: make_day_of_readings("M", 9, 2_500)[:79],
        12: readings_by_day[12][:40],
    }
    readings_by_day |= {
        day: [{**row, "kwh": None} for row in readings_by_day[day]] for day in (6, 29)
    }
    readings_df = portal(
        spark, [row for rows in readings_by_day.values() for row in rows]
    )
    scored_rows = collect_sorted(
        score_days(readings_df, make_df(spark, METERS, []), store(spark, [])),
        "day",
        "verdict",
        "abnormal",
    )
    assert len(scored_rows) == 30
    anomalies = {
        5: "no_readings",
        6: "no_readings",
        9: "high",
        12: "incomplete",
        29: "no_readings",
    }
    assert [row[1:] for row in scored_rows] == [
        (anomalies.get(day, "normal"), day in anomalies) for day in range(30)
    ]


def test_detects_and_corrects_sensor_shifts_but_ignores_regional_cold_spell(spark):
    rng = np.random.default_rng(2)
    injected_shifts = {"north 1": {25: 6}, "south 4": {15: -5, 40: 8}}
    rows = []
    for region in ("north", "south"):
        regional_temperatures = (
            50 + rng.normal(0, 5, 60) - 20 * (np.arange(60) >= 30) * (region == "north")
        )
        regional_pressures = 30 + rng.normal(0, 0.15, 60)
        for station_index in range(5):
            station = f"{region} {station_index}"
            for day in range(60):
                shift = sum(
                    size
                    for start_day, size in injected_shifts.get(station, {}).items()
                    if day >= start_day
                )
                temperature = round(
                    regional_temperatures[day]
                    + station_index
                    + shift
                    + rng.normal(0, 0.5)
                )
                pressure_fields = {
                    "hourlystationpressure": regional_pressures[day]
                    - station_index
                    + rng.normal(0, 0.003)
                }
                timestamps = (
                    START + timedelta(days=day, hours=hour)
                    for hour in range(0, 24, 3 if station_index == 1 else 1)
                )
                rows += [
                    make_observation(station, ts, temperature, **pressure_fields)
                    for ts in timestamps
                ]
    stored_df = store(spark, rows)

    findings_df = detect_shifts(stored_df)
    shifts_df = findings_df.select("station", F.inline("shifts"))
    actual = collect_sorted(
        shifts_df, "station", F.datediff("shift_day", F.lit(START.date())), "shift"
    )
    assert [row[:2] for row in actual] == [
        ("north 1", 25),
        ("south 4", 15),
        ("south 4", 40),
    ]
    assert [row[2] for row in actual] == pytest.approx([6, -5, 8], abs=1)

    adjusted_df = adjust_history(stored_df, findings_df)
    assert adjusted_df.count() == len(rows)
    adjustment_counts = collect_sorted(
        adjusted_df.filter("adjustment != 0").groupBy("station", "adjustment").count()
    )
    assert [row[1] for row in adjustment_counts] == pytest.approx([6, 3, 8], abs=1)
    assert [row[2] for row in adjustment_counts] == [25 * 8, 15 * 24, 25 * 24]


def test_station_without_peers_falls_back_to_humidity_or_is_marked_unjudged(spark):
    rows = []
    for day in range(30):
        temperature = 40 + day * 7 % 20
        ts = START + timedelta(day)
        saturated_fields = {
            "hourlydewpointtemperature": temperature,
            "hourlyrelativehumidity": 100,
        }
        rows += [
            make_observation(
                "humid", ts, temperature - 2 * (day >= 18), **saturated_fields
            ),
            make_observation("bare", ts, temperature),
        ]
    stored_df = store(spark, rows)
    adjusted_df = adjust_history(stored_df, detect_shifts(stored_df))
    assert collect_sorted(
        adjusted_df.groupBy(
            "station", "status", "compared_with", F.round("adjustment")
        ).count()
    ) == [
        ("bare", "unjudged", None, None, 30),
        ("humid", "adjusted", "humidity", -2, 18),
        ("humid", "sound", "humidity", 0, 12),
    ]


def test_sample_data_shifts_match_dew_point_and_humidity_reference(spark, large_dir):
    # The reference uses the Clausius-Clapeyron relation, which the detector does not use.
    biased_stations_sql = """
        WITH days AS (
            SELECT station, date::DATE AS day, median(hourlydrybulbtemperature + 459.67 - 1.8 / (
                1.8 / (hourlydewpointtemperature + 459.67) + ln(hourlyrelativehumidity / 100) / 5350)) AS excess
            FROM stored_observations
            WHERE hourlydrybulbtemperature <> 0 AND hourlydewpointtemperature <> 0
              AND hourlyrelativehumidity BETWEEN 1 AND 100
            GROUP BY 1, 2),
        lasting AS (
            SELECT *, day = min(day) OVER (PARTITION BY station) AS is_first FROM days
            QUALIFY abs(excess) > 2 AND abs(median(excess) OVER (
                PARTITION BY station ORDER BY day ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING)) > 2)
        SELECT station, min(day) AS first_day, median(excess) AS size, bool_or(is_first) AS always_off
        FROM lasting GROUP BY station HAVING count(*) >= 7 ORDER BY station"""
    biased_stations = run_sql(biased_stations_sql, large_dir).to_pylist()
    findings_df = materialize(
        detect_shifts(read_table(spark, large_dir, "stored_observations")), "findings"
    )
    assert collect_sorted(findings_df.filter("abs(present_bias) > 2"), "station") == [
        (row["station"],) for row in biased_stations
    ]

    actual = collect_sorted(findings_df, "station", F.inline("shifts"))
    expected = [row for row in biased_stations if not row["always_off"]]
    assert [row[0] for row in actual] == [row["station"] for row in expected] != []
    for (_, day, size), expected_shift in zip(actual, expected):
        assert abs(day - expected_shift["first_day"]) <= timedelta(2)
        assert size == pytest.approx(expected_shift["size"], abs=1)
