"""Edge-case tests for the built-in queries, using small synthetic inputs and hand-calculated results."""

from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from gaugebook.jobs.repair import replay_archive
from gaugebook.queries import (
    audits,
    cleaning,
    files,
    imports,
    maintenance,
    meters,
    planning,
    weather,
)
from gaugebook.schemas import MEASURES
from gaugebook.sources.dataset import TABLE_SCHEMAS
from gaugebook.sources.table import Table
from tests.builders import (
    TEMPERATURE,
    archive,
    at,
    catalog,
    make_observation,
    reading,
    report,
    store,
    collect_sorted,
)

day = date.fromisoformat
START = at("2023-03-01")


def hours(count: float):
    return START + timedelta(hours=count)


def make_catalog_entries(*entries: str) -> list[dict]:
    """Build station catalog rows from ``"id"``, ``"id=name"`` or ``"awsmsc-wban"`` strings."""
    rows = []
    for entry in entries:
        key, _, name = entry.partition("=")
        awsmsc, _, wban = key.partition("-")
        rows.append(
            {
                "awsmsc": awsmsc,
                "wban": wban,
                "station": awsmsc + wban,
                "name": name or f"NAME {key}",
            }
        )
    return rows


def requests(*ranges: tuple) -> list[dict]:
    return [
        {"station": key, "start_date": start and day(start), "end_date": day(end)}
        for key, start, end in ranges
    ]


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query on the given tables. Each table's first column defaults to the row index."""

    def run_query(query, **tables) -> list[tuple]:
        for name, schema in TABLE_SCHEMAS.items():
            rows = [
                {schema.names[0]: index, **row}
                for index, row in enumerate(tables.get(name, []))
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, to_arrow_schema(schema)),
                tmp_path / f"{name}.parquet",
            )
        return collect_sorted(query(spark, str(tmp_path)))

    return run_query


def test_freshness_counts_report_days_after_watermark_through_run_date(result):
    times = [
        "2024-01-07T23:00",
        "2024-01-08T00:00",
        "2024-01-08T01:00",
        "2024-01-10T23:59",
        "2024-01-11T00:00",
    ]
    assert result(
        audits.station_freshness,
        stations=make_catalog_entries("A", "B", "C"),
        stored_observations=[
            make_observation("A", "2024-01-07T01:00"),
            make_observation("C", "2024-01-12"),
        ],
        raw_observations=[
            *(report("A", f"{time}:00") for time in times),
            report("B", "1999-12-31T00:00:00"),
        ],
    ) == [
        ("A", at("2024-01-07T01:00"), 3, at("2024-01-10T23:59"), 2),
        ("B", None, None, at("1999-12-31"), 0),
        ("C", at("2024-01-12"), -2, None, 0),
    ]


def test_missing_day_ranges_finds_gaps_between_observed_days(result):
    stored = [
        make_observation("A", time)
        for time in ("2024-02-27", "2024-02-28T23:59", "2024-03-01", "2024-03-05")
    ]
    assert result(audits.missing_day_ranges, stored_observations=stored) == [
        ("A", day("2024-02-29"), day("2024-02-29"), 1),
        ("A", day("2024-03-02"), day("2024-03-04"), 3),
    ]


def test_coverage_includes_empty_months_and_counts_distinct_hours(result):
    stored = [
        make_observation("A", time)
        for time in ("2023-01-30T05:10", "2023-01-30T05:50", *map(hours, range(24)))
    ]
    assert result(audits.monthly_coverage, stored_observations=stored) == [
        ("A", day("2023-01-01"), 48, 1, 0, 1 / 48),
        ("A", day("2023-02-01"), 672, 0, 0, 0),
        ("A", day("2023-03-01"), 24, 24, 1, 1),
    ]


def test_missed_corrections_are_detected_through_end_of_last_stored_day(result):
    raw = [
        report("A", "2023-03-01T00:00:00"),
        report("A", "2023-03-01T01:00:00", "1.2.3", hourlywindspeed="4"),
        report("A", "2023-03-01T23:00:00"),
        report("A", "2023-03-02T00:00:00"),
    ]
    stored = [
        make_observation("A", hours(0)),
        make_observation("A", hours(0), 9, station_name=""),
        make_observation("A", hours(1)),
    ]
    assert result(
        audits.missed_corrections, raw_observations=raw, stored_observations=stored
    ) == [
        ("A", hours(1), 1, "changed", f"{TEMPERATURE},hourlywindspeed"),
        ("A", hours(23), 2, "absent", None),
    ]


def test_month_completeness_includes_gaps_at_month_boundaries(result):
    february = [reading("M", hours(-n / 4)) for n in range(1, 28 * 96 + 1)]
    april = [
        reading("M", "2023-04-01T00:15", flag="E"),
        reading("M", "2023-04-02T00:07"),
    ]
    excluded = [
        reading("M", "2023-04-20"),
        reading("M", "2023-04-20", None),
        reading("M", "2024-01-01"),
    ]
    assert result(
        audits.meter_month_completeness, meter_intervals=february + april + excluded
    ) == [
        ("M", day("2023-02-01"), 2688, 2688, 0, 0, 0, True),
        ("M", day("2023-03-01"), 2976, 0, 0, 0, 2976, False),
        ("M", day("2023-04-01"), 2880, 1, 1, 1, 2878, False),
    ]


def test_boundary_values_and_zeros_are_plausible(result):
    stored = [
        make_observation(
            "A",
            hours(0),
            135,
            hourlyrelativehumidity=100,
            hourlywinddirection=360,
            hourlywindspeed=9,
        ),
        make_observation("A", hours(1), -80),
        make_observation("A", hours(2), 0, hourlydewpointtemperature=5),
        make_observation(
            "A",
            hours(3),
            -81,
            hourlydewpointtemperature=-80,
            hourlyrelativehumidity=101,
        ),
        make_observation(
            "A",
            hours(4),
            hourlywinddirection=-1,
            hourlywindspeed=9,
            hourlywindgustspeed=8,
        ),
    ]
    assert [
        row[2:]
        for row in result(audits.implausible_readings, stored_observations=stored)
    ] == [
        (hours(3), "dew_above_air", -80),
        (hours(3), "humidity_range", 101),
        (hours(3), "temperature_range", -81),
        (hours(4), "direction_range", -1),
        (hours(4), "gust_below_wind", 8),
    ]


def test_stuck_sensor_run_requires_twelve_hours_without_long_gaps(result):
    series = {
        "exact": [21, 24, 27, 30, 33],
        "short": [0, 3, 6, 9, 11.99],
        "broken": [0, 3, 6.01, 9, 12],
    }
    stored = [
        make_observation(station, hours(n))
        for station, offsets in series.items()
        for n in offsets
    ]
    actual = result(
        audits.stuck_sensor_runs,
        stored_observations=[*stored, make_observation("exact", hours(25), 0)],
    )
    assert actual == [("exact", hours(21), hours(33), 50, 5)]


def test_header_drift_reports_missing_and_extra_columns(result):
    contents = {"a.csv": '"TS",x,kwh,x\r\n1', "b.csv": '"TS",x,kwh,x', "c.txt": "y"}
    assert result(
        files.header_drift_report,
        meter_files=[
            {"file_name": name, "content": content}
            for name, content in contents.items()
        ],
        service_responses=[{"status": 200}, {"status": 404, "body": "gone"}],
    ) == [
        ("meter", '"TS",x,kwh,x', 2, "flag,meter_id", "x"),
        (
            "weather",
            "",
            1,
            ",".join(["date", *MEASURES, "report_type", "source", "station"]),
            "",
        ),
    ]


def test_missing_months_are_limited_to_folder_date_range(result):
    contents = {
        "20230115.csv": "h\n1",
        "20230301.csv": "h\r\n\r\n",
        "20230401.csv": "",
        "20230402.csv": "h\n ",
    }
    contents["20231301.csv"] = ""
    rows = [
        {"folder": "M", "file_name": name, "content": content}
        for name, content in contents.items()
    ]
    assert result(files.meter_missing_months, meter_files=rows) == [
        ("M", day("2023-02-01"), day("2023-02-28"), "no_file"),
        ("M", day("2023-03-01"), day("2023-03-31"), "empty_file"),
    ]


def test_daily_summary_sums_hourly_max_precipitation(result):
    stored = [
        make_observation("A", hours(1.1), 60, hourlyprecipitation=0.25),
        make_observation(
            "A", hours(1.9), 0, hourlyprecipitation=0.5, hourlywindgustspeed=20
        ),
        make_observation(
            "A", hours(2), 60, hourlyprecipitation=0.25, hourlywindspeed=9
        ),
        make_observation("A", hours(3), -3),
        make_observation("A", hours(3), 99, station_name=""),
        make_observation("A", hours(24), 0),
    ]
    assert result(weather.daily_weather_summary, stored_observations=stored) == [
        ("A", day("2023-03-01"), 4, -3, 60, 39, hours(1.1), 0.75, 20),
        ("A", day("2023-03-02"), 1, None, None, None, None, 0, 0),
    ]


def test_cumulative_degree_days_reset_each_year(result):
    days = [
        ("2022-11-01", 50),
        ("2022-11-01T02:00", 55),
        ("2022-12-01", 70),
        ("2022-12-02", 0),
        ("2023-01-01", 64),
    ]
    assert result(
        weather.monthly_degree_days,
        stored_observations=[make_observation("A", *row) for row in days],
    ) == [
        ("A", day("2022-11-01"), 1, 12.5, 0, 12.5, 0),
        ("A", day("2022-12-01"), 1, 0, 5, 12.5, 5),
        ("A", day("2023-01-01"), 1, 1, 0, 1, 0),
    ]


def test_hourly_grid_interpolates_gaps_of_at_most_six_hours(result):
    stored = [
        make_observation("A", hours(n), degrees)
        for n, degrees in [(20, 9), (20.5, 11), (27, 17), (30, 0), (35, 1)]
    ]
    assert [
        row[1:]
        for row in result(weather.hourly_grid_interpolated, stored_observations=stored)
    ] == [
        (hours(20), 10, "observed"),
        *((hours(n), n - 10, "interpolated") for n in range(21, 27)),
        (hours(27), 17, "observed"),
        *((hours(n), None, "missing") for n in range(28, 35)),
        (hours(35), 1, "observed"),
    ]


def test_area_weather_weights_stations_equally(result):
    assert result(
        weather.area_hourly_weather,
        stations=make_catalog_entries("A=OTHER", "A=HOUSTON", "B-1", "C=Houston"),
        extra_stations=[{"awsmsc": "B", "wban": "1"}, {"awsmsc": "D", "wban": "1"}],
        stored_observations=[
            make_observation(station, hours(n / 10), degrees)
            for n, (station, degrees) in enumerate(
                [("A", 10), ("A", 20), ("A", 30), ("B1", 40), ("C", 99), ("D1", 99)]
            )
        ],
    ) == [(START, 2, 30, 30, 20, 40)]


def test_anomalies_use_thirty_day_trailing_mean_and_exclude_ties_from_record_highs(
    result,
):
    days = [
        ("2022-03-01", 10),
        ("2022-03-31", 40),
        ("2022-04-01", 5),
        ("2023-03-01", 40),
    ]
    actual = result(
        weather.daily_temperature_anomalies,
        stored_observations=[make_observation("A", *row) for row in days],
    )
    assert [row[2:] for row in actual] == [
        (10, 0, None, 30, -20, False),
        (40, 1, 10, 30, 10, True),
        (5, 1, 40, 5, 0, False),
        (40, 0, None, 30, 10, False),
    ]


def test_rain_events_split_after_six_dry_hours_but_not_five(result):
    amounts = [(20, 0.25), (20.5, 0.5), (26, 0.5), (30, 0), (33, 0.25)]
    stored = [
        make_observation("A", hours(n), hourlyprecipitation=amount)
        for n, amount in amounts
    ]
    assert result(weather.rain_events, stored_observations=stored) == [
        ("A", hours(20), hours(26), 2, 1, 0.5, hours(20)),
        ("A", hours(33), hours(33), 1, 0.25, 0.25, hours(33)),
    ]


def test_station_identity_groups_are_transitive_and_ignore_placeholder_ids(result):
    assert result(
        weather.station_identity_groups,
        stations=make_catalog_entries("1-a", "2-a", "2-99999", "3-99999", "1-a"),
        stored_observations=[
            make_observation("2a", hours(1)),
            make_observation("299999", hours(5)),
        ],
    ) == [
        *((key, "1a", 3, hours(1), hours(5)) for key in ("1a", "299999", "2a")),
        ("399999", "399999", 1, None, None),
    ]


def test_monthly_usage_uses_latest_revision_and_earliest_peak(result):
    values = [(0, 9.0), (0, 2.0), (0.1, 2.0), (1, -0.5), (2, 7.0), (2, None)]
    rows = [
        reading("M", hours(n), kwh, flag="E" if n == 1 else "e") for n, kwh in values
    ]
    actual = result(
        meters.meter_monthly_usage, meter_intervals=[*rows, reading("M", "2024-01-01")]
    )
    assert actual == [("M", day("2023-03-01"), 3, 4, 0.5, 1, 8, START)]


def test_load_profile_floors_time_to_slot_and_starts_weekend_at_midnight(result):
    values = [
        ("2023-03-02T23:45", 1.0),
        ("2023-03-03T23:59", -2.0),
        ("2023-03-04T00:00", 3.0),
    ]
    assert result(
        meters.meter_load_profile,
        meter_intervals=[reading("M", *row) for row in values],
    ) == [
        ("M", "weekday", 95, 2, -0.5, -2, 1),
        ("M", "weekend", 0, 1, 3, 3, 3),
    ]


def test_usage_by_temperature_floors_to_band_and_excludes_incomplete_days(result):
    assert result(
        meters.usage_by_temperature,
        meters=[{"meter_id": "M", "station": "A"}],
        meter_intervals=[
            reading("M", hours(n / 4), -1.0 if n == 0 else 0.5)
            for n in range(3 * 96 - 1)
        ],
        stored_observations=[
            make_observation("A", hours(n), t)
            for n, t in [(0, -2), (1, 1), (24, -5), (48, -5)]
        ],
    ) == [("M", -5, 2, 47.75, 48)]


def test_slice_archive_deduplicates_overlapping_requests_and_ignores_invalid_ranges(
    result,
):
    times = [
        "2023-02-27T23:59:59",
        "2023-02-28 00:00:00",
        "2023-03-01T23:59:59",
        "2023-03-02T00:00:00",
    ]
    times += ["2023-02-29T00:00:00"]
    date_ranges = [("2023-02-28", "2023-03-01"), ("2023-03-01", "2023-03-01")]
    date_ranges += [("2023-03-03", "2023-03-02"), (None, "2023-03-02")]
    assert result(
        files.slice_archive,
        raw_observations=[
            report("A", time, " 5s", report_type="SOD") for time in times
        ],
        range_requests=requests(*(("A", *date_range) for date_range in date_ranges)),
    ) == [(n, "A", at(times[n]), "SOD", "7", " 5s", None) for n in (1, 2)]


def test_search_stations_returns_one_row_per_entry_and_matching_pattern(result):
    actual = result(
        planning.search_stations,
        stations=make_catalog_entries("A=HOUSTON/SUGAR", "B= HOUSTON X", "C=Houston"),
    )
    assert [row[::2] for row in actual] == [
        ("HOUSTON", "A"),
        ("HOUSTON", "B"),
        ("SUGAR", "A"),
        ("^HOUSTON[ /]", "A"),
    ]


def cells(*raw_values: str | None, **overrides) -> list[dict]:
    return [report(None, None, value, **overrides) for value in raw_values]


def test_whitespace_only_value_is_dirty_but_padded_number_is_not(result):
    raw = cells(" ", "5d", " -1e3 ", "", None) + cells(".5", "+5.", file_id=2)
    assert result(cleaning.dirty_columns_by_file, raw_observations=raw) == [
        (1, TEMPERATURE, 2, 3)
    ]


def test_sign_loss_affects_only_files_with_dirty_values(result):
    raw = cells("-5", "1e3", "-3s", "41s", "1.2.3") + cells("-5", file_id=2)
    actual = result(cleaning.scrub_sign_loss, raw_observations=raw)
    assert [row[2:] for row in actual] == [
        (1, "-5", -5, 5),
        (1, "1e3", 1_000, 13),
        (1, "-3s", -3, 3),
    ]


def test_code_profile_is_case_sensitive_and_counts_distinct_stations(result):
    raw = [
        *cells("S", "-", "1.2.3"),
        *(report("A", None, value) for value in ("41s", " -s", "4s")),
    ]
    assert result(cleaning.measure_code_profile, raw_observations=raw) == [
        (TEMPERATURE, "S", 1, 0, 0),
        (TEMPERATURE, "s", 3, 2, 1),
    ]


def test_string_and_numeric_priorities_conflict_only_when_selecting_different_rows(
    result,
):
    sources = [(0, "7"), (0, "10"), (1, "7"), (1, "07"), (2, "07"), (2, "7"), (3, "O")]
    raw = [report("A", hours(n).isoformat(), source=source) for n, source in sources]
    assert result(cleaning.source_priority_conflicts, raw_observations=raw) == [
        ("A", hours(0), 2, 0, "7", 1, "10"),
        ("A", hours(1), 2, 2, "7", 3, "07"),
        ("A", hours(3), 1, 6, "O", None, None),
    ]


def test_row_accounting_assigns_first_matching_outcome(result):
    raw = [
        report("A", f"2024-01-{day_of_month:02d}T23:00:00")
        for day_of_month in (7, 8, 8, 10, 11)
    ]
    raw += [
        report(None, "never"),
        *(
            report("A", time, report_type="SOD")
            for time in ("never", "2024-01-12T00:00:00")
        ),
    ]
    tables = {
        "stations": make_catalog_entries("A"),
        "stored_observations": [make_observation("A", "2024-01-07")],
    }
    assert result(cleaning.import_row_accounting, raw_observations=raw, **tables) == [
        (None, "unknown_station", 1, None),
        ("A", "after_range", 1, day("2024-01-11")),
        ("A", "bad_time", 1, None),
        ("A", "before_range", 1, day("2024-01-07")),
        ("A", "held_back", 1, day("2024-01-10")),
        ("A", "loaded", 1, day("2024-01-08")),
        ("A", "other_type", 1, day("2024-01-12")),
        ("A", "superseded", 1, day("2024-01-08")),
    ]


def test_append_unique_rejects_overlaps_and_existing_keys_but_accepts_adjacent_ranges(
    result,
):
    first, second = "2023-03-01", "2023-03-02"
    adjacent = [("A", first, first), ("A", second, second)]
    overlapping = [("B", first, second), ("B", second, second)]
    assert result(
        maintenance.append_unique_checked,
        stations=make_catalog_entries("A", "B", "C"),
        raw_observations=[
            report(station, f"{obs_date}T00:00:00")
            for station in "ABC"
            for obs_date in (first, second)
        ],
        range_requests=requests(*adjacent, *overlapping, ("C", first, second)),
        stored_observations=[
            make_observation("A", first, station_name="OLD"),
            make_observation("C", first),
        ],
    ) == [("A", 2, 0, 0, True, 3), ("B", 3, 1, 0, False, 0), ("C", 2, 0, 1, False, 1)]


def test_replay_archive_is_idempotent(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(
        store(
            spark,
            [
                make_observation("A", hours(0), 1),
                make_observation("A", hours(1), station_name="OLD"),
            ],
        )
    )
    inputs = (
        archive(spark, [report("A", hours(n).isoformat()) for n in (0, 1, 1)]),
        catalog(spark, "A"),
        table,
    )
    assert collect_sorted(replay_archive(*inputs)) == [
        ("A", "NAME A", 1, 1, 1, 2),
        ("A", "OLD", 1, 0, 0, 1),
    ]
    assert collect_sorted(replay_archive(*inputs)) == [
        ("A", "NAME A", 2, 0, 2, 2),
        ("A", "OLD", 1, 0, 0, 1),
    ]


def test_scheduled_replay_applies_midnight_arrival_cutoff_and_does_not_backfill(result):
    arrivals = [
        ("12-01T10", "12-02T00:00:00"),
        ("12-06T10", "12-06T23:59:59"),
        ("12-01T11", "12-07T00:00:00"),
        ("12-03T10", "12-07T00:00:00"),
        ("12-08T10", "12-14T00:00:00"),
    ]
    raw = [
        report("A", f"2023-{time}:00:00", received_at=at(f"2023-{arrival}"))
        for time, arrival in arrivals
    ]
    assert result(
        imports.replay_scheduled_imports,
        raw_observations=raw,
        stations=make_catalog_entries("A"),
    ) == [
        (
            day("2023-12-06"),
            "A",
            day("2000-01-01"),
            1,
            at("2023-12-01T10:00"),
            at("2023-12-01T10:00"),
        ),
        (
            day("2023-12-13"),
            "A",
            day("2023-12-02"),
            1,
            at("2023-12-03T10:00"),
            at("2023-12-03T10:00"),
        ),
        (
            day("2023-12-20"),
            "A",
            day("2023-12-04"),
            1,
            at("2023-12-06T10:00"),
            at("2023-12-06T10:00"),
        ),
    ]
