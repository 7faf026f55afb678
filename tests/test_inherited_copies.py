"""Tests that existing duplicates in a table do not block later loads. All rows and responses are synthetic."""

from datetime import date

import pytest

from gaugebook import schemas
from gaugebook.queries import imports, maintenance, workbench
from gaugebook.sources.writes import KeyConstraintError, append_unique
from tests.builders import (
    TEMPERATURE,
    archive,
    at,
    catalog,
    make_df,
    make_observation,
    report,
    store,
    collect_sorted,
)

DUPLICATES = [
    make_observation("A", f"2024-01-01T0{hour}:00", station_name="HOUSTON")
    for hour in (0, 0, 1, 1, 2, 2)
]


def write_folder_with_duplicates(spark, folder) -> str:
    times = ["2024-01-01T00:00:00", "2024-01-02T00:00:00", "2024-01-03T00:00:00"]
    lines = [f"A,{time},FM-15,51,900" for time in times[1:]]
    body = "\n".join(
        ["STATION,DATE,REPORT_TYPE,HourlyDryBulbTemperature,HourlyCloudBase", *lines]
    )
    request = {
        "station": "A",
        "start_date": date(2024, 1, 2),
        "end_date": workbench.RUN_DATE,
    }
    response = {**request, "response_id": 1, "status": 200, "body": body}
    reports = [
        *(report("A", time, "51") for time in times),
        report("A", "2024-01-01T01:00:00"),
    ]
    tables = {
        "stations": catalog(spark, ("A", "HOUSTON")),
        "extra_stations": make_df(spark, schemas.EXTRA_STATIONS, []),
        "catalog_lines": make_df(spark, schemas.CATALOG_LINES, []),
        "stored_observations": store(spark, DUPLICATES),
        "raw_observations": archive(spark, reports),
        "monthly_responses": make_df(spark, schemas.SERVICE_RESPONSES, [response]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_folder_with_duplicates(spark, tmp_path_factory.mktemp("copies"))


def test_service_import_succeeds_with_existing_duplicates(spark, data_dir):
    assert collect_sorted(
        imports.import_from_service(spark, data_dir), "date", TEMPERATURE
    ) == [(at("2024-01-02"), 51)]


def test_existing_duplicates_in_appended_time_range_are_logged(spark, data_dir, caplog):
    new_rows = [
        {**DUPLICATES[0], "date": at(time)}
        for time in ("2024-01-01T00:30", "2024-01-01T01:30")
    ]
    append_unique(
        store(spark, new_rows), workbench.copy_observation_table(spark, data_dir)
    )
    assert "already held null or repeated keys" in caplog.text


def test_new_duplicate_is_still_rejected(spark, data_dir):
    with pytest.raises(KeyConstraintError):
        append_unique(
            store(spark, DUPLICATES[:1]),
            workbench.copy_observation_table(spark, data_dir),
        )


def test_upsert_deduplicates_updated_keys_and_adds_no_duplicates(spark, data_dir):
    merged = collect_sorted(
        maintenance.upsert_corrections(spark, data_dir), "outcome", TEMPERATURE
    )
    assert merged == [
        *[("inserted", 51)] * 2,
        *[("kept", 50)] * 2,
        *[("unchanged", 50)] * 2,
        ("updated", 51),
    ]


def test_added_measure_is_null_for_existing_duplicates(spark, data_dir):
    assert collect_sorted(
        imports.import_added_measure(spark, data_dir), "hourlycloudbase"
    ) == [*[(None,)] * 6, (900,)]


def test_key_validation_skips_history_before_import_range(spark, data_dir, caplog):
    assert collect_sorted(
        imports.incremental_import(spark, data_dir), "min_date", "max_date"
    ) == [(at("2024-01-02"),) * 2]
    assert "already held" not in caplog.text


def test_all_stations_import_preserves_existing_rows(spark, data_dir):
    rows = collect_sorted(imports.incremental_import_all_stations(spark, data_dir))
    assert rows == collect_sorted(
        store(
            spark,
            [
                *DUPLICATES,
                make_observation("A", "2024-01-02", 51, station_name="HOUSTON"),
            ],
        )
    )
