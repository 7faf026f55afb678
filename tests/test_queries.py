"""Compare each exact query with its DuckDB reference SQL on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gaugebook.queries import (
    audits,
    audits_sql,
    cleaning,
    cleaning_sql,
    files,
    files_sql,
    imports,
    imports_sql,
    maintenance,
    maintenance_sql,
    meters,
    meters_sql,
    planning,
    planning_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    weather,
    weather_sql,
)
from tests.comparison import assert_matches_sql

QUERY_SQL_PAIRS = [
    (imports.incremental_import, imports_sql.AREA_LOAD_SUMMARY),
    (imports.incremental_import_all_stations, imports_sql.OBSERVATIONS_AFTER_IMPORT),
    (imports.import_from_service, imports_sql.ROWS_AFTER_TWO_DOWNLOADS),
    (imports.import_added_measure, imports_sql.OBSERVATIONS_WITH_CLOUD_BASE),
    (imports.onboard_new_stations, imports_sql.NEW_STATION_LOADS),
    (imports.first_import_from_files, imports_sql.OBSERVATIONS_FROM_FILES),
    (imports.replay_scheduled_imports, imports_sql.WEEKLY_LOADS),
    (imports.station_catalog_bootstrap, imports_sql.CATALOG_ENTRIES),
    (imports.backfill_station_history, imports_sql.EXTRA_STATION_HISTORY),
    (imports.backfill_area_stations, imports_sql.AREA_HISTORY),
    (imports.monthly_meter_import, imports_sql.METER_LINES_AFTER_IMPORT),
    (planning.plan_requests, planning_sql.STATION_REQUESTS),
    (planning.plan_monthly_chunks, planning_sql.MONTHLY_CHUNKS),
    (planning.plan_meter_months, planning_sql.PENDING_METER_MONTHS),
    (planning.plan_requested_backfills, planning_sql.MISSING_RANGES),
    (planning.search_stations, planning_sql.MATCHING_ENTRIES),
    (files.fetch_payloads, files_sql.FETCH_OUTCOMES),
    (files.read_observation_files, files_sql.DOWNLOADED_RECORDS),
    (files.meter_folder_union, files_sql.ALL_METER_LINES),
    (files.header_drift_report, files_sql.HEADER_LAYOUTS),
    (files.meter_missing_months, files_sql.MONTHS_WITHOUT_DATA),
    (files.slice_archive, files_sql.REQUESTED_ARCHIVE_ROWS),
    (files.land_raw_observations, files_sql.LANDED_ROWS),
    (cleaning.parse_measures, cleaning_sql.TYPED_MEASURES),
    (cleaning.clean_observations, cleaning_sql.CLEAN_OBSERVATIONS),
    (cleaning.clean_keep_missing, cleaning_sql.OBSERVATIONS_WITH_NULLS),
    (cleaning.clean_hourly_rounded, cleaning_sql.HOURLY_OBSERVATIONS),
    (cleaning.quarantine_observations, cleaning_sql.INVALID_CELLS),
    (cleaning.dirty_columns_by_file, cleaning_sql.DIRTY_COLUMNS),
    (cleaning.scrub_sign_loss, cleaning_sql.SCRUB_MISMATCHES),
    (cleaning.source_priority_conflicts, cleaning_sql.PRIORITY_CONFLICTS),
    (cleaning.measure_code_profile, cleaning_sql.LETTER_CODES),
    (cleaning.import_row_accounting, cleaning_sql.ROW_OUTCOMES),
    (maintenance.append_unique_checked, maintenance_sql.BATCH_VALIDATION_RESULTS),
    (maintenance.append_skip_existing, maintenance_sql.REPLAY_COUNTS),
    (maintenance.upsert_corrections, maintenance_sql.MERGED_OBSERVATIONS),
    (maintenance.unify_station_names, maintenance_sql.OBSERVATIONS_WITH_CURRENT_NAMES),
    (maintenance.refresh_station_catalog, maintenance_sql.CATALOG_CHANGES),
    (maintenance.meter_revision_upsert, maintenance_sql.MERGED_READINGS),
    (maintenance.repair_meter_folders, maintenance_sql.REPAIRED_METER_MONTHS),
    (audits.station_freshness, audits_sql.STATION_LAGS),
    (audits.missing_day_ranges, audits_sql.DAY_GAPS),
    (audits.monthly_coverage, audits_sql.HOUR_COVERAGE),
    (audits.missed_corrections, audits_sql.MISSED_REPORTS),
    (audits.meter_month_completeness, audits_sql.INTERVAL_COVERAGE),
    (audits.implausible_readings, audits_sql.RULE_VIOLATIONS),
    (audits.stuck_sensor_runs, audits_sql.STUCK_RUNS),
    (weather.daily_weather_summary, weather_sql.DAILY_SUMMARY),
    (weather.monthly_degree_days, weather_sql.DEGREE_DAYS),
    (weather.hourly_grid_interpolated, weather_sql.HOURLY_GRID),
    (weather.area_hourly_weather, weather_sql.AREA_TEMPERATURES),
    (weather.daily_temperature_anomalies, weather_sql.TEMPERATURE_ANOMALIES),
    (weather.rain_events, weather_sql.RAIN_EVENTS),
    (weather.temperature_outlier_clipping, weather_sql.CLIPPED_TEMPERATURES),
    (weather.station_identity_groups, weather_sql.STATION_SITES),
    (meters.meter_monthly_usage, meters_sql.MONTHLY_USAGE),
    (meters.meter_load_profile, meters_sql.LOAD_PROFILE),
    (meters.meter_weather_asof, meters_sql.READINGS_WITH_TEMPERATURE),
    (meters.usage_by_temperature, meters_sql.USAGE_PER_BAND),
    (meters.meter_degree_day_model, meters_sql.DEGREE_DAY_FITS),
    (streams.stream_new_meter_files, streams_sql.DATED_METER_LINES),
    (streams.stream_complete_days, streams_sql.CLOSED_DAY_OBSERVATIONS),
    (streams.stream_upsert_observations, streams_sql.RANKED_OBSERVATIONS),
    (streams.stream_station_watermarks, streams_sql.STATION_PROGRESS),
    (streams.stream_settled_months, streams_sql.CLOSED_MONTH_TOTALS),
    (streams.stream_station_outages, streams_sql.STATION_OUTAGES),
    (steps.read_station_catalog, steps_sql.PUBLISHED_ENTRIES),
    (steps.read_csv_folder, steps_sql.METER_FILE_TEXT),
    (steps.select_stations, steps_sql.AREA_ENTRIES),
    (steps.filter_report_types, steps_sql.REPORT_ROWS),
    (steps.attach_station_name, steps_sql.ROWS_WITH_STATION_NAME),
    (steps.dedupe_text_priority, steps_sql.DEDUPED_BY_TEXT_PRIORITY),
    (steps.dedupe_numeric_priority, steps_sql.DEDUPED_BY_NUMERIC_PRIORITY),
    (steps.clean_file_scrub, steps_sql.FILE_SCRUBBED_OBSERVATIONS),
    (steps.last_days, steps_sql.LAST_DAYS),
    (steps.trim_last_day, steps_sql.COMPLETE_DAY_OBSERVATIONS),
    (steps.load_summary, steps_sql.COMPLETE_DAY_SUMMARY),
    (steps.high_watermarks, steps_sql.STORED_WATERMARKS),
    (steps.file_watermark, steps_sql.FOLDER_WATERMARKS),
    (steps.day_spine, steps_sql.REQUESTED_DAYS),
    (steps.month_bounds, steps_sql.REQUESTED_MONTHS),
    (steps.sort_observations, steps_sql.SORTED_OBSERVATIONS),
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run all selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(query_fn, sql, data_dir):
        assert_matches_sql(query_fn(spark, data_dir), sql, data_dir)

    pool = ThreadPoolExecutor(4)
    futures = {}
    for item in request.session.items:
        if item.function is test_result_equals_sql:
            query_fn, sql, dir_fixture = (
                item.callspec.params[name] for name in ("run", "sql", "folder")
            )
            futures[query_fn, sql, dir_fixture] = pool.submit(
                compare, query_fn, sql, request.getfixturevalue(dir_fixture)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "run, sql",
    QUERY_SQL_PAIRS,
    ids=[query_fn.__name__ for query_fn, _ in QUERY_SQL_PAIRS],
)
@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_result_equals_sql(comparisons, run, sql, folder):
    comparisons[run, sql, folder].result()


def test_area_backfill_is_sorted_by_source(spark, awkward_dir):
    sources = [
        row.source
        for row in imports.backfill_area_stations(spark, awkward_dir).collect()
    ]
    assert len(set(sources)) > 2
    assert sources == sorted(sources)


def test_sorted_export_is_ordered_by_time_then_source_with_nulls_last(
    spark, awkward_dir
):
    rows = steps.sort_observations(spark, awkward_dir).collect()
    sort_keys = [(row.date, row.source is None, row.source or "") for row in rows]
    assert sort_keys == sorted(sort_keys)
