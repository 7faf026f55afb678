"""Test physical plan properties that affect performance at scale but are not visible in results."""

import re

import pytest

from gaugebook.queries import (
    audits,
    cleaning,
    files,
    imports,
    imports_sql,
    meters,
    planning,
    weather,
)
from tests.comparison import assert_matches_sql
from tests.plans import physical_plan


def shuffle_keys(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*?)\)", plan)
    ]


@pytest.mark.parametrize(
    "run",
    [
        cleaning.clean_observations,
        cleaning.import_row_accounting,
        files.slice_archive,
        planning.plan_requested_backfills,
        audits.stuck_sensor_runs,
        weather.hourly_grid_interpolated,
        meters.meter_weather_asof,
    ],
)
def test_core_queries_avoid_python_udfs_cross_joins_and_single_partition_shuffles(
    spark, small_dir, run
):
    plan = physical_plan(run(spark, small_dir))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "run",
    [cleaning.clean_observations, audits.stuck_sensor_runs, meters.meter_weather_asof],
)
def test_unaggregated_rows_are_never_shuffled_by_station_or_meter_alone(
    spark, small_dir, run
):
    lines = physical_plan(run(spark, small_dir)).splitlines()
    single_key_shuffle_indices = [
        n
        for n, line in enumerate(lines)
        if shuffle_keys(line) in ([["station"]], [["meter_id"]])
    ]
    assert any(len(keys) > 1 for keys in shuffle_keys("\n".join(lines)))
    # A single-key shuffle is allowed only if an aggregate between it and its scans reduces the rows.
    for start in single_key_shuffle_indices:
        assert "Aggregate" in next(
            line for line in lines[start:] if re.search("Aggregate|Scan", line)
        )


def test_cleaning_pushes_down_filter_and_deduplicates_before_its_only_shuffle(
    spark, small_dir
):
    result_df = cleaning.clean_keep_missing(spark, small_dir)
    plan = physical_plan(result_df)
    assert shuffle_keys(plan) == [["date", "station"]]
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)
    assert "In(report_type, [FM-12,FM-15,FM-16])" in physical_plan(
        result_df, "formatted"
    )


def test_daily_summary_needs_one_shuffle(spark, small_dir):
    plan = physical_plan(weather.daily_weather_summary(spark, small_dir))
    assert shuffle_keys(plan) == [["station", "day"]]


def test_planning_prunes_observation_scan_to_station_and_date(spark, small_dir):
    plan = physical_plan(planning.plan_requests(spark, small_dir), "formatted")
    assert "ReadSchema: struct<station:string,date:timestamp_ntz>" in plan


@pytest.mark.usefixtures("without_broadcasts")
def test_import_matches_sql_with_broadcast_joins_disabled(spark, awkward_dir):
    result_df = imports.incremental_import_all_stations(spark, awkward_dir)
    assert_matches_sql(result_df, imports_sql.OBSERVATIONS_AFTER_IMPORT, awkward_dir)
