"""Test date range and month planning against hand-calculated results."""

from datetime import date

import pytest

from gaugebook.operators.stations import Selection
from gaugebook.plans.months import plan_months
from gaugebook.plans.requests import (
    split_into_monthly_chunks,
    plan_requests,
    find_missing_ranges,
)
from gaugebook.schemas import RANGE_REQUESTS
from tests.builders import catalog, make_df, make_observation, store, collect_sorted


def day(iso_date):
    return iso_date and date.fromisoformat(iso_date)


def collect_date_ranges(plan_df):
    return [
        f"{start}..{end}"
        for start, end in collect_sorted(plan_df, "start_date", "end_date")
    ]


def test_each_station_is_planned_once_from_day_after_its_watermark(spark):
    stations_df = catalog(
        spark, ("A", "FJORD"), ("B", "Houston"), ("A", "OLD HOUSTON"), ("C", "")
    )
    stored_df = store(
        spark,
        [
            make_observation("A", "2024-01-01T03:30"),
            make_observation("Z", "2024-01-01"),
        ],
    )
    plan_df = plan_requests(
        stations_df, stored_df, day("2024-01-10"), Selection(["HOUSTON"], ["C", "Z"])
    )
    assert collect_sorted(
        plan_df, "station", "station_name", "selected", "start_date"
    ) == [
        ("A", "FJORD", True, day("2024-01-02")),
        ("B", "Houston", False, day("2000-01-01")),
        ("C", "", True, day("2000-01-01")),
    ]


@pytest.mark.parametrize(
    "mark, expected",
    [
        ("2023-12-30", ["2023-12-31..2023-12-31", "2024-01-01..2024-01-10"]),
        ("2024-01-09", ["2024-01-10..2024-01-10"]),
        ("2024-01-10", []),
    ],
)
def test_monthly_chunks_cover_planned_range(spark, mark, expected):
    plan_df = plan_requests(
        catalog(spark, "A"),
        store(spark, [make_observation("A", mark)]),
        day("2024-01-10"),
    )
    assert collect_date_ranges(split_into_monthly_chunks(plan_df)) == expected


@pytest.mark.parametrize(
    "mark, as_of, expected",
    [
        (
            "2023-12-01",
            "2024-03-15",
            ["2024-01-01..2024-01-31", "2024-02-01..2024-02-29"],
        ),
        ("2024-02-01", "2024-03-31", []),
        ("2024-02-01", "2024-04-01", ["2024-03-01..2024-03-31"]),
        ("2023-12-15", "2024-02-10", ["2024-01-15..2024-01-31"]),
        ("2023-12-31", "2024-02-10", []),
        (
            "2023-02-01",
            "2023-04-02",
            ["2023-02-01..2023-02-28", "2023-03-01..2023-03-31"],
        ),
        (None, "2023-03-01", ["2023-02-01..2023-02-28"]),
    ],
)
def test_only_closed_months_after_watermark_are_planned(spark, mark, as_of, expected):
    assert (
        collect_date_ranges(
            plan_months(make_df(spark, "mark date", [(day(mark),)]), day(as_of))
        )
        == expected
    )


def test_missing_ranges_merge_requests_and_exclude_stored_days(spark):
    requested_ranges = [
        ("A", "2023-12-30", "2024-01-02"),
        ("A", "2024-01-01", "2024-01-02"),
        ("A", "2024-01-03", "2024-01-06"),
        ("A", "2024-02-09", "2024-02-01"),
        ("A", None, "2024-03-01"),
        (None, "2024-03-01", "2024-03-01"),
    ]
    requests_df = make_df(
        spark,
        RANGE_REQUESTS,
        [(station, day(start), day(end)) for station, start, end in requested_ranges],
    )
    missing_df = find_missing_ranges(
        requests_df, store(spark, [make_observation("A", "2024-01-05T12:00")])
    )
    assert collect_date_ranges(missing_df) == [
        "2023-12-30..2024-01-04",
        "2024-01-06..2024-01-06",
    ]
