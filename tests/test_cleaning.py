"""Test cleaning rules on a synthetic batch of reports with hand-computed expected results."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gaugebook.operators.cleaning import (
    CleaningRules,
    clean_for_analysis,
    clean_observations,
)
from gaugebook.operators.validation import faulty_rows
from gaugebook.operators.watermarks import summarize_load, drop_last_day
from gaugebook.schemas import DOUBLE, OBSERVATIONS
from tests.builders import TEMPERATURE, archive, at, catalog, report, collect_sorted

BATCH = [
    report(
        "A",
        "2024-01-01T00:53:00",
        "-5",
        hourlyprecipitation="T",
        hourlywinddirection="VRB",
    ),
    report("A", "2024-01-01T00:53:00", "40", report_type="FM-12", source="4"),
    report(
        "A", "2024-01-01T01:10:00", "41s", report_type="FM-16", hourlyprecipitation="0"
    ),
    report("A", "2024-01-01T02:30:00", "42"),
    report("A", "2024-01-01T02:30:00", "43", source="10"),
    report("A", "2024-01-01T03:30:00", "44"),
    report("A", "2024-01-01 03:30:00", "45.9", report_type="FM-16"),
    report("A", "2024-01-01T03:30:00", "99", report_type="SOD", source="9"),
    report("A", "2024-01-02T00:00:00", "46", report_type="FM-12", source="4"),
    report("A", "2024-01-02T08:53:00", "47"),
    report("B", "2024-01-05T10:53:00", "60"),
]


@pytest.fixture(scope="module")
def stations(spark):
    return catalog(spark, ("A", "FIRST NAME"), "B", ("A", "ANOTHER NAME"))


@pytest.mark.parametrize(
    "rules, temperatures",
    [
        (CleaningRules(), [-5, 41, 42, 45]),
        (CleaningRules(strict=True), [-5, 41, 42, 45]),
        (CleaningRules(priority="numeric"), [-5, 41, 43, 45]),
        (CleaningRules(keep_sign=False), [5, 41, 42, 45]),
        (CleaningRules(round_hours=True), [41, 42, 45]),
    ],
)
def test_rules_control_report_selection_and_casting(
    spark, stations, rules, temperatures
):
    complete_days_df = drop_last_day(
        clean_observations(archive(spark, BATCH), stations, rules)
    )
    assert [
        value for _, value in collect_sorted(complete_days_df, "date", TEMPERATURE)
    ] == temperatures


def test_drop_last_day_excludes_its_midnight_and_single_day_stations(spark, stations):
    cleaned = clean_observations(archive(spark, BATCH), stations)
    assert cleaned.schema.simpleString() == OBSERVATIONS.simpleString()
    assert cleaned.count() == 7
    assert collect_sorted(summarize_load(drop_last_day(cleaned))) == [
        ("A", "FIRST NAME", at("2024-01-01T00:53"), at("2024-01-01T03:30"), 4)
    ]


def test_cleaning_is_independent_of_row_order_partitioning_and_column_case(
    spark, stations
):
    raw = archive(spark, BATCH)
    shuffled = raw.repartition(5, "seq").sortWithinPartitions(F.desc("seq"))
    uppercased = shuffled.toDF(*map(str.upper, raw.columns))
    assert collect_sorted(clean_observations(uppercased, stations)) == collect_sorted(
        clean_observations(raw, stations)
    )


def test_measures_are_configurable(spark, stations):
    rules = CleaningRules(measures={TEMPERATURE: DOUBLE}, report_types=["FM-16"])
    cleaned = clean_observations(archive(spark, BATCH), stations, rules)
    assert collect_sorted(cleaned.select(cleaned.columns[5:])) == [(41.0,), (45.9,)]


@pytest.mark.parametrize(
    "row, complaint",
    [
        (report("A", "2024-01-01T00:00:00", "1.2.3"), "malformed measure: 1.2.3"),
        (report("Z", "2024-01-01T00:00:00"), "not in the catalog: Z"),
        (report("A", "2024-01-01T00:00:00", source="O"), "source is not a number: O"),
    ],
)
def test_strict_rules_raise_on_invalid_rows(spark, stations, row, complaint):
    rules = CleaningRules(priority="numeric", strict=True)
    with pytest.raises(PySparkException, match=complaint):
        clean_observations(archive(spark, [row]), stations, rules).collect()


def test_analysis_distinguishes_missing_trace_and_variable_values_from_zero(spark):
    cleaned = clean_for_analysis(archive(spark, BATCH[:4]))
    assert collect_sorted(
        cleaned,
        TEMPERATURE,
        "hourlyprecipitation",
        "precipitation_trace",
        "wind_variable",
    ) == [
        (-5, None, True, True),
        (41, 0.0, False, False),
        (42, None, False, False),
    ]


def test_faulty_rows_reports_all_errors_and_action_taken(spark, stations):
    rows = [
        report("A", "2024-01-01T00:00:00", "41s"),
        report("A", "2024-01-01T00:00:00", "1.2.3"),
        report(None, "yesterday", "."),
        report("Z", "2024-01-01T00:00:00"),
    ]
    assert collect_sorted(
        faulty_rows(archive(spark, rows), stations), "seq", "problems.reason", "action"
    ) == [
        (1, ["malformed_measure"], "nulled"),
        (2, ["no_station", "bad_time", "malformed_measure"], "set_aside"),
        (3, ["unknown_station"], "set_aside"),
    ]
