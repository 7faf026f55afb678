"""Tests that unique key validation is exact and shuffles far fewer rows than it checks. All rows are synthetic."""

from datetime import timedelta

import pytest

from gaugebook.operators.uniqueness import faulty_keys, find_suspect_key_blocks
from gaugebook.sources.writes import KeyConstraintError, validate_unique_keys
from gaugebook.workspace import materialize
from tests.builders import at, make_df, collect_sorted
from tests.plans import count_shuffled_rows

KEYS = ["station", "date"]
HOURLY = [
    (station, at("2023-03-01T00:53") + timedelta(hours=n))
    for station in "AB"
    for n in range(3_000)
]


def make_hourly_df(spark, *extra_rows):
    return make_df(spark, "station string, date timestamp_ntz", [*HOURLY, *extra_rows])


def test_unique_keys_pass_block_level_check_with_small_shuffle(spark):
    suspect_blocks = find_suspect_key_blocks(make_hourly_df(spark), KEYS)
    assert 0 < count_shuffled_rows(suspect_blocks) < len(HOURLY) / 30
    assert suspect_blocks.isEmpty()


@pytest.mark.parametrize(
    "row", [HOURLY[0], HOURLY[-1], ("A", None), (None, at("2023-01-01"))]
)
def test_detects_single_duplicate_or_null_key(spark, row):
    with pytest.raises(KeyConstraintError):
        validate_unique_keys(make_hourly_df(spark, row), KEYS)


def test_timestamps_within_same_second_are_distinct_keys(spark):
    validate_unique_keys(
        make_hourly_df(spark, ("A", at("2023-03-01T00:53:00.5"))), KEYS
    )


def test_single_duplicate_key_does_not_shuffle_full_table(spark):
    df = make_hourly_df(spark, HOURLY[100])
    violations = faulty_keys(
        df, KEYS, materialize(find_suspect_key_blocks(df, KEYS), "suspects")
    )
    assert 0 < count_shuffled_rows(violations) <= 65
    assert collect_sorted(violations) == [(*HOURLY[100], 2)]


def test_existing_violation_does_not_mask_adjacent_new_violation(spark):
    existing_violations = [HOURLY[100], ("A", None)]
    existing_df = make_hourly_df(spark, *existing_violations)
    validate_unique_keys(
        make_hourly_df(spark, *existing_violations, ("C", at("2024-01-01"))),
        KEYS,
        inherited=existing_df,
    )
    with pytest.raises(KeyConstraintError):
        validate_unique_keys(
            make_hourly_df(spark, *existing_violations, HOURLY[101]),
            KEYS,
            inherited=existing_df,
        )
