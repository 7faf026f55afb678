"""Test the skew-resistant operators against brute-force results on synthetic data with a hot key."""

import random
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from gaugebook.operators import joins
from gaugebook.operators.components import connected_components
from gaugebook.operators.frames import add_row_numbers, union_batches
from gaugebook.operators.series import find_runs, repeat_rows, with_next_row
from tests.builders import at, make_df, collect_sorted
from tests.plans import physical_plan


@pytest.fixture(scope="module")
def points():
    rng = random.Random(3)
    positions = {(rng.choice("AAAABC"), rng.randrange(-200, 200)) for _ in range(600)}
    return [
        (key, position, rng.choice([1] * 5 + [2]))
        for key, position in sorted(positions)
    ]


@pytest.fixture(scope="module")
def series(spark, points):
    return make_df(spark, "key string, position long, value long", points)


@pytest.fixture(scope="module")
def hot_rows(spark):
    keys = ["hot"] * 300 + [None] * 200 + ["cold", "unknown"]
    return make_df(spark, "n int, key string", list(enumerate(keys))).repartition(
        40, "n"
    )


@pytest.fixture(scope="module")
def lookup(spark):
    return make_df(
        spark,
        "key string, label string",
        [("hot", "h"), ("cold", "c"), ("unused", "u")],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(hot_rows, lookup, how):
    salted_df = joins.salted_join(hot_rows, lookup, ["key"], how, rows_per_slice=10)
    assert collect_sorted(salted_df) == collect_sorted(
        hot_rows.join(lookup, "key", how)
    )


def test_salted_join_spreads_hot_and_null_keys_across_all_partitions(
    spark, hot_rows, lookup
):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        salted_df = joins.salted_join(
            hot_rows, lookup, ["key"], "left", rows_per_slice=10
        )
        key_partitions = set(collect_sorted(salted_df, "key", F.spark_partition_id()))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert key_partitions >= {
        (key, partition_id) for key in ("hot", None) for partition_id in range(4)
    }


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(
    hot_rows, lookup, monkeypatch
):
    large_lookup_df = lookup.withColumn(
        "label", F.explode(F.array(F.repeat("label", 1_000)))
    )
    assert "SortMergeJoin" not in physical_plan(
        joins.join_lookup(hot_rows, large_lookup_df, ["key"])
    )

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2_000)
    joined_df = joins.join_lookup(hot_rows, large_lookup_df, ["key"])
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert joined_df.count() == 301


@pytest.mark.parametrize(
    "form", ["cast({} AS binary)", "map(1, {})", "array({})", "cast({} AS variant)"]
)
def test_large_values_of_any_type_count_towards_broadcast_threshold(
    hot_rows, lookup, monkeypatch, form
):
    large_lookup_df = lookup.withColumn(
        "label", F.explode(F.array(F.expr(form.format("repeat(label, 1000)"))))
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2_000)
    assert "SortMergeJoin" in physical_plan(
        joins.join_lookup(hot_rows, large_lookup_df, ["key"])
    )


@pytest.mark.parametrize("tolerance_hours", [3, 30])
def test_asof_join_matches_brute_force(spark, tolerance_hours):
    rng = random.Random(5)

    def make_random_timestamp():
        return at("2024-01-01") + timedelta(hours=rng.randrange(120))

    rows = [
        (n, rng.choice(["A", "A", "B", "C", None]), make_random_timestamp())
        for n in range(300)
    ]
    history = [
        (rng.choice("AAAB"), make_random_timestamp(), rank) for rank in range(60)
    ]

    def find_latest_match(key, ts):
        earliest_ts = ts - timedelta(hours=tolerance_hours)
        matches = [
            (history_ts, rank)
            for k, history_ts, rank in history
            if k == key and earliest_ts <= history_ts <= ts
        ]
        return max(matches, default=(None, None))

    joined_df = joins.asof_join(
        make_df(spark, "n int, key string, time timestamp_ntz", rows),
        make_df(spark, "key string, seen timestamp_ntz, rank int", history),
        key="key",
        time="time",
        history_time="seen",
        tolerance_seconds=tolerance_hours * 3_600,
        tie_break="rank",
    )
    assert collect_sorted(joined_df, "n", "seen", "rank") == [
        (n, *find_latest_match(key, ts)) for n, key, ts in rows
    ]


@pytest.mark.parametrize("bucket_size", [1, 5, 16, 1_000])
def test_runs_do_not_depend_on_bucket_size(series, points, bucket_size):
    expected_runs = []
    for key, position, value in points:
        if (
            expected_runs
            and expected_runs[-1][:2] == [key, value]
            and position - expected_runs[-1][3] <= 4
        ):
            expected_runs[-1][3:] = [position, expected_runs[-1][4] + 1]
        else:
            expected_runs.append([key, value, position, position, 1])

    runs_df = find_runs(
        series.withColumn("n", F.lit(1)),
        "key",
        F.col("position"),
        max_gap=4,
        bucket_size=bucket_size,
        same=["value"],
        totals=[F.sum("n").alias("n")],
        min_length=3,
    )
    assert collect_sorted(runs_df) == sorted(
        tuple(run) for run in expected_runs if run[3] - run[2] >= 3
    )


@pytest.mark.parametrize("bucket_size", [1, 7, 1_000])
def test_next_row_is_found_across_empty_buckets(series, points, bucket_size):
    expected = [
        (*row[:2], *(next_row[1:] if next_row[0] == row[0] else (None, None)))
        for row, next_row in pairwise([*points, (None,)])
    ]
    result_df = with_next_row(series, "key", "position", bucket_size)
    assert (
        collect_sorted(result_df, "key", "position", "next.position", "next.value")
        == expected
    )


def test_rows_repeat_across_chunks(spark):
    repeated_df = repeat_rows(
        make_df(spark, "n long", [(1,), (4,), (9,)]), F.col("n"), "copy", chunk=4
    )
    assert collect_sorted(repeated_df) == [
        (n, copy_index) for n in (1, 4, 9) for copy_index in range(n)
    ]


def test_row_numbers_are_contiguous_across_blocks(series, points):
    blocked_df = series.withColumn("block", F.shiftright("position", 3))
    numbered_df = add_row_numbers(
        blocked_df, "number", by=["key"], block=["block"], order="position"
    )
    assert collect_sorted(numbered_df, "key", "position", "number") == [
        (key, position, sum(k == key and p <= position for k, p, _ in points))
        for key, position, _ in points
    ]


def test_connected_components_merges_long_chains_and_stars_across_batches(spark):
    rng = random.Random(7)
    nodes = [f"{n:03d}" for n in rng.sample(range(1_000), 160)]
    chain_nodes, star_nodes = nodes[:100], nodes[100:]
    edges = [
        *pairwise(chain_nodes),
        *((star_nodes[0], node) for node in star_nodes),
        ("alone", "alone"),
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        actual = collect_sorted(
            connected_components(
                make_df(spark, "a string, b string", edges + edges[:9])
            )
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    components = (chain_nodes, star_nodes)
    assert actual == sorted(
        (n, min(component))
        for component in components
        for n in component
        if n != min(component)
    )


def test_union_batches_aligns_columns_by_name_and_keeps_duplicates(spark):
    first_df = make_df(spark, "a int, b int", [(1, 2)])
    second_df = make_df(spark, "c int, a int", [(3, 4)])
    assert collect_sorted(union_batches(first_df, second_df, first_df)) == [
        (1, 2, None),
        (1, 2, None),
        (4, None, 3),
    ]
