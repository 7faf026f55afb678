"""Scalability tests that bound per-task data, scans and shuffle volume. All rows are synthetic."""

import gzip
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gaugebook.jobs import repair
from gaugebook.jobs.weather_import import replay_imports
from gaugebook.models import forecast
from gaugebook.operators import joins
from gaugebook.operators.cleaning import CleaningRules, clean_observations
from gaugebook.operators.merge import update_if_higher_rank, match_changes
from gaugebook.sources import writes
from gaugebook.sources.dataset import TABLE_SCHEMAS, read_table
from gaugebook.sources.landing import LANDING_LAYOUT
from gaugebook.sources.table import READING_LAYOUT, Table
from gaugebook.streaming.observations import RANKED_LAYOUT, upsert_reports
from gaugebook.streaming.replay import replay_rows
from tests.builders import (
    TEMPERATURE,
    archive,
    catalog,
    make_df,
    make_observation,
    portal,
    reading,
    report,
    store,
    collect_sorted,
)
from tests.plans import (
    physical_plan,
    pushed_filters,
    capture_scans,
    shuffled_columns,
    count_shuffled_rows,
)

ROWS = 200_000


@pytest.fixture
def plain(spark):
    """Return a session with Spark's default split size and no extra file splitting to fill idle cores."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


def max_rows_per_task(spark, folder, table_name: str, column: str) -> int:
    """Write a 26 MB table and return the maximum number of rows read by a single task."""
    df = spark.range(ROWS, numPartitions=8).select(
        F.sha2(F.col("id").cast("string"), 512).alias(column)
    )
    df.to(TABLE_SCHEMAS[table_name]).write.parquet(
        f"{folder}/{table_name}.parquet", compression="none"
    )
    partition_counts = (
        read_table(spark, folder, table_name).groupBy(F.spark_partition_id()).count()
    )
    return partition_counts.agg(F.max("count")).first()[0]


def test_stored_observations_are_read_in_bounded_partitions(plain, tmp_path):
    assert (
        max_rows_per_task(plain, tmp_path, "stored_observations", "station_name")
        <= ROWS / 4
    )


@pytest.mark.parametrize(
    ("chosen", "expected"), [(None, str(8 * 2**20)), ("64m", "64m")]
)
def test_table_sets_max_partition_bytes_unless_already_configured(
    plain, tmp_path, chosen, expected
):
    if chosen:
        plain.conf.set("spark.sql.files.maxPartitionBytes", chosen)
    Table(plain, tmp_path)
    assert plain.conf.get("spark.sql.files.maxPartitionBytes") == expected


def test_batch_is_joined_only_where_it_overlaps_table(spark, tmp_path, monkeypatch):
    def upsert_batch(days, temperature):
        reports = [
            report("A", f"2024-01-0{day}T00:00:00", temperature, seq=int(temperature))
            for day in days
        ]
        upsert_reports(archive(spark, reports), catalog(spark, "A"), table)

    def spy_match_changes(stored, changes, *args):
        join_input_counts.append((stored.count(), changes.count()))
        return original_match(stored, changes, *args)

    table = Table(spark, tmp_path, RANKED_LAYOUT)
    join_input_counts = []
    original_match = writes.match_changes
    monkeypatch.setattr(writes, "match_changes", spy_match_changes)
    upsert_batch([1, 2, 3], "50")
    upsert_batch([3, 4, 5], "51")
    assert join_input_counts == [(0, 0), (1, 1)]
    assert collect_sorted(table.read(), TEMPERATURE) == [*[(50,)] * 2, *[(51,)] * 3]


def test_replay_counts_rows_without_rescanning_archive(spark, tmp_path):
    archive(
        spark, [report("A", f"2024-01-0{day}T00:00:00") for day in range(1, 6)]
    ).write.parquet(f"{tmp_path}/raw")
    raw = spark.read.parquet(f"{tmp_path}/raw")
    table = Table(spark, tmp_path / "table")
    table.append(
        store(
            spark,
            [make_observation("A", "2024-01-02"), make_observation("A", "2024-01-04")],
        )
    )
    counts = repair.replay_archive(raw, catalog(spark, "A"), table)
    assert collect_sorted(counts) == [("A", "NAME A", 2, 3, 2, 5)]
    assert not set(raw.inputFiles()) & set(counts.inputFiles())


def test_archive_is_not_shuffled_when_requested_days_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2_000)
    monkeypatch.setattr(
        joins, "salted_join", lambda *_: pytest.fail("the lookup was too large")
    )
    ranges = [
        ("A", date(2023, 1, 1), date(2023, 12, 31)),
        ("A", date(2023, 5, 2), date(2023, 5, 2)),
    ]
    requests = make_df(spark, TABLE_SCHEMAS["range_requests"], ranges)
    raw = archive(spark, [report("A", f"2023-05-0{day}T00:00:00") for day in (1, 2, 3)])
    table = Table(spark, tmp_path)
    table.append(store(spark, [make_observation("A", "2023-05-01")]))
    assert collect_sorted(
        repair.append_requested(raw, requests, catalog(spark, "A"), table)
    ) == [("A", 4, 1, 1, False, 1)]


def test_raw_reports_are_read_in_bounded_partitions(plain, tmp_path):
    assert (
        max_rows_per_task(plain, tmp_path, "raw_observations", TEMPERATURE) <= ROWS / 4
    )


def test_compaction_sizes_sort_partitions_by_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(writes, "_ROWS_PER_SORT", 100, raising=False)
    table = Table(spark, tmp_path)
    for station in "ABCDEF":
        table.append(
            store(
                spark,
                [
                    make_observation(station, f"2024-01-{day:02d}")
                    for day in range(1, 31)
                ],
            )
        )
    writes.compact_table(table)
    row_counts = [table.read_files([file]).count() for file in table.files(["2024-01"])]
    assert len(row_counts) == 2 and sum(row_counts) == 180 and max(row_counts) <= 100


def test_merge_outcomes_do_not_require_second_join(spark, tmp_path):
    def make_readings(*kwh):
        rows = [
            reading("M", f"2024-01-0{day}", value) for day, value in enumerate(kwh, 1)
        ]
        return make_df(spark, READING_LAYOUT.schema, rows)

    table = Table(spark, tmp_path, READING_LAYOUT)
    table.append(make_readings(1.0, 2.0))
    outcomes = writes.upsert_changes(
        make_readings(1.0, None, 3.0), table, remember=["kwh"]
    )
    assert collect_sorted(outcomes, "outcome", "old_kwh") == [
        ("inserted", None),
        ("unchanged", 1.0),
        ("updated", 2.0),
    ]
    assert not any(
        "Join" in line and ", ts#" in line
        for line in physical_plan(outcomes).splitlines()
    )


def test_landing_partitions_are_compressed_csv_with_headers(spark, tmp_path):
    Table(spark, tmp_path, LANDING_LAYOUT).replace(
        archive(spark, [report("A", "2023-12-01T00:00:00")] * 500)
    )
    (file,) = tmp_path.glob("load-*/obs_month=2023-12/part-*")
    text = gzip.decompress(file.read_bytes()).decode()
    assert text.startswith("seq,station,date,") and len(text.splitlines()) == 501
    assert file.stat().st_size < len(text) / 4


def test_replayed_imports_scan_measures_only_for_loaded_days(
    spark, tmp_path, monkeypatch
):
    archive(
        spark, [report("A", f"2024-01-0{day}T00:00:00") for day in (1, 2, 3)]
    ).write.parquet(f"{tmp_path}/raw")
    raw = spark.read.parquet(f"{tmp_path}/raw")
    table = Table(spark, tmp_path / "table")
    scans = capture_scans(monkeypatch)
    assert collect_sorted(
        replay_imports(raw, catalog(spark, "A"), table, [date(2024, 1, 10)]),
        "rows_added",
    ) == [(2,)]
    (measure_scan,) = [scan for scan in scans if TEMPERATURE in scan]
    assert "GreaterThanOrEqual(date,2024-01-01)" in measure_scan


def test_meter_readings_are_read_in_bounded_partitions(plain, tmp_path):
    assert max_rows_per_task(plain, tmp_path, "meter_intervals", "meter_id") <= ROWS / 4


def test_archive_is_replayed_in_order_without_sorting(spark, tmp_path, monkeypatch):
    def start_query(stream, schedule):
        return schedule.keep_current(
            [], stream, lambda batch, _: batches.append(collect_sorted(batch, "seq"))
        )

    batches = []
    monkeypatch.setattr(
        DataFrameWriter,
        "partitionBy",
        lambda *_: pytest.fail("a partitioned write sorts"),
    )
    replay_rows(archive(spark, [report("A", None)] * 6), start_query, str(tmp_path))
    assert batches == [[(0,), (1,)], [(2,), (3,)], [(4,), (5,)]]


def test_large_write_produces_one_file_per_small_partition(
    plain, tmp_path, monkeypatch
):
    monkeypatch.setattr("gaugebook.sources.table.input_bytes", lambda _: 2**30)
    plain.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = store(
        plain,
        [
            make_observation("A", f"2001-0{month}-{day:02d}")
            for month in (1, 2)
            for day in range(1, 29)
        ],
    )
    table = Table(plain, tmp_path)
    table.append(df)
    assert len(table.read().inputFiles()) == 2
    assert collect_sorted(table.read()) == collect_sorted(df)


def test_rank_comparison_does_not_scan_or_shuffle_stored_measures(spark, tmp_path):
    def make_ranked_observations(*seqs):
        rows = [
            make_observation("A", f"2024-01-0{day}", source=None, seq=seq)
            for day, seq in enumerate(seqs, 1)
        ]
        return make_df(spark, RANKED_LAYOUT.schema, rows)

    table = Table(spark, tmp_path, RANKED_LAYOUT)
    table.append(make_ranked_observations(5, 5))
    matches = match_changes(
        table.read(),
        make_ranked_observations(4, 6, 7),
        RANKED_LAYOUT.keys,
        update_if_higher_rank("source", "seq"),
    )
    (scan,) = pushed_filters(matches)
    assert TEMPERATURE not in scan
    assert sum(TEMPERATURE in columns for columns in shuffled_columns(matches)) == 1
    assert collect_sorted(matches, "seq", "is_replaced") == [
        (4, False),
        (6, True),
        (7, None),
    ]


def test_deduplication_packs_measures_without_misaligning_columns(spark):
    raw_values = ["-5", "1,2", None, "", ",", "1.2.3", "-3s"]
    reports = [
        report(
            "A",
            f"2024-01-0{day}T00:00:00",
            value,
            file_id=day,
            hourlywindspeed=str(day),
        )
        for day, value in enumerate(raw_values, 1)
    ]
    cleaned = clean_observations(
        archive(spark, reports), catalog(spark, "A"), CleaningRules(keep_sign=False)
    )
    assert max(map(len, shuffled_columns(cleaned))) <= 7
    assert collect_sorted(cleaned, "hourlywindspeed", TEMPERATURE) == list(
        enumerate([-5, 12, 0, 0, 0, None, 3], 1)
    )


def test_upsert_looks_up_outcomes_only_within_existing_time_range(spark, tmp_path):
    def make_readings(days, kwh, *extra_rows):
        rows = [reading("M", f"2024-01-{day:02d}", kwh) for day in days]
        return make_df(spark, READING_LAYOUT.schema, [*rows, *extra_rows])

    table = Table(spark, tmp_path, READING_LAYOUT)
    table.append(make_readings([1, 3], 1.0, reading(None, "2024-01-09", 1.0)))
    merged = writes.upsert(make_readings(range(2, 32), 2.0), table, remember=["kwh"])
    assert not any(
        "BroadcastHashJoin" in line and ", ts#" in line
        for line in physical_plan(merged).splitlines()
    )
    assert count_shuffled_rows(merged) < 10
    assert collect_sorted(merged, "outcome", "old_kwh") == [
        *[("inserted", None)] * 29,
        *[("kept", 1.0)] * 2,
        ("updated", 1.0),
    ]


def test_forecast_scales_partitions_with_input_and_shuffles_once(spark, monkeypatch):
    def spy_materialize(hourly_df, label):
        plan_stats.append(
            (len(shuffled_columns(hourly_df)), hourly_df.rdd.getNumPartitions())
        )
        return original_materialize(hourly_df, label)

    plan_stats = []
    original_materialize = forecast.materialize
    monkeypatch.setattr(forecast, "materialize", spy_materialize)
    monkeypatch.setattr(forecast, "_READINGS_PER_TASK", 96, raising=False)
    times = [datetime(2023, 12, 30) + timedelta(minutes=15 * n) for n in range(3 * 96)]
    readings = [reading(meter, time) for meter in "ABCDEF" for time in times]
    forecasts = forecast.forecast_day_ahead(portal(spark, readings), date(2024, 1, 1))
    ((num_shuffles, num_partitions),) = plan_stats
    assert (
        num_shuffles == 1
        and num_partitions >= len(readings) / 96
        and not shuffled_columns(forecasts)
    )
    assert (
        collect_sorted(forecasts, "actual_kwh", "predicted_kwh")
        == [(4.0, 4.0)] * 6 * 24
    )
