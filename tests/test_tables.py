"""Tests for table key constraints and recovery from interrupted writes, using synthetic data."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gaugebook.schemas import BIGINT, DOUBLE, build_schema
from gaugebook.sources.landing import LANDING_LAYOUT, read_landing
from gaugebook.sources.table import STATION_LAYOUT, ConcurrentWriteError, Layout, Table
from gaugebook.sources.writes import (
    KeyConstraintError,
    RowCountError,
    append_unique,
    compact_table,
    merge_small_loads,
    upsert,
)
from tests.builders import (
    TEMPERATURE,
    archive,
    at,
    make_df,
    make_observation,
    report,
    store,
    collect_sorted,
)
from tests.faults import SimulatedCrash, CrashingTable, get_file_mtimes

STORED = [
    make_observation("A", "2023-12-31T23:00"),
    make_observation("A", "2024-01-01T01:00"),
]
NEW = make_observation("B", "2024-01-01T13:00")


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, tmp_path / "observations")
    seeded_table.append(store(spark, STORED))
    return seeded_table


def test_new_table_is_empty_and_has_schema(spark, tmp_path):
    table = Table(spark, tmp_path / "new").ensure()
    assert table.exists()
    assert len(table.read().columns) == 19
    assert table.read().isEmpty()


def test_read_raises_for_missing_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path / "obsevations").read()


def test_replace_aborts_on_concurrent_append(spark, table):
    def append_concurrently(_):
        Table(spark, table.folder.path).append(store(spark, [NEW]))

    with pytest.raises(ConcurrentWriteError):
        table.replace(table.read(), check=append_concurrently)
    assert collect_sorted(table.read()) == collect_sorted(store(spark, [*STORED, NEW]))


def test_ensure_rejects_schema_mismatch_and_non_table_directory(spark, table, tmp_path):
    with pytest.raises(ValueError, match="other columns"):
        Table(spark, table.folder.path, STATION_LAYOUT).ensure()
    with pytest.raises(ValueError, match="neither empty nor a table"):
        Table(spark, tmp_path).ensure()


def test_read_rejects_legacy_format_instead_of_returning_no_rows(table, tmp_path):
    (marker,) = tmp_path.glob("observations/load-*/_COMMITTED")
    marker.rename(marker.with_name("_APPENDS"))
    with pytest.raises(ValueError, match="earlier format"):
        table.read()


def test_append_matches_columns_by_name(spark, table):
    df = store(spark, [NEW])
    table.append(df.select(*reversed(df.columns)))
    assert collect_sorted(table.read()) == collect_sorted(store(spark, [*STORED, NEW]))


@pytest.mark.parametrize(
    "batch", [[STORED[0], NEW], [NEW, NEW], [{**NEW, "date": None}]]
)
def test_append_unique_rejects_duplicate_or_null_keys_without_changing_files(
    spark, table, tmp_path, batch
):
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(KeyConstraintError):
        append_unique(store(spark, batch), table)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_append_unique_skips_existing_keys_and_includes_station_name_in_key(
    spark, table
):
    batch = [
        {**STORED[0], TEMPERATURE: 99},
        {**STORED[0], "station_name": "RENAMED"},
        NEW,
    ]
    assert append_unique(store(spark, batch), table, "skip").rows.count() == 2
    assert append_unique(store(spark, batch), table, "skip").rows.count() == 0
    assert collect_sorted(table.read(), TEMPERATURE) == [(50,)] * 4


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(spark, table):
    december_paths = table.partitions()["2023-12"]
    snapshot_df = table.read()
    updates_df = store(spark, [{**STORED[1], TEMPERATURE: 51}, NEW])
    assert collect_sorted(upsert(updates_df, table), "outcome") == [
        ("inserted",),
        ("kept",),
        ("updated",),
    ]
    assert collect_sorted(upsert(updates_df, table), "outcome") == [
        ("kept",),
        ("unchanged",),
        ("unchanged",),
    ]
    assert table.partitions()["2023-12"] == december_paths
    assert collect_sorted(snapshot_df) == collect_sorted(store(spark, STORED))


def test_upsert_uses_null_safe_equality_and_replaces_entire_rows(spark, tmp_path):
    table = Table(
        spark, tmp_path, Layout(build_schema(key=BIGINT, value=DOUBLE), ["key"])
    )
    table.append(make_df(spark, table.layout.schema, [(1, 1.0), (2, None), (3, 3.0)]))
    updates_df = make_df(spark, table.layout.schema, [(2, None), (3, None), (4, None)])
    assert collect_sorted(upsert(updates_df, table, remember=["value"])) == [
        (1, 1.0, 1.0, "kept"),
        (2, None, None, "unchanged"),
        (3, None, 3.0, "updated"),
        (4, None, None, "inserted"),
    ]


def test_upsert_rewrites_only_affected_file_and_rerun_is_noop(spark, tmp_path):
    rows = [
        make_observation("A", at("2024-01-01") + timedelta(minutes=n))
        for n in range(12_000)
    ]
    store(spark, rows).write.parquet(f"{tmp_path}/source")
    table = Table(spark, tmp_path / "table")
    table.append(spark.read.parquet(f"{tmp_path}/source"))
    files_before = table.files(["2024-01"])
    corrected = {**rows[5_000], TEMPERATURE: 51}

    updates_df = store(spark, [rows[0], corrected, NEW])
    upsert(updates_df, table)
    files_after = table.files(["2024-01"])
    assert len(files_before.keys() - files_after.keys()) == 1
    assert (
        table.read_files(files_after.keys() - files_before.keys()).count()
        < len(rows) / 10
    )
    assert collect_sorted(table.read()) == collect_sorted(
        store(spark, [*rows[:5_000], corrected, *rows[5_001:], NEW])
    )

    mtimes_before = get_file_mtimes(tmp_path)
    upsert(updates_df, table)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_replace_files_rejects_files_replaced_by_concurrent_writer(spark, table):
    files = table.files(["2024-01"])
    upsert(
        store(spark, [{**STORED[1], TEMPERATURE: 51}]), Table(spark, table.folder.path)
    )
    with pytest.raises(ConcurrentWriteError):
        table.replace_files(files, table.read_files(files))
    assert collect_sorted(table.read(), TEMPERATURE) == [(50,), (51,)]


def test_read_days_prunes_month_partitions(spark, table):
    table.append(store(spark, [make_observation("A", "2024-01-02")]))
    df = table.read_days(date(2024, 1, 1), date(2024, 1, 1))
    assert collect_sorted(df) == collect_sorted(store(spark, STORED[1:]))
    assert all("month=2024-01" in file for file in df.inputFiles())


def test_added_column_is_null_in_existing_rows_and_preserved_by_old_schema_writers(
    spark, table
):
    table.add_columns(build_schema(ceiling=BIGINT))
    table.append(store(spark, [NEW]).withColumn("ceiling", F.lit(2_500)))
    reopened = Table(spark, table.folder.path)
    upsert(store(spark, [NEW, make_observation("C", "2024-01-01")]), reopened)
    compact_table(reopened)
    assert collect_sorted(reopened.read(), "station", "ceiling") == [
        ("A", None),
        ("A", None),
        ("B", 2_500),
        ("C", None),
    ]
    with pytest.raises(ValueError, match="other types"):
        table.add_columns(build_schema(ceiling=DOUBLE))


@pytest.mark.parametrize(
    "write", [append_unique, upsert, lambda _, table: compact_table(table)]
)
def test_interrupted_write_leaves_table_unchanged_and_can_be_retried(
    spark, table, write
):
    table.append(store(spark, [make_observation("C", "2024-01-01")]))
    rows_before = collect_sorted(table.read())
    df = store(spark, [make_observation("B", "2024-01-01T02:00"), NEW])
    with pytest.raises(SimulatedCrash):
        write(df, CrashingTable(spark, table.folder.path))
    reopened = Table(spark, table.folder.path)
    assert reopened.retired_paths()
    assert collect_sorted(reopened.read()) == rows_before
    write(df, reopened)
    assert set(collect_sorted(reopened.read())) >= set(rows_before)


def test_compaction_skips_large_files(spark, table):
    table.append(
        store(
            spark,
            [
                make_observation("C", at("2024-01-01") + timedelta(seconds=n))
                for n in range(20_000)
            ],
        )
    )
    large_file, size = max(table.files(["2024-01"]).items(), key=lambda item: item[1])
    for compact in (
        merge_small_loads,
        lambda table: compact_table(table, small_bytes=size),
    ):
        table.append(store(spark, [NEW]))
        compact(table)
        assert large_file in table.files(["2024-01"])
        assert len(table.files(["2024-01"])) == 2


def test_compaction_preserves_rows_in_fewer_sorted_files(spark, table):
    for station in "DCB":
        table.append(
            store(spark, [make_observation(station, "2024-01-02", source=None)])
        )
    snapshot_df = table.read()
    compact_table(table)
    files = table.read().inputFiles()
    assert len(files) == 2 < len(snapshot_df.inputFiles())
    assert collect_sorted(table.read()) == collect_sorted(snapshot_df)
    for file in files:
        stations = (
            pq.ParquetFile(file.removeprefix("file://")).read()["station"].to_pylist()
        )
        assert stations == sorted(stations)


def test_drop_own_retired_preserves_files_from_other_writers(spark, table):
    reopened = Table(spark, table.folder.path)
    reopened.replace(reopened.read())
    previous_run_paths = reopened.retired_paths()
    reopened.replace(reopened.read())
    upsert(store(spark, [NEW]), reopened)
    compact_table(reopened)
    reopened.drop_own_retired()
    assert reopened.retired_paths() == previous_run_paths != []
    assert collect_sorted(Table(spark, table.folder.path).read()) == collect_sorted(
        store(spark, [*STORED, NEW])
    )


def test_compaction_aborts_on_row_count_mismatch(spark, table):
    class LossyTable(Table):
        def write_files(self, df, *args):
            super().write_files(df.filter(F.hour("date") < 12), *args)

    table.append(store(spark, [NEW]))
    with pytest.raises(RowCountError):
        compact_table(LossyTable(spark, table.folder.path))
    assert table.read().count() == 3


def test_landing_preserves_raw_strings_and_overwrites_only_affected_partition(
    spark, tmp_path
):
    raw_values = [' "a", b\\', "x\r\ny", "007", "#"]
    november_rows = [
        report("007", "2023-11-01T00:00:00", value) for value in raw_values
    ]
    landing = Table(spark, tmp_path, LANDING_LAYOUT)
    landing.replace(
        archive(
            spark,
            [*november_rows, report("A", "2023-12-01T00:00:00"), report("A", "?")],
        )
    )
    (partition_dir,) = landing.partitions()["2023-11"]
    mtimes_before = get_file_mtimes(Path(partition_dir.removeprefix("file:")))

    landing.replace(archive(spark, [report("A", "2023-12-02T00:00:00", "")]))
    assert get_file_mtimes(Path(partition_dir.removeprefix("file:"))) == mtimes_before
    assert collect_sorted(
        read_landing(landing), "obs_month", "station", TEMPERATURE
    ) == [
        *(("2023-11", "007", value) for value in sorted(raw_values)),
        ("2023-12", "A", None),
        ("unknown", "A", "50"),
    ]
