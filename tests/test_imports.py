"""Tests for import jobs across reruns, crashes and restarts. All reports and readings are synthetic."""

import re
from datetime import date

import pytest

from gaugebook.jobs import repair
from gaugebook.jobs.backfill import backfill, read_archive_range
from gaugebook.jobs.meter_import import merge_revisions, monthly_import, repair_folders
from gaugebook.jobs.report import RunReport
from gaugebook.jobs.screening import quarantine_archive
from gaugebook.jobs.weather_import import first_import, incremental_import
from gaugebook.operators.cleaning import CleaningRules
from gaugebook.operators.stations import Selection
from gaugebook.schemas import METER_FILES, METERS
from gaugebook.sources.csv_files import files_to_blocks
from gaugebook.sources.file_tree import FileTree
from gaugebook.sources.meter_files import read_dated_readings
from gaugebook.sources.table import READING_LAYOUT, Table
from gaugebook.workspace import scratch_path
from tests.builders import (
    TEMPERATURE,
    archive,
    at,
    catalog,
    make_df,
    make_observation,
    portal,
    reading,
    report,
    store,
    collect_sorted,
)
from tests.faults import CrashingFolders, SimulatedCrash, CrashingTable, get_file_mtimes
from tests.plans import pushed_filters, capture_scans

RUN_DATE = date(2024, 1, 5)
TIMES = [
    f"2024-01-0{day}T{time}:00" for day in range(1, 8) for time in ("06:10", "23:53")
]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "observations")


@pytest.fixture(scope="module")
def inputs(spark):
    reports = [report(station, time) for station in "AB" for time in TIMES]
    return archive(spark, reports), catalog(spark, "A", "B")


def test_import_reports_loaded_and_invalid_rows_and_is_idempotent(spark, table):
    reports = [
        report("A", "2024-01-01T10:00:00", "1.2.3"),
        report("A", "2024-01-02T10:00:00", "1.2.3"),
        report("A", "2024-01-03T10:00:00"),
        report("A", "never"),
        report(None, "2024-01-02T10:00:00"),
        report("B", "never"),
    ]
    import_args = (archive(spark, reports), catalog(spark, "A", "B"), table, RUN_DATE)
    table.append(store(spark, [make_observation("A", "2024-01-01T00:00")]))
    result = incremental_import(
        *import_args, selection=Selection(ids=["A"]), compact=True
    )

    time = at("2024-01-02T10:00")
    summary = spark.read.parquet(result.report.path_of("summary"))
    assert collect_sorted(summary) == [("A", "NAME A", time, time, 1, RUN_DATE)]
    assert collect_sorted(result.faulty, "seq", "action") == [
        (1, "nulled"),
        (3, "set_aside"),
        (4, "set_aside"),
    ]
    assert collect_sorted(table.read(), TEMPERATURE) == [(None,), (50,)]
    assert len(table.read().inputFiles()) == 1

    partitions_before = table.partitions()
    assert incremental_import(*import_args, compact=True).summary.isEmpty()
    assert table.partitions() == partitions_before


@pytest.mark.parametrize("round_hours, rows", [(False, 16), (True, 14)])
def test_two_incremental_runs_match_single_run(
    spark, inputs, table, tmp_path, round_hours, rows
):
    rules = CleaningRules(round_hours=round_hours)
    for run_date in (date(2024, 1, 3), RUN_DATE):
        incremental_import(*inputs, table, run_date, rules=rules)
    single_run = incremental_import(
        *inputs, Table(spark, tmp_path / "other"), RUN_DATE, rules=rules
    )
    assert collect_sorted(table.read()) == collect_sorted(single_run.loaded)
    assert single_run.loaded.count() == rows


def test_import_does_not_commit_if_run_report_write_fails(
    spark, inputs, table, tmp_path
):
    for name in ("summary", "faulty_rows"):
        (tmp_path / name / name).mkdir(parents=True)
        with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
            incremental_import(
                *inputs, table, RUN_DATE, report=RunReport(str(tmp_path / name))
            )
        assert not table.partitions()


def test_later_run_scans_only_new_rows_and_recent_months_and_skips_reported_errors(
    spark, table, tmp_path, monkeypatch
):
    path = str(tmp_path / "archive")
    stations = catalog(spark, "A")
    history = [
        report("A", f"2023-{month}-01T00:00:00", "1.2.3")
        for month in ("09", "10", "11", "12")
    ]
    archive(
        spark, [*history, report("A", "never"), report("Z", TIMES[0])]
    ).write.parquet(path)
    assert (
        incremental_import(
            spark.read.parquet(path), stations, table, RUN_DATE
        ).faulty.count()
        == 5
    )

    archive(
        spark, [report("A", TIMES[0], seq=10), report(None, TIMES[0], seq=11)]
    ).write.mode("append").parquet(path)
    scans = capture_scans(monkeypatch)
    result = incremental_import(spark.read.parquet(path), stations, table, RUN_DATE)
    assert collect_sorted(result.faulty, "seq") == [(3,), (11,)]
    archive_scans = [scan for scan in scans if "/archive" in scan]
    assert archive_scans
    assert all(
        re.search(r"GreaterThan\(seq,5\)|GreaterThanOrEqual\(date,2023-1[12]", scan)
        for scan in archive_scans
    )
    assert not any("month=2023-09" in scan for scan in scans)

    scans.clear()
    incremental_import(
        spark.read.parquet(path), catalog(spark, "A", "NEVER HEARD"), table, RUN_DATE
    )
    assert not any("2000-01-01" in scan and TEMPERATURE in scan for scan in scans)


def test_backfill_pushes_down_station_and_date_filters(spark, tmp_path):
    reports = [
        report("A", TIMES[0]),
        report("A", TIMES[9]),
        report("A", "never"),
        report("A", None),
        report("B", ""),
    ]
    archive(spark, reports).write.parquet(f"{tmp_path}/archive")
    stations = catalog(spark, "A", "C").select("station")
    day = date(2024, 1, 1)
    in_range_df, invalid_date_df = read_archive_range(
        spark.read.parquet(f"{tmp_path}/archive"), stations, day, day
    )
    assert (
        collect_sorted(in_range_df, "seq"),
        collect_sorted(invalid_date_df, "seq"),
    ) == ([(0,)], [(2,), (3,)])
    (range_scan,), (invalid_date_scan,) = pushed_filters(in_range_df), pushed_filters(
        invalid_date_df
    )
    assert (
        "In(station, [A,C])" in range_scan
        and "GreaterThanOrEqual(date,2024-01-01)" in range_scan
    )
    assert (
        "ReadSchema: struct<seq:bigint,station:string,date:string>" in invalid_date_scan
    )


def test_loads_all_stations_when_pushdown_limit_is_exceeded(
    spark, inputs, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("gaugebook.operators.pushdown.MAX_LISTED_STATIONS", 1)
    table.append(
        store(
            spark,
            [
                make_observation(station, f"2023-0{month}-01")
                for month, station in enumerate("ABCC", 1)
            ],
        )
    )
    result = incremental_import(*inputs, table, RUN_DATE)
    assert collect_sorted(result.plan, "station", "start_date") == [
        ("A", date(2023, 1, 2)),
        ("B", date(2023, 2, 2)),
    ]
    assert collect_sorted(result.summary, "station", "rows_added") == [
        ("A", 8),
        ("B", 8),
    ]
    assert (
        backfill(
            *inputs,
            Selection(["NAME"]),
            RUN_DATE,
            RUN_DATE,
            RunReport(f"{tmp_path}/run"),
        ).count()
        == 4
    )


def test_partial_write_does_not_advance_resume_date(spark, inputs, table):
    with pytest.raises(SimulatedCrash):
        incremental_import(*inputs, CrashingTable(spark, table.folder.path), RUN_DATE)
    assert spark.read.parquet(*table.retired_paths()).count() == 8

    incremental_import(*inputs, table, RUN_DATE)
    expected = [(station, at(time)) for station in "AB" for time in TIMES[:8]]
    assert collect_sorted(table.read(), "station", "date") == expected


def test_first_import_builds_both_tables_once(spark, tmp_path):
    (tmp_path / "list.txt").write_text("\n" * 6 + "AWSMSC WBAN NAME\n00 1 SOME FIELD\n")
    (tmp_path / "files").mkdir()
    for number in (9, 10):
        lines = [f"001,2024-01-0{day}T00:00:00,FM-15,{number}" for day in (1, 2)]
        header = "STATION,DATE,REPORT_TYPE,HourlyDryBulbTemperature"
        (tmp_path / f"files/{number}.csv").write_text(
            "\n".join([header, *lines, "1,x"])
        )
    paths = [str(tmp_path / name) for name in ("list.txt", "files", "target")]

    result = first_import(spark, *paths, RUN_DATE)
    assert collect_sorted(result.loaded, "station", "station_name", TEMPERATURE) == [
        ("001", "SOME FIELD", 10)
    ]
    assert result.faulty.count() == 2
    assert first_import(spark, *paths, RUN_DATE).loaded.isEmpty()


def test_backfill_includes_end_date_and_saves_raw_and_invalid_rows(spark, tmp_path):
    reports = [
        report("007", "2023-12-31T23:59:59", "1", source="10"),
        report("007", "2023-12-31T23:59:59", "2"),
        report("007", "2023-12-31T23:59:59", "3", source="O"),
        report("007", "2024-01-01T00:00:00"),
        report("008", "2023-12-31T00:00:00"),
    ]
    run_report = RunReport(str(tmp_path))
    day = date(2023, 12, 31)
    backfill_args = (
        archive(spark, reports),
        catalog(spark, "007", "008"),
        Selection(ids=["007"]),
    )
    assert collect_sorted(
        backfill(*backfill_args, day, day, run_report, keep_raw=True),
        "source",
        TEMPERATURE,
    ) == [(10, 1)]
    assert collect_sorted(
        spark.read.parquet(run_report.path_of("faulty_rows")), "source"
    ) == [("O",)]
    saved_raw_df = spark.read.csv(
        run_report.path_of("raw/2023-12-31_2023-12-31/station=007"), header=True
    )
    assert collect_sorted(saved_raw_df, "source") == [("10",), ("7",), ("O",)]


def test_quarantine_writes_each_row_unchanged_exactly_once(spark, tmp_path):
    raw = archive(
        spark,
        [report("A", TIMES[0], "41s"), report("Z", "never", "1.2.3", source=None)],
    )
    assert (
        quarantine_archive(raw, catalog(spark, "A"), str(tmp_path / "split")).count()
        == 4
    )
    partitions = [
        spark.read.parquet(f"{tmp_path}/split/verdict={v}")
        for v in ("sound", "failing")
    ]
    assert [
        row
        for partition in partitions
        for row in collect_sorted(partition, *raw.columns)
    ] == collect_sorted(raw)


def test_unify_names_preserves_all_timestamps_and_is_idempotent(spark, table):
    rows = [
        make_observation("A", "2023-12-01", 1),
        make_observation("A", "2024-01-01", 2),
        make_observation("A", "2024-01-01", 3, station_name="OLD"),
        make_observation("Z", "2024-01-01", 4, station_name="EARLIER"),
        make_observation("Z", "2024-01-02", 5, station_name=""),
    ]
    table.append(store(spark, rows))
    december_partition = table.partitions()["2023-12"]
    repaired = collect_sorted(
        repair.unify_names(table, catalog(spark, "A")), TEMPERATURE, "station_name"
    )
    assert repaired == [(1, "NAME A"), (2, "NAME A"), (4, ""), (5, "")]

    partitions_after = table.partitions()
    repair.unify_names(table, catalog(spark, "A"))
    assert table.partitions() == partitions_after
    assert partitions_after["2023-12"] == december_partition


def load_readings(folders):
    return read_dated_readings(folders, scratch_path(folders.spark, "quarantine"))


@pytest.fixture(scope="module")
def meter_inputs(spark):
    readings = [
        reading("001", f"2023-0{month}-15", month * 1e-5)
        for month in (1, 2, 3, 3, 5, 6)
    ]
    edge_cases = [
        reading("001", "2023-05-01", None, flag=None),
        reading("unlisted", "2023-03-01"),
    ]
    return portal(spark, readings + edge_cases), make_df(
        spark, METERS, [("001", None), ("002", None)]
    )


def test_meter_import_resumes_after_crash_without_skipping_or_duplicating_months(
    spark, meter_inputs, tmp_path
):
    root = tmp_path / "absent so far"
    run_date = date(2023, 6, 30)
    with pytest.raises(SimulatedCrash):
        monthly_import(*meter_inputs, CrashingFolders(spark, root), run_date)
    folders = FileTree(spark, root)
    assert load_readings(folders).count() == 3

    assert monthly_import(*meter_inputs, folders, run_date) == 1
    assert load_readings(folders).count() == 5
    assert (root / "001/20230501.csv").read_text().splitlines() == [
        "meter_id,ts,kwh,flag",
        "001,2023-05-01T00:00:00,,",
        "001,2023-05-15T00:00:00,0.00005,A",
    ]

    mtimes_before = get_file_mtimes(root)
    assert monthly_import(*meter_inputs, folders, run_date) == 0
    assert get_file_mtimes(root) == mtimes_before


def test_commas_quotes_and_line_breaks_round_trip(spark, tmp_path):
    meter = 'a,"b"'
    flags = ["A,E", '"', "x\r\ny\r", "urlencoded:%41", "%2C +", ""]
    readings = portal(
        spark,
        [reading(meter, "2023-02-01", n, flag=flag) for n, flag in enumerate(flags)],
    )
    folders = FileTree(spark, tmp_path)
    monthly_import(readings, make_df(spark, METERS, [(meter, None)]), folders, RUN_DATE)
    expected = [(n, meter, flag or None) for n, flag in enumerate(flags)]
    assert collect_sorted(load_readings(folders), "kwh", "meter_id", "flag") == expected


def test_repair_backfills_only_incomplete_and_missing_months(
    spark, meter_inputs, tmp_path
):
    files = {
        "20230301.csv": "ts\n",
        "20230310.csv": "kwh,ts\r\nn/a,2023-03-10 00:00:00\r\n2,never\r\n2,never\r\n1,2,3\r\n",
        "20230501.csv": "ts\n2023-05-01T00:00:00\n2023-05-15T00:00:00\n",
    }
    (tmp_path / "001").mkdir()
    for name, content in files.items():
        (tmp_path / "001" / name).write_text(content)
    folders = FileTree(spark, tmp_path)
    mtimes_before = get_file_mtimes(tmp_path / "001")

    assert collect_sorted(repair_folders(*meter_inputs, folders, RUN_DATE)) == [
        ("001", date(2023, 2, 1), "20230201.csv", 1, 1, 2e-5),
        ("001", date(2023, 3, 1), "20230310.csv", 1, 4, pytest.approx(4.00003)),
    ]
    lines = (tmp_path / "001/20230310.csv").read_text().splitlines()
    assert lines[:4] == [
        "meter_id,ts,kwh,flag",
        ",2023-03-10 00:00:00,n/a,",
        ",never,2,",
        ",never,2,",
    ]
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/_reports/*/*/rejected_lines"), "line"
    ) == [("1,2,3",)]
    mtimes_after = get_file_mtimes(tmp_path / "001")
    assert {
        path.name for path in mtimes_before if mtimes_before[path] == mtimes_after[path]
    } == {"20230301.csv", "20230501.csv"}

    assert repair_folders(*meter_inputs, folders, RUN_DATE).isEmpty()
    assert get_file_mtimes(tmp_path / "001") == mtimes_after


def test_merge_revisions_is_idempotent(spark, tmp_path):
    content = "\ufeffts,kwh\n2023-02-01T00:00:00,1\n2023-02-01T00:00:00,2\n2023-03-01T00:00:00,3\n"
    blocks = files_to_blocks(
        make_df(spark, METER_FILES, [(1, "001", "20230201.csv", content)])
    )
    revisions = portal(
        spark, [reading("001", "2023-02-01"), reading("001", "2023-02-01", None)]
    )
    table = Table(spark, tmp_path, READING_LAYOUT)
    columns = ("kwh", "old_kwh", "outcome")
    merged = collect_sorted(merge_revisions(blocks, revisions, table), *columns)
    assert merged == [(None, 2.0, "updated"), (3.0, 3.0, "kept")]
    merged = collect_sorted(merge_revisions(blocks, revisions, table), *columns)
    assert merged == [(None, None, "unchanged"), (3.0, 3.0, "kept")]
