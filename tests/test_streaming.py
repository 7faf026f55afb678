"""Test streaming job output between batches of synthetic rows. Each batch restarts the query."""

from datetime import date, timedelta
from functools import partial
from itertools import count

import pytest

from gaugebook.schemas import METER_INTERVALS, RAW_OBSERVATIONS
from gaugebook.sources.file_tree import FileTree
from gaugebook.sources.table import Table
from gaugebook.streaming import meters, observations, outages
from gaugebook.streaming.runtime import Schedule, read_parquet_stream
from tests.builders import (
    TEMPERATURE,
    archive,
    at,
    catalog,
    make_df,
    reading,
    report,
    collect_sorted,
)
from tests.faults import get_file_mtimes


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that appends input rows, runs a job to completion and returns its state row count."""
    input_dir = str(tmp_path / "inbox")
    seq_counter = count()

    def run_batch(job, schema, *rows):
        sequenced_rows = [{"seq": next(seq_counter), **row} for row in rows]
        make_df(spark, schema, sequenced_rows).write.mode("append").parquet(input_dir)
        query = job(
            read_parquet_stream(spark, input_dir, schema),
            Schedule(str(tmp_path / "progress")),
        )
        query.awaitTermination()
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    return run_batch


def make_received_report(
    station, event_time, arrival_time=None, temperature="50", **overrides
):
    return report(
        station,
        f"{event_time}:00",
        temperature,
        received_at=at(arrival_time or event_time),
        **overrides,
    )


def test_day_is_emitted_at_deadline_and_evicted_from_state(spark, feed, tmp_path):
    output_dir = str(tmp_path / "closed")
    job = partial(observations.stream_complete_days, target=output_dir)
    run_batch = partial(feed, job, RAW_OBSERVATIONS)

    def read_output():
        return collect_sorted(
            spark.read.schema(observations.CLOSED_DAY_SCHEMA).parquet(output_dir),
            TEMPERATURE,
        )

    future_report = make_received_report("B", "2024-03-01T00:00", "2024-01-04T23:59")
    run_batch(
        make_received_report("A", "2024-01-01T10:00"),
        make_received_report("B", "2024-01-04T23:59"),
        future_report,
    )
    assert read_output() == []
    on_time_report = make_received_report(
        "A", "2024-01-01T10:00", "2024-01-04T23:59:59", "51"
    )
    late_report = make_received_report(
        "A", "2024-01-01T10:00", "2024-01-05T00:00", "52"
    )
    assert (
        run_batch(
            on_time_report, late_report, make_received_report("B", "2024-01-05T00:00")
        )
        == 2
    )
    assert read_output() == [(51,)]
    run_batch(late_report)
    assert read_output() == [(51,)]


def test_open_day_uses_one_state_row_per_station(spark, feed, tmp_path):
    output_dir = str(tmp_path / "closed")
    run_batch = partial(
        feed,
        partial(observations.stream_complete_days, target=output_dir),
        RAW_OBSERVATIONS,
    )
    assert (
        run_batch(
            *(
                make_received_report("A", f"2024-01-01T{hour:02d}:00")
                for hour in range(24)
            )
        )
        == 1
    )
    sources = ["7", "10", None]
    revisions = [
        make_received_report(
            "A", f"2024-01-01T0{n}:00", "2024-01-02", f"6{n}", source=code
        )
        for n, code in enumerate(sources)
    ]
    assert run_batch(*revisions, make_received_report("B", "2024-01-05T00:00")) == 1
    assert collect_sorted(spark.read.parquet(output_dir), TEMPERATURE) == [
        *[(50,)] * 23,
        (60,),
    ]


def test_dropped_late_row_still_closes_month(spark, feed, tmp_path):
    output_dir = str(tmp_path / "settled")
    run_batch = partial(
        feed, partial(meters.stream_settled_months, target=output_dir), METER_INTERVALS
    )

    def read_output():
        return collect_sorted(
            spark.read.schema(meters.SETTLED_MONTH_SCHEMA).parquet(output_dir)
        )

    before_deadline = at("2023-04-03T23:59:59")
    deadline = at("2023-04-04")
    run_batch(
        reading("M", "2023-03-01T00:00", 1.0, flag="E"),
        reading("M", "2023-03-31T23:45", 5.0),
        reading("M", "2023-04-01T00:00", received_at=before_deadline),
    )
    run_batch(reading("M", "2023-03-01T00:00", -2.0, received_at=before_deadline))
    run_batch(reading("M", "2023-03-31T23:45", None, received_at=before_deadline))
    assert read_output() == []
    assert run_batch(reading("M", "2023-03-01T00:00", 9.0, received_at=deadline)) == 1
    assert read_output() == [("M", date(2023, 3, 1), 1, 0, -2.0)]


def test_open_month_uses_one_state_row_per_meter(spark, feed, tmp_path):
    output_dir = str(tmp_path / "settled")
    run_batch = partial(
        feed, partial(meters.stream_settled_months, target=output_dir), METER_INTERVALS
    )
    assert (
        run_batch(
            *(reading("M", f"2023-03-{day:02d}", flag="E") for day in range(1, 31))
        )
        == 1
    )
    revision = reading("M", "2023-03-01", 3.0, received_at=at("2023-03-31"))
    tombstone = reading("N", "2023-03-31", None)
    assert run_batch(revision, tombstone, reading("M", "2023-04-04")) == 1
    assert collect_sorted(spark.read.parquet(output_dir)) == [
        ("M", date(2023, 3, 1), 30, 29, 32.0)
    ]


def test_outage_opens_when_reports_stop_and_closes_when_they_resume(
    spark, feed, tmp_path
):
    table = Table(spark, tmp_path / "silences", outages.OUTAGE_LAYOUT)
    run_batch = partial(
        feed, partial(outages.stream_outages, table=table), RAW_OBSERVATIONS
    )
    outage = ("A", at("2024-01-01"), at("2024-01-05"))

    run_batch(
        make_received_report("A", "2024-01-01T00:00"),
        make_received_report(None, "2024-01-05T00:00"),
    )
    assert collect_sorted(outages.read_outages(table)) == []
    run_batch(make_received_report(None, "2024-01-05T00:01"))
    assert collect_sorted(outages.read_outages(table)) == [(*outage, None)]
    resumed_reports = [
        make_received_report("A", "2024-01-06T00:00"),
        make_received_report("A", "2024-01-10T00:00"),
    ]
    run_batch(*resumed_reports)
    assert collect_sorted(outages.read_outages(table)) == [(*outage, at("2024-01-06"))]

    outages.update_outages(archive(spark, resumed_reports), table, limit_hours=96)
    assert collect_sorted(outages.read_outages(table)) == [(*outage, at("2024-01-06"))]


def test_upsert_updates_only_on_higher_rank_and_quarantines_invalid_keys(
    spark, feed, tmp_path
):
    table = Table(spark, tmp_path / "current", observations.RANKED_LAYOUT)
    quarantine_table = Table(spark, tmp_path / "aside", observations.QUARANTINE_LAYOUT)
    stations_df = catalog(spark, "A")
    job = partial(
        observations.stream_upserts,
        stations=stations_df,
        table=table,
        set_aside=quarantine_table,
    )
    top_ranked_report = make_received_report(
        "A", "1999-01-01T00:00", temperature="2", seq=50
    )

    feed(
        job,
        RAW_OBSERVATIONS,
        make_received_report("A", "1999-01-01T00:00"),
        make_received_report("Z", "1999-01-01T00:00"),
    )
    feed(job, RAW_OBSERVATIONS, top_ranked_report, report("A", "never"))
    mtimes_before = get_file_mtimes(tmp_path / "current")
    feed(
        job,
        RAW_OBSERVATIONS,
        top_ranked_report,
        make_received_report("A", "1999-01-01T00:00", source="4", seq=99),
    )
    assert get_file_mtimes(tmp_path / "current").items() <= mtimes_before.items()
    assert collect_sorted(table.read(), TEMPERATURE, "seq") == [(2, 50)]
    assert collect_sorted(quarantine_table.read(), "reason") == [
        ("bad_time",),
        ("unknown_station",),
    ]


def test_late_and_future_reports_do_not_change_watermark(spark, feed, tmp_path):
    table = Table(spark, tmp_path / "marks", observations.WATERMARK_LAYOUT)
    run_batch = partial(
        feed, partial(observations.stream_watermarks, table=table), RAW_OBSERVATIONS
    )
    columns = ("station", "reports", "resume_date", "last_seq")

    run_batch(
        make_received_report("A", "2024-01-02T10:00"),
        make_received_report("B", "2024-01-02T10:00"),
    )
    assert table.read().count() == 2
    run_batch(
        make_received_report("A", "2023-01-01T00:00", "2024-01-03"),
        make_received_report("A", "2025-01-01T00:00", "2024-01-03"),
    )
    resume_date = date(2024, 1, 3)
    assert collect_sorted(table.read(), *columns) == [
        ("A", 2, resume_date, 0),
        ("B", 1, resume_date, 1),
    ]


def test_each_meter_file_is_loaded_once(spark, tmp_path):
    (tmp_path / "in/001").mkdir(parents=True)
    file_tree = FileTree(spark, tmp_path / "in", split_bytes=4)
    output_dir = str(tmp_path / "readings")

    def ingest_and_count(*file_names):
        for file_name in file_names:
            (tmp_path / "in/001" / file_name).write_text("\ufeffkwh\r\n1\n1,2\n1")
        meters.stream_new_files(
            file_tree, Schedule(f"{tmp_path}/progress"), output_dir
        ).awaitTermination()
        return meters.read_file_readings(spark, output_dir).filter("kwh = 1").count()

    assert ingest_and_count("20230301.csv", "20231341.csv", "export.csv") == 2
    assert ingest_and_count() == 2
    assert ingest_and_count("20230201.csv") == 4
    assert (
        collect_sorted(
            spark.read.parquet(output_dir).filter("rejected = 'true'"), "line"
        )
        == [("1,2",)] * 2
    )


def test_stream_discovers_large_file_without_reading_contents(spark, tmp_path):
    (tmp_path / "in").mkdir()
    with (tmp_path / "in/20230301.csv").open("wb") as sparse_file:
        sparse_file.truncate(3 * 2**30)
    files_df = FileTree(spark, tmp_path / "in").new_files()
    Schedule(f"{tmp_path}/progress").append_to(
        files_df, f"{tmp_path}/seen"
    ).awaitTermination()
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/seen"), "size") == [
        (3 * 2**30,)
    ]


def test_schedule_sets_state_partition_count(spark, tmp_path):
    archive(spark, [make_received_report("A", "2024-01-01T10:00")]).write.parquet(
        f"{tmp_path}/inbox"
    )
    raw_df = read_parquet_stream(spark, f"{tmp_path}/inbox", RAW_OBSERVATIONS)
    original_shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    schedule = Schedule(f"{tmp_path}/progress", state_partitions=3)
    observations.stream_complete_days(
        raw_df, schedule, f"{tmp_path}/closed"
    ).awaitTermination()
    assert len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_shuffle_partitions


def test_data_directories_do_not_accumulate_across_batches(spark, feed, tmp_path):
    table = Table(spark, tmp_path / "silences", outages.OUTAGE_LAYOUT)
    for day_offset in range(0, 31, 5):
        row = make_received_report(
            "A", f"{date(2024, 1, 1) + timedelta(day_offset)}T00:00"
        )
        feed(partial(outages.stream_outages, table=table), RAW_OBSERVATIONS, row)
    assert outages.read_outages(table).count() == 6
    assert {partition: len(dirs) for partition, dirs in table.partitions().items()} == {
        "2024-01": 3,
        "ongoing": 1,
    }
    assert len(list(tmp_path.glob("silences/load-*"))) <= 4
