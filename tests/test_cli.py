"""Test the CLI end to end, from argument parsing to output files."""

import shutil

import pytest

from gaugebook.cli import main
from gaugebook.queries import imports_sql, streams_sql, weather_sql
from gaugebook.sources.file_tree import FileTree
from gaugebook.sources.table import STATION_LAYOUT, Table
from gaugebook.streaming.observations import RANKED_LAYOUT
from tests.builders import collect_sorted
from tests.comparison import assert_matches_sql


@pytest.fixture
def run(spark, small_dir, tmp_path, capsys):
    def run_command(command: str) -> str:
        main([arg.format(data=small_dir, tmp=tmp_path) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


ARCHIVE_ARGS = (
    "--archive {data}/raw_observations.parquet --stations {data}/stations.parquet"
)


def test_append_import_and_compact(spark, run, small_dir, tmp_path):
    run("append --rows {data}/stored_observations.parquet --target {tmp}/table")
    assert "2024-01-10" in run(
        f"import {ARCHIVE_ARGS} --target {{tmp}}/table --run-date 2024-01-10"
    )
    assert "load-000000" in run("compact --target {tmp}/table")
    stored = Table(spark, tmp_path / "table").read()
    assert_matches_sql(stored, imports_sql.OBSERVATIONS_AFTER_IMPORT, small_dir)


def test_backfill(spark, run, small_dir, tmp_path):
    date_args = "--first-day 2020-01-01 --last-day 2023-12-31"
    run(f"backfill {ARCHIVE_ARGS} --name HOUSTON {date_args} --output {{tmp}}")
    output_df = spark.read.parquet(f"{tmp_path}/observations")
    assert_matches_sql(output_df, imports_sql.AREA_HISTORY, small_dir)


def test_catalog_bootstrap_and_refresh(spark, run, tmp_path):
    # Write a synthetic station catalog.
    (tmp_path / "list.txt").write_text(
        "\n" * 6 + "AWSMSC WBAN NAME\n01 02 SOME FIELD\n"
    )
    path_args = "--catalog-file {tmp}/list.txt --target {tmp}/stations"
    run(f"bootstrap-catalog {path_args}")
    assert "added" in run(f"refresh-catalog {path_args} --extra-station 03 04 EXTRA")
    stored = Table(spark, tmp_path / "stations", STATION_LAYOUT).read()
    assert collect_sorted(stored, "station", "name") == [
        ("0102", "SOME FIELD"),
        ("0304", "EXTRA"),
    ]


def test_meter_import_and_revisions(spark, run, tmp_path):
    input_args = "--portal {data}/meter_intervals.parquet --folders {tmp}/folders"
    stdout = run(
        f"meter-import {input_args} --meters {{data}}/meters.parquet --run-date 2024-01-10"
    )
    assert (
        FileTree(spark, tmp_path / "folders").listing().count()
        == int(stdout.split()[0])
        > 0
    )
    stdout = run(f"merge-revisions {input_args} --target {{tmp}}/readings")
    assert "unchanged" in stdout
    assert "updated" not in stdout


def test_archive_maintenance(run):
    assert "2023-12" in run(
        "land --archive {data}/raw_observations.parquet --target {tmp}/landed"
    )
    assert "bad_time" in run(f"quarantine {ARCHIVE_ARGS} --output {{tmp}}/split")
    merge_stdout = run(f"merge-corrections {ARCHIVE_ARGS} --target {{tmp}}/table")
    unify_stdout = run(
        "unify-names --stations {data}/stations.parquet --target {tmp}/table"
    )
    assert f"|inserted|{unify_stdout.split()[0]}|" in merge_stdout.replace(" ", "")


def test_stream(spark, run, small_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{small_dir}/raw_observations.parquet", tmp_path / "inbox")
    path_args = "--inbox {tmp}/inbox --target {tmp}/table --checkpoint {tmp}/progress"
    run(f"stream upserts {path_args} --stations {{data}}/stations.parquet")
    stored = Table(spark, tmp_path / "table", RANKED_LAYOUT).read()
    assert_matches_sql(stored, streams_sql.RANKED_OBSERVATIONS, small_dir)


def test_query(spark, run, small_dir, tmp_path):
    run("query rain_events --data-dir {data} --output {tmp}/events")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/events"), weather_sql.RAIN_EVENTS, small_dir
    )
