"""Test reading, storing and refreshing a synthetic station catalog."""

import pytest

from gaugebook.jobs.catalog import bootstrap_catalog, refresh_catalog
from gaugebook.operators.stations import Selection, select_stations
from gaugebook.schemas import EXTRA_STATIONS
from gaugebook.sources.catalog_file import read_station_catalog
from gaugebook.sources.table import STATION_LAYOUT, Table
from tests.builders import catalog, make_df, collect_sorted
from tests.faults import get_file_mtimes

CATALOG_HEADER = "made-up list\n2\n\n4 looks like an entry\n5\n6\nAWSMSC WBAN NAME\n"
ENTRIES = """900001 00001 HOUSTON   NORTH  FIELD
  010010 00042 FJORD POINT
900003 00003 Houston Lake
900004 00004

900005
900001 00001 HOUSTON DUPLICATE
"""


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "stations", STATION_LAYOUT)


def test_bootstrap_populates_empty_table_only_once(spark, table, tmp_path):
    (tmp_path / "list.txt").write_text(CATALOG_HEADER + ENTRIES)
    extra_stations = make_df(spark, EXTRA_STATIONS, [(1, "900009", "00009", "BY HAND")])
    stations = bootstrap_catalog(
        table.ensure(), str(tmp_path / "list.txt"), extra_stations
    )
    assert collect_sorted(stations, "row_no", "station", "name") == [
        (1, "90000100001", "HOUSTON NORTH FIELD"),
        (2, "01001000042", "FJORD POINT"),
        (3, "90000300003", "Houston Lake"),
        (4, "90000400004", ""),
        (5, "90000100001", "HOUSTON DUPLICATE"),
        (6, "90000900009", "BY HAND"),
    ]
    selected = select_stations(stations, Selection(["HOUSTON"], ["90000900009"]))
    assert collect_sorted(selected, "row_no") == [(1,), (5,), (6,)]
    assert collect_sorted(
        bootstrap_catalog(table, str(tmp_path / "no such file"))
    ) == collect_sorted(stations)


@pytest.mark.parametrize(
    "content", ["<html>\nnot found\n", "one line too many\n" + CATALOG_HEADER + ENTRIES]
)
def test_rejects_catalog_with_missing_or_misplaced_header(table, tmp_path, content):
    (tmp_path / "list.txt").write_text(content)
    with pytest.raises(ValueError, match="line 7"):
        bootstrap_catalog(table, str(tmp_path / "list.txt"))
    assert not table.partitions()


def test_preserves_line_order_across_input_splits(spark, tmp_path):
    (tmp_path / "list.txt").write_text(
        CATALOG_HEADER + "".join(f"{n} 0 NAME\n" for n in range(2_000))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        entries = read_station_catalog(spark, str(tmp_path / "list.txt"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert collect_sorted(entries, "entry_no", "awsmsc") == [
        (n + 8, str(n)) for n in range(2_000)
    ]


def test_refresh_keeps_delisted_stations_and_is_idempotent(spark, table, tmp_path):
    table.append(
        catalog(spark, ("A", "SAME"), ("B", "OLD"), ("C", "GONE"), ("A", "SECOND"))
    )
    snapshot = catalog(spark, ("D", ""), ("B", "Old"), ("A", "SAME"))
    assert collect_sorted(refresh_catalog(table, snapshot), "station", "outcome") == [
        ("A", "unchanged"),
        ("B", "renamed"),
        ("C", "delisted"),
        ("D", "added"),
    ]
    assert collect_sorted(table.read(), "row_no", "name") == [
        (1, "SAME"),
        (2, "Old"),
        (3, "GONE"),
        (4, ""),
    ]

    mtimes_before = get_file_mtimes(tmp_path)
    refresh_catalog(table, snapshot)
    assert get_file_mtimes(tmp_path) == mtimes_before
