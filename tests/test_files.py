"""Tests for download folders and CSV parsing. All files, including malformed ones, are synthetic."""

from datetime import date

import pytest
from pyspark import TaskContext

from gaugebook.operators.watermarks import file_watermark
from gaugebook.sources import task_files
from gaugebook.sources.csv_files import (
    CsvFormat,
    files_to_blocks,
    parse_csv,
    with_field_columns,
)
from gaugebook.sources.csv_folder import read_csv_folder
from gaugebook.sources.file_tree import FileTree
from gaugebook.sources.meter_files import read_readings
from gaugebook.sources.observation_files import (
    get_header_error,
    add_record_numbers,
    read_observations,
)
from tests.builders import at, make_df, collect_sorted
from tests.faults import get_file_mtimes


@pytest.fixture
def tree_of(spark, tmp_path):
    def make_tree(files: dict[str, str], **options) -> FileTree:
        root = tmp_path / "down loads+1"
        for name, content in files.items():
            (root / name).parent.mkdir(parents=True, exist_ok=True)
            (root / name).write_bytes(content.encode())
        return FileTree(spark, root, **options)

    return make_tree


def test_special_file_names_round_trip_without_path_traversal(spark, tmp_path):
    names = ["plain (1).csv", "", "..", "../up", "_hidden", "a:b=c*[d]", "50%25 + é"]
    files = [(name, name, f"text of {name}") for name in names]
    tree = FileTree(spark, tmp_path / "root")
    assert (
        tree.write(
            make_df(spark, "folder string, file_name string, content string", files)
        )
        == 7
    )
    assert collect_sorted(
        tree.read_blocks(tree.listing()), "folder", "file_name", "content"
    ) == sorted(files)
    assert collect_sorted(tree.listing(), "folder", "file_name") == sorted(
        zip(names, names)
    )
    assert (tmp_path / "root/plain (1).csv/plain (1).csv").exists()
    assert [path.name for path in tmp_path.iterdir()] == ["root"]
    assert len(list((tmp_path / "root").iterdir())) == len(names)


def test_multi_batch_file_is_written_in_order(spark, tmp_path):
    lines = spark.range(25_000).selectExpr(
        "'f' folder", "'n' file_name", "id || '\n' content", "id"
    )
    FileTree(spark, tmp_path).write(lines, order=["id"], header="head\n")
    assert (tmp_path / "f/n").read_text().split() == ["head", *map(str, range(25_000))]


@pytest.mark.parametrize("step", ["write_drafts", "publish_drafts"])
def test_task_retries_do_not_duplicate_files(spark, tmp_path, monkeypatch, step):
    original_step = getattr(task_files, step)

    def fail_after_first_attempt(batches, **options):
        yield from original_step(batches, **options)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    monkeypatch.setattr(task_files, step, fail_after_first_attempt)
    lines = spark.range(4).selectExpr(
        "'f' folder", "string(id div 2) file_name", "string(id) content"
    )
    assert FileTree(spark, tmp_path).write(lines, order=["content"]) == 2
    assert {path.name: path.read_text() for path in get_file_mtimes(tmp_path)} == {
        "0": "01",
        "1": "23",
    }


def test_publish_is_idempotent_but_raises_on_missing_draft(tmp_path):
    (tmp_path / "_drafts").mkdir()
    files = task_files.TaskFiles(f"file:{tmp_path}")
    draft = files.write_draft("_drafts", [b"text"])
    files.publish(draft, "folder", "name")
    files.publish(draft, "folder", "name")
    assert files.read("folder", "name") == b"text"
    with pytest.raises(FileNotFoundError):
        files.publish(draft, "folder", "other name")


def test_columns_are_discovered_and_aligned_by_name(spark, tree_of, tmp_path):
    tree = tree_of(
        {
            "20230201.csv": "\ufeffid,ts,kwh\n001,a,0.25\n001,a,0.25\n1,2,3,4\n",
            "20230301.csv": 'KWH,id,ts,"the, `flag`"\r\n0.75,001,b,E\r\n',
            "notes.txt": "no,table\n1,2\n",
        }
    )
    df = read_csv_folder(tree, str(tmp_path / "quarantine"))
    assert collect_sorted(spark.read.parquet(str(tmp_path / "quarantine")), "line") == [
        ("1,2,3,4",)
    ]
    assert df.columns == ["id", "kwh", "ts", "the, `flag`"]
    assert collect_sorted(df) == [("001", "0.25", "a", None)] * 2 + [
        ("001", "0.75", "b", "E")
    ]


def test_file_watermark_includes_empty_files_and_ignores_undated_names(tree_of):
    tree = tree_of(
        {"m/20230201.csv": "x", "m/20230301.csv": "", "m/zzz.csv": "x", "n/a.txt": "x"}
    )
    assert collect_sorted(file_watermark(tree.listing())) == [
        ("m", date(2023, 3, 1)),
        ("n", None),
    ]


@pytest.mark.parametrize("split_bytes", [1, 7, 2**20])
def test_parsing_is_independent_of_split_boundaries(spark, tree_of, split_bytes):
    files = {
        "m 1/a+é.csv": '\ufeffa,b\r\n1,ü\r\n\r\n2,x\ry\n3,4,5\n6,"7"\r',
        "m 2/deep/b.csv": "b,a\n8\n\n9,10\r",
        "header.csv": "a,b\r",
    }
    expected = [
        ("m 1/a+é.csv", 2, None, "1", "ü"),
        ("m 1/a+é.csv", 4, None, "2", "x\ry"),
        ("m 1/a+é.csv", 5, "too_wide", "3", "4"),
        ("m 1/a+é.csv", 6, "broken_quoting", None, None),
        ("m 2/deep/b.csv", 2, None, None, "8"),
        ("m 2/deep/b.csv", 4, None, "10\r", "9"),
    ]
    tree = tree_of(files, split_bytes=split_bytes)
    csv = CsvFormat(["a", "b"])
    files_df = make_df(spark, "path string, content string", list(files.items()))
    for blocks in (tree.read_blocks(tree.listing()), files_to_blocks(files_df)):
        assert (
            collect_sorted(
                with_field_columns(parse_csv(blocks, csv), csv),
                "path",
                "line_no",
                "reason",
                "a",
                "b",
            )
            == expected
        )


def test_reading_missing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv_folder(FileTree(spark, tmp_path / "downlods"))


def test_folders_are_listed_in_batches(tmp_path, monkeypatch):
    for name in "abcd":
        (tmp_path / name).mkdir()
    monkeypatch.setattr(task_files, "NAMES_PER_BATCH", 2)
    assert list(map(len, task_files.list_folders([], f"file:{tmp_path}"))) == [2, 2, 1]


@pytest.mark.parametrize("split_bytes", [5, 2**20])
def test_preserves_multiline_fields_and_columns_with_duplicate_names(
    spark, tree_of, tmp_path, split_bytes
):
    content = (
        'id,note,Note,\n1,"\n",b,c\n2,"a\r\n\n""b"",\nc",d\n3,stray",\n4,"x\ny"\n5,"cut'
    )
    df = read_csv_folder(
        tree_of({"a.csv": content}, split_bytes=split_bytes),
        str(tmp_path / "quarantine"),
    )
    assert df.columns == ["id", "note", "note#2", "#1"]
    assert collect_sorted(df) == [
        ("1", "\n", "b", "c"),
        ("2", 'a\n\n"b",\nc', "d", None),
        ("4", "x\ny", None, None),
    ]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "quarantine")), "line_no"
    ) == [(8,), (11,)]


def test_reads_wide_csv_and_raises_on_malformed_line_without_quarantine(tree_of):
    numbers = ",".join(map(str, range(2_100)))
    assert (
        read_csv_folder(tree_of({"wide.csv": f"{numbers}\n{numbers}"}))
        .select("2099")
        .first()[0]
        == "2099"
    )
    with pytest.raises(ValueError, match="too_wide in line 2 of wide.csv"):
        read_csv_folder(tree_of({"wide.csv": "a\n1,2"}))


@pytest.mark.parametrize(
    "body, fault",
    [
        ('\ufeff"Date",x,STATION\r\n1', None),
        ("", "empty_file"),
        ("<html>\nSTATION,DATE", "bad_header"),
        ('STATION,DATE,"x', "bad_header"),
        ('"STATION,DATE"', "bad_header"),
        ("STATION,DATE\r", "bad_header"),
    ],
)
def test_header_validation_checks_first_line(body, fault):
    assert get_header_error(body.encode()) == fault


def test_rejected_observation_files_and_lines_are_quarantined(spark, tree_of, tmp_path):
    tree = tree_of(
        {
            "10.csv": 'date,"Station",DATE\nd1,007,x\n\nd2,"008\nd3,009,x,y\nd4\n',
            "9.csv": "STATION,DATE\n006,d0\n",
            "page.csv": "<html>\n<body>\n",
            "empty.csv": "",
        }
    )
    reports = add_record_numbers(read_observations(tree, str(tmp_path / "quarantine")))
    ordered_rows = (
        reports.orderBy("seq").select("record_no", "station", "date").collect()
    )
    assert list(map(tuple, ordered_rows)) == [
        (1, "006", "d0"),
        (1, "007", "d1"),
        (2, None, "d4"),
    ]
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted(quarantined, "file_name", "line_no", "reason") == [
        ("10.csv", 4, "broken_quoting"),
        ("10.csv", 5, "too_wide"),
        ("empty.csv", None, "empty_file"),
        ("page.csv", 1, "bad_header"),
    ]


def test_meter_lines_with_extra_fields_are_quarantined(spark, tree_of, tmp_path):
    tree = tree_of({"001/a.csv": "kwh,ts\nn/a,2023-02-01 00:15:00\n1,2,3\n0.5\n"})
    readings = read_readings(tree, str(tmp_path / "quarantine"))
    assert collect_sorted(readings, "ts", "kwh") == [
        (None, 0.5),
        (at("2023-02-01T00:15"), None),
    ]
    assert collect_sorted(spark.read.parquet(str(tmp_path / "quarantine")), "line") == [
        ("1,2,3",)
    ]
