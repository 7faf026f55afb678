"""End-to-end tests for the corpus CLI."""

import pytest

from gaugebook.llm.cli import main
from gaugebook.llm.token_store import TokenStore
from gaugebook.llm.tokenizing import vocabulary_file
from gaugebook.llm.warc import read_warc
from tests.builders import collect_sorted


@pytest.fixture
def run(spark, small_dir, tmp_path):
    def run_command(line: str, table: str = "documents") -> str:
        command, *options = line.format(
            data=small_dir, tmp=tmp_path, vocabularies=vocabulary_file("")
        ).split()
        main(
            [
                command,
                "--input",
                f"{small_dir}/{table}.parquet",
                "--output",
                f"{tmp_path}/{command}",
                *options,
            ]
        )
        return f"{tmp_path}/{command}"

    return run_command


@pytest.mark.parametrize(
    "line, column",
    [
        ("rules --trusted {data}/documents.parquet", "kept"),
        ("licenses", "licenses"),
        ("dedup-lines --min-sites 3", "n_removed_lines"),
        ("encode --ranks {vocabularies}/byte_bpe_50k.tiktoken", "token_ids"),
    ],
)
def test_annotation_commands_preserve_all_documents(
    spark, run, small_dir, line, column
):
    output_df = spark.read.parquet(run(line)).dropna(subset=[column])
    assert collect_sorted(output_df, "doc_id") == collect_sorted(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id"
    )


def test_score_uses_classifier_saved_by_train(spark, run):
    run("train --labels {data}/labels.parquet")
    assert set(
        collect_sorted(
            spark.read.parquet(run("score --classifier {tmp}/train")), "predicted"
        )
    ) == {(0,), (1,)}


def test_store_and_pack_write_same_token_count(spark, run):
    options = "--tokenizer {vocabularies}/byte_bpe_50k.json --end-id 2"
    stored_df = TokenStore(spark, run(f"store {options}")).read()
    packed_df = spark.read.parquet(run(f"pack {options}"))
    assert (
        len(
            {
                sum(len(row.token_ids) for row in df.collect())
                for df in (stored_df, packed_df)
            }
        )
        == 1
    )


def test_archive_writes_all_pages_to_warc(spark, run, small_dir):
    pages_df = spark.read.parquet(f"{small_dir}/pages.parquet")
    assert collect_sorted(
        read_warc(spark, run("archive", "pages")), "page_id"
    ) == collect_sorted(pages_df, "page_id")
