"""Test the built-in corpus queries on sample data against SQL, tokenizer libraries and held-out labels."""

import hashlib
import math
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from gaugebook.llm import queries, queries_sql
from gaugebook.llm.tokenizing import vocabulary_file
from tests.builders import collect_sorted
from tests.comparison import assert_matches_sql
from tests.llm.test_quality import MEASURES, plain_measures
from tests.llm.test_tokenizing import tiktoken_encoding

QUERY_SQL_PAIRS = [
    (queries.embedding_duplicates, queries_sql.EMBEDDING_GROUPS),
    (queries.set_sketch_duplicates, queries_sql.WORD_PAIR_GROUPS),
    (queries.cross_site_line_removal, queries_sql.TEXTS_WITHOUT_BOILERPLATE),
    (queries.warc_round_trip, queries_sql.PAGE_RECORDS),
]


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet").sort_by("doc_id")
    return dict(zip(arrow_table["doc_id"].to_pylist(), arrow_table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(medium_dir):
    return {
        doc_id: text or ""
        for doc_id, text in read_column_by_id(medium_dir, "documents", "text").items()
    }


@pytest.fixture(scope="module")
def held_out_labels(medium_dir):
    labels = read_column_by_id(medium_dir, "labels", "quality")
    return {
        doc_id: label
        for doc_id, label in labels.items()
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }


def encode_full_texts(texts: dict, vocabulary: str, end_id: int) -> dict:
    tokenizer = Tokenizer.from_file(str(vocabulary_file(vocabulary)))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return {
        doc_id: np.array([*encoding.ids, end_id], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }


@pytest.mark.parametrize(
    "run, sql", QUERY_SQL_PAIRS, ids=[run.__name__ for run, _ in QUERY_SQL_PAIRS]
)
def test_query_matches_brute_force_sql(spark, medium_dir, run, sql):
    assert_matches_sql(run(spark, medium_dir), sql, medium_dir)


def test_classifier_predicts_held_out_labels(spark, medium_dir, texts, held_out_labels):
    rows = {
        row.doc_id: row
        for row in queries.attention_quality_scores(spark, medium_dir).collect()
    }
    assert rows.keys() == texts.keys()
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows.items()
    )
    assert (
        np.mean(
            [
                rows[doc_id].predicted == label
                for doc_id, label in held_out_labels.items()
            ]
        )
        >= 0.98
    )


def test_quality_rules_match_reference_metrics_and_held_out_labels(
    spark, medium_dir, texts, held_out_labels
):
    rows = {
        row.doc_id: row
        for row in queries.likelihood_ratio_rules(spark, medium_dir).collect()
    }
    metrics = {
        doc_id: tuple(row[name] for name in MEASURES) for doc_id, row in rows.items()
    }
    assert metrics == {doc_id: plain_measures(text) for doc_id, text in texts.items()}
    for doc_id, label in held_out_labels.items():
        assert rows[doc_id].kept == (label == 1 and rows[doc_id].n_words >= 50)


def test_bpe_round_trip_digests_match_tiktoken(spark, medium_dir, texts):
    encoding = tiktoken_encoding(queries.RANKS_FILE)

    def compute_digests(text: str) -> tuple:
        ids = encoding.encode_ordinary(text)
        hashes = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        return len(ids), *hashes, len(text)

    expected = [(doc_id, *compute_digests(text)) for doc_id, text in texts.items()]
    assert collect_sorted(queries.byte_bpe_round_trip(spark, medium_dir)) == expected


def test_license_scan_detects_all_explicit_notices(spark, medium_dir, texts):
    licenses = dict(
        collect_sorted(queries.license_scan(spark, medium_dir), "doc_id", "licenses")
    )
    notices = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
    }
    for notice, spdx_id in notices.items():
        assert {doc_id for doc_id in licenses if spdx_id in licenses[doc_id]} == {
            n for n in texts if notice in texts[n]
        }


def test_token_store_matches_tokenizer_output(spark, medium_dir, texts):
    expected, offset = [], 0
    for doc_id, ids in encode_full_texts(texts, queries.STORE_TOKENIZER, 2).items():
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert collect_sorted(queries.token_store_round_trip(spark, medium_dir)) == expected


def test_packing_fits_all_chunks_in_minimum_number_of_sequences(
    spark, medium_dir, texts
):
    expected = [
        (
            doc_id,
            chunk_index,
            start,
            len(ids[start : start + 4096]),
            zlib.crc32(ids[start : start + 4096]),
        )
        for doc_id, ids in encode_full_texts(
            texts, queries.PACKING_TOKENIZER, 1
        ).items()
        for chunk_index, start in enumerate(range(0, len(ids), 4096))
    ]
    rows = collect_sorted(queries.complement_packing(spark, medium_dir))
    assert [row[:5] for row in rows] == expected
    assert len({row[5] for row in rows}) == math.ceil(
        sum(row[3] for row in rows) / 4096
    )
