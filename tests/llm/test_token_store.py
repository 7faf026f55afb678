"""Test token stores by reading them back through Spark and directly with the Zstandard library."""

import hashlib
import io
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugebook.llm.token_store import MAGIC, TokenStore
from gaugebook.llm.tokenizing import vocabulary_file
from gaugebook.llm.zstd_files import ShardWriter
from tests.builders import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

VOCABULARY = "byte_bpe_50k.json"
TEXTS = [*EDGE_CASE_TEXTS, prose(0, 30_000), *(prose(seed, 30) for seed in range(600))]
IDS = [(n * 37) % len(TEXTS) - 5 for n in range(len(TEXTS))]


@pytest.fixture(scope="module")
def packed():
    tokenizer = Tokenizer.from_file(str(vocabulary_file(VOCABULARY)))
    tokenizer.encode_special_tokens = True
    return lambda text: np.array(
        [*tokenizer.encode(text or "").ids, 2], "<u4"
    ).tobytes()


def write_test_store(docs, path, **options) -> TokenStore:
    store = TokenStore(docs.sparkSession, path)
    store.write(docs, vocabulary_file(VOCABULARY), end_id=2, **options)
    return store


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("store")
    write_test_store(
        with_conflicting_columns(documents(spark, TEXTS, IDS), "start", "token_ids"),
        path,
        shards=3,
    )
    return path


@pytest.fixture(scope="module")
def expected(packed):
    sorted_docs = [(doc_id, packed(text)) for doc_id, text in sorted(zip(IDS, TEXTS))]
    starts = accumulate((len(ids) // 4 for _, ids in sorted_docs), initial=0)
    return [
        (doc_id, start, len(ids) // 4, ids)
        for (doc_id, ids), start in zip(sorted_docs, starts)
    ]


def test_full_and_filtered_reads_return_documents_with_offsets(spark, folder, expected):
    store = TokenStore(spark, folder)
    assert collect_sorted(store.read()) == expected
    assert collect_sorted(store.read(F.col("doc_id").isin(-5, 400))) == [
        expected[0],
        expected[405],
    ]


def test_shards_contain_dictionary_hash_and_ordered_token_ids(spark, folder, expected):
    dictionary = TokenStore(spark, folder).dictionary()
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    shards = [
        io.BytesIO(path.read_bytes()) for path in sorted((folder / "shards").iterdir())
    ]
    assert [shard.read(40) for shard in shards] == [
        MAGIC + hashlib.sha256(dictionary).digest()
    ] * 3
    ids = b"".join(
        decompressor.stream_reader(shard, read_across_frames=True).read()
        for shard in shards
    )
    assert ids == b"".join(row[3] for row in expected)


def test_dictionary_improves_compression_of_short_documents(spark, folder, expected):
    compressed_size = (
        TokenStore(spark, folder)
        .index()
        .filter("n_tokens < 200")
        .agg(F.sum("byte_size"))
        .first()[0]
    )
    assert compressed_size < 0.85 * sum(
        len(zstandard.compress(ids)) for _, _, count, ids in expected if count < 200
    )


def test_null_ids_sort_first_and_duplicate_rows_are_preserved(spark, tmp_path, packed):
    store = write_test_store(
        documents(spark, ["a", "a", "b c"], [7, 7, None]), tmp_path
    )
    assert collect_sorted(store.read()) == [
        (None, 0, 3, packed("b c")),
        (7, 3, 2, packed("a")),
        (7, 5, 2, packed("a")),
    ]


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TokenStore(spark, tmp_path).read()
    assert write_test_store(documents(spark, []), tmp_path).read().collect() == []
    with pytest.raises(FileExistsError):
        write_test_store(documents(spark, []), tmp_path)


def test_rejects_shard_with_mismatched_dictionary_hash(spark, tmp_path):
    store = write_test_store(documents(spark, ["a"]), tmp_path)
    (shard,) = (tmp_path / "shards").iterdir()
    shard.write_bytes(MAGIC + bytes(32) + shard.read_bytes()[40:])
    with pytest.raises(
        PySparkException, match="not written with this store's dictionary"
    ):
        store.read().collect()


def test_task_retries_after_write_do_not_duplicate_documents(
    spark, tmp_path, monkeypatch, packed
):
    original_write = ShardWriter.write

    def write_and_fail_first_attempt(self, chunks):
        original_write(self, chunks)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    monkeypatch.setattr(ShardWriter, "write", write_and_fail_first_attempt)
    store = write_test_store(documents(spark, "abcd"), tmp_path, shards=2)
    assert collect_sorted(store.read()) == [
        (n, 2 * n, 2, packed(text)) for n, text in enumerate("abcd")
    ]
    assert len(list((tmp_path / "shards").iterdir())) == 2
