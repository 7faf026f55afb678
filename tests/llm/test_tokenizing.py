"""Test that per-word tokenization matches full-text tokenization, including against tiktoken."""

import base64

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from gaugebook.llm import byte_bpe, tokenizing
from gaugebook.llm.tokenizing import WordEncoder, tokenize, vocabulary_file
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

TEXTS = [*EDGE_CASE_TEXTS, prose(1), prose(1), prose(2, 200_000)]
EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\t\r.,'sStrev1é×Ж日\u3000\u00a0\u0085\u2009\u2028\u0301\x1cΣ!🙂", max_size=25
)


def tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, vocabulary_file(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranked():
    return byte_bpe.tokenizer_from_ranks(vocabulary_file("byte_bpe_50k.tiktoken"))


def encode_by_words(encoder: WordEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(str(vocabulary_file(name)))
    encoder = WordEncoder(tokenizer)

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
    def assert_encodings_match(texts):
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert encode_by_words(encoder, texts) == [
            encoding.ids for encoding in expected
        ]

    assert_encodings_match()


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_encoding_matches_tiktoken(name):
    encoder = WordEncoder(byte_bpe.tokenizer_from_ranks(vocabulary_file(name)))
    reference = tiktoken_encoding(name)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        EDGE_CASE_TEXT_STRATEGY
        | st.text("ab =-0", max_size=60)
        | st.text(st.characters(max_codepoint=0x52F))
    )
    def assert_encodings_match(text):
        assert encode_by_words(encoder, [text]) == [reference.encode_ordinary(text)]

    assert_encodings_match()


def test_encoding_is_correct_after_full_cache_resets(ranked, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 100)
    encoder = WordEncoder(ranked)
    for text in map(prose, range(3)):
        assert encode_by_words(encoder, [text]) == [ranked.encode(text).ids]


def test_ids_offsets_and_decoded_bytes_are_exact(spark, ranked):
    docs = with_conflicting_columns(
        documents(spark, TEXTS), "token_ids", "decoded_text"
    )
    result = byte_bpe.decode(byte_bpe.encode(docs, ranked), ranked)
    assert result.columns[: len(docs.columns)] == docs.columns
    reference = tiktoken_encoding("byte_bpe_50k.tiktoken")
    rows = result.toArrow().sort_by("doc_id").to_pylist()
    assert [row["text"] for row in rows] == TEXTS
    for row in rows:
        text = row["text"] or ""
        assert row["token_ids"] == reference.encode_ordinary(text)
        assert (
            list(zip(row["token_starts"], row["token_ends"]))
            == ranked.encode(text).offsets
        )
        assert (row["decoded_bytes"], row["decoded_text"]) == (text.encode(), text)


def test_partial_utf8_and_unknown_ids_decode_to_replacement_characters(spark, ranked):
    first, *rest = ranked.encode("🙂").ids
    df = make_df(
        spark,
        "n int, token_ids array<int>",
        [(0, [first]), (1, rest), (2, [-1, None, 10**6]), (3, None)],
    )
    (head, head_text), (tail, _), unknown_result, null_result = (
        row[1:]
        for row in collect_sorted(
            byte_bpe.decode(df, ranked), "n", "decoded_bytes", "decoded_text"
        )
    )
    assert (head + tail, head_text) == ("🙂".encode(), "\ufffd")
    assert (unknown_result[1], null_result) == ("\ufffd" * 3, (b"", ""))


def test_packed_ids_end_with_end_id_and_exclude_special_tokens(spark):
    path = vocabulary_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    for text, packed in collect_sorted(
        tokenize(documents(spark, EDGE_CASE_TEXTS), path, end_id=1), "text", "token_ids"
    ):
        ids = np.frombuffer(packed, "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert not set(ids) & set(tokenizer.get_added_tokens_decoder())


def test_empty_input_returns_no_rows(spark, ranked):
    assert (
        byte_bpe.decode(byte_bpe.encode(documents(spark, []), ranked), ranked).collect()
        == []
    )


def test_rejects_tokenizer_that_merges_across_words(spark):
    tokenizer = Tokenizer(models.BPE({"f": 0, " ": 1, "f ": 2}, [("f", " ")]))
    with pytest.raises(ValueError, match="split texts into words"):
        byte_bpe.encode(documents(spark, []), tokenizer)
