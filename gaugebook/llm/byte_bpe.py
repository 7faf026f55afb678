"""Byte-level BPE encoding with character offsets, and lossless decoding to bytes.

The tokenizers library merges characters rather than bytes, so each byte is mapped to one printable
character (Radford et al., 2019). Decoding inverts that mapping. A token may end in the middle of a
multi-byte character, so each row's token bytes are concatenated before UTF-8 decoding.
"""

import base64
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from gaugebook.llm.columns import (
    flatten_bytes,
    split_bytes,
    text_bytes,
    sanitize_text,
    with_computed_columns,
)
from gaugebook.llm.tokenizing import BroadcastTokenizer

# Pre-tokenize into contractions, words, numbers, symbols and whitespace. Merges never cross these splits.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_SCHEMA = "token_ids array<int>, token_starts array<int>, token_ends array<int>"
_REPLACEMENT_BYTES = "\ufffd".encode()


def _byte_characters() -> list[str]:
    """Map visible Latin-1 bytes to themselves and all other bytes to code points starting at 256."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


BYTE_CHARACTERS = _byte_characters()


def tokenizer_from_ranks(
    ranks_file: str | Path, pattern: str = SPLIT_PATTERN
) -> Tokenizer:
    """Build a tokenizer from a tiktoken rank file (one base64 token and its rank per line).

    Adjacent tokens can merge if their concatenation is in the vocabulary. Lower ranks merge first.
    """
    entries = (
        line.split()
        for line in Path(ranks_file).read_bytes().splitlines()
        if line.strip()
    )
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(BYTE_CHARACTERS): int(rank)
        for token, rank in entries
    }
    merges = [
        (token[:split_idx], token[split_idx:])
        for token in sorted(ranks, key=ranks.get)
        for split_idx in range(1, len(token))
        if token[:split_idx] in ranks and token[split_idx:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(pattern), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return each token's bytes, indexed by token ID. Gaps in the vocabulary map to U+FFFD."""
    char_to_byte = {
        ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)
    }
    id_to_bytes = {
        token_id: token.translate(char_to_byte).encode("latin-1")
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        id_to_bytes[token_id] = added_token.content.encode()
    return [
        id_to_bytes.get(token_id, _REPLACEMENT_BYTES)
        for token_id in range(max(id_to_bytes) + 1)
    ]


def _character_spans(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Count, per token ID, the characters that start in the token and the characters it overlaps."""
    data, offsets = flatten_bytes(pa.array(tokens, pa.binary()))
    is_char_start = (data & 0xC0) != 0x80
    start_counts = np.diff(
        np.concatenate([[0], np.cumsum(is_char_start)])[offsets]
    ).astype(np.int32)
    return start_counts, start_counts + ~np.append(is_char_start, True)[offsets[:-1]]


def _make_encoder(
    df: DataFrame, tokenizer: Tokenizer
) -> Callable[[pa.Array], dict[str, pa.Array]]:
    broadcast_tokenizer = BroadcastTokenizer(df, tokenizer)
    start_counts, span_lengths = _character_spans(token_bytes(tokenizer))

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        ids, row_offsets = broadcast_tokenizer.encoder().encode(texts)
        char_offsets = np.insert(np.cumsum(start_counts[ids], dtype=np.int32), 0, 0)
        ends = char_offsets[1:] - np.repeat(
            char_offsets[row_offsets[:-1]], np.diff(row_offsets)
        )
        columns = {
            "token_ids": ids,
            "token_starts": ends - span_lengths[ids],
            "token_ends": ends,
        }
        offsets = row_offsets.astype(np.int32)
        return {
            name: pa.ListArray.from_arrays(offsets, values.view(np.int32))
            for name, values in columns.items()
        }

    return encode_batch


def _make_decoder(
    df: DataFrame, tokenizer: Tokenizer
) -> Callable[[pa.Array], dict[str, pa.Array]]:
    tokens = token_bytes(tokenizer)
    unknown_id = len(tokens)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        pa.array([*tokens, _REPLACEMENT_BYTES], pa.large_binary())
    )

    def decode_batch(id_arrays: pa.Array) -> dict[str, pa.Array]:
        flat_ids = pc.fill_null(id_arrays.flatten(), unknown_id).to_numpy()
        lookup_ids = np.where(
            (flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id
        )
        data, byte_offsets = flatten_bytes(broadcast_vocab.value.take(lookup_ids))
        row_offsets = id_arrays.offsets.to_numpy()
        return {
            "decoded_bytes": split_bytes(
                data, byte_offsets[row_offsets - row_offsets[0]]
            ).cast(pa.binary())
        }

    return decode_batch


def encode(docs: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """Tokenize each document in full, adding ``token_ids``, ``token_starts`` and ``token_ends`` arrays.

    Offsets are zero-based, end-exclusive and measured in code points. If a character is split across
    tokens, each token's span covers the whole character. Null or empty text yields empty arrays.
    Special tokens are never emitted.
    """
    return with_computed_columns(
        docs, text_bytes(text), _ENCODED_SCHEMA, _make_encoder(docs, tokenizer)
    )


def decode(df: DataFrame, tokenizer: Tokenizer, ids: str = "token_ids") -> DataFrame:
    """Decode token ID arrays, adding ``decoded_bytes`` (the exact bytes) and ``decoded_text``.

    In ``decoded_text``, incomplete characters (e.g. at the edge of a truncated sequence) are replaced
    with U+FFFD. Null or unknown IDs decode to U+FFFD, and a null array decodes to empty output.
    """
    id_arrays = F.coalesce(F.col(ids), F.array().cast("array<int>"))
    decoded_df = with_computed_columns(
        df, id_arrays, "decoded_bytes binary", _make_decoder(df, tokenizer)
    )
    return decoded_df.withColumn("decoded_text", sanitize_text("decoded_bytes"))


def round_trip(docs: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """Add the :func:`encode` columns plus ``decoded_bytes``, for verifying that a vocabulary is lossless.

    Both steps run in one Python worker, which avoids sending the token IDs to a second one.
    """
    encode_batch = _make_encoder(docs, tokenizer)
    decode_batch = _make_decoder(docs, tokenizer)

    def encode_and_decode(texts: pa.Array) -> dict[str, pa.Array]:
        encoded = encode_batch(texts)
        return encoded | decode_batch(encoded["token_ids"])

    return with_computed_columns(
        docs,
        text_bytes(text),
        f"{_ENCODED_SCHEMA}, decoded_bytes binary",
        encode_and_decode,
    )
