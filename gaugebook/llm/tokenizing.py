"""Full-text tokenization using the tokenizers library and a word-level cache.

Most words in a corpus repeat, so texts are split at boundaries that no token spans. Each worker
encodes only uncached words and reassembles the token ids with Arrow. The result matches encoding
each text in one call, but is several times faster and uses bounded memory.

Token ids are *packed* as little-endian unsigned 32-bit integers: ``np.frombuffer(ids, "<u4")``.
"""

import os
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugebook.llm.columns import (
    flatten_bytes,
    split_bytes,
    text_bytes,
    with_computed_columns,
)

ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 16 * 2**20
_WORDS_PER_CALL = 256
_EMPTY_WORDS = pa.array([], pa.large_binary())

# The characters that represent a space in byte-level and SentencePiece vocabularies.
_SPACE_MARKERS = ("\u0120", "\u2581")

# Covers every kind of word boundary, to detect tokenizers whose tokens span one.
_PROBE_TEXT = (
    "It's 12 o'clock,  said the Café.\nNo. 3 of the\n\n list, e.g., x.y \t of the end. "
)


def _build_suffix_mask(predicate: Callable[[str], bool]) -> np.ndarray:
    """Build a mask of the byte pairs that end in a one- or two-byte character matching ``predicate``."""
    mask = np.zeros((256, 256), bool)
    for character in filter(predicate, map(chr, range(0x800))):
        mask[(..., *character.encode())] = True
    return mask


_ENDS_IN_LETTER = _build_suffix_mask(str.isalpha)
_ENDS_IN_NON_SPACE = _build_suffix_mask(lambda character: not character.isspace())


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: text boundaries, spaces after non-whitespace, and periods, commas or LFs after letters."""
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[3:] == ord(" ")) + 3
    # In UTF-8, all whitespace longer than two bytes is three bytes long and starts with E1, E2 or E3.
    is_long_char = (data[spaces - 2] & 0xC0 == 0x80) & (data[spaces - 1] >= 0x80)
    is_long_non_space = is_long_char & (
        (data[spaces - 3] < 0xE1) | (data[spaces - 3] > 0xE3)
    )
    is_boundary[spaces] = (
        _ENDS_IN_NON_SPACE[data[spaces - 2], data[spaces - 1]] | is_long_non_space
    )
    delimiters = (
        np.flatnonzero(
            (data[3:] == ord(".")) | (data[3:] == ord(",")) | (data[3:] == ord("\n"))
        )
        + 3
    )
    is_boundary[delimiters] = _ENDS_IN_LETTER[
        data[delimiters - 2], data[delimiters - 1]
    ]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _batch_words(words: pa.Array) -> Iterator[pa.Array]:
    return (
        words[start : start + _WORDS_PER_CALL]
        for start in range(0, len(words), _WORDS_PER_CALL)
    )


class WordEncoder:
    """Batch encoder for UTF-8 texts, with a size-limited cache of packed token ids per word."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Treat special tokens in the input as plain text to prevent token injection.
        tokenizer.encode_special_tokens = True
        self._tokenizer = tokenizer
        self._words = self._ids = _EMPTY_WORDS

        # A vocabulary marks either a word's last token with a suffix or its first token with a leading space.
        self._suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        self._is_marked = np.zeros(max(vocabulary.values()) + 1, bool)
        self._is_marked[list(vocabulary.values())] = [
            (
                token.endswith(self._suffix)
                if self._suffix
                else token.startswith(_SPACE_MARKERS)
            )
            for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        packed, id_offsets = flatten_bytes(
            self._ids_of(split_bytes(data, word_offsets))
        )
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        return packed.view(ID_TYPE), id_offsets[first_word_indices] // ID_TYPE.itemsize

    def pack(self, texts: pa.Array, end_id: int | None) -> pa.Array:
        """Return the packed token ids of each text, appending ``end_id`` if given."""
        ids, offsets = self.encode(texts)
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return split_bytes(ids.view(np.uint8), offsets * ID_TYPE.itemsize).cast(
            pa.binary()
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._words = self._ids = _EMPTY_WORDS
        num_cached = len(self._words)
        word_dict = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [
                self._ids,
                self._encode_new(
                    word_dict.dictionary[num_cached:].cast(pa.large_string())
                ),
            ]
        )
        self._words, self._ids = word_dict.dictionary, ids
        return ids.take(word_dict.indices[num_cached:])

    def _encode_new(self, words: pa.Array) -> pa.Array:
        is_alpha = pc.match_substring_regex(words, r"\A \pL+\z").to_numpy(
            zero_copy_only=False
        )
        alpha_ids = map(self._encode_joined, _batch_words(words.filter(is_alpha)))
        other_ids = map(self._encode_apart, _batch_words(words.filter(~is_alpha)))
        indices = (
            np.where(
                is_alpha, np.cumsum(is_alpha), is_alpha.sum() + np.cumsum(~is_alpha)
            )
            - 1
        )
        return pa.concat_arrays([_EMPTY_WORDS, *alpha_ids, *other_ids]).take(indices)

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words as one string (twice as fast), or separately if boundary tokens can't split them."""
        text = flatten_bytes(words)[0].tobytes().decode()
        ids = np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )
        boundary_indices = np.flatnonzero(self._is_marked[ids])
        if len(boundary_indices) != len(words):
            return self._encode_apart(words)
        offsets = (
            np.append(0, boundary_indices + 1)
            if self._suffix
            else np.append(boundary_indices, len(ids))
        )
        return split_bytes(ids.view(np.uint8), offsets * ID_TYPE.itemsize)

    def _encode_apart(self, words: pa.Array) -> pa.Array:
        texts = words.to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array(
            [array("I", encoding.ids).tobytes() for encoding in encodings],
            pa.large_binary(),
        )


class BroadcastTokenizer:
    """A tokenizer broadcast to the executors, so they do not need access to the tokenizer file.

    Each worker caches its encoder in its copy of the broadcast value, so the word cache persists across tasks.
    """

    def __init__(self, rows: DataFrame, tokenizer: Tokenizer) -> None:
        word_level_ids, _ = WordEncoder(tokenizer).encode(
            pa.array([_PROBE_TEXT.encode()])
        )
        if (
            word_level_ids.tolist()
            != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                "the tokenizer must split texts into words before it merges"
            )
        self._shared = rows.sparkSession.sparkContext.broadcast((tokenizer, []))

    def encoder(self) -> WordEncoder:
        """Return this worker's cached encoder, with parallelism disabled because each task has one core."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, encoder_cache = self._shared.value
        if not encoder_cache:
            encoder_cache.append(WordEncoder(tokenizer))
        return encoder_cache[0]


def count_tokens(packed_col: str) -> Column:
    """Return the per-row token count of a column of packed token ids."""
    return (F.octet_length(packed_col) / ID_TYPE.itemsize).cast("long")


def tokenize(
    docs: DataFrame,
    tokenizer_file: str | Path,
    *,
    end_id: int | None = None,
    text: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column with the packed ids of the full text, appending ``end_id`` if given.

    No other special tokens are added, and any in the input are encoded as plain text. A null or empty
    text yields only the end id.
    """
    broadcast_tokenizer = BroadcastTokenizer(
        docs, Tokenizer.from_file(str(tokenizer_file))
    )

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        return {"token_ids": broadcast_tokenizer.encoder().pack(texts, end_id)}

    return with_computed_columns(
        docs, text_bytes(text), "token_ids binary", encode_batch
    )
