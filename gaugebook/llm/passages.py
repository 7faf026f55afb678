"""Split text into passages and extract a fixed-length vector of surface features from each."""

import numpy as np

from gaugebook.llm.words import GOLDEN_RATIO, word_hashes

PASSAGE_BYTES = 512

# Byte classes. Unlisted bytes, such as those of non-ASCII characters, form one additional class.
_BYTE_CLASSES = (
    b" \t\x0b\x0c",
    b"\n\r",
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#*$%&|<>+=/\\@[]^_`{}~",
)
_NUM_WHITESPACE_CLASSES = 2
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next(
            (k for k, byte_class in enumerate(_BYTE_CLASSES) if b in byte_class),
            len(_BYTE_CLASSES),
        )
        for b in range(256)
    ]
)

_LENGTH_BINS = 16
_WORD_BUCKETS = 64
_PASSAGE_BATCH_SIZE = 1024

NUM_FEATURES = _NUM_BYTE_CLASSES**2 + _LENGTH_BINS + _WORD_BUCKETS + 3


def _sqrt_frequencies(
    passage_ids: np.ndarray, bin_ids: np.ndarray, num_passages: int, num_bins: int
) -> np.ndarray:
    """Return each passage's normalized histogram, square-rooted to give rare values more weight."""
    counts = np.bincount(
        passage_ids * num_bins + bin_ids, minlength=num_passages * num_bins
    ).reshape(num_passages, num_bins)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _duplicate_fraction(
    passage_ids: np.ndarray, hashes: np.ndarray, num_passages: int
) -> np.ndarray:
    """Return the fraction of each passage's items that duplicate an earlier item in that passage."""
    keys = np.sort(passage_ids << 48 | (hashes >> 16).astype(np.int64))
    duplicate_counts = np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 48, minlength=num_passages
    )
    return duplicate_counts / np.maximum(
        np.bincount(passage_ids, minlength=num_passages), 1
    )


def _extract_features(text: bytes, passage_sizes: np.ndarray) -> np.ndarray:
    num_passages = len(passage_sizes)
    classes = _BYTE_TO_CLASS.take(np.frombuffer(text, np.uint8))
    byte_to_passage = np.repeat(np.arange(num_passages), passage_sizes)
    word_bounds = np.flatnonzero(
        np.diff(classes >= _NUM_WHITESPACE_CLASSES, prepend=False, append=False)
    )
    word_to_passage = byte_to_passage[word_bounds[::2]]
    word_lengths = word_bounds[1::2] - word_bounds[::2]
    hashes = word_hashes(text.lower())
    return np.column_stack(
        [
            _sqrt_frequencies(
                byte_to_passage[1:],
                classes[:-1] * _NUM_BYTE_CLASSES + classes[1:],
                num_passages,
                _NUM_BYTE_CLASSES**2,
            ),
            _sqrt_frequencies(
                word_to_passage,
                np.minimum(word_lengths, _LENGTH_BINS) - 1,
                num_passages,
                _LENGTH_BINS,
            ),
            _sqrt_frequencies(
                word_to_passage,
                (hashes % _WORD_BUCKETS).astype(np.int64),
                num_passages,
                _WORD_BUCKETS,
            ),
            _duplicate_fraction(word_to_passage, hashes, num_passages),
            _duplicate_fraction(
                word_to_passage[1:],
                hashes[:-1] * GOLDEN_RATIO + hashes[1:],
                num_passages,
            ),
            passage_sizes / PASSAGE_BYTES,
        ]
    ).astype(np.float32)


def passage_features(text: bytes) -> np.ndarray:
    """Split the full text evenly into passages and return a row of :data:`NUM_FEATURES` values for each.

    The features are the frequencies of byte-class bigrams, word lengths and hashed words, the
    fractions of duplicate words and word bigrams, and the passage size. Empty text produces a single
    row of zeros.
    """
    num_passages = max(1, -(-len(text) // PASSAGE_BYTES))
    offsets = np.arange(num_passages + 1) * len(text) // num_passages
    batches = (
        offsets[start : start + _PASSAGE_BATCH_SIZE + 1]
        for start in range(0, num_passages, _PASSAGE_BATCH_SIZE)
    )
    return np.concatenate(
        [
            _extract_features(text[batch[0] : batch[-1]], np.diff(batch))
            for batch in batches
        ]
    )
