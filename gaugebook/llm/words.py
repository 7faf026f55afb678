"""64-bit hashing of words and word shingles. Text is tokenized on ASCII whitespace."""

import numpy as np
from xxhash import xxh3_64_intdigest

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: bytes) -> np.ndarray:
    """Return the hash of each word, in order."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all ``shingle_size``-word shingles, after ASCII lowercasing.

    Text with fewer words produces a single shingle, and text with no words produces none.
    """
    hashes = word_hashes(text.lower())
    window_size = min(shingle_size, len(hashes))
    num_shingles = len(hashes) - window_size + 1
    shingles = hashes[:num_shingles]
    for offset in range(1, window_size):
        shingles = shingles * GOLDEN_RATIO + hashes[offset : offset + num_shingles]
    shingles = np.sort(shingles)
    return np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))
