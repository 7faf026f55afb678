"""Quality filters based on simple text metrics and a likelihood ratio against a trusted corpus.

Hashed byte n-grams are counted over the full trusted and raw corpora to fit two multinomial
distributions (Xie et al., 2023). A document's score is the mean log-likelihood ratio of its n-grams.
Text resembling the trusted corpus scores around zero or higher, while text whose n-grams occur only
in the raw corpus scores much lower. Byte n-grams are dense even in a small trusted set, in any
language, so a single threshold works for every corpus size.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.llm.columns import (
    SLICE_SIZE,
    slices,
    text_bytes,
    use_small_batches,
    with_text_measures,
)
from gaugebook.workspace import run_concurrently

SYMBOLS = b"#*$%&|<>"
NGRAM_BYTES = 3

_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS
_FIBONACCI_MULTIPLIER = np.uint32(0x9E3779B1)
_WINDOW_WORDS = 3

_MEASURES_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # Rejects text whose typical n-gram is less than half as likely in the trusted corpus.
    min_log_ratio: float = math.log(0.5)


def text_measures(text: bytes) -> tuple[int, int, int, int, int]:
    """Count words, their code points, symbols, duplicate lines, and words in repeated word n-grams."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(_WINDOW_WORDS))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = (
        np.fromiter(map(counts.__getitem__, ngrams), np.int64, len(ngrams)) > 1
    )
    return np.count_nonzero(np.convolve(is_repeated, np.ones(_WINDOW_WORDS, bool)))


def _ngram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash bucket of every byte n-gram in the text, in batches of bounded size."""
    for start in range(0, len(text) - NGRAM_BYTES + 1, SLICE_SIZE):
        data = np.frombuffer(
            text[start : start + SLICE_SIZE + NGRAM_BYTES - 1], np.uint8
        )
        num_ngrams = len(data) - NGRAM_BYTES + 1
        ngrams = data[:num_ngrams].astype(np.uint32)
        for offset in range(1, NGRAM_BYTES):
            ngrams = ngrams << 8 | data[offset : offset + num_ngrams]
        yield ngrams * _FIBONACCI_MULTIPLIER >> (32 - _BUCKET_BITS)


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_BUCKETS, np.int64)
    for texts in slices(batch[0] for batch in batches):
        for text in texts.to_pylist():
            for buckets in _ngram_buckets(text):
                np.add.at(counts, buckets, 1)
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonzero_buckets, "count": counts[nonzero_buckets]})


def count_ngrams(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Count n-grams per hash bucket over all full texts. Each task emits at most one row per bucket."""
    use_small_batches(docs.sparkSession)
    partial_counts = docs.select(text_bytes(text)).mapInArrow(
        _count_partition_ngrams, "bucket long, count long"
    )
    totals = partial_counts.groupBy("bucket").sum("count").toArrow()
    counts = np.zeros(_BUCKETS, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, text: str = "text"
) -> np.ndarray:
    """Compute each bucket's log probability ratio of the trusted corpus to the raw corpus.

    Raw counts are scaled to the trusted total before add-one smoothing is applied to both, so an
    n-gram that is unseen only because the trusted set is small has a near-zero log ratio. If either
    corpus is empty, all log ratios are zero.
    """
    trusted_counts, raw_counts = run_concurrently(
        raw.sparkSession,
        lambda: count_ngrams(trusted, text),
        lambda: count_ngrams(raw, text),
    )
    if not raw_counts.any():
        return np.zeros(_BUCKETS)
    return np.log1p(trusted_counts) - np.log1p(
        raw_counts * (trusted_counts.sum() / raw_counts.sum())
    )


def apply_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    rules: QualityRules = QualityRules(),
    text: str = "text",
) -> DataFrame:
    """Add full-text metrics, ``log_ratio``, ``base_failed`` and ``kept`` to each document.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` counts
    :data:`SYMBOLS`, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words in any word trigram that occurs more than once.

    ``base_failed`` flags documents with too few words or too many repeated words. This includes null
    and empty texts, whose log ratio is zero. The remaining documents are kept if their log ratio
    meets the threshold. Identical texts get identical results.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_metrics(value: bytes) -> tuple:
        log_ratio_sum = sum(
            broadcast_ratios.value.take(buckets).sum()
            for buckets in _ngram_buckets(value)
        )
        return *text_measures(value), log_ratio_sum / max(
            len(value) - NGRAM_BYTES + 1, 1
        )

    num_words = F.col("n_words")
    base_failed = (num_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * num_words
    )
    return (
        with_text_measures(
            docs, text, f"{_MEASURES_SCHEMA}, log_ratio double", compute_metrics
        )
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~base_failed & (F.col("log_ratio") >= rules.min_log_ratio))
    )
