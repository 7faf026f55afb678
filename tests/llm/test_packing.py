"""Test packing plans against known optima and packed chunks against their source documents."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugebook.llm.packing import assemble_sequences, split_into_chunks, pack_chunks
from gaugebook.llm.packing_plan import best_fit_decreasing, plan_sequences
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import with_conflicting_columns

LENGTHS = st.lists(st.integers(1, 40), max_size=80)


def get_bin_loads(patterns) -> list[int]:
    return sorted(
        sum(n * count for n, count in chunks)
        for chunks, repeats in patterns
        for _ in range(repeats)
    )


@settings(deadline=None, database=None)
@given(LENGTHS)
def test_plan_uses_each_chunk_once_and_respects_capacity(lengths):
    patterns = plan_sequences(Counter(lengths), 40)
    used = Counter()
    for chunks, repeats in patterns:
        used.update({length: count * repeats for length, count in chunks})
    assert used == Counter(lengths)
    assert max(get_bin_loads(patterns), default=0) <= 40


@settings(deadline=None, database=None)
@given(LENGTHS)
def test_histogram_best_fit_matches_per_chunk_best_fit(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in bin_loads if load + length <= 40), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    assert get_bin_loads(best_fit_decreasing(Counter(lengths), 40)) == sorted(bin_loads)


@pytest.mark.parametrize(
    "histogram, capacity, sequences",
    [
        ({51: 6, 27: 6, 26: 6, 23: 12}, 100, 9),
        ({4: 2, 3: 4}, 10, 2),
        ({9: 2, 4: 2, 3: 4}, 19, 2),
    ],
)
def test_pairs_and_triples_pack_tighter_than_best_fit(histogram, capacity, sequences):
    assert get_bin_loads(plan_sequences(histogram, capacity)) == [capacity] * sequences
    assert len(get_bin_loads(best_fit_decreasing(histogram, capacity))) > sequences


def test_complement_usage_does_not_exceed_available_count():
    assert get_bin_loads(plan_sequences({4: 1, 3: 1}, 10)) == [7]


def test_plans_trillion_chunks_with_few_patterns_and_minimal_padding():
    rng = random.Random(1)
    lengths = Counter(
        min(512, math.ceil(rng.lognormvariate(4.4, 0.9))) for _ in range(10_000)
    )
    histogram = {length: count * 10**8 for length, count in lengths.items()}
    patterns = plan_sequences(histogram, 512)
    assert len(patterns) < 4 * 512
    assert sum(pattern.repeats for pattern in patterns) * 512 < 1.001 * sum(
        map(math.prod, histogram.items())
    )


def make_tokens_df(spark, doc_lengths):
    rows = [
        (doc_id, None if n is None else np.arange(n, dtype="<u4").tobytes())
        for doc_id, n in doc_lengths
    ]
    return make_df(spark, "doc_id long, token_ids binary", rows)


def test_splits_only_documents_exceeding_capacity(spark):
    tokens = with_conflicting_columns(
        make_tokens_df(spark, [(1, 8), (2, 17), (3, 0), (4, None)]), "piece", "start"
    )
    chunks = collect_sorted(
        split_into_chunks(tokens, 8), "doc_id", "piece", "start", "length", "token_ids"
    )
    assert [row[:4] for row in chunks] == [
        (1, 0, 0, 8),
        (2, 0, 0, 8),
        (2, 1, 8, 8),
        (2, 2, 16, 1),
    ]
    assert all(
        ids == np.arange(start, start + n, dtype="<u4").tobytes()
        for _, _, start, n, ids in chunks
    )


def test_packing_is_contiguous_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(2)
    doc_lengths = [
        *((n, rng.randint(1, 150)) for n in range(600)),
        *[(600, 21)] * 300,
        (None, 5),
        (601, 9_000),
    ]
    chunks = split_into_chunks(make_tokens_df(spark, doc_lengths), 64)
    packed = pack_chunks(chunks.repartition(5), 64)
    assert collect_sorted(packed.drop("sequence_id", "offset")) == collect_sorted(
        chunks
    )
    assert collect_sorted(packed) == collect_sorted(pack_chunks(chunks.coalesce(1), 64))

    sequences = {}
    for sequence_id, offset, ids in collect_sorted(
        packed, "sequence_id", "offset", "token_ids"
    ):
        assert 4 * offset == len(sequences.setdefault(sequence_id, b""))
        sequences[sequence_id] += ids
    assert max(map(len, sequences.values())) == 4 * 64
    assert list(sequences) == list(range(len(sequences)))
    assert len(sequences) <= 1.01 * sum(n for _, n in doc_lengths) / 64
    assert (
        dict(collect_sorted(assemble_sequences(packed), "sequence_id", "token_ids"))
        == sequences
    )


def test_preserves_extra_columns_and_overwrites_conflicting_columns(spark):
    chunks = with_conflicting_columns(
        split_into_chunks(make_tokens_df(spark, [(1, 5), (2, 3)]), 8),
        "offset",
        "block",
        "each",
    )
    packed = pack_chunks(chunks, 8)
    assert packed.columns == [*chunks.columns, "sequence_id"]
    assert collect_sorted(packed, "doc_id", "sequence_id", "offset", "block") == [
        (1, 0, 0, "extra"),
        (2, 0, 5, "extra"),
    ]


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert (
        pack_chunks(split_into_chunks(make_tokens_df(spark, []), 8), 8).collect() == []
    )
    with pytest.raises(ValueError, match="1 pieces have no length from 1 to 4"):
        pack_chunks(split_into_chunks(make_tokens_df(spark, [(1, 5)]), 8), 4)
