"""Test the embedding similarity join against a brute-force all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from gaugebook.llm.embedding_dedup import (
    CellConfig,
    assign_cells,
    similar_vector_groups,
)
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import find_connected_components, with_conflicting_columns

NAN, INFINITY = float("nan"), float("inf")


def make_embeddings_df(spark, rows, element_type="double"):
    return make_df(
        spark, f"vec_id long, embedding array<{element_type}>", list(rows)
    ).repartition(3)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def brute_force_dedup(matrix: np.ndarray, threshold: float) -> list[tuple]:
    unit_vectors = normalize_rows(matrix.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(matrix), dtype=bool
    )
    component_ids = find_connected_components(
        len(matrix), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), component_ids[n], n == component_ids[n])
        for n in range(len(matrix))
    ]


@pytest.mark.parametrize(
    "dimensions, threshold, joins",
    [(3, 0.99, "spark"), (8, 0.9, "without_broadcasts"), (64, 0.9, "spark")],
)
def test_finds_all_similar_pairs_across_cells_and_in_dense_cluster(
    spark, request, dimensions, threshold, joins
):
    request.getfixturevalue(joins)
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(500, dimensions))
    cluster = vectors[0] + 0.33 * rng.normal(size=(250, dimensions))
    matrix = rng.permutation(
        np.vstack([vectors, cluster, cluster[:9], [vectors[1]] * 40])
    ).astype(np.float32)
    config = CellConfig(cell_vectors=60, block_vectors=50)
    result_df = similar_vector_groups(
        make_embeddings_df(spark, enumerate(matrix.tolist()), "float"),
        threshold,
        config,
    )
    assert collect_sorted(result_df) == brute_force_dedup(matrix, threshold)


def test_clustered_vectors_probe_no_extra_cells():
    rng = np.random.default_rng(1)
    pivots = normalize_rows(rng.normal(size=(50, 64)))
    vectors = pivots.repeat(10, axis=0) + 0.02 * rng.normal(size=(500, 64))
    primary_cells, probes = assign_cells(pa.array(vectors.tolist()), pivots, 0.9)
    assert primary_cells.tolist() == np.arange(50).repeat(10).tolist()
    assert not probes.any()


def test_invalid_vectors_never_match_and_similarity_ignores_magnitude(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, INFINITY],
        [-INFINITY, 0.0],
    ] * 2
    similar = [[1.0, 0.0], [1e300, 1e299], [1e-320, 0.0], [4.0, 3.0]]
    unmatched = [[1.0, 0.0, 0.0], [1.0], [-1.0, 0.0]]
    df = with_conflicting_columns(
        make_embeddings_df(spark, enumerate(similar + unmatched + invalid)),
        "n_links",
        "vector",
    )
    singletons = [(n, 0, n, True) for n in range(4, 4 + len(unmatched + invalid))]
    assert collect_sorted(similar_vector_groups(df, 0.8)) == [
        *((n, 3, 0, n == 0) for n in range(4)),
        *singletons,
    ]


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (7, [1.0, 0.0]),
        (7, [1.0, 0.0]),
        (None, [2.0, 0.1]),
        (7, [0.0, 1.0]),
        (None, [-1.0, 0.0]),
    ]
    assert collect_sorted(similar_vector_groups(make_embeddings_df(spark, rows))) == [
        (None, 0, None, True),
        (None, 2, 7, False),
        (7, 0, 7, True),
        (7, 2, 7, True),
        (7, 2, 7, True),
    ]


def test_empty_input_returns_empty_result(spark):
    assert similar_vector_groups(make_embeddings_df(spark, [])).collect() == []
