"""Near-duplicate detection for embeddings, using an exact range join with pivot-based partitioning.

For unit vectors, cosine similarity of at least ``t`` means a distance of at most ``sqrt(2 - 2t)``. Each
vector is assigned to the cell of its nearest pivot and replicated to every lower-numbered cell where
the triangle inequality cannot rule out a match. Cells are then joined independently, with large cells
split into tiles.

Pivot selection affects only performance, never the result. Clustered embeddings need little
replication. Uniformly distributed high-dimensional vectors lie near every cell boundary, which makes
the join quadratic.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.llm.columns import with_computed_columns
from gaugebook.llm.duplicate_groups import distinct_nodes, duplicated_nodes, label_rows
from gaugebook.llm.sampling import hash_sample
from gaugebook.llm.tiles import Tile, assign_to_tiles, map_tiles
from gaugebook.operators.components import connected_components
from gaugebook.workspace import materialize

# Allows for floating-point error, including in distances computed as square roots of small differences.
_TOLERANCE = 1e-6
_PROBE_BATCH_SIZE = 256


@dataclass(frozen=True)
class CellConfig:
    """Partitioning settings for the join. One pivot is sampled per ``cell_vectors`` vectors."""

    cell_vectors: int = 4_096
    max_pivots: int = 2_048
    block_vectors: int = 4_096


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def _to_scaled_matrix(vectors: pa.ListArray, min_width: int = 0) -> np.ndarray:
    """Stack vectors as zero-padded rows, scaled by exact powers of two to avoid overflow when squared."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))
    return np.ldexp(matrix, -exponents)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_to_distance(cosines: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def assign_cells(
    vectors: pa.ListArray, pivots: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's primary cell and a mask of the other cells it must be replicated to.

    If ``x`` is nearest to pivot ``p`` and a neighbour within ``r`` is nearest to ``q``, the triangle
    inequality gives ``d(x, q) - d(x, p) <= 2r``. The neighbour also lies across the hyperplane bisecting
    the two pivots, so ``x`` is within ``r`` of that hyperplane, which is often the tighter bound.
    """
    num_dims = pivots.shape[1]
    distances = _cosine_to_distance(
        _normalize_rows(_to_scaled_matrix(vectors, num_dims))[:, :num_dims] @ pivots.T
    )
    primary_cells = distances.argmin(axis=1)
    min_dist = distances.min(axis=1, keepdims=True)
    diameter = 2 * (_cosine_to_distance(threshold) + _TOLERANCE)
    inter_pivot_dist = (
        _cosine_to_distance(pivots[primary_cells] @ pivots.T) + _TOLERANCE
    )
    is_candidate = (distances - min_dist <= diameter) & (
        distances**2 - min_dist**2 <= diameter * inter_pivot_dist
    )
    return primary_cells, is_candidate & (
        np.arange(len(pivots)) < primary_cells[:, None]
    )


def _cell_members(nodes: DataFrame, threshold: float, config: CellConfig) -> DataFrame:
    """Return one row per node and assigned cell, with ``is_host`` marking the node's primary cell."""
    num_pivots = min(config.max_pivots, nodes.count() // config.cell_vectors + 1)
    sample = hash_sample(nodes, F.col("key"), num_pivots).select("vector").toArrow()
    pivots = _normalize_rows(_to_scaled_matrix(sample[0].combine_chunks()))
    broadcast_pivots = nodes.sparkSession.sparkContext.broadcast(pivots)

    def compute_cells(vectors: pa.Array) -> dict[str, pa.Array]:
        cell_ids = []
        for start in range(0, len(vectors), _PROBE_BATCH_SIZE):
            primary_cells, replica_masks = assign_cells(
                vectors.slice(start, _PROBE_BATCH_SIZE),
                broadcast_pivots.value,
                threshold,
            )
            cell_ids += [
                np.append(cell, np.flatnonzero(mask)).astype(np.int32)
                for cell, mask in zip(primary_cells, replica_masks)
            ]
        return {"cells": pa.array(cell_ids, pa.list_(pa.int32()))}

    assigned_df = with_computed_columns(
        nodes.select("node", "copies", "vector"),
        F.col("vector"),
        "cells array<int>",
        compute_cells,
    )
    return (
        materialize(assigned_df, "cells")
        .select(
            "node", "copies", "vector", F.posexplode("cells").alias("visit", "cell")
        )
        .withColumns({"is_host": F.col("visit") == 0, "dimensions": F.size("vector")})
        .drop("visit")
    )


def _iter_similar_rows(
    tile: Tile, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(probe index, matching row indices)`` for each probe with candidate matches in the tile."""
    matrix = _to_scaled_matrix(tile.rows["vector"].combine_chunks())
    norms = np.linalg.norm(matrix, axis=1)
    unit_vectors = matrix / norms[:, None]
    for start in range(0, tile.probes, _PROBE_BATCH_SIZE):
        probes = np.arange(start, min(start + _PROBE_BATCH_SIZE, tile.probes))
        candidate_offset = tile.first_partner(start)
        margins = unit_vectors[probes] @ unit_vectors[candidate_offset:].T - threshold
        for probe in probes[margins.max(axis=1, initial=-np.inf) >= -_TOLERANCE]:
            first_candidate = tile.first_partner(probe)
            margin = margins[probe - start, first_candidate - candidate_offset :]
            borderline = first_candidate + np.flatnonzero(np.abs(margin) <= _TOLERANCE)
            # Recompute borderline pairs with a fixed summation order so results do not depend on tiling.
            cosines = (matrix[borderline] * matrix[probe]).sum(axis=1) / (
                norms[borderline] * norms[probe]
            )
            margin[borderline - first_candidate] = cosines - threshold
            yield probe, first_candidate + np.flatnonzero(margin >= 0)


def _join_tile(tile: Tile, threshold: float) -> pa.Table:
    """Return each matched node with its union-find root and its count of matching rows in this tile."""
    nodes = tile.column("node")
    copies = tile.column("copies")
    link_counts = np.zeros(len(nodes), np.int64)
    for probe, matches in _iter_similar_rows(tile, threshold):
        link_counts[probe] += copies[matches].sum()
        link_counts[matches] += copies[probe]
        tile.link(probe, matches)
    return pa.table(
        {"node": nodes, "root": nodes[tile.roots], "links": link_counts}
    ).filter(link_counts > 0)


def similar_vector_groups(
    vectors: DataFrame,
    threshold: float = 0.9,
    config: CellConfig = CellConfig(),
    *,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Group similar vectors, returning each row's ID, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their cosine similarity, in double precision, is at least ``threshold``.
    ``component_id`` is the minimum ID in the connected component, and rows with that ID are kept.
    Vectors that are null, empty or all zeros, or contain null or non-finite values, are never linked.
    Vectors of different lengths are not compared. Duplicate rows are linked to each other, and a row
    with a null ID is kept only if every ID in its component is null. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    vector = F.col("vector")
    content_key = F.concat_ws(
        ":", F.hex(F.xxhash64(vector)), F.hex(F.xxhash64(F.size(vector), vector))
    )
    df = vectors.select(F.col(vec_id).alias("id"), F.col(embedding).alias("vector"))
    df = df.withColumn("key", F.when(_is_valid_vector(vector), content_key))
    nodes = distinct_nodes(df.filter(F.col("key").isNotNull()), "vector")

    group_cols = ["cell", "dimensions"]
    tiled_df = assign_to_tiles(
        _cell_members(nodes, threshold, config),
        group_cols,
        F.lit(1 / config.block_vectors),
    )
    join_fn = partial(_join_tile, threshold=threshold)
    links_df = materialize(
        map_tiles(tiled_df, group_cols, join_fn, "node long, root long, links long"),
        "vector-links",
    )

    duplicates_df = (
        duplicated_nodes(nodes, connected_components(links_df.select("node", "root")))
        .join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .select(
            "key",
            "component_id",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    return label_rows(df.drop("vector"), duplicates_df).select(
        F.col("id").alias(vec_id),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        "component_id",
        "kept",
    )
