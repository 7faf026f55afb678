"""Near-duplicate detection using LSH banding over SetSketch registers of word shingles.

Texts that match in a band of registers share a bucket. A likelihood test filters the candidate
pairs, and those that may reach the threshold are verified on the full shingle sets. Buckets are
searched in two passes, so a large near-duplicate cluster takes linear work and no candidate is missed:

1. Compare every member with the first member of its bucket.
2. In buckets that still span multiple connected components, compare all cross-component pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugebook.llm.columns import flatten_bytes, sanitize_text, with_text_measures
from gaugebook.llm.duplicate_groups import (
    distinct_nodes,
    duplicated_nodes,
    label_rows,
    with_components,
)
from gaugebook.llm.set_sketch import (
    REGISTER_TYPE,
    NUM_REGISTERS,
    JointLikelihood,
    compute_sketch,
)
from gaugebook.llm.tiles import Tile, assign_to_tiles, map_tiles
from gaugebook.llm.words import shingle_set
from gaugebook.operators.components import connected_components
from gaugebook.operators.frames import unique_column_name
from gaugebook.operators.joins import join_lookup
from gaugebook.workspace import materialize, materialize_with_aggregate

# Approximate limits on the number of texts and shingles in one block of a tile.
_BLOCK_TEXTS = 256
_BLOCK_SHINGLES = 2_000_000

_GROUP_KEY = ("group", "band")


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts by the Jaccard similarity of their shingle sets."""

    shingle_words: int = 5
    threshold: float = 0.8
    # False negative probability of the banding, or of the likelihood test, for a pair at the threshold.
    risk: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def band_registers(self) -> int:
        """The largest band width that satisfies ``risk``. Wider bands give fewer false positives."""
        widths = range(1, NUM_REGISTERS + 1)
        return max(
            (
                w
                for w in widths
                if (1 - self.threshold**w) ** (NUM_REGISTERS // w) <= self.risk
            ),
            default=1,
        )


def _text_key(text: str) -> Column:
    return F.substring(F.sha2(sanitize_text(text), 256), 1, 32)


def _compute_sketches(
    docs: DataFrame, similarity: SimilarityConfig, doc_id: str, text: str
) -> DataFrame:
    def sketch_text(value: bytes) -> tuple[int, bytes]:
        shingles = shingle_set(value, similarity.shingle_words)
        return len(shingles), compute_sketch(shingles).tobytes()

    keyed_docs = docs.select(
        F.col(doc_id).alias("id"),
        _text_key(text).alias("key"),
        F.col(text).alias("text"),
    )
    sketches = with_text_measures(
        keyed_docs, "text", "n_shingles long, registers binary", sketch_text
    )
    return materialize(sketches.drop("text"), "sketches")


def _find_candidate_buckets(nodes: DataFrame, band_registers: int) -> DataFrame:
    """Return the members of non-singleton buckets, with each bucket's minimum node as ``leader``."""
    band_bytes = band_registers * REGISTER_TYPE.itemsize
    band = F.col("registers").substr(F.col("band") * band_bytes + 1, F.lit(band_bytes))
    banded = nodes.withColumn(
        "band", F.explode(F.lit(list(range(NUM_REGISTERS // band_registers))))
    ).select("node", "n_shingles", "band", F.xxhash64("band", band).alias("bucket"))
    leaders = (
        banded.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
        .drop("members")
    )
    return materialize(join_lookup(banded, leaders, ["bucket"]), "buckets")


def _build_shingle_sets(
    docs: DataFrame, nodes: DataFrame, buckets: DataFrame, shingle_words: int, text: str
) -> DataFrame:
    """Compute ``registers`` and ``shingles`` for only the nodes in candidate buckets."""
    candidate_nodes = nodes.join(
        buckets.select("node").distinct(), "node", "left_semi"
    ).select("key", "node")
    texts = docs.select(_text_key(text).alias("key"), F.col(text).alias("text"))
    distinct_texts = (
        join_lookup(texts, candidate_nodes, ["key"])
        .select("node", "text")
        .dropDuplicates(["node"])
    )

    def compute_sketch_and_shingles(value: bytes) -> tuple[bytes, bytes]:
        shingles = shingle_set(value, shingle_words)
        return compute_sketch(shingles).tobytes(), shingles.tobytes()

    shingle_sets = with_text_measures(
        distinct_texts,
        "text",
        "registers binary, shingles binary",
        compute_sketch_and_shingles,
    )
    return materialize(shingle_sets.drop("text"), "shingle-sets")


def _iter_candidate_matches(
    tile: Tile, similarity: SimilarityConfig, width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe with the rows in other components whose sketches may reach the threshold.

    A pair must match in at least one band. Pairs that match in a band before the tile's are skipped,
    because they have already been compared there.
    """
    registers = (
        flatten_bytes(tile.rows["registers"].combine_chunks())[0]
        .view(REGISTER_TYPE)
        .reshape(-1, NUM_REGISTERS)
    )
    sizes = tile.column("n_shingles")
    band = tile.rows["band"][0].as_py()
    bands = registers[:, : NUM_REGISTERS - NUM_REGISTERS % width].reshape(
        len(registers), -1, width
    )
    _, first_indices, component_indices = np.unique(
        tile.column("component"), return_index=True, return_inverse=True
    )
    tile.roots = first_indices[component_indices]
    for probe in range(tile.probes):
        candidates = np.arange(tile.first_partner(probe), len(sizes))
        candidates = candidates[tile.roots[candidates] != tile.roots[probe]]
        band_matches = (bands[candidates] == bands[probe]).all(axis=2)
        candidates = candidates[
            band_matches.any(axis=1) & (band_matches.argmax(axis=1) >= band)
        ]
        if len(candidates):
            likelihood = JointLikelihood(
                registers[probe], sizes[probe], registers[candidates], sizes[candidates]
            )
            yield probe, candidates[
                likelihood.may_reach(similarity.threshold, similarity.risk)
            ]


def _filter_candidates(
    tile: Tile, similarity: SimilarityConfig, width: int
) -> pa.Table:
    """Return the rows that have a candidate match and therefore need their full shingle sets."""
    has_candidate = np.zeros(len(tile.rows), bool)
    for probe, candidates in _iter_candidate_matches(tile, similarity, width):
        has_candidate[candidates] = True
        has_candidate[probe] |= len(candidates) > 0
    return tile.rows.filter(has_candidate).drop_columns("registers")


def _verify_candidates(
    tile: Tile, similarity: SimilarityConfig, width: int
) -> pa.Table:
    """Return edges verified by exact Jaccard similarity, skipping pairs that are already connected."""
    data, offsets = flatten_bytes(tile.rows["shingles"].combine_chunks())
    shingle_sets = [part.view(np.uint64) for part in np.split(data, offsets[1:-1])]
    edges = []
    for probe, candidates in _iter_candidate_matches(tile, similarity, width):
        for row in candidates:
            if (
                tile.roots[row] != tile.roots[probe]
                and _jaccard(shingle_sets[probe], shingle_sets[row])
                >= similarity.threshold
            ):
                tile.link(probe, [row])
                edges.append((probe, row))
    endpoints = tile.column("node")[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.table({"node": endpoints[:, 0], "other": endpoints[:, 1]})


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
    return intersection_size / (len(merged) - intersection_size)


def _find_verified_edges(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges to connect each ``is_host`` row to all similar rows in its group."""
    match_kwargs = {"similarity": similarity, "width": similarity.band_registers}
    block_fraction = F.greatest(
        F.lit(1 / _BLOCK_TEXTS), F.col("n_shingles") / _BLOCK_SHINGLES
    )
    tiled = assign_to_tiles(members, _GROUP_KEY, block_fraction)
    with_sketches = tiled.join(shingle_sets.select("node", "registers"), "node")
    candidates = map_tiles(
        with_sketches,
        _GROUP_KEY,
        partial(_filter_candidates, **match_kwargs),
        with_sketches.drop("registers").schema,
    )
    return map_tiles(
        candidates.join(shingle_sets, "node"),
        _GROUP_KEY,
        partial(_verify_candidates, **match_kwargs),
        "node long, other long",
    )


def _group_by_leader(buckets: DataFrame) -> DataFrame:
    """Build one group per leader, to compare the leader with the members of all its buckets."""
    return buckets.select(
        F.col("leader").alias("group"),
        F.lit(0).alias("band"),
        "node",
        "n_shingles",
        F.col("node").alias("component"),
        (F.col("node") == F.col("leader")).alias("is_host"),
    ).distinct()


def _group_unresolved_buckets(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Build comparison groups for buckets that span multiple components.

    Only members outside a bucket's largest component are marked ``is_host``.

    Near-duplicates collide in almost every band. Buckets that are dominated by the same component
    and contain a large fraction of it are therefore merged into one group, in which each member is
    shuffled and compared only once.
    """
    non_leaders = buckets.filter(F.col("node") != F.col("leader")).drop("leader")
    non_leaders = materialize(with_components(non_leaders, components), "followers")
    unresolved_buckets = (
        non_leaders.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component"))["component"],
            F.max("count"),
            F.sum("count"),
        )
        .toDF("bucket", "largest", "guests", "members")
        .filter("guests < members")
    )
    component_sizes = components.groupBy(F.col("component").alias("largest")).agg(
        (F.count("*") + 1).alias("size")
    )
    merge_flags = join_lookup(
        unresolved_buckets, component_sizes, ["largest"], "left"
    ).selectExpr(
        "bucket",
        "largest",
        "2 * guests >= members AND 4 * guests >= coalesce(size, 1) AS is_merged",
    )
    is_merged = F.col("is_merged")
    members = join_lookup(non_leaders, merge_flags, ["bucket"]).select(
        F.when(is_merged, F.col("largest")).otherwise(F.col("bucket")).alias("group"),
        F.when(is_merged, 0).otherwise(F.col("band")).alias("band"),
        "node",
        "n_shingles",
        "component",
        (F.col("component") != F.col("largest")).alias("is_host"),
    )
    return members.distinct()


def _find_duplicate_texts(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig, text: str
) -> DataFrame:
    nodes = distinct_nodes(
        sketches.filter(F.col("n_shingles") > 0), "n_shingles", "registers"
    )
    buckets = _find_candidate_buckets(nodes, similarity.band_registers)
    shingle_sets = _build_shingle_sets(
        docs, nodes, buckets, similarity.shingle_words, text
    )
    leader_groups = materialize(_group_by_leader(buckets), "stars")
    components = connected_components(
        _find_verified_edges(leader_groups, shingle_sets, similarity)
    )
    unresolved, num_unresolved = materialize_with_aggregate(
        _group_unresolved_buckets(buckets, components), "unsettled", F.count("*")
    )
    if num_unresolved:
        components = connected_components(
            components.union(_find_verified_edges(unresolved, shingle_sets, similarity))
        )
    return duplicated_nodes(nodes, components)


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``n_shingles``, ``component_id`` and ``kept``.

    Shingles are computed over the full text by :func:`~gaugebook.llm.words.shingle_set`. The component
    id is the minimum id in the connected component, and rows with that id are kept. Null, empty and
    blank texts never match. Duplicate rows get the same result, and a row with a null id is kept only
    if all ids in its group are null. Other columns are ignored.
    """
    sketches = _compute_sketches(docs, similarity, doc_id, text)
    duplicates = _find_duplicate_texts(docs, sketches, similarity, text).select(
        "key", "component_id"
    )
    labelled = label_rows(sketches.drop("registers"), duplicates)
    return labelled.select(
        F.col("id").alias(doc_id), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` marks as kept, with all their columns.

    Kept rows with the same id and the same non-blank text are deduplicated to a single row.
    """
    duplicates = _find_duplicate_texts(
        docs, _compute_sketches(docs, similarity, doc_id, text), similarity, text
    )
    key_col, copies_col, min_id_col, rank_col = (
        unique_column_name(docs, name) for name in ("key", "copies", "least", "rank")
    )
    lookup = duplicates.select("key", "copies", "component_id").toDF(
        key_col, copies_col, min_id_col
    )
    canonical_docs = join_lookup(
        docs.withColumn(key_col, _text_key(text)), lookup, [key_col], "left"
    ).filter(F.col(copies_col).isNull() | F.col(doc_id).eqNullSafe(F.col(min_id_col)))
    has_exact_duplicates = F.coalesce(F.col(copies_col) > 1, F.lit(False))
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(F.struct("*").cast("string"))
    )
    deduplicated = (
        canonical_docs.filter(has_exact_duplicates)
        .withColumn(rank_col, F.row_number().over(dedup_window))
        .filter(F.col(rank_col) == 1)
    )
    return (
        canonical_docs.filter(~has_exact_duplicates)
        .union(deduplicated.drop(rank_col))
        .drop(key_col, copies_col, min_id_col)
    )
