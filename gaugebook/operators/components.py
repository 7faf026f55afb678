"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

Edges are ``(node, parent)`` with ``parent < node``. Each iteration links nodes to smaller node ids
in their component. The number of iterations is logarithmic in the length of the longest path.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.operators.joins import join_lookup
from gaugebook.workspace import materialize


def _compress_batch_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Link each node to the minimum id reachable in its batch (union-find), saving iterations."""
    for batch in batches:
        parents: dict = {}
        for node, parent in zip(batch["node"].to_pylist(), batch["parent"].to_pylist()):
            min_root, max_root = sorted((_root(parents, node), _root(parents, parent)))
            if min_root != max_root:
                parents[max_root] = min_root
        nodes = list(parents)
        yield pa.record_batch(
            [nodes, [_root(parents, node) for node in nodes]], schema=batch.schema
        )


def _root(parents: dict, node):
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents_df = _get_min_parents(edges_df).withColumnRenamed("node", "parent")
    joined_df = join_lookup(edges_df, grandparents_df, ["parent"], "left")
    return joined_df.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and link its other parents to that minimum."""
    new_node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined_df = join_lookup(edges_df, _get_min_parents(edges_df), ["node"])
    return joined_df.select(new_node.alias("node"), F.col("least").alias("parent"))


def _has_converged(edges_df: DataFrame) -> bool:
    """Check that every node has at most one parent and that every parent is a root."""
    roles_df = edges_df.select(
        F.posexplode(F.array("node", "parent")).alias("role", "member")
    )
    node_stats_df = roles_df.groupBy("member").agg(
        F.count_if(F.col("role") == 0).alias("parents"),
        F.max("role").alias("is_parent"),
    )
    return node_stats_df.filter(F.col("parents") + F.col("is_parent") > 1).isEmpty()


def _compress_paths(edges_df: DataFrame) -> DataFrame:
    return materialize(
        edges_df.distinct().mapInArrow(_compress_batch_paths, edges_df.schema), "edges"
    )


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each node with the minimum node id in its component, as ``(node, component)``.

    ``pairs_df`` has two columns of node ids. The minimum node of each component is not returned.
    """
    node_cols = pairs_df.columns
    directed_df = pairs_df.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("parent")
    )
    edges_df = _compress_paths(directed_df.filter(F.col("node") != F.col("parent")))
    while not _has_converged(edges_df):
        edges_df = _compress_paths(_small_star(_large_star(edges_df)))
    return edges_df.withColumnRenamed("parent", "component")
