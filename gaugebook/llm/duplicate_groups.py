"""Exact deduplication and component labelling shared by text and embedding near-duplicate detection.

Exact duplicates are collapsed into one graph *node* before any comparison, using map-side partial
aggregation. Results are joined back to rows on the content key, so row IDs may be null or duplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugebook.operators.joins import join_lookup
from gaugebook.workspace import materialize


def distinct_nodes(df: DataFrame, *content_cols: str) -> DataFrame:
    """Return one row per ``key`` with ``node``, ``first_id`` (minimum ID), ``copies`` and ``content_cols``.

    The result is materialized so that node IDs stay stable for the rest of the run.
    """
    nodes = df.groupBy("key").agg(
        F.min("id").alias("first_id"),
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in content_cols),
    )
    return materialize(
        nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``component``, defaulting to the node ID if it is missing from ``components``."""
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def duplicated_nodes(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return nodes in multi-row components, with the component's minimum row ID as ``component_id``."""
    labelled_df = materialize(
        with_components(nodes.select("node", "key", "first_id", "copies"), components),
        "labelled-nodes",
    )
    min_ids_df = (
        labelled_df.groupBy("component")
        .agg(F.min("first_id").alias("component_id"), F.sum("copies").alias("rows"))
        .filter(F.col("rows") > 1)
        .drop("rows")
    )
    return join_lookup(labelled_df, min_ids_df, ["component"]).select(
        "node", "key", "copies", "component_id"
    )


def label_rows(df: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Left join ``duplicates_df`` on ``key``. Unmatched rows form their own component and are ``kept``."""
    component_id = F.coalesce("component_id", "id")
    return join_lookup(df, duplicates_df, ["key"], "left").withColumns(
        {"component_id": component_id, "kept": F.col("id").eqNullSafe(component_id)}
    )
