"""Pairwise comparison within arbitrarily large groups, split into tiles of bounded size.

Host rows (``is_host``) are compared with every other row in their group; guest rows only need to be
compared with hosts. Both are hash-partitioned into blocks. A tile pairs one block of hosts, the
*probes*, with another block, the *targets*. Each tile emits a spanning forest of its matches, so the
pairs are never materialized as rows.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.operators.joins import join_lookup

_TILE_KEY = ("probe_block", "target_block")


def assign_to_tiles(
    members: DataFrame, group_cols: Sequence[str], block_fraction: Column
) -> DataFrame:
    """Replicate each row to its tiles and add ``is_probe``. Requires ``node`` and ``is_host`` columns.

    ``block_fraction`` is the fraction of a block that a row occupies. Every required pair is compared
    in exactly one tile. The first guest block shares the diagonal tiles, where probes are compared with
    each other, so a small group needs only one tile. Groups with no pairs to compare are dropped.
    """
    is_host = F.col("is_host")

    def num_blocks(condition: Column) -> Column:
        return F.least(
            F.count_if(condition),
            F.ceil(F.sum(F.when(condition, block_fraction).otherwise(0))),
        ).cast("int")

    block_counts = (
        members.groupBy(*group_cols)
        .agg(
            num_blocks(is_host).alias("hosts"),
            num_blocks(~is_host).alias("guests"),
            F.count("*").alias("members"),
        )
        .filter((F.col("hosts") > 0) & (F.col("members") > 1))
        .drop("members")
    )
    host_blocks, guest_blocks, own_block, other_block = map(
        F.col, ("hosts", "guests", "own", "other")
    )
    node_hash = F.xxhash64("node")
    last_other_block = F.when(
        is_host, host_blocks + F.greatest(guest_blocks, F.lit(1)) - 2
    ).otherwise(host_blocks - 1)
    guest_target = F.when(own_block == 0, other_block).otherwise(
        host_blocks + own_block - 1
    )
    return (
        join_lookup(members, block_counts, group_cols)
        .withColumn(
            "own",
            F.pmod(
                node_hash, F.when(is_host, host_blocks).otherwise(guest_blocks)
            ).cast("int"),
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), last_other_block)))
        .select(
            *(name for name in members.columns if name != "is_host"),
            F.when(is_host, F.least(own_block, other_block))
            .otherwise(other_block)
            .alias("probe_block"),
            F.when(is_host, F.greatest(own_block, other_block))
            .otherwise(guest_target)
            .alias("target_block"),
            (is_host & (own_block <= other_block)).alias("is_probe"),
        )
    )


class Tile:
    """The rows of one tile, sorted probes first, with a union-find structure that tracks their matches."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by([("is_probe", "descending"), ("node", "ascending")])
        self.probes = int(np.count_nonzero(self.column("is_probe")))
        self._probes_meet = rows["probe_block"][0] == rows["target_block"][0]
        self.roots = np.arange(len(rows))

    def column(self, name: str) -> np.ndarray:
        """Return a column as a NumPy array. The column must not contain nulls."""
        return self.rows[name].to_numpy()

    def first_partner(self, probe_index: int | np.ndarray) -> int | np.ndarray:
        """Return the start index of the rows to compare with a probe. The range runs to the end of the tile."""
        return (
            probe_index + 1
            if self._probes_meet
            else np.maximum(probe_index, self.probes)
        )

    def link(self, row_index: int, neighbors: Sequence[int]) -> None:
        """Merge the components of ``neighbors`` into the component of ``row_index``."""
        roots_to_merge = self.roots[neighbors][
            self.roots[neighbors] != self.roots[row_index]
        ]
        if len(roots_to_merge):
            self.roots[np.isin(self.roots, roots_to_merge)] = self.roots[row_index]


def map_tiles(
    tiled_df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[Tile], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to every tile."""
    return tiled_df.groupBy(*group_cols, *_TILE_KEY).applyInArrow(
        lambda rows: func(Tile(rows)), schema
    )
