"""Test that tiling generates each candidate pair once and bounds tile size in large groups."""

from collections import Counter
from itertools import combinations

import pyarrow as pa
from pyspark.sql import functions as F

from gaugebook.llm.tiles import assign_to_tiles, map_tiles
from tests.builders import make_df, collect_sorted


def test_generates_each_pair_containing_a_host_exactly_once(spark):
    group_sizes = [(90, 70), (1, 60), (35, 0), (3, 2), (1, 0), (0, 5)]
    members = [
        (group, 1_000 * group + n, n < num_hosts)
        for group, (num_hosts, num_non_hosts) in enumerate(group_sizes)
        for n in range(num_hosts + num_non_hosts)
    ]
    tiled = assign_to_tiles(
        make_df(spark, "g int, node long, is_host boolean", members), ["g"], F.lit(0.1)
    )

    def generate_pairs(tile):
        nodes = tile.column("node").tolist()
        pairs = [
            sorted((nodes[n], other))
            for n in range(tile.probes)
            for other in nodes[tile.first_partner(n) :]
        ]
        return pa.table({"pair": pa.array(pairs, pa.list_(pa.int64()))})

    expected = [
        ([a[1], b[1]],)
        for a, b in combinations(members, 2)
        if a[0] == b[0] and (a[2] or b[2])
    ]
    assert (
        collect_sorted(map_tiles(tiled, ["g"], generate_pairs, "pair array<long>"))
        == expected
    )
    tile_sizes = Counter(collect_sorted(tiled, "g", "probe_block", "target_block"))
    assert max(tile_sizes.values()) <= 35
    assert [tile for tile in tile_sizes if tile[0] >= 3] == [(3, 0, 0)]
