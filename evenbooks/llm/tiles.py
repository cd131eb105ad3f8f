"""Tiled all-pairs comparison within groups, without materializing pairs or overloading a task.

A group that fits in one task is a single tile. A larger group is hash-partitioned into blocks, and each
pair of blocks forms a tile. A task compares a tile's members in memory and emits at most one edge per member.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenbooks.operators.skew import broadcast_if_small

TILE_KEY = ("group", "tile")


def assign_tiles(
    members: DataFrame, capacity: int, weight: Column, is_settled: Column
) -> DataFrame:
    """Replicate each `node` of a `group` once per `tile` that it belongs to.

    Each block has a total `weight` of about `capacity`. `side` is 0 in a single-block tile, and otherwise
    -1 or 1 depending on the block, so each pair of members occurs once with sides that sum to 0. Only
    pairs in which both members satisfy `is_settled` may be skipped.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / capacity)

    group_sizes = members.groupBy("group").agg(
        count_blocks(~is_settled).alias("open_blocks"),
        count_blocks(is_settled).alias("settled_blocks"),
        F.sum(weight).alias("load"),
    )
    oversized_groups = broadcast_if_small(
        group_sizes.filter(
            (F.col("load") > capacity) & (F.col("open_blocks") > 0)
        ).drop("load")
    )
    with_block_counts = members.join(oversized_groups, "group", "left").fillna(
        {"open_blocks": 1, "settled_blocks": 0}
    )

    node_hash = F.xxhash64("node")
    open_blocks = F.col("open_blocks")
    settled_blocks = F.col("settled_blocks")
    block = F.when(
        is_settled & (settled_blocks > 0),
        open_blocks + F.pmod(node_hash, settled_blocks),
    )
    block = block.otherwise(F.pmod(node_hash, open_blocks))
    n_partners = F.when(is_settled, open_blocks).otherwise(open_blocks + settled_blocks)
    tile = F.least(block, "partner") * (open_blocks + settled_blocks) + F.greatest(
        block, "partner"
    )
    side = F.signum(block - F.col("partner")).cast("byte")
    replicated = with_block_counts.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    return replicated.select(*members.columns, tile.alias("tile"), side.alias("side"))


def spanning_edges(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link each non-root node of a symmetric adjacency matrix to its component's root, the lowest index."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = root = unvisited.argmax(keepdims=True)
        while frontier.size:
            unvisited[frontier], roots[frontier] = False, root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return non_roots, roots[non_roots]
