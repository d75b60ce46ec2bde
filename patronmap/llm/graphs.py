"""Connected components, and partitioning of pairwise comparisons within large groups into bounded-size tiles."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronmap.llm.tables import with_join_hint, stored
from patronmap.session import get_shuffle_partitions

TILE_KEYS = ("group", "low_block", "high_block")
EDGES_PER_TASK = 200_000


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on pairs within one task. ``roots`` maps each member to the smallest member of its component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (node, other) with the smallest node in its ``component``, ignoring self-loops.

    Each iteration links a node to the minimum neighbour of its minimum neighbour and moves its other edges to that
    neighbour (based on Liu and Tarjan 2019), so path lengths halve and the edge count never grows. Adjacency lists are
    never collected: minima are aggregated, and a high-degree parent is an ordinary skewed join key, which Spark splits.
    """

    def canonicalize_edges(
        pairs: DataFrame, src: Column, dst: Column, changed: Column
    ) -> DataFrame:
        endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias(
            "parent"
        )
        return (
            pairs.filter(src != dst)
            .groupBy(*endpoints)
            .agg(F.max(changed).alias("moved"))
        )

    node = F.col("node")
    parent = F.col("parent")
    min_parent = F.col("lowest")
    links = stored(
        canonicalize_edges(edges, node, F.col("other"), F.lit(True)), "links"
    )
    num_partitions = math.ceil(max(links.count(), 1) / EDGES_PER_TASK)
    while not links.filter("moved").isEmpty():
        links = links.drop("moved").coalesce(num_partitions)
        pointers = with_join_hint(
            stored(
                links.groupBy("node")
                .agg(F.min(parent).alias("lowest"))
                .coalesce(num_partitions),
                "pointers",
            )
        )
        joined = links.join(pointers, "node").join(
            pointers.toDF("parent", "above"), "parent", "left"
        )
        grandparent = F.coalesce("above", parent)
        child = F.when(parent == min_parent, node).otherwise(min_parent)
        links = stored(
            canonicalize_edges(
                joined,
                child,
                grandparent,
                (parent != min_parent) | (parent != grandparent),
            ).coalesce(num_partitions),
            "links",
        )
    members = links.select("node", parent.alias("component"))
    return members.union(
        links.select(parent.alias("node"), parent.alias("component")).distinct()
    )


def choose_block_size(groups: DataFrame, min_size: int, max_size: int) -> int:
    """Return the block size, clamped to the limits, at which groups of ``n_rows`` yield two tiles per partition."""
    sum_of_squares = (
        groups.agg(F.sum(F.col("n_rows").cast("double") ** 2)).first()[0] or 0
    )
    return min(
        max(
            math.isqrt(
                int(sum_of_squares / 4 / get_shuffle_partitions(groups.sparkSession))
            ),
            min_size,
        ),
        max_size,
    )


def partition_into_tiles(
    members: DataFrame, num_blocks: Column, *sort_cols: str
) -> DataFrame:
    """Hash the ``node`` rows of each ``group`` into blocks, and co-locate every pair of blocks as a sorted tile.

    Any two members are paired in exactly one tile: on opposite ``side``s, or both on side 0 if they share a block.
    """
    own_block = F.col("own_block")
    other_block = F.col("other_block")
    tile_cols = {
        "low_block": F.least(own_block, other_block),
        "high_block": F.greatest(own_block, other_block),
    }
    return (
        members.withColumn("own_block", F.pmod(F.xxhash64("node"), num_blocks))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            tile_cols | {"side": F.signum(own_block - other_block).cast("byte")}
        )
        .drop(own_block, other_block)
        .repartition(get_shuffle_partitions(members.sparkSession), *TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, *sort_cols)
    )
