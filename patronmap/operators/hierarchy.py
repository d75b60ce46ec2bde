"""Ward hierarchical clustering of all customers, with its last merges compared to complete and average linkage.

A full distance matrix is quadratic in the number of customers. Spark therefore replaces Ward's lowest merges by
aggregating nearby points into cells, and only the bounded number of weighted cells is merged sequentially (as in
BIRCH, Zhang, Ramakrishnan and Livny 1996). The tree is exact as long as the cells are. Otherwise it is approximate,
but the merge heights are still exact for the clusters formed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmap.functions.kernels import cut_tree, sum_by_label, compute_ward_merges
from patronmap.operators.cells import CellSummary
from patronmap.operators.kmeans import require_distinct_points
from patronmap.operators.linkage import NON_WARD_LINKAGES, LinkageTree, linkage_trees
from patronmap.small_tables import create_small_table

LINKAGES = ("ward", *NON_WARD_LINKAGES)


@dataclass(frozen=True, eq=False)
class Dendrogram:
    """The merges of a cell summary, in ascending order of height."""

    cells: CellSummary
    merges: np.ndarray

    def clusters(self, k: int) -> np.ndarray:
        """Cut the tree into ``k`` clusters and return each cell's label, numbered from 1 by smallest customer id."""
        require_distinct_points(self.cells, k)
        labels = cut_tree(self.merges, k)
        smallest_ids = [
            self.cells.first_keys[labels == label].min() for label in range(k)
        ]
        return np.argsort(np.argsort(smallest_ids))[labels] + 1

    def cluster_sizes(self, k: int) -> list[int]:
        """Return the customer count of each of the ``k`` clusters, ordered by label."""
        return np.bincount(self.clusters(k) - 1, self.cells.sizes).astype(int).tolist()

    def cluster_means(self, k: int) -> np.ndarray:
        """Return the mean of each of the ``k`` clusters, ordered by label."""
        sums = sum_by_label(
            self.clusters(k) - 1,
            k,
            [self.cells.sizes, *(self.cells.means.T * self.cells.sizes)],
        )
        return sums[:, 1:] / sums[:, :1]


def build_ward_tree(cells: CellSummary) -> Dendrogram:
    """Build the Ward dendrogram of the cells. A merge height is sqrt(2 * the increase in the sum of squares)."""
    return Dendrogram(cells, compute_ward_merges(cells.means, cells.sizes))


def build_linkage_trees(points: DataFrame, columns: Sequence[str]) -> list[LinkageTree]:
    """Build the complete and average linkage trees concurrently."""
    return linkage_trees(points, columns, NON_WARD_LINKAGES)


def get_last_merges(spark: SparkSession, tree: Dendrogram, n: int = 9) -> DataFrame:
    """Return the last ``n`` merges, each with the resulting clusters_left, both cluster sizes and the height."""
    last_merges = [
        (int(min(size_a, size_b)), int(max(size_a, size_b)), float(height))
        for _, _, size_a, size_b, height in tree.merges[::-1][:n]
    ]
    # With few distinct points, pad the list with merges of duplicate points, which have height 0.
    for cell_size in tree.cells.sizes.astype(int).tolist():
        last_merges += [
            (1, remaining, 0.0)
            for remaining in range(cell_size - 1, 0, -1)[: n - len(last_merges)]
        ]
    rows = [
        (clusters_left, *merge)
        for clusters_left, merge in enumerate(last_merges, start=1)
    ]
    return create_small_table(
        spark,
        rows,
        "clusters_left int, smaller_size bigint, larger_size bigint, height double",
    )


def get_last_merges_by_linkage(points: DataFrame, ward_tree: Dendrogram) -> DataFrame:
    """Return the last merges for each method in LINKAGES."""
    merges_by_linkage = {"ward": get_last_merges(points.sparkSession, ward_tree)}
    merges_by_linkage |= {
        tree.linkage: tree.last_merges()
        for tree in build_linkage_trees(points, ward_tree.cells.columns)
    }
    return reduce(
        DataFrame.union,
        (
            df.select(F.lit(name).alias("linkage"), "*")
            for name, df in merges_by_linkage.items()
        ),
    )


def assign_hierarchical_clusters(
    points: DataFrame, k: int, **trees: Dendrogram
) -> DataFrame:
    """Cut each tree into ``k`` clusters and add the labels in a column named after the tree's keyword argument."""
    for cells in dict.fromkeys(tree.cells for tree in trees.values()):
        labels_by_tree = {
            name: tree.clusters(k).tolist()
            for name, tree in trees.items()
            if tree.cells is cells
        }
        schema = "cell bigint, " + ", ".join(f"{name} int" for name in labels_by_tree)
        cell_labels = create_small_table(
            points.sparkSession,
            zip(cells.ids.tolist(), *labels_by_tree.values(), strict=True),
            schema,
        )
        points = (
            cells.locate(points)
            .join(F.broadcast(cell_labels), "cell", "left")
            .drop("cell")
        )
    return points
