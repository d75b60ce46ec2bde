"""Agglomerative complete and average linkage over all customers, using spatial partitions (boxes) of bounded size.

Reciprocal nearest neighbours can be merged at any time without changing the tree (Murtagh 1983), and under both
linkages the distance between two clusters is at least the distance between their means. Space is therefore partitioned
into boxes, and a task merges every such pair in its box that is closer than either mean is to the box boundary. The
remaining clusters are repartitioned into new, larger boxes until one box holds them all. Every merge belongs to the
global tree, and only neighbours are compared.

Exact distances between large clusters would require all pairs of members. Each cluster instead carries representative
points (its outline): the members themselves up to OUTLINE_POINTS, and beyond that its extreme points for complete
linkage, or weighted points with the same local means and covariances for average linkage. Heights are then within
HEIGHT_TOLERANCE of the exact values, and the tree is exact unless two merge heights differ by less than that.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronmap.errors import DataError
from patronmap.functions.outlines import merge_within_box
from patronmap.operators.ranking import get_top_rows
from patronmap.session import (
    materialize,
    get_shuffle_partitions,
    run_concurrently,
    written,
)
from patronmap.sources.schemas import CUSTOMER_KEY

NON_WARD_LINKAGES = ("complete", "average")
HEIGHT_TOLERANCE = 0.005
MAX_CLUSTERS_PER_BOX = 2000
MIN_MERGE_PROGRESS = 0.1
MAX_BOX_GROWTH = 32
EXPECTED_MERGE_PROGRESS = 0.6
DEFAULT_BOX_GROWTH = 8
# Golden-ratio steps never repeat an offset, so a boundary does not return to where it blocked merges before.
BOUNDARY_SHIFT_STEP = (5**0.5 - 1) / 2

_CLUSTER_DDL = (
    "id long, size long, height double, mean array<double>, spread double, outline array<double>, "
    "weights array<double>, merged_into long, partner_size long"
)


@dataclass(frozen=True)
class LinkageTree:
    """A full linkage tree stored as DataFrames. A cluster's id is its smallest customer id.

    ``leaves`` holds the distinct points with their id and size. Each row of ``merges`` records a cluster's id and
    size, the cluster it was merged_into, that cluster's partner_size, and the merge height.
    """

    linkage: str
    columns: tuple[str, ...]
    leaves: DataFrame
    merges: DataFrame

    def last_merges(self, n: int = 9) -> DataFrame:
        """Return the last ``n`` merges, each with the resulting clusters_left, both cluster sizes and the height."""
        partner_size = F.explode(
            F.sequence(F.greatest(F.col("size") - n, F.lit(1)), F.col("size") - 1)
        )
        duplicate_merges = self.leaves.filter("size > 1").select(
            "id", partner_size.alias("partner_size")
        )
        duplicate_merges = duplicate_merges.withColumns(
            {"size": F.lit(1), "height": F.lit(0.0)}
        )
        return _get_last_merges(
            self.merges.drop("merged_into").unionByName(duplicate_merges), n
        ).select(
            "clusters_left",
            F.least("size", "partner_size").alias("smaller_size"),
            F.greatest("size", "partner_size").alias("larger_size"),
            "height",
        )

    def with_cluster(self, points: DataFrame, k: int, output_column: str) -> DataFrame:
        """Cut the tree into ``k`` clusters and add each point's label, numbered from 1 by smallest customer id.

        Removing the last k - 1 merges leaves k subtrees. Roots are found by pointer jumping, which doubles the
        distance covered from each leaf on every iteration.
        """
        cut_ids = [row.id for row in _get_last_merges(self.merges, k - 1).collect()]
        if len(cut_ids) < k - 1:
            raise DataError(f"{k} clusters need at least {k} distinct points")
        roots = sorted([self.leaves.agg(F.min("id")).first()[0], *cut_ids])
        ancestors = self.merges.filter(~F.col("id").isin(roots)).select(
            "id", F.col("merged_into").alias("root")
        )
        is_resolved = F.col("root").isin(roots)
        while not ancestors.filter(~is_resolved).isEmpty():
            next_ancestors = (
                ancestors.filter(~is_resolved)
                .toDF("id", "via")
                .join(ancestors.toDF("via", "root"), "via")
            )
            ancestors = written(
                ancestors.filter(is_resolved).union(
                    next_ancestors.select("id", "root")
                ),
                "linkage-roots",
            )
        label = F.array_position(
            F.lit(roots).cast("array<long>"), F.coalesce("root", "id")
        ).cast("int")
        clusters = self.leaves.join(ancestors, "id", "left").select(
            *self.columns, label.alias(output_column)
        )
        return points.join(clusters, list(self.columns)).select(
            *points.columns, output_column
        )


def _get_last_merges(merges: DataFrame, n: int) -> DataFrame:
    sort_order = [
        F.desc("height"),
        (F.col("size") + F.col("partner_size")).desc(),
        F.asc("id"),
    ]
    return get_top_rows(merges, sort_order, n, "clusters_left")


def _unbounded_box(dimensions: int) -> Column:
    unbounded = F.struct(
        F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")
    )
    return F.array_repeat(unbounded, dimensions).alias("box")


def _in_boxes(
    clusters: DataFrame, dimensions: int, limit: int, shift: float
) -> DataFrame:
    """Partition clusters by their means into boxes of at most ``limit``, adding a ``box`` with (low, high) per axis.

    An oversized box is split along its wider axes, ``shift`` standard deviations from the mean, so that boundaries
    move on every pass. It is split along no more axes than its size requires, since merges near a boundary are deferred.
    """
    assignments = clusters.select("id", "mean", _unbounded_box(dimensions))
    coordinates = [F.col("mean")[axis] for axis in range(dimensions)]
    stddevs = F.sort_array(F.array(*map(F.stddev_pop, coordinates)), asc=False)
    num_splits = F.ceil(F.log2(F.count("*") / limit)).cast("int")
    min_split_stddev = F.greatest(stddevs[0] / 2, F.get(stddevs, num_splits - 1))

    def compute_split_point(coordinate: Column) -> Column:
        shifted_mean = F.avg(coordinate) + shift * F.stddev_pop(coordinate)
        split_point = F.when(
            (F.min(coordinate) < shifted_mean) & (shifted_mean <= F.max(coordinate)),
            shifted_mean,
        ).otherwise(F.avg(coordinate))
        return F.when(F.stddev_pop(coordinate) >= min_split_stddev, split_point)

    def narrow_bounds(bounds: Column, axis: Column) -> Column:
        coordinate = F.col("mean")[axis]
        split_point = F.get("walls", axis)
        lower = bounds.withField("high", split_point)
        upper = bounds.withField("low", split_point)
        return (
            F.when(coordinate < split_point, lower)
            .when(coordinate >= split_point, upper)
            .otherwise(bounds)
        )

    split_points = F.array(*map(compute_split_point, coordinates)).alias("walls")
    previous_counts = None
    while True:
        boxes = assignments.groupBy("box").agg(
            F.count("*").alias("members"), split_points
        )
        oversized_boxes = written(
            boxes.filter(F.col("members") > limit), "linkage-walls"
        )
        current_counts = oversized_boxes.agg(F.count("*"), F.sum("members")).first()
        if not current_counts[0] or current_counts == previous_counts:
            return clusters.join(assignments.drop("mean"), "id")
        next_assignments = assignments.join(oversized_boxes, "box", "left").select(
            "id", "mean", F.transform("box", narrow_bounds).alias("box")
        )
        assignments = materialize(next_assignments)
        previous_counts = current_counts


def _compute_all_merges(
    boxed: DataFrame, left: int, dimensions: int, box_clusters: int, linkage: str
) -> DataFrame:
    """Return the merges that reduce the ``left`` remaining clusters in ``boxed`` to a single cluster.

    A cluster deferred at a boundary also blocks its neighbours, so the box limit grows up to DEFAULT_BOX_GROWTH times
    unless passes make the expected progress. With many components most clusters lie near a boundary, and the limit
    may grow up to MAX_BOX_GROWTH times.
    """

    def merge_box(box: pa.Table) -> pa.Table:
        return merge_within_box(box, linkage)

    merges, limit = None, box_clusters
    for iteration in count(1):
        repartitioned_df = boxed.repartition(
            get_shuffle_partitions(boxed.sparkSession), "box"
        )
        pass_output = written(
            repartitioned_df.groupBy("box").applyInArrow(merge_box, _CLUSTER_DDL),
            "linkage-pass",
        )
        new_merges = pass_output.filter(F.isnotnull("merged_into")).select(
            "id", "size", "merged_into", "partner_size", "height"
        )
        merges = new_merges if merges is None else merges.union(new_merges)
        clusters = pass_output.filter(F.isnull("merged_into")).drop(
            "merged_into", "partner_size"
        )
        previous_count, left = left, clusters.count()
        if left <= 1:
            return merges
        required_progress = (
            EXPECTED_MERGE_PROGRESS
            if limit < DEFAULT_BOX_GROWTH * box_clusters
            else MIN_MERGE_PROGRESS
        )
        limit *= 2 if left > (1 - required_progress) * previous_count else 1
        if limit > MAX_BOX_GROWTH * box_clusters:
            raise DataError(
                f"{dimensions} components are too many for {linkage} linkage of so many customers"
            )
        if left <= limit:
            boxed = clusters.select("*", _unbounded_box(dimensions))
        else:
            boxed = _in_boxes(
                clusters,
                dimensions,
                limit,
                shift=(0.5 + iteration * BOUNDARY_SHIFT_STEP) % 1 - 0.5,
            )


def linkage_trees(
    points: DataFrame,
    columns: Sequence[str],
    linkages: Sequence[str],
    box_clusters: int = MAX_CLUSTERS_PER_BOX,
) -> list[LinkageTree]:
    """Build one tree per linkage concurrently, sharing the leaves and the initial (most expensive) box partitioning."""
    if not set(linkages) <= set(NON_WARD_LINKAGES):
        raise ValueError(f"linkage must be one of {', '.join(NON_WARD_LINKAGES)}")
    leaves = materialize(
        points.groupBy(*columns).agg(
            F.min(CUSTOMER_KEY).alias("id"), F.count("*").alias("size")
        )
    )
    coordinates = F.array(*columns).cast("array<double>")
    clusters = leaves.select(
        "id", "size", coordinates.alias("mean"), coordinates.alias("outline")
    ).withColumns(
        {
            "height": F.lit(0.0),
            "spread": F.lit(0.0),
            "weights": F.array(F.col("size").cast("double")),
        }
    )
    boxed = _in_boxes(clusters, len(columns), box_clusters, shift=0.0)
    compute_merges = partial(
        _compute_all_merges, boxed, leaves.count(), len(columns), box_clusters
    )
    merges = run_concurrently(
        points.sparkSession, *(partial(compute_merges, linkage) for linkage in linkages)
    )
    return [
        LinkageTree(linkage, tuple(columns), leaves, tree_merges)
        for linkage, tree_merges in zip(linkages, merges, strict=True)
    ]


def build_linkage_tree(
    points: DataFrame,
    columns: Sequence[str],
    linkage: str,
    box_clusters: int = MAX_CLUSTERS_PER_BOX,
) -> LinkageTree:
    """Build the 'complete' or 'average' linkage tree. ``box_clusters`` controls task size and does not affect the result."""
    return linkage_trees(points, columns, [linkage], box_clusters)[0]
