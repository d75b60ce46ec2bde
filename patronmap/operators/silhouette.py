"""Silhouette metrics for cluster separation, using Euclidean distance (Rousseeuw 1987).

MLlib's evaluator uses squared distances, so its results differ. Unsquared distances have no closed form, and
comparing all pairs of customers is too expensive, so each cluster's members are approximated by their cell summaries.
The cost is linear in the number of customers, and the result is exact as long as the cell summaries are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronmap.functions.kernels import to_matrix, spread_correction, sum_distances
from patronmap.operators.cells import (
    MEAN_DISTANCE_POWER,
    CellSummary,
    cell_statistics,
    summarise_points,
)
from patronmap.session import materialize, get_shuffle_partitions
from patronmap.sources.schemas import CUSTOMER_KEY

CELLS_PER_SEGMENT = 400


def _silhouette_width() -> Column:
    """Return the silhouette width: 0 for a singleton cluster or two zero distances, null if no other cluster exists."""
    intra = F.col("own_distance")
    inter = F.col("other_distance")
    return F.when(
        inter.isNotNull(),
        F.coalesce(F.try_divide(inter - intra, F.greatest(intra, inter)), F.lit(0.0)),
    )


def compute_silhouette_widths(
    points: DataFrame,
    columns: Sequence[str],
    label_col: str = "segment",
    max_cells: int = CELLS_PER_SEGMENT,
) -> DataFrame:
    """Return each customer's own_distance, other_distance and silhouette width, plus the overall mean_width.

    own_distance is the mean distance to the rest of the customer's segment, and other_distance is the mean distance
    to the nearest other segment. Every row must have a label.
    """
    points = materialize(points.select(CUSTOMER_KEY, label_col, *columns))
    cells = summarise_points(points, columns, max_cells, MEAN_DISTANCE_POWER, label_col)
    segment_names = sorted(set(cells.groups.tolist()))
    segment_masks = [cells.groups == name for name in segment_names]
    segment_stats = [
        (cells.means[mask], cells.spreads[mask], cells.sizes[mask])
        for mask in segment_masks
    ]

    def compute_mean_distances(labels: pa.Array, *coordinates: pa.Array) -> pa.Array:
        batch = to_matrix(coordinates)
        labels = labels.to_numpy(zero_copy_only=False)
        intra = np.full(len(batch), np.inf)
        inter = np.full(len(batch), np.inf)
        for name, (means, spreads, sizes) in zip(
            segment_names, segment_stats, strict=True
        ):
            totals = sum_distances(batch, np.zeros(len(batch)), means, spreads, sizes)
            in_segment = labels == name
            if sizes.sum() > 1:
                intra[in_segment] = totals[in_segment] / (sizes.sum() - 1)
            np.minimum(inter, totals / sizes.sum(), out=inter, where=~in_segment)
        distance_arrays = [
            pa.array(distance, mask=np.isinf(distance)) for distance in (intra, inter)
        ]
        return pa.StructArray.from_arrays(
            distance_arrays, ["own_distance", "other_distance"]
        )

    distances = F.arrow_udf(
        compute_mean_distances, "own_distance double, other_distance double"
    )(label_col, *columns)
    widths = materialize(
        points.select(CUSTOMER_KEY, label_col, distances.alias("distances"))
        .select(CUSTOMER_KEY, label_col, "distances.*")
        .withColumn("width", _silhouette_width())
    )
    return widths.withColumn("mean_width", widths.select(F.avg("width")).scalar())


def compute_separation_metrics(
    points: DataFrame,
    cells: CellSummary,
    clusters: Column,
    num_labellings: int,
    silhouettes: bool = True,
) -> DataFrame:
    """Return k, mean_silhouette and the gap statistic's dispersion for each labelling of the same points.

    ``clusters`` is an array of a point's cluster under each labelling, and ``labelling`` is the zero-based index into
    it. A single scan splits the cells into subcells by cluster, and distances are approximated between subcells
    rather than points. Each labelling has at most k subcells per cell, regardless of table size.

    If the cells belong to numbered groups, each group has its own labellings, indexed consecutively across groups.
    If ``silhouettes`` is false, only intra-cluster distances are computed and mean_silhouette is null.
    """
    columns = cells.columns
    labelling = F.col("place") + num_labellings * (
        F.col(cells.group_column) if cells.group_column else 0
    )
    num_partitions = min(
        num_labellings * len(set(cells.groups)),
        max(get_shuffle_partitions(points.sparkSession), num_labellings),
    )

    def compute_distances(subcells: pa.Table) -> pa.Table:
        means = to_matrix(subcells[name] for name in columns)
        labels, sizes, spreads = to_matrix(
            subcells[name] for name in ("cluster", "size", "spread")
        ).T
        intra_totals = np.zeros(len(sizes))
        inter = np.full(len(sizes), np.inf)
        cluster_sizes = np.zeros(len(sizes))
        for in_cluster in (labels == label for label in np.unique(labels)):
            totals = np.full(len(sizes), np.inf)
            source_mask = in_cluster | silhouettes
            targets = means[in_cluster], spreads[in_cluster], sizes[in_cluster]
            totals[source_mask] = sum_distances(
                means[source_mask], spreads[source_mask], *targets
            )
            self_distance = np.sqrt(
                2 * spread_correction(spreads[in_cluster], len(columns))
            )
            intra_totals[in_cluster], cluster_sizes[in_cluster] = (
                totals[in_cluster] - self_distance,
                sizes[in_cluster].sum(),
            )
            np.minimum(
                inter, totals / sizes[in_cluster].sum(), out=inter, where=~in_cluster
            )
        metrics = {
            "members": cluster_sizes,
            "own_total": intra_totals,
            "other_distance": pa.array(inter, mask=np.isinf(inter)),
        }
        return pa.table(
            {name: subcells[name] for name in ("labelling", "cluster", "size")}
            | metrics
        )

    ddl = "labelling int, cluster int, size bigint, members double, own_total double, other_distance double"
    return (
        cells.locate(points)
        .select("*", F.posexplode(clusters).alias("place", "cluster"))
        .groupBy(labelling.cast("int").alias("labelling"), "cluster", "cell")
        .agg(*cell_statistics(columns))
        .repartitionById(num_partitions, "labelling")
        .groupBy("labelling")
        .applyInArrow(compute_distances, ddl)
        .withColumn("own_distance", F.try_divide("own_total", F.col("members") - 1))
        .groupBy("labelling")
        .agg(
            F.max("cluster").alias("k"),
            (F.sum(F.col("size") * _silhouette_width()) / F.sum("size")).alias(
                "mean_silhouette"
            ),
            # Divide by 4: each unordered pair is counted twice, and the dispersion uses half of each pair's distance.
            (F.sum(F.col("size") * F.col("own_total") / F.col("members")) / 4).alias(
                "dispersion"
            ),
        )
    )


def build_silhouette_curve(
    centers: DataFrame, separation_metrics: DataFrame
) -> DataFrame:
    """Join each k's mean_silhouette to its centroids and flag the best k, preferring the smaller k on ties."""
    rank_window = Window.orderBy(F.desc("mean_silhouette"), "k")
    curve = separation_metrics.select(
        "k", "mean_silhouette", (F.row_number().over(rank_window) == 1).alias("best")
    )
    return centers.drop("cluster_size", "wcss").join(curve, "k")
