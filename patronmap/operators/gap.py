"""Gap statistic: compare within-cluster dispersion with that of uniform reference data.

See Tibshirani, Walther and Hastie (2001). Reference sets are sampled uniformly from the points' bounding box along
their principal axes, and each is as large as the customer table. They are never persisted: coordinates are derived by
hashing the point id. They are clustered and scored by the same procedure as the customers, with all sets sharing
each scan, so the statistic costs ``gap_sets`` times as much as the k-means sweep over the customers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronmap.config import DEFAULTS, ClusterSettings
from patronmap.functions.kernels import hash_to_unit_interval
from patronmap.functions.vectors import project_columns
from patronmap.operators.cells import CellSummary, summarise_points
from patronmap.operators.kmeans import (
    GroupScan,
    predict_clusters_by_group,
    sweep_kmeans_by_group,
)
from patronmap.operators.moments import compute_scatter_matrix
from patronmap.operators.silhouette import compute_separation_metrics
from patronmap.sources.schemas import CUSTOMER_KEY

POINTS_PER_TASK = 2_000_000
POINTS_PER_BLOCK = 10_000


def compute_principal_extents(points: DataFrame, cells: CellSummary) -> np.ndarray:
    """Return the side lengths of the points' bounding box along their principal axes."""
    center = np.average(cells.means, axis=0, weights=cells.sizes)
    _, axes = np.linalg.eigh(compute_scatter_matrix(points, cells.columns, center))
    projections = [
        project_columns(cells.columns, center, np.ones(len(center)), axis)
        for axis in axes.T
    ]
    return np.array(
        points.agg(
            *(F.max(projection) - F.min(projection) for projection in projections)
        ).first()[:]
    )


def generate_reference_sets(
    spark: SparkSession, extents: dict[str, float], size: int, sets: int, seed: int
) -> DataFrame:
    """Generate ``sets`` sets of ``size`` uniform points within ``extents``. Point i belongs to uniform_set i // size."""

    def sample_unit_uniform(axis: int):
        return (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(axis), "id"), 11)
            / 2.0**53
        )

    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(size * sets / POINTS_PER_TASK)
    )
    return spark.range(size * sets, numPartitions=num_partitions).select(
        F.col("id").alias(CUSTOMER_KEY),
        F.expr(f"id div {size}").alias("uniform_set"),
        *(
            (sample_unit_uniform(axis) * extent).alias(name)
            for axis, (name, extent) in enumerate(extents.items())
        ),
    )


def uniform_scan(
    spark: SparkSession, extents: dict[str, float], size: int, seed: int
) -> GroupScan:
    """Build a scan that reproduces ``generate_reference_sets`` bit for bit, for repeated k-means passes.

    Serialising a row to Python costs far more than hashing it. Spark therefore distributes only block ids, for the
    sets that have not yet converged, and each task generates the coordinates for its own blocks.
    """
    axis_seeds = (
        spark.range(1)
        .select(*(F.xxhash64(F.lit(seed), F.lit(axis)) for axis in range(len(extents))))
        .first()[:]
    )
    side_lengths = np.array(list(extents.values()))
    block_starts = range(0, size, POINTS_PER_BLOCK)

    def build_block_ids(sets: Sequence[int]) -> DataFrame:
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(size * len(sets) / POINTS_PER_TASK),
        )
        return spark.range(
            len(block_starts) * len(sets),
            numPartitions=min(num_partitions, len(block_starts) * len(sets)),
        )

    def unpack(
        batch: pa.RecordBatch, sets: Sequence[int]
    ) -> Iterator[tuple[int, np.ndarray]]:
        for block_id in batch["id"].to_pylist():
            start = block_starts[block_id // len(sets)]
            set_id = sets[block_id % len(sets)]
            point_ids = set_id * size + np.arange(
                start, min(start + block_starts.step, size)
            )
            yield set_id, hash_to_unit_interval(point_ids, axis_seeds) * side_lengths

    return GroupScan(build_block_ids, unpack)


def compute_reference_dispersion(
    points: DataFrame,
    cells: CellSummary,
    k_values: Sequence[int],
    settings: ClusterSettings = DEFAULTS.clustering,
) -> DataFrame:
    """Return the mean log dispersion of the reference sets (expected_log_w) and its standard_error for each k."""
    spark = points.sparkSession
    size = cells.points
    sets = settings.gap_sets
    extents = dict(
        zip(
            cells.columns,
            compute_principal_extents(points, cells).tolist(),
            strict=True,
        )
    )
    reference_df, k_values = generate_reference_sets(
        spark, extents, size, sets, settings.seed
    ), [k for k in k_values if k < size]
    reference_cells = summarise_points(
        reference_df, cells.columns, settings.max_cells, group_column="uniform_set"
    )
    fits = sweep_kmeans_by_group(
        reference_df,
        reference_cells,
        k_values,
        settings,
        uniform_scan(spark, extents, size, settings.seed),
    )
    fits_by_set = {
        set_id: [fits[set_id, k] for k in k_values] for set_id in range(sets)
    }
    clusters = predict_clusters_by_group(F.col("uniform_set"), fits_by_set)
    log_w = F.log("dispersion")
    standard_error = F.stddev_samp(log_w) * math.sqrt(1 + 1 / sets)
    return (
        compute_separation_metrics(
            reference_df, reference_cells, clusters, len(k_values), silhouettes=False
        )
        .groupBy("k")
        .agg(
            F.avg(log_w).alias("expected_log_w"), standard_error.alias("standard_error")
        )
    )


def gap_statistic(
    separation_metrics: DataFrame, reference_dispersion: DataFrame
) -> DataFrame:
    """Return log_w, expected_log_w, gap, standard_error and the chosen flag for each k."""
    joined_df = separation_metrics.select("k", F.log("dispersion").alias("log_w")).join(
        reference_dispersion, "k", "left"
    )
    gap = (F.col("expected_log_w") - F.col("log_w")).alias("gap")
    return choose_k(
        joined_df.select("k", "log_w", "expected_log_w", gap, "standard_error")
    )


def choose_k(gaps: DataFrame) -> DataFrame:
    """Flag the smallest k whose gap is at least the next k's gap minus its standard error, or else the largest k.

    This is only a recommendation. The fitted number of segments comes from the settings.
    """
    k_window = Window.orderBy("k")
    full_window = k_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    meets_criterion = F.col("gap") >= F.lead(
        F.col("gap") - F.col("standard_error")
    ).over(k_window)
    recommended_k = F.coalesce(
        F.min(F.when(F.col("enough"), F.col("k"))).over(full_window),
        F.max("k").over(full_window),
    )
    return (
        gaps.withColumn("enough", meets_criterion)
        .withColumn("chosen", F.col("k") == recommended_k)
        .drop("enough")
    )
