"""Bootstrap cluster stability: how consistently each cluster is recovered when customers are resampled (Hennig 2007).

A resample draws n customers with replacement and deduplicates them. Membership is determined by a seeded hash of the
customer id, using the inclusion probability of such a draw. As a result, resamples are never materialized, task
retries are deterministic, and all resamples share the same few scans.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronmap.config import DEFAULTS, ClusterSettings
from patronmap.functions.kernels import (
    to_matrix,
    cut_tree,
    is_drawn,
    nearest,
    select_rows,
    sum_by_label,
    compute_ward_merges,
    weighted_kmeans,
)
from patronmap.functions.numeric import sum_or_zero
from patronmap.operators.cells import CellSummary, summarise_points
from patronmap.operators.hierarchy import Dendrogram, build_ward_tree
from patronmap.operators.kmeans import (
    MembershipFn,
    refine_kmeans,
    require_distinct_points,
)
from patronmap.operators.moments import standardize
from patronmap.small_tables import create_small_table
from patronmap.sources.schemas import CUSTOMER_KEY

# Per-resample Jaccard thresholds: a cluster is dissolved at or below the first and recovered above the second.
DISSOLVED_JACCARD = 0.5
RECOVERED_JACCARD = 0.75


def make_resampler(num_customers: int, seed: int) -> MembershipFn:
    """Return a function that tests which ids in a batch belong to a given resample of ``num_customers`` customers."""
    return partial(
        is_drawn,
        seed=seed,
        chance=-math.expm1(num_customers * math.log1p(-1 / num_customers)),
    )


def _cluster_resamples(
    points: DataFrame,
    cells: CellSummary,
    settings: ClusterSettings,
    cluster_fn: Callable[..., Mapping],
    ddl: str,
) -> DataFrame:
    """Aggregate each resample by the given cells, then cluster each summary in a Spark task.

    ``cluster_fn`` takes the resample id and the indices, means and sizes of its non-empty cells, and returns a
    mapping of output columns.
    """
    columns = cells.columns
    cell_ids = cells.ids
    sort_order = np.argsort(cells.ids)
    num_resamples = settings.resamples
    in_resample = make_resampler(cells.points, settings.seed)
    measures = ["size", *columns]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_resamples, len(cell_ids), len(measures)))
        for batch in batches:
            cell_indices = sort_order[
                np.searchsorted(cell_ids, batch["cell"].to_numpy(), sorter=sort_order)
            ]
            axes = to_matrix(batch[name] for name in columns).T
            for resample_id in range(num_resamples):
                mask = in_resample(batch[CUSTOMER_KEY].to_numpy(), resample_id).astype(
                    float
                )
                totals[resample_id] += sum_by_label(
                    cell_indices, len(cell_ids), [mask, *(axis * mask for axis in axes)]
                )
        resample_ids, cell_indices = totals[:, :, 0].nonzero()
        sums = totals[resample_ids, cell_indices].T
        yield pa.record_batch(
            [resample_ids.astype(np.int32), cell_indices, *sums],
            ["resample", "place", *measures],
        )

    def cluster_summary(summary: pa.Table) -> pa.Table:
        summary = summary.sort_by("place")
        resample_id = summary["resample"][0].as_py()
        sums = to_matrix(summary[name] for name in measures)
        result = pa.table(
            cluster_fn(
                resample_id,
                summary["place"].to_numpy(),
                sums[:, 1:] / sums[:, :1],
                sums[:, 0],
            )
        )
        return result.add_column(0, "resample", pa.repeat(resample_id, result.num_rows))

    return (
        cells.locate(points)
        .select(CUSTOMER_KEY, "cell", *columns)
        .mapInArrow(
            compute_partial_sums,
            "resample int, place bigint, "
            + ", ".join(f"{name} double" for name in measures),
        )
        .groupBy("resample", "place")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .repartitionById(
            min(num_resamples, points.sparkSession.sparkContext.defaultParallelism),
            "resample",
        )
        .groupBy("resample")
        .applyInArrow(cluster_summary, f"resample bigint, {ddl}")
    )


def bootstrap_kmeans(
    points: DataFrame,
    cells: CellSummary,
    label_col: str = "segment",
    settings: ClusterSettings = DEFAULTS.clustering,
) -> DataFrame:
    """Measure the stability of each ``label_col`` group by refitting k-means, initialised once, on every resample."""
    require_distinct_points(cells, settings.k)
    columns = cells.columns
    k = settings.k
    seed = settings.seed
    max_iterations = settings.max_iterations
    in_resample = make_resampler(cells.points, seed)

    def init_centers(
        resample_id: int, cell_indices: np.ndarray, means: np.ndarray, sizes: np.ndarray
    ) -> Mapping:
        centers = weighted_kmeans(
            means,
            sizes,
            k,
            max_iterations,
            np.random.default_rng([seed, k, resample_id]),
        )
        return {"centers": [centers.tolist()]}

    initial_centers = _cluster_resamples(
        points, cells, settings, init_centers, "centers array<array<double>>"
    ).collect()
    fits = refine_kmeans(
        points,
        columns,
        {
            (resample_id, k): np.array(centers)
            for resample_id, centers in initial_centers
        },
        settings,
        in_resample,
    )
    centers_by_resample = {
        resample_id: fit.centers for (resample_id, _), fit in fits.items()
    }

    def cross_tabulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coordinates = to_matrix(batch[name] for name in columns)
            for resample_id, centers in centers_by_resample.items():
                mask = in_resample(batch[CUSTOMER_KEY].to_numpy(), resample_id)
                assignments, _ = nearest(select_rows(coordinates, mask), centers)
                pairs = pa.table(
                    {label_col: batch[label_col].filter(mask), "found": assignments}
                )
                counts = pairs.group_by(
                    [label_col, "found"], use_threads=False
                ).aggregate([([], "count_all")])
                yield from counts.append_column(
                    "resample", pa.repeat(resample_id, counts.num_rows)
                ).to_batches()

    ddl = f"{label_col} {points.schema[label_col].dataType.simpleString()}, found bigint, count_all bigint, resample bigint"
    overlaps = (
        points.select(CUSTOMER_KEY, label_col, *columns)
        .mapInArrow(cross_tabulate, ddl)
        .groupBy("resample", label_col, "found")
        .agg(F.sum("count_all").alias("shared"))
    )
    return _summarise_stability(
        overlaps,
        points.groupBy(label_col).agg(F.count("*").alias("customers")),
        label_col,
        settings,
    )


def bootstrap_ward(
    points: DataFrame, tree: Dendrogram, settings: ClusterSettings = DEFAULTS.clustering
) -> DataFrame:
    """Measure the stability of each raw_cluster in the dendrogram cut by rebuilding the tree on every resample.

    Each resample reuses the tree's cells with its own sizes and means. This perturbs Ward's early merges as much as
    resampling individual customers does, and the tests validate the result against a customer-level bootstrap.
    """
    k = settings.k
    original_labels = tree.clusters(settings.k)

    def compute_overlap(
        resample_id: int, cell_indices: np.ndarray, means: np.ndarray, sizes: np.ndarray
    ) -> Mapping:
        contingency = np.zeros((k + 1, k))
        np.add.at(
            contingency,
            (
                original_labels[cell_indices],
                cut_tree(compute_ward_merges(means, sizes), k),
            ),
            sizes,
        )
        old_ids, new_ids = contingency.nonzero()
        return {
            "raw_cluster": old_ids.astype(np.int32),
            "found": new_ids,
            "shared": contingency[old_ids, new_ids],
        }

    overlaps = _cluster_resamples(
        points,
        tree.cells,
        settings,
        compute_overlap,
        "raw_cluster int, found bigint, shared double",
    )
    size_rows = enumerate(tree.cluster_sizes(k), start=1)
    cluster_sizes = create_small_table(
        points.sparkSession, size_rows, "raw_cluster int, customers bigint"
    )
    return _summarise_stability(overlaps, cluster_sizes, "raw_cluster", settings)


def compute_ward_stability(
    scores: DataFrame,
    columns: Sequence[str],
    settings: ClusterSettings = DEFAULTS.clustering,
    standardise: bool = False,
) -> DataFrame:
    """Build and bootstrap a Ward dendrogram. With ``standardise``, components are weighted equally in every tree."""
    points = standardize(scores, columns) if standardise else scores
    return bootstrap_ward(
        points,
        build_ward_tree(summarise_points(points, columns, settings.max_cells)),
        settings,
    )


def _summarise_stability(
    overlaps: DataFrame,
    cluster_sizes: DataFrame,
    label_col: str,
    settings: ClusterSettings,
) -> DataFrame:
    """Return each cluster's customer count, mean_jaccard, dissolved and recovered counts, and stability band.

    In each resample, a cluster's score is its highest Jaccard index with any refitted cluster, or 0 if none of its
    members were sampled.
    """

    def marginal_total(column: str) -> Column:
        return F.sum("shared").over(Window.partitionBy("resample", column))

    best_matches = (
        overlaps.repartition("resample")
        .withColumn(
            "jaccard",
            F.col("shared")
            / (marginal_total(label_col) + marginal_total("found") - F.col("shared")),
        )
        .groupBy("resample", label_col)
        .agg(F.max("jaccard").alias("jaccard"))
    )
    mean_jaccard = F.col("mean_jaccard")
    band = (
        F.when(mean_jaccard >= settings.jaccard_highly_stable, "highly stable")
        .when(mean_jaccard >= settings.jaccard_stable, "stable")
        .when(mean_jaccard >= settings.jaccard_unstable, "fuzzy")
        .otherwise("unstable")
    )
    return (
        best_matches.unionByName(cluster_sizes, allowMissingColumns=True)
        .groupBy(label_col)
        .agg(
            F.max("customers").alias("customers"),
            (sum_or_zero("jaccard") / settings.resamples).alias("mean_jaccard"),
            (settings.resamples - F.count_if(F.col("jaccard") > DISSOLVED_JACCARD))
            .cast("int")
            .alias("dissolved"),
            F.count_if(F.col("jaccard") > RECOVERED_JACCARD)
            .cast("int")
            .alias("recovered"),
        )
        .withColumn("band", band)
    )
