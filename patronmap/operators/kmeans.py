"""Multi-start k-means for many values of k at once.

MLlib fits one initialisation of one k per run, which would mean hundreds of runs over the whole table. Here the
initialisations run in parallel tasks on the cell summary. The best ones are then refined by Lloyd iterations over all
points, with a single scan updating every model. Results are deterministic for the same points and seed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmap.config import DEFAULTS, ClusterSettings
from patronmap.errors import DataError
from patronmap.functions.kernels import (
    to_matrix,
    nearest,
    select_rows,
    sum_by_label,
    weighted_kmeans,
)
from patronmap.functions.vectors import nearest_centroid
from patronmap.operators.cells import CellSummary, summarise_points
from patronmap.small_tables import create_small_table
from patronmap.sources.schemas import CUSTOMER_KEY

# Takes a batch of customer ids and a group id (such as a resample) and returns a mask of the group's members.
MembershipFn = Callable[[np.ndarray, int], np.ndarray]
# Model key: (id of the group it is fitted on, k).
Model = tuple[int, int]


class GroupScan(NamedTuple):
    """Defines how an iteration reads the points of the given groups.

    ``rows`` returns the DataFrame to scan for those group ids. ``unpack`` runs in a task and converts one of its
    batches into (group id, matrix) pairs, each matrix holding some of that group's points.
    """

    rows: Callable[[Sequence[int]], DataFrame]
    unpack: Callable[[pa.RecordBatch, Sequence[int]], Iterator[tuple[int, np.ndarray]]]


@dataclass(frozen=True, eq=False)
class KMeansFit:
    """A fitted k-means model: its ``centers`` and the statistics of the clusters given by nearest-centroid assignment.

    ``costs`` are the per-cluster sums of squared distances to the centroids. The cluster ``means`` differ from the
    centroids by no more than the final, negligible update of the fit.
    """

    columns: tuple[str, ...]
    centers: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    costs: np.ndarray

    @property
    def k(self) -> int:
        return len(self.centers)

    @property
    def wcss(self) -> float:
        return float(self.costs.sum())

    @property
    def within_ss(self) -> np.ndarray:
        """Each cluster's sum of squared distances to its own mean."""
        return (
            self.costs - self.sizes * ((self.means - self.centers) ** 2).sum(axis=1)
        ).clip(min=0)

    @property
    def cluster(self) -> Column:
        """Column expression for a row's 1-based cluster label."""
        return nearest_centroid(self.columns, self.centers)


def fit_kmeans(
    points: DataFrame,
    columns: Sequence[str],
    settings: ClusterSettings = DEFAULTS.clustering,
) -> KMeansFit:
    """Return the best k-means fit with ``settings.k`` non-empty clusters."""
    cells = summarise_points(points, columns, settings.max_cells)
    require_distinct_points(cells, settings.k)
    return sweep_kmeans(points, cells, [settings.k], settings)[settings.k]


def require_distinct_points(cells: CellSummary, k: int) -> None:
    """Raise DataError if there are too few distinct points to form ``k`` non-empty clusters."""
    if len(cells) < k:
        raise DataError(
            f"{k} clusters need at least {k} distinct points, but there are {len(cells)}"
        )


def sweep_kmeans(
    points: DataFrame,
    cells: CellSummary,
    k_values: Iterable[int],
    settings: ClusterSettings = DEFAULTS.clustering,
) -> dict[int, KMeansFit]:
    """Return the best fit for each k, skipping any k above the number of distinct points. WCSS never increases with k."""
    return {
        k: fit
        for (_, k), fit in sweep_kmeans_by_group(
            points, cells, k_values, settings
        ).items()
    }


def sweep_kmeans_by_group(
    points: DataFrame,
    cells: CellSummary,
    k_values: Iterable[int],
    settings: ClusterSettings,
    scan: GroupScan | None = None,
) -> dict[Model, KMeansFit]:
    """Run ``sweep_kmeans`` for every group in the cell summary, with all groups sharing each ``scan``."""
    scan = scan or _build_table_scan(points, cells.columns)
    k_values, group_cell_counts = sorted(set(k_values)), zip(
        *np.unique(cells.groups, return_counts=True), strict=True
    )
    models = [
        (int(group), k)
        for group, num_cells in group_cell_counts
        for k in k_values
        if k <= num_cells
    ]
    fits = _run_lloyd(
        scan,
        cells.columns,
        _best_starts(points.sparkSession, cells, models, settings),
        settings,
    )
    for previous_model, model in pairwise(models):
        if (
            previous_model[0] == model[0]
            and fits[model].wcss > fits[previous_model].wcss
        ):
            # Duplicate centroids get no points, so refinement relocates them to the points farthest from any centroid.
            padded_centers = np.resize(
                fits[previous_model].centers, fits[model].centers.shape
            )
            fits |= _run_lloyd(scan, cells.columns, {model: padded_centers}, settings)
    return fits


def _best_starts(
    spark: SparkSession,
    cells: CellSummary,
    models: list[Model],
    settings: ClusterSettings,
) -> dict[Model, np.ndarray]:
    means = cells.means
    sizes = cells.sizes
    groups = cells.groups
    seed = settings.seed
    max_iterations = settings.max_iterations
    starts = settings.starts
    tolerance = settings.settled_share

    def fit_initial_centers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for model_index in (
            model_index for batch in batches for model_index in batch["id"].to_pylist()
        ):
            group, k = models[model_index]
            group_mask = groups == group
            rng = np.random.default_rng([seed, group, k])
            centers = weighted_kmeans(
                means[group_mask],
                sizes[group_mask],
                k,
                max_iterations,
                rng,
                starts,
                tolerance,
            )
            yield pa.record_batch(
                {"number": [model_index], "centers": [centers.tolist()]}
            )

    model_indices = spark.range(
        len(models),
        numPartitions=min(len(models), spark.sparkContext.defaultParallelism) or 1,
    )
    best_centers = model_indices.mapInArrow(
        fit_initial_centers, "number bigint, centers array<array<double>>"
    ).collect()
    return {
        models[model_index]: np.array(centers) for model_index, centers in best_centers
    }


def refine_kmeans(
    points: DataFrame,
    columns: Sequence[str],
    starts: Mapping[Model, np.ndarray],
    settings: ClusterSettings = DEFAULTS.clustering,
    members: MembershipFn | None = None,
) -> dict[Model, KMeansFit]:
    """Run Lloyd's algorithm over all points for several models, until each has converged.

    A fit is accepted only once the next iteration shows that moving the centroids to the means reassigns at most
    ``settings.settled_share`` of the points. An empty cluster is reseeded at the point farthest from its centroid.
    """
    return _run_lloyd(
        _build_table_scan(points, columns, members), tuple(columns), starts, settings
    )


def _build_table_scan(
    points: DataFrame, columns: Sequence[str], members: MembershipFn | None = None
) -> GroupScan:
    """Build a scan over a table with one row per point. Without ``members``, every group contains all points."""

    def unpack(
        batch: pa.RecordBatch, groups: Sequence[int]
    ) -> Iterator[tuple[int, np.ndarray]]:
        batch_points = to_matrix(batch[name] for name in columns)
        for group in groups:
            yield group, (
                select_rows(
                    batch_points, members(batch[CUSTOMER_KEY].to_numpy(), group)
                )
                if members
                else batch_points
            )

    return GroupScan(
        lambda groups: points.select(*columns, *([CUSTOMER_KEY] if members else [])),
        unpack,
    )


def _run_lloyd(
    scan: GroupScan,
    columns: tuple[str, ...],
    starts: Mapping[Model, np.ndarray],
    settings: ClusterSettings,
) -> dict[Model, KMeansFit]:
    fits: dict[Model, KMeansFit] = {}
    active_centers = dict(starts)
    for _ in range(settings.max_iterations):
        if not active_centers:
            break
        previous_centers = {
            model: fits[model].centers
            for model in active_centers
            if model in fits and fits[model].sizes.all()
        }
        for model, (fit, num_reassigned, farthest_point) in _run_lloyd_iteration(
            scan, columns, active_centers, previous_centers
        ).items():
            del active_centers[model]
            if (
                model in previous_centers
                and num_reassigned <= settings.settled_share * fit.sizes.sum()
            ):
                continue
            fits[model] = fit
            if not fit.sizes.all() and fit.wcss > 0:
                active_centers[model] = fit.centers.copy()
                active_centers[model][fit.sizes.argmin()] = farthest_point
            elif fit.within_ss.sum() < fit.wcss * (1 - 1e-14):
                active_centers[model] = fit.means
    return dict(sorted(fits.items()))


def _run_lloyd_iteration(
    scan: GroupScan,
    columns: tuple[str, ...],
    models: Mapping[Model, np.ndarray],
    previous_centers: Mapping[Model, np.ndarray],
) -> dict[Model, tuple[KMeansFit, int, list[float]]]:
    """Return each model's fit, count of points reassigned since ``previous_centers``, and point farthest from its centroid.

    Each task emits one row of partial sums per model and cluster, regardless of how many points it processes.
    """
    metric_columns = [
        "size",
        "cost",
        "moved",
        *(f"pull_{axis}" for axis in range(len(columns))),
    ]
    models_by_group = {
        group: list(group_models)
        for group, group_models in groupby(sorted(models), key=itemgetter(0))
    }
    groups = list(models_by_group)
    unpack = scan.unpack

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        farthest = dict.fromkeys(models, [0.0])
        for batch in batches:
            for group, group_points in unpack(batch, groups):
                for model in models_by_group[group] if len(group_points) else ():
                    centers = models[model]
                    labels, costs = nearest(group_points, centers)
                    reassigned = labels != (
                        nearest(group_points, previous_centers[model])[0]
                        if model in previous_centers
                        else labels
                    )
                    residuals = (
                        group_points[:, axis] - centers[:, axis].take(labels)
                        for axis in range(len(columns))
                    )
                    sums = sum_by_label(
                        labels, len(centers), [None, costs, reassigned, *residuals]
                    )
                    totals[model] = totals.get(model, 0) + sums
                    farthest[model] = max(
                        farthest[model], [costs.max(), *group_points[costs.argmax()]]
                    )
        if totals:
            rows = (
                (*model, label, farthest[model], *row)
                for model, sums in totals.items()
                for label, row in enumerate(sums)
            )
            field_names = ["group", "k", "cluster", "worst", *metric_columns]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(field_names, row, strict=True)) for row in rows]
            )

    schema = "group long, k long, cluster long, worst array<double>, " + ", ".join(
        f"{name} double" for name in metric_columns
    )
    sums = (
        scan.rows(groups)
        .mapInArrow(compute_partial_sums, schema)
        .groupBy("group", "k", "cluster")
        .agg(
            F.max("worst").alias("worst"),
            F.array(*map(F.sum, metric_columns)).alias("sums"),
        )
    )
    results = {}
    for model, rows in groupby(sorted(sums.collect()), key=itemgetter(0, 1)):
        clusters, centers = list(rows), models[model]
        sizes, costs, reassigned, *residuals = np.array(
            [cluster.sums for cluster in clusters]
        ).T
        fit = KMeansFit(
            columns,
            centers,
            sizes.astype(np.int64),
            centers + (residuals / np.maximum(sizes, 1)).T,
            costs,
        )
        results[model] = fit, int(reassigned.sum()), clusters[0].worst[1:]
    return results


def predict_clusters(fits: Sequence[KMeansFit]) -> Column:
    """Return an array column with a row's 1-based cluster label under each fit.

    Uses a UDF because a SQL expression over this many centroids would be too large to compile.
    """
    return predict_clusters_by_group(F.lit(0), {0: fits})


def predict_clusters_by_group(
    group: Column, fits: Mapping[int, Sequence[KMeansFit]]
) -> Column:
    """Like ``predict_clusters``, using the fits of the row's group. All groups must have the same number of fits."""
    centers_by_group = {
        group_id: [fit.centers for fit in group_fits]
        for group_id, group_fits in fits.items()
    }
    first_group_fits = next(iter(fits.values()))
    num_fits = len(first_group_fits)

    def predict_batch(groups: pa.Array, *columns: pa.Array) -> pa.Array:
        points = to_matrix(columns)
        groups = groups.to_numpy()
        labels = np.empty((len(points), num_fits), np.int32)
        for group_id in np.unique(groups):
            group_points = select_rows(points, groups == group_id)
            labels[groups == group_id] = np.column_stack(
                [
                    nearest(group_points, centers)[0] + 1
                    for centers in centers_by_group[group_id]
                ]
            )
        return pa.FixedSizeListArray.from_arrays(labels.ravel(), num_fits).cast(
            pa.list_(pa.int32())
        )

    return F.arrow_udf(predict_batch, "array<int>")(group, *first_group_fits[0].columns)


def build_cluster_summary(
    spark: SparkSession, fits: Iterable[KMeansFit], columns: Sequence[str]
) -> DataFrame:
    """Return cluster_size, the mean as center_<column>, and within_ss about that mean for each k and raw_cluster."""
    rows = [
        (
            fit.k,
            label + 1,
            int(fit.sizes[label]),
            *fit.means[label].tolist(),
            float(fit.within_ss[label]),
        )
        for fit in fits
        for label in range(fit.k)
    ]
    schema = f"k int, raw_cluster int, cluster_size bigint, {_center_ddl(columns)}, within_ss double"
    return create_small_table(spark, rows, schema)


def build_elbow_curve(
    spark: SparkSession, fits: Iterable[KMeansFit], columns: Sequence[str]
) -> DataFrame:
    """Return the centroid, cluster_size and the fit's total wcss about its centroids for each k and raw_cluster."""
    rows = [
        (
            fit.k,
            label + 1,
            *fit.centers[label].tolist(),
            int(fit.sizes[label]),
            fit.wcss,
        )
        for fit in fits
        for label in range(fit.k)
    ]
    return create_small_table(
        spark,
        rows,
        f"k int, raw_cluster int, {_center_ddl(columns)}, cluster_size bigint, wcss double",
    )


def _center_ddl(columns: Sequence[str]) -> str:
    return ", ".join(f"center_{name} double" for name in columns)
