"""Clustering diagnostics for a score table, shared by the model stage and the clustering report."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from patronmap.config import DEFAULTS, ClusterSettings
from patronmap.operators.agreement import compute_adjusted_rand
from patronmap.operators.cells import CellSummary, summarise_points
from patronmap.operators.gap import gap_statistic, compute_reference_dispersion
from patronmap.operators.hierarchy import (
    Dendrogram,
    build_ward_tree,
    assign_hierarchical_clusters,
)
from patronmap.operators.kmeans import (
    KMeansFit,
    build_cluster_summary,
    predict_clusters,
    build_elbow_curve,
    require_distinct_points,
    sweep_kmeans,
)
from patronmap.operators.pca import score_columns
from patronmap.operators.segmentation import ROBUST_ARI_THRESHOLD, with_scaled_cluster
from patronmap.operators.silhouette import (
    compute_separation_metrics,
    build_silhouette_curve,
)
from patronmap.session import cached, materialize, run_concurrently
from patronmap.small_tables import create_small_table
from patronmap.sources.schemas import CUSTOMER_KEY


@dataclass(frozen=True)
class ClusterStudy:
    """K-means fits for each candidate k, the Ward dendrogram, and metrics comparing them.

    ``labelled`` is the score table with kmeans_cluster, ward_cluster and scaled_cluster columns. ``separations`` has
    one row per entry in ``fits``, in the same order, followed by one row for the Ward clustering.
    """

    settings: ClusterSettings
    cells: CellSummary
    fits: dict[int, KMeansFit]
    ward: Dendrogram
    labelled: DataFrame
    separations: list[Row]
    uniform: DataFrame
    rand_against_ward: float | None
    rand_against_scaled: float | None

    @property
    def kmeans_silhouette(self) -> float:
        return self.separations[list(self.fits).index(self.settings.k)].mean_silhouette

    @property
    def ward_silhouette(self) -> float:
        return self.separations[-1].mean_silhouette

    def tables(self) -> dict[str, DataFrame]:
        """Build the k-selection curves, cluster summaries for the chosen k and k=2, and the method agreement table."""
        spark = self.labelled.sparkSession
        columns = self.cells.columns
        k = self.settings.k
        metric_rows = [
            (row.k, row.mean_silhouette, row.dispersion)
            for row in self.separations[:-1]
        ]
        separations = create_small_table(
            spark, metric_rows, "k int, mean_silhouette double, dispersion double"
        )
        elbow = build_elbow_curve(
            spark, [fit for fit in self.fits.values() if fit.k > 1], columns
        )
        clusters = build_cluster_summary(
            spark, [self.fits[n_clusters] for n_clusters in sorted({2, k})], columns
        )
        ari_rows = [
            ("ward", self.rand_against_ward),
            ("scaled_scores", self.rand_against_scaled),
        ]
        agreement = create_small_table(
            spark, ari_rows, "compared_with string, adjusted_rand double"
        )
        return {
            "elbow": elbow,
            "silhouette": build_silhouette_curve(elbow, separations),
            "gap": gap_statistic(separations, self.uniform),
            "kmeans_clusters": clusters.join(separations.drop("dispersion"), "k"),
            "agreement": agreement.withColumn(
                "robust", F.col("adjusted_rand") > ROBUST_ARI_THRESHOLD
            ),
        }


def run_cluster_study(
    scores: DataFrame, settings: ClusterSettings = DEFAULTS.clustering
) -> ClusterStudy:
    """Fit and evaluate each clustering once from a shared cell summary, running independent steps concurrently."""
    with cached(scores.select(CUSTOMER_KEY, *score_columns(scores))) as points:
        return _build_cluster_study(points, settings)


def _build_cluster_study(scores: DataFrame, settings: ClusterSettings) -> ClusterStudy:
    spark = scores.sparkSession
    columns = score_columns(scores)
    k = settings.k
    cells = summarise_points(scores, columns, settings.max_cells)
    require_distinct_points(cells, k)
    k_values = settings.tried_ks
    non_constant_cols = list(
        compress(columns, cells.highs.max(axis=0) > cells.lows.min(axis=0))
    )
    fits, ward_tree, with_scaled, reference_dispersion = run_concurrently(
        spark,
        lambda: sweep_kmeans(scores, cells, k_values, settings),
        lambda: build_ward_tree(cells),
        lambda: with_scaled_cluster(scores, non_constant_cols, settings),
        lambda: materialize(
            compute_reference_dispersion(scores, cells, k_values, settings)
        ),
    )
    with_ward = assign_hierarchical_clusters(with_scaled, k, ward_cluster=ward_tree)
    labelled = materialize(with_ward.withColumn("kmeans_cluster", fits[k].cluster))
    cluster_labels = F.array_append(
        predict_clusters(list(fits.values())), F.col("ward_cluster")
    )
    separations, ward_ari, scaled_ari = run_concurrently(
        spark,
        lambda: sorted(
            compute_separation_metrics(
                labelled, cells, cluster_labels, len(fits) + 1
            ).collect()
        ),
        lambda: compute_adjusted_rand(labelled, "kmeans_cluster", "ward_cluster"),
        lambda: compute_adjusted_rand(labelled, "kmeans_cluster", "scaled_cluster"),
    )
    return ClusterStudy(
        settings,
        cells,
        fits,
        ward_tree,
        labelled,
        separations,
        reference_dispersion,
        ward_ari,
        scaled_ari,
    )
