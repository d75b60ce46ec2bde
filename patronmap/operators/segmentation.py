"""Customer segmentation from features, and sensitivity analyses of the modelling choices."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.config import DEFAULTS, ClusterSettings, Settings
from patronmap.model import PcaModel
from patronmap.operators.agreement import with_adjusted_rand
from patronmap.operators.cells import summarise_points
from patronmap.operators.hierarchy import (
    build_ward_tree,
    assign_hierarchical_clusters,
    build_linkage_trees,
)
from patronmap.operators.kmeans import KMeansFit, fit_kmeans
from patronmap.operators.labelling import get_segment_letters, map_cluster_to_segment
from patronmap.operators.linkage import LinkageTree
from patronmap.operators.moments import standardize
from patronmap.operators.pca import fit_pca, with_scores
from patronmap.operators.quantiles import compute_exact_quantile
from patronmap.session import materialize, run_concurrently
from patronmap.sources.schemas import CUSTOMER_KEY

# Two clusterings are considered the same segmentation when their adjusted Rand index exceeds this threshold.
ROBUST_ARI_THRESHOLD = 0.7


@dataclass(frozen=True)
class Segmenter:
    """A fitted PCA model, the k-means fit on its scores, and the segment letter for each cluster."""

    pca: PcaModel
    kmeans: KMeansFit
    letters: tuple[str, ...]

    def with_segment(self, features: DataFrame, name: str = "segment") -> DataFrame:
        """Add the segment of the nearest centroid. Also works for customers outside the training data."""
        segment = map_cluster_to_segment(self.kmeans.cluster, self.letters).alias(name)
        return with_scores(features, self.pca).select(*features.columns, segment)


def fit_segmenter(features: DataFrame, settings: Settings = DEFAULTS) -> Segmenter:
    """Fit the segmentation without diagnostics. K-means uses unscaled scores, so high-variance components dominate."""
    pca = fit_pca(features, settings.features.model_columns, settings.pca)
    scores = materialize(
        with_scores(features, pca).select(
            CUSTOMER_KEY, "net_monetary", *pca.score_columns
        )
    )
    kmeans = fit_kmeans(scores, pca.score_columns, settings.clustering)
    return Segmenter(
        pca,
        kmeans,
        get_segment_letters(scores.withColumn("raw_cluster", kmeans.cluster), kmeans.k),
    )


def with_scaled_cluster(
    scores: DataFrame,
    columns: Sequence[str],
    settings: ClusterSettings = DEFAULTS.clustering,
) -> DataFrame:
    """Add scaled_cluster by running k-means on standardised scores, which weights all components equally."""
    scaled_cols = {f"scaled_{name}": F.col(name) for name in columns}
    scaled = standardize(scores.withColumns(scaled_cols), list(scaled_cols))
    return scaled.select(
        *scores.columns,
        fit_kmeans(scaled, list(scaled_cols), settings).cluster.alias("scaled_cluster"),
    )


def compute_scale_sensitivity(
    scores: DataFrame,
    columns: Sequence[str],
    settings: ClusterSettings = DEFAULTS.clustering,
) -> DataFrame:
    """Return each customer's cluster on raw and standardised scores, and whether the two clusterings agree."""
    raw_fit, scaled = run_concurrently(
        scores.sparkSession,
        lambda: fit_kmeans(scores, columns, settings),
        lambda: with_scaled_cluster(scores, columns, settings),
    )
    assignments = scaled.select(
        CUSTOMER_KEY, raw_fit.cluster.alias("raw_cluster"), "scaled_cluster"
    )
    comparison = with_adjusted_rand(assignments, "raw_cluster", "scaled_cluster")
    return comparison.withColumn(
        "robust",
        F.coalesce(F.col("adjusted_rand") > ROBUST_ARI_THRESHOLD, F.lit(False)),
    )


def compute_linkage_sensitivity(
    scores: DataFrame,
    columns: Sequence[str],
    settings: ClusterSettings = DEFAULTS.clustering,
) -> DataFrame:
    """Return raw_cluster, its cluster_size and ward_cluster for each customer under complete and average linkage.

    adjusted_rand measures the agreement between each linkage's clusters and the Ward clusters.
    """

    def assign_ward_clusters() -> DataFrame:
        tree = build_ward_tree(summarise_points(scores, columns, settings.max_cells))
        return assign_hierarchical_clusters(scores, settings.k, ward_cluster=tree)

    def compare_to_ward(tree: LinkageTree) -> DataFrame:
        clustered = tree.with_cluster(ward_df, settings.k, "raw_cluster")
        labelled = materialize(
            clustered.select(CUSTOMER_KEY, "raw_cluster", "ward_cluster")
        )
        sizes = F.lit(
            [
                size
                for _, size in sorted(labelled.groupBy("raw_cluster").count().collect())
            ]
        )
        return with_adjusted_rand(labelled, "raw_cluster", "ward_cluster").select(
            F.lit(tree.linkage).alias("linkage"),
            CUSTOMER_KEY,
            "raw_cluster",
            F.get(sizes, F.col("raw_cluster") - 1).cast("bigint").alias("cluster_size"),
            "ward_cluster",
            "adjusted_rand",
        )

    ward_df, trees = run_concurrently(
        scores.sparkSession,
        assign_ward_clusters,
        lambda: build_linkage_trees(scores, columns),
    )
    return reduce(
        DataFrame.union,
        run_concurrently(
            scores.sparkSession, *(partial(compare_to_ward, tree) for tree in trees)
        ),
    )


def _with_label_changes(
    labelled: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    return with_adjusted_rand(
        labelled.withColumn("moved", F.col(first_col) != F.col(second_col)),
        first_col,
        second_col,
    )


def compute_gross_spend_sensitivity(
    features: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each customer's segment when fitted on net versus gross spend, in case cancellations are unreliable."""

    def fit_with_source(source: str) -> Segmenter:
        return fit_segmenter(
            features,
            replace(
                settings, features=replace(settings.features, monetary_source=source)
            ),
        )

    net_model, gross_model = run_concurrently(
        features.sparkSession,
        lambda: fit_with_source("net"),
        lambda: fit_with_source("gross"),
    )
    assignments = gross_model.with_segment(
        net_model.with_segment(features, "net_segment"), "gross_segment"
    )
    return _with_label_changes(
        assignments.select(CUSTOMER_KEY, "net_segment", "gross_segment"),
        "net_segment",
        "gross_segment",
    )


def compute_top_spender_sensitivity(
    features: DataFrame, settings: Settings = DEFAULTS, quantile: float = 0.99
) -> DataFrame:
    """Compare each customer's segment when fitted with and without the customers above a net spend quantile."""

    def segment_with_trimmed_fit() -> DataFrame:
        threshold = F.lit(compute_exact_quantile(features, "net_monetary", quantile))
        flagged = features.withColumn("top_spender", F.col("net_monetary") > threshold)
        return fit_segmenter(
            flagged.filter(~F.col("top_spender")), settings
        ).with_segment(flagged, "trimmed_segment")

    full_model, trimmed_df = run_concurrently(
        features.sparkSession,
        lambda: fit_segmenter(features, settings),
        segment_with_trimmed_fit,
    )
    assignments = full_model.with_segment(trimmed_df, "full_segment").select(
        CUSTOMER_KEY, "top_spender", "full_segment", "trimmed_segment"
    )
    return _with_label_changes(assignments, "full_segment", "trimmed_segment")
