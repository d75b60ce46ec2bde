"""Clustering queries over customer PCA scores: model fitting, selection of k, and stability and sensitivity analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmap.config import DEFAULTS
from patronmap.operators import (
    gap,
    hierarchy,
    kmeans,
    segmentation,
    silhouette,
    stability,
)
from patronmap.operators.agreement import compute_adjusted_rand
from patronmap.operators.cells import CellSummary, summarise_points
from patronmap.operators.labelling import label_customers
from patronmap.operators.mixture import fit_mixture
from patronmap.operators.pca import score_columns
from patronmap.operators.validation import raise_on_violations, validate_pc_scores
from patronmap.plans.fit import name_clusters, write_segments
from patronmap.session import materialize, run_concurrently
from patronmap.sources.schemas import FEATURES, CUSTOMER_KEY, SCORES, SEGMENTS
from patronmap.sources.store import TableStore, read_table

SETTINGS = DEFAULTS.clustering
KMEANS_MODEL = "kmeans_model"
MIXTURE_MEMBERSHIPS = "mixture_memberships"


def _summarise_scores(scores: DataFrame) -> CellSummary:
    return summarise_points(scores, score_columns(scores), SETTINGS.max_cells)


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_customers(
        read_table(spark, data_dir, SCORES), read_table(spark, data_dir, SEGMENTS)
    )


def _compute_separations(
    scores: DataFrame, cells: CellSummary, fits: dict[int, kmeans.KMeansFit]
) -> DataFrame:
    return silhouette.compute_separation_metrics(
        scores, cells, kmeans.predict_clusters(list(fits.values())), len(fits)
    )


def fit_kmeans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit k-means for k=2 and k=3, write the k=3 model, and return each customer's cluster under both."""
    scores = read_table(spark, data_dir, SCORES)
    _, cells = run_concurrently(
        spark,
        lambda: raise_on_violations(validate_pc_scores(scores), "The score table"),
        lambda: _summarise_scores(scores),
    )
    kmeans.require_distinct_points(cells, SETTINGS.k)
    fits = kmeans.sweep_kmeans(scores, cells, [2, SETTINGS.k])
    clusters = kmeans.build_cluster_summary(spark, fits.values(), cells.columns)
    TableStore.at(spark, output_dir, "kmeans").write(
        KMEANS_MODEL, clusters.filter(F.col("k") == SETTINGS.k)
    )
    label_structs = (
        F.struct(F.lit(k).alias("k"), CUSTOMER_KEY, fit.cluster.alias("raw_cluster"))
        for k, fit in fits.items()
    )
    assignments = scores.select(F.inline(F.array(*label_structs))).join(
        F.broadcast(clusters), ["k", "raw_cluster"]
    )
    return assignments.select("k", CUSTOMER_KEY, *clusters.drop("k").columns)


def mixture_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a three-component Gaussian mixture, then write and return each customer's membership probabilities.

    The result includes the adjusted Rand index against the stored segments.
    """
    scores = read_table(spark, data_dir, SCORES)
    segments = read_table(spark, data_dir, SEGMENTS)
    raise_on_violations(validate_pc_scores(scores), "The score table")
    columns = score_columns(scores)
    memberships = (
        fit_mixture(scores, columns)
        .with_memberships(scores.select(CUSTOMER_KEY, *columns))
        .drop(*columns)
    )
    with_segments = memberships.join(
        segments.select(CUSTOMER_KEY, "segment"), CUSTOMER_KEY, "left"
    )
    ari = compute_adjusted_rand(
        with_segments.filter(F.isnotnull("segment")), "raw_cluster", "segment"
    )
    output = TableStore.at(spark, output_dir, "mixture")
    return output.write(
        MIXTURE_MEMBERSHIPS,
        with_segments.withColumn("adjusted_rand", F.lit(ari).cast("double")),
    )


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-fit centroids and within-cluster sum of squares for k from 2 to 10."""
    scores = read_table(spark, data_dir, SCORES)
    cells = _summarise_scores(scores)
    fits = kmeans.sweep_kmeans(scores, cells, range(2, SETTINGS.max_k + 1))
    return kmeans.build_elbow_curve(spark, fits.values(), cells.columns)


def silhouette_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-fit centroids and mean silhouette for k from 2 to 10, and the k with the highest silhouette."""
    scores = read_table(spark, data_dir, SCORES)
    cells = _summarise_scores(scores)
    kmeans.require_distinct_points(cells, 2)
    fits = kmeans.sweep_kmeans(scores, cells, range(2, SETTINGS.max_k + 1))
    centers = kmeans.build_elbow_curve(spark, fits.values(), cells.columns)
    return silhouette.build_silhouette_curve(
        centers, _compute_separations(scores, cells, fits)
    )


def silhouette_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's silhouette width for their stored segment."""
    points = _read_labelled_scores(spark, data_dir)
    return silhouette.compute_silhouette_widths(points, score_columns(points))


def gap_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap statistic against a uniform reference for k from 1 to 10, and the recommended k."""
    scores = read_table(spark, data_dir, SCORES)
    cells = _summarise_scores(scores)
    k_values = range(1, SETTINGS.max_k + 1)
    kmeans.require_distinct_points(cells, 2)
    fits, reference_dispersion = run_concurrently(
        spark,
        lambda: kmeans.sweep_kmeans(scores, cells, k_values),
        lambda: materialize(gap.compute_reference_dispersion(scores, cells, k_values)),
    )
    return gap.gap_statistic(
        _compute_separations(scores, cells, fits), reference_dispersion
    )


def ward_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last nine merges of the Ward dendrogram over all customers."""
    return hierarchy.get_last_merges(
        spark,
        hierarchy.build_ward_tree(
            _summarise_scores(read_table(spark, data_dir, SCORES))
        ),
    )


def ward_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cut the Ward dendrogram into three clusters, label them by spend, and write and return the cluster table."""
    scores = read_table(spark, data_dir, SCORES)
    clustered = hierarchy.assign_hierarchical_clusters(
        scores,
        SETTINGS.k,
        raw_cluster=hierarchy.build_ward_tree(_summarise_scores(scores)),
    )
    clustered = materialize(clustered.select(CUSTOMER_KEY, "raw_cluster"))
    segment_labels = name_clusters(
        clustered, read_table(spark, data_dir, FEATURES), SETTINGS.k
    )
    return write_segments(
        clustered, segment_labels, "hclust", TableStore.at(spark, output_dir, "ward")
    )


def complete_average_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's cluster (k=3) under complete and average linkage with their Ward cluster."""
    scores = read_table(spark, data_dir, SCORES)
    return segmentation.compute_linkage_sensitivity(scores, score_columns(scores))


def linkage_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last nine merges for each of the three linkages, to show whether a linkage only isolates outliers."""
    scores = read_table(spark, data_dir, SCORES)
    return hierarchy.get_last_merges_by_linkage(
        scores, hierarchy.build_ward_tree(_summarise_scores(scores))
    )


def bootstrap_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of each stored segment by refitting k-means on 50 bootstrap resamples."""
    points = materialize(_read_labelled_scores(spark, data_dir))
    return stability.bootstrap_kmeans(points, _summarise_scores(points))


def bootstrap_ward(
    spark: SparkSession, data_dir: str, standardise: bool = False
) -> DataFrame:
    """Measure the stability of the three Ward clusters over 50 bootstrap resamples, on raw or standardised scores."""
    scores = read_table(spark, data_dir, SCORES)
    return stability.compute_ward_stability(
        scores, score_columns(scores), standardise=standardise
    )


def scale_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the clusters change when the components are scaled to equal weight."""
    scores = read_table(spark, data_dir, SCORES)
    return segmentation.compute_scale_sensitivity(scores, score_columns(scores))


def gross_spend_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which customers change segment when the model is fitted on gross instead of net spend."""
    return segmentation.compute_gross_spend_sensitivity(
        read_table(spark, data_dir, FEATURES)
    )


def top_spender_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which customers change segment when the model is fitted without the top 1% of spenders."""
    return segmentation.compute_top_spender_sensitivity(
        read_table(spark, data_dir, FEATURES)
    )
