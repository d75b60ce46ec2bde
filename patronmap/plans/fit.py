"""Model stage: build labelled segments, diagnostics, profiles and a saved model from the stored customer features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.config import DEFAULTS, Settings
from patronmap.model import PcaModel, SegmentationModel, Vector
from patronmap.operators.features import latest_snapshot
from patronmap.operators.labelling import (
    attach_personas,
    build_cluster_assignments,
    label_customers,
    get_segment_letters,
)
from patronmap.operators.pca import fit_pca, build_loadings_table, compute_pca_scores
from patronmap.operators.profiles import build_feature_profile, segment_headline
from patronmap.operators.stability import bootstrap_kmeans, bootstrap_ward
from patronmap.operators.validation import (
    raise_on_violations,
    validate_clusters,
    validate_customer_features,
    validate_score_coverage,
)
from patronmap.plans.study import ClusterStudy, run_cluster_study
from patronmap.session import materialize, run_concurrently
from patronmap.sources.model_store import save_models
from patronmap.sources.schemas import FEATURES, CUSTOMER_KEY, SCORES, SEGMENTS
from patronmap.sources.store import TableStore

COMPONENT_MODEL = "component_model"
LABELLED_CUSTOMERS = "labelled_customers"
UNLABELLED_CUSTOMERS = "unlabelled_customers"
LABEL_COVERAGE = "label_coverage"
HEADLINE = "segment_headline"
FEATURE_PROFILE = "feature_profile"


class FittedSegmentation(NamedTuple):
    """Outputs of the model stage. The DataFrames read from the stored tables."""

    model: SegmentationModel
    segments: DataFrame
    labelled: DataFrame
    headline: DataFrame
    study: ClusterStudy


def fit_components(features: DataFrame, settings: Settings = DEFAULTS) -> PcaModel:
    """Validate the feature table and fit PCA on it. Validation errors take precedence over fitting errors."""
    feature_cols = settings.features.model_columns
    _, pca = run_concurrently(
        features.sparkSession,
        lambda: raise_on_violations(
            validate_customer_features(features, feature_cols), "The feature table"
        ),
        lambda: fit_pca(features, feature_cols, settings.pca),
    )
    return pca


def write_scores(features: DataFrame, pca: PcaModel, output: TableStore) -> DataFrame:
    """Compute and validate the PCA scores of every customer, and write them along with the component loadings."""
    scores = compute_pca_scores(features, pca)
    raise_on_violations(
        validate_score_coverage(features, scores, pca.n_components), "The score table"
    )
    loadings = build_loadings_table(output.spark, pca).withColumn(
        "kept", F.col("component") <= pca.n_components
    )
    return output.write_all({SCORES.name: scores, COMPONENT_MODEL: loadings})[
        SCORES.name
    ]


def name_clusters(
    assignments: DataFrame, features: DataFrame, k: int
) -> tuple[str, ...]:
    """Return the segment letter of each raw_cluster, ranked by the median net spend of its members."""
    spend = assignments.join(features, CUSTOMER_KEY).select(
        "raw_cluster", "net_monetary"
    )
    return get_segment_letters(materialize(spend), k)


def write_segments(
    assignments: DataFrame,
    segment_letters: Sequence[str],
    label_source: str,
    output: TableStore,
) -> DataFrame:
    """Build the cluster table and write it only if it passes validation."""
    segments = build_cluster_assignments(assignments, segment_letters, label_source)
    raise_on_violations(
        validate_clusters(segments, len(segment_letters)), "The cluster table"
    )
    return output.write(SEGMENTS.name, segments)


def write_labelled_customers(
    features: DataFrame,
    segments: DataFrame,
    personas: Mapping[str, str],
    output: TableStore,
) -> DataFrame:
    """Write the features with segment and persona, the unlabelled customers, and the label coverage counts."""

    def write_labelled_and_coverage() -> DataFrame:
        labelled = output.write(
            LABELLED_CUSTOMERS,
            attach_personas(label_customers(features, segments), personas),
        )
        counts = features.agg(F.count("*").alias("feature_rows"))
        counts = counts.withColumn(
            "labelled_rows", labelled.select(F.count("*")).scalar()
        )
        output.write(
            LABEL_COVERAGE,
            counts.withColumn(
                "complete", F.col("feature_rows") == F.col("labelled_rows")
            ),
        )
        return labelled

    unlabelled = features.select(CUSTOMER_KEY).join(segments, CUSTOMER_KEY, "left_anti")
    return run_concurrently(
        output.spark,
        write_labelled_and_coverage,
        lambda: output.write(UNLABELLED_CUSTOMERS, unlabelled),
    )[0]


def fit_segmentation(
    inputs: TableStore, output: TableStore, settings: Settings = DEFAULTS
) -> FittedSegmentation:
    """Run the model stage. The model is saved last, so the tables of a saved model always exist.

    If the label source is 'hclust', the segments are the Ward clusters, and new customers are scored against
    their centroids.
    """
    clustering = settings.clustering
    features = inputs.read(FEATURES)
    pca = fit_components(features, settings)
    study = run_cluster_study(write_scores(features, pca, output), clustering)
    if clustering.label_source == "kmeans":
        cluster_column, centers = "kmeans_cluster", study.fits[clustering.k].centers
    else:
        cluster_column, centers = "ward_cluster", study.ward.cluster_means(clustering.k)

    def write_segment_outputs() -> (
        tuple[tuple[str, ...], DataFrame, DataFrame, DataFrame]
    ):
        assignments = study.labelled.select(
            CUSTOMER_KEY, F.col(cluster_column).alias("raw_cluster")
        )
        segment_letters = name_clusters(assignments, features, clustering.k)
        segments = write_segments(
            assignments, segment_letters, clustering.label_source, output
        )
        labelled = write_labelled_customers(
            features, segments, settings.personas, output
        )
        profile_builders = {
            HEADLINE: lambda: segment_headline(labelled),
            FEATURE_PROFILE: lambda: build_feature_profile(labelled),
        }
        return (
            segment_letters,
            segments,
            labelled,
            output.write_all(profile_builders)[HEADLINE],
        )

    preprocessing_stats = features.select(
        F.max("avg_unit_price_winsor"), latest_snapshot()
    )
    (
        (segment_letters, segments, labelled, headline),
        diagnostics,
        (winsor_cap, snapshot),
    ) = run_concurrently(
        output.spark,
        write_segment_outputs,
        lambda: _write_diagnostics(study, output.folder("diagnostics")),
        preprocessing_stats.first,
    )
    model = SegmentationModel(
        version=settings.model_version,
        created_at=datetime.now(UTC).replace(tzinfo=None),
        training_rows=study.cells.points,
        pca=pca,
        centers=tuple(map(tuple, centers.tolist())),
        labels=segment_letters,
        personas=settings.personas,
        monetary_source=settings.features.monetary_source,
        winsor_cap=winsor_cap,
        snapshot=snapshot,
        cluster_source=clustering.label_source,
        diagnostics=diagnostics,
        winsor_quantile=settings.features.winsor_quantile,
    )
    save_models(output, model)
    return FittedSegmentation(model, segments, labelled, headline, study)


def _write_diagnostics(study: ClusterStudy, output: TableStore) -> dict[str, Vector]:
    """Write the diagnostic tables and return the metrics to save with the model."""
    points, settings = study.labelled, study.settings
    tables = output.write_all(
        {
            "kmeans_stability": lambda: bootstrap_kmeans(
                points, study.cells, "kmeans_cluster", settings
            ),
            "ward_stability": lambda: bootstrap_ward(points, study.ward, settings),
            **study.tables(),
        }
    )

    def collect_jaccard_by_cluster(table_name: str) -> Vector:
        return tuple(row.mean_jaccard for row in sorted(tables[table_name].collect()))

    return {
        "kmeans_sizes": tuple(map(float, study.fits[settings.k].sizes)),
        "kmeans_within_ss": tuple(study.fits[settings.k].within_ss.tolist()),
        "kmeans_silhouette": (study.kmeans_silhouette,),
        "kmeans_jaccard": collect_jaccard_by_cluster("kmeans_stability"),
        "ward_jaccard": collect_jaccard_by_cluster("ward_stability"),
        "rand_against_ward": (study.rand_against_ward,),
        "rand_against_scaled": (study.rand_against_scaled,),
    }
