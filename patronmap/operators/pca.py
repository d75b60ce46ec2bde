"""Principal component analysis (PCA) of the customer features, and its reporting tables.

Spark aggregates the feature cross products, and only the resulting small square matrix is decomposed on the driver.
Projection uses plain column expressions. MLlib's PCA is not used because its projection does not centre the data.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmap.config import DEFAULTS, MODEL_FEATURES, PcaSettings
from patronmap.functions.formatting import feature_label
from patronmap.functions.vectors import project_columns
from patronmap.model import PcaModel
from patronmap.operators.moments import compute_column_moments, compute_scatter_matrix
from patronmap.operators.ranking import get_top_rows
from patronmap.small_tables import create_small_table
from patronmap.sources.schemas import CUSTOMER_KEY, require_columns

# Business metrics reported alongside the component scores.
SPEND_COLUMNS = ("gross_monetary", "net_monetary", "frequency", "recency", "country")
RETURN_COLUMNS = ("return_rate", "return_value_rate", "single_purchase")

# Maximum extent of a biplot arrow, as a fraction of the largest absolute score on each axis.
BIPLOT_ARROW_SCALE = 0.7


def fit_pca(
    features: DataFrame,
    columns: Sequence[str] = MODEL_FEATURES,
    settings: PcaSettings = DEFAULTS.pca,
) -> PcaModel:
    """Fit all components in descending order of variance, each signed so that its largest loading is positive.

    Raises ``DataError`` on missing values or constant features.
    """
    moments = (
        compute_column_moments(features, columns).require_complete().require_varying()
    )
    center = moments.mean if settings.center else (0.0,) * len(columns)
    covariance = compute_scatter_matrix(features, columns, center) / (moments.rows - 1)
    scale = np.sqrt(np.diag(covariance)) if settings.scale else np.ones(len(columns))
    variances, rotation = np.linalg.eigh(covariance / np.outer(scale, scale))
    variances = variances[::-1].clip(min=0)
    rotation = rotation[:, ::-1]
    # Round so that loadings differing only by floating-point error tie; the first feature then determines the sign.
    max_loading_indices = np.abs(rotation).round(12).argmax(axis=0)
    rotation = rotation * np.sign(rotation[max_loading_indices, range(len(columns))])
    n_below_target = int(
        (
            variances.cumsum()
            < settings.variance_target * variances.sum() * (1 - 1e-12)
        ).sum()
    )
    return PcaModel(
        feature_cols=tuple(columns),
        center=center,
        scale=tuple(scale.tolist()),
        sdev=tuple(np.sqrt(variances).tolist()),
        rotation=tuple(map(tuple, rotation.tolist())),
        n_components=min(
            max(n_below_target + 1, settings.min_components), len(columns)
        ),
    )


def component_score(pca: PcaModel, component: int) -> Column:
    """Return the score expression for one component (1-based). Features are matched by name."""
    return project_columns(
        pca.feature_cols,
        pca.center,
        pca.scale,
        [row[component - 1] for row in pca.rotation],
    )


def with_scores(features: DataFrame, pca: PcaModel) -> DataFrame:
    """Add a score column (pc1, pc2, ...) for each retained component."""
    require_columns(features, pca.feature_cols, "the feature table")
    return features.withColumns(
        {
            name: component_score(pca, i)
            for i, name in enumerate(pca.score_columns, start=1)
        }
    )


def compute_pca_scores(features: DataFrame, pca: PcaModel) -> DataFrame:
    """Return the score table, with one row per customer and one column per retained component."""
    return with_scores(features, pca).select(CUSTOMER_KEY, *pca.score_columns)


def score_columns(scores: DataFrame) -> list[str]:
    """Return the score column names of a score table, sorted by component number."""
    return sorted(
        (name for name in scores.columns if re.fullmatch(r"pc\d+", name)),
        key=lambda name: int(name[2:]),
    )


def build_loadings_table(spark: SparkSession, pca: PcaModel) -> DataFrame:
    """Return each feature's loading on each component, with the scaling parameters needed to project new data."""
    rows = [
        (feature, component, loading, center, scale, sdev)
        for feature, center, scale, loadings in zip(
            pca.feature_cols, pca.center, pca.scale, pca.rotation, strict=True
        )
        for component, (loading, sdev) in enumerate(
            zip(loadings, pca.sdev, strict=False), start=1
        )
    ]
    ddl = "feature string, component int, loading double, feature_mean double, feature_sd double, component_sd double"
    return create_small_table(spark, rows, ddl)


def build_variance_table(spark: SparkSession, pca: PcaModel) -> DataFrame:
    """Return each component's eigenvalue, variance share, cumulative share, Kaiser criterion and retention flag."""
    eigenvalues = [sdev * sdev for sdev in pca.sdev]
    total = sum(eigenvalues)
    rows = [
        (
            i,
            value,
            value / total,
            sum(eigenvalues[:i]) / total,
            value > 1,
            i <= pca.n_components,
        )
        for i, value in enumerate(eigenvalues, start=1)
    ]
    ddl = "component int, eigenvalue double, variance_share double, cumulative_share double"
    return create_small_table(spark, rows, f"{ddl}, keep_kaiser boolean, kept boolean")


def compute_biplot_vectors(scores: DataFrame, pca: PcaModel) -> DataFrame:
    """Return the loadings of the first two components, scaled by a common factor to fit the range of the scores."""
    require_columns(scores, ["pc1", "pc2"], "the score table")
    axis_scales = [
        F.max(F.abs(f"pc{axis + 1}")) / max(abs(row[axis]) for row in pca.rotation)
        for axis in (0, 1)
    ]

    def scale_loading(axis: int) -> Column:
        loading = F.get(F.lit([row[axis] for row in pca.rotation]), "place")
        return (loading * F.col("arrow_scale")).alias(f"pc{axis + 1}")

    return (
        scores.agg((BIPLOT_ARROW_SCALE * F.least(*axis_scales)).alias("arrow_scale"))
        .select(
            "arrow_scale",
            F.posexplode(F.lit(list(pca.feature_cols))).alias("place", "feature"),
        )
        .select(
            "feature",
            feature_label(F.col("feature")).alias("display_name"),
            scale_loading(0),
            scale_loading(1),
            "arrow_scale",
        )
    )


def with_spend_scale(customers: DataFrame) -> DataFrame:
    """Add spend_scale, a logarithmic colour scale of net spend clipped to a minimum of one pound."""
    spend = F.col("net_monetary")
    return customers.withColumn(
        "spend_scale", F.log10(1 + F.when(spend < 1, 1.0).otherwise(spend))
    )


def enrich_scores(
    scores: DataFrame, features: DataFrame, segments: DataFrame | None = None
) -> DataFrame:
    """Enrich each customer's scores with business metrics, the segment if given, and a logarithmic spend scale."""
    enriched = scores.join(
        features.select(CUSTOMER_KEY, *SPEND_COLUMNS, *RETURN_COLUMNS),
        CUSTOMER_KEY,
        "left",
    )
    if segments is not None:
        enriched = enriched.join(
            segments.select(CUSTOMER_KEY, "segment"), CUSTOMER_KEY, "left"
        )
    return with_spend_scale(enriched)


def get_component_outliers(
    scores: DataFrame, features: DataFrame, component: str = "pc1", n: int = 10
) -> DataFrame:
    """Return the top ``n`` customers by component score, with their outlier_rank and business metrics."""
    output_cols = dict.fromkeys([CUSTOMER_KEY, "pc1", "pc2", component])
    top_df = get_top_rows(
        scores.select(*output_cols),
        [F.desc(component), F.asc(CUSTOMER_KEY)],
        n,
        "outlier_rank",
    )
    # Both broadcasts hold at most n customers, so the feature table is filtered without a shuffle.
    metrics_df = features.select(CUSTOMER_KEY, *SPEND_COLUMNS).join(
        F.broadcast(top_df), CUSTOMER_KEY, "left_semi"
    )
    return top_df.join(F.broadcast(metrics_df), CUSTOMER_KEY, "left")
