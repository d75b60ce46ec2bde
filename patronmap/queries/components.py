"""PCA queries over the customer features: standardisation, loadings, scores and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmap.config import MODEL_FEATURES
from patronmap.operators import pca
from patronmap.operators.moments import build_modelling_matrix
from patronmap.operators.validation import (
    raise_on_violations,
    validate_join_cardinality,
)
from patronmap.plans.fit import fit_components, write_scores
from patronmap.queries.distributions import unpivot_sql
from patronmap.sources.schemas import FEATURES, CUSTOMER_KEY, SCORES, SEGMENTS
from patronmap.sources.store import TableStore, read_table

STANDARDISED_FEATURES_SQL = f"""
SELECT *, (value - avg(value) OVER own) / nullif(stddev_samp(value) OVER own, 0) AS z
FROM ({unpivot_sql("stored_features", MODEL_FEATURES)}) WINDOW own AS (PARTITION BY feature)
"""


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's model features and their z-scores in long format."""
    return build_modelling_matrix(read_table(spark, data_dir, FEATURES), MODEL_FEATURES)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings of the model features on each principal component."""
    return pca.build_loadings_table(
        spark, pca.fit_pca(read_table(spark, data_dir, FEATURES))
    )


def pca_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit PCA, write the components and scores, and return one row per customer and retained component."""
    features = read_table(spark, data_dir, FEATURES)
    model = fit_components(features)
    scores = write_scores(
        features, model, TableStore.at(spark, output_dir, "components")
    )
    exploded = scores.select(
        CUSTOMER_KEY,
        F.posexplode(F.array(*model.score_columns)).alias("place", "score"),
    )
    return exploded.select(
        CUSTOMER_KEY, (F.col("place") + 1).alias("component"), "score"
    )


def biplot_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's biplot vector on the first two components, scaled to the spread of the customer scores."""
    features = read_table(spark, data_dir, FEATURES)
    model = pca.fit_pca(features)
    return pca.compute_biplot_vectors(pca.compute_pca_scores(features, model), model)


COMPONENT_OUTLIERS_SQL = """
SELECT customer_id, (row_number() OVER (ORDER BY pc1 DESC, customer_id))::INT AS outlier_rank, pc1, pc2,
    gross_monetary, net_monetary, frequency, recency, country
FROM stored_scores LEFT JOIN stored_features USING (customer_id) QUALIFY outlier_rank <= 10
"""


def component_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by PC1 score, with their spend, frequency, recency and country."""
    outliers = pca.get_component_outliers(
        read_table(spark, data_dir, SCORES), read_table(spark, data_dir, FEATURES)
    )
    return outliers.select(
        CUSTOMER_KEY, "outlier_rank", "pc1", "pc2", *pca.SPEND_COLUMNS
    )


ENRICHED_SCORES_SQL = """
SELECT customer_id, pc1, pc2, pc3, gross_monetary, net_monetary, frequency, recency, country, return_rate,
    return_value_rate, single_purchase, segment,
    CASE WHEN net_monetary IS NOT NULL THEN log10(1 + greatest(net_monetary, 1)) END AS spend_scale
FROM stored_scores LEFT JOIN stored_features USING (customer_id) LEFT JOIN stored_segments USING (customer_id)
"""


def enrich_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join spend, recency, returns and segment onto each customer's scores. Raise if the joins change the cardinality."""
    scores, features, segments = (
        read_table(spark, data_dir, table) for table in (SCORES, FEATURES, SEGMENTS)
    )
    enriched = pca.enrich_scores(scores, features, segments)
    raise_on_violations(
        validate_join_cardinality(enriched, scores),
        "The enriched score table",
        allow_empty=True,
    )
    return enriched
