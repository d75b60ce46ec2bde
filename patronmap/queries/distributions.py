"""Distribution, ranking and correlation queries on the stored customer features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmap.config import DEFAULTS, LOGGED_MODEL_FEATURES, MODEL_FEATURES
from patronmap.operators import correlation, distributions
from patronmap.plans.reports import (
    COMPONENT_TAIL_PERCENTS,
    CORRELATION_FEATURES,
    FEATURE_BINS,
    FINE_BINS,
    HISTOGRAM_FEATURES,
    PRICE_TAIL_PERCENTS,
)
from patronmap.session import run_concurrently
from patronmap.sources.schemas import FEATURES, CUSTOMER_KEY, SCORES
from patronmap.sources.store import read_table

PRICE_AND_SPEND = (
    "avg_unit_price",
    "gross_monetary",
    "net_monetary",
    "return_value_abs",
)
SKETCHED_PERCENTS = (25, 50, 75, 90, 95, 99)


def unpivot_sql(
    relation: str, columns: Sequence[str], id_col: str = CUSTOMER_KEY
) -> str:
    """Build SQL that unpivots ``columns`` of ``relation`` into (feature, value) rows, keeping ``id_col``."""
    value_exprs = ", ".join(f"{name}::DOUBLE" for name in columns)
    return f"SELECT {id_col}, unnest({list(columns)}) AS feature, unnest([{value_exprs}]) AS value FROM {relation}"


FEATURE_SUMMARY_SQL = f"""
SELECT feature, count(*) AS n, avg(value) AS mean_value, stddev_samp(value) AS std_dev, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, median(value) AS median_value, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM ({unpivot_sql("stored_features", PRICE_AND_SPEND + MODEL_FEATURES)}) GROUP BY ALL
"""


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of the monetary and model features."""
    return distributions.describe_features(
        read_table(spark, data_dir, FEATURES), PRICE_AND_SPEND + MODEL_FEATURES
    )


TAIL_QUANTILES_SQL = """
SELECT 'pc1' AS feature, unnest([50, 75, 90, 95, 99, 100]) AS pct,
    unnest(quantile_cont(pc1, [0.5, 0.75, 0.9, 0.95, 0.99, 1])) AS value
FROM stored_scores
UNION ALL
SELECT 'avg_unit_price_winsor', unnest([50, 90, 99, 100]),
    unnest(quantile_cont(avg_unit_price_winsor, [0.5, 0.9, 0.99, 1]))
FROM stored_features
"""


def tail_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact upper quantiles of the first principal component and the winsorized unit price."""
    scores = read_table(spark, data_dir, SCORES)
    features = read_table(spark, data_dir, FEATURES)
    pc1_quantiles, price_quantiles = run_concurrently(
        spark,
        lambda: distributions.tail_quantiles(scores, "pc1", COMPONENT_TAIL_PERCENTS),
        lambda: distributions.tail_quantiles(
            features, "avg_unit_price_winsor", PRICE_TAIL_PERCENTS
        ),
    )
    return pc1_quantiles.union(price_quantiles)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles and tail quantiles of price and spend in one scan, with at most 0.01% rank error."""
    features = read_table(spark, data_dir, FEATURES)
    return distributions.approximate_quantiles(
        features, PRICE_AND_SPEND, SKETCHED_PERCENTS
    )


def histogram_sql(values_sql: str, num_bins: int) -> str:
    """Build SQL for an equal-width histogram per feature from the (feature, value) rows of ``values_sql``."""
    return f"""
    WITH points AS ({values_sql}), axes AS (
        SELECT feature, min(value) AS low, (max(value) - min(value)) / {num_bins - 1} AS width FROM points GROUP BY ALL
    ), edges AS (
        SELECT *, low + (bin - 1.5) * width AS lower_edge, low + (bin - 0.5) * width AS upper_edge
        FROM (SELECT *, unnest(generate_series(1, CASE WHEN width > 0 THEN {num_bins} ELSE 1 END))::INT AS bin FROM axes)
    )
    SELECT edges.feature, bin, lower_edge, upper_edge, count(value) AS customers
    FROM edges LEFT JOIN points ON points.feature = edges.feature
        AND (width = 0 OR value > lower_edge + 1e-8 * width AND value <= upper_edge + 1e-8 * width)
    GROUP BY ALL"""


FEATURE_HISTOGRAMS_SQL = f"""
({histogram_sql(unpivot_sql("stored_features", HISTOGRAM_FEATURES), 50)})
UNION ALL ({histogram_sql(unpivot_sql("stored_scores", ["pc1"]), 60)})
"""


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of raw and log-transformed recency, frequency and spend, and the first principal component."""
    histograms = distributions.histogram(
        read_table(spark, data_dir, FEATURES), HISTOGRAM_FEATURES, FEATURE_BINS
    )
    return histograms.union(
        distributions.histogram(read_table(spark, data_dir, SCORES), ["pc1"], FINE_BINS)
    )


_LOG_SPEND_SQL = """
SELECT 'net' AS feature, ln(1 + net_monetary) AS value FROM stored_features WHERE net_monetary > -1
"""
NET_SPEND_HISTOGRAM_SQL = f"""
SELECT bin, exp(lower_edge) - 1 AS lower_edge, exp(upper_edge) - 1 AS upper_edge, customers
FROM ({histogram_sql(_LOG_SPEND_SQL, 60)})
UNION ALL SELECT 0, NULL, NULL, count(*) FROM stored_features WHERE net_monetary <= -1
"""


def net_spend_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a log-scale histogram of net spend. Bin 0 counts customers with spend <= -1, where log1p is undefined."""
    return distributions.log_histogram(
        read_table(spark, data_dir, FEATURES), "net_monetary", FINE_BINS
    )


def feature_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density curves for the five log-transformed model features across all customers."""
    return distributions.feature_densities(
        read_table(spark, data_dir, FEATURES), LOGGED_MODEL_FEATURES
    )


def sample_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of 1,000 customers with their log-transformed features, for pair plots."""
    log_features = read_table(spark, data_dir, FEATURES).select(
        CUSTOMER_KEY, *LOGGED_MODEL_FEATURES
    )
    return distributions.sample_customers(
        log_features, DEFAULTS.reports.sample_size, DEFAULTS.clustering.seed
    )


REVENUE_CONCENTRATION_SQL = """
SELECT customer_id, net_monetary, row_number() OVER by_spend AS spend_rank, spend_rank / count(*) OVER () AS rank_pct,
    sum(net_monetary) OVER by_spend / nullif(round(sum(net_monetary) OVER (), 6), 0) AS cum_rev
FROM stored_features WINDOW by_spend AS (ORDER BY net_monetary DESC, customer_id)
"""


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by net spend and compute the cumulative share of net revenue at each rank."""
    return distributions.revenue_concentration(read_table(spark, data_dir, FEATURES))


RFM_QUINTILES_SQL = """
SELECT customer_id,
    (1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY net_monetary) - 1) // count(*) OVER ())::INT AS m_score,
    concat(r_score, f_score, m_score) AS rfm_cell
FROM stored_features
"""


def rfm_quintile_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer recency, frequency and monetary quintile scores and the combined RFM cell."""
    return distributions.rfm_quintiles(read_table(spark, data_dir, FEATURES))


def correlations_sql(values_sql: str) -> str:
    """Build SQL for the Pearson correlation of each feature pair from the long-format rows of ``values_sql``."""
    return f"""
    WITH points AS ({values_sql})
    SELECT a.feature AS feature_a, b.feature AS feature_b, nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
    FROM points AS a JOIN points AS b ON a.customer_id = b.customer_id AND a.feature < b.feature GROUP BY ALL"""


PEARSON_SQL = correlations_sql(unpivot_sql("stored_features", CORRELATION_FEATURES))


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the thirteen ``CORRELATION_FEATURES``."""
    return correlation.pearson_matrix(
        read_table(spark, data_dir, FEATURES), CORRELATION_FEATURES
    )


SPEARMAN_SQL = correlations_sql(f"""
SELECT customer_id, feature,
    rank() OVER (PARTITION BY feature ORDER BY value) + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS value
FROM ({unpivot_sql("stored_features", CORRELATION_FEATURES)})
""")


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Spearman rank correlations of ``CORRELATION_FEATURES``, which are robust to outliers."""
    return correlation.spearman_matrix(
        read_table(spark, data_dir, FEATURES), CORRELATION_FEATURES
    )


def correlation_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order the features so that collinear ones are adjacent, for both Pearson and Spearman correlation."""
    features = read_table(spark, data_dir, FEATURES)

    def compute_blocks(method: str) -> DataFrame:
        matrix = correlation.METHODS[method](features, CORRELATION_FEATURES)
        return correlation.correlation_blocks(matrix).select(
            F.lit(method).alias("method"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(compute_blocks, method) for method in correlation.METHODS)
        ),
    )
