"""Queries on the stored segments: membership, profiles and decision tree rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from patronmap.config import CAMPAIGN_PERSONAS, LOGGED_MODEL_FEATURES
from patronmap.operators import labelling, profiles, rules
from patronmap.operators.cleaning import clean_lines
from patronmap.operators.skew import find_skewed_customers
from patronmap.plans.fit import write_labelled_customers
from patronmap.queries.distributions import unpivot_sql
from patronmap.queries.lines import SALE_LINES_SQL
from patronmap.sources.schemas import (
    CANCELLATION_LINES,
    FEATURES,
    INVOICE_LINES,
    SEGMENTS,
)
from patronmap.sources.store import TableStore, read_table

LABELLED_SQL = "stored_features JOIN stored_segments USING (customer_id)"


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored features and segments and inner join them on customer ID."""
    return labelling.label_customers(
        read_table(spark, data_dir, FEATURES), read_table(spark, data_dir, SEGMENTS)
    )


def persona_sql(personas: Mapping[str, str]) -> str:
    """Build a SQL CASE expression that maps the ``segment`` column to its persona."""
    return (
        "CASE segment "
        + " ".join(
            f"WHEN '{segment}' THEN '{persona}'"
            for segment, persona in personas.items()
        )
        + " END"
    )


LABELLED_CUSTOMERS_SQL = f"""
SELECT stored_features.*, segment, {persona_sql(CAMPAIGN_PERSONAS)} AS persona FROM {LABELLED_SQL}
"""


def label_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the customer features with segment and persona, and report any unlabelled customers."""
    features = read_table(spark, data_dir, FEATURES)
    segments = read_table(spark, data_dir, SEGMENTS)
    return write_labelled_customers(
        features,
        segments,
        CAMPAIGN_PERSONAS,
        TableStore.at(spark, output_dir, "labelled"),
    )


LABELLED_SALES_SQL = f"""
SELECT {", ".join(CANCELLATION_LINES.columns)}, segment FROM ({SALE_LINES_SQL}) JOIN stored_segments USING (customer_id)
"""


def label_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale line to its customer's segment, dropping lines of unlabelled customers."""
    raw_lines = read_table(spark, data_dir, INVOICE_LINES)
    sales = clean_lines(raw_lines)[0].select(*INVOICE_LINES.columns, "amount")
    return labelling.label_transactions(
        sales, read_table(spark, data_dir, SEGMENTS), find_skewed_customers(raw_lines)
    )


SEGMENT_HEADLINE_SQL = f"""
SELECT *, customers / sum(customers) OVER () AS pct_customers,
    revenue_net / nullif(round(sum(revenue_net) OVER (), 6), 0) AS pct_revenue
FROM (
    SELECT segment, count(*) AS customers, sum(net_monetary) AS revenue_net, sum(gross_monetary) AS revenue_gross,
        median(net_monetary) AS median_net_spend, median(frequency) AS median_orders,
        median(recency) AS median_recency_d
    FROM {LABELLED_SQL} GROUP BY ALL
)
"""


def segment_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's headline metrics, including its share of customers and of net revenue."""
    return profiles.segment_headline(read_labelled(spark, data_dir))


FEATURE_PROFILE_SQL = f"""
SELECT segment, count(*) AS customers,
    median(recency) AS recency_med, avg(recency) AS recency_mean,
    median(frequency) AS frequency_med, avg(frequency) AS frequency_mean,
    median(net_monetary) AS net_monetary_med, avg(net_monetary) AS net_monetary_mean,
    median(avg_order_value) AS avg_order_value_med, avg(avg_order_value) AS avg_order_value_mean,
    median(unique_products) AS unique_products_med, avg(unique_products) AS unique_products_mean,
    median(avg_unit_price_winsor) AS avg_unit_price_med, median(tenure_days) AS tenure_days_med,
    avg(single_purchase) AS single_purchase_share,
    median(return_rate) AS return_rate_med, avg(return_rate) AS return_rate_mean,
    median(return_value_rate) AS return_value_rate_med, avg(return_value_rate) AS return_value_rate_mean
FROM {LABELLED_SQL} GROUP BY ALL
"""


def segment_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature medians and means per segment, in their original units."""
    return profiles.build_feature_profile(read_labelled(spark, data_dir))


BOX_STATS_SQL = f"""
WITH boxed AS (
    SELECT *, quantile_cont(value, 0.25) OVER box AS q1, quantile_cont(value, 0.75) OVER box AS q3,
        value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM ({unpivot_sql(LABELLED_SQL, LOGGED_MODEL_FEATURES, "segment")}) WINDOW box AS (PARTITION BY segment, feature)
)
SELECT segment, feature, count(*) AS customers, q1, median(value) AS median_value, q3,
    min(value) FILTER (inside) AS lower_whisker, max(value) FILTER (inside) AS upper_whisker,
    count(*) FILTER (NOT inside) AS outliers
FROM boxed GROUP BY ALL
"""


def segment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the log-transformed features per segment."""
    return profiles.compute_segment_box_stats(read_labelled(spark, data_dir))


SIGNATURE_SQL = f"""
SELECT segment, feature, avg(z) AS z FROM (
    SELECT *, (value - avg(value) OVER own) / nullif(stddev_samp(value) OVER own, 0) AS z
    FROM ({unpivot_sql(LABELLED_SQL, profiles.SIGNATURE_FEATURES, "segment")}) WINDOW own AS (PARTITION BY feature)
) GROUP BY ALL
"""


def segment_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean z-score of each feature per segment, standardized across all labelled customers."""
    return profiles.compute_segment_signature(read_labelled(spark, data_dir))


COUNTRY_MIX_SQL = f"""
WITH places AS (SELECT country, rank() OVER (ORDER BY count(*) DESC) AS place FROM {LABELLED_SQL} GROUP BY country)
SELECT *, customers / sum(customers) OVER (PARTITION BY segment) AS share FROM (
    SELECT segment, CASE WHEN place <= 6 THEN country ELSE 'Other' END AS country, count(*) AS customers
    FROM {LABELLED_SQL} JOIN places USING (country) GROUP BY 1, 2
)
"""


def segment_country_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each segment's customers by country, grouping countries outside the overall top six as "Other"."""
    return profiles.compute_segment_country_mix(read_labelled(spark, data_dir))


TOP_PRODUCTS_SQL = f"""
SELECT *, (rank() OVER (PARTITION BY variant, segment ORDER BY round(revenue * 100) DESC))::INT AS revenue_rank
FROM (
    SELECT variant, segment, stock_code, description, sum(amount) AS revenue
    FROM (SELECT *, unnest(['all', 'without_bulk']) AS variant FROM ({LABELLED_SALES_SQL}))
    WHERE variant = 'all' OR stock_code IS DISTINCT FROM '23843' GROUP BY ALL
) QUALIFY revenue_rank <= 5
"""


def top_products_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue per segment, with and without the bulk-order product."""
    return profiles.get_top_products_by_segment(label_sale_lines(spark, data_dir))


def segment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a shallow decision tree that explains the segments in original feature units and return its nodes."""
    return rules.build_tree_node_table(
        spark, rules.fit_rules(read_labelled(spark, data_dir)), shown=("A", "B", "C")
    )


def segment_rule_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision tree's leaves as filter expressions for a campaign tool, with their size and purity."""
    return rules.build_rule_list(spark, rules.fit_rules(read_labelled(spark, data_dir)))


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the decision tree's confusion matrix and accuracy on its training data."""
    labelled_customers = read_labelled(spark, data_dir)
    return rules.evaluate_rules(labelled_customers, rules.fit_rules(labelled_customers))
