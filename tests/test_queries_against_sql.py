"""Check that every query expressible in SQL returns the same rows and types as its reference SQL in DuckDB."""

import pytest

from patronmap.queries import (
    checks,
    components,
    customers,
    distributions,
    lines,
    revenue,
    runs,
    scoring,
    segments,
    streams,
)
from tests.support import assert_matches_sql

QUERIES_AND_SQL = [
    (lines.ingest_invoice_exports, lines.ACCEPTED_RECORDS_SQL),
    (lines.export_rejections, lines.REJECTIONS_SQL),
    (lines.clean_descriptions, lines.DESCRIPTION_REPAIRS_SQL),
    (lines.clean_sale_lines, lines.SALE_LINES_SQL),
    (lines.clean_cancellations, lines.CANCELLATION_LINES_SQL),
    (lines.cleaning_funnel, lines.CLEANING_FUNNEL_SQL),
    (lines.stage_table_round_trip, lines.STAGE_LINES_SQL),
    (lines.null_profile, lines.NULL_PROFILE_SQL),
    (lines.validate_invoice_lines, lines.LINE_VIOLATIONS_SQL),
    (customers.prepare_customer_features, customers.CUSTOMER_FEATURES_SQL),
    (customers.merge_invoice_exports, customers.MERGED_FEATURES_SQL),
    (customers.quality_summary, customers.QUALITY_SUMMARY_SQL),
    (customers.rfm, customers.RFM_SQL),
    (customers.order_totals, customers.ORDER_TOTALS_SQL),
    (customers.order_averages, customers.ORDER_AVERAGES_SQL),
    (customers.customer_returns, customers.CUSTOMER_RETURNS_SQL),
    (customers.line_averages, customers.LINE_AVERAGES_SQL),
    (revenue.daily_revenue, revenue.DAILY_REVENUE_SQL),
    (revenue.revenue_by_weekday, revenue.WEEKDAY_REVENUE_SQL),
    (revenue.revenue_by_hour, revenue.HOURLY_REVENUE_SQL),
    (revenue.top_countries, revenue.TOP_COUNTRIES_SQL),
    (revenue.revenue_trend, revenue.REVENUE_TREND_SQL),
    (revenue.anomaly_days, revenue.ANOMALY_DAYS_SQL),
    (revenue.anomaly_invoices, revenue.ANOMALY_INVOICES_SQL),
    (revenue.anomaly_products, revenue.ANOMALY_PRODUCTS_SQL),
    (distributions.describe_features, distributions.FEATURE_SUMMARY_SQL),
    (distributions.tail_quantiles, distributions.TAIL_QUANTILES_SQL),
    (distributions.feature_histograms, distributions.FEATURE_HISTOGRAMS_SQL),
    (distributions.net_spend_histogram, distributions.NET_SPEND_HISTOGRAM_SQL),
    (distributions.revenue_concentration, distributions.REVENUE_CONCENTRATION_SQL),
    (distributions.rfm_quintile_baseline, distributions.RFM_QUINTILES_SQL),
    (distributions.pearson_matrix, distributions.PEARSON_SQL),
    (distributions.spearman_matrix, distributions.SPEARMAN_SQL),
    (components.standardize_features, components.STANDARDISED_FEATURES_SQL),
    (components.component_outliers, components.COMPONENT_OUTLIERS_SQL),
    (components.enrich_scores, components.ENRICHED_SCORES_SQL),
    (segments.label_customers, segments.LABELLED_CUSTOMERS_SQL),
    (segments.label_sale_lines, segments.LABELLED_SALES_SQL),
    (segments.segment_headline, segments.SEGMENT_HEADLINE_SQL),
    (segments.segment_feature_profile, segments.FEATURE_PROFILE_SQL),
    (segments.segment_box_stats, segments.BOX_STATS_SQL),
    (segments.segment_signature, segments.SIGNATURE_SQL),
    (segments.segment_country_mix, segments.COUNTRY_MIX_SQL),
    (segments.top_products_by_segment, segments.TOP_PRODUCTS_SQL),
    (scoring.score_new_customers, scoring.SCORED_CUSTOMERS_SQL),
    (scoring.score_from_invoices, scoring.SCORED_BUYERS_SQL),
    (scoring.segment_migration, scoring.MIGRATION_SQL),
    (scoring.model_store_round_trip, scoring.MODEL_PARAMETERS_SQL),
    (scoring.segment_label_map, scoring.LABEL_MAP_SQL),
    (scoring.label_agreement, scoring.LABEL_AGREEMENT_SQL),
    (scoring.adjusted_rand, scoring.ADJUSTED_RAND_SQL),
    (scoring.cluster_overlap, scoring.CLUSTER_OVERLAP_SQL),
    (checks.validate_new_customers, checks.CUSTOMER_VIOLATIONS_SQL),
    (checks.validate_stage_tables, checks.STAGE_VIOLATIONS_SQL),
    (checks.key_set_difference, checks.KEY_MISMATCHES_SQL),
    (checks.check_stage_outputs, checks.STAGE_CHECKS_SQL),
    (runs.exploration_report, runs.HEADLINE_FIGURES_SQL),
    (runs.profile_report, runs.EXECUTIVE_SUMMARY_SQL),
    (runs.final_report, runs.PERSONA_TABLE_SQL),
    (streams.stream_clean_lines, streams.DELIVERED_LINES_SQL),
    (streams.stream_daily_revenue, revenue.DAILY_REVENUE_SQL),
    (streams.stream_customer_rfm, streams.CURRENT_RFM_SQL),
    (streams.stream_score_customers, streams.SCORED_REQUESTS_SQL),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERIES_AND_SQL,
    ids=[query.__name__ for query, _ in QUERIES_AND_SQL],
)
class TestAgainstSql:
    def test_matches_sql_on_sample_data(self, spark, small_dir, query, sql):
        assert_matches_sql(query(spark, small_dir), sql, small_dir)

    def test_matches_sql_on_edge_cases(self, spark, odd_dir, query, sql):
        assert_matches_sql(query(spark, odd_dir), sql, odd_dir)
