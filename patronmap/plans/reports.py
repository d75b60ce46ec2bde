"""The five report jobs. Each writes the tables backing its charts and metrics and returns them keyed by name."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.config import DEFAULTS, LOGGED_MODEL_FEATURES, MODEL_FEATURES, Settings
from patronmap.errors import DataError
from patronmap.functions.formatting import feature_label, format_report
from patronmap.functions.text import map_values
from patronmap.model import SegmentationModel
from patronmap.operators import (
    correlation,
    display,
    distributions,
    pca,
    profiles,
    revenue,
    rules,
)
from patronmap.operators.agreement import crosstab_clusters
from patronmap.operators.hierarchy import get_last_merges_by_linkage
from patronmap.operators.labelling import label_customers, label_transactions
from patronmap.operators.quality import compute_revenue_kpis
from patronmap.operators.skew import find_skewed_customers
from patronmap.operators.stability import bootstrap_kmeans
from patronmap.operators.validation import (
    raise_on_violations,
    compare_key_sets,
    validate_keyed_table,
    validate_pc_scores,
)
from patronmap.plans.fit import fit_components
from patronmap.plans.study import ClusterStudy, run_cluster_study
from patronmap.session import materialize, run_concurrently
from patronmap.small_tables import collect_at_most
from patronmap.sources.schemas import CUSTOMER_KEY, SCORES, SEGMENTS
from patronmap.sources.store import TableStore

Tables = dict[str, DataFrame]

# Feature columns included in the histogram and correlation tables.
HISTOGRAM_FEATURES = (
    "recency",
    "frequency",
    "gross_monetary",
    "log_recency",
    "log_frequency",
    "log_net_monetary",
)
CORRELATION_FEATURES = (
    "recency",
    "frequency",
    "gross_monetary",
    "net_monetary",
    "total_quantity",
    "unique_products",
    "avg_unit_price_winsor",
    "avg_order_value",
    "avg_order_items",
    "tenure_days",
    "return_invoices",
    "return_rate",
    "return_value_rate",
)

FEATURE_BINS = 50
FINE_BINS = 60
COMPONENT_TAIL_PERCENTS = (50, 75, 90, 95, 99, 100)
PRICE_TAIL_PERCENTS = (50, 90, 99, 100)


def _merged(table_groups: list[Tables]) -> Tables:
    return {name: table for group in table_groups for name, table in group.items()}


def exploration_report(
    sales: DataFrame,
    cancellations: DataFrame,
    features: DataFrame,
    output: TableStore,
    settings: Settings = DEFAULTS,
) -> Tables:
    """Write the EDA tables: KPIs, distributions, correlations, revenue by time and country, and revenue spikes.

    ``sales`` and ``cancellations`` are scanned several times, so pass DataFrames read from storage.
    """
    if sales.isEmpty():
        raise DataError("There are no sale lines to explore")
    raise_on_violations(
        validate_keyed_table(features, CORRELATION_FEATURES), "The feature table"
    )

    def write_correlations(method: str) -> Tables:
        matrix = output.write(
            method, correlation.METHODS[method](features, CORRELATION_FEATURES)
        )
        return {
            method: matrix,
            **output.write_all(
                {f"{method}_order": correlation.correlation_blocks(matrix)}
            ),
        }

    def write_pair_plot_tables() -> Tables:
        log_features = features.select(CUSTOMER_KEY, *LOGGED_MODEL_FEATURES)
        sampled = distributions.sample_customers(
            log_features, settings.reports.sample_size, settings.clustering.seed
        )
        sample = output.write("sample", sampled)
        sample_stats = {
            "sample_densities": lambda: distributions.feature_densities(
                sample, LOGGED_MODEL_FEATURES
            ),
            "sample_correlations": lambda: correlation.pearson_matrix(
                sample, LOGGED_MODEL_FEATURES
            ),
        }
        return {"sample": sample, **output.write_all(sample_stats)}

    def write_time_series() -> Tables:
        daily = output.write("daily_revenue", revenue.compute_daily_revenue(sales))
        trend = output.write(
            "revenue_trend",
            revenue.with_revenue_trend(daily, settings.reports.trend_span),
        )
        anomaly_dates = revenue.collect_anomaly_dates(trend)
        anomaly_tables = {
            "spike_days": revenue.get_anomaly_days(trend),
            "spike_invoices": revenue.get_anomaly_invoices(sales, anomaly_dates),
            "spike_products": revenue.get_anomaly_products(sales, anomaly_dates),
        }
        return {
            "daily_revenue": daily,
            "revenue_trend": trend,
            **output.write_all(anomaly_tables),
        }

    def write_kpis() -> Tables:
        kpis = output.write("headline", compute_revenue_kpis(sales, cancellations))
        return {
            "headline": kpis,
            **output.write_all({"headline_display": display.headline_figures(kpis)}),
        }

    def write_overview() -> Tables:
        return output.write_all(
            {
                "histograms": distributions.histogram(
                    features, HISTOGRAM_FEATURES, FEATURE_BINS
                ),
                "revenue_by_weekday": revenue.compute_revenue_by_weekday(sales),
                "revenue_by_hour": revenue.compute_revenue_by_hour(sales),
                "top_countries": revenue.get_top_countries(sales),
            }
        )

    tasks = (
        write_time_series,
        *(partial(write_correlations, method) for method in correlation.METHODS),
        write_pair_plot_tables,
        write_overview,
    )
    return _merged(run_concurrently(output.spark, write_kpis, *tasks))


def component_report(
    features: DataFrame, output: TableStore, settings: Settings = DEFAULTS
) -> Tables:
    """Fit PCA and write the explained variance, loadings, customer scores and supporting distributions."""
    spark = output.spark
    model = fit_components(features, settings)
    business_cols = (*pca.SPEND_COLUMNS, *pca.RETURN_COLUMNS)
    scores = pca.with_scores(features, model).select(
        CUSTOMER_KEY, *model.score_columns, *business_cols
    )
    return output.write_all(
        {
            "feature_summary": lambda: distributions.describe_features(
                features, model.feature_cols
            ),
            "price_tail": lambda: distributions.tail_quantiles(
                features, "avg_unit_price_winsor", PRICE_TAIL_PERCENTS
            ),
            "variance": pca.build_variance_table(spark, model),
            "loadings": pca.build_loadings_table(spark, model),
            "scores": pca.with_spend_scale(scores),
            "biplot": pca.compute_biplot_vectors(scores, model),
            "pc1_histogram": distributions.histogram(scores, ["pc1"], FINE_BINS),
            "pc1_tail": lambda: distributions.tail_quantiles(
                scores, "pc1", COMPONENT_TAIL_PERCENTS
            ),
        }
    )


def clustering_report(
    scores: DataFrame,
    features: DataFrame,
    output: TableStore,
    settings: Settings = DEFAULTS,
    study: ClusterStudy | None = None,
) -> Tables:
    """Write the tables for selecting k, comparing k-means with hierarchical clustering, and cluster stability.

    To avoid refitting, pass the ``study`` that the model stage computed from the same scores.
    """
    raise_on_violations(
        validate_pc_scores(scores, settings.pca.min_components), "The score table"
    )
    study = study or run_cluster_study(scores, settings.clustering)
    cluster_cols = ["kmeans_cluster", "ward_cluster"]

    def write_comparison() -> Tables:
        crosstab = crosstab_clusters(
            study.labelled, *cluster_cols, range(1, settings.clustering.k + 1)
        )
        overlap = output.write(
            "overlap",
            crosstab.withColumn("ward_mean_silhouette", F.lit(study.ward_silhouette)),
        )
        # The crosstab has only k * k rows, so it is safe to broadcast.
        assignments = study.labelled.join(F.broadcast(overlap), cluster_cols).select(
            CUSTOMER_KEY,
            *cluster_cols,
            F.col("row_share").alias("overlap_share"),
            F.lit(study.rand_against_ward).cast("double").alias("adjusted_rand"),
        )
        return {
            "overlap": overlap,
            "assignments": output.write("assignments", assignments),
        }

    bootstrap_settings = replace(
        settings.clustering, resamples=settings.reports.resamples
    )
    diagnostics = {
        "stability": lambda: bootstrap_kmeans(
            study.labelled, study.cells, "kmeans_cluster", bootstrap_settings
        ),
        "merges": lambda: get_last_merges_by_linkage(scores, study.ward),
        "unshared_ids": compare_key_sets(features, {SCORES.name: scores}),
        **study.tables(),
    }
    return _merged(
        run_concurrently(
            output.spark, lambda: output.write_all(diagnostics), write_comparison
        )
    )


def profile_report(
    features: DataFrame,
    segments: DataFrame,
    sales: DataFrame,
    output: TableStore,
    settings: Settings = DEFAULTS,
) -> Tables:
    """Relabel the segments by spend rank and write their profiles, decision rules and an executive summary."""
    spark = output.spark
    _, _, originally_labelled = run_concurrently(
        spark,
        lambda: raise_on_violations(
            validate_keyed_table(features), "The feature table"
        ),
        lambda: raise_on_violations(
            validate_keyed_table(segments, ["segment"]), "The cluster table"
        ),
        lambda: materialize(label_customers(features, segments)),
    )
    label_map = dict(
        collect_at_most(
            profiles.rank_segments(originally_labelled), rules.MAX_SEGMENTS, "segments"
        )
    )
    ranked_label = map_values(F.col("segment"), label_map)
    labelled = originally_labelled.withColumn("segment", ranked_label)

    def write_summaries() -> Tables:
        headline = output.write("headline", profiles.segment_headline(labelled))
        original_headline = headline.withColumn(
            "segment",
            map_values(F.col("segment"), {new: old for old, new in label_map.items()}),
        )
        summary = profiles.executive_summary(
            original_headline, label_map, settings.reports.personas
        )
        derived_tables = {
            "executive_summary": summary,
            "executive_summary_display": display.executive_summary(summary),
            "headline_display": display.segment_headline(headline),
        }
        return {"headline": headline, **output.write_all(derived_tables)}

    def write_decision_rules() -> Tables:
        tree = rules.fit_rules(labelled, settings=settings.tree)
        return output.write_all(
            {
                "rule_tree": rules.build_tree_node_table(spark, tree),
                "rule_list": rules.build_rule_list(spark, tree),
                "rule_accuracy": rules.evaluate_rules(labelled, tree),
            }
        )

    def build_top_products() -> DataFrame:
        labelled_sales = label_transactions(
            sales,
            segments.withColumn("segment", ranked_label),
            find_skewed_customers(sales),
        )
        return profiles.get_top_products_by_segment(
            labelled_sales, bulk_codes=settings.reports.bulk_codes
        )

    profile_tables = {
        "top_products": build_top_products,
        "unshared_ids": compare_key_sets(features, {SEGMENTS.name: segments}),
        "feature_profile": lambda: profiles.build_feature_profile(labelled),
        "box_stats": lambda: profiles.compute_segment_box_stats(labelled),
        "signature": profiles.compute_segment_signature(labelled),
        "country_mix": profiles.compute_segment_country_mix(labelled),
    }
    return _merged(
        run_concurrently(
            spark,
            write_decision_rules,
            write_summaries,
            lambda: output.write_all(profile_tables),
        )
    )


def final_report(
    features: DataFrame,
    segments: DataFrame,
    scores: DataFrame,
    model: SegmentationModel,
    output: TableStore,
    settings: Settings = DEFAULTS,
) -> Tables:
    """Write the final spend, revenue concentration, PCA and persona tables from stored results, without refitting."""
    labelled = label_customers(features, segments)
    signature = profiles.compute_segment_signature(labelled, MODEL_FEATURES)
    return output.write_all(
        {
            "personas": lambda: profiles.format_persona_summary(
                profiles.segment_headline(labelled), settings.personas
            ),
            "revenue_concentration": lambda: distributions.revenue_concentration(
                features
            ),
            "net_spend_histogram": distributions.log_histogram(
                features, "net_monetary", FINE_BINS
            ),
            "variance": pca.build_variance_table(output.spark, model.pca),
            "biplot": pca.compute_biplot_vectors(scores, model.pca),
            "scores": pca.enrich_scores(scores, features, segments),
            "signature": format_report(signature, {"feature": feature_label}),
        }
    )


def write_display_tables(
    sales: DataFrame,
    cancellations: DataFrame,
    labelled: DataFrame,
    output: TableStore,
    settings: Settings = DEFAULTS,
) -> Tables:
    """Write only the three published tables: revenue KPIs, KPIs per stored segment, and the executive summary."""

    def write_segment_tables() -> Tables:
        headline, segment_ranking = run_concurrently(
            output.spark,
            lambda: output.write(
                "segment_headline",
                display.segment_headline(profiles.segment_headline(labelled)),
            ),
            lambda: collect_at_most(
                profiles.rank_segments(labelled), rules.MAX_SEGMENTS, "segments"
            ),
        )
        summary = profiles.executive_summary(
            headline, dict(segment_ranking), settings.reports.personas
        )
        formatted_summary = display.executive_summary(summary)
        return {
            "segment_headline": headline,
            **output.write_all({"executive_summary": formatted_summary}),
        }

    kpi_tables = {
        "headline_figures": display.headline_figures(
            compute_revenue_kpis(sales, cancellations)
        )
    }
    return _merged(
        run_concurrently(
            output.spark, lambda: output.write_all(kpi_tables), write_segment_tables
        )
    )
