"""Segment profiles, computed from a customer table with a ``segment`` column. All medians are exact."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronmap.config import DEFAULTS, LOGGED_MODEL_FEATURES, MODEL_FEATURES
from patronmap.functions.formatting import (
    day_count,
    format_report,
    percent,
    pounds,
    thousands,
)
from patronmap.functions.numeric import money_ratio, to_cents
from patronmap.operators.distributions import QUARTILE_NAMES, QUARTILES
from patronmap.functions.text import map_values
from patronmap.operators.labelling import attach_personas, rank_as_letter_desc
from patronmap.operators.quantiles import summarise_groups
from patronmap.operators.reshape import unpivot_features
from patronmap.session import materialize
from patronmap.small_tables import broadcast_if_small

SIGNATURE_FEATURES = ("return_value_rate", *MODEL_FEATURES)

# Box plot fences lie this many interquartile ranges beyond the quartiles, plus a floating-point tolerance.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9

OTHER_COUNTRIES = "Other"


def _aggregate_by_segment(
    labelled_df: DataFrame, metrics: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return one row per segment. ``metrics`` maps each output column to a feature and its median, mean or total."""
    features = list(dict.fromkeys(feature for feature, _ in metrics.values()))
    long_df = unpivot_features(
        materialize(labelled_df.select("segment", *features)),
        features,
        keep=["segment"],
    )
    statistics = {
        "median": F.get("quantiles", 0),
        "mean": F.col("mean_value"),
        "total": F.col("total"),
    }

    def pivot_metric(feature: str, statistic: str) -> Column:
        return F.max(F.when(F.col("feature") == feature, statistics[statistic]))

    return (
        summarise_groups(long_df, ["segment", "feature"], [0.5])
        .groupBy("segment")
        .agg(
            F.max("n").alias("customers"),
            *(pivot_metric(*spec).alias(name) for name, spec in metrics.items()),
        )
    )


def segment_headline(labelled_df: DataFrame) -> DataFrame:
    """Return each segment's size, revenue, median customer metrics, and shares of customers and revenue."""
    headline = _aggregate_by_segment(
        labelled_df,
        {
            "revenue_net": ("net_monetary", "total"),
            "revenue_gross": ("gross_monetary", "total"),
            "median_net_spend": ("net_monetary", "median"),
            "median_orders": ("frequency", "median"),
            "median_recency_d": ("recency", "median"),
        },
    )
    global_window = Window.partitionBy()
    return headline.withColumns(
        {
            "pct_customers": F.col("customers")
            / F.sum("customers").over(global_window),
            "pct_revenue": money_ratio(
                "revenue_net", F.sum("revenue_net").over(global_window)
            ),
        }
    )


def build_feature_profile(labelled_df: DataFrame) -> DataFrame:
    """Return each segment's feature medians and means in their original units. Unit price is winsorised."""

    def build_median_mean_specs(*features: str) -> dict[str, tuple[str, str]]:
        suffixes = {"med": "median", "mean": "mean"}
        return {
            f"{name}_{suffix}": (name, statistic)
            for name in features
            for suffix, statistic in suffixes.items()
        }

    return _aggregate_by_segment(
        labelled_df,
        {
            **build_median_mean_specs(
                "recency",
                "frequency",
                "net_monetary",
                "avg_order_value",
                "unique_products",
            ),
            "avg_unit_price_med": ("avg_unit_price_winsor", "median"),
            "tenure_days_med": ("tenure_days", "median"),
            "single_purchase_share": ("single_purchase", "mean"),
            **build_median_mean_specs("return_rate", "return_value_rate"),
        },
    )


def rank_segments(
    labelled_df: DataFrame, measure: str = "log_net_monetary"
) -> DataFrame:
    """Map each stored_segment to a letter (A, B, C, ...) in descending order of median ``measure``."""
    medians = _aggregate_by_segment(
        labelled_df, {"median": (measure, "median")}
    ).withColumnRenamed("segment", "stored_segment")
    return medians.select(
        "stored_segment",
        rank_as_letter_desc("median", "stored_segment").alias("segment"),
    )


def executive_summary(
    headline: DataFrame, names: Mapping[str, str], personas: Mapping[str, str]
) -> DataFrame:
    """Return a headline table's key metrics, with stored segments renamed using ``names`` and personas attached."""
    renamed = headline.withColumns(
        {
            "stored_segment": F.col("segment"),
            "segment": map_values(F.col("segment"), names),
        }
    )
    return attach_personas(renamed, personas).select(
        "stored_segment",
        "segment",
        "persona",
        "customers",
        "pct_customers",
        "revenue_net",
        "pct_revenue",
        "median_recency_d",
    )


def format_persona_summary(
    headline: DataFrame, personas: Mapping[str, str]
) -> DataFrame:
    """Format a headline table for display, attaching personas and rendering counts, shares and money as strings."""
    summary_df = attach_personas(headline, personas).select(
        "segment",
        "persona",
        "customers",
        "pct_customers",
        "pct_revenue",
        "median_net_spend",
        "median_orders",
        F.col("median_recency_d").alias("median_recency"),
    )
    formats = {
        "customers": thousands,
        "pct_customers": percent,
        "pct_revenue": percent,
        "median_net_spend": pounds,
        "median_recency": day_count,
    }
    return format_report(summary_df, formats)


def compute_segment_box_stats(
    labelled_df: DataFrame, columns: Sequence[str] = LOGGED_MODEL_FEATURES
) -> DataFrame:
    """Return quartiles, whiskers (min and max within the fences) and outlier counts per segment and feature."""
    keys = ["segment", "feature"]
    long_df = unpivot_features(
        materialize(labelled_df.select("segment", *columns)), columns, keep=["segment"]
    )
    quartiles_df = summarise_groups(long_df, keys, QUARTILES).select(
        *keys,
        *(F.get("quantiles", i).alias(name) for i, name in enumerate(QUARTILE_NAMES)),
    )
    q1 = F.col("q1")
    q3 = F.col("q3")
    value = F.col("value")
    fence_offset = IQR_MULTIPLIER * (q3 - q1) + FENCE_TOLERANCE
    is_inlier = value.between(q1 - fence_offset, q3 + fence_offset)
    return (
        long_df.join(broadcast_if_small(quartiles_df), keys)
        .groupBy(*keys)
        .agg(
            F.count("value").alias("customers"),
            *(F.max(name).alias(name) for name in QUARTILE_NAMES),
            F.min(F.when(is_inlier, value)).alias("lower_whisker"),
            F.max(F.when(is_inlier, value)).alias("upper_whisker"),
            F.count_if(~is_inlier).alias("outliers"),
        )
    )


def compute_segment_signature(
    labelled_df: DataFrame, columns: Sequence[str] = SIGNATURE_FEATURES
) -> DataFrame:
    """Return the z-score of each segment's feature means, using the overall mean and sample standard deviation.

    The overall statistics are derived from the per-segment aggregates, so a single scan is enough.
    """
    segment_stats = (
        unpivot_features(labelled_df, columns, keep=["segment"])
        .groupBy("segment", "feature")
        .agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("least"),
            F.max("value").alias("most"),
        )
    )
    feature_window = Window.partitionBy("feature")
    n = F.col("n")
    total_count = F.sum("n").over(feature_window)
    centered_df = segment_stats.withColumn(
        "shift",
        F.col("mean") - F.sum(n * F.col("mean")).over(feature_window) / total_count,
    )
    sum_of_squares = F.sum(n * (F.col("variance") + F.col("shift") ** 2)).over(
        feature_window
    )
    has_variance = F.min("least").over(feature_window) < F.max("most").over(
        feature_window
    )
    z = F.when(
        has_variance,
        F.try_divide("shift", F.sqrt(F.try_divide(sum_of_squares, total_count - 1))),
    )
    return centered_df.select("segment", "feature", z.alias("z"))


def compute_segment_country_mix(labelled_df: DataFrame, n: int = 6) -> DataFrame:
    """Return each segment's customer count and share by country: the top ``n``, including ties, plus 'Other'."""
    counts = labelled_df.groupBy("segment", "country").agg(
        F.count("*").alias("customers")
    )
    top_countries = (
        counts.groupBy(F.col("country").alias("named"))
        .agg(F.sum("customers").alias("total"))
        .withColumn("place", F.rank().over(Window.orderBy(F.desc("total"))))
        .filter(F.col("place") <= n)
    )
    country = F.when(F.isnotnull("place"), F.col("country")).otherwise(OTHER_COUNTRIES)
    country_mix = (
        counts.join(top_countries, F.col("country").eqNullSafe(F.col("named")), "left")
        .groupBy("segment", country.alias("country"))
        .agg(F.sum("customers").alias("customers"))
    )
    return country_mix.withColumn(
        "share",
        F.col("customers") / F.sum("customers").over(Window.partitionBy("segment")),
    )


def get_top_products_by_segment(
    labelled_sales: DataFrame,
    n: int = 5,
    bulk_codes: Sequence[str] = DEFAULTS.reports.bulk_codes,
) -> DataFrame:
    """Return each segment's top ``n`` products by revenue, including ties, for variants 'all' and 'without_bulk'."""
    is_bulk = F.col("stock_code").isin(list(bulk_codes))
    variants = F.when(is_bulk, F.lit(["all"])).otherwise(F.lit(["all", "without_bulk"]))
    revenue_window = Window.partitionBy("variant", "segment").orderBy(
        to_cents("revenue").desc()
    )
    # Spark applies the rank limit within each partition before the shuffle, so no task sorts a whole segment.
    return (
        labelled_sales.groupBy("segment", "stock_code", "description")
        .agg(F.sum("amount").alias("revenue"))
        .select(F.explode(variants).alias("variant"), "*")
        .withColumn("revenue_rank", F.rank().over(revenue_window))
        .filter(F.col("revenue_rank") <= n)
    )
