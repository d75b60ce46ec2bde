"""Customer feature distributions: summary statistics, quantiles, histograms, densities, samples and concentration."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.functions.numeric import is_finite, money_ratio
from patronmap.operators.quantiles import approximate_group_quantiles, summarise_groups
from patronmap.operators.ranking import with_running_totals, rank_with_ties
from patronmap.operators.reshape import unpivot_features
from patronmap.small_tables import create_small_table
from patronmap.sources.schemas import CUSTOMER_KEY

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q1", "median_value", "q3")

# A quantile sketch of this size has a rank error of about 0.01%.
SKETCH_SIZE = 32_768

# A value up to this many bin widths above a bin edge is treated as lying on the edge.
EDGE_TOLERANCE = 1e-8

# Density estimation pre-aggregates values into bins that are a fraction of the bandwidth wide.
# The kernel is truncated at KERNEL_CUTOFF bandwidths, beyond which it is below 3e-18.
BINS_PER_BANDWIDTH = 32
KERNEL_CUTOFF = 9


def describe_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each feature."""
    summary = summarise_groups(unpivot_features(df, columns), ["feature"], QUARTILES)
    quartiles = (
        F.get("quantiles", index).alias(name)
        for index, name in enumerate(QUARTILE_NAMES)
    )
    n = F.coalesce("n", F.lit(0)).alias("n")
    return _fill_missing_features(summary, columns).select(
        "feature", n, "mean_value", "std_dev", "min_value", *quartiles, "max_value"
    )


def tail_quantiles(df: DataFrame, column: str, percentiles: Sequence[int]) -> DataFrame:
    """Compute exact quantiles of one column, returned as feature, pct and value."""
    summary = summarise_groups(
        unpivot_features(df, [column]), ["feature"], [pct / 100 for pct in percentiles]
    )
    return _explode_quantiles(
        _fill_missing_features(summary, [column]), percentiles
    ).select("feature", "pct", "value")


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate quantiles in a single scan, returned as feature, pct, n and value."""
    quantiles_df = approximate_group_quantiles(
        unpivot_features(df, columns),
        "feature",
        [pct / 100 for pct in percentiles],
        SKETCH_SIZE,
    )
    summary = _fill_missing_features(quantiles_df, columns).fillna({"n": 0})
    return _explode_quantiles(summary, percentiles).select(
        "feature", "pct", "n", "value"
    )


def _fill_missing_features(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    features = create_small_table(
        summary.sparkSession, [(name,) for name in columns], "feature string"
    )
    return features.join(F.broadcast(summary), "feature", "left")


def _explode_quantiles(summary: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    exploded_df = summary.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("place", "pct")
    )
    return exploded_df.withColumn("value", F.get("quantiles", "place"))


def histogram(df: DataFrame, columns: Sequence[str], num_bins: int) -> DataFrame:
    """Compute equal-width histograms as feature, bin, lower_edge, upper_edge and customers, including empty bins.

    The first bin is centred on the minimum and the last on the maximum, and a bin includes its upper edge.
    A constant feature has a single bin. Null and non-finite values are excluded.
    """
    if num_bins < 2:
        raise ValueError("A histogram needs at least two bins")
    values_df = unpivot_features(df, columns).filter(is_finite("value"))
    bin_params = values_df.groupBy("feature").agg(
        F.min("value").alias("origin"),
        ((F.max("value") - F.min("value")) / (num_bins - 1)).alias("width"),
    )
    widths_from_origin = F.coalesce(
        F.try_divide(F.col("value") - F.col("origin"), "width"), F.lit(0.0)
    )
    bin_index = (F.ceil(widths_from_origin - 0.5 - EDGE_TOLERANCE) + 1).cast("int")
    all_bins = F.explode(
        F.sequence(F.lit(1), F.when(F.col("width") > 0, num_bins).otherwise(1))
    )
    # The bin parameters have one row per feature, so they are small enough to broadcast.
    binned_df = values_df.join(F.broadcast(bin_params), "feature").select(
        *bin_params.columns, bin_index.alias("bin"), "value"
    )
    counts_df = (
        binned_df.unionByName(
            bin_params.select("*", all_bins.alias("bin")), allowMissingColumns=True
        )
        .groupBy(*bin_params.columns, "bin")
        .agg(F.count("value").alias("customers"))
    )
    centre = F.col("origin") + (F.col("bin") - 1) * F.col("width")
    half_width = F.col("width") / 2
    return counts_df.select(
        "feature",
        "bin",
        (centre - half_width).alias("lower_edge"),
        (centre + half_width).alias("upper_edge"),
        "customers",
    )


def log_histogram(df: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Compute a histogram of ln(1 + value) with edges in the original unit. Bin 0 counts values with no finite log."""
    log_df = df.select(F.log1p(column).alias("logged"))
    histogram_df = histogram(log_df, ["logged"], num_bins).select(
        "bin",
        F.expm1("lower_edge").alias("lower_edge"),
        F.expm1("upper_edge").alias("upper_edge"),
        "customers",
    )
    non_finite_bin = log_df.agg(
        F.lit(0).alias("bin"), F.count_if(~is_finite("logged")).alias("customers")
    )
    return histogram_df.unionByName(non_finite_bin, allowMissingColumns=True)


def feature_densities(
    df: DataFrame, columns: Sequence[str], grid_points: int = 512
) -> DataFrame:
    """Compute Gaussian kernel density estimates with Silverman's bandwidth on a grid spanning each feature's range.

    Values are pre-aggregated into narrow bins, each represented by its mean, and each bin contributes to the grid
    points within the kernel cutoff. This uses all rows at the cost of one aggregation and keeps the error well below
    1% of the peak density. Constant features produce no rows.
    """
    values_df = unpivot_features(df, columns).filter(is_finite("value"))
    rows = []
    for stats in summarise_groups(values_df, ["feature"], [0.25, 0.75]).collect():
        if stats.max_value > stats.min_value:
            robust_std = (stats.quantiles[1] - stats.quantiles[0]) / 1.34
            bandwidth = (
                0.9 * (min(stats.std_dev, robust_std) or stats.std_dev) * stats.n**-0.2
            )
            step = (stats.max_value - stats.min_value) / (grid_points - 1)
            rows.append((stats.feature, stats.n, stats.min_value, step, bandwidth))
    schema = "feature string, n bigint, origin double, step double, bandwidth double"
    kde_params = F.broadcast(create_small_table(df.sparkSession, rows, schema))

    origin = F.col("origin")
    step = F.col("step")
    bandwidth = F.col("bandwidth")
    binned_df = (
        values_df.join(kde_params, "feature")
        .groupBy(
            "feature",
            F.rint((F.col("value") - origin) / bandwidth * BINS_PER_BANDWIDTH),
        )
        .agg(
            F.count("*").alias("members"), F.avg(F.col("value") - origin).alias("place")
        )
    )
    first_grid_point = F.greatest(
        F.floor((F.col("place") - KERNEL_CUTOFF * bandwidth) / step) + 1, F.lit(1)
    )
    last_grid_point = F.least(
        F.ceil((F.col("place") + KERNEL_CUTOFF * bandwidth) / step) + 1,
        F.lit(grid_points),
    )
    grid_offset = (F.col("grid_point") - 1) * step
    z = (grid_offset - F.col("place")) / bandwidth
    kernel_sums = (
        binned_df.join(kde_params, "feature")
        .withColumn(
            "grid_point",
            F.explode(
                F.sequence(first_grid_point.cast("int"), last_grid_point.cast("int"))
            ),
        )
        .groupBy("feature", "grid_point")
        .agg(F.sum(F.col("members") * F.exp(-z * z / 2)).alias("mass"))
    )
    grid = kde_params.withColumn(
        "grid_point", F.explode(F.sequence(F.lit(1), F.lit(grid_points)))
    )
    density = F.coalesce("mass", F.lit(0.0)) / (
        F.col("n") * bandwidth * math.sqrt(2 * math.pi)
    )
    return grid.join(
        F.broadcast(kernel_sums), ["feature", "grid_point"], "left"
    ).select(
        "feature",
        "grid_point",
        (origin + grid_offset).alias("x"),
        "bandwidth",
        density.alias("density"),
    )


def sample_customers(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample the ``sample_size`` customers with the smallest seeded id hash, or all customers if there are fewer.

    The sample is deterministic and independent of row order and partitioning.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), CUSTOMER_KEY), CUSTOMER_KEY).limit(
        sample_size
    )


def revenue_concentration(features: DataFrame) -> DataFrame:
    """Compute the Pareto curve: each customer's spend_rank and the cumulative shares of customers and net revenue.

    Customers with negative spend rank last, so the cumulative revenue share can exceed 1 before ending at 1.
    """
    ranked_df = with_running_totals(
        features.select(CUSTOMER_KEY, "net_monetary"),
        order=[F.desc("net_monetary"), F.asc(CUSTOMER_KEY)],
        totals={"spend_rank": F.lit(1), "revenue": F.col("net_monetary")},
    )
    return ranked_df.select(
        CUSTOMER_KEY,
        "net_monetary",
        "spend_rank",
        (F.col("spend_rank") / F.col("spend_rank_total")).alias("rank_pct"),
        money_ratio("revenue", F.col("revenue_total")).alias("cum_rev"),
    )


def rfm_quintiles(features: DataFrame) -> DataFrame:
    """Compute baseline RFM scores from 1 to 5 for recency, frequency and net spend, plus the three-digit RFM cell.

    Each score is based on the number of customers with a strictly worse value, so ties always get the same score.
    """
    # Negate recency so that higher is better for all three metrics.
    metrics = {
        "r_score": -F.col("recency"),
        "f_score": F.col("frequency"),
        "m_score": F.col("net_monetary"),
    }
    score_expr = F.expr("1 + (5 * smaller) div present").cast("int")
    scores_df = rank_with_ties(
        features.withColumns(metrics), CUSTOMER_KEY, list(metrics), score_expr
    )
    return scores_df.withColumn(
        "rfm_cell", F.concat(*(F.col(name).cast("string") for name in metrics))
    )
