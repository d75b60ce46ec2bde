"""Exact and sketch-based approximate quantiles for groups of any size.

Spark's built-in ``percentile`` and ``median`` collect a group's distinct values in one task. Here, the first scan
builds a histogram with logarithmic buckets to locate the bucket containing each target rank, and the final scan sorts
only the distinct values in those buckets. In between, oversized buckets are repeatedly split into slices, keeping
only the slice with the target rank. Counts are pre-aggregated before every shuffle, so raw rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronmap.functions.numeric import is_missing
from patronmap.functions.vectors import array_literal
from patronmap.operators.reshape import unpivot_features
from patronmap.small_tables import broadcast_if_small

# Buckets are 0.5% wide: a few thousand for a typical column, and fewer than 600,000 for the full range of doubles.
BUCKET_WIDTH = 0.005
SLICES_PER_SCAN = 10_000
MAX_SORTED_VALUES = 250_000

SKETCH_MERGE_TASKS = 64

_STATISTICS = ("n", "total", "mean_value", "std_dev", "min_value", "max_value")


def summarise_groups(
    df: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute n, total, mean_value, std_dev, min_value, max_value and quantiles of the ``value`` column per group.

    ``quantiles`` is an array in the order of ``probabilities``. Quantile p is exact, and interpolated linearly at
    position p(n - 1) of the sorted values. Missing values are ignored, and groups with no other values are omitted.
    The input is scanned at least twice, so materialize it first if it is expensive to compute.
    """
    if not probabilities or not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("Give at least one probability, each between 0 and 1")
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    # The logarithm of any positive double is above -750, so positive and negative values never share a bucket.
    bucket = F.signum(value) * F.rint((F.log(F.abs(value)) + 750) / BUCKET_WIDTH)
    df = (
        df.select(F.struct(*keys).alias("group"), value.cast("double"))
        .filter(~is_missing(value))
        .withColumn("bucket", F.coalesce(bucket, F.lit(0.0)))
    )
    positions = [float(p) * (F.col("n") - 1) for p in probabilities]
    ranks = [
        round_fn(position) for position in positions for round_fn in (F.floor, F.ceil)
    ]

    candidates = _build_buckets(df).select(
        "*", F.posexplode(F.array(*ranks)).alias("target", "rank")
    )
    brackets = broadcast_if_small(_select_bucket_for_rank(candidates))
    while not brackets.filter(
        (F.col("size") > MAX_SORTED_VALUES) & (low < high)
    ).isEmpty():
        slice_index = F.rint(F.try_divide(value - low, high - low) * SLICES_PER_SCAN)
        brackets = broadcast_if_small(_narrow_brackets(df, brackets, slice_index))

    def interpolate_quantile(index: int) -> Column:
        lower, upper = (
            F.max(F.when(F.col("target") == 2 * index + offset, low))
            for offset in (0, 1)
        )
        return F.when(lower == upper, lower).otherwise(
            lower + positions[index] % 1 * (upper - lower)
        )

    return (
        _narrow_brackets(df, brackets, value)
        .groupBy("group", *_STATISTICS)
        .agg(
            F.array(*map(interpolate_quantile, range(len(positions)))).alias(
                "quantiles"
            )
        )
        .select("group.*", *_STATISTICS, "quantiles")
    )


def _bucket_aggregates() -> list[Column]:
    return [
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _count_preceding_values(*within: str) -> Column:
    return F.sum("size").over(Window.partitionBy(*within).orderBy("low")) - F.col(
        "size"
    )


def _build_buckets(df: DataFrame) -> DataFrame:
    """Return each bucket's size, bounds and count of preceding values, along with its group's statistics."""
    size = F.col("size")
    group_window = Window.partitionBy("group")
    sum_of_squares = size * (
        F.col("variance") + (F.col("sum") / size - F.col("mean_value")) ** 2
    )
    has_variance = F.col("min_value") < F.col("max_value")
    return (
        df.groupBy("group", "bucket")
        .agg(
            *_bucket_aggregates(),
            F.sum("value").alias("sum"),
            F.var_pop("value").alias("variance"),
        )
        .withColumns(
            {
                "before": _count_preceding_values("group"),
                "n": F.sum(size).over(group_window),
                "total": F.sum("sum").over(group_window),
                "min_value": F.min("low").over(group_window),
                "max_value": F.max("high").over(group_window),
            }
        )
        .withColumn(
            "mean_value",
            F.when(has_variance, F.col("total") / F.col("n")).otherwise(
                F.col("min_value")
            ),
        )
        .withColumn(
            "squares",
            F.sum(F.when(has_variance, sum_of_squares).otherwise(0.0)).over(
                group_window
            ),
        )
        .withColumn("std_dev", F.sqrt(F.try_divide("squares", F.col("n") - 1)))
    )


def _select_bucket_for_rank(candidates: DataFrame) -> DataFrame:
    """Select the bucket or slice containing each target rank, and make the rank relative to its start."""
    matched_df = candidates.withColumn("rank", F.col("rank") - F.col("before")).filter(
        "rank >= 0 AND rank < size"
    )
    return matched_df.select(
        "group", "bucket", "target", "rank", "size", "low", "high", *_STATISTICS
    )


def _narrow_brackets(
    df: DataFrame, brackets: DataFrame, slice_key: Column
) -> DataFrame:
    """Narrow each bracket to the slice containing its target rank. ``slice_key`` must be non-decreasing in value."""
    slices = (
        df.join(brackets, ["group", "bucket"])
        .filter("value BETWEEN low AND high")
        .groupBy(
            "group", "bucket", "target", "rank", *_STATISTICS, slice_key.alias("part")
        )
        .agg(*_bucket_aggregates())
    )
    return _select_bucket_for_rank(
        slices.repartition("group").withColumn(
            "before", _count_preceding_values("group", "target")
        )
    )


def compute_exact_quantile(
    table: DataFrame, column: str, probability: float
) -> float | None:
    """Return an exact quantile of a column, or None if the column has no non-missing values."""
    row = summarise_groups(
        unpivot_features(table, [column]), ["feature"], [probability]
    ).first()
    return row.quantiles[0] if row else None


def approximate_group_quantiles(
    df: DataFrame, key: str, probabilities: Sequence[float], sketch_size: int
) -> DataFrame:
    """Compute the exact count n and an array of approximate quantiles of ``value`` per group, in a single scan.

    The rank error is typically below 3n / ``sketch_size``. This uses KLL sketches (Karnin, Lang and
    Liberty 2016), merged in two stages. ``percentile_approx`` is avoided because its summaries grow with every
    task merged into them, so with just a thousand tasks the final merge already takes minutes.
    """
    merge_group = F.spark_partition_id() % SKETCH_MERGE_TASKS
    merged_sketch = F.kll_merge_agg_double("sketch", sketch_size)
    return (
        df.filter(~is_missing("value"))
        .groupBy(key, merge_group)
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_agg_double("value", sketch_size).alias("sketch"),
        )
        .groupBy(key)
        .agg(
            F.sum("n").alias("n"),
            F.kll_sketch_get_quantile_double(
                merged_sketch, array_literal(probabilities)
            ).alias("quantiles"),
        )
    )
