"""Exact global ranks and running totals without a single-partition sort.

Rows are range-partitioned by the sort order. Each range is processed in parallel and then offset by the totals of
the preceding ranges. Only the small table of per-range totals is accumulated in a single partition.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronmap.functions.numeric import is_missing
from patronmap.operators.quantiles import approximate_group_quantiles
from patronmap.session import materialize, get_shuffle_partitions

MIN_RANGE_BOUNDARIES = 64
MAX_RANGE_BOUNDARIES = 4096
MAX_RANKED_COLUMNS = 100


def get_top_rows(
    df: DataFrame, order: Sequence[Column], n: int, rank_name: str
) -> DataFrame:
    """Return the top ``n`` rows of a total ordering, ranked from 1. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias(rank_name), "*"
    )


def with_running_totals(
    df: DataFrame, order: Sequence[Column], totals: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive running total for each of ``totals``, and its grand total as ``<name>_total``.

    ``order`` must be a total ordering of the rows. Range boundaries are sampled randomly, so the partitioned
    DataFrame is materialized to ensure that both downstream branches, and any retries, see the same ranges.
    """
    partitioned_df = df.withColumns(dict(totals)).repartitionByRange(*order)
    materialized_df = materialize(
        partitioned_df.withColumn("range_no", F.spark_partition_id())
    )
    preceding_window = Window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    global_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        materialized_df.groupBy("range_no")
        .agg(*(F.sum(name).alias(name) for name in totals))
        .select(
            "range_no",
            *(
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"before_{name}"
                )
                for name in totals
            ),
            *(
                F.sum(name).over(global_window).alias(f"{name}_total")
                for name in totals
            ),
        )
    )
    running_window = (
        Window.partitionBy("range_no")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # The offsets table has one row per partition, so it is safe to broadcast.
    return (
        materialized_df.withColumns(
            {name: F.sum(name).over(running_window) for name in totals}
        )
        .join(F.broadcast(offsets), "range_no")
        .withColumns({name: F.col(f"before_{name}") + F.col(name) for name in totals})
        .drop("range_no", *(f"before_{name}" for name in totals))
    )


def rank_with_ties(
    df: DataFrame, key: str, columns: Sequence[str], rank_expr: Column
) -> DataFrame:
    """Return one row per key, with each column replaced by the exact rank of its value. Missing values yield null.

    ``rank_expr`` defines the rank in terms of three counts: ``smaller`` (values below the row's), ``tied`` (values
    equal to it) and ``present`` (all non-missing values). Range boundaries are approximate quantiles, and each
    boundary value gets its own range. A heavily skewed value is always a boundary, so its rows are only counted,
    and only the rows between two adjacent boundaries are sorted together.
    """
    if len(columns) > MAX_RANKED_COLUMNS:
        raise ValueError(f"At most {MAX_RANKED_COLUMNS} columns can be ranked at once")
    bucketed_df = unpivot_range_buckets(
        with_range_buckets(df, key, columns), [key], len(columns)
    )

    column_window = Window.partitionBy("column_no")
    range_stats = (
        bucketed_df.groupBy("column_no", "range_no")
        .agg(
            F.count("*").alias("size"),
            (F.min("value") == F.max("value")).alias("all_tied"),
        )
        .withColumn(
            "before",
            F.sum("size").over(column_window.orderBy("range_no")) - F.col("size"),
        )
        .withColumn("present", F.sum("size").over(column_window))
    )
    # There are about two ranges per boundary, so MAX_RANKED_COLUMNS and MAX_RANGE_BOUNDARIES bound the broadcast size.
    joined_df = bucketed_df.join(F.broadcast(range_stats), ["column_no", "range_no"])
    range_window = Window.partitionBy("column_no", "range_no").orderBy("value")
    tied_df = joined_df.filter("all_tied").withColumns(
        {"smaller": F.col("before"), "tied": F.col("size")}
    )
    smaller_in_range = F.rank().over(range_window) - 1
    sorted_df = joined_df.filter("NOT all_tied").withColumns(
        {
            "smaller": F.col("before") + smaller_in_range,
            "tied": F.count("*").over(range_window) - smaller_in_range,
        }
    )
    output_cols = [key, "column_no", rank_expr.alias("rank")]
    ranks = tied_df.select(*output_cols).union(sorted_df.select(*output_cols))
    pivot_exprs = (
        F.expr(f"max(rank) FILTER (WHERE column_no = {i}) AS `{name}`")
        for i, name in enumerate(columns)
    )
    # A key's ranks are spread across partitions, so partial aggregation before the shuffle would only widen the rows.
    return ranks.repartition(key).groupBy(key).agg(*pivot_exprs)


def with_range_buckets(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the key and, for the i-th column, value_i and range_i (its bucket index between approximate quantiles).

    The boundaries are collected before the plan is built, so all branches and retries use the same ones.
    """
    # Adding zero normalises -0.0 to 0.0; otherwise the two would fall into different ranges.
    numeric_df = df.selectExpr(
        key, *(f"double(`{name}`) + 0D AS value_{i}" for i, name in enumerate(columns))
    )
    input_cols, output_cols = (
        [f"{prefix}_{i}" for i in range(len(columns))] for prefix in ("value", "range")
    )
    long_df = numeric_df.select(
        F.posexplode(F.array(*input_cols)).alias("column_no", "value")
    )
    n_boundaries = min(
        max(2 * get_shuffle_partitions(numeric_df.sparkSession), MIN_RANGE_BOUNDARIES),
        MAX_RANGE_BOUNDARIES,
    )
    quantiles_df = approximate_group_quantiles(
        long_df,
        "column_no",
        [step / n_boundaries for step in range(1, n_boundaries + 1)],
        8 * n_boundaries,
    )
    splits = [{-math.inf, 0.0, math.inf} for _ in columns]
    for row in quantiles_df.collect():
        splits[row.column_no].update(
            row.quantiles,
            (math.nextafter(boundary, math.inf) for boundary in row.quantiles),
        )
    bucketizer = Bucketizer(
        splitsArray=list(map(sorted, splits)),
        inputCols=input_cols,
        outputCols=output_cols,
    )
    return bucketizer.setHandleInvalid("keep").transform(numeric_df)


def unpivot_range_buckets(
    bucketed_df: DataFrame, id_cols: Sequence[str], n_columns: int
) -> DataFrame:
    """Unpivot ``with_range_buckets`` output to ``id_cols``, column_no, value and range_no, dropping missing values."""
    stack_args = ", ".join(f"{i}, value_{i}, int(range_{i})" for i in range(n_columns))
    long_df = bucketed_df.selectExpr(
        *id_cols, f"stack({n_columns}, {stack_args}) AS (column_no, value, range_no)"
    )
    return long_df.filter(~is_missing("value"))
