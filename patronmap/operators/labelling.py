"""Map clusters to segment labels, and add segments and personas to customers and sale lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronmap.functions.text import map_values, segment_letter
from patronmap.operators.quantiles import summarise_groups
from patronmap.operators.skew import salted_join_by_customer
from patronmap.sources.schemas import CUSTOMER_KEY


def rank_as_letter_desc(
    metric_column: str, tiebreak_column: str, within: Sequence[str] = ()
) -> Column:
    """Rank rows A, B, C, ... by descending ``metric_column``, nulls last. Expects one row per cluster."""
    return segment_letter(
        F.row_number().over(
            Window.partitionBy(*within).orderBy(F.desc(metric_column), tiebreak_column)
        )
    )


def _compute_cluster_medians(
    clustered_df: DataFrame, group_keys: Sequence[str], metric_column: str
) -> DataFrame:
    medians = summarise_groups(
        clustered_df.withColumn("value", F.col(metric_column)), group_keys, [0.5]
    )
    return medians.select(
        *group_keys,
        F.col("n").alias("customers"),
        F.get("quantiles", 0).alias("median_net"),
    )


def build_segment_label_map(
    clustered_df: DataFrame,
    within: Sequence[str] = (),
    keep: Sequence[str] = (),
    metric_column: str = "net_monetary",
) -> DataFrame:
    """Label each raw_cluster A, B, C, ... by descending median spend, breaking ties by the lower cluster number.

    Cluster numbers are arbitrary, but these labels keep their meaning across refits. The ranking is partitioned by
    the ``within`` columns. The ``keep`` columns are cluster-level attributes that are passed through to the output.
    """
    medians = _compute_cluster_medians(
        clustered_df, [*within, "raw_cluster", *keep], metric_column
    )
    return medians.withColumn(
        "segment", rank_as_letter_desc("median_net", "raw_cluster", within)
    )


def get_segment_letters(
    clustered_df: DataFrame, k: int, metric_column: str = "net_monetary"
) -> tuple[str, ...]:
    """Return the segment letters of clusters 1 to ``k``. A cluster with no spend values ranks last."""
    clusters = clustered_df.sparkSession.range(1, k + 1, numPartitions=1).select(
        F.col("id").alias("raw_cluster")
    )
    medians = clusters.join(
        F.broadcast(
            _compute_cluster_medians(clustered_df, ["raw_cluster"], metric_column)
        ),
        "raw_cluster",
        "left",
    )
    ranked_df = medians.select(
        "raw_cluster", rank_as_letter_desc("median_net", "raw_cluster")
    )
    return tuple(letter for _, letter in sorted(ranked_df.collect()))


def map_cluster_to_segment(raw_cluster: Column, letters: Sequence[str]) -> Column:
    """Map a 1-based cluster number to its segment letter."""
    return F.get(F.lit(list(letters)), raw_cluster - 1)


def build_cluster_assignments(
    clustered_df: DataFrame, letters: Sequence[str], source: str
) -> DataFrame:
    """Build the assignment table with each customer's segment and raw_cluster, the clustering method, and k."""
    return clustered_df.select(
        CUSTOMER_KEY,
        map_cluster_to_segment(F.col("raw_cluster"), letters).alias("segment"),
        "raw_cluster",
        F.lit(source).alias("cluster_source"),
        F.lit(len(letters)).alias("k"),
    )


def label_customers(customers: DataFrame, segments: DataFrame) -> DataFrame:
    """Inner join the segment onto a per-customer table, dropping customers missing from either side."""
    return customers.join(segments.select(CUSTOMER_KEY, "segment"), CUSTOMER_KEY)


def label_transactions(
    sales: DataFrame, segments: DataFrame, skewed_customers: DataFrame
) -> DataFrame:
    """Add the segment to the sale lines of labelled customers. ``skewed_customers`` comes from ``skew.find_skewed_customers``."""
    return salted_join_by_customer(
        sales, segments.select(CUSTOMER_KEY, "segment"), skewed_customers
    ).select(*sales.columns, "segment")


def attach_personas(labelled_df: DataFrame, personas: Mapping[str, str]) -> DataFrame:
    """Add each segment's persona, or null if it has none."""
    return labelled_df.withColumn("persona", map_values(F.col("segment"), personas))
