"""Salted joins between line items and a per-customer table, for data skewed towards a few customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.session import get_shuffle_partitions
from patronmap.sources.schemas import CUSTOMER_KEY, LINE_COLUMNS

SALT_BUCKETS_PER_PARTITION = 32
MAX_SALT_BUCKETS = 100_000


def find_skewed_customers(lines: DataFrame) -> DataFrame:
    """Return the customers whose line items need more than one salt bucket, with the bucket count in ``slices``.

    Their shares of the rows sum to at most 1, so fewer than MAX_SALT_BUCKETS customers are returned. Only the id
    column is read and approximate shares suffice, so raw lines work as well as cleaned ones and are cheaper to count.
    """
    total_buckets = min(
        SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(lines.sparkSession),
        MAX_SALT_BUCKETS,
    )
    counts = lines.filter(F.isnotnull(CUSTOMER_KEY)).groupBy(CUSTOMER_KEY).count()
    required_buckets = F.ceil(
        F.col("count") / counts.select(F.sum("count")).scalar() * total_buckets
    ).cast("int")
    return counts.select(CUSTOMER_KEY, required_buckets.alias("slices")).filter(
        F.col("slices") > 1
    )


def salted_join_by_customer(
    lines: DataFrame, customers: DataFrame, skewed_customers: DataFrame
) -> DataFrame:
    """Inner join ``lines`` to ``customers`` on the customer id, salting the join key for ``skewed_customers``.

    Only the skewed customers' rows are replicated, once per salt bucket. ``customers`` grows with the data, so the
    decision to broadcast it is left to Spark's size threshold.
    """

    def with_bucket_count(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(skewed_customers), CUSTOMER_KEY, "left").fillna(
            {"slices": 1}
        )

    salt = F.pmod(F.hash(*LINE_COLUMNS), F.col("slices"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    return (
        with_bucket_count(lines)
        .withColumn("slice", salt)
        .join(
            with_bucket_count(customers).withColumn("slice", all_salts),
            [CUSTOMER_KEY, "slice"],
        )
        .drop("slice", "slices")
    )
