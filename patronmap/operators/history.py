"""Point-in-time customer features as of each month end.

To avoid scanning the transaction lines once per month, they are aggregated to monthly increments per customer, with
each invoice or product counted in the month it first appears. Running totals over that much smaller table then give
every snapshot at once. The partition count of each shuffle scales with the number of lines.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronmap.functions.numeric import whole_days_between
from patronmap.operators.cleaning import ORDER_COLUMNS, estimate_partition_count
from patronmap.operators.features import (
    latest_snapshot,
    with_log_features,
    with_net_spend_and_return_rates,
    with_purchase_ratios,
    winsorize,
)
from patronmap.session import repartition_by_keys, materialize
from patronmap.sources.schemas import CUSTOMER_KEY

ADDITIVE_COLUMNS = (
    "frequency",
    "unique_products",
    "gross_monetary",
    "total_quantity",
    "return_invoices",
    "return_value_abs",
)


def _aggregate_monthly_increments(
    sales: DataFrame, cancellations: DataFrame, num_partitions: int
) -> DataFrame:
    month = F.trunc(F.col("invoice_date").cast("date"), "month").alias("month")
    is_new_invoice = (
        F.row_number().over(
            Window.partitionBy(CUSTOMER_KEY, "invoice_no").orderBy("month")
        )
        == 1
    ).cast("long")

    def aggregate_orders(lines: DataFrame, *aggregations: Column) -> DataFrame:
        return repartition_by_keys(
            lines.groupBy(*ORDER_COLUMNS).agg(*aggregations).select("*", month),
            num_partitions,
            CUSTOMER_KEY,
            "invoice_no",
        )

    purchases = aggregate_orders(
        sales,
        F.sum("amount").alias("gross_monetary"),
        F.sum("quantity").alias("total_quantity"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
    )
    returns = aggregate_orders(
        cancellations, F.sum(F.abs("amount")).alias("return_value_abs")
    )
    order_products = (
        sales.filter(F.isnotnull("stock_code"))
        .select(*ORDER_COLUMNS, "stock_code")
        .distinct()
    )
    product_months = repartition_by_keys(
        order_products.select(CUSTOMER_KEY, "stock_code", month),
        num_partitions,
        CUSTOMER_KEY,
        "stock_code",
    )
    first_product_months = product_months.groupBy(CUSTOMER_KEY, "stock_code").agg(
        F.min("month").alias("month")
    )
    increment_dfs = (
        purchases.withColumn("frequency", is_new_invoice),
        returns.withColumn("return_invoices", is_new_invoice),
        first_product_months.withColumn("unique_products", F.lit(1)),
    )
    increments = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), increment_dfs
    )
    return (
        repartition_by_keys(increments, num_partitions, CUSTOMER_KEY, "month")
        .groupBy(CUSTOMER_KEY, "month")
        .agg(
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
            *(F.sum(name).alias(name) for name in ADDITIVE_COLUMNS),
        )
    )


def build_monthly_features(
    sales: DataFrame, cancellations: DataFrame, price_cap: float
) -> DataFrame:
    """Build numeric features for each snapshot_month with a sale and each customer with a purchase by that month's end.

    Features use only lines dated in or before that month, and recency is measured from that month's latest sale.
    """
    num_partitions = estimate_partition_count(sales)
    increments = materialize(
        _aggregate_monthly_increments(sales, cancellations, num_partitions)
    )
    snapshots = increments.groupBy(F.col("month").alias("snapshot_month")).agg(
        latest_snapshot().alias("snapshot")
    )
    calendar = (
        snapshots.filter(F.isnotnull("snapshot"))
        .select(F.collect_list(F.struct("*")))
        .scalar()
    )

    cumulative_window = Window.partitionBy(CUSTOMER_KEY).orderBy("month")
    running_columns = {
        name: F.coalesce(F.sum(name).over(cumulative_window), F.lit(0))
        for name in ADDITIVE_COLUMNS
    } | {
        "first_purchase": F.min("first_purchase").over(cumulative_window),
        "last_purchase": F.max("last_purchase").over(cumulative_window),
        "until": F.lead("month").over(cumulative_window),
        "calendar": calendar,
    }

    def is_in_validity_period(calendar_entry: Column) -> Column:
        snapshot_month = calendar_entry["snapshot_month"]
        return (snapshot_month >= F.col("month")) & (
            F.isnull("until") | (snapshot_month < F.col("until"))
        )

    totals = (
        repartition_by_keys(increments, num_partitions, CUSTOMER_KEY)
        .withColumns(running_columns)
        .filter(F.isnotnull("first_purchase"))
        .select(
            F.inline(F.filter("calendar", is_in_validity_period)),
            CUSTOMER_KEY,
            "first_purchase",
            "last_purchase",
            *ADDITIVE_COLUMNS,
        )
        .withColumn("recency", whole_days_between("last_purchase", "snapshot"))
    )
    return with_log_features(
        winsorize(
            with_net_spend_and_return_rates(with_purchase_ratios(totals)),
            "avg_unit_price",
            1,
            price_cap,
        )
    )
