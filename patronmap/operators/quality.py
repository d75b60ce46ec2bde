"""Data quality metrics and KPIs for the cleaned data, combining single-row aggregates with scalar subqueries."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronmap.config import DEFAULTS
from patronmap.functions.numeric import sum_or_zero
from patronmap.operators.cleaning import ORDER_COLUMNS, estimate_partition_count
from patronmap.operators.features import SaleTotals
from patronmap.operators.quantiles import summarise_groups
from patronmap.operators.reshape import unpivot_features
from patronmap.session import repartition_by_keys
from patronmap.sources.schemas import CUSTOMER_KEY

# 2**14 registers per HyperLogLog sketch give a standard error of 0.8%.
SKETCH_PRECISION = 14


def quality_summary(
    sales: SaleTotals,
    cancellations: DataFrame,
    features: DataFrame,
    winsor_quantile: float = DEFAULTS.features.winsor_quantile,
) -> DataFrame:
    """Return one row of counts and data quality metrics for the cleaned line items and their derived features."""
    price_stats = summarise_groups(
        unpivot_features(features, ["avg_unit_price"]),
        ["feature"],
        [0.5, 0.9, winsor_quantile],
    )
    row_null_count = reduce(
        add, (F.isnull(name).cast("int") for name in features.columns)
    )
    customer_metrics = F.struct(
        F.avg("gross_monetary").alias("mean_gross"),
        F.avg("net_monetary").alias("mean_net"),
        F.avg("return_value_abs").alias("mean_returned"),
        sum_or_zero(row_null_count).alias("null_cells"),
        F.count_if(F.col("net_monetary") <= 0).alias("nonpositive_net_customers"),
        F.count_if(F.col("frequency") == 1).alias("one_time_buyers"),
    )
    line_metrics_df = sales.orders.agg(
        F.min("first_purchase").alias("first_sale"),
        F.max("last_purchase").alias("last_sale"),
        sum_or_zero("lines").alias("sale_line_count"),
    )
    distinct_counts = F.struct(
        F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct(CUSTOMER_KEY).alias("customers"),
        F.count_distinct("country").alias("countries"),
    )
    return line_metrics_df.withColumns(
        {
            "cancellation_line_count": cancellations.select(F.count("*")).scalar(),
            "distinct_counts": sales.orders.select(distinct_counts).scalar(),
            "products": sales.variety.select(
                F.count_if(F.isnull(CUSTOMER_KEY))
            ).scalar(),
            "prices": price_stats.select("quantiles").scalar(),
            "customer_figures": features.select(customer_metrics).scalar(),
        }
    ).select(
        *line_metrics_df.columns,
        "cancellation_line_count",
        "distinct_counts.invoices",
        "products",
        "distinct_counts.customers",
        "distinct_counts.countries",
        *(
            F.get("prices", i).alias(name)
            for i, name in enumerate(("price_median", "price_p90", "winsor_cap"))
        ),
        "customer_figures.*",
    )


def _volume_metrics(lines: DataFrame, value: Column) -> Column:
    """Return a struct of invoice count, line count and total value. The partition count scales with input size."""
    totals = [sum_or_zero(name).alias(name) for name in ("lines", "value")]
    orders = lines.groupBy(*ORDER_COLUMNS).agg(
        F.count("*").alias("lines"), F.sum(value).alias("value")
    )
    invoices = (
        repartition_by_keys(orders, estimate_partition_count(lines), "invoice_no")
        .groupBy("invoice_no")
        .agg(*totals)
    )
    return invoices.select(
        F.struct(F.count("invoice_no").alias("invoices"), *totals)
    ).scalar()


def compute_revenue_kpis(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Return nine revenue KPIs as (metric, value) rows.

    Returns from customers with no purchases are included, so net revenue can be below the sum of customer net spend.
    """
    totals_df = sales.agg(
        F.count_distinct(CUSTOMER_KEY).alias("customers"),
        F.count_distinct("stock_code").alias("products"),
    ).withColumns(
        {
            "returned": _volume_metrics(cancellations, F.abs("amount")),
            "sold": _volume_metrics(sales, F.col("amount")),
        }
    )
    metrics = {
        "customers": F.col("customers"),
        "invoices": F.col("sold.invoices"),
        "cancelled_invoices": F.col("returned.invoices"),
        "unique_products": F.col("products"),
        "line_items": F.col("sold.lines"),
        "gross_revenue": F.col("sold.value"),
        "return_value_abs": F.col("returned.value"),
        "net_revenue": F.col("sold.value") - F.col("returned.value"),
        "return_value_rate": F.try_divide("returned.value", "sold.value"),
    }
    wide_df = totals_df.select(
        *(value.cast("double").alias(name) for name, value in metrics.items())
    )
    return wide_df.unpivot([], list(metrics), "metric", "value")


def compute_approximate_kpis(sales: DataFrame) -> DataFrame:
    """Return exact line counts and revenue, and approximate distinct customers, invoices and products, per month.

    Each line is added to one month's HyperLogLog sketches, which are merged to produce the overall 'all' row.
    """
    distinct_cols = {
        "customers": CUSTOMER_KEY,
        "invoices": "invoice_no",
        "products": "stock_code",
    }

    def build_hll_sketch(column: str) -> Column:
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_PRECISION
        )

    monthly_df = sales.groupBy(F.trunc("sale_date", "month").alias("month")).agg(
        F.count("*").alias("line_items"),
        F.sum("amount").alias("gross_revenue"),
        *(
            build_hll_sketch(column).alias(name)
            for name, column in distinct_cols.items()
        ),
    )
    periods = F.array(
        F.substring_index(F.col("month").cast("string"), "-", 2), F.lit("all")
    )
    overall_placeholder_df = sales.sparkSession.range(1).select(
        F.lit("all").alias("period")
    )
    return (
        monthly_df.withColumn("period", F.explode(periods))
        .unionByName(overall_placeholder_df, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            sum_or_zero("line_items").alias("line_items"),
            sum_or_zero("gross_revenue").alias("gross_revenue"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_cols
            ),
        )
    )
