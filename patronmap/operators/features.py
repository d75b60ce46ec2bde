"""Aggregate clean invoice lines into one row of features per customer.

Every aggregation runs a map-side combine before its shuffle, and distinct counts are keyed by customer and value.
This avoids skew, since no single task has to hold all the lines of a high-volume customer.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronmap.config import DEFAULTS
from patronmap.functions.numeric import (
    seconds_between,
    round_money,
    signed_log1p,
    sum_or_zero,
    whole_days_between,
)
from patronmap.operators.quantiles import compute_exact_quantile
from patronmap.session import materialize, run_concurrently
from patronmap.sources.schemas import FEATURES, CUSTOMER_KEY

# Aggregates that depend only on a customer's own lines. All other features are derived from these and two global
# values: the price cap and the snapshot.
TOTAL_COLUMNS = (
    "customer_id",
    "frequency",
    "unique_products",
    "gross_monetary",
    "total_quantity",
    "first_purchase",
    "last_purchase",
    "country",
    "return_invoices",
    "return_value_abs",
)

# Long-tailed features that also get a log-transformed column.
LOG_TRANSFORM_COLUMNS = (
    "recency",
    "frequency",
    "gross_monetary",
    "total_quantity",
    "unique_products",
    "avg_order_value",
    "net_monetary",
)


def latest_snapshot() -> Column:
    """Return an aggregate over customers for the recency reference timestamp: 24 hours after the latest sale."""
    return F.max("last_purchase") + F.expr("INTERVAL 24 HOURS")


def aggregate_orders(sales: DataFrame) -> DataFrame:
    """Sum the value and units of each order. An invoice number shared by two customers counts as two orders."""
    return sales.groupBy(CUSTOMER_KEY, "invoice_no").agg(
        F.sum("amount").alias("order_value"), F.sum("quantity").alias("order_items")
    )


def compute_order_averages(orders: DataFrame) -> DataFrame:
    """Compute each customer's mean order value and mean units per order."""
    return orders.groupBy(CUSTOMER_KEY).agg(
        F.avg("order_value").alias("avg_order_value"),
        F.avg("order_items").alias("avg_order_items"),
    )


def _aggregate_orders_and_spend(sales: DataFrame) -> DataFrame:
    return sales.groupBy(CUSTOMER_KEY).agg(
        F.max("invoice_date").alias("last_purchase"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("amount").alias("gross_monetary"),
    )


def with_recency(customers: DataFrame, snapshot: datetime | None = None) -> DataFrame:
    """Add the snapshot (by default 24 hours after the latest last_purchase) and recency in whole days."""
    if snapshot is None:
        snapshot_ts = customers.select(latest_snapshot()).scalar()
    else:
        snapshot_ts = F.lit(snapshot.isoformat()).cast("timestamp_ntz")
    return customers.withColumns(
        {
            "snapshot": snapshot_ts,
            "recency": whole_days_between("last_purchase", snapshot_ts),
        }
    )


def compute_rfm(sales: DataFrame) -> DataFrame:
    """Compute each customer's recency in whole days, distinct invoice count and gross spend, plus the snapshot."""
    customers = with_recency(materialize(_aggregate_orders_and_spend(sales)))
    return customers.select(
        CUSTOMER_KEY, "snapshot", "recency", "frequency", "gross_monetary"
    )


def compute_line_averages(sales: DataFrame) -> DataFrame:
    """Compute each customer's unweighted mean unit price, mean line amount and tenure in seconds."""
    return sales.groupBy(CUSTOMER_KEY).agg(
        F.avg("unit_price").alias("avg_line_price"),
        F.avg("amount").alias("avg_basket_value"),
        seconds_between(F.min("invoice_date"), F.max("invoice_date")).alias(
            "tenure_seconds"
        ),
    )


class SaleTotals(NamedTuple):
    """Two small pre-aggregations of the sale lines, used to derive features and summaries. Each takes one scan.

    ``orders`` has one row per customer, invoice and country. ``variety`` has one row per customer with their
    unique_products count, plus one row per product with a null customer id.
    """

    orders: DataFrame
    variety: DataFrame

    @classmethod
    def of(cls, sales: DataFrame) -> SaleTotals:
        orders = sales.groupBy(CUSTOMER_KEY, "invoice_no", "country").agg(
            F.count("*").alias("lines"),
            F.sum("amount").alias("gross_monetary"),
            F.sum("quantity").alias("total_quantity"),
            F.min("invoice_date").alias("first_purchase"),
            F.max("invoice_date").alias("last_purchase"),
        )
        customer_products = (
            sales.filter(F.isnotnull("stock_code"))
            .select(CUSTOMER_KEY, "stock_code")
            .distinct()
        )
        grouped = customer_products.groupingSets(
            [[CUSTOMER_KEY], ["stock_code"]], CUSTOMER_KEY, "stock_code"
        )
        product_counts = grouped.agg(F.count("*").alias("unique_products"))
        return cls(orders, product_counts.drop("stock_code"))

    def materialized(self) -> SaleTotals:
        """Materialize both aggregates so they can be reused without recomputation."""
        return SaleTotals(
            *run_concurrently(
                self.orders.sparkSession, *(partial(materialize, df) for df in self)
            )
        )


def aggregate_purchases(sale_totals: SaleTotals) -> DataFrame:
    """Aggregate each customer's orders, products, spend, units, first and last purchase, and most frequent country.

    The most frequent country is the one with the most lines, with ties broken by code point order.
    """
    agg_exprs = [
        *(
            F.sum(name).alias(name)
            for name in ("frequency", "gross_monetary", "total_quantity")
        ),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
    ]
    # Count an invoice that spans several countries only once, under the first country in sort order.
    is_first_invoice_row = F.isnotnull("invoice_no") & (
        F.rank().over(Window.partitionBy(CUSTOMER_KEY, "invoice_no").orderBy("country"))
        == 1
    )
    country_sort_key = F.when(
        F.isnotnull("country"), F.struct(-F.col("lines"), "country")
    )
    return (
        sale_totals.orders.withColumn("frequency", is_first_invoice_row.cast("int"))
        .groupBy(CUSTOMER_KEY, "country")
        .agg(*agg_exprs, F.sum("lines").alias("lines"))
        .groupBy(CUSTOMER_KEY)
        .agg(*agg_exprs, F.min(country_sort_key)["country"].alias("country"))
        .join(sale_totals.variety, CUSTOMER_KEY, "left")
        .fillna({"unique_products": 0})
    )


def aggregate_returns(cancellations: DataFrame) -> DataFrame:
    """Count cancelled invoices and sum absolute return amounts per customer, so opposite signs don't net out."""
    return cancellations.groupBy(CUSTOMER_KEY).agg(
        F.count_distinct("invoice_no").alias("return_invoices"),
        sum_or_zero(F.abs("amount")).alias("return_value_abs"),
    )


def compute_customer_totals(
    sales: DataFrame | SaleTotals, cancellations: DataFrame
) -> DataFrame:
    """Compute TOTAL_COLUMNS for every customer with a sale. Customers with only cancellations are excluded."""
    purchases = aggregate_purchases(
        sales if isinstance(sales, SaleTotals) else SaleTotals.of(sales)
    )
    totals = purchases.join(aggregate_returns(cancellations), CUSTOMER_KEY, "left")
    return totals.fillna(0, ["return_invoices", "return_value_abs"]).select(
        *TOTAL_COLUMNS
    )


def net_spend() -> Column:
    """Return gross spend minus returns, rounded to remove floating-point noise so a full return gives exactly 0."""
    return round_money(F.col("gross_monetary") - F.col("return_value_abs"))


def with_net_spend_and_return_rates(totals: DataFrame) -> DataFrame:
    """Add net spend, which can be negative, and the return rates by invoice count and by value."""
    return totals.withColumns(
        {
            "net_monetary": net_spend(),
            "return_rate": F.try_divide(
                "return_invoices", F.col("frequency") + F.col("return_invoices")
            ),
            "return_value_rate": F.try_divide("return_value_abs", "gross_monetary"),
        }
    )


def compute_customer_returns(sales: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Compute returns, net spend and return rates for every customer with a cancellation, even those with no sales."""
    purchases = _aggregate_orders_and_spend(sales).drop("last_purchase")
    totals = aggregate_returns(cancellations).join(purchases, CUSTOMER_KEY, "left")
    return with_net_spend_and_return_rates(
        totals.fillna(0, ["frequency", "gross_monetary"])
    )


def with_purchase_ratios(totals: DataFrame) -> DataFrame:
    """Add tenure, the single-purchase flag, the quantity-weighted unit price and the per-order averages."""
    return totals.withColumns(
        {
            "tenure_days": whole_days_between("first_purchase", "last_purchase"),
            "single_purchase": (F.col("frequency") == 1).cast("int"),
            "avg_unit_price": F.try_divide("gross_monetary", "total_quantity"),
            "avg_order_value": F.try_divide("gross_monetary", "frequency"),
            "avg_order_items": F.try_divide("total_quantity", "frequency"),
        }
    )


def winsorize(
    df: DataFrame, column: str, quantile: float, cap: float | None = None
) -> DataFrame:
    """Add ``<column>_winsor``: the column capped at ``cap``, which defaults to the column's exact ``quantile``."""
    upper_bound = F.lit(
        compute_exact_quantile(df, column, quantile) if cap is None else cap
    ).cast("double")
    return df.withColumn(
        f"{column}_winsor",
        F.when(F.col(column) > upper_bound, upper_bound).otherwise(F.col(column)),
    )


def with_log_features(
    df: DataFrame, columns: tuple[str, ...] = LOG_TRANSFORM_COLUMNS
) -> DataFrame:
    """Add ``log_<column>``, the signed log1p transform, for each column."""
    return df.withColumns({f"log_{name}": signed_log1p(name) for name in columns})


def features_from_totals(
    totals: DataFrame,
    winsor_quantile: float = DEFAULTS.features.winsor_quantile,
    price_cap: float | None = None,
    snapshot: datetime | None = None,
) -> DataFrame:
    """Build the full feature table from customer totals.

    The price cap and the snapshot are the only values that depend on all customers. Pass them to make new customers'
    features consistent with an earlier table. The totals are materialized, so the lines are read only once.
    """
    metrics_df = with_net_spend_and_return_rates(
        with_purchase_ratios(with_recency(materialize(totals), snapshot))
    )
    transformed_df = with_log_features(
        winsorize(metrics_df, "avg_unit_price", winsor_quantile, price_cap)
    )
    alias_columns = {
        "monetary": F.col("gross_monetary"),
        "log_monetary": F.col("log_gross_monetary"),
    }
    return transformed_df.withColumns(alias_columns).select(*FEATURES.columns)


def build_customer_features(
    sales: DataFrame | SaleTotals,
    cancellations: DataFrame,
    winsor_quantile: float = DEFAULTS.features.winsor_quantile,
    price_cap: float | None = None,
    snapshot: datetime | None = None,
) -> DataFrame:
    """Build the feature table for every customer with at least one sale line."""
    return features_from_totals(
        compute_customer_totals(sales, cancellations),
        winsor_quantile,
        price_cap,
        snapshot,
    )
