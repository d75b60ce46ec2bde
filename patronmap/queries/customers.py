"""Customer-level aggregations of invoice lines: orders, returns and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronmap.config import Paths, Settings
from patronmap.operators import features, quality
from patronmap.operators.features import LOG_TRANSFORM_COLUMNS
from patronmap.plans import prepare
from patronmap.plans.deliveries import merge_deliveries
from patronmap.queries.lines import (
    ACCEPTED_RECORDS_SQL,
    CANCELLATION_LINES_SQL,
    IS_CANCELLATION_SQL,
    IS_SALE_SQL,
    SALE_LINES_SQL,
    clean_lines_sql,
    read_clean_lines,
    read_sales,
)
from patronmap.session import new_work_dir
from patronmap.sources.schemas import FEATURES, INVOICE_EXPORTS, INVOICE_LINES
from patronmap.sources.store import TableStore, open_stores, read_table


def features_sql(
    relation: str, price_cap: str = "quantile_cont(avg_unit_price, 0.99) OVER ()"
) -> str:
    """Return SQL that builds the feature table from the raw invoice lines in ``relation``."""
    log_exprs = ", ".join(
        f"sign({name}) * ln(1 + abs({name})) AS log_{name}"
        for name in LOG_TRANSFORM_COLUMNS
    )
    return f"""
    WITH kept AS ({clean_lines_sql(relation)}), sales AS (SELECT * FROM kept WHERE {IS_SALE_SQL}),
    purchases AS (
        SELECT customer_id, count(DISTINCT invoice_no) AS frequency, sum(amount) AS gross_monetary,
            sum(quantity)::BIGINT AS total_quantity, count(DISTINCT stock_code) AS unique_products,
            min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase
        FROM sales GROUP BY ALL
    ), returns AS (
        SELECT customer_id, count(DISTINCT invoice_no) AS cancelled, sum(abs(amount)) AS returned
        FROM kept WHERE {IS_CANCELLATION_SQL} GROUP BY ALL
    ), countries AS (
        SELECT customer_id, country FROM sales WHERE country IS NOT NULL GROUP BY customer_id, country
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, country) = 1
    ), measures AS (
        SELECT *,
            1 + (max(epoch_us(last_purchase)) OVER () - epoch_us(last_purchase)) // 86400000000 AS recency,
            (epoch_us(last_purchase) - epoch_us(first_purchase)) // 86400000000 AS tenure_days,
            (frequency = 1)::INT AS single_purchase,
            gross_monetary / total_quantity AS avg_unit_price,
            gross_monetary / frequency AS avg_order_value,
            total_quantity / frequency AS avg_order_items,
            coalesce(cancelled, 0) AS return_invoices,
            coalesce(returned, 0) AS return_value_abs,
            round(gross_monetary - return_value_abs, 6) AS net_monetary,
            return_invoices / (frequency + return_invoices) AS return_rate,
            return_value_abs / gross_monetary AS return_value_rate
        FROM purchases LEFT JOIN returns USING (customer_id) LEFT JOIN countries USING (customer_id)
    )
    SELECT {", ".join(FEATURES.columns)} FROM (
        SELECT *, least(avg_unit_price, {price_cap}) AS avg_unit_price_winsor, {log_exprs},
            gross_monetary AS monetary, log_gross_monetary AS log_monetary
        FROM measures
    )"""


CUSTOMER_FEATURES_SQL = features_sql("invoice_lines")


def prepare_customer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the data preparation stage and return the feature table it writes."""
    settings = Settings(
        paths=Paths(data_dir, output_dir or new_work_dir(spark, "prepare"))
    )
    return prepare.prepare_customer_features(
        *open_stores(spark, settings.paths), settings
    ).features


MERGED_FEATURES_SQL = features_sql(
    f"(SELECT * FROM invoice_lines UNION ALL {ACCEPTED_RECORDS_SQL})"
)


def merge_invoice_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned invoice lines and their features, merge in the invoice exports, and return the updated features."""
    store = TableStore.at(spark, output_dir, "merge")
    lines = prepare.write_clean_lines(read_table(spark, data_dir, INVOICE_LINES), store)
    prepare.write_features(features.build_customer_features(*lines), store)
    return merge_deliveries(read_table(spark, data_dir, INVOICE_EXPORTS), store)


QUALITY_SUMMARY_SQL = f"""
SELECT * FROM (
    SELECT min(invoice_date) AS first_sale, max(invoice_date) AS last_sale, count(*) AS sale_line_count,
        (SELECT count(*) FROM ({CANCELLATION_LINES_SQL})) AS cancellation_line_count,
        count(DISTINCT invoice_no) AS invoices, count(DISTINCT stock_code) AS products,
        count(DISTINCT customer_id) AS customers, count(DISTINCT country) AS countries
    FROM ({SALE_LINES_SQL})
) POSITIONAL JOIN (
    SELECT quantile_cont(avg_unit_price, 0.5) AS price_median, quantile_cont(avg_unit_price, 0.9) AS price_p90,
        quantile_cont(avg_unit_price, 0.99) AS winsor_cap, avg(gross_monetary) AS mean_gross,
        avg(net_monetary) AS mean_net, avg(return_value_abs) AS mean_returned,
        coalesce(sum({len(FEATURES.columns)} - list_count([UNPACK(COLUMNS(*)::VARCHAR)])), 0)::BIGINT AS null_cells,
        count(*) FILTER (net_monetary <= 0) AS nonpositive_net_customers,
        count(*) FILTER (frequency = 1) AS one_time_buyers
    FROM ({CUSTOMER_FEATURES_SQL})
)
"""


def quality_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a single row of counts and data quality metrics for the cleaned lines and their features."""
    sales, cancellations = read_clean_lines(spark, data_dir)
    totals = features.SaleTotals.of(sales).materialized()
    summary = quality.quality_summary(
        totals, cancellations, features.build_customer_features(totals, cancellations)
    )
    return TableStore.at(spark, output_dir, "quality").write(
        prepare.QUALITY_SUMMARY, summary
    )


RFM_SQL = f"""
SELECT customer_id, max(max(invoice_date)) OVER () + INTERVAL 24 HOUR AS snapshot,
    (epoch_us(snapshot) - epoch_us(max(invoice_date))) // 86400000000 AS recency,
    count(DISTINCT invoice_no) AS frequency, sum(amount) AS gross_monetary
FROM ({SALE_LINES_SQL}) GROUP BY customer_id
"""


def rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and gross spend for each customer with a sale."""
    return features.compute_rfm(read_sales(spark, data_dir))


ORDER_TOTALS_SQL = f"""
SELECT customer_id, invoice_no, sum(amount) AS order_value, sum(quantity)::BIGINT AS order_items
FROM ({SALE_LINES_SQL}) GROUP BY ALL
"""


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total value and quantity of each order."""
    return features.aggregate_orders(read_sales(spark, data_dir))


ORDER_AVERAGES_SQL = f"""
SELECT customer_id, avg(order_value) AS avg_order_value, avg(order_items) AS avg_order_items
FROM ({ORDER_TOTALS_SQL}) GROUP BY ALL
"""


def order_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value and average units per order for each customer with a sale."""
    return features.compute_order_averages(order_totals(spark, data_dir))


CUSTOMER_RETURNS_SQL = f"""
SELECT customer_id, return_invoices, return_value_abs, coalesce(orders, 0) AS frequency,
    coalesce(spend, 0) AS gross_monetary, round(gross_monetary - return_value_abs, 6) AS net_monetary,
    return_invoices / (frequency + return_invoices) AS return_rate, return_value_abs / spend AS return_value_rate
FROM (
    SELECT customer_id, count(DISTINCT invoice_no) AS return_invoices, coalesce(sum(abs(amount)), 0) AS return_value_abs
    FROM ({CANCELLATION_LINES_SQL}) GROUP BY ALL
) LEFT JOIN (SELECT customer_id, frequency AS orders, gross_monetary AS spend FROM ({RFM_SQL})) USING (customer_id)
"""


def customer_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return totals, net spend and return rates for each customer with a cancellation."""
    return features.compute_customer_returns(*read_clean_lines(spark, data_dir))


LINE_AVERAGES_SQL = f"""
SELECT customer_id, avg(unit_price) AS avg_line_price, avg(amount) AS avg_basket_value,
    (epoch_us(max(invoice_date)) - epoch_us(min(invoice_date))) // 1000000 AS tenure_seconds
FROM ({SALE_LINES_SQL}) GROUP BY ALL
"""


def line_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted average unit price, average line value and tenure in seconds for each customer with a sale."""
    return features.compute_line_averages(read_sales(spark, data_dir))
