"""Queries for revenue by time period and country, and for daily revenue anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronmap.operators import quality, revenue
from patronmap.queries.lines import SALE_LINES_SQL, read_sales


def _compute_trend(sales: DataFrame) -> DataFrame:
    return revenue.with_revenue_trend(revenue.compute_daily_revenue(sales))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and overall KPIs, using approximate distinct counts of customers, invoices and products."""
    return quality.compute_approximate_kpis(read_sales(spark, data_dir))


DAILY_REVENUE_SQL = f"""
SELECT sale_date, sum(amount) AS revenue, count(DISTINCT invoice_no) AS invoices FROM ({SALE_LINES_SQL}) GROUP BY ALL
"""


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross revenue and invoice count per trading day."""
    return revenue.compute_daily_revenue(read_sales(spark, data_dir))


WEEKDAY_REVENUE_SQL = f"""
SELECT isodow(sale_date)::INT AS weekday_no, weekday_name, sum(amount) AS revenue FROM ({SALE_LINES_SQL}) GROUP BY ALL
"""


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross revenue per day of the week."""
    return revenue.compute_revenue_by_weekday(read_sales(spark, data_dir))


HOURLY_REVENUE_SQL = (
    f"SELECT sale_hour, sum(amount) AS revenue FROM ({SALE_LINES_SQL}) GROUP BY ALL"
)


def revenue_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross revenue per hour of the day."""
    return revenue.compute_revenue_by_hour(read_sales(spark, data_dir))


TOP_COUNTRIES_SQL = f"""
SELECT *, revenue / sum(revenue) OVER () AS share,
    (rank() OVER (ORDER BY round(revenue * 100) DESC))::INT AS revenue_rank
FROM (SELECT country, sum(amount) AS revenue FROM ({SALE_LINES_SQL}) GROUP BY ALL) QUALIFY revenue_rank <= 10
"""


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by gross revenue, with each country's share of the total."""
    return revenue.get_top_countries(read_sales(spark, data_dir))


REVENUE_TREND_SQL = f"""
WITH days AS (
    SELECT *, row_number() OVER (ORDER BY sale_date) AS day_no, greatest(count(*) OVER () // 5, 1) AS q
    FROM ({DAILY_REVENUE_SQL})
), near AS (
    SELECT own.sale_date, own.revenue, own.q, other.revenue AS y, other.sale_date - own.sale_date AS d
    FROM days AS own JOIN days AS other ON other.day_no BETWEEN own.day_no - own.q AND own.day_no + own.q
), scaled AS (
    SELECT *, d / greatest(list_sort(list(abs(d)) OVER (PARTITION BY sale_date))[q], 1) AS u FROM near
), moments AS (
    SELECT sale_date, revenue, count(*) AS weighted_days, sum(w) AS s0, sum(w * u) AS s1, sum(w * u ^ 2) AS s2,
        sum(w * u ^ 3) AS s3, sum(w * u ^ 4) AS s4, sum(w * y) AS t0, sum(w * u * y) AS t1, sum(w * u ^ 2 * y) AS t2
    FROM (SELECT *, (1 - abs(u) ^ 3) ^ 3 AS w FROM scaled WHERE abs(u) < 1) GROUP BY ALL
)
SELECT sale_date, revenue,
    CASE WHEN weighted_days <= 3 THEN revenue
        ELSE (t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2))
            / (s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2))
    END AS trend,
    revenue - trend AS residual
FROM moments
"""


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with its local quadratic (LOESS) trend and residual."""
    return _compute_trend(read_sales(spark, data_dir)).drop("invoices")


ANOMALY_DAYS_SQL = f"""
SELECT sale_date, (row_number() OVER (ORDER BY round(residual * 100) DESC, sale_date))::INT AS spike_rank,
    fitted.revenue, invoices, trend, residual
FROM ({REVENUE_TREND_SQL}) AS fitted JOIN ({DAILY_REVENUE_SQL}) USING (sale_date) QUALIFY spike_rank <= 6
"""
_ANOMALY_SALES_SQL = f"SELECT * FROM ({SALE_LINES_SQL}) WHERE sale_date IN (SELECT sale_date FROM ({ANOMALY_DAYS_SQL}))"


def anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six days with the highest residuals from the revenue trend."""
    anomalies = revenue.get_anomaly_days(_compute_trend(read_sales(spark, data_dir)))
    return anomalies.select(
        "sale_date", "spike_rank", "revenue", "invoices", "trend", "residual"
    )


ANOMALY_INVOICES_SQL = f"""
SELECT (row_number() OVER (
    ORDER BY round(invoice_revenue * 100) DESC, sale_date, invoice_no, customer_id, country NULLS LAST
))::INT AS invoice_rank, *
FROM (
    SELECT sale_date, invoice_no, customer_id, country, sum(amount) AS invoice_revenue, count(*) AS line_items
    FROM ({_ANOMALY_SALES_SQL}) GROUP BY ALL
) QUALIFY invoice_rank <= 10
"""


def anomaly_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten invoices by revenue across the six anomaly days."""
    sales = read_sales(spark, data_dir)
    return revenue.get_anomaly_invoices(
        sales, revenue.collect_anomaly_dates(_compute_trend(sales))
    )


ANOMALY_PRODUCTS_SQL = f"""
SELECT (row_number() OVER (
    ORDER BY round(revenue * 100) DESC, stock_code NULLS LAST, description
))::INT AS product_rank, *
FROM (
    SELECT stock_code, description,
        if(length(description) > 35, left(description, 32) || '...', description) AS short_description,
        sum(amount) AS revenue, sum(quantity)::BIGINT AS quantity, count(DISTINCT invoice_no) AS invoices
    FROM ({_ANOMALY_SALES_SQL}) GROUP BY stock_code, description
) QUALIFY product_rank <= 8
"""


def anomaly_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight products by revenue across the six anomaly days."""
    sales = read_sales(spark, data_dir)
    return revenue.get_anomaly_products(
        sales, revenue.collect_anomaly_dates(_compute_trend(sales))
    )
