"""Streaming queries, each run from a fresh checkpoint over its entire input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronmap.queries.customers import CUSTOMER_FEATURES_SQL
from patronmap.queries.lines import (
    ACCEPTED_RECORDS_SQL,
    IS_CANCELLATION_SQL,
    IS_SALE_SQL,
    clean_lines_sql,
    union_lines,
)
from patronmap.queries.scoring import SCORED_COLUMNS, scored_sql
from patronmap.sources.model_store import load_model
from patronmap.sources.schemas import (
    INVOICE_EXPORTS,
    INVOICE_LINES,
    CUSTOMER_KEY,
    NEW_CUSTOMERS,
)
from patronmap.sources.store import TableStore
from patronmap.streaming import jobs
from patronmap.streaming.tables import read_stream

DELIVERED_LINES_SQL = f"""
SELECT CASE WHEN {IS_CANCELLATION_SQL} THEN 'cancellation' ELSE 'sale' END AS line_type, *
FROM ({clean_lines_sql(f"({ACCEPTED_RECORDS_SQL})")}) WHERE {IS_CANCELLATION_SQL} OR {IS_SALE_SQL}
"""


def stream_clean_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and clean a stream of invoice exports, and return the appended sale and cancellation lines."""
    exports = read_stream(TableStore(spark, data_dir), INVOICE_EXPORTS)
    return union_lines(
        *jobs.clean_deliveries(exports, TableStore.at(spark, output_dir, "live-lines")),
        "line_type",
    )


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily revenue from a stream of invoice lines, and return the stored daily totals."""
    lines = read_stream(TableStore(spark, data_dir), INVOICE_LINES)
    return jobs.track_daily_revenue(
        lines, TableStore.at(spark, output_dir, "live-revenue")
    )


CURRENT_RFM_SQL = f"""
SELECT customer_id, last_purchase, recency, frequency, gross_monetary, return_value_abs, net_monetary
FROM ({CUSTOMER_FEATURES_SQL})
"""


def stream_customer_rfm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update customer totals from a stream of invoice lines, and return each buyer's RFM metrics."""
    lines = read_stream(TableStore(spark, data_dir), INVOICE_LINES)
    return jobs.track_customers(
        lines, TableStore.at(spark, output_dir, "live-customers")
    )


SCORED_REQUESTS_SQL = f"""
SELECT customer_id, {", ".join(SCORED_COLUMNS)} FROM ({scored_sql("new_customers")}) WHERE customer_id IS NOT NULL
"""


def stream_score_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score a stream of feature rows with the latest model, and return the appended rows."""
    input_store = TableStore(spark, data_dir)
    output_store = TableStore.at(spark, output_dir, "live-scores")
    scored_df = jobs.score_customer_stream(
        read_stream(input_store, NEW_CUSTOMERS), load_model(input_store), output_store
    )
    return scored_df.select(CUSTOMER_KEY, *SCORED_COLUMNS)
