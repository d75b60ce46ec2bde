"""Model fitting, the five reports and the end-to-end pipeline. Each writes all its tables and returns the main one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from patronmap.config import CAMPAIGN_PERSONAS, VALUE_PERSONAS, Paths, Settings
from patronmap.operators.display import unpivot_display_cells
from patronmap.plans import fit, reports
from patronmap.plans.end_to_end import run_all
from patronmap.plans.prepare import write_clean_lines
from patronmap.queries.lines import (
    CANCELLATION_LINES_SQL,
    SALE_LINES_SQL,
    read_clean_lines,
    read_sales,
)
from patronmap.queries.segments import (
    LABELLED_SQL,
    SEGMENT_HEADLINE_SQL,
    persona_sql,
    read_labelled,
)
from patronmap.session import new_work_dir
from patronmap.sources.model_store import load_model
from patronmap.sources.schemas import (
    FEATURES,
    INVOICE_LINES,
    CUSTOMER_KEY,
    SCORES,
    SEGMENTS,
)
from patronmap.sources.store import TableStore, read_table


def fit_segmentation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the segmentation model on the stored features and return the segment assignments."""
    return fit.fit_segmentation(
        TableStore(spark, data_dir), TableStore.at(spark, output_dir, "fit")
    ).segments


def segment_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run data preparation, fitting, reporting and validation on raw invoice lines. Return the segmented customers."""
    settings = Settings(paths=Paths(data_dir, output_dir or new_work_dir(spark, "run")))
    return run_all(spark, settings).labelled.select(
        CUSTOMER_KEY, "recency", "frequency", "net_monetary", "segment", "persona"
    )


HEADLINE_FIGURES_SQL = f"""
UNPIVOT (
    SELECT COLUMNS(*)::DOUBLE FROM (
        SELECT *, gross_revenue - return_value_abs AS net_revenue,
            return_value_abs / nullif(gross_revenue, 0) AS return_value_rate
        FROM (
            SELECT count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS invoices,
                count(DISTINCT stock_code) AS unique_products, count(*) AS line_items,
                coalesce(sum(amount), 0) AS gross_revenue
            FROM ({SALE_LINES_SQL})
        ) POSITIONAL JOIN (
            SELECT count(DISTINCT invoice_no) AS cancelled_invoices, coalesce(sum(abs(amount)), 0) AS return_value_abs
            FROM ({CANCELLATION_LINES_SQL})
        )
    )
) ON COLUMNS(*) INTO NAME metric VALUE value
"""


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exploration report and return its nine headline metrics."""
    input_store = TableStore(spark, data_dir)
    output_store = TableStore.at(spark, output_dir, "exploration")
    sales, cancellations = write_clean_lines(
        input_store.read(INVOICE_LINES), output_store.folder("lines")
    )
    return reports.exploration_report(
        sales, cancellations, input_store.read(FEATURES), output_store
    )["headline"]


def component_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the PCA report and return the explained variance of each principal component."""
    features = read_table(spark, data_dir, FEATURES)
    return reports.component_report(
        features, TableStore.at(spark, output_dir, "components")
    )["variance"]


def clustering_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clustering report and return each customer's k-means and Ward clusters with their agreement."""
    scores = read_table(spark, data_dir, SCORES)
    features = read_table(spark, data_dir, FEATURES)
    return reports.clustering_report(
        scores, features, TableStore.at(spark, output_dir, "clustering")
    )["assignments"]


EXECUTIVE_SUMMARY_SQL = f"""
WITH renamed(stored_segment, segment) AS (
    SELECT segment, chr(64 + (row_number() OVER (ORDER BY median(log_net_monetary) DESC, segment))::INT)
    FROM {LABELLED_SQL} GROUP BY segment
), headline AS (SELECT * RENAME (segment AS stored_segment) FROM ({SEGMENT_HEADLINE_SQL}))
SELECT stored_segment, segment, {persona_sql(CAMPAIGN_PERSONAS)} AS persona, customers, pct_customers, revenue_net,
    pct_revenue, median_recency_d
FROM renamed JOIN headline USING (stored_segment)
"""


def profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the profile report and return its executive summary."""
    features = read_table(spark, data_dir, FEATURES)
    segments = read_table(spark, data_dir, SEGMENTS)
    sales = read_sales(spark, data_dir)
    output_store = TableStore.at(spark, output_dir, "profiles")
    return reports.profile_report(features, segments, sales, output_store)[
        "executive_summary"
    ]


PERSONA_TABLE_SQL = f"""
SELECT segment, {persona_sql(VALUE_PERSONAS)} AS persona, format('{{:,}}', customers) AS customers,
    format('{{:,.1f}}%', round_even(round(pct_customers * 1000, 10), 0) / 10 + 0) AS pct_customers,
    format('{{:,.1f}}%', round_even(round(pct_revenue * 1000, 10), 0) / 10 + 0) AS pct_revenue,
    replace(format('£{{:,}}', round_even(median_net_spend, 0)::BIGINT), '£-', '-£') AS median_net_spend,
    median_orders, trunc(median_recency_d)::BIGINT || ' d' AS median_recency
FROM ({SEGMENT_HEADLINE_SQL})
"""


def final_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the final report using only stored results and return its formatted persona table."""
    input_store = TableStore(spark, data_dir)
    features, segments, scores = map(input_store.read, (FEATURES, SEGMENTS, SCORES))
    output_store = TableStore.at(spark, output_dir, "final")
    return reports.final_report(
        features, segments, scores, load_model(input_store), output_store
    )["personas"]


def report_display_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the formatted headline figures, segment headline and executive summary. Return their cells as strings."""
    output_store = TableStore.at(spark, output_dir, "display")
    tables = reports.write_display_tables(
        *read_clean_lines(spark, data_dir), read_labelled(spark, data_dir), output_store
    )
    label_cols = {
        "headline_figures": "metric",
        "segment_headline": "segment",
        "executive_summary": "segment",
    }
    return reduce(
        DataFrame.union,
        (
            unpivot_display_cells(tables[name], name, label_col)
            for name, label_col in label_cols.items()
        ),
    )
