"""Queries that ingest, clean, validate and stage invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmap.config import NON_PRODUCT_CODES
from patronmap.operators import cleaning, validation
from patronmap.plans.deliveries import ingest_deliveries
from patronmap.plans.prepare import (
    load_clean_lines,
    write_cancellations,
    write_clean_lines,
    write_sale_lines,
)
from patronmap.sources import exports
from patronmap.sources.schemas import (
    CANCELLATION_LINES,
    INVOICE_EXPORTS,
    INVOICE_LINES,
    LINE_COLUMNS,
)
from patronmap.sources.store import TableStore, read_table


def read_clean_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read and clean the raw invoice lines in ``data_dir``, returning (sales, cancellations)."""
    return cleaning.clean_lines(read_table(spark, data_dir, INVOICE_LINES))


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw invoice lines in ``data_dir``, returning only the sale lines."""
    return read_clean_lines(spark, data_dir)[0]


def union_lines(sales: DataFrame, cancellations: DataFrame, type_col: str) -> DataFrame:
    """Union the sale and cancellation lines, recording each row's line type in ``type_col``."""
    tagged_sales = sales.select(
        F.lit("sale").alias(type_col), *CANCELLATION_LINES.columns
    )
    return tagged_sales.union(
        cancellations.select(F.lit("cancellation"), *CANCELLATION_LINES.columns)
    )


def clean_lines_sql(relation: str) -> str:
    """Build SQL that selects the deduplicated product lines with a non-null customer ID from ``relation``."""
    return f"""
    SELECT *, quantity * unit_price AS amount FROM (
        SELECT DISTINCT invoice_no, stock_code, coalesce(description, 'Unknown Product') AS description, quantity,
            invoice_date, CASE WHEN isfinite(unit_price) THEN unit_price END AS unit_price, customer_id, country
        FROM {relation}
        WHERE customer_id IS NOT NULL AND (stock_code IS NULL OR upper(stock_code) NOT IN {NON_PRODUCT_CODES})
    )"""


IS_CANCELLATION_SQL = "starts_with(invoice_no, 'C')"
IS_SALE_SQL = f"NOT {IS_CANCELLATION_SQL} AND quantity > 0 AND unit_price > 0"
CLEAN_LINES_SQL = clean_lines_sql("invoice_lines")

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
PARSED_RECORDS_SQL = f"""
WITH records AS (
    SELECT *, decode(raw_line, 'ignore') AS record FROM invoice_exports WHERE line_no <> 1
), quoted AS (
    SELECT *, unnest(regexp_extract(record, '^{",".join([_FIELD_PATTERN] * 8)}$', {list(LINE_COLUMNS)})) FROM records
), fields AS (
    SELECT file_name, line_no, raw_line, record,
        nullif(replace(regexp_replace(COLUMNS({list(LINE_COLUMNS)}), '^"(.*)"$', '\\1', 's'), '""', '"'), '')
    FROM quoted
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(quantity, '-?\\d+') THEN try_cast(quantity AS BIGINT) END AS units,
        CASE WHEN regexp_full_match(unit_price, '-?\\d+(\\.\\d+)?') THEN try_cast(unit_price AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match(invoice_date, '\\d\\d?/\\d\\d?/\\d{{4}} \\d\\d?:\\d\\d|[\\d-]{{10}} [\\d:]{{8}}')
            THEN try_strptime(invoice_date, ['%m/%d/%Y %H:%M', '%Y-%m-%d %H:%M:%S']) END AS moment
    FROM fields
)
SELECT file_name, line_no, raw_line, invoice_no, stock_code, description, units AS quantity, moment AS invoice_date,
    price AS unit_price, try_cast(regexp_extract(customer_id, '^(\\d+)(\\.0)?$', 1) AS BIGINT) AS customer_id, country,
    CASE
        WHEN NOT regexp_full_match(record, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN 'stray_quotes'
        WHEN NOT regexp_full_match(record, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{7}}') THEN 'wrong_field_count'
        WHEN invoice_no IS NULL THEN 'missing_invoice_no'
        WHEN moment IS NULL THEN 'bad_invoice_date'
        WHEN typed.quantity IS NOT NULL AND units IS NULL THEN 'bad_quantity'
        WHEN typed.unit_price IS NOT NULL AND price IS NULL THEN 'bad_unit_price'
    END AS reject_reason
FROM typed
"""

ACCEPTED_RECORDS_SQL = f"SELECT {', '.join(LINE_COLUMNS)} FROM ({PARSED_RECORDS_SQL}) WHERE reject_reason IS NULL"


def ingest_invoice_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and write the exported CSV records, quarantining malformed ones. Return the written invoice lines."""
    return ingest_deliveries(
        read_table(spark, data_dir, INVOICE_EXPORTS),
        TableStore.at(spark, output_dir, "ingest"),
    )


REJECTIONS_SQL = f"""
SELECT file_name, reject_reason, count(*) AS records, min(line_no) AS first_line_no
FROM ({PARSED_RECORDS_SQL}) WHERE reject_reason IS NOT NULL GROUP BY ALL
"""


def export_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records by file and reason, with the first rejected line number to report to the sender."""
    rejected = exports.rejected_records(
        exports.parse_records(read_table(spark, data_dir, INVOICE_EXPORTS))
    )
    return rejected.groupBy("file_name", "reject_reason").agg(
        F.count("*").alias("records"), F.min("line_no").alias("first_line_no")
    )


DESCRIPTION_REPAIRS_SQL = f"""
WITH sent AS (
    SELECT stock_code, description, regexp_extract(
        replace(CAST(raw_line AS VARCHAR), '\\x22', '"'), '^(?:(?:[^",]|"[^"]*")*,){{2}}((?:[^",]|"[^"]*")*)', 1
    )::BLOB AS bytes
    FROM ({PARSED_RECORDS_SQL}) WHERE reject_reason IS NULL
), losses AS (SELECT *, octet_length(bytes) - strlen(decode(bytes, 'ignore')) AS lost FROM sent)
SELECT stock_code, description, count(*) AS records, count(*) FILTER (lost > 0) AS repaired_records,
    sum(lost)::BIGINT AS bytes_removed
FROM losses GROUP BY ALL
"""


def clean_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip undecodable bytes from the exported product descriptions and count the bytes removed per product."""
    return exports.summarize_description_repairs(
        exports.parse_records(read_table(spark, data_dir, INVOICE_EXPORTS))
    )


SALE_LINES_SQL = f"""
SELECT *, invoice_date::DATE AS sale_date, strftime(invoice_date, '%H:%M:%S') AS sale_time,
    hour(invoice_date)::INT AS sale_hour, dayname(invoice_date) AS weekday_name, month(invoice_date)::INT AS sale_month
FROM ({CLEAN_LINES_SQL}) WHERE {IS_SALE_SQL}
"""


def clean_sale_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return deduplicated, positive product sales with a customer ID, adding amount and calendar columns."""
    return write_sale_lines(
        read_table(spark, data_dir, INVOICE_LINES),
        TableStore.at(spark, output_dir, "sales"),
    )


CANCELLATION_LINES_SQL = (
    f"SELECT * FROM ({CLEAN_LINES_SQL}) WHERE {IS_CANCELLATION_SQL}"
)


def clean_cancellations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return deduplicated product cancellations with a customer ID, adding the signed amount."""
    output_store = TableStore.at(spark, output_dir, "cancellations")
    return write_cancellations(read_table(spark, data_dir, INVOICE_LINES), output_store)


CLEANING_FUNNEL_SQL = f"""
WITH known AS (
    SELECT * REPLACE (
        coalesce(description, 'Unknown Product') AS description,
        CASE WHEN isfinite(unit_price) THEN unit_price END AS unit_price
    ) FROM invoice_lines WHERE customer_id IS NOT NULL
), kept AS ({CLEAN_LINES_SQL}), steps(step_no, step_name, rows_out) AS (
    SELECT 0, 'raw', count(*) FROM invoice_lines
    UNION ALL SELECT 1, 'missing_customer', count(*) FROM known
    UNION ALL SELECT 2, 'repeated', count(*) FROM (SELECT DISTINCT * FROM known)
    UNION ALL SELECT 3, 'non_product', count(*) FROM kept
    UNION ALL SELECT 4, 'cancellation', count(*) FROM kept WHERE NOT {IS_CANCELLATION_SQL}
    UNION ALL SELECT 5, 'not_positive', count(*) FROM kept WHERE {IS_SALE_SQL}
)
SELECT step_no, step_name, lag(rows_out) OVER (ORDER BY step_no) AS rows_in,
    rows_in - rows_out AS rows_removed, rows_out
FROM steps QUALIFY step_no > 0
"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw invoice lines removed by each cleaning rule."""
    return cleaning.build_cleaning_funnel(read_table(spark, data_dir, INVOICE_LINES))


STAGE_LINES_SQL = f"""
SELECT CASE WHEN {IS_CANCELLATION_SQL} THEN 'cancellation' ELSE 'sale' END AS stage_table, *
FROM ({CLEAN_LINES_SQL}) WHERE {IS_CANCELLATION_SQL} OR {IS_SALE_SQL}
"""


def stage_table_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sales and cancellations as CSV with headers, then read them back as a downstream job would."""
    store = TableStore.at(spark, output_dir, "stage-tables", "csv")
    write_clean_lines(read_table(spark, data_dir, INVOICE_LINES), store)
    return union_lines(*load_clean_lines(store), "stage_table")


NULL_PROFILE_SQL = """
WITH counts AS (
    SELECT count(*) AS total_rows, count(*) - count(COLUMNS(*))
    FROM (SELECT * REPLACE (CASE WHEN NOT isnan(unit_price) THEN unit_price END AS unit_price) FROM invoice_lines)
)
SELECT column_name, total_rows, missing
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total_rows) INTO NAME column_name VALUE missing)
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the raw invoice lines."""
    return validation.profile_nulls(
        read_table(spark, data_dir, INVOICE_LINES).select(*LINE_COLUMNS)
    )


LINE_VIOLATIONS_SQL = f"""
SELECT *, violations = 0 AS passed FROM (
    SELECT 'positive_quantity' AS rule, count(quantity) AS checked_rows, count(*) FILTER (quantity <= 0) AS violations
    FROM invoice_lines WHERE NOT {IS_CANCELLATION_SQL}
    UNION ALL SELECT 'positive_unit_price', count(*), count(*) FILTER (unit_price <= 0)
    FROM invoice_lines WHERE NOT {IS_CANCELLATION_SQL} AND NOT isnan(unit_price)
    UNION ALL SELECT 'cancellation_prefix', count(*), count(*) FILTER (NOT {IS_CANCELLATION_SQL})
    FROM invoice_lines WHERE quantity < 0
)
"""


def validate_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the sale and cancellation validation rules in the raw invoice lines."""
    return validation.validate_raw_lines(read_table(spark, data_dir, INVOICE_LINES))
