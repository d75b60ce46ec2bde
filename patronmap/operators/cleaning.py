"""Clean raw invoice lines and split them into sales and cancellations.

Strings are compared exactly and never trimmed. Deduplication is the only shuffle. It partitions by customer,
invoice and timestamp, which avoids skew from high-volume customers while keeping an order's lines co-located.
"""

from __future__ import annotations

import calendar
import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronmap.config import DEFAULTS, CleaningRules
from patronmap.functions.numeric import is_finite, sum_or_zero
from patronmap.session import repartition_by_keys
from patronmap.sources.files import get_input_bytes
from patronmap.sources.schemas import CUSTOMER_KEY, LINE_COLUMNS, require_columns

WEEKDAY_NAMES = tuple(day.name.title() for day in calendar.Day)
ORDER_COLUMNS = (CUSTOMER_KEY, "invoice_no", "invoice_date")
# A line takes about 10 bytes in Parquet, but several hundred bytes in memory during deduplication.
INPUT_BYTES_PER_TASK = 2**22
MAX_TASKS = 2**15


def is_product(rules: CleaningRules = DEFAULTS.cleaning) -> Column:
    """False for non-product codes such as postage and fees (case-insensitive). A null code counts as a product."""
    codes = [code.upper() for code in rules.non_product_codes]
    # Fast path: most product codes start with a digit and sort before every listed code, so they skip upper().
    sorts_before_codes = F.col("stock_code") < min(["a", *codes])[:1]
    return (
        F.isnull("stock_code") | sorts_before_codes | ~F.upper("stock_code").isin(codes)
    )


def is_cancellation(rules: CleaningRules = DEFAULTS.cleaning) -> Column:
    """True if the invoice number starts with the cancellation prefix (case-sensitive); never null."""
    return F.isnotnull("invoice_no") & F.col("invoice_no").startswith(
        rules.cancellation_prefix
    )


def is_positive() -> Column:
    """True if the quantity is positive and the unit price is positive and finite."""
    return (F.col("quantity") > 0) & (F.col("unit_price") > 0) & is_finite("unit_price")


def drop_missing_customers(lines: DataFrame) -> DataFrame:
    """Drop lines with a null customer id, since guest purchases cannot be linked to a customer."""
    return lines.filter(F.isnotnull(CUSTOMER_KEY))


def fill_descriptions(
    lines: DataFrame, rules: CleaningRules = DEFAULTS.cleaning
) -> DataFrame:
    """Fill null descriptions with the configured placeholder. Empty strings are left unchanged."""
    return lines.fillna({"description": rules.unknown_description})


def normalize_missing_values(
    lines: DataFrame, rules: CleaningRules = DEFAULTS.cleaning
) -> DataFrame:
    """Fill null descriptions with the placeholder and replace NaN or infinite prices with null."""
    # Adding zero normalizes -0.0 to 0.0; the streaming state store would otherwise treat them as different keys.
    price = F.when(is_finite("unit_price"), F.col("unit_price") + 0.0)
    return fill_descriptions(lines, rules).withColumn("unit_price", price)


def drop_non_products(
    lines: DataFrame, rules: CleaningRules = DEFAULTS.cleaning
) -> DataFrame:
    """Drop postage, discounts, fees and manual adjustments."""
    return lines.filter(is_product(rules))


def estimate_partition_count(lines: DataFrame) -> int:
    """Estimate from the input file size how many partitions are needed to bound the number of lines per task."""
    return min(math.ceil(get_input_bytes(lines) / INPUT_BYTES_PER_TASK), MAX_TASKS)


def _repartition_by_order(lines: DataFrame) -> DataFrame:
    """Repartition by order key so duplicates are co-located, scaling the partition count with the input size.

    Without this, Spark would first run a partial aggregation in each scan task. That removes few rows and needs a hash
    table for the millions of rows that one well-compressed split can contain.
    """
    return repartition_by_keys(lines, estimate_partition_count(lines), *ORDER_COLUMNS)


def drop_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines on all eight columns, treating nulls as equal."""
    return _repartition_by_order(lines.select(*LINE_COLUMNS)).distinct()


def prepare_product_lines(
    raw: DataFrame, rules: CleaningRules = DEFAULTS.cleaning
) -> DataFrame:
    """Return product lines that have a customer id, with missing values normalized. Does not deduplicate."""
    require_columns(raw, LINE_COLUMNS, "invoice lines")
    return normalize_missing_values(
        drop_non_products(drop_missing_customers(raw), rules), rules
    )


def split_cancellations(
    lines: DataFrame, rules: CleaningRules = DEFAULTS.cleaning
) -> tuple[DataFrame, DataFrame]:
    """Split lines into ``(non_cancellations, cancellations)``."""
    is_cancelled = is_cancellation(rules)
    return lines.filter(~is_cancelled), lines.filter(is_cancelled)


def filter_positive_sales(lines: DataFrame) -> DataFrame:
    """Keep lines with a positive quantity and price, dropping free items and stock corrections."""
    return lines.filter(is_positive())


def with_amount(lines: DataFrame) -> DataFrame:
    """Add ``amount``, the signed, unrounded value of each line."""
    return lines.withColumn("amount", F.col("quantity") * F.col("unit_price"))


def derive_line_columns(lines: DataFrame) -> DataFrame:
    """Add the amount and the date and time columns to sale lines.

    ``date_format`` would convert through the session time zone and shift timestamps in the daylight saving gap,
    so the time of day is extracted from the timestamp's string representation instead.
    """
    invoice_ts = F.col("invoice_date")
    sale_date = invoice_ts.cast("date")
    return with_amount(lines).withColumns(
        {
            "sale_date": sale_date,
            "sale_time": F.substring(
                F.substring_index(invoice_ts.cast("string"), " ", -1), 1, 8
            ),
            "sale_hour": F.hour(invoice_ts),
            "weekday_name": F.get(F.lit(list(WEEKDAY_NAMES)), F.weekday(sale_date)),
            "sale_month": F.month(sale_date),
        }
    )


def build_sales_and_cancellations(
    lines: DataFrame, rules: CleaningRules = DEFAULTS.cleaning
) -> tuple[DataFrame, DataFrame]:
    """Split product lines into clean sales and cancellations. Cancellation amounts may have any sign or be null."""
    non_cancellations, cancellations = split_cancellations(lines, rules)
    return derive_line_columns(filter_positive_sales(non_cancellations)), with_amount(
        cancellations
    )


def clean_lines(
    raw: DataFrame, rules: CleaningRules = DEFAULTS.cleaning
) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated sale lines and cancellation lines from raw invoice lines.

    Missing values are normalized before deduplication, so lines that differ only in how a missing value is represented
    count as duplicates. Sales are filtered first, on the raw columns, to allow predicate pushdown.
    """
    require_columns(raw, LINE_COLUMNS, "invoice lines")
    non_cancellations, cancellations = split_cancellations(raw, rules)
    sales, cancellations = (
        drop_duplicate_lines(prepare_product_lines(df, rules))
        for df in (filter_positive_sales(non_cancellations), cancellations)
    )
    return derive_line_columns(sales), with_amount(cancellations)


def build_cleaning_funnel(
    raw: DataFrame, rules: CleaningRules = DEFAULTS.cleaning
) -> DataFrame:
    """Count the input, removed and output rows of each cleaning step. Only the customer ids are scanned twice."""
    require_columns(raw, LINE_COLUMNS, "invoice lines")
    has_customer = F.isnotnull(CUSTOMER_KEY)
    lines = normalize_missing_values(raw.select(*LINE_COLUMNS), rules)
    row_count = F.count("*").alias("copies")
    # Guest lines are reduced to a single count row with null line columns, so they are never shuffled.
    deduplicated_df = (
        _repartition_by_order(lines.filter(has_customer))
        .groupBy(*LINE_COLUMNS)
        .agg(row_count)
        .unionByName(
            lines.filter(~has_customer).agg(row_count), allowMissingColumns=True
        )
    )
    is_customer_product = has_customer & is_product(rules)
    is_uncancelled_product = is_customer_product & ~is_cancellation(rules)
    rows_after_step = {
        "raw": sum_or_zero("copies"),
        "missing_customer": sum_or_zero(F.when(has_customer, F.col("copies"))),
        "repeated": F.count_if(has_customer),
        "non_product": F.count_if(is_customer_product),
        "cancellation": F.count_if(is_uncancelled_product),
        "not_positive": F.count_if(is_uncancelled_product & is_positive()),
    }
    steps = [
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(step).alias("step_name"),
            F.col(previous_step).alias("rows_in"),
            (F.col(previous_step) - F.col(step)).alias("rows_removed"),
            F.col(step).alias("rows_out"),
        )
        for step_no, (previous_step, step) in enumerate(
            pairwise(rows_after_step), start=1
        )
    ]
    counts_df = deduplicated_df.agg(
        *(count.alias(step) for step, count in rows_after_step.items())
    )
    return counts_df.select(F.inline(F.array(*steps)))
