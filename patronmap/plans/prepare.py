"""Data stage: build and write clean lines, customer features and a quality summary from raw invoice lines."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from patronmap.config import DEFAULTS, CleaningRules, Settings
from patronmap.operators.cleaning import clean_lines
from patronmap.operators.features import SaleTotals, build_customer_features
from patronmap.operators.quality import quality_summary
from patronmap.operators.validation import (
    raise_on_violations,
    guard_cancellations,
    guard_sales,
    validate_customer_features,
)
from patronmap.session import run_concurrently
from patronmap.sources.schemas import (
    CANCELLATION_LINES,
    FEATURES,
    INVOICE_LINES,
    CUSTOMER_KEY,
    SALE_LINES,
)
from patronmap.sources.store import TableStore

QUALITY_SUMMARY = "quality_summary"

# Country is nullable because a customer may never have provided one. Every other feature is required.
MEASURES = tuple(
    name for name in FEATURES.columns if name not in (CUSTOMER_KEY, "country")
)


class PreparedTables(NamedTuple):
    """Tables written by the data stage."""

    sales: DataFrame
    cancellations: DataFrame
    features: DataFrame
    quality: DataFrame


def write_sale_lines(
    raw_lines: DataFrame, output: TableStore, rules: CleaningRules = DEFAULTS.cleaning
) -> DataFrame:
    """Clean, validate and write the sale lines. Sorting by date shrinks the files and lets date filters skip pages."""
    sales, _ = clean_lines(raw_lines, rules)
    return output.write(
        SALE_LINES.name, guard_sales(sales).sortWithinPartitions("invoice_date")
    )


def write_cancellations(
    raw_lines: DataFrame, output: TableStore, rules: CleaningRules = DEFAULTS.cleaning
) -> DataFrame:
    """Clean, validate and write the cancellation lines."""
    _, cancellations = clean_lines(raw_lines, rules)
    return output.write(
        CANCELLATION_LINES.name, guard_cancellations(cancellations, rules)
    )


def write_clean_lines(
    raw_lines: DataFrame, output: TableStore, rules: CleaningRules = DEFAULTS.cleaning
) -> list[DataFrame]:
    """Write both line tables. Their filters are disjoint and applied at the scan, so no line is shuffled twice."""
    return run_concurrently(
        output.spark,
        lambda: write_sale_lines(raw_lines, output, rules),
        lambda: write_cancellations(raw_lines, output, rules),
    )


def load_clean_lines(
    store: TableStore, rules: CleaningRules = DEFAULTS.cleaning
) -> tuple[DataFrame, DataFrame]:
    """Read the stored sale lines and cancellation lines, each with its row-level guard applied."""
    return guard_sales(store.read(SALE_LINES)), guard_cancellations(
        store.read(CANCELLATION_LINES), rules
    )


def write_features(features: DataFrame, output: TableStore) -> DataFrame:
    """Write the feature table only if it passes validation. An empty table is allowed, as there may be no sales."""
    raise_on_violations(
        validate_customer_features(features, MEASURES),
        "The built feature table",
        allow_empty=True,
    )
    return output.write(FEATURES.name, features)


def prepare_customer_features(
    inputs: TableStore, output: TableStore, settings: Settings = DEFAULTS
) -> PreparedTables:
    """Run the data stage. A rerun overwrites all four tables.

    Features are built from the stored lines, so deduplication runs only once. The stored sales are scanned twice,
    once for each of the two aggregates shared by the features and the quality summary.
    """
    winsor_quantile = settings.features.winsor_quantile
    sales, cancellations = write_clean_lines(
        inputs.read(INVOICE_LINES), output, settings.cleaning
    )
    totals = SaleTotals.of(sales).materialized()
    features = build_customer_features(totals, cancellations, winsor_quantile)
    written_tables = run_concurrently(
        output.spark,
        lambda: write_features(features, output),
        lambda: output.write(
            QUALITY_SUMMARY,
            quality_summary(totals, cancellations, features, winsor_quantile),
        ),
    )
    return PreparedTables(sales, cancellations, *written_tables)
