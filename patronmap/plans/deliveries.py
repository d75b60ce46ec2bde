"""Ingest delivered CSV records into a typed raw table, or merge them into the stored lines and features."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronmap.config import DEFAULTS, Settings
from patronmap.errors import DataError
from patronmap.operators.bloom import bloom_prefilter
from patronmap.operators.cleaning import ORDER_COLUMNS, clean_lines
from patronmap.operators.features import (
    TOTAL_COLUMNS,
    compute_customer_totals,
    features_from_totals,
)
from patronmap.operators.skew import find_skewed_customers, salted_join_by_customer
from patronmap.plans.prepare import load_clean_lines, write_features
from patronmap.session import materialize, run_concurrently
from patronmap.sources.exports import (
    get_accepted_lines,
    delivery_log,
    is_known_header,
    parse_records,
    rejected_records,
)
from patronmap.sources.files import path_exists
from patronmap.sources.schemas import (
    CANCELLATION_LINES,
    FEATURES,
    INVOICE_EXPORTS,
    INVOICE_LINES,
    CUSTOMER_KEY,
    LINE_COLUMNS,
    SALE_LINES,
)
from patronmap.sources.store import TableStore

LAST_DELIVERY = "last_delivery"
REJECTED_RECORDS = "rejected_records"
DELIVERY_LOG = "delivery_log"
PENDING_CUSTOMERS = "pending_customers"

_log = logging.getLogger(__name__)


def check_headers(exports: DataFrame, strict: bool) -> None:
    """Warn about files with an unrecognised header, or raise if ``strict``. Fields are parsed by position."""
    unknown_headers = exports.filter(F.col("line_no") == 1).filter(
        ~is_known_header(F.col("raw_line"))
    )
    file_count, example_file = unknown_headers.agg(
        F.count("*"), F.min("file_name")
    ).first()
    message = f"{file_count:,} delivered file(s), such as {example_file}, have an unknown header, so columns may be mixed up"
    if file_count and strict:
        raise DataError(message)
    if file_count:
        _log.warning(message)


def ingest_deliveries(
    exports: DataFrame, output: TableStore, strict: bool = False
) -> DataFrame:
    """Write accepted records as typed raw lines, quarantine rejected records, and write a per-file ingestion log.

    A rerun overwrites all three tables. The output folder can be used as input to the data stage. If ``strict``, an
    unknown header fails the job before anything is written.
    """
    records = parse_records(exports)
    check_headers(exports, strict)

    def write_rejected_and_log() -> None:
        # Only Parquet preserves a rejected record byte for byte.
        rejected = replace(output, format="parquet").write(
            REJECTED_RECORDS, rejected_records(records)
        )
        output.write(DELIVERY_LOG, delivery_log(exports, rejected))

    lines, _ = run_concurrently(
        output.spark,
        lambda: output.write(INVOICE_LINES.name, get_accepted_lines(records)),
        write_rejected_and_log,
    )
    return lines


def filter_new_lines(incoming_lines: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Return the incoming lines that do not match a stored line on all eight columns.

    A direct anti-join would shuffle the full history. Instead, stored lines older than the earliest incoming line
    are filtered at the scan, and a Bloom filter drops nearly all lines of orders absent from the delivery. The rest
    are semi-joined to find duplicates, which lets Spark broadcast a small delivery.
    """

    def build_join_conditions(left_alias: str, right_alias: str) -> list[Column]:
        return [
            F.col(f"{left_alias}.{name}").eqNullSafe(F.col(f"{right_alias}.{name}"))
            for name in LINE_COLUMNS
        ]

    recent_lines = stored_lines.filter(
        F.col("invoice_date") >= incoming_lines.select(F.min("invoice_date")).scalar()
    )
    candidates = bloom_prefilter(recent_lines, incoming_lines, ORDER_COLUMNS)
    duplicates = candidates.alias("stored").join(
        incoming_lines.alias("sent"),
        build_join_conditions("stored", "sent"),
        "left_semi",
    )
    return incoming_lines.alias("new").join(
        duplicates.alias("twin"), build_join_conditions("new", "twin"), "left_anti"
    )


def _merge_rejected_records(store: TableStore) -> None:
    """Append the last delivery's rejected records to the cumulative table, skipping those already stored."""
    rejected = store.spark.read.parquet(
        store.folder(LAST_DELIVERY).path(REJECTED_RECORDS)
    )
    if path_exists(store.spark, store.path(REJECTED_RECORDS)):
        existing = store.spark.read.schema(rejected.schema).parquet(
            store.path(REJECTED_RECORDS)
        )
        rejected = rejected.join(existing, INVOICE_EXPORTS.columns, "left_anti")
    store.append(REJECTED_RECORDS, rejected)


def merge_deliveries(
    exports: DataFrame,
    store: TableStore,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Incrementally merge deliveries into the data stage tables, producing the same features as a full rebuild.

    Only customers in the delivery are re-aggregated. All others keep their stored totals, from which recency and
    the price cap are recomputed. Lines and rejected records are appended only if absent. Customers are marked as
    pending before any of their lines are appended, and stay pending until their features are written. After an
    interrupted run, the next merge of any delivery therefore reconciles the features with the stored lines.
    """
    stored_sales, stored_cancellations = load_clean_lines(store, settings.cleaning)
    incoming_lines = ingest_deliveries(exports, store.folder(LAST_DELIVERY), strict)
    new_sales, new_cancellations = clean_lines(incoming_lines, settings.cleaning)
    parquet_store = replace(store, format="parquet")
    incoming_customers = incoming_lines.select(CUSTOMER_KEY).distinct()
    parquet_store.append(PENDING_CUSTOMERS, incoming_customers)
    run_concurrently(
        store.spark,
        lambda: store.append(
            SALE_LINES.name, filter_new_lines(new_sales, stored_sales)
        ),
        lambda: store.append(
            CANCELLATION_LINES.name,
            filter_new_lines(new_cancellations, stored_cancellations),
        ),
        lambda: _merge_rejected_records(parquet_store),
    )

    sales, cancellations = load_clean_lines(store, settings.cleaning)
    if store.is_complete(FEATURES.name):
        pending_customers = store.spark.read.schema(incoming_customers.schema).parquet(
            parquet_store.path(PENDING_CUSTOMERS)
        )
        affected_customers = materialize(pending_customers.distinct())
        affected_lines = (
            salted_join_by_customer(
                bloom_prefilter(lines, affected_customers, [CUSTOMER_KEY]),
                affected_customers,
                find_skewed_customers(lines),
            )
            for lines in (sales, cancellations)
        )
        refreshed_totals = compute_customer_totals(*affected_lines)
        totals = (
            store.read(FEATURES)
            .join(affected_customers, CUSTOMER_KEY, "left_anti")
            .select(*TOTAL_COLUMNS)
            .union(refreshed_totals)
        )
    else:
        # A previous run was interrupted while overwriting the features, so rebuild them from the stored lines.
        totals = compute_customer_totals(sales, cancellations)
    features = write_features(
        features_from_totals(totals, settings.features.winsor_quantile), store
    )
    parquet_store.write(PENDING_CUSTOMERS, incoming_customers.limit(0))
    return features
