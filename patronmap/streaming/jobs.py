"""Streaming jobs. Each processes the data that has arrived since its last run and returns its updated tables.

They use the same operators as the batch jobs. There is no watermark: late lines are always counted and late
duplicates are always detected, so results are independent of arrival order, micro-batch boundaries and restarts.
The cost is 16 bytes of deduplication state per distinct line, stored in files partitioned by month.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronmap.config import DEFAULTS, Settings
from patronmap.functions.numeric import sum_or_zero
from patronmap.model import SegmentationModel
from patronmap.operators import cleaning
from patronmap.operators.features import net_spend, with_recency
from patronmap.operators.scoring import score_customers, with_reject_reason
from patronmap.plans.deliveries import REJECTED_RECORDS
from patronmap.plans.score import REJECTED_CUSTOMERS, SCORED_CUSTOMERS
from patronmap.session import cached, run_concurrently
from patronmap.sources.exports import parse_records, rejected_records
from patronmap.sources.schemas import (
    CANCELLATION_LINES,
    INVOICE_EXPORTS,
    CUSTOMER_KEY,
    LINE_COLUMNS,
    SALE_LINES,
)
from patronmap.sources.store import TableStore
from patronmap.streaming.tables import (
    IncrementalAggregateTable,
    FingerprintStore,
    append_batch,
    fingerprint,
    read_appended,
    run_stream,
)

DAILY_REVENUE = "daily_revenue"
CUSTOMER_TOTALS = "customer_totals"
INVOICE_PARTITIONS = 32


def _month_partition() -> Column:
    return F.coalesce(F.year("invoice_date") * 100 + F.month("invoice_date"), F.lit(0))


def _run_deduplicated_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: TableStore,
    name: str,
    settings: Settings,
) -> None:
    """Deduplicate a stream by fingerprint, passing each row to ``process_batch`` only in its first micro-batch."""
    fingerprint_store = FingerprintStore(output, name)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(fingerprint_store.unseen(batch_df, batch_id)) as new_df:
            run_concurrently(
                new_df.sparkSession,
                lambda: process_batch(new_df, batch_id),
                lambda: fingerprint_store.record(new_df, batch_id),
            )

    run_stream(stream, write_batch, output, name, settings.streams)


def clean_deliveries(
    exports: DataFrame, output: TableStore, settings: Settings = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """Append each new sale line and cancellation line exactly once, and quarantine rejected records."""
    rules = settings.cleaning
    is_rejected = F.isnotnull("reject_reason")
    is_valid_line = (
        F.isnotnull(CUSTOMER_KEY)
        & cleaning.is_product(rules)
        & (cleaning.is_cancellation(rules) | cleaning.is_positive())
    )
    # Accepted lines are deduplicated on typed values alone; rejected records also on file, line number and raw bytes.
    source_cols = {
        name: F.when(is_rejected, F.col(name)) for name in INVOICE_EXPORTS.columns
    }
    records = (
        cleaning.normalize_missing_values(parse_records(exports), rules)
        .filter(is_rejected | is_valid_line)
        .withColumns(source_cols)
    )

    def split_by_table(batch_df: DataFrame) -> dict[str, DataFrame]:
        sales, cancellations = cleaning.build_sales_and_cancellations(
            batch_df.filter(~is_rejected).select(*LINE_COLUMNS), rules
        )
        return {
            SALE_LINES.name: sales,
            CANCELLATION_LINES.name: cancellations,
            REJECTED_RECORDS: rejected_records(batch_df),
        }

    fingerprinted_df = records.select(
        "*", *fingerprint(records.columns), _month_partition().alias("part")
    )
    _run_deduplicated_stream(
        fingerprinted_df,
        lambda new_df, batch_id: append_batch(output, split_by_table(new_df), batch_id),
        output,
        "clean_lines",
        settings,
    )
    tables = {
        name: read_appended(output, name, df.schema)
        for name, df in split_by_table(records).items()
    }
    return tables[SALE_LINES.name], tables[CANCELLATION_LINES.name]


def _maintain_running_totals(
    lines: DataFrame,
    totals: IncrementalAggregateTable,
    agg_exprs: Sequence[Column],
    invoice_partition: Column,
    settings: Settings,
) -> DataFrame:
    """Incrementally update ``totals`` by applying ``agg_exprs`` to distinct lines and each key's distinct invoices.

    Line rows carry amount, invoice_date and the ``cancelled`` flag. Invoice rows are flagged with ``is_invoice``, so
    counting them gives an exact distinct count. No string columns are shuffled or stored.
    """
    line_cols = [
        *fingerprint(LINE_COLUMNS),
        _month_partition().alias("part"),
        F.col("amount"),
        F.col("invoice_date"),
    ]
    null_line_cols = [F.lit(None).alias(name) for name in ("amount", "invoice_date")]
    invoice_cols = [
        *fingerprint([totals.key, "invoice_no"]),
        invoice_partition.alias("part"),
        *null_line_cols,
    ]
    row_structs = (
        F.struct(*cols, F.lit(cols is invoice_cols).alias("is_invoice"))
        for cols in (line_cols, invoice_cols)
    )
    is_cancelled = cleaning.is_cancellation(settings.cleaning).alias("cancelled")
    exploded_df = cleaning.with_amount(lines).select(
        totals.key, is_cancelled, F.inline(F.array(*row_structs))
    )

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(totals.key).agg(*agg_exprs)

    _run_deduplicated_stream(
        exploded_df,
        lambda new_df, batch_id: totals.upsert(aggregate_by_key(new_df), batch_id),
        totals.output,
        totals.name,
        settings,
    )
    return totals.read(aggregate_by_key(exploded_df).schema)


def track_daily_revenue(
    raw: DataFrame, output: TableStore, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update gross revenue and the distinct invoice count per day."""
    rules = settings.cleaning
    sales = cleaning.prepare_product_lines(
        raw.filter(~cleaning.is_cancellation(rules) & cleaning.is_positive()), rules
    )
    merge_funcs = {"revenue": F.sum, "invoices": F.sum}
    daily_totals = IncrementalAggregateTable(
        output, DAILY_REVENUE, "sale_date", merge_funcs, settings.streams.compact_every
    )
    agg_exprs = F.sum("amount").alias("revenue"), F.count_if("is_invoice").alias(
        "invoices"
    )
    return _maintain_running_totals(
        sales.withColumn("sale_date", F.col("invoice_date").cast("date")),
        daily_totals,
        agg_exprs,
        _month_partition(),
        settings,
    )


def track_customers(
    raw: DataFrame, output: TableStore, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update per-customer totals, and return customers with a purchase, adding recency and net spend.

    The stored table also includes customers with only cancellations so far. Recency is computed on read, since every
    new sale would change it for all customers. An invoice may span months, so invoice fingerprints are partitioned
    by invoice number prefix, which consecutive invoices share.
    """
    rules = settings.cleaning
    is_cancelled = F.col("cancelled")
    lines = cleaning.prepare_product_lines(raw, rules).filter(
        cleaning.is_cancellation(rules) | cleaning.is_positive()
    )
    agg_exprs = (
        F.max(F.when(~is_cancelled, F.col("invoice_date"))).alias("last_purchase"),
        F.count_if(F.col("is_invoice") & ~is_cancelled).alias("frequency"),
        sum_or_zero(F.when(~is_cancelled, F.col("amount"))).alias("gross_monetary"),
        sum_or_zero(F.when(is_cancelled, F.abs("amount"))).alias("return_value_abs"),
    )
    merge_funcs = {
        "last_purchase": F.max,
        "frequency": F.sum,
        "gross_monetary": F.sum,
        "return_value_abs": F.sum,
    }
    customer_totals = IncrementalAggregateTable(
        output,
        CUSTOMER_TOTALS,
        CUSTOMER_KEY,
        merge_funcs,
        settings.streams.compact_every,
    )
    invoice_partition = -1 - F.pmod(
        F.hash(F.left("invoice_no", F.lit(3))), F.lit(INVOICE_PARTITIONS)
    )
    buyers = with_recency(
        _maintain_running_totals(
            lines, customer_totals, agg_exprs, invoice_partition, settings
        ).filter(F.col("frequency") > 0)
    )
    rfm_df = buyers.select(
        CUSTOMER_KEY,
        "last_purchase",
        "recency",
        "frequency",
        "gross_monetary",
        "return_value_abs",
    )
    return rfm_df.withColumn("net_monetary", net_spend())


def score_customer_stream(
    customers: DataFrame,
    model: SegmentationModel,
    output: TableStore,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score and append each incoming feature row, or quarantine it. Rows are independent requests, not deduplicated."""
    is_accepted = F.isnull("reject_reason")
    validated_df = with_reject_reason(customers, model)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = score_customers(batch_df.filter(is_accepted), model)
        append_batch(
            output,
            {
                SCORED_CUSTOMERS: scored_df,
                REJECTED_CUSTOMERS: batch_df.filter(~is_accepted),
            },
            batch_id,
        )

    run_stream(validated_df, write_batch, output, "scores", settings.streams)
    return read_appended(
        output, SCORED_CUSTOMERS, score_customers(validated_df, model).schema
    )
