"""Ingest CSV exports of invoice lines: read records, cast their fields and reject malformed ones.

Spark's CSV reader tolerates stray quotes and replaces undecodable bytes with U+FFFD, both of which would silently
admit corrupt records. Records are therefore read as bytes and split with Spark's string functions. Parsing
needs no shuffle or Python UDF, and also works on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronmap.errors import MissingInputError
from patronmap.functions.text import drop_invalid_utf8
from patronmap.session import materialize
from patronmap.small_tables import broadcast_if_small
from patronmap.sources.files import path_exists
from patronmap.sources.schemas import (
    INVOICE_EXPORTS,
    INVOICE_LINES,
    LINE_COLUMNS,
    require_columns,
)

# Accepted export formats. The header may start with a byte order mark and use either CustomerID or CustomerId.
HEADER_PATTERN = r"\A\x{FEFF}?InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerI[Dd],Country\z"
MONTH_FIRST_DATE_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4}) (\d{1,2}:\d\d)\z"
ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
INTEGER_PATTERN = r"\A-?\d+\z"
DECIMAL_PATTERN = r"\A-?\d+(\.\d+)?\z"
CUSTOMER_ID_PATTERN = r"\A(\d+)(\.0)?\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long values.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_NEXT_FIELD_PATTERN = rf"\G({_FIELD_PATTERN}),"
_RAW_FIELD_PATTERN = r'(?:[^",]++|"[^"]*+")*+'
_RAW_DESCRIPTION_PATTERN = (
    rf"\A{_RAW_FIELD_PATTERN},{_RAW_FIELD_PATTERN},({_RAW_FIELD_PATTERN})"
)


def read_export_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of CSV files, headers included, as unparsed rows of file_name, line_no and raw_line.

    Large files are read in parallel blocks. Row IDs are consecutive within a block, so the line number is the
    position in the block plus the line count of the file's preceding blocks. No task has to read a whole file.
    """
    if not path_exists(spark, input_dir):
        raise MissingInputError(f"No deliveries were found at {input_dir}.")
    raw_df = spark.read.text(input_dir).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").cast("binary").alias("raw_line"),
    )
    # Blocks and row IDs depend on how the scan is split, so counting and numbering must use the same scan.
    lines = materialize(raw_df)
    preceding_line_count = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block")
    ) - F.col("lines")
    block_offsets = (
        lines.groupBy("file_path", "block")
        .agg(F.count("*").alias("lines"), F.min("row_id").alias("first_id"))
        .select(
            "file_path",
            "block",
            (preceding_line_count - F.col("first_id") + 1).alias("shift"),
        )
    )
    return lines.join(broadcast_if_small(block_offsets), ["file_path", "block"]).select(
        "file_name", (F.col("row_id") + F.col("shift")).alias("line_no"), "raw_line"
    )


def _pushdown_barrier(*aliased_cols: Column) -> Column:
    """Wrap columns in a generator to block predicate pushdown, so that filters don't re-parse the record."""
    return F.inline(F.array(F.struct(*aliased_cols)))


def _split_record(record: Column) -> Column:
    """Split a record into fields, preserving their quotes. Returns null if the record has stray quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_NEXT_FIELD_PATTERN), 1
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(_VALID_RECORD_PATTERN), quoted_fields
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_fields() -> list[Column]:
    """Cast the eight fields to their declared types. Unparseable values become null."""
    raw_cols = {name: F.col(f"sent_{name}") for name in LINE_COLUMNS}
    raw_date = raw_cols["invoice_date"]
    normalized_cols = {
        **raw_cols,
        "quantity": F.when(
            raw_cols["quantity"].rlike(INTEGER_PATTERN), raw_cols["quantity"]
        ),
        "invoice_date": F.when(raw_date.rlike(ISO_DATE_PATTERN), raw_date).when(
            raw_date.rlike(MONTH_FIRST_DATE_PATTERN),
            F.regexp_replace(raw_date, MONTH_FIRST_DATE_PATTERN, "$3-$1-$2 $4:00"),
        ),
        "unit_price": F.when(
            raw_cols["unit_price"].rlike(DECIMAL_PATTERN), raw_cols["unit_price"]
        ),
        "customer_id": F.nullif(
            F.regexp_extract(raw_cols["customer_id"], CUSTOMER_ID_PATTERN, 1), F.lit("")
        ),
    }
    return [
        normalized_cols[name].try_cast(dtype).alias(name)
        for name, dtype in INVOICE_LINES.types.items()
    ]


def _reject_reason() -> Column:
    return (
        F.when(F.isnull("field_count"), "stray_quotes")
        .when(F.col("field_count") != len(LINE_COLUMNS), "wrong_field_count")
        .when(F.isnull("invoice_no"), "missing_invoice_no")
        .when(F.isnull("invoice_date"), "bad_invoice_date")
        .when(F.isnotnull("sent_quantity") & F.isnull("quantity"), "bad_quantity")
        .when(F.isnotnull("sent_unit_price") & F.isnull("unit_price"), "bad_unit_price")
    )


def parse_records(exports: DataFrame) -> DataFrame:
    """Parse each non-header record into eight typed columns and a reject_reason, which is null if accepted.

    Invalid UTF-8 bytes are dropped first. Only empty fields are read as null, and whitespace is not trimmed. A
    non-numeric customer ID becomes null, so the line is treated as a guest's rather than rejected.
    """
    require_columns(exports, INVOICE_EXPORTS.columns, INVOICE_EXPORTS.name)
    raw_cols = (
        _unquote_field(F.get("fields", index)).alias(f"sent_{name}")
        for index, name in enumerate(LINE_COLUMNS)
    )
    return (
        exports.filter(F.col("line_no") != 1)
        .withColumn("record", drop_invalid_utf8(F.col("raw_line")))
        .withColumn("fields", _split_record(F.col("record")))
        .select(
            *INVOICE_EXPORTS.columns,
            F.array_size("fields").alias("field_count"),
            _pushdown_barrier(*raw_cols),
        )
        .select("*", _pushdown_barrier(*_cast_fields()))
        .select(
            *INVOICE_EXPORTS.columns,
            *LINE_COLUMNS,
            _reject_reason().alias("reject_reason"),
        )
    )


def get_accepted_lines(records: DataFrame) -> DataFrame:
    """Return the accepted records as raw invoice lines, without deduplicating them."""
    return records.filter(F.isnull("reject_reason")).select(*LINE_COLUMNS)


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the rejected records with their source file, line number, original bytes and reject reason."""
    return records.filter(F.isnotnull("reject_reason")).select(
        *INVOICE_EXPORTS.columns, "reject_reason"
    )


def is_known_header(raw_line: Column) -> Column:
    """Check whether a line lists the eight expected columns in order, ignoring quotes."""
    return F.replace(drop_invalid_utf8(raw_line), F.lit('"')).rlike(HEADER_PATTERN)


def delivery_log(exports: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Report, per file, whether the header is recognized and the counts of header, accepted and rejected records."""
    is_header = F.col("line_no") == 1
    matches_header = is_known_header(F.col("raw_line"))
    file_stats = exports.groupBy("file_name").agg(
        F.bool_or(is_header & matches_header).alias("header_known"),
        F.count_if(is_header).alias("headers"),
        F.count_if(~is_header).alias("records"),
    )
    reject_counts = rejected_df.groupBy("file_name").agg(F.count("*").alias("rejected"))
    return (
        file_stats.join(reject_counts, "file_name", "left")
        .fillna({"rejected": 0})
        .withColumn("accepted", F.col("records") - F.col("rejected"))
        .select("file_name", "header_known", "headers", "accepted", "rejected")
    )


def summarize_description_repairs(records: DataFrame) -> DataFrame:
    """Count accepted records, repaired records and invalid bytes removed per product and repaired description."""

    def extract_raw_description(record: Column) -> Column:
        return F.regexp_extract(record, _RAW_DESCRIPTION_PATTERN, 1)

    raw_line = F.col("raw_line")
    # Latin-1 maps every byte to one character, so the string length equals the byte length.
    bytes_before = F.length(extract_raw_description(F.decode(raw_line, "ISO-8859-1")))
    bytes_after = F.octet_length(extract_raw_description(drop_invalid_utf8(raw_line)))
    bytes_removed = F.when(F.is_valid_utf8(raw_line.cast("string")), 0).otherwise(
        bytes_before - bytes_after
    )
    return (
        records.filter(F.isnull("reject_reason"))
        .select("stock_code", "description", bytes_removed.alias("lost"))
        .groupBy("stock_code", "description")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("lost") > 0).alias("repaired_records"),
            F.sum("lost").alias("bytes_removed"),
        )
    )
