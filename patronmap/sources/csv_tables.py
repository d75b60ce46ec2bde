"""Read and write tables as CSV files with headers, with a lossless round trip.

Nulls are written as empty fields and empty strings as quoted empty fields. Values may contain line breaks, which
makes files unsplittable, so the writer caps the rows per file and read parallelism comes from the file count.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_csv(writer: DataFrameWriter, path: str) -> None:
    """Write a table as CSV files with a header row."""
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    default_type: str = "string",
) -> DataFrame:
    """Read CSV files with a header row, matching declared types to columns by name rather than position.

    The read fails if a value cannot be parsed as its type or if a file has a mismatched header.
    """
    # Spark reads nullValue as null even when quoted. A random sentinel keeps empty strings distinct from nulls.
    options = {**_CSV_OPTIONS, "multiLine": "true", "nullValue": uuid.uuid4().hex}
    header = spark.read.options(**options).csv(path).columns
    schema = ", ".join(
        f"`{name}` {column_types.get(name, default_type)}" for name in header
    )
    return (
        spark.read.options(**options, enforceSchema="false", mode="FAILFAST")
        .schema(schema)
        .csv(path)
    )
