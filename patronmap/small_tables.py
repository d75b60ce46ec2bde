"""Helpers for moving small, size-checked tables between Spark and the Python driver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronmap.errors import DataError
from patronmap.session import materialize

MAX_BROADCAST_ROWS = 100_000


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as model parameters, as a local relation whose size the planner knows.

    It is coalesced to one partition, as Spark would otherwise spread the rows over all cores, one task and file each.
    """
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def collect_at_most(table: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of a small DataFrame. Raises ``DataError`` instead of truncating if it exceeds ``limit``."""
    rows = table.limit(limit + 1).collect()
    if len(rows) > limit:
        raise DataError(
            f"Expected at most {limit:,} {description}, but there are more."
        )
    return rows


def broadcast_if_small(table: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a join input if it has at most ``limit`` rows; otherwise checkpoint it for a shuffle join."""
    arrow_table = table.limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit:
        return materialize(table)
    return F.broadcast(table.sparkSession.createDataFrame(arrow_table, table.schema))
