"""Helpers for reading tables as streams, running streaming queries and storing their state.

Spark's checkpoint only records which files belong to each micro-batch. All other state lives in Parquet tables: a batch
writes under its own batch ID and reads only data from lower IDs. After a restart, Spark replays the incomplete batch
with the same rows and ID, so writes are idempotent and the tables end up as if it had been written exactly once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronmap.config import DEFAULTS, StreamSettings
from patronmap.session import run_concurrently
from patronmap.small_tables import collect_at_most
from patronmap.sources.files import glob_paths, path_exists
from patronmap.sources.schemas import Table
from patronmap.sources.store import TableStore

MAX_PARTITIONS = 100_000


def read_stream(
    store: TableStore,
    table: Table,
    max_files: int = DEFAULTS.streams.max_files_per_batch,
) -> DataFrame:
    """Read a Parquet table's existing and new files as a stream, using the table's declared schema."""
    reader = store.spark.readStream.schema(store.read(table).schema).option(
        "maxFilesPerTrigger", max_files
    )
    # Use a glob pattern so that the path can be either a single file or a directory.
    return reader.parquet(store.path(table.name, "{parquet}"))


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: TableStore,
    name: str,
    settings: StreamSettings,
) -> None:
    """Resume the stream ``name`` from its checkpoint and block until it has caught up or is stopped."""
    seconds = settings.trigger_seconds
    writer = stream.writeStream.foreachBatch(write_batch)
    writer = (
        writer.trigger(processingTime=f"{seconds} seconds")
        if seconds
        else writer.trigger(availableNow=True)
    )
    writer.start(
        checkpointLocation=f"{output.root}/_checkpoints/{name}"
    ).awaitTermination()


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash of the column values and their null mask, as the columns ``high`` and ``low``."""
    null_mask = sum(F.isnull(name).cast("int") * 2**i for i, name in enumerate(columns))
    return [
        F.xxhash64(F.lit(f"{col}:{','.join(columns)}"), null_mask, *columns).alias(col)
        for col in ("high", "low")
    ]


@dataclass(frozen=True)
class FingerprintStore:
    """Stores the fingerprint of every ingested row, so that duplicates are detected however late they arrive.

    Fingerprints are partitioned by ``part``, a value that identical rows share, such as their month. Each batch reads
    only the partitions that it touches.
    """

    output: TableStore
    name: str

    @property
    def path(self) -> str:
        return f"{self.output.root}/_seen/{self.name}"

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct rows not seen before ``batch_id``. ``df`` must have the columns part, high and low.

        The history is semi-joined with the batch first, so Spark can broadcast a small batch and avoid shuffling it.
        """
        if batch_id == 0:
            return df.distinct()
        spark, keys = df.sparkSession, ["high", "low"]
        parts = {
            f"part={row.part}"
            for row in collect_at_most(
                df.select("part").distinct(), MAX_PARTITIONS, "parts"
            )
        }
        paths = [
            path
            for path in glob_paths(spark, f"{self.path}/part=*")
            if path.rpartition("/")[2] in parts
        ]
        if not paths:
            return df.distinct()
        reader = spark.read.schema("high long, low long, part long, batch long").option(
            "basePath", self.path
        )
        seen_df = (
            reader.parquet(*paths)
            .filter(F.col("batch") < batch_id)
            .join(df.select(keys).distinct(), keys, "semi")
        )
        return df.distinct().join(seen_df, keys, "left_anti")

    def record(self, df: DataFrame, batch_id: int) -> None:
        """Write the fingerprints of the rows first seen in batch ``batch_id``."""
        seen_df = df.select("high", "low", "part", F.lit(batch_id).alias("batch")).hint(
            "rebalance", "part"
        )
        seen_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", ["part", "batch"]
        )


def append_batch(
    output: TableStore, tables: Mapping[str, DataFrame], batch_id: int
) -> None:
    """Append a batch to each table as a separate partition, which is overwritten on replay."""
    writes = (
        partial(
            df.write.parquet,
            f"{output.path(name, 'parquet')}/batch={batch_id}",
            "overwrite",
        )
        for name, df in tables.items()
    )
    run_concurrently(output.spark, *writes)


def read_appended(output: TableStore, name: str, schema: StructType) -> DataFrame:
    """Read a table written by ``append_batch``, without its partition column. It is empty before the first batch."""
    path = output.path(name, "parquet")
    if not path_exists(output.spark, path):
        return output.spark.createDataFrame([], schema)
    return output.spark.read.schema(schema).parquet(path).select(*schema.names)


@dataclass(frozen=True)
class IncrementalAggregateTable:
    """A table with one current row per ``key``. ``combine`` maps each column to the aggregate that merges its updates.

    A batch writes only the changed rows, and readers take the latest version of each key. Every ``compact_every``
    batches, a full snapshot is written instead, under ``whole=true``. Batches older than a snapshot can be expired once
    the batch after the snapshot has also completed.
    """

    output: TableStore
    name: str
    key: str
    combine: Mapping[str, Callable[[str], Column]]
    compact_every: int = DEFAULTS.streams.compact_every

    def _versions(self, schema: StructType, before: float) -> DataFrame:
        """Read row versions, with their ``batch``, from completed batches below ``before``, from the last snapshot on."""
        spark = self.output.spark
        path = self.output.path(self.name, "parquet")
        markers = glob_paths(spark, f"{path}/batch=*/whole=*/_SUCCESS")
        parsed = (
            re.fullmatch(r"(.*/batch=(\d+)/whole=(\w+))/_SUCCESS", marker).groups()
            for marker in markers
        )
        batches = [
            (int(batch), flag == "true", folder)
            for folder, batch, flag in parsed
            if int(batch) < before
        ]
        snapshot_id = max(
            (batch_id for batch_id, is_snapshot, _ in batches if is_snapshot), default=0
        )
        folders = [folder for batch_id, _, folder in batches if batch_id >= snapshot_id]
        read_schema = StructType(list(schema)).add("batch", "long")
        if not folders:
            return (
                spark.range(0)
                .select(F.inline(F.array(F.lit(None).cast(read_schema.toNullable()))))
                .limit(0)
            )
        return (
            spark.read.schema(read_schema)
            .option("basePath", path)
            .parquet(*folders)
            .drop("whole")
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return versions_df.groupBy(self.key).agg(
            *(F.max_by(name, "batch").alias(name) for name in self.combine)
        )

    def read(self, schema: StructType) -> DataFrame:
        """Return the latest row for each key. The result is empty before the first batch."""
        return self._latest(self._versions(schema, float("inf")))

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Merge one update row per key into that key's latest row from before ``batch_id``."""
        is_snapshot = batch_id % self.compact_every == 0
        prev = self._versions(updates_df.schema, batch_id)
        prev = self._latest(
            prev
            if is_snapshot
            else prev.join(updates_df.select(self.key), self.key, "left_semi")
        )
        agg_exprs = (agg_fn(name).alias(name) for name, agg_fn in self.combine.items())
        folder = f"{self.output.path(self.name, 'parquet')}/batch={batch_id}/whole={str(is_snapshot).lower()}"
        updates_df.unionByName(prev).groupBy(self.key).agg(*agg_exprs).write.parquet(
            folder, "overwrite"
        )
