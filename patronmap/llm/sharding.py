"""Weighted rendezvous hashing (Schindelhauer and Schomaker 2005), using only built-in Spark functions.

Each shard is scored from a hash of the record key and the shard id, and the highest score wins. Scores are independent
across shards, so adding a shard only moves records into it, and retiring a shard only moves that shard's records.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronmap.errors import SettingsError
from patronmap.llm.spans import bind_once
from patronmap.session import get_shuffle_partitions

MAX_RANGES = 2**18


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard id for a key. Shard i receives the fraction ``weights[i] / sum(weights)`` of all keys.

    Keys are hashed as strings, so widening the key type doesn't change assignments. All null keys go to one shard.
    A weight of 0 retires a shard without renumbering the others. Ties go to the higher shard id.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise SettingsError(
            "Shard weights must be finite and not negative, and one must be above 0."
        )

    def score(key_hash: Column, weight: Column, shard: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key_hash, shard), 12) + 0.5
        ) / 2.0**52
        return F.when(
            weight > 0,
            F.struct((F.ln(uniform) / weight).alias("score"), shard.alias("shard")),
        )

    shards = F.lit([float(weight) for weight in weights])
    return bind_once(
        F.xxhash64(key.cast("string")),
        lambda hashed: F.array_max(
            F.transform(shards, lambda weight, shard: score(hashed, weight, shard))
        )["shard"],
    )


def assign_shards(
    records: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add each row's ``shard``, determined by its key, and its ``slot``, a contiguous 0-based index in that shard.

    Slots are ordered by a hash of the key and the ``tie_breakers``, giving each shard a deterministic pseudorandom
    order. If many rows share a key, pass columns that distinguish them; rows that still tie get consecutive slots.
    Existing shard or slot columns are overwritten.

    To avoid numbering a whole shard in one task, each shard is split into hash ranges, offset by the row count of the
    preceding ranges. This reads the key columns twice and broadcasts at most MAX_RANGES counts, or two per shard.
    """
    ranges_per_shard = min(
        get_shuffle_partitions(records.sparkSession), MAX_RANGES // max(len(weights), 1)
    )
    range_bits = max(ranges_per_shard.bit_length() - 1, 1)
    sharded = records.select(
        F.struct("*").alias("row"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
        F.xxhash64(F.lit("slot"), F.col(key).cast("string"), *tie_breakers).alias(
            "order"
        ),
    ).withColumn("range", F.shiftright("order", 64 - range_bits))

    running_window = Window.partitionBy("shard").orderBy("range")
    range_offsets = (
        sharded.groupBy("shard", "range")
        .count()
        .select(
            "shard",
            "range",
            (F.sum("count").over(running_window) - F.col("count")).alias("first_slot"),
        )
    )
    window = Window.partitionBy("shard", "range").orderBy(
        "order", *(F.col("row")[c] for c in (key, *tie_breakers))
    )
    return (
        sharded.join(F.broadcast(range_offsets), ["shard", "range"])
        .withColumn("slot", F.col("first_slot") + F.row_number().over(window) - 1)
        .select(
            F.col("row")
            .withField("shard", F.col("shard"))
            .withField("slot", F.col("slot"))
            .alias("row")
        )
        .select("row.*")
    )


def write_shards(
    assigned: DataFrame, output_dir: str, slots_per_file: int = 100_000
) -> None:
    """Write rows as Parquet partitioned by ``shard=S/block=B`` and sorted by slot. ``output_dir`` must not exist."""
    if "block" in map(str.lower, assigned.columns):
        raise SettingsError(
            "Rename the column block: the folders of a shard bear that name."
        )
    blocks = assigned.withColumn("block", F.floor(F.col("slot") / slots_per_file))
    sorted_blocks = blocks.repartition("shard", "block").sortWithinPartitions(
        "shard", "block", "slot"
    )
    sorted_blocks.write.partitionBy("shard", "block").parquet(output_dir)
