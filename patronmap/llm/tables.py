"""Helpers for materializing intermediate tables and joining them back to rows with skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmap.session import new_work_dir, get_shuffle_partitions

MAX_BROADCAST_ENTRIES = 250_000
SLICES_PER_PARTITION = 4
NULL_ID_SENTINEL = 2**63 - 1
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000


def limit_batch_bytes(spark: SparkSession) -> None:
    """Lower the size limit for Arrow batches sent to Python workers, unless the session already sets one.

    Each batch of texts is held off-heap twice, by the executor and by its Python worker. The setting is not restored,
    because Spark only reads it at execution time; it doesn't affect results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def document_key() -> Column:
    """Return an (id, text hash) key that distinguishes documents with duplicate or null ids. Null ids sort last."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))
    return F.struct(doc_id.alias("id"), F.xxhash64(text_or_empty()).alias("version"))


def packed(documents: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and pack all columns into a ``row`` struct, so temporary columns can't collide with them."""
    return documents.select(key.alias("key"), F.struct("*").alias("row"))


def unpack_with_text(rows: DataFrame, text: Column) -> DataFrame:
    """Unpack the ``row`` struct. Where ``text`` is not null, overwrite the text and update ``n_chars`` if present."""
    row_schema = rows.schema["row"].dataType
    row = F.col("row").withField("text", F.coalesce("new_text", "row.text"))
    if "n_chars" in row_schema.names:
        length = F.length("new_text").cast(row_schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return (
        rows.select("row", F.explode(F.array(text)).alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )


def stored(table: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write a table to a new directory under ``spark.checkpoint.dir`` and read it back, to survive executor loss."""
    path = new_work_dir(table.sparkSession, label)
    table.write.partitionBy(*partition_by).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def fits_broadcast(table: DataFrame, entries: Column | None = None) -> bool:
    """Check if a narrow, materialized table is small enough to broadcast. ``entries`` counts array elements per row."""
    total = (
        table.count()
        if entries is None
        else table.agg(F.sum(F.greatest(entries, F.lit(1)))).first()[0]
    )
    return (total or 0) <= MAX_BROADCAST_ENTRIES


def with_join_hint(table: DataFrame, entries: Column | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough; otherwise return it unchanged."""
    return F.broadcast(table) if fits_broadcast(table, entries) else table


def skew_join_groups(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    salt_by: Column,
    how: str = "left",
    entries: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to ``groups``, a materialized table with one row per ``key`` and its ``n_rows``, handling skew.

    If ``groups`` is small, it is broadcast. Otherwise each group larger than a quarter of a partition is salted into
    buckets of that size by a hash of ``salt_by``. Only the list of skewed keys is then broadcast, which has at most
    four entries per partition.
    """
    if fits_broadcast(groups, entries):
        return rows.join(F.broadcast(groups), key, how)
    total_buckets = SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    n_buckets = F.ceil(
        F.col("n_rows") / max(groups.agg(F.sum("n_rows")).first()[0] / total_buckets, 1)
    )
    skewed_keys = groups.select(key, n_buckets.alias("slices")).filter(
        F.col("slices") > 1
    )
    return (
        rows.join(F.broadcast(skewed_keys), key, "left")
        .withColumn(
            "slice", F.pmod(F.xxhash64(salt_by), F.coalesce("slices", F.lit(1)))
        )
        .join(
            groups.withColumn("slice", F.explode(F.sequence(F.lit(0), n_buckets - 1))),
            [key, "slice"],
            how,
        )
        .drop("slice", "slices")
    )
