"""Corpus pipeline: quality filtering, near-deduplication, decontamination, secret redaction and BPE tokenization.

Each stage takes the session, the previous stage's output and the table directory. Its result is written as Parquet
under ``spark.checkpoint.dir`` and read back, so losing an executor only requires recomputing part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronmap.llm.bpe import encode_documents
from patronmap.llm.decontamination import decontaminate
from patronmap.llm.jaccard_join import drop_near_duplicates
from patronmap.llm.quality import filter_by_quality
from patronmap.llm.queries import (
    read_table_repartitioned,
    read_table,
    resolve_tokenizer_path,
)
from patronmap.llm.secret_scan import redact_secrets
from patronmap.llm.tables import stored
from patronmap.session import new_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a host whose documents mostly fail."""
    return filter_by_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (Jaccard similarity >= 0.8 on five-word shingles), keeping the lowest id per group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark table in ``sf_dir``."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any documents."""
    return redact_secrets(docs, new_work_dir(spark, "secret-ledger"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning doc_id, n_tokens and token_ids."""
    return encode_documents(docs, resolve_tokenizer_path())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("bpe_encoding", bpe_encoding),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the token ids of those that pass."""
    docs = read_table_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
