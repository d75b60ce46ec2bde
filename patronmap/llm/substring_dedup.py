"""Substring deduplication across and within documents, using content-defined chunking.

A rolling gear hash (Xia et al. 2016) is computed over a 16-byte window. A chunk ends after each word whose hash is the
minimum in some window of ``max_chunk_words`` consecutive words. Boundaries therefore depend only on local content:
an insertion shifts nearby boundaries and leaves the others unchanged.

Short phrases recur by chance, so each chunk is hashed together with enough following chunks to reach ``min_words``.
Any duplicate digest is then an exact repeat of at least that length. With the defaults, every repeated passage of more
than 50 words is detected regardless of position: its hashes are independent of the preceding text after at most 8
words, and its first and last boundaries are within 12 words of that point and of its end. The few words outside those
boundaries are retained.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.errors import SettingsError
from patronmap.llm.batches import WordBatch, split_batches, mix64
from patronmap.llm.spans import (
    SPANS_TYPE,
    total_span_length,
    merge_spans,
    replace_spans,
)
from patronmap.llm.tables import (
    document_key,
    skew_join_groups,
    limit_batch_bytes,
    with_join_hint,
    stored,
    text_or_empty,
)

GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
GEAR_SHIFT = 2
DIGEST_DTYPE = np.dtype([("high", "<i8"), ("low", "<i4"), ("unused", "<i4")])
CHUNKS_SCHEMA = (
    "id long, version long, start int, end int, again boolean, high long, low int"
)


@dataclass(frozen=True)
class ChunkingSettings:
    """Chunks have 1 to ``max_chunk_words`` words, half that on average. Repeats below ``min_words`` are ignored."""

    max_chunk_words: int = 12
    min_words: int = 20

    def __post_init__(self) -> None:
        if min(self.max_chunk_words, self.min_words) < 1:
            raise SettingsError("Chunks and repeats have at least one word.")


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 32-bit hash ``h = (h << GEAR_SHIFT) + GEAR_TABLE[byte]`` at every byte, by recursive doubling."""
    hashes = GEAR_TABLE.take(data)
    for stride in (1, 2, 4, 8):
        hashes[stride:] += hashes[:-stride] << (GEAR_SHIFT * stride)
    return hashes


def find_chunk_boundaries(words: WordBatch, max_chunk_words: int) -> np.ndarray:
    """Return the index of each chunk's first word, followed by the total word count."""
    count = len(words.ends)
    keys = compute_gear_hashes(words.data)[words.ends - 1].astype(
        np.uint64
    ) << 32 | np.arange(count, dtype=np.uint64)
    window_min = keys.copy()
    for step in range(1, max_chunk_words):
        np.minimum(window_min[:-step], keys[step:], out=window_min[:-step])
    is_boundary = np.zeros(count + 1, dtype=bool)
    is_boundary[
        window_min[words.remaining() >= max_chunk_words].astype(np.uint32) + 1
    ] = True
    is_boundary[words.bounds] = True
    return np.flatnonzero(is_boundary)


def _hash_chunks(batch: pa.RecordBatch, settings: ChunkingSettings) -> pa.RecordBatch:
    """Return the span and 96-bit digest of each chunk extended to ``min_words``, and of each text's last ``min_words``."""
    words = WordBatch.of(batch["text"])
    bounds = find_chunk_boundaries(words, settings.max_chunk_words)
    first = bounds[:-1][words.remaining()[bounds[:-1]] > settings.min_words]
    suffix_starts = (
        words.bounds[1:][np.diff(words.bounds) >= settings.min_words]
        - settings.min_words
    )
    first = np.sort(np.concatenate([first, suffix_starts]))
    stop = bounds[np.searchsorted(bounds, first + settings.min_words)]

    data = words.data.tobytes()
    ranges = zip(
        words.starts[first].tolist(), words.ends[stop - 1].tolist(), strict=True
    )
    digests = np.frombuffer(
        b"".join([xxhash.xxh3_128_digest(data[start:end]) for start, end in ranges]),
        DIGEST_DTYPE,
    )
    doc_idx, start, end = words.places(first, stop)
    _, unique_idx, inverse = np.unique(
        digests["high"] ^ doc_idx, return_index=True, return_inverse=True
    )
    original_idx = unique_idx[inverse]
    is_dup = first >= stop[original_idx]
    columns = {
        "id": batch["id"].take(doc_idx),
        "version": batch["version"].take(doc_idx),
        "start": start,
        "end": end,
    }
    chunks = pa.record_batch(
        columns
        | {
            "again": is_dup,
            "high": digests["high"].copy(),
            "low": digests["low"].copy(),
        }
    )
    return chunks.filter(is_dup | (first == first[original_idx]))


def remove_repeated_substrings(
    documents: DataFrame, settings: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Return each row's doc_id, deduplicated text, has_repeats, n_repeated_chars, n_removed_chars and removed_spans.

    The first occurrence of a repeated chunk in the document with the lowest id is kept and all others are removed,
    leaving the surrounding whitespace. has_repeats and n_repeated_chars include first occurrences. Matching is case-
    and whitespace-sensitive, and overlapping chunks don't count as duplicates. Null ids sort last. Rows with the same
    id are not deduplicated against each other. Null text becomes empty, and text below ``min_words`` is unchanged.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _hash_chunks(batch, settings) for batch in split_batches(batches, "text")
        )

    limit_batch_bytes(documents.sparkSession)
    key_cols = (document_key()[name].alias(name) for name in ("id", "version"))
    texts = documents.select(
        "doc_id", *key_cols, F.make_valid_utf8(text_or_empty()).alias("text")
    )
    chunks = texts.drop("doc_id").mapInArrow(chunk_batches, CHUNKS_SCHEMA)
    digest = F.struct("high", "low").alias("digest")
    counts = chunks.groupBy("high", "low").agg(
        F.count("*").alias("n_rows"), F.min("id").alias("first_id")
    )
    dup_digests = stored(
        counts.filter(F.col("n_rows") > 1).select(digest, "n_rows", "first_id"),
        "repeated-chunks",
    )

    occurrences = chunks.select(digest, "id", "version", "start", "end", "again")
    span = F.struct("start", "end")
    is_duplicate = F.col("again") | (F.col("id") > F.col("first_id"))
    repeats = (
        skew_join_groups(
            occurrences, dup_digests, "digest", F.struct("id", "start"), "inner"
        )
        .groupBy("id", "version")
        .agg(
            total_span_length(merge_spans(F.collect_set(span))).alias(
                "n_repeated_chars"
            ),
            merge_spans(F.collect_set(F.when(is_duplicate, span))).alias("spans"),
        )
    )
    spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    return texts.join(
        with_join_hint(stored(repeats, "repeats"), F.size("spans")),
        ["id", "version"],
        "left",
    ).select(
        "doc_id",
        F.when(F.size(spans) > 0, replace_spans(F.col("text"), spans, ""))
        .otherwise(F.col("text"))
        .alias("text"),
        F.isnotnull("spans").alias("has_repeats"),
        F.coalesce("n_repeated_chars", F.lit(0)).alias("n_repeated_chars"),
        total_span_length(spans).alias("n_removed_chars"),
        spans.alias("removed_spans"),
    )
