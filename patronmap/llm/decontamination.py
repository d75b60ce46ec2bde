"""Detect and remove benchmark text in training documents.

Documents and benchmark items are normalised the same way: A to Z are lowercased, and words are runs of ASCII letters,
digits and non-ASCII characters. Every ``window`` consecutive words of a benchmark item form a test n-gram, and a
shorter item forms a single n-gram. The n-gram hashes are broadcast, each document's windows are looked up map-side, and
every hit is verified word by word, so hash collisions cannot cause false positives. Documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronmap.errors import SettingsError
from patronmap.llm.batches import (
    WordBatch,
    lengths_to_offsets,
    split_batches,
    to_list_array,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from patronmap.llm.spans import (
    SPANS_TYPE,
    total_span_length,
    merge_spans,
    replace_spans,
)
from patronmap.llm.tables import (
    limit_batch_bytes,
    stored,
    text_or_empty,
    unpack_with_text,
)

IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
HIT_TYPE = f"struct<n_words: long, word_spans: {SPANS_TYPE}, spans: {SPANS_TYPE}, item_ids: array<string>>"
FILTER_SLOTS_PER_NGRAM = 16
ITEMS_PER_STEP = 2**18


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if it has a hit and hits cover at least ``min_hit_percent`` of its words.

    A benchmark larger than ``max_broadcast_bytes`` is split into shards of about that size, and their hits are
    merged. Each shard requires a pass over the documents, and its index is about ten times the size of the shard.
    """

    window: int = 13
    min_hit_percent: int = 5
    max_broadcast_bytes: int = 16 * 2**20


@dataclass(frozen=True)
class NgramIndex:
    """Index of distinct test n-grams, sorted by hash. N-gram g is ``word_ids[starts[g]:][:widths[g]]``.

    ``maybe`` is a Bloom-style prefilter keyed on the top bits of a hash. The items that contain n-gram g are
    ``items[item_bounds[g]:item_bounds[g + 1]]``, stored as indices into ``item_ids``.
    """

    maybe: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    widths: np.ndarray
    distinct_widths: frozenset[int]
    vocabulary: dict[bytes, int]
    word_ids: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, item_ids: pa.Array, texts: pa.Array, window: int) -> NgramIndex:
        """Build an n-gram index from benchmark items."""
        words = WordBatch.of(pc.ascii_lower(texts), IS_WORD_BYTE)
        word_dict = words.as_column().dictionary_encode()
        word_ids = word_dict.indices.to_numpy()
        word_to_item = offsets_to_parent_indices(words.bounds)
        widths = np.diff(words.bounds).clip(max=window)[word_to_item]
        starts = np.flatnonzero(words.remaining() >= widths)
        widths = widths[starts]
        hashes = np.zeros(len(starts), np.uint64)
        ngram_word_ids = np.full((window, len(starts)), -1, np.int32)
        for width, window_hashes in words.window_hashes(window):
            hashes[widths == width] = window_hashes[starts[widths == width]]
            ngram_word_ids[width - 1, widths >= width] = word_ids[
                starts[widths >= width] + width - 1
            ]

        order = np.lexsort((*ngram_word_ids, hashes))
        is_new = np.diff(ngram_word_ids[:, order], axis=1, prepend=np.int32(-2)).any(
            axis=0
        )
        ngram_idx, item_idx = np.divmod(
            np.unique(
                (np.cumsum(is_new) - 1) * len(texts) + word_to_item[starts[order]]
            ),
            len(texts),
        )
        unique_idx = order[is_new]
        prefilter = np.zeros(
            2 ** (FILTER_SLOTS_PER_NGRAM * len(unique_idx) + 1).bit_length(), dtype=bool
        )
        prefilter[_filter_slot_indices(hashes, prefilter)] = True
        return cls(
            maybe=prefilter,
            hashes=hashes[unique_idx],
            starts=starts[unique_idx].astype(np.int32),
            widths=widths[unique_idx].astype(np.int32),
            distinct_widths=frozenset(np.unique(widths).tolist()),
            vocabulary={
                word: word_id
                for word_id, word in enumerate(word_dict.dictionary.to_pylist())
            },
            word_ids=word_ids,
            item_bounds=np.searchsorted(
                ngram_idx, np.arange(len(unique_idx) + 1)
            ).astype(np.int32),
            items=item_idx.astype(np.int32),
            item_ids=item_ids,
        )

    def occurrences(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and n-gram index of every verified match."""
        match_positions = [np.zeros(0, int)]
        match_ngrams = [np.zeros(0, int)]
        remaining = words.remaining()
        for width, window_hashes in words.window_hashes(
            max(self.distinct_widths, default=0)
        ):
            if width not in self.distinct_widths:
                continue
            positions = np.flatnonzero(
                self.maybe[_filter_slot_indices(window_hashes, self.maybe)]
            )
            positions = positions[remaining[positions] >= width]
            low, high = (
                np.searchsorted(self.hashes, window_hashes[positions], side)
                for side in ("left", "right")
            )
            positions, ngram_idx = np.repeat(positions, high - low), concat_ranges(
                low, high - low
            )
            is_match = self._same_words(words, positions, ngram_idx, width)
            match_positions.append(positions[is_match])
            match_ngrams.append(ngram_idx[is_match])
        return np.concatenate(match_positions), np.concatenate(match_ngrams)

    def _same_words(
        self, words: WordBatch, positions: np.ndarray, ngram_idx: np.ndarray, width: int
    ) -> np.ndarray:
        is_match = self.widths[ngram_idx] == width
        if len(positions):
            word_ids = np.zeros(len(words.starts), np.int32)
            data = words.data.tobytes()
            for offset in range(width):
                word_ids[positions + offset] = 1
            lookup_idx = np.flatnonzero(word_ids)
            byte_ranges = zip(
                words.starts[lookup_idx].tolist(),
                words.ends[lookup_idx].tolist(),
                strict=True,
            )
            word_ids[lookup_idx] = [
                self.vocabulary.get(data[start:end], -1) for start, end in byte_ranges
            ]
            for offset in range(width):
                is_match &= word_ids[positions + offset] == self.word_ids.take(
                    self.starts[ngram_idx] + offset, mode="clip"
                )
        return is_match

    def _items_of(
        self, text_idx: np.ndarray, ngram_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map (text, n-gram) pairs to sorted, distinct (text, item) pairs.

        An n-gram from a shared template lists every item that uses it, so lists are expanded in chunks to limit memory.
        """
        text_idx, ngram_idx = np.divmod(np.unique(text_idx << 32 | ngram_idx), 2**32)
        counts = self.item_bounds[ngram_idx + 1] - self.item_bounds[ngram_idx]
        completed, pending = [], np.zeros(0, np.int64)
        for start, end in pairwise(
            find_run_offsets(lengths_to_offsets(counts)[:-1] // ITEMS_PER_STEP)
        ):
            item_idx = self.items[
                concat_ranges(self.item_bounds[ngram_idx[start:end]], counts[start:end])
            ]
            pairs = np.union1d(
                pending,
                np.repeat(text_idx[start:end], counts[start:end]) << 32 | item_idx,
            )
            is_last_text = pairs >> 32 == text_idx[end - 1]
            completed.append(pairs[~is_last_text])
            pending = pairs[is_last_text]
        return np.divmod(np.concatenate([*completed, pending]), 2**32)

    def hits(self, texts: pa.Array) -> pa.StructArray:
        """Return one HIT_TYPE struct per text."""
        words = WordBatch.of(pc.ascii_lower(texts), IS_WORD_BYTE)
        positions, ngram_idx = self.occurrences(words)
        order = np.argsort(positions)
        positions = positions[order]
        ngram_idx = ngram_idx[order]
        running_max_end = np.maximum.accumulate(positions + self.widths[ngram_idx])
        is_span_start = positions >= np.concatenate([[0], running_max_end])[:-1]
        start_words = positions[is_span_start]
        end_words = running_max_end[np.roll(is_span_start, -1)]
        text_idx, start, end = words.places(start_words, end_words)

        def to_span_lists(*endpoints: np.ndarray) -> pa.Array:
            spans = pa.StructArray.from_arrays(
                [endpoint.astype(np.int32) for endpoint in endpoints], ["start", "end"]
            )
            return to_list_array(spans, text_idx, len(texts))

        item_text_idx, item_idx = self._items_of(
            text_idx[np.cumsum(is_span_start) - 1], ngram_idx
        )
        fields = {
            "n_words": np.diff(words.bounds),
            "word_spans": to_span_lists(
                start_words - words.bounds[text_idx], end_words - words.bounds[text_idx]
            ),
            "spans": to_span_lists(start, end),
            "item_ids": to_list_array(
                self.item_ids.take(item_idx), item_text_idx, len(texts)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _filter_slot_indices(hashes: np.ndarray, prefilter: np.ndarray) -> np.ndarray:
    return (hashes >> (65 - len(prefilter).bit_length())).view(np.int64)


def _with_hits(
    df: DataFrame, items: DataFrame, window: int, output_col: str, keep_text: bool
) -> DataFrame:
    """Add a column with the hits in ``row.text`` for one benchmark shard."""
    item_ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
    index_broadcast = df.sparkSession.sparkContext.broadcast(
        vars(NgramIndex.of(item_ids, texts, window))
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NgramIndex(**index_broadcast.value)
        for batch in split_batches(
            (
                batch.append_column("text", batch["row"].field("text"))
                for batch in batches
            ),
            "text",
        ):
            scanned = batch.append_column(output_col, index.hits(batch["text"]))
            yield scanned.drop_columns(["text"] if keep_text else ["text", "row"])

    passthrough = df if keep_text else df.drop("row")
    return df.mapInArrow(
        scan,
        StructType(
            [*passthrough.schema, *StructType.fromDDL(f"{output_col} {HIT_TYPE}")]
        ),
    )


def _scan_for_contamination(
    df: DataFrame, benchmark: DataFrame, rule: ContaminationRule, keep_text: bool
) -> DataFrame:
    if rule.window < 1:
        raise SettingsError("A window has at least one word.")
    limit_batch_bytes(df.sparkSession)
    items = benchmark.select(
        text_or_empty("item_id").alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length("text") + F.octet_length("item_id"))
    ).first()[0]
    hit_cols = [
        f"hits_{shard}"
        for shard in range(math.ceil((total_bytes or 1) / rule.max_broadcast_bytes))
    ]
    for shard, hit_col in enumerate(hit_cols):
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(len(hit_cols))) == shard
        )
        input_df = stored(df, "hits") if shard else df
        df = _with_hits(
            input_df,
            shard_items,
            rule.window,
            hit_col,
            keep_text or hit_col != hit_cols[-1],
        )

    def concat_shards(field: str):
        return F.concat(*(F.col(hit_col)[field] for hit_col in hit_cols))

    n_hit, n_words = F.col("n_hit"), F.col("n_words")
    result_cols = {
        "n_words": F.col(hit_cols[0])["n_words"],
        "n_hit": total_span_length(merge_spans(concat_shards("word_spans"))),
        "spans": merge_spans(concat_shards("spans")),
        "item_ids": F.sort_array(F.array_distinct(concat_shards("item_ids"))),
    }
    is_contaminated = (n_hit > 0) & (100 * n_hit >= rule.min_hit_percent * n_words)
    return df.withColumns(result_cols).withColumn("contaminated", is_contaminated)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return doc_id, n_words, n_hit (words covered by hits), item_ids, spans (in code points) and contaminated per row.

    ``benchmark`` must have item_id and text columns. item_ids holds the distinct ids, as sorted strings, of all items
    with an n-gram in the document; a null id becomes an empty string. Items and documents without words produce no
    hits. Texts are never truncated, and duplicate rows and rows with null ids are preserved.
    """
    df = documents.select(
        "doc_id", F.struct(text_or_empty().alias("text")).alias("row")
    )
    return _scan_for_contamination(df, benchmark, rule, False).select(
        "doc_id", "n_words", "n_hit", "item_ids", "spans", "contaminated"
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    remove: str = "documents",
) -> DataFrame:
    """Drop contaminated rows (``remove="documents"``), or keep all rows and remove their hits (``remove="spans"``).

    The output has the same columns as the input. Each removed span is replaced with a newline, and the ``n_chars``
    column, if present, is updated to match the text.
    """
    if remove not in ("documents", "spans"):
        raise SettingsError(f"remove is 'documents' or 'spans', not {remove!r}.")
    df = documents.withColumn("text", F.col("text").cast("string")).select(
        F.struct("*").alias("row")
    )
    scanned = _scan_for_contamination(df, benchmark, rule, True)
    if remove == "documents":
        return scanned.filter(~F.col("contaminated")).select("row.*")
    return unpack_with_text(
        scanned,
        F.when(
            F.col("n_hit") > 0, replace_spans(F.col("row.text"), F.col("spans"), "\n")
        ),
    )
