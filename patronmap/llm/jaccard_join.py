"""Similarity self-join of documents using the Jaccard similarity of their word n-grams.

1. Documents with identical word sequences are deduplicated into one text, so exact duplicates add no further work.
2. An LSH forest clusters potentially similar texts into candidate groups.
3. In large groups, texts that differ only in shingles unique to them, such as pages generated from one template, share
   one representative. Texts with too many unique shingles to match any other are pruned. Neither affects the results.
4. Each group is split into bounded-size tiles, which compute exact similarities from the full shingle sets. Tiles
   return link counts and a few spanning edges, never the full list of pairs.
5. The connected components of the verified links are the duplicate classes.

Words are split on ASCII whitespace and lowercased, and shingles are compared by 64-bit hash. A text shorter than one
shingle is treated as a single shingle, so null, empty and blank texts are duplicates of each other and of nothing else.
Counting links among the n texts left in a group after step 3 takes O(n^2) work, distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronmap.errors import SettingsError
from patronmap.llm.batches import (
    WordBatch,
    lengths_to_offsets,
    split_batches,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    align_batches_to_groups,
)
from patronmap.llm.graphs import (
    TILE_KEYS,
    choose_block_size,
    connected_components,
    partition_into_tiles,
    union_pairs,
)
from patronmap.llm.lsh_forest import LshForest, find_candidate_edges
from patronmap.llm.tables import (
    NULL_ID_SENTINEL,
    document_key,
    skew_join_groups,
    limit_batch_bytes,
    packed,
    with_join_hint,
    stored,
    text_or_empty,
)

SKETCH_BATCH_BYTES = 2**19
LARGE_NEIGHBOURHOOD = 256
MIN_BLOCK_TEXTS, MAX_BLOCK_TEXTS = 64, 1024
MAX_BLOCK_BYTES = 4 * 2**20
MATRIX_CELLS = 2**22


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in text order (at least one per text) and each text's offsets into them."""
    words = WordBatch.of(pc.utf8_lower(texts))
    word_counts = np.diff(words.bounds)
    shingle_counts = (word_counts - shingle_words + 1).clip(min=1)
    offsets = lengths_to_offsets(shingle_counts)
    hashes = np.zeros(offsets[-1], np.uint64)
    for width, window_hashes in words.window_hashes(shingle_words):
        if len(
            text_idx := np.flatnonzero(word_counts.clip(max=shingle_words) == width)
        ):
            hashes[concat_ranges(offsets[text_idx], shingle_counts[text_idx])] = (
                window_hashes[
                    concat_ranges(words.bounds[text_idx], shingle_counts[text_idx])
                ]
            )
    return mix64(hashes), offsets


def compute_jaccard_similarities(
    hashes: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact Jaccard similarity matrix of ``left`` texts against ``right`` texts, with self-pairs set to 0.

    Intersection sizes are products of a binary text-by-shingle matrix. Shingles unique to one text need no column.
    """
    n_texts = len(offsets) - 1
    shingle_idx, text_idx = np.divmod(
        np.sort(
            np.unique(hashes, return_inverse=True)[1] * n_texts
            + offsets_to_parent_indices(offsets)
        ),
        n_texts,
    )
    unique_idx = find_run_offsets(shingle_idx, text_idx)[:-1]
    shingle_idx = shingle_idx[unique_idx]
    text_idx = text_idx[unique_idx]
    set_sizes = np.bincount(text_idx)
    is_shared = np.bincount(shingle_idx) > 1
    column_idx = (np.cumsum(is_shared) - 1)[shingle_idx[is_shared[shingle_idx]]]
    text_idx = text_idx[is_shared[shingle_idx]]

    intersections = np.zeros((len(left), len(right)))
    n_columns = is_shared.sum()
    chunk_size = max(MATRIX_CELLS // n_texts, 1)
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(column_idx, [start, start + chunk_size]))
        matrix = np.zeros((n_texts, min(chunk_size, n_columns - start)), np.float32)
        matrix[text_idx[chunk], column_idx[chunk] - start] = 1
        intersections += matrix[left] @ matrix[right].T
    return np.where(
        left[:, None] == right,
        0,
        intersections / (set_sizes[left, None] + set_sizes[right] - intersections),
    )


def _verify_tile(
    tile: pa.RecordBatch, shingle_words: int, threshold: float
) -> pa.RecordBatch:
    """Return the component root, link count and maximum similarity of each text that has links within the tile."""
    node_ids, copy_counts, side = (
        tile[column].to_numpy() for column in ("node", "copies", "side")
    )
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    similarity = compute_jaccard_similarities(
        *hash_shingles(tile["text"], shingle_words), left, right
    )
    is_linked = similarity >= threshold
    n_links = np.zeros(len(tile), np.int64)
    max_similarity = np.zeros(len(tile))
    n_links[left], max_similarity[left] = is_linked @ copy_counts[
        right
    ], similarity.max(axis=1, initial=0)
    n_links[right], max_similarity[right] = copy_counts[
        left
    ] @ is_linked, similarity.max(axis=0, initial=0)
    left_idx, right_idx = np.nonzero(is_linked)
    roots = union_pairs(np.arange(len(tile)), left[left_idx], right[right_idx])
    return pa.record_batch(
        {
            "node": node_ids,
            "other": node_ids[roots],
            "n_links": n_links,
            "best": max_similarity,
        }
    ).filter(n_links > 0)


def _compute_sketches(
    texts: DataFrame, shingle_words: int, forest: LshForest
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", SKETCH_BATCH_BYTES):
            hashes, offsets = hash_shingles(batch["text"], shingle_words)
            digests = [
                xxhash.xxh3_128_digest(hashes[start:end])
                for start, end in pairwise(offsets)
            ]
            label_offsets = np.arange(len(batch) + 1, dtype=np.int32) * forest.trees
            labels = pa.ListArray.from_arrays(
                label_offsets, forest.labels(hashes, offsets).ravel()
            )
            byte_lengths = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "digest": digests,
                    "n_bytes": byte_lengths,
                    "labels": labels,
                }
            )

    schema = "key struct<id: long, version: long>, digest binary, n_bytes long, labels array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _tile_links(texts: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Run ``_verify_tile`` on all tiles of each ``group`` and materialize the result. Expects materialized texts."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in align_batches_to_groups(batches, TILE_KEYS):
            tiles = (
                batch.slice(start, end - start) for start, end in pairwise(offsets)
            )
            yield pa.concat_batches(
                [_verify_tile(tile, shingle_words, threshold) for tile in tiles]
            )

    group_sizes = stored(
        texts.groupBy("group").agg(
            F.count("*").alias("n_rows"), F.sum("n_bytes").alias("bytes")
        ),
        "groups",
    )
    n_blocks_by_rows = F.ceil(
        F.col("n_rows")
        / choose_block_size(group_sizes, MIN_BLOCK_TEXTS, MAX_BLOCK_TEXTS)
    )
    n_blocks = F.least(
        F.greatest(n_blocks_by_rows, F.ceil(F.col("bytes") / MAX_BLOCK_BYTES)), "n_rows"
    )
    tiled = partition_into_tiles(
        skew_join_groups(texts, group_sizes, "group", F.col("node"), "inner"),
        n_blocks,
        "node",
    )
    return stored(
        tiled.mapInArrow(
            verify_batches, "node long, other long, n_links long, best double"
        ),
        "verified",
    )


def _compute_shingle_profiles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count each text's unique (n_private) and shared (n_shared) shingles, and compute a digest of the shared ones."""

    def compute_node_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            hashes, offsets = hash_shingles(batch["text"], shingle_words)
            postings = pa.table(
                {
                    "shingle": hashes.view(np.int64),
                    "node": batch["node"].take(offsets_to_parent_indices(offsets)),
                }
            )
            node_ranges = postings.group_by("shingle", use_threads=False).aggregate(
                [("node", "min"), ("node", "max")]
            )
            yield from node_ranges.select(
                ["shingle", "node_min", "node_max"]
            ).to_batches()

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            hashes, offsets = hash_shingles(batch["text"], shingle_words)
            shingles_by_text = zip(
                np.split(hashes.view(np.int64), offsets[1:-1]),
                batch["private"],
                strict=True,
            )
            shared_shingles = [
                np.setdiff1d(shingles, private.values.to_numpy())
                for shingles, private in shingles_by_text
            ]
            profile_columns = {
                "n_shared": list(map(len, shared_shingles)),
                "digest": list(map(xxhash.xxh3_128_digest, shared_shingles)),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("node", "group", "copies", "n_private")}
                | profile_columns
            )

    private_shingles = (
        texts.mapInArrow(
            compute_node_ranges, "shingle long, node_min long, node_max long"
        )
        .groupBy("shingle")
        .agg(F.min("node_min").alias("node"), F.max("node_max").alias("last"))
        .filter(F.col("node") == F.col("last"))
        .groupBy("node")
        .agg(F.collect_list("shingle").alias("private"))
    )
    return (
        texts.join(private_shingles, "node", "left")
        .withColumn("private", F.coalesce("private", F.array()))
        .withColumn("n_private", F.size("private"))
        .mapInArrow(
            profile_batches,
            "node long, group long, copies long, n_private int, n_shared long, digest binary",
        )
    )


def _find_links_by_profile(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return links equivalent to those of ``_tile_links``, comparing only one representative per shingle profile.

    Texts with the same profile are equally similar to any other text, and the profile determines their mutual similarity.
    """
    n_shared = F.col("n_shared")
    n_private = F.col("n_private")
    candidates = _compute_shingle_profiles(texts, shingle_words).filter(
        n_shared / (n_shared + n_private) >= threshold
    )
    members = stored(
        candidates.withColumn("profile", F.struct("group", "digest", n_private)),
        "profiles",
    )
    agg_exprs = (
        F.min("node").alias("other"),
        F.sum("copies").alias("all_copies"),
        F.count("*").alias("n_rows"),
    )
    profiles = stored(members.groupBy("profile").agg(*agg_exprs), "stand-ins")
    representatives = texts.drop("copies").join(
        with_join_hint(profiles.select("other", "all_copies").toDF("node", "copies")),
        "node",
    )
    links = _tile_links(representatives, shingle_words, threshold)

    inter_profile_stats = (
        links.groupBy("node")
        .agg(F.sum("n_links"), F.max("best"))
        .toDF("other", "n_out", "best")
    )
    profiles = stored(
        profiles.join(inter_profile_stats, "other", "left").fillna({"n_out": 0}),
        "stand-ins",
    )
    intra_similarity = F.when(
        F.col("n_rows") > 1, n_shared / (n_shared + 2 * n_private)
    )
    n_intra_links = F.when(
        intra_similarity >= threshold, F.col("all_copies") - F.col("copies")
    ).otherwise(0)
    n_inherited_links = F.when(
        F.col("node") != F.col("other"), F.col("n_out")
    ).otherwise(0)
    member_links = skew_join_groups(
        members, profiles, "profile", F.col("node"), "inner"
    ).select(
        "node",
        "other",
        (n_intra_links + n_inherited_links).alias("n_links"),
        F.greatest("best", intra_similarity).alias("best"),
    )
    return links.union(stored(member_links.filter(F.col("n_links") > 0), "verified"))


def _find_verified_links(
    texts: DataFrame, distinct_texts: DataFrame, shingle_words: int, forest: LshForest
) -> DataFrame:
    """Return links for all candidate groups in the ``_verify_tile`` schema. Only texts with a candidate are shuffled."""
    node_groups = connected_components(
        find_candidate_edges(distinct_texts, forest)
    ).withColumnRenamed("component", "group")
    group_sizes = stored(
        node_groups.groupBy("group").agg(F.count("*").alias("n_rows")), "groups"
    )
    candidates = stored(
        skew_join_groups(node_groups, group_sizes, "group", F.col("node"), "inner")
        .select("node", "group", (F.col("n_rows") > LARGE_NEIGHBOURHOOD).alias("large"))
        .join(
            distinct_texts.select(
                "node", "key", "n_bytes", F.col("n_rows").alias("copies")
            ),
            "node",
        ),
        "candidates",
    )
    candidate_texts = stored(
        texts.join(with_join_hint(candidates), "key")
        .drop("key")
        .dropDuplicates(["node"]),
        "candidate-texts",
    )
    links = _tile_links(
        candidate_texts.filter("NOT large"), shingle_words, forest.threshold
    )
    if candidates.filter("large").isEmpty():
        return links
    return links.union(
        _find_links_by_profile(
            candidate_texts.filter("large"), shingle_words, forest.threshold
        )
    )


def _assign_duplicate_classes(
    documents: DataFrame, shingle_words: int, forest: LshForest
) -> DataFrame:
    """Return each row's ``key``, the lowest key in its class (``first``), class_size, n_copies, n_links and max_similarity."""
    if shingle_words < 1:
        raise SettingsError("A shingle has at least one word.")
    limit_batch_bytes(documents.sparkSession)
    texts = documents.select(
        document_key().alias("key"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    sketches = stored(_compute_sketches(texts, shingle_words, forest), "sketches")
    deduplicated = sketches.groupBy("digest").agg(
        F.min(F.struct("key", "n_bytes", "labels")).alias("first"),
        F.count("*").alias("n_rows"),
    )
    distinct_texts = stored(
        deduplicated.select(
            F.monotonically_increasing_id().alias("node"), "digest", "n_rows", "first.*"
        ),
        "texts",
    )
    links = _find_verified_links(texts, distinct_texts, shingle_words, forest)

    link_stats = links.groupBy("node").agg(
        F.sum("n_links").alias("n_near"), F.max("best").alias("best")
    )
    nodes = distinct_texts.select("node", "digest", "key", "n_rows")
    members = stored(
        nodes.join(link_stats.join(connected_components(links), "node"), "node", "left")
        .filter(F.isnotnull("component") | (F.col("n_rows") > 1))
        .withColumn("component", F.coalesce("component", "node")),
        "members",
    )
    classes = members.groupBy("component").agg(
        F.min("key").alias("first"),
        F.sum("n_rows").alias("class_size"),
        F.count("*").alias("n_rows"),
    )
    assignments = skew_join_groups(
        members.withColumnRenamed("n_rows", "copies"),
        stored(classes, "classes"),
        "component",
        F.col("node"),
    ).select(
        "digest",
        "first",
        "class_size",
        "n_near",
        "best",
        F.col("copies").alias("n_rows"),
    )
    n_copies = F.coalesce("n_rows", F.lit(1))
    return skew_join_groups(
        sketches.select("key", "digest"), assignments, "digest", F.col("key")
    ).select(
        "key",
        F.coalesce("first", "key").alias("first"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        n_copies.alias("n_copies"),
        (F.coalesce("n_near", F.lit(0)) + n_copies - 1).alias("n_links"),
        F.when(n_copies > 1, 1.0).otherwise(F.col("best")).alias("max_similarity"),
    )


def jaccard_join(
    documents: DataFrame, shingle_words: int = 5, forest: LshForest = LshForest()
) -> DataFrame:
    """Return doc_id, class_id, n_links, class_size, n_copies and max_similarity for each input row.

    Two rows are linked if their similarity is at least ``forest.threshold``. There are no false positives, and each
    link is found with at least the forest's target recall. A class is a connected component of links, identified by its
    lowest doc_id. n_links counts the other rows linked to a row, and n_copies counts the rows with identical words,
    including the row itself. max_similarity is null for rows without links. Duplicate rows count as copies. Null ids
    are included and sort last.
    """

    def extract_doc_id(key_column: str) -> Column:
        return F.nullif(F.col(key_column)["id"], F.lit(NULL_ID_SENTINEL))

    return _assign_duplicate_classes(documents, shingle_words, forest).select(
        extract_doc_id("key").alias("doc_id"),
        extract_doc_id("first").alias("class_id"),
        "n_links",
        "class_size",
        "n_copies",
        "max_similarity",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, forest: LshForest = LshForest()
) -> DataFrame:
    """Keep the row with the lowest doc_id in each ``jaccard_join`` class, preserving all columns.

    If several rows share that id and the same text, an arbitrary one is kept.
    """
    duplicates = _assign_duplicate_classes(documents, shingle_words, forest).filter(
        F.col("class_size") > 1
    )
    key_counts = duplicates.groupBy(
        "key", (F.col("key") == F.col("first")).alias("stays")
    ).count()
    duplicate_keys = stored(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1)), "surplus"
    )
    keyed_rows = packed(documents, document_key())
    keys_to_deduplicate = duplicate_keys.filter("stays")
    deduplicated = keyed_rows.join(with_join_hint(duplicate_keys), "key", "left_anti")
    if not keys_to_deduplicate.isEmpty():
        deduplicated = deduplicated.union(
            keyed_rows.join(
                with_join_hint(keys_to_deduplicate), "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")
