"""MinHash LSH forest (Bawa, Condie and Ganesan 2005) for finding candidate pairs of similar texts.

Each text has one label per tree: one byte from each of TREE_DEPTH MinHash values, packed into an integer. The sorted
labels form an implicit prefix trie, since the texts under any branch are contiguous. Two texts with Jaccard similarity
s share a d-byte prefix with probability at least s^d. The search starts from full labels and shortens the prefixes
until a pair exactly at the threshold matches in at least one tree with the target recall. Branches whose texts are
already connected are skipped. Oversized branches are not searched either: all their texts become candidates, so they
are never collected into a single task and the work stays linear regardless of skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.errors import SettingsError
from patronmap.llm.batches import (
    mix64,
    offsets_to_parent_indices,
    find_run_offsets,
    align_batches_to_groups,
)
from patronmap.llm.graphs import union_pairs
from patronmap.llm.tables import skew_join_groups, stored

TREE_DEPTH = 8
SCREENING_FALSE_NEGATIVE_RATE = 1e-5
MAX_SEARCHED_BRANCH = 256


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters, including the similarity threshold and the target recall for pairs at that threshold.

    More trees reach the target recall with longer prefixes, which produces fewer false positives.
    """

    threshold: float = 0.8
    target_recall: float = 0.999
    trees: int = 24
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.recall([1] * self.trees) < self.target_recall
        ):
            raise SettingsError(
                f"{self.trees} trees cannot reach recall {self.target_recall} at {self.threshold}."
            )

    def recall(self, depths: list[int]) -> float:
        """Return a lower bound on recall at the threshold for these prefix lengths, allowing for screening losses."""
        return (
            1
            - math.prod(1 - self.threshold**depth for depth in depths)
            - SCREENING_FALSE_NEGATIVE_RATE
        )

    def shortest_prefixes(self) -> list[int]:
        """Return each tree's minimum prefix length, shortening them round-robin until the target recall is met."""
        depths = [TREE_DEPTH] * self.trees
        while self.recall(depths) < self.target_recall:
            depths[depths.index(max(depths))] -= 1
        return depths

    def least_agreement(self) -> int:
        """Return the minimum number of matching signature bytes required to pass screening.

        A pair at the threshold has fewer matches with probability below SCREENING_FALSE_NEGATIVE_RATE.
        """
        binomial_pmf = np.ones(1)
        for _ in range(self.trees * TREE_DEPTH):
            binomial_pmf = np.convolve(
                binomial_pmf, [1 - self.threshold, self.threshold]
            )
        return int(
            np.searchsorted(np.cumsum(binomial_pmf), SCREENING_FALSE_NEGATIVE_RATE)
        )

    def labels(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of labels for each slice of shingle hashes. Slices must be non-empty."""
        hash_seeds = np.arange(self.trees * TREE_DEPTH, dtype=np.uint64) + np.uint64(
            self.seed % 2**32 << 32
        )
        values = (shingles >> 32).astype(np.uint32) | 1
        permuted = np.empty_like(values)
        minhashes = [
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), offsets[:-1]
            )
            for multiplier in mix64(hash_seeds).astype(np.uint32) | 1
        ]
        return np.ascontiguousarray(
            mix64(np.array(minhashes, np.uint64)).astype(np.uint8).T
        ).view(np.int64)


def _search_tries(
    rows: pa.RecordBatch,
    trie_offsets: np.ndarray,
    min_depth: int,
    min_matching_bytes: int,
) -> pa.RecordBatch:
    """Return spanning edges for the components formed by pairs in each trie with enough matching signature bytes."""
    labels = rows["label"].to_numpy()
    trie_idx = offsets_to_parent_indices(trie_offsets)
    signatures = (
        rows["labels"].flatten().to_numpy().view(np.uint8).reshape(len(rows), -1)
    )
    nodes, node_idx = np.unique(rows["node"].to_numpy(), return_inverse=True)
    roots, child_branch_idx = np.arange(len(nodes)), np.arange(len(rows))
    for depth in range(TREE_DEPTH, min_depth - 1, -1):
        offsets = find_run_offsets(trie_idx, labels >> 8 * (TREE_DEPTH - depth))
        branch_idx = offsets_to_parent_indices(offsets)
        active_rows = np.arange(len(rows))
        for distance in count(1):
            active_rows = active_rows[
                active_rows + distance < offsets[branch_idx[active_rows] + 1]
            ]
            if distance.bit_count() == 1:
                min_root, max_root = (
                    ufunc.reduceat(roots[node_idx], offsets[:-1])
                    for ufunc in (np.minimum, np.maximum)
                )
                active_rows = active_rows[
                    (min_root != max_root)[branch_idx[active_rows]]
                ]
            if not len(active_rows):
                break
            left, right = active_rows, active_rows + distance
            left = left[
                (child_branch_idx[left] != child_branch_idx[right])
                & (roots[node_idx[left]] != roots[node_idx[right]])
            ]
            left = left[
                (signatures[left] == signatures[left + distance]).sum(axis=1)
                >= min_matching_bytes
            ]
            roots = union_pairs(roots, node_idx[left], node_idx[left + distance])
        child_branch_idx = branch_idx
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
    )


def find_candidate_edges(labelled_nodes: DataFrame, forest: LshForest) -> DataFrame:
    """Return edges (node, other) connecting all candidates in a materialized DataFrame of ``node`` and ``labels``.

    Candidates share a prefix in at least one tree and, unless that branch is oversized, have enough matching bytes in
    their full signatures. Only branches with at least two texts are built, and each yields fewer edges than it has texts.
    """
    depths = forest.shortest_prefixes()
    min_matching_bytes = forest.least_agreement()
    prefix = F.call_function(
        "shiftright", F.col("label"), 8 * (TREE_DEPTH - F.lit(depths)[F.col("tree")])
    )
    leaves = labelled_nodes.select(
        "node", F.posexplode("labels").alias("tree", "label")
    )
    leaves = leaves.select("node", "tree", F.xxhash64("tree", prefix).alias("branch"))
    branch_sizes = leaves.groupBy("branch").agg(
        F.count("*").alias("n_rows"), F.min("node").alias("other")
    )
    branches = stored(branch_sizes.filter(F.col("n_rows") > 1), "branches")
    members = stored(
        skew_join_groups(leaves, branches, "branch", F.col("node"), "inner"), "leaves"
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, trie_offsets in align_batches_to_groups(batches, ["branch"]):
            yield _search_tries(rows, trie_offsets, min(depths), min_matching_bytes)

    is_oversized = F.col("n_rows") > MAX_SEARCHED_BRANCH
    return (
        members.filter(~is_oversized)
        .join(labelled_nodes.select("node", "labels"), "node")
        .select(
            "branch", "node", "labels", F.col("labels")[F.col("tree")].alias("label")
        )
        .repartition("branch")
        .sortWithinPartitions("branch", "label")
        .mapInArrow(search_batches, "node long, other long")
        .union(members.filter(is_oversized).select("node", "other"))
    )
