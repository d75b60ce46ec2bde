"""Tests for the Jaccard similarity join against a brute-force reference, and for LSH forest recall."""

import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from patronmap.errors import SettingsError
from patronmap.llm import jaccard_join as join
from patronmap.llm import lsh_forest, queries
from patronmap.llm.lsh_forest import TREE_DEPTH, LshForest
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    random_text,
    read_sample_rows,
    split_words,
)


def brute_force_jaccard_join(texts, ids):
    tokenized_texts = [split_words((text or "").lower()) for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized_texts
    ]
    adjacency = np.array(
        [
            [
                5 * (overlap := len(a & b)) >= 4 * (len(a) + len(b) - overlap)
                for b in shingle_sets
            ]
            for a in shingle_sets
        ]
    )
    reachable = adjacency
    while ((next_reachable := reachable @ reachable) != reachable).any():
        reachable = next_reachable
    class_ids = [
        min((ids[i] for i in np.flatnonzero(row) if ids[i] is not None), default=None)
        for row in reachable
    ]
    return Counter(
        zip(
            ids,
            class_ids,
            adjacency.sum(axis=1) - 1,
            reachable.sum(axis=1),
            strict=True,
        )
    )


def count_result_rows(result_df):
    return Counter(
        map(
            tuple,
            result_df.select("doc_id", "class_id", "n_links", "class_size").collect(),
        )
    )


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_clusters_chains_ties_and_edge_cases_match_brute_force_with_small_tiles(
    nothing_is_small, monkeypatch
):
    monkeypatch.setattr(join, "MAX_BLOCK_TEXTS", 16)
    monkeypatch.setattr(join, "LARGE_NEIGHBOURHOOD", 12)
    monkeypatch.setattr(lsh_forest, "MAX_SEARCHED_BRANCH", 12)
    chain_words = random_text(400, 1).split()
    threshold_words = random_text(104, 2).split()
    long_text = random_text(60_000, 3)
    texts = [
        *(
            apply_random_edits(random_text(150, 0), 1 + seed % 3, seed)
            for seed in range(90)
        ),
        *(" ".join(chain_words[start : start + 104]) for start in range(0, 100, 10)),
        *(
            " ".join(words)
            for words in (threshold_words, threshold_words[:84], threshold_words[21:])
        ),
        *[random_text(60, 4), random_text(60, 4).replace("a", "A").replace(" ", "\n ")]
        * 20,
        *(f"{random_text(60, 5)} {random_text(20, seed)}" for seed in range(100, 130)),
        *(
            f"{random_text(60, 6)} {random_text(size, size * seed)}"
            for size in (1, 7, 14)
            for seed in range(200, 210)
        ),
        random_text(60, 6),
        *(long_text, apply_random_edits(long_text, 500, 1), long_text[:9000]),
        *EDGE_CASE_TEXTS,
    ]
    ids = random.Random(0).sample(range(1000), len(texts))
    texts = [*texts, texts[0], texts[1], "alone", "same id"]
    ids = [*ids, ids[0], None, None, ids[2]]
    assert count_result_rows(
        join.jaccard_join(make_documents(nothing_is_small, texts, ids))
    ) == brute_force_jaccard_join(texts, ids)


def test_counts_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    tile_links_spy = Mock(wraps=join._tile_links)
    monkeypatch.setattr(join, "_tile_links", tile_links_spy)
    texts = [
        f"{random_text(50, 1)} request{i} {random_text(50, 2)}" for i in range(20_000)
    ]
    result_df = (
        join.jaccard_join(make_documents(spark, texts)).drop("doc_id").distinct()
    )
    assert list(map(tuple, result_df.collect())) == [(0, 19_999, 20_000, 1, 92 / 102)]
    assert sum(call.args[0].count() for call in tile_links_spy.call_args_list) == 1


def test_query_matches_brute_force(spark, tiny_dir):
    sample_rows = read_sample_rows(tiny_dir)
    expected = brute_force_jaccard_join(
        [row["text"] for row in sample_rows], [row["doc_id"] for row in sample_rows]
    )
    assert (
        count_result_rows(queries.near_duplicate_classes(spark, tiny_dir)) == expected
    )


@pytest.mark.parametrize("forest", [LshForest(), LshForest(target_recall=0.9, trees=6)])
def test_pairs_exactly_at_threshold_reach_target_recall(forest):
    tokenized_texts = [random_text(24, seed).split() for seed in range(4000)]
    long_labels, short_labels = (
        forest.labels(
            *join.hash_shingles(
                pa.array(" ".join(words[:size]) for words in tokenized_texts), 5
            )
        )
        for size in (24, 20)
    )
    shifts = 8 * (TREE_DEPTH - np.array(forest.shortest_prefixes()))
    prefix_matches = (long_labels >> shifts == short_labels >> shifts).any(axis=1)
    meets_min_agreement = (
        long_labels.view(np.uint8) == short_labels.view(np.uint8)
    ).sum(axis=1) >= forest.least_agreement()
    standard_error = np.sqrt(
        forest.target_recall * (1 - forest.target_recall) / len(tokenized_texts)
    )
    assert (
        prefix_matches & meets_min_agreement
    ).mean() >= forest.target_recall - 3 * standard_error
    assert (long_labels == short_labels).any(axis=1).mean() < prefix_matches.mean()


def test_rejects_unreachable_target_recall():
    with pytest.raises(SettingsError):
        LshForest(trees=2)


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    text = random_text(200, 1)
    df = make_documents(
        spark,
        [apply_random_edits(text, 1, 1), text, text, text, None, "", "other"],
        [5, 3, 3, None, 7, 8, None],
    )
    deduplicated_df = join.drop_near_duplicates(df)
    assert_columns_preserved(deduplicated_df, df)
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [(3, text), (7, None), (None, "other")]
    )
