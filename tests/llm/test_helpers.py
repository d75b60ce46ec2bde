"""Tests for spans, word hashes, salted joins, tiling and connected components."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronmap.llm.batches import WordBatch, split_batches, align_batches_to_groups
from patronmap.llm.graphs import TILE_KEYS, connected_components, partition_into_tiles
from patronmap.llm.spans import (
    SPANS_TYPE,
    total_span_length,
    merge_spans,
    replace_spans,
)
from patronmap.llm.tables import skew_join_groups, stored
from tests.llm.support import rows, split_words


@given(st.lists(st.none() | st.text("ab é😀\n\x00", max_size=40), max_size=6))
def test_word_batch_returns_words_offsets_and_distinct_hashes(texts):
    words = WordBatch.of(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_words(text)]
    assert [word.decode() for word in words.as_column().to_pylist()] == expected
    indices = np.arange(len(expected))
    assert [
        texts[t][start:end]
        for t, start, end in zip(*words.places(indices, indices + 1), strict=True)
    ] == expected
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


def test_split_batches_limits_size_and_preserves_rows():
    texts = ["x" * size for size in (0, 5000, 10, 10, 900, 900, 0)] + [None]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_batches([pa.record_batch({"text": texts})], "text", 1000)
    ]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[:-1])) <= 1000 for chunk in chunks)


def test_merges_and_replaces_spans_across_page_boundaries(spark):
    rng = random.Random(1)
    cases = [
        ("", []),
        ("abc", []),
        ("abc", [(0, 3)]),
        ("x" * 1024, [(511, 512), (512, 1024)]),
    ]
    for _ in range(40):
        text = "".join(rng.choices("ab\né😀", k=rng.randint(600, 3000)))
        starts = rng.sample(range(len(text) - 500), 4)
        cases.append((text, [(start, start + rng.randint(1, 500)) for start in starts]))
    df = spark.createDataFrame(cases, f"text string, spans {SPANS_TYPE}")
    text, spans = F.col("text"), F.col("spans")
    result_df = df.select(
        "*", replace_spans(text, spans, "#"), total_span_length(merge_spans(spans))
    )
    for text, spans, replaced, length in result_df.collect():
        covered = {pos for start, end in spans for pos in range(start, end)}
        assert length == len(covered)
        assert replaced == "".join(
            c if i not in covered else "#" * (i - 1 not in covered)
            for i, c in enumerate(text)
        )


def test_skew_join_salts_hot_key_when_broadcast_is_disabled(nothing_is_small):
    spark = nothing_is_small.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") < 6000, -1).otherwise(F.col("id") % 500)
    )
    groups_df = stored(
        skewed_df.filter("key != 7").groupBy("key").agg(F.count("*").alias("n_rows")),
        "test",
    )
    joined = rows(
        skew_join_groups(skewed_df, groups_df, "key", F.col("id")).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert Counter(row["n_rows"] for row in joined) == {6000: 6000, 6: 2994, None: 6}
    assert max(Counter(row["task"] for row in joined).values()) < 2500


def test_each_pair_within_a_group_appears_in_exactly_one_tile(spark):
    members_df = spark.range(60).select(
        F.col("id").alias("node"), (F.col("id") % 2).alias("group")
    )
    tiled = partition_into_tiles(members_df, 1 + 4 * F.col("group"), "node").toArrow()
    pair_counts = Counter()
    for batch, bounds in align_batches_to_groups(tiled.to_batches(7), TILE_KEYS):
        for start, end in pairwise(bounds):
            pairs = combinations(batch.slice(start, end - start).to_pylist(), 2)
            pair_counts.update(
                (left["node"], right["node"])
                for left, right in pairs
                if left["side"] == -right["side"]
            )
    assert pair_counts == Counter(
        pair for pair in combinations(range(60), 2) if sum(pair) % 2 == 0
    )


def test_connected_components_of_shuffled_path_star_and_self_loop(spark):
    path = random.Random(2).sample(range(100, 140), 40)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(500, 700)),
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    ).collect()
    expected = (
        dict.fromkeys(path, 100)
        | dict.fromkeys([999, *range(500, 700)], 500)
        | {1: 1, 2: 1}
    )
    assert sorted(map(tuple, actual)) == sorted(expected.items())
