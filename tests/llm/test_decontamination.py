"""Tests for benchmark decontamination against a brute-force n-gram search."""

import hashlib
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from patronmap.llm import queries
from patronmap.llm.batches import WordBatch
from patronmap.llm.decontamination import (
    ContaminationRule,
    NgramIndex,
    decontaminate,
    find_contamination,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    rows_by_doc_id,
    make_documents,
    lower_ascii,
    physical_plan,
    random_text,
    rows,
    read_sample_rows,
)

QUESTION = random_text(20, 1)
FIRST_13, FIRST_12 = (" ".join(QUESTION.split()[:size]) for size in (13, 12))
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, FIRST_13),
    (9, "Two words"),
    (3, "..."),
    (4, None),
    (None, "x"),
    (5, "a a"),
    (5, "a a"),
]
TEXTS = [
    f"{random_text(247, 2)} {FIRST_13}",
    f"{random_text(248, 2)} {FIRST_13}",
    f"😀 {FIRST_12}",
    f"{QUESTION.split()[12]} TWO--WORDS, and two",
    f"words {QUESTION.replace(' ', ', _').replace('a', 'A')}!",
    f"{random_text(150_000, 3)} {QUESTION}",
    *EDGE_CASE_TEXTS,
]


def brute_force_contamination(texts, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ):
        for start in range(max(len(words) - 12, 1)):
            ngram_index[words[start : start + 13]].add(
                "" if item_id is None else str(item_id)
            )
    ngram_sizes = set(map(len, ngram_index))
    for words in map(tokenize, texts):
        matches = [
            (i, n)
            for n in ngram_sizes
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        n_hit = len({i + offset for i, n in matches for offset in range(n)})
        item_ids = sorted(
            {item_id for i, n in matches for item_id in ngram_index[words[i : i + n]]}
        )
        yield len(words), n_hit, item_ids, n_hit > 0 and 20 * n_hit >= len(words)


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


@pytest.mark.parametrize(
    "rule", [ContaminationRule(), ContaminationRule(max_broadcast_bytes=80)]
)
def test_edge_cases_match_brute_force_with_full_or_sharded_benchmark(spark, rule):
    df = make_documents(
        spark, [*TEXTS, TEXTS[0], TEXTS[0]], [*range(len(TEXTS)), 0, None]
    )
    actual = rows(find_contamination(df, make_benchmark(spark), rule))
    expected = list(brute_force_contamination(TEXTS, BENCHMARK_ITEMS))
    assert len(actual) == len(TEXTS) + 2
    for row in actual:
        assert (
            row["n_words"],
            row["n_hit"],
            row["item_ids"],
            row["contaminated"],
        ) == expected[row["doc_id"] or 0]
    assert [contaminated for *_, contaminated in expected[:5]] == [
        True,
        False,
        False,
        True,
        True,
    ]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        WordBatch, "hashes", lambda words: np.ones(len(words.starts), np.uint64)
    )
    index = NgramIndex.of(pa.array(["1", "2"]), pa.array(["a b c d", "b a"]), window=3)
    hits = index.hits(pa.array(["c b a x", "d c b", "x b c d"])).to_pylist()
    assert [(hit["item_ids"], len(hit["spans"])) for hit in hits] == [
        (["2"], 1),
        ([], 0),
        (["1"], 1),
    ]


def test_benchmark_overlap_query_matches_brute_force_without_shuffle(spark, small_dir):
    result_df = queries.benchmark_overlap(spark, small_dir)
    sample_rows = read_sample_rows(small_dir)
    actual = rows_by_doc_id(result_df)
    items = [
        (row["item_id"], row["text"])
        for row in read_sample_rows(small_dir, "benchmark")
    ]
    expected = brute_force_contamination([row["text"] for row in sample_rows], items)
    for row, (n_words, n_hit, ids, contaminated) in zip(
        sample_rows, expected, strict=True
    ):
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        assert tuple(actual[row["doc_id"]].values())[1:] == (
            n_words,
            n_hit,
            len(ids),
            digest,
            contaminated,
        )
    assert "Exchange" not in physical_plan(result_df)


def test_removes_contaminated_documents_or_spans(spark):
    df = make_documents(
        spark, [f"é 😀 ({QUESTION}) two words.", TEXTS[1], None, "clean"]
    )
    filtered_df = decontaminate(df, make_benchmark(spark))
    assert_columns_preserved(filtered_df, df)
    assert rows_by_doc_id(filtered_df) == rows_by_doc_id(df.filter("doc_id > 0"))
    expected_df = make_documents(
        spark, ["é 😀 (\n) \n.", f"{random_text(248, 2)} \n", None, "clean"]
    )
    assert rows_by_doc_id(
        decontaminate(df, make_benchmark(spark), remove="spans")
    ) == rows_by_doc_id(expected_df)


def test_empty_benchmark_produces_no_hits(spark):
    assert [
        row["n_hit"]
        for row in rows(
            find_contamination(
                make_documents(spark, ["a a"]), make_benchmark(spark, [])
            )
        )
    ] == [0]


def test_memory_is_bounded_when_all_items_share_a_template():
    template = random_text(60, 81)
    ids = [str(i) for i in range(2000)]
    index = NgramIndex.of(
        pa.array(ids), pa.array([f"{template} {item_id}" for item_id in ids]), 13
    )
    tracemalloc.start()
    hits = index.hits(pa.array([template, "clean"] * 50))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert hits.field("item_ids").to_pylist() == [ids, []] * 50
    assert peak_bytes < 30 * 2**20
