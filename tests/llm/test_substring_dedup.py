"""Tests for content-defined chunking and the removal of injected duplicate passages."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from patronmap.llm import queries
from patronmap.llm.batches import WordBatch
from patronmap.llm.substring_dedup import (
    GEAR_TABLE,
    GEAR_SHIFT,
    find_chunk_boundaries,
    compute_gear_hashes,
    remove_repeated_substrings,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    rows_by_doc_id,
    make_documents,
    random_text,
    rows,
    read_sample_rows,
    split_words,
)


def assert_only_duplicates_removed(rows_by_id, texts_by_id):
    """Assert that each removed word is in a previously seen 20-gram and the output is the input minus the removed spans."""
    seen_hashes = set()
    for doc_id, text in sorted(texts_by_id.items()):
        text = text or ""
        spans = rows_by_id[doc_id]["removed_spans"]
        words = split_words(text)
        duplicate_positions = set()
        for start in range(len(words) - 19):
            ngram_hash = hash(tuple(words[start : start + 20]))
            duplicate_positions.update(
                range(start, start + 20) if ngram_hash in seen_hashes else ()
            )
            seen_hashes.add(ngram_hash)
        for span in reversed(spans):
            assert (
                set(
                    range(
                        len(split_words(text[: span["start"]])),
                        len(split_words(text[: span["end"]])),
                    )
                )
                <= duplicate_positions
            )
            text = text[: span["start"]] + text[span["end"] :]
        assert rows_by_id[doc_id]["text"] == text
        assert rows_by_id[doc_id]["n_removed_chars"] == len(
            texts_by_id[doc_id] or ""
        ) - len(text)


def test_gear_hashes_match_reference_rolling_hash():
    data = np.frombuffer(random_text(100, 1).encode(), np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << GEAR_SHIFT) + int(GEAR_TABLE[byte])) % 2**32
        expected.append(rolling_hash)
    assert compute_gear_hashes(data).tolist() == expected


def test_insertion_changes_only_nearby_chunk_boundaries():
    prefix = random_text(500, 1)
    suffix = random_text(500, 2)
    texts = f"{prefix} {suffix}", f"{prefix} three new words {suffix}"
    original, shifted = (
        find_chunk_boundaries(WordBatch.of(pa.array([text])), 12) for text in texts
    )
    assert set(np.diff(original)) == set(range(1, 13))
    assert original[original < 485].tolist() == shifted[shifted < 485].tolist()
    assert (original[original > 520] + 3).tolist() == shifted[shifted > 523].tolist()


def test_detects_every_duplicate_51_word_passage_and_preserves_clean_texts(
    nothing_is_small,
):
    rng = random.Random(1)
    passages = [
        random_text(51, seed) if seed % 2 else " ".join(rng.choices("abcdefgh", k=51))
        for seed in range(200)
    ]
    injected_passages = [
        *passages,
        *[random_text(15, 999)] * 50,
        *passages,
        *passages[:1] * 200,
    ]
    texts = [
        f"{random_text(rng.randint(0, 40), 1000 + i)} {passage} {random_text(30, 5000 + i)}"
        for i, passage in enumerate(injected_passages)
    ]
    actual = rows_by_doc_id(
        remove_repeated_substrings(make_documents(nothing_is_small, texts))
    )
    assert [actual[i]["has_repeats"] for i in range(650)] == [True] * 200 + [
        False
    ] * 50 + [True] * 400
    assert [actual[i]["n_removed_chars"] > 0 for i in range(650)] == [False] * 250 + [
        True
    ] * 400
    assert_only_duplicates_removed(actual, dict(enumerate(texts)))


def test_handles_exact_duplicates_intra_document_repeats_and_edge_cases(spark):
    long_text = random_text(100_000, 1)
    repeated_passage = random_text(100, 2)
    texts = [
        long_text,
        long_text,
        f"{repeated_passage} 😀 {repeated_passage}",
        "la " * 5000,
        *EDGE_CASE_TEXTS,
    ]
    result = rows(
        remove_repeated_substrings(
            make_documents(
                spark, [*texts, long_text, long_text], [*range(len(texts)), 0, None]
            )
        )
    )
    assert len(result) == len(texts) + 2
    actual = {row["doc_id"]: row for row in result}
    assert_only_duplicates_removed(actual, dict(enumerate(texts)))
    assert (actual[0]["text"], actual[1]["text"], actual[None]["text"]) == (
        long_text,
        "",
        "",
    )
    assert (
        actual[2]["text"].startswith(repeated_passage)
        and len(split_words(actual[2]["text"])) < 125
    )
    assert len(split_words(actual[3]["text"])) == 20
    assert remove_repeated_substrings(make_documents(spark, [])).count() == 0


def test_query_removes_only_duplicates(spark, tiny_dir):
    actual = rows_by_doc_id(queries.deduplicated_passages(spark, tiny_dir))
    assert_only_duplicates_removed(
        actual, {row["doc_id"]: row["text"] for row in read_sample_rows(tiny_dir)}
    )
    assert any(row["n_removed_chars"] for row in actual.values())


def test_null_id_rows_do_not_share_spans_on_32_bit_hash_collision(spark):
    def make_variants(prefix, column_name):
        text = F.concat(F.lit(f"{prefix} "), F.md5(F.col("id").cast("string")))
        return spark.range(200_000).select(
            text.alias(column_name), F.hash(text).alias("short_hash")
        )

    passage = random_text(60, 71)
    collision = (
        make_variants(passage, "copied")
        .join(make_variants(random_text(60, 72), "clean"), "short_hash")
        .first()
    )
    actual = rows(
        remove_repeated_substrings(
            make_documents(
                spark, [passage, collision.copied, collision.clean], [1, None, None]
            )
        )
    )
    assert [row["text"] for row in actual if not row["has_repeats"]] == [
        collision.clean
    ]
