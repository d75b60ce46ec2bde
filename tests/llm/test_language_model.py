"""Tests for the GRU language model against a reference implementation, numerical gradients and unigram counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronmap.llm import gru, language_model, queries
from patronmap.llm.batches import lengths_to_offsets
from patronmap.llm.language_model import ModelSettings, score_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    lower_ascii,
    random_text,
    rows,
    read_sample_rows,
    split_words,
)

SHAPE = gru.NetworkShape(hidden=4, classes=3)


def random_network():
    return gru.GruNetwork(
        SHAPE,
        np.random.default_rng(0).normal(0, 0.7, len(SHAPE.initial(np.ones(9), 1))),
    )


def reference_log_likelihood(weights, symbols):
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state = np.zeros(SHAPE.hidden)
    previous = gru.END
    total = 0
    for symbol in symbols:
        input_projection = (
            weights["embedding"][previous] @ weights["input"]
            + weights["gate_bias"][:, 0]
        )
        hidden_projection = state @ weights["recurrent"]
        reset, update = 1 / (1 + np.exp(-(input_projection + hidden_projection)[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_projection[2] + reset * hidden_projection[2]
        )
        (class_id, index_in_class), previous = divmod(symbol, SHAPE.classes), symbol
        total += log_softmax(
            weights["class_output"] @ state + weights["class_bias"][:, 0]
        )[class_id]
        total += log_softmax(
            weights["symbol_output"][class_id] @ state
            + weights["symbol_bias"][class_id, :, 0]
        )[index_in_class]
    return total


def assert_counts_are_exact(scored_rows, texts_by_id):
    """Check token counts and unigram baseline scores against ``texts_by_id``, which maps doc_id to text."""
    tokens_by_id = {
        doc_id: [*split_words(lower_ascii(text)), ""]
        for doc_id, text in texts_by_id.items()
    }
    counts = Counter(
        token
        for row in scored_rows
        if not row["held_out"]
        for token in tokens_by_id[row["doc_id"]]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for row in scored_rows:
        tokens = tokens_by_id[row["doc_id"]]
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row["train_tokens"] == smoothed_total - 0.5 * (len(counts) + 1)
        assert row["base_score"] == pytest.approx(
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
        )
        assert -math.inf < row["score"] < 0


def test_hidden_state_carries_across_windows(monkeypatch):
    monkeypatch.setattr(gru, "SCORING_WINDOW", 16)
    network = random_network()
    rng = np.random.default_rng(1)
    sequences = [
        [*rng.integers(1, 9, length), gru.END] for length in (5, 0, 300, 5, 41)
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences).astype(np.uint16),
        lengths_to_offsets(list(map(len, sequences))),
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network.weights, sequence) for sequence in sequences]
    )


def test_gradients_match_finite_differences():
    network = random_network()
    rng = np.random.default_rng(2)
    window = *rng.integers(0, 9, (2, 7, 3)), rng.normal(size=(3, SHAPE.hidden))
    loss, gradient, _ = network.backpropagate(*window)
    for index, derivative in enumerate(gradient):
        network.flat[index] += 1e-7
        assert (network.backpropagate(*window)[0] - loss) / 1e-7 == pytest.approx(
            derivative, abs=1e-4
        )
        network.flat[index] -= 1e-7


def test_query_has_exact_counts_and_beats_baseline_on_held_out_text_without_leakage(
    spark, tiny_dir
):
    scored_rows = rows(queries.language_model_scores(spark, tiny_dir))
    texts_by_id = {row["doc_id"]: row["text"] for row in read_sample_rows(tiny_dir)}
    assert {row["doc_id"]: row["held_out"] for row in scored_rows} == {
        i: zlib.crc32(b"%d" % i) % 5 == 1 for i in texts_by_id
    }
    assert_counts_are_exact(scored_rows, texts_by_id)
    assert (
        np.mean(
            [row["score"] > row["base_score"] for row in scored_rows if row["held_out"]]
        )
        > 0.85
    )

    train_scores = {
        row["doc_id"]: row["score"]
        for row in reversed(scored_rows)
        if not row["held_out"]
    }
    train_only_df = score_documents(
        make_documents(
            spark, [texts_by_id[doc_id] for doc_id in train_scores], list(train_scores)
        ),
        F.lit(False),
    )
    assert {
        row["doc_id"]: row["score"] for row in rows(train_only_df)
    } == pytest.approx(train_scores)


def test_learns_word_order_with_edge_case_rows_and_low_broadcast_limit(spark):
    cycle = random_text(12, 0).split()
    texts = [
        " ".join(cycle * 5),
        " ".join(cycle[::-1] * 5),
        random_text(30_000, 1),
        *[" ".join(cycle * 9)] * 60,
        *EDGE_CASE_TEXTS,
    ]
    df = make_documents(
        spark, [*texts, texts[3], "No id"], [*range(len(texts)), 3, None]
    )
    settings = ModelSettings(classes=6, phases=2, max_broadcast_words=3)
    scored_rows = rows(score_documents(df, F.col("doc_id") < 3, settings))
    assert len(scored_rows) == len(texts) + 2
    assert_counts_are_exact(scored_rows, dict(enumerate(texts)) | {None: "No id"})
    perplexity = {row["doc_id"]: row["perplexity"] for row in scored_rows}
    assert perplexity[0] < 2 and perplexity[1] > 20


def test_capping_trainer_count_still_trains_on_every_token(spark, monkeypatch):
    df = make_documents(spark, [random_text(100, seed % 5) for seed in range(40)])

    def compute_scores(tokens_per_trainer, max_trainers):
        monkeypatch.setattr(language_model, "TOKENS_PER_TRAINER", tokens_per_trainer)
        scored_df = score_documents(
            df,
            F.lit(False),
            ModelSettings(classes=6, phases=1, max_trainers=max_trainers),
        )
        return {row["doc_id"]: row["score"] for row in rows(scored_df)}

    assert compute_scores(tokens_per_trainer=1, max_trainers=2) == compute_scores(
        tokens_per_trainer=2020, max_trainers=1000
    )


def test_handles_empty_training_set_and_empty_input(spark):
    settings = ModelSettings(phases=1)
    scored_rows = rows(
        score_documents(make_documents(spark, ["a b", None]), F.lit(True), settings)
    )
    assert_counts_are_exact(scored_rows, {0: "a b", 1: None})
    assert (
        score_documents(make_documents(spark, []), F.lit(False), settings).count() == 0
    )
