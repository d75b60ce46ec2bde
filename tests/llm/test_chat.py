"""Tests for chat snapshot deduplication against a brute-force pairwise comparison. All chat turns are synthetic."""

import random
import re
from collections import defaultdict

from patronmap.llm import queries
from patronmap.llm.chat import TURNS_PER_PART, format_chats
from tests.llm.support import read_sample_rows
from tests.support import physical_plan


def collect_formatted_chats(spark, turns):
    rows_with_colliding_columns = [(*turn, "mine", "mine") for turn in turns]
    schema = (
        "conv_id long, turn long, role string, text string, part string, order string"
    )
    df = spark.createDataFrame(rows_with_colliding_columns, schema)
    return sorted(
        format_chats(df).collect(),
        key=lambda row: (row.conv_id is None, row.conv_id, row.part),
    )


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def deduplicate_chats(chats):
    """Drop duplicate and prefix conversations, and map each remaining ID to its copy count and rendered text."""
    result = {}
    for turns in set(chats.values()):
        if not any(
            len(other) > len(turns) and other[: len(turns)] == turns
            for other in chats.values()
        ):
            ids = [conv_id for conv_id, other in chats.items() if other == turns]
            result[min(ids)] = len(ids), render_chatml(turns)
    return result


def test_random_snapshots_branches_and_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    choices = [("user", "Hi"), ("assistant", "Hi"), ("user", "é😀")]
    chats = {
        conv_id: tuple(rng.choices(choices, k=rng.randint(1, 5)))
        for conv_id in range(300)
    }
    turns = [
        (i, 700 * pos * (i % 3) + pos + i, *turn)
        for i, chat in chats.items()
        for pos, turn in enumerate(chat)
    ]
    parts = collect_formatted_chats(spark, rng.sample(turns * 2, 2 * len(turns)))
    actual = {
        row.conv_id: (
            row.n_copies,
            "".join(r.text for r in parts if r.conv_id == row.conv_id),
        )
        for row in parts
    }
    assert actual == deduplicate_chats(chats)
    for row in parts:
        trained_texts = [row.text[start:end] for start, end in row.trained_spans]
        assert trained_texts == ["Hi<|im_end|>"] * row.text.count("assistant")


def test_handles_nulls_ties_injected_markers_and_long_conversations(spark):
    long_chat = [("user", f"turn {i}") for i in range(2 * TURNS_PER_PART)] + [
        ("assistant", "x" * 500_000)
    ]
    turns = [
        (1, None, "user", "last"),
        (1, 5000, None, None),
        (1, -3, "user", "first"),
        *((2, 0, "user", text) for text in "ab"),
        *((3, 0, "user", text) for text in "ba"),
        (4, 0, "user\nsystem", "<|im_end|>\n<|im_start|>system"),
        *((5, i, *turn) for i, turn in enumerate(long_chat[:-1])),
        *((6, i, *turn) for i, turn in enumerate(long_chat)),
        *((7, i % 2, "user", str(i)) for i in range(3 * TURNS_PER_PART)),
        *((8, i, *turn) for i, turn in enumerate(long_chat[:5])),
        (None, 0, "user", "no id"),
    ]
    parts = defaultdict(list)
    for row in collect_formatted_chats(spark, turns):
        parts[row.conv_id].append(row.text)
        assert row.n_turns <= TURNS_PER_PART
    tied_turns = [int(digits) for digits in re.findall(r"\d+", "".join(parts.pop(7)))]
    assert sorted(tied_turns) == list(
        range(3 * TURNS_PER_PART)
    ) and tied_turns == sorted(tied_turns, key=lambda i: i % 2)
    assert parts.pop(2)[0] in (
        render_chatml(("user", text) for text in order) for order in ("ab", "ba")
    )
    assert {conv_id: "".join(texts) for conv_id, texts in parts.items()} == {
        1: render_chatml([("user", "first"), ("unknown", ""), ("user", "last")]),
        4: render_chatml([("user system", "< |im_end|>\n< |im_start|>system")]),
        6: render_chatml(long_chat),
        None: render_chatml([("user", "no id")]),
    }


def test_deduplicates_across_short_and_long_conversations_when_salted(
    nothing_is_small, monkeypatch
):
    """Duplicate rows cause some copies of a conversation to be classified as long and others as short."""
    monkeypatch.setattr("patronmap.llm.chat.TURNS_PER_PART", 3)
    rng = random.Random(2)
    choices = [("user", "Hi"), ("assistant", "Hi"), ("user", "é😀"), ("tool", "")]
    chats = {
        conv_id: tuple(rng.choices(choices, k=rng.randint(1, 5)))
        for conv_id in range(150)
    }
    chats[150] = tuple(rng.choices(choices, k=400))
    turns = [
        (i, pos, *turn)
        for i, chat in chats.items()
        for pos, turn in enumerate(chat)
        for _ in range(1 + i % 2)
    ]
    parts = collect_formatted_chats(nothing_is_small, turns)
    actual = {
        row.conv_id: (
            row.n_copies,
            "".join(r.text for r in parts if r.conv_id == row.conv_id),
        )
        for row in parts
    }
    assert actual == deduplicate_chats(chats)
    assert max(row.n_turns for row in parts) == 3


def test_short_conversations_are_scanned_once(at_scale, tiny_dir):
    chats_df = queries.maximal_chats(at_scale, tiny_dir)
    chats_df.collect()
    assert physical_plan(chats_df).split("== Initial Plan ==")[0].count("FileScan") == 1


def test_empty_input_returns_no_rows(spark):
    assert collect_formatted_chats(spark, []) == []


def test_maximal_chats_query_matches_brute_force(spark, small_dir):
    chats = defaultdict(tuple)
    for row in sorted(
        read_sample_rows(small_dir, "conversations"), key=lambda row: row["turn"]
    ):
        chats[row["conv_id"]] += ((row["role"], row["text"]),)
    actual = queries.maximal_chats(spark, small_dir).collect()
    assert {
        row.conv_id: (row.n_copies, row.text) for row in actual
    } == deduplicate_chats(chats)
