"""Render logged chat turns as training text, dropping conversations that are prefixes of longer ones.

Chat services log the full history with every request, so a conversation of n exchanges appears as n growing
snapshots. Training on all of them would count the first exchange n times. A rolling hash is computed for every prefix
of turns; an anti-join drops each conversation whose full hash matches another's prefix, and the rest are rendered.

Input rows are (conv_id, turn, role, text). Turns are ordered by ``turn``, whose values may start anywhere and have
gaps; null turns sort last, and ties are broken by a digest of role and text. Duplicate rows count once. A null role
becomes ``unknown``, null text is treated as empty, and rows with a null conv_id form one conversation.

A conversation longer than TURNS_PER_PART turns is never collected in one task, and is returned in parts of that size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronmap.llm.spans import SPANS_TYPE
from patronmap.llm.tables import skew_join_groups, stored, text_or_empty

TURNS_PER_PART = 1024
MAX_TURN_NUMBER = 2**63 - 1
HASH_TYPE = "decimal(38,0)"
PART_KEYS = ["conversation", "part"]
TURN_KEYS = ["conversation", "order"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, the role, a newline, the text, ``closing`` and a newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defused(self, text: Column) -> Column:
        """Escape template markers in the text by inserting a space, so that it cannot inject a turn."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text


@dataclass(frozen=True)
class _ChatTables:
    """Sorted turns (``parts``), full-conversation hashes (``wholes``) and proper-prefix hashes (``continued``)."""

    parts: DataFrame
    wholes: DataFrame
    continued: DataFrame


def _normalize_turns(conversations: DataFrame) -> DataFrame:
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(MAX_TURN_NUMBER))
    role = F.coalesce(F.col("role").cast("string"), F.lit("unknown"))
    return conversations.select(
        F.struct(F.isnull("conv_id").alias("unnamed"), "conv_id").alias("conversation"),
        F.struct(
            turn_number.alias("turn"), role.alias("role"), text_or_empty().alias("text")
        ).alias("said"),
    )


def _with_sort_key(said: Column) -> Column:
    """Return a turn as (order, role, text), where ``order`` is a sort key of turn number and content digest."""
    role, text = said["role"], said["text"]
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))
    sort_key = F.struct(said["turn"].alias("turn"), digest.alias("digest"))
    return F.struct(sort_key.alias("order"), role.alias("role"), text.alias("text"))


def _step(order: Column, place: Column) -> Column:
    """Compute a 95-bit hash of a turn's content and position. A prefix hash is the sum of its turn hashes."""
    hash_inputs = place.cast("long"), order["digest"]
    return (
        F.xxhash64(*hash_inputs).cast("decimal(19,0)") * 2**31 + F.hash(*hash_inputs)
    ).cast(HASH_TYPE)


def _build_short_chats(turns: DataFrame) -> _ChatTables:
    """Build the tables for single-part conversations. All three reuse one shuffle, which contains only the turns."""
    sorted_turns = F.sort_array(F.transform(F.collect_set("said"), _with_sort_key))
    parts = (
        turns.groupBy("conversation")
        .agg(sorted_turns.alias("turns"))
        .withColumn("part", F.lit(0).cast("long"))
    )
    turn_hashes = F.transform("turns.order", _step)
    zero = F.lit(0).cast(HASH_TYPE)
    prefix_hashes = F.aggregate(
        turn_hashes,
        F.array(zero),
        lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
    )
    full_hash = F.aggregate(turn_hashes, zero, lambda acc, x: acc + x)
    return _ChatTables(
        parts,
        parts.select(
            "conversation", full_hash.alias("prefix"), F.col("part").alias("last_part")
        ),
        parts.select(
            F.explode(F.slice(prefix_hashes, 2, F.size("turns") - 1)).alias("prefix")
        ),
    )


def _with_prefix_sum(
    df: DataFrame, value: Column, output_col: str, partition_cols: list[str], order: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value``, grouped by the first of ``partition_cols``.

    Any further partition columns split each group into ordered buckets.
    """
    preceding_rows = (
        Window.partitionBy(partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sum = F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))
    if len(partition_cols) == 1:
        return df.withColumn(output_col, local_sum)
    bucket_totals = df.groupBy(partition_cols).agg(F.sum(value).alias("total"))
    bucket_offsets = _with_prefix_sum(
        bucket_totals,
        F.col("total"),
        output_col,
        partition_cols[:-1],
        partition_cols[-1],
    ).drop("total")
    return df.join(bucket_offsets, partition_cols).withColumn(
        output_col, F.col(output_col) + local_sum
    )


def _build_long_chats(turns: DataFrame) -> _ChatTables:
    """Build the tables for conversations of any length, using bucketed prefix sums.

    Turns are bucketed by turn number range and then, since any number of turns may tie, by exact turn number and
    digest prefix.
    """
    turns = turns.withColumn("said", _with_sort_key(F.col("said"))).select(
        "conversation", "said.*"
    )
    bucket_cols = {
        "block": F.shiftright("order.turn", 10),
        "cell": F.struct("order.turn", F.substring(F.hex("order.digest"), 1, 3)),
    }
    partition_cols = ["conversation", *bucket_cols]
    distinct_turns = stored(turns.select(TURN_KEYS).distinct(), "turns")
    with_position = _with_prefix_sum(
        distinct_turns.withColumns(bucket_cols),
        F.lit(1),
        "place",
        partition_cols,
        "order",
    )
    with_turn_hash = with_position.withColumn(
        "step", _step(F.col("order"), F.col("place"))
    )
    with_prefix_hash = _with_prefix_sum(
        with_turn_hash, F.col("step"), "prefix", partition_cols, "order"
    )
    part = F.floor(F.col("place") / TURNS_PER_PART).alias("part")
    hashes = stored(
        with_prefix_hash.select(*TURN_KEYS, part, "step", "prefix"), "prefixes"
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("order", "role", "text")))
    return _ChatTables(
        turns.dropDuplicates(TURN_KEYS)
        .join(hashes.select(*TURN_KEYS, "part"), TURN_KEYS)
        .groupBy(PART_KEYS)
        .agg(sorted_turns.alias("turns")),
        hashes.groupBy("conversation").agg(
            F.sum("step").alias("prefix"), F.max("part").alias("last_part")
        ),
        hashes.filter(F.col("prefix") != 0).select("prefix"),
    )


def _split_chats_by_length(turns: DataFrame) -> list[_ChatTables]:
    """Build separate tables for conversations of at most TURNS_PER_PART rows and for longer ones, if any.

    Counting the rows reads only the conversation ids.
    """
    counts = turns.groupBy("conversation").agg(F.count("*").alias("n_rows"))
    long_chats = stored(counts.filter(F.col("n_rows") > TURNS_PER_PART), "long-chats")
    if long_chats.isEmpty():
        return [_build_short_chats(turns)]
    joined = skew_join_groups(turns, long_chats, "conversation", F.col("said"))
    is_long = F.isnotnull("n_rows")
    return [
        _build_short_chats(joined.filter(~is_long)),
        _build_long_chats(joined.filter(is_long)),
    ]


def _select_maximal_parts(chat_tables: list[_ChatTables]) -> DataFrame:
    """Return the parts of conversations that are not a prefix of a longer one. Duplicates keep the lowest id."""
    full_hashes = reduce(
        DataFrame.unionByName, (tables.wholes for tables in chat_tables)
    )
    prefix_hashes = reduce(
        DataFrame.unionByName, (tables.continued for tables in chat_tables)
    )
    deduplicated = full_hashes.groupBy("prefix").agg(
        F.min(F.struct("conversation", "last_part")).alias("first"),
        F.count("*").alias("n_copies"),
    )
    maximal = deduplicated.join(prefix_hashes.distinct(), "prefix", "left_anti").select(
        "first.conversation",
        F.explode(F.sequence(F.lit(0), "first.last_part")).alias("part"),
        "n_copies",
    )
    return reduce(
        DataFrame.unionByName,
        (tables.parts.join(maximal, PART_KEYS) for tables in chat_tables),
    )


def _render_turns(turns: Column, template: ChatTemplate) -> tuple[Column, Column]:
    """Render sorted turns as text, with the spans of the trained role's messages including their closing markers."""

    def render_header(turn: Column) -> Column:
        role = F.regexp_replace(template.defused(turn["role"]), r"\s+", " ")
        return F.concat(F.lit(template.opening), role, F.lit("\n"))

    def render_body(turn: Column) -> Column:
        return F.concat(template.defused(turn["text"]), F.lit(template.closing))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(render_header(turn))
        end = start + F.length(render_body(turn))
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("length"), F.array().cast(SPANS_TYPE).alias("spans")
    )
    text = F.array_join(
        F.transform(
            turns,
            lambda turn: F.concat(render_header(turn), render_body(turn), F.lit("\n")),
        ),
        "",
    )
    return text, F.aggregate(turns, initial, accumulate_spans)["spans"]


def format_chats(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Deduplicate and render conversations as conv_id, part, n_turns, n_copies, text and trained_spans.

    A conversation is dropped if its sequence of roles and texts is a prefix of a longer one. Exact duplicates keep the
    lowest id and are counted in n_copies. Branches that share a prefix are all kept. Parts are numbered from 0, and
    concatenating their texts gives the full conversation. trained_spans are the code point ranges of ``text`` on which
    to compute the loss. Texts are never truncated, and those of single-part conversations are shuffled only once.
    """
    text, spans = _render_turns(F.col("turns"), template)
    return _select_maximal_parts(
        _split_chats_by_length(_normalize_turns(conversations))
    ).select(
        "conversation.conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        "n_copies",
        text.alias("text"),
        spans.alias("trained_spans"),
    )
