"""Document scoring with a GRU language model trained on the corpus itself.

Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended. Spark counts all
tokens to build a unigram baseline with additive smoothing: 0.5 is added to each count and to one unknown token.

The network predicts symbols. The most frequent words each have their own symbol. Every other word maps to the symbol
for its suffix, within which its probability is proportional to its count. The vocabulary is therefore unbounded. Only a
bounded head of frequent words is broadcast; the long tail, which has no hot keys, is looked up with a join.

Training runs for one epoch, split into a few phases. In each phase, tasks start from the same weights and run
truncated backpropagation on their own documents, and Spark averages the results (McDonald, Hall and Mann 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronmap.errors import SettingsError
from patronmap.llm.batches import (
    WordBatch,
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    split_batches,
    to_list_array,
)
from patronmap.llm.gru import END, GruNetwork, NetworkShape
from patronmap.llm.tables import limit_batch_bytes, stored, text_or_empty

SMOOTHING_COUNT = 0.5
SUFFIX_BYTES = 3
UNKNOWN_SYMBOL = 1
SYMBOL_TYPE = np.dtype("<u2")
BATCH_BYTES = 8 * 2**20
TOKENS_PER_TRAINER = 1_000_000
LEAST_UPDATES, MAX_LANES = 64, 256
FIXED_POINT_SCALE = 2**40


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters.

    The network has ``classes`` squared symbols, half of them words, and a hidden state of size ``hidden``.
    Backpropagation is truncated to ``window`` tokens. ``learning_rate`` decays linearly over the ``phases``.
    Each phase runs one task per million tokens, up to ``max_trainers``. On larger corpora each task streams a larger
    shard, so all tokens are still used for training while the number of weights to average stays bounded.
    ``max_broadcast_words`` only controls whether a word's count is broadcast or joined, and does not affect results.
    """

    hidden: int = 24
    classes: int = 32
    window: int = 32
    phases: int = 4
    learning_rate: float = 0.01
    seed: int = 1
    max_broadcast_words: int = 250_000
    max_trainers: int = 16_384

    def __post_init__(self) -> None:
        if (
            not 2 <= self.classes <= 256
            or min(self.hidden, self.window, self.phases) < 1
        ):
            raise SettingsError(
                "A model has 2 to 256 classes, and its state, window and phases are at least 1."
            )
        if self.max_trainers < 1:
            raise SettingsError("Training needs at least one task.")

    @property
    def shape(self) -> NetworkShape:
        """The shape of the network."""
        return NetworkShape(self.hidden, self.classes)


def _tokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return the tokens (end-of-text is empty), per-text offsets and each distinct token's integer-encoded suffix."""
    words = WordBatch.of(pc.ascii_lower(texts))
    lengths = np.insert(words.ends - words.starts, words.bounds[1:], 0)
    tokens = to_binary_array(
        words.data[words.in_word], lengths_to_offsets(lengths)
    ).dictionary_encode()
    data, offsets = get_bytes_and_offsets(tokens.dictionary)
    suffixes = np.zeros(len(offsets) - 1, np.int32)
    for pos_from_end in range(1, SUFFIX_BYTES + 1):
        is_long_enough = np.diff(offsets) >= pos_from_end
        suffixes[is_long_enough] = (
            suffixes[is_long_enough] << 8
            | data[offsets[1:][is_long_enough] - pos_from_end]
        )
    return tokens, words.bounds + np.arange(len(words.bounds)), suffixes


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return each distinct token with its suffix and its counts in the training set and in the full corpus."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", BATCH_BYTES):
            tokens, offsets, suffixes = _tokens(batch["text"])
            token_ids = tokens.indices.to_numpy()
            is_train = np.repeat(
                ~batch["held_out"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            counts = {
                "n_train": np.bincount(token_ids[is_train], minlength=len(suffixes)),
                "n_all": np.bincount(token_ids),
            }
            yield pa.record_batch(
                {"token": tokens.dictionary, "ending": suffixes} | counts
            )

    return (
        texts.mapInArrow(
            count_batches, "token binary, ending int, n_train long, n_all long"
        )
        .groupBy("token", "ending")
        .agg(F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all"))
    )


@dataclass(frozen=True)
class Lexicon:
    """The broadcast part of the vocabulary: frequent token counts (``head``) and the word and suffix symbol tables.

    A token's baseline probability is (count + SMOOTHING_COUNT) / ``total``. ``shares`` holds their sum per symbol.
    """

    train_tokens: int
    total: float
    head: pa.Table
    words: pa.Table
    endings: pa.Table
    shares: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, settings: ModelSettings) -> Lexicon:
        """Build a lexicon, selecting the head from a histogram of token counts and the symbols by training frequency."""
        is_known = F.col("n_train") > 0
        bucket = F.floor(8 * F.log2("n_all")).alias("level")
        histogram = (
            counts.groupBy(bucket)
            .agg(F.count("*"), F.sum("n_train"), F.count_if(is_known))
            .collect()
        )
        buckets, distinct_counts, train_counts, known_counts = (
            np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 4).T
        )
        cutoff_bucket = buckets[
            np.cumsum(distinct_counts) > settings.max_broadcast_words
        ].max(initial=-1)
        head = (
            counts.filter(bucket > int(cutoff_bucket))
            .select("token", "n_train")
            .toArrow()
            .combine_chunks()
        )
        total = float(train_counts.sum() + SMOOTHING_COUNT * (known_counts.sum() + 1))

        n_symbols = settings.classes**2
        smoothed_counts = counts.filter(is_known).select(
            "token", "ending", (F.col("n_train") + SMOOTHING_COUNT).alias("mass")
        )
        words = (
            smoothed_counts.orderBy(F.length("token") > 0, F.desc("mass"), "token")
            .limit(n_symbols // 2)
            .toArrow()
        )
        suffixes = (
            smoothed_counts.join(
                F.broadcast(
                    counts.sparkSession.createDataFrame(words, smoothed_counts.schema)
                ),
                "token",
                "left_anti",
            )
            .groupBy("ending")
            .agg((F.sum("mass") + SMOOTHING_COUNT).alias("mass"))
            .orderBy(F.desc("mass"), "ending")
            .limit(n_symbols - n_symbols // 2 - 1)
            .toArrow()
        )
        mass = np.concatenate([words["mass"].to_numpy(), suffixes["mass"].to_numpy()])
        symbols = np.full(len(mass), END)
        symbol_counts = np.zeros(n_symbols)
        symbols[1 + np.argsort(-mass[1:], kind="stable")] = UNKNOWN_SYMBOL + np.arange(
            1, len(mass)
        )
        symbol_counts[END] = SMOOTHING_COUNT
        symbol_counts[symbols] = mass
        symbol_counts[UNKNOWN_SYMBOL] = (
            total - mass.sum() + SMOOTHING_COUNT * len(suffixes)
        )
        words = words.append_column(
            "symbol", pa.array(symbols[: len(words)])
        ).combine_chunks()
        suffixes = suffixes.append_column(
            "symbol", pa.array(symbols[len(words) :])
        ).combine_chunks()
        return cls(
            int(train_counts.sum()), total, head, words, suffixes, symbol_counts / total
        )

    def encode(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Return each text's symbols, their log10 unigram probability, head lookup statistics and tail tokens."""

        def lookup_values(
            keys: pa.Array, table: pa.Table, key_column: str, value_column: str
        ) -> pa.ChunkedArray:
            return table[value_column].take(pc.index_in(keys, table[key_column]))

        tokens, offsets, suffixes = _tokens(texts)
        token_ids = tokens.indices.to_numpy()
        word_symbols = lookup_values(tokens.dictionary, self.words, "token", "symbol")
        suffix_symbols = lookup_values(
            pa.array(suffixes), self.endings, "ending", "symbol"
        )
        symbols = (
            pc.coalesce(word_symbols, suffix_symbols)
            .fill_null(UNKNOWN_SYMBOL)
            .to_numpy()
            .astype(SYMBOL_TYPE)
        )
        counts = (
            lookup_values(tokens.dictionary, self.head, "token", "n_train")
            .fill_null(-1)
            .to_numpy()
        )
        tail_positions = np.flatnonzero((counts < 0)[token_ids])
        tail_text_idx = np.searchsorted(offsets, tail_positions, side="right") - 1

        def sum_per_text(token_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(token_values[token_ids], offsets[:-1])

        return {
            "symbols": to_binary_array(symbols[token_ids], offsets),
            "n_tokens": np.diff(offsets),
            "share_score": sum_per_text(np.log10(self.shares[symbols])),
            "head_known": sum_per_text((counts > 0).astype(np.int64)),
            "head_score": sum_per_text(
                np.log10((counts.clip(min=0) + SMOOTHING_COUNT) / self.total)
            ),
            "tail": to_list_array(
                tokens.dictionary.take(token_ids[tail_positions]),
                tail_text_idx,
                len(texts),
            ),
        }


def _encode_texts(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    broadcast_lexicon = texts.sparkSession.sparkContext.broadcast(vars(lexicon))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", BATCH_BYTES):
            passthrough_columns = {
                name: batch[name] for name in ("doc_id", "held_out", "phase")
            }
            yield pa.record_batch(
                passthrough_columns
                | Lexicon(**broadcast_lexicon.value).encode(batch["text"])
            )

    schema = (
        "doc_id long, held_out boolean, phase int, symbols binary, n_tokens long, share_score double, "
        "head_known long, head_score double, tail array<binary>"
    )
    return texts.mapInArrow(encode_batches, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _unpack_symbols(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(batch["symbols"])
    return data.view(SYMBOL_TYPE), offsets // SYMBOL_TYPE.itemsize


def _train_phase(
    encoded: DataFrame,
    weights: np.ndarray,
    learning_rate: float,
    settings: ModelSettings,
) -> np.ndarray:
    """Train each task on its partition and return the average of the resulting weights, weighted by token count.

    Documents are partitioned and sorted by hash, so every task sees a representative sample. Weight deltas are summed
    as fixed-point integers. The result is therefore independent of input partitioning and task completion order.
    """
    n_tokens = encoded.agg(F.sum("n_tokens")).first()[0]
    if not n_tokens:
        return weights
    broadcast_weights = encoded.sparkSession.sparkContext.broadcast(weights)
    n_streams = min(math.ceil(n_tokens / (settings.window * LEAST_UPDATES)), MAX_LANES)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = GruNetwork(settings.shape, broadcast_weights.value)
        tokens_seen = 0
        for batch in split_batches(batches, "symbols", BATCH_BYTES):
            symbols, _ = _unpack_symbols(batch)
            network.train(symbols, n_streams, settings.window, learning_rate)
            tokens_seen += len(symbols)
        delta = (network.flat - broadcast_weights.value).astype(float) * (
            tokens_seen / n_tokens * FIXED_POINT_SCALE
        )
        yield pa.record_batch(
            {"weight": np.arange(len(delta)), "change": np.rint(delta).astype(np.int64)}
        )

    hashed = encoded.select("symbols", F.xxhash64("doc_id", "symbols").alias("draw"))
    n_partitions = min(math.ceil(n_tokens / TOKENS_PER_TRAINER), settings.max_trainers)
    partitioned = hashed.repartition(n_partitions, "draw").sortWithinPartitions("draw")
    deltas = (
        partitioned.mapInArrow(train_partition, "weight long, change long")
        .groupBy("weight")
        .sum("change")
        .toArrow()
    )
    broadcast_weights.unpersist()
    return (
        weights + deltas.sort_by("weight").column(1).to_numpy() / FIXED_POINT_SCALE
    ).astype(weights.dtype)


def _train(encoded: DataFrame, lexicon: Lexicon, settings: ModelSettings) -> np.ndarray:
    weights = settings.shape.initial(lexicon.shares, settings.seed)
    for phase in range(settings.phases):
        learning_rate = settings.learning_rate * (1 - phase / settings.phases)
        weights = _train_phase(
            encoded.filter(F.col("phase") == phase), weights, learning_rate, settings
        )
    return weights


def score_documents(
    documents: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score and perplexity for each input row.

    The unigram baseline and the network are trained on all rows where ``held_out`` is false or null. score is the
    log10 probability of the full, untruncated text under the network, and base_score is the same under the baseline.
    n_known counts the tokens seen in training. A null or blank text consists of just the end-of-text token. Duplicate
    rows are each trained on and scored, and ids may be null. With no training rows, base_score is 0 and the network
    keeps its initial weights. Scores do not depend on row order.
    """
    limit_batch_bytes(documents.sparkSession)
    is_held_out = F.coalesce(held_out, F.lit(False))
    phase = F.when(is_held_out, -1).otherwise(
        F.pmod(F.hash("doc_id", F.lit(settings.seed)), F.lit(settings.phases))
    )
    texts = documents.select(
        F.col("doc_id").cast("long"),
        is_held_out.alias("held_out"),
        phase.alias("phase"),
        text_or_empty().alias("text"),
    )
    counts = stored(_count_tokens(texts.select("held_out", "text")), "token-counts")
    lexicon = Lexicon.of(counts, settings)
    encoded = stored(_encode_texts(texts, lexicon), "symbols", "phase")
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(
        _train(encoded, lexicon, settings)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = GruNetwork(settings.shape, broadcast_weights.value)
        for batch in split_batches(batches, "symbols", BATCH_BYTES):
            scores = network.log_likelihoods(*_unpack_symbols(batch)) / math.log(10)
            yield batch.drop_columns("symbols").append_column(
                "network_score", pa.array(scores)
            )

    inputs = encoded.drop("tail", "phase")
    scored = inputs.mapInArrow(
        score_batches,
        inputs.drop("symbols").withColumn("network_score", F.lit(0.0)).schema,
    )
    log_ratio_to_unknown = F.log10(1 + F.col("n_train") / SMOOTHING_COUNT)
    tail_stats = (
        encoded.select("row", F.explode("tail").alias("token"))
        .join(counts.filter(F.col("n_train") > 0), "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("tail_known"),
            F.sum(log_ratio_to_unknown).alias("tail_score"),
        )
    )
    base_score = F.col("head_score") + F.coalesce("tail_score", F.lit(0.0))
    score = F.col("network_score") + base_score - F.col("share_score")
    return scored.join(tail_stats, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("head_known") + F.coalesce("tail_known", F.lit(0))).alias("n_known"),
        F.lit(lexicon.train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )
