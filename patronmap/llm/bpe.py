"""Byte-pair encoding (BPE) and decoding using the merges from a ``tokenizers`` file.

Each word starts as one token per byte. Its tokens and the merge ranks of adjacent pairs are stored in contiguous
arrays. Each step merges the lowest-ranked pair and recomputes the two neighbouring ranks. A task encodes each distinct
word once, and each step is vectorised over all words with the same token count, as rows of one matrix.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from patronmap.errors import SettingsError
from patronmap.llm.batches import (
    WordBatch,
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    split_batches,
)
from patronmap.llm.tables import limit_batch_bytes, text_or_empty

ID_TYPE = np.dtype("<u4")
NO_MERGE = np.iinfo(np.int32).max
SHORT_WORD_BYTES = 128
MAX_CACHED_WORDS = 200_000
# Below the first combining mark (U+0300), NFC is a no-op and all Unicode versions agree on letters and their case.
NON_LATIN_PATTERN = re.compile("[^\x00-\u02ff]")
SUPPORTED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def read_tokenizer(path: str) -> str:
    """Read and validate a tokenizer file, and return its JSON.

    Only byte-level BPE tokenizers that lowercase, drop whitespace and use an end-of-word suffix are supported.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    match json.loads(tokenizer_json):
        case {
            "normalizer": {"normalizers": steps},
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "type": "Split",
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
            "model": {
                "type": "BPE",
                "end_of_word_suffix": str(),
                "continuing_subword_prefix": None | "",
            },
            "decoder": None,
        } if steps == SUPPORTED_NORMALIZERS and " " not in "".join(
            regex.findall(pattern, " a 1 . ")
        ):
            return tokenizer_json
    raise SettingsError(
        f"{path} is not a lower-casing byte-level BPE with word ends and without a decoder."
    )


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: visible Latin-1 to itself, the rest to code points from U+0100."""
    placeholders = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in map(chr, range(256))
    ]


class MergeTable:
    """Ranked BPE merge rules, each mapping a pair of token ids to a merged token id."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        pairs = np.append(left.astype(np.int64) << 32 | right, np.iinfo(np.int64).max)
        self._ranks = np.argsort(pairs).astype(np.int32)
        self._pairs = pairs[self._ranks]
        self._merged = merged
        self._rank_of = {pair: rank for rank, pair in enumerate(pairs.tolist())}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], NO_MERGE)

    def apply(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply merges within each word, lowest rank first and leftmost on ties. Unused positions are set to -1."""
        result = np.full(len(ids), -1, np.int32)
        lengths = np.diff(offsets)
        for word_idx in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            result[offsets[word_idx] : offsets[word_idx + 1]] = self._apply_to_long(
                ids[offsets[word_idx] : offsets[word_idx + 1]]
            )

        max_width = lengths[lengths <= SHORT_WORD_BYTES].max(initial=0)
        starts = np.zeros(0, int)
        tokens = np.zeros((0, max_width), np.int32)
        ranks = np.zeros((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_starts = offsets[:-1][lengths == width]
            new_tokens = ids[new_starts[:, None] + columns]
            new_ranks = np.full_like(new_tokens, NO_MERGE)
            new_ranks[:, :-1] = self._rank(new_tokens[:, :-1], new_tokens[:, 1:])
            starts = np.concatenate([starts, new_starts])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate([ranks, new_ranks])

            pos = ranks.argmin(axis=1)
            done = ranks[np.arange(len(pos)), pos] == NO_MERGE
            result[starts[done, None] + columns] = tokens[done]
            starts, (tokens, ranks) = starts[~done], self._merge_at(
                tokens[~done], ranks[~done], pos[~done]
            )
        return result

    def _merge_at(
        self, tokens: np.ndarray, ranks: np.ndarray, pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the tokens at ``pos`` and ``pos + 1`` in each row, and recompute the ranks on both sides."""
        rows = np.arange(len(pos))
        width = tokens.shape[1] - 1
        tokens[rows, pos] = self._merged[ranks[rows, pos]]
        ranks[rows, pos] = NO_MERGE
        keep_mask = np.arange(width + 1) != pos[:, None] + 1
        tokens = tokens[keep_mask].reshape(len(pos), width)
        ranks = ranks[keep_mask].reshape(len(pos), width)
        for left in (pos - 1, pos):
            in_bounds = (left >= 0) & (left < width - 1)
            row, column = rows[in_bounds], left[in_bounds]
            ranks[row, column] = self._rank(
                tokens[row, column], tokens[row, column + 1]
            )
        return tokens, ranks

    def _apply_to_long(self, ids: np.ndarray) -> list[int]:
        """Apply merges to one long word using a min-heap, since rescanning the ranks would take quadratic time."""
        tokens, size = ids.tolist(), len(ids)
        ranks = [*self._rank(ids[:-1], ids[1:]).tolist(), NO_MERGE]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != NO_MERGE)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != ranks[pos]:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right], ranks[pos], ranks[right] = (
                int(self._merged[rank]),
                -1,
                NO_MERGE,
                NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    ranks[left] = self._rank_of.get(
                        tokens[left] << 32 | tokens[next_pos[left]], NO_MERGE
                    )
                    if ranks[left] != NO_MERGE:
                        heapq.heappush(heap, (ranks[left], left))
        return tokens


class BpeCodec:
    """Per-task BPE encoder and decoder, built from the JSON returned by ``read_tokenizer``."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        vocabulary = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"]
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merge_ids = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        self._merges = MergeTable(*np.array(merge_ids, np.int32).reshape(-1, 3).T)
        self._inner_ids, self._final_ids = (
            np.array(
                [vocabulary[char + ending] for char in _build_byte_alphabet()], np.int32
            )
            for ending in ("", suffix)
        )
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_token = {
            token_id: token
            for token, token_id in (vocabulary | self._special_ids).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)],
            pa.string(),
        )
        self._suffix = suffix

        pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._latin_splitter = regex.compile(pattern)
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._known = self._known_ids = pa.array([], pa.binary())

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize a text into special tokens and normalised words."""
        if text in self._special_ids:
            return [text]
        if self._special.search(text):
            return [
                word
                for segment in self._special.split(text)
                for word in self._split(segment)
            ]
        if NON_LATIN_PATTERN.search(text):
            return [
                word
                for word, _ in self._splitter.pre_tokenize_str(
                    self._normalizer.normalize_str(text)
                )
            ]
        return self._latin_splitter.findall(text.lower())

    def _encode_runs(self, runs: list[bytes]) -> pa.Array:
        """Encode each run of non-whitespace text as packed token ids."""
        words_per_run = [self._split(run.decode(errors="replace")) for run in runs]
        words = pa.array(words_per_run, pa.list_(pa.string()))
        word_dict = words.values.dictionary_encode()
        data, offsets = get_bytes_and_offsets(word_dict.dictionary)
        ids = self._inner_ids[data]
        ids[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        ids = self._merges.apply(ids, offsets)
        for token, token_id in self._special_ids.items():
            if (word_idx := word_dict.dictionary.index(token).as_py()) >= 0:
                (
                    ids[offsets[word_idx]],
                    ids[offsets[word_idx] + 1 : offsets[word_idx + 1]],
                ) = (token_id, -1)
        encoded = to_binary_array(
            ids[ids >= 0].astype(ID_TYPE), lengths_to_offsets(ids >= 0)[offsets]
        )
        return _concat_by_group(
            encoded.take(word_dict.indices), words.offsets.to_numpy()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids. Runs cached from earlier batches keep their dictionary index."""
        runs = WordBatch.of(texts)
        cached_runs = self._known[:MAX_CACHED_WORDS]
        run_dict = pa.concat_arrays([cached_runs, runs.as_column()]).dictionary_encode()
        new_ids = self._encode_runs(run_dict.dictionary[len(cached_runs) :].to_pylist())
        self._known, self._known_ids = run_dict.dictionary, pa.concat_arrays(
            [self._known_ids[: len(cached_runs)], new_ids]
        )
        return _concat_by_group(
            self._known_ids.take(run_dict.indices[len(cached_runs) :]), runs.bounds
        )

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Raw bytes for each token id, with a trailing space after end-of-word and special tokens."""
        char_to_byte = {char: byte for byte, char in enumerate(_build_byte_alphabet())}

        def token_to_bytes(token: str) -> bytes:
            if token in self._special_ids:
                return f"{token} ".encode()
            stem = token.removesuffix(self._suffix)
            return bytes(map(char_to_byte.get, stem)) + (b"" if stem == token else b" ")

        return pa.array(
            [token and token_to_bytes(token) for token in self._tokens.to_pylist()],
            pa.binary(),
        )

    def decode(self, id_lists: pa.ListArray, as_bytes: bool = False) -> pa.Array:
        """Decode each list of ids to space-separated tokens, or to raw bytes if ``as_bytes`` is set."""
        lookup, separator = (
            (self._token_bytes, b"") if as_bytes else (self._tokens, " ")
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = lookup.take(
            np.where(ids < 0, len(lookup) - 1, ids.clip(max=len(lookup) - 1))
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), tokens), separator
        )


def _concat_by_group(values: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    data, offsets = get_bytes_and_offsets(values)
    return to_binary_array(data, offsets[group_offsets])


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    data, offsets = get_bytes_and_offsets(packed)
    return pa.ListArray.from_arrays(
        (offsets // ID_TYPE.itemsize).astype(np.int32), data.view("<i4")
    )


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str,
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row into doc_id, n_tokens and token_ids, matching ``tokenizers`` without adding special tokens.

    token_ids is an array or, if ``packed``, a little-endian uint32 buffer that trainers can memory-map.
    ``with_decoded`` adds the ``decoded`` column of ``decode_documents`` in the same pass. A special token that appears
    literally in a text is encoded as its id. Texts and words are never truncated; null or blank text has no tokens.
    Duplicate rows and rows with null ids are preserved. The tokenizer file only needs to exist on the driver.
    """
    limit_batch_bytes(documents.sparkSession)
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in split_batches(batches, "text"):
            codec = codec or BpeCodec(tokenizer_broadcast.value)
            packed_ids = codec.encode(batch["text"])
            id_lists = _unpack_token_ids(packed_ids)
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": id_lists.value_lengths().cast(pa.int64()),
                "token_ids": packed_ids if packed else id_lists,
            }
            yield pa.record_batch(
                columns | ({"decoded": codec.decode(id_lists)} if with_decoded else {})
            )

    schema = (
        f"doc_id long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    )
    texts = documents.select(
        documents["doc_id"].cast("long"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        encode, f"{schema}, decoded string" if with_decoded else schema
    )


def decode_documents(
    encoded: DataFrame, tokenizer_path: str, readable: bool = False
) -> DataFrame:
    """Decode packed or array token_ids into doc_id and ``decoded``, matching ``tokenizers`` with special tokens kept.

    By default, ``decoded`` is the vocabulary tokens joined by spaces. ``readable`` reconstructs the words instead:
    lowercased, separated by single spaces, and with U+FFFD for incomplete UTF-8 sequences. Null and unknown ids are
    skipped, and a null list decodes to an empty string.
    """
    limit_batch_bytes(encoded.sparkSession)
    tokenizer_broadcast = encoded.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )
    is_packed = dict(encoded.dtypes)["token_ids"] == "binary"

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BpeCodec(tokenizer_broadcast.value)
        for batch in batches:
            id_lists = (
                _unpack_token_ids(batch["token_ids"])
                if is_packed
                else batch["token_ids"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": codec.decode(id_lists, as_bytes=readable),
                }
            )

    token_ids = encoded.select(encoded["doc_id"].cast("long"), "token_ids")
    decoded = token_ids.mapInArrow(
        decode, f"doc_id long, decoded {'binary' if readable else 'string'}"
    )
    return (
        decoded.withColumn(
            "decoded", F.rtrim(F.make_valid_utf8(text_or_empty("decoded")))
        )
        if readable
        else decoded
    )
