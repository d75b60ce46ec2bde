"""Executor-side NumPy helpers for word splitting, hashing and grouping within Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_NON_WHITESPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
PADDING = b" " * 16
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], dtype=np.uint64)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``column``, plus one row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(
            np.int64
        ) + len(PADDING)
        for start, end in pairwise(
            find_run_offsets((np.cumsum(lengths) - lengths) // max_bytes)
        ):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch a partition sorted by numeric keys so that no group is split. Yield each batch with its group offsets."""
    pending = None
    for batch in filter(len, batches):
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        offsets = find_run_offsets(*(combined[key].to_numpy() for key in keys))
        pending = combined.slice(offsets[-2])
        if offsets[-2]:
            yield combined.slice(0, offsets[-2]), offsets[:-1]
    if pending is not None:
        yield pending, np.array([0, len(pending)])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the row count."""
    is_boundary = np.ones(len(keys[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of the values between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, n_rows: int
) -> pa.Array:
    """Group values into one list per row. ``row_indices`` must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class WordBatch:
    """A batch of texts split into words. ``data`` holds the UTF-8 bytes, with PADDING on both sides of each text.

    Word i is ``data[starts[i]:ends[i]]``. Text t starts at byte offset ``origins[t]`` and contains the words from
    ``bounds[t]`` up to, but excluding, ``bounds[t + 1]``.
    """

    data: np.ndarray
    in_word: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, is_word_byte: np.ndarray = IS_NON_WHITESPACE
    ) -> WordBatch:
        """Split texts into words, defined as runs of bytes for which the lookup table ``is_word_byte`` is true."""
        data, text_offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(
                PADDING, texts.cast(pa.binary()).fill_null(b""), PADDING, b""
            )
        )
        in_word = np.frombuffer(
            data.tobytes().translate(is_word_byte.tobytes()), dtype=bool
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        return cls(
            data,
            in_word,
            text_offsets[:-1] + len(PADDING),
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    def as_column(self) -> pa.Array:
        """Return the words as a binary array."""
        return to_binary_array(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        uint64_view = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            lengths.astype(np.uint64) * GOLDEN_RATIO
            ^ uint64_view[self.starts] & LOW_BYTE_MASKS[lengths.clip(max=8)]
        )
        pending = np.flatnonzero(lengths > 8)
        bytes_read = 8
        while len(pending):
            bytes_left = lengths[pending] - bytes_read
            chunks = (
                uint64_view[self.starts[pending] + bytes_read]
                & LOW_BYTE_MASKS[bytes_left.clip(max=8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[bytes_left > 8]
            bytes_read = bytes_read + 8
        return hashes

    def window_hashes(self, max_width: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each width up to ``max_width`` with the rolling hash of the window starting at each word.

        A window wider than ``remaining()`` extends past the end of its text, so its hash is invalid.
        """
        n_words = len(self.starts)
        word_hashes = np.concatenate([self.hashes(), np.zeros(max_width, np.uint64)])
        rolling_hashes = np.zeros(n_words, np.uint64)
        for width in range(1, max_width + 1):
            rolling_hashes = (
                rolling_hashes * GOLDEN_RATIO
                + word_hashes[width - 1 : width - 1 + n_words]
            )
            yield width, rolling_hashes

    def places(
        self, start_words: np.ndarray, end_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map half-open word ranges to their text index and their start and end in that text, in code points."""
        text_indices = np.searchsorted(self.bounds, start_words, side="right") - 1
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_start, start, end = (
            byte_offset - np.searchsorted(continuation_offsets, byte_offset)
            for byte_offset in (
                self.origins[text_indices],
                self.starts[start_words],
                self.ends[end_words - 1],
            )
        )
        return (
            text_indices,
            (start - text_start).astype(np.int32),
            (end - text_start).astype(np.int32),
        )
