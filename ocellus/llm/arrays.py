"""Vectorised byte and word tokenisation and hashing for batches of texts within a task.

The texts of a batch are concatenated into one array. ``bounds`` and ``offsets`` both refer to the
start offset of each text, followed by the end offset of the last one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_BYTES = np.arange(256, dtype=np.uint8)
NOT_WHITESPACE = ~np.isin(_BYTES, list(b" \t\n\x0b\x0c\r"))

_LOWER_CASE = np.frombuffer(_BYTES.tobytes().lower(), np.uint8)
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD = 32
# SplitMix64 generator constants.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

# Intermediate arrays are several times the size of the text and are fastest when they fit in the CPU cache.
SLICE_BYTES = 2**19


class ByteTokens:
    """A batch of texts tokenised into UTF-8 bytes."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.byte_bounds = byte_view(texts)
        self.bounds = self.byte_bounds

    def symbols(self) -> np.ndarray:
        return self.data

    def byte_range(
        self, first: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return first, end


class WordTokens:
    """A batch of texts tokenised into words: maximal runs of the bytes selected by ``word_byte_mask``."""

    def __init__(
        self,
        texts: pa.Array,
        word_byte_mask: np.ndarray = NOT_WHITESPACE,
        lower: bool = False,
    ) -> None:
        data, self.byte_bounds = byte_view(texts)
        self.data = _LOWER_CASE[data] if lower else data
        self.in_word = word_byte_mask[self.data]
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self.in_word[1:] & self.in_word[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def symbols(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte chunks."""
        windows = read_64bit_windows(self.data, "<u8")
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * np.uint64(_GOLDEN)
        pending = np.arange(len(lengths))
        for offset in range(0, _LONG_WORD, 8):
            chunk = (
                windows[self.starts[pending] + offset]
                & _LOW_BYTES[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = mix_bits(hashes[pending] ^ chunk)
            pending = pending[lengths[pending] > offset + 8]
        hashes[pending] = [
            xxh3_64_intdigest(self.data[self.starts[i] : self.ends[i]]) for i in pending
        ]
        return hashes

    def byte_range(
        self, first: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word spans to byte ranges, including trailing whitespace within the same text."""
        text_end = self.byte_bounds[np.searchsorted(self.bounds, first, "right")]
        return self.starts[first], np.minimum(
            np.append(self.starts, len(self.data))[end], text_end
        )

    def as_array(self) -> pa.Array:
        words_and_gaps = binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose element ``i`` holds the bytes of ``data[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def read_64bit_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read the eight bytes at each offset as a 64-bit value, zero-padding past the end."""
    return np.ndarray(
        len(data), dtype, np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def window_hashes(tokens: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit rolling hash for each full sliding window of ``window_size`` tokens."""
    hashes = tokens.astype(np.uint64, copy=False)
    for level, step in enumerate(_doubling_steps(window_size)):
        hashes = (
            hashes[:-step] * np.uint64(pow(_GOLDEN, 2**level, 2**64) | 3)
            + hashes[step:]
        )
    return mix_bits(hashes)


def window_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    for step in _doubling_steps(window_size):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(window_size: int) -> list[int]:
    return [
        min(2**level, window_size - 2**level)
        for level in range((window_size - 1).bit_length())
    ]


def window_starts(
    offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and text index of every window that fits within a single text."""
    counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    return concat_ranges(offsets[:-1], counts), parent_indices(
        lengths_to_offsets(counts)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices, each with a total weight below ``limit`` excluding its last item."""
    starts = np.flatnonzero(changes(lengths_to_offsets(weights)[:-1] // limit)).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    return slice_by_weight(pc.binary_length(texts).to_numpy(), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``limit`` bytes of ``column``, plus at most one large value."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch[column], limit)
    )
