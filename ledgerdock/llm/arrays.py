"""NumPy and Arrow helpers for executor-side processing."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
_CHUNK_SIZE = 1 << 18


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group consecutive rows into slices of about ``target_size`` in total. Rows are never split."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
        if start < end
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes (zero-copy) and offsets. ``texts`` must have no nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. Inverse of ``texts_to_buffers``."""
    buffers = pa.py_buffer(offsets.astype(np.int64, copy=False)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * np.uint64(_HASH_BASE)
    return (values ^ (values >> np.uint64(32))) * np.uint64(_HASH_BASE)


class RollingHasher:
    """Polynomial rolling hash over a sequence. Equal slices have the same hash at any position."""

    def __init__(self, symbols: np.ndarray):
        powers = np.cumprod(np.full(len(symbols), _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(powers * symbols, out=self._sums[1:])
        self._inverses = np.cumprod(
            np.full(len(symbols) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


def iter_code_points(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield concatenated code points and the row index of each. ``texts`` must have no nulls.

    To bound memory usage, very long texts are yielded last, in space-padded chunks.
    """
    strings = texts.to_pylist()
    short_texts = [text if len(text) <= _CHUNK_SIZE else "" for text in strings]
    yield _to_code_points("".join(short_texts)), np.repeat(
        np.arange(len(short_texts)), list(map(len, short_texts))
    )
    for row_index, text in enumerate(strings):
        for start in range(len(short_texts[row_index]), len(text), _CHUNK_SIZE):
            code_points = _to_code_points(f" {text[start : start + _CHUNK_SIZE]} ")
            yield code_points, np.full(len(code_points), row_index)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def iter_batch_slices(texts: pa.Array, target_bytes: int = 1 << 16) -> Iterator[slice]:
    """Slice texts into batches small enough for their temporary arrays to fit in the CPU cache."""
    return slice_by_size(np.diff(texts_to_buffers(texts)[1]) + 8, target_bytes)
