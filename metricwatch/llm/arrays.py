"""NumPy and Arrow helpers for vectorized text processing."""

import ctypes
import platform
from collections.abc import Callable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def release_memory_after(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a task to release freed memory to the OS when it finishes.

    Spark reuses Python workers, and their allocators retain memory freed by earlier tasks. Without this, an idle
    worker would hold its peak memory footprint during subsequent shuffles.
    """

    @wraps(task)
    def wrapper(*args) -> Iterator:
        yield from task(*args)
        pa.default_memory_pool().release_unused()
        if platform.libc_ver()[0] == "glibc":
            ctypes.CDLL(None).malloc_trim(ctypes.c_size_t(0))

    return wrapper


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    ends = lengths.cumsum()
    shifts = (starts - ends + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def portions(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices with a total weight of about ``limit``. One large item can exceed it."""
    starts, lengths = find_runs(lengths_to_offsets(weights)[:-1] // limit)
    return map(slice, starts.tolist(), (starts + lengths).tolist())


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def texts_to_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``texts_to_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class SpanHasher:
    """Hashes possibly overlapping byte spans using polynomial prefix sums, in time linear in the byte count."""

    def __init__(self):
        self._powers = self._inverse_powers = np.zeros(0, np.uint64)

    def __call__(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        if not len(starts):
            return np.zeros(0, np.uint64)
        offset = starts.min()
        size = ends.max() - starts.min()
        if len(self._powers) <= size:
            self._powers = np.full(
                size + size // 4 + 1, _HASH_BASE, np.uint64
            ).cumprod()
            self._inverse_powers = np.full(
                len(self._powers), pow(_HASH_BASE, -1, 1 << 64), np.uint64
            ).cumprod()
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            data[offset : offset + size] * self._powers[:size], out=prefix_sums[1:]
        )
        starts = starts - offset
        return mix64(
            (prefix_sums[ends - offset] - prefix_sums[starts])
            * self._inverse_powers[starts]
        )


class Stream(NamedTuple):
    """Concatenated texts indexed by unit, where a unit is a byte or a word."""

    data: np.ndarray
    text_bounds: np.ndarray
    word_offsets: np.ndarray | None = None

    @classmethod
    def of_bytes(cls, texts: pa.Array | pa.ChunkedArray) -> "Stream":
        """Build a stream of raw bytes."""
        return cls(*texts_to_bytes(texts))

    @classmethod
    def of_words(cls, texts: pa.Array | pa.ChunkedArray) -> "Stream":
        """Build a stream of words split on ASCII whitespace, each followed by a single space."""
        data, offsets = texts_to_bytes(texts)
        data = np.insert(data, offsets[1:], ord(" "))
        is_space = _IS_SPACE[data]
        is_word_end = is_space & ~np.roll(is_space, 1)
        word_ends = is_word_end.nonzero()[0]
        data[word_ends] = ord(" ")
        data = data[is_word_end | ~is_space]
        text_bounds = np.searchsorted(word_ends, offsets + np.arange(len(offsets)))
        return cls(data, text_bounds, np.append(0, (data == ord(" ")).nonzero()[0] + 1))

    def byte_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the byte offset in ``data`` of each unit position."""
        return positions if self.word_offsets is None else self.word_offsets[positions]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each unit position."""
        return np.searchsorted(self.text_bounds, positions, "right") - 1
