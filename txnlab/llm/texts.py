"""Executor-side utilities for Arrow text batches: slicing, word splitting and window hashing."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Target batch size in bytes. Keeps a worker's memory usage low and cache-friendly.
BYTES_AT_ONCE = 2**21


class Words(NamedTuple):
    """Flattened words for a batch of texts. Text ``i`` starts at ``offsets[i]``."""

    values: pa.Array
    offsets: np.ndarray

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words and each word's index into them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        distinct, indices = self.distinct()
        word_bytes = distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[indices]

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        word_lists = pa.LargeListArray.from_arrays(self.offsets, self.values)
        return pc.binary_join(word_lists, pa.scalar(" ", self.values.type))

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> "Words":
        """Extract spans of consecutive words, each as a separate text."""
        return Words(
            self.values.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths),
        )

    def byte_starts(self) -> np.ndarray:
        """Return each word's byte offset and the end offset, assuming a space after every word."""
        return utf8_view(self.values)[1] + np.arange(len(self.values) + 1)


class BoundedCache(dict):
    """Memoizes a function, clearing the cache when its estimated size exceeds ``max_bytes``."""

    def __init__(self, compute: Callable, max_bytes: int = 2**26):
        super().__init__()
        self._compute = compute
        self._max_bytes = max_bytes
        self._bytes = 0

    def __missing__(self, key):
        if self._bytes > self._max_bytes:
            self.clear()
            self._bytes = 0
        value = self[key] = self._compute(key)
        self._bytes += len(key) + len(value) + 128
        return value


def utf8_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes and their offsets into it."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets_buf, data_buf = texts.buffers()
    offsets = np.frombuffer(offsets_buf, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_size(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Group consecutive items into slices of about ``size`` in total, never splitting an item."""
    split_points = np.searchsorted(offsets, np.arange(size, offsets[-1], size))
    bounds = np.unique([0, *split_points, len(offsets) - 1]).tolist()
    return (slice(start, stop) for start, stop in pairwise(bounds))


def slice_by_bytes(texts: pa.Array, size: int = BYTES_AT_ONCE) -> Iterator[slice]:
    """Group texts into slices of about ``size`` bytes, regardless of row count."""
    return slice_by_size(utf8_view(texts)[1], size)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], size: int = BYTES_AT_ONCE
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``size`` bytes of ``text``."""
    return (
        batch[part] for batch in batches for part in slice_by_bytes(batch["text"], size)
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    trimmed = pc.ascii_trim_whitespace(texts)
    non_empty = pc.greater(pc.binary_length(trimmed), 0)
    word_lists = pc.ascii_split_whitespace(trimmed.filter(non_empty))
    counts = np.zeros(len(texts), np.int64)
    counts[non_empty.to_numpy(zero_copy_only=False)] = word_lists.value_lengths()
    return Words(word_lists.flatten(), lengths_to_offsets(counts))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_true_runs(
    mask: np.ndarray, breaks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of true values, splitting runs at ``breaks``."""
    is_start = np.append(mask, False)
    is_start[1:] &= ~mask
    is_start[breaks] = True
    starts = np.flatnonzero(is_start[:-1] & mask)
    return starts, segment_sums(mask, np.append(starts, len(mask)))


def window_starts(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and segment index of every ``size``-item window that fits in a segment."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return concat_ranges(offsets[:-1], counts), np.repeat(
        np.arange(len(counts)), counts
    )


def reduce_windows(values: np.ndarray, size: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``size`` values by combining possibly overlapping halves."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values


def window_hashes(hashes: np.ndarray, size: int, seed: int = 1) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``size`` unsigned hashes."""

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # The constants are the two multipliers of the SplitMix64 finaliser.
        mixed = (left + np.uint64(seed)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
        return (mixed + right) * np.uint64(0x94D049BB133111EB)

    return reduce_windows(hashes, size, combine)
