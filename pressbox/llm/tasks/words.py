"""Utilities for representing text blocks as flat word arrays and hashing word n-grams."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Target size of a processing block. A single text is never split, even if it is larger.
BLOCK_BYTES = 2**21
# A StringCache is cleared once it exceeds this size.
MEMO_BYTES = 2**25

# Odd multipliers with good bit mixing: the golden ratio and the two SplitMix64 constants.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class EncodedWords:
    """A flat, dictionary-encoded array of the words in multiple texts.

    Word ``i`` is ``vocabulary[codes[i]]``, and text ``t`` spans the words from ``offsets[t]`` to
    ``offsets[t + 1]``. Expensive operations run once per vocabulary entry.
    """

    def __init__(self, vocabulary: pa.Array, codes: np.ndarray, offsets: np.ndarray):
        self.vocabulary = vocabulary
        self.codes = codes
        self.offsets = offsets
        self.counts = np.diff(offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> EncodedWords:
        """Split texts into words on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        )._without_empty()

    def folded(self) -> EncodedWords:
        """Normalize and lowercase words and strip punctuation. Some words may become empty."""
        lower = pc.utf8_lower(pc.utf8_normalize(self.vocabulary, "NFKC"))
        encoded = pc.replace_substring_regex(
            lower, r"[^\pL\pM\pN]+", ""
        ).dictionary_encode()
        return EncodedWords(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.offsets
        )

    def filled(self) -> np.ndarray:
        """Return the flat indices of non-empty words."""
        return np.flatnonzero(pc.binary_length(self.vocabulary).to_numpy()[self.codes])

    def taken(self, places: np.ndarray) -> EncodedWords:
        """Select the words at the given flat indices, which must be in ascending order."""
        return EncodedWords(
            self.vocabulary, self.codes[places], np.searchsorted(places, self.offsets)
        )

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        word_lists = lists(self.vocabulary.take(self.codes), self.offsets)
        return pc.binary_join(word_lists, pa.scalar(" ", self.vocabulary.type))

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def positions(self) -> np.ndarray:
        """Return each word's position within its text."""
        return concat_ranges(np.zeros_like(self.counts), self.counts)

    def places(self, positions: pa.ListArray) -> np.ndarray:
        """Convert per-text word positions to flat indices, dropping any past the end of a text."""
        counts = pc.list_value_length(positions).fill_null(0).to_numpy()
        text_idx = np.repeat(np.arange(len(counts)), counts)
        flat_positions = positions.flatten().to_numpy()
        return (self.offsets[text_idx] + flat_positions)[
            flat_positions < self.counts[text_idx]
        ]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary, seed)[self.codes]

    def _without_empty(self) -> EncodedWords:
        return (
            self
            if pc.index(self.vocabulary, "").as_py() < 0
            else self.taken(self.filled())
        )


class StringCache:
    """Caches the per-string results of an expensive function across the blocks of a task."""

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self.compute = compute
        self.strings: list[pa.Array] = []
        self.values: list[pa.Array] = []

    def of(self, strings: pa.Array) -> pa.Array:
        """Return the value for each string, computing only the cache misses."""
        if sum(chunk.nbytes for chunk in (*self.strings, *self.values)) > MEMO_BYTES:
            self.strings, self.values = [], []
        cached_keys = pa.chunked_array(self.strings, strings.type)
        indices = np.array(pc.index_in(strings, cached_keys).fill_null(-1))
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(cached_keys) + np.arange(len(misses))
        self.strings.append(strings.take(misses))
        self.values.append(self.compute(as_list(self.strings[-1])))
        return pa.concat_arrays(self.values).take(indices)


def iter_text_blocks(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` covering about ``BLOCK_BYTES`` each."""
    block_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // BLOCK_BYTES
    )
    boundaries = [*np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist(), len(texts)]
    yield from (slice(start, stop) for start, stop in pairwise(boundaries))
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS so Python workers don't stay at peak usage in later stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_row_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into blocks with about ``BLOCK_BYTES`` of ``text`` each."""
    return (
        batch[block] for batch in batches for block in iter_text_blocks(batch["text"])
    )


def split_texts(
    texts: pa.Array, find_split_points: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts and return the flattened segments with their per-text offsets.

    ``find_split_points`` takes the concatenated UTF-8 bytes and returns the indices to split before.
    """
    raw = b"".join(as_list(texts.cast(pa.large_binary())))
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[text_offsets] = is_boundary[
        find_split_points(np.frombuffer(raw, np.uint8))
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(raw)
    )
    return segments, np.searchsorted(boundaries, text_offsets)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    digest = xxhash.xxh3_64_intdigest
    return np.array(
        [digest(raw, seed) for raw in as_list(strings.cast(pa.binary()))], np.uint64
    )


def as_list(strings: pa.Array) -> list:
    """Convert to a Python list. Equivalent to ``to_pylist()``, but many times faster."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def hash_windows(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of the window of ``width`` word hashes at each start index."""
    combined = np.full(len(starts), width, np.uint64)
    for offset in range(width):
        combined *= _STEP
        combined += hashes[offset:][starts]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which each output bit depends on every input bit."""
    for multiplier in _MIXERS:
        values = (values ^ (values >> np.uint64(30))) * multiplier
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for all ``i``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between consecutive offsets. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from the ``values`` between consecutive offsets."""
    return pa.ListArray.from_arrays(offsets, values)
