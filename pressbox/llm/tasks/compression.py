"""Detect languages by comparing compressed sizes under per-language Zstandard dictionaries."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from pressbox.llm.tasks.words import (
    as_list,
    lengths_to_offsets,
    segment_sums,
    to_struct_array,
)

UNDETERMINED = "und"
# Compress in chunks so that long texts match against the dictionary rather than themselves.
CHUNK_BYTES = 1024
# The lowest level that searches for the longest match instead of accepting any match.
COMPRESSION_LEVEL = 5
# Number of extra compressed bytes that halves a language's weight in the score.
HALVING_BYTES = 1.5

# Zstandard stores tiny chunks uncompressed. Padding ensures every match affects the output size.
_PADDING = bytes(48)


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase texts and replace newlines with spaces, for both training and detection."""
    return as_list(
        pc.replace_substring(pc.utf8_lower(texts), "\n", " ").cast(pa.large_binary())
    )


class LanguageDetector:
    """Compute ``language``, ``nearest_language``, ``margin`` and ``score`` for a block of texts."""

    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float):
        self.dictionaries = dictionaries
        self.min_margin = min_margin

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        languages = np.array([*self.dictionaries, UNDETERMINED], object)
        nearest, margin, score = np.full(len(texts), -1), *np.zeros((2, len(texts)))
        rows_with_letters = pc.indices_nonzero(
            pc.match_substring_regex(texts, r"\pL")
        ).to_numpy()
        if self.dictionaries and len(rows_with_letters):
            sizes = self._sizes(texts.take(rows_with_letters))
            sorted_sizes = np.sort(sizes, axis=0)
            nearest[rows_with_letters] = sizes.argmin(axis=0)
            margin[rows_with_letters] = (
                1 - sorted_sizes[0] / sorted_sizes[1] if len(sizes) > 1 else 1
            )
            score[rows_with_letters] = 1 / np.exp2(
                (sorted_sizes[0] - sorted_sizes) / HALVING_BYTES
            ).sum(axis=0)
        return to_struct_array(
            language=languages[np.where(margin >= self.min_margin, nearest, -1)],
            nearest_language=languages[nearest],
            margin=margin,
            score=score,
        )

    def _sizes(self, texts: pa.Array) -> np.ndarray:
        """Return total compressed sizes, with one row per language and one column per text."""
        padded_texts = [b" %b " % text for text in normalize_texts(texts)]
        chunks = [
            text[start : start + CHUNK_BYTES] + _PADDING
            for text in padded_texts
            for start in range(0, len(text), CHUNK_BYTES)
        ]
        offsets = lengths_to_offsets(
            [-(-len(text) // CHUNK_BYTES) for text in padded_texts]
        )
        return np.array(
            [
                segment_sums([len(c.compress(chunk)) for chunk in chunks], offsets)
                for c in self._coders
            ]
        )

    @cached_property
    def _coders(self) -> list[zstandard.ZstdCompressor]:
        return [
            _build_compressor(dict_bytes) for dict_bytes in self.dictionaries.values()
        ]


def _build_compressor(dict_bytes: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=CHUNK_BYTES,
        dict_size=len(dict_bytes),
        min_match=4,
    )
    # Pad because Zstandard ignores dictionaries under 8 bytes and never matches the last 8 bytes.
    dictionary = zstandard.ZstdCompressionDict(
        dict_bytes + b" " * 8, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
