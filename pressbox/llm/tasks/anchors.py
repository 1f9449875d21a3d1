"""Sample anchors at difference-cover positions and expand duplicate anchors to full windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pressbox.llm.tasks.words import (
    EncodedWords,
    hash_windows,
    lists,
    iter_row_blocks,
    mix64,
    to_struct_array,
)

# Perfect difference covers: every residue modulo the period is a difference of two members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
# Shorter anchors would often repeat by chance.
MIN_ANCHOR_WORDS = 8
# Anchor hash collisions only add a few candidate windows and do not affect the result.
ANCHOR_BITS = 48


class AnchorDeduplicator:
    """Find and remove duplicate windows of ``window`` words in three passes over the texts.

    For any two identical windows, at least one of the first ``period`` words is at a cover
    position in both. The ``anchor`` words starting there always fit inside the windows.

    The first two passes require rows sorted in document order.
    """

    def __init__(self, window: int):
        self.window = window
        self.period = max(
            p for p in DIFFERENCE_COVERS if p == 1 or window - p + 1 >= MIN_ANCHOR_WORDS
        )
        self.anchor = window - self.period + 1
        self.in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per anchor. ``settled`` flags anchors that repeat within their block."""
        for block in map(_deduplicate_block, iter_row_blocks(batches)):
            words = EncodedWords.split(block["text"])
            positions = words.positions()
            starts = words.window_starts(self.anchor)
            starts = starts[self.in_cover[positions[starts] % self.period]]
            row_indices = words.owners()[starts]
            hashes = hash_windows(words.hashes(), starts, self.anchor) << (
                64 - ANCHOR_BITS
            )
            is_duplicate = _matches_previous(np.argsort(hashes), hashes)
            yield pa.record_batch(
                {
                    "slot": block["slot"].take(row_indices),
                    "settled": np.isin(hashes, hashes[is_duplicate]),
                    "hash": _salt_duplicate_hashes(hashes, is_duplicate, row_indices),
                    "position": positions[starts].astype(np.int32),
                }
            )

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row with a 96-bit hash for each window around the anchors at ``positions``.

        ``settled`` flags windows that already occur earlier in the same block.
        """
        for block in map(_deduplicate_block, iter_row_blocks(batches)):
            words = EncodedWords.split(block["text"])
            earliest_starts = words.places(block["positions"]) - self.period + 1
            starts = words.window_starts(self.window)
            starts = starts[
                _coverage_mask(earliest_starts, self.period, len(words.codes))[starts]
            ]
            row_indices = words.owners()[starts]
            hashes, check_hashes = (
                hash_windows(words.hashes(seed), starts, self.window) for seed in (0, 1)
            )
            is_duplicate = _matches_previous(
                np.lexsort((check_hashes, hashes)), hashes, check_hashes
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(row_indices),
                    "variant": block["variant"].take(row_indices),
                    "settled": is_duplicate,
                    "check": np.where(is_duplicate, 0, check_hashes << 32).view(
                        np.int64
                    ),
                    "hash": _salt_duplicate_hashes(hashes, is_duplicate, row_indices),
                    "position": (starts - words.offsets[row_indices]).astype(np.int32),
                }
            )

    def cut(
        self, texts: pa.Array, starts: pa.ListArray, is_duplicate: pa.Array
    ) -> pa.StructArray:
        """Remove the windows at ``starts``, and all windows of texts that are exact duplicates."""
        words = EncodedWords.split(texts)
        remove_all = is_duplicate.to_numpy(zero_copy_only=False) & (
            words.counts >= self.window
        )
        is_removed = _coverage_mask(words.places(starts), self.window, len(words.codes))
        is_removed |= np.repeat(remove_all, words.counts)
        remaining_words = words.taken(np.flatnonzero(~is_removed))
        positions = words.positions()
        continues_span = np.append(
            is_removed & np.roll(is_removed, 1) & (positions > 0), False
        )
        first_indices = np.flatnonzero(is_removed & ~continues_span[:-1])
        last_indices = np.flatnonzero(is_removed & ~continues_span[1:])
        spans = to_struct_array(
            start=positions[first_indices], end=positions[last_indices] + 1
        )
        return to_struct_array(
            n_words=words.counts,
            n_removed=words.counts - remaining_words.counts,
            removed=lists(spans, np.searchsorted(first_indices, words.offsets)),
            text=remaining_words.joined(),
        )


def _deduplicate_block(block: pa.RecordBatch) -> pa.RecordBatch:
    keys = zip(block["doc_id"].to_pylist(), block["variant"].to_pylist(), strict=True)
    return block.take(list({key: row for row, key in enumerate(keys)}.values()))


def _matches_previous(order: np.ndarray, *hashes: np.ndarray) -> np.ndarray:
    """Return a mask of entries whose hashes all equal those of the previous entry in ``order``."""
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order[1:]] = np.logical_and.reduce(
        [h[order[1:]] == h[order[:-1]] for h in hashes]
    )
    return is_duplicate


def _salt_duplicate_hashes(
    hashes: np.ndarray, is_duplicate: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Salt all but one occurrence of each hash in a block to avoid skew from hot passages."""
    salts = mix64(hashes.sum() + row_indices.astype(np.uint64))
    return np.where(is_duplicate, salts, hashes).view(np.int64)


def _coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any ``[start, start + width)``."""
    start_counts, end_counts = (
        np.bincount(bounds.clip(0, size), minlength=size + 1)
        for bounds in (starts, starts + width)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0
