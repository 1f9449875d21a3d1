"""Seed-and-extend matching of benchmark items using normalized word n-grams and Smith-Waterman."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pressbox.llm.tasks.words import (
    EncodedWords,
    hash_windows,
    lists,
    lengths_to_offsets,
    iter_row_blocks,
    to_struct_array,
)

# Per-word alignment scoring: match reward, mismatch penalty and gap penalty.
MATCH, MISMATCH, GAP = 2, 1, 1
# The seed prefilter bitmap has 2**BITMAP_HASH_BITS bits, regardless of benchmark size.
BITMAP_HASH_BITS = 26


def describe_items(texts: pa.Array, seed_words: int) -> pa.StructArray:
    """Return the hashes of each item's ``words`` and ``seeds``, in text order."""
    words = _normalized_words(texts)
    hashes = words.hashes()
    starts = words.window_starts(seed_words)
    seeds = hash_windows(hashes, starts, seed_words).view(np.int64)
    return to_struct_array(
        words=lists(hashes.view(np.int64), words.offsets),
        seeds=lists(seeds, np.searchsorted(starts, words.offsets)),
    )


def screened_seeds(
    batches: Iterator[pa.RecordBatch],
    seed_words: int,
    cells: np.ndarray,
    bits: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield the n-grams that pass the benchmark's bitmap prefilter. May include false positives."""
    bitmap = np.zeros(2**BITMAP_HASH_BITS // 64, np.int64)
    bitmap[cells] = bits
    for block in iter_row_blocks(batches):
        words = _normalized_words(block["text"])
        starts = words.window_starts(seed_words)
        seeds = hash_windows(words.hashes(), starts, seed_words).view(np.int64)
        hits = np.flatnonzero(
            bitmap[(seeds >> 6) & (len(bitmap) - 1)] >> (seeds & 63) & 1
        )
        row_indices = np.searchsorted(words.offsets, starts[hits], side="right") - 1
        yield (
            block.drop_columns("text")
            .take(row_indices)
            .append_column("seed", pa.array(seeds[hits]))
            .append_column(
                "position", pa.array(starts[hits] - words.offsets[row_indices])
            )
        )


def align_candidates(texts: pa.Array, candidates: pa.ListArray) -> pa.ListArray:
    """Return the best alignment's ``score``, ``start`` and ``end`` for each candidate of each text.

    A candidate holds the item's word hashes (``words``), per-word match scores (``points``),
    minimum score (``needs``) and the start positions implied by its seed hits (``origins``).
    Candidates below the minimum get a score of 0.
    """
    all_words = EncodedWords.split(texts).folded()
    nonempty_indices = all_words.filled()
    words = all_words.taken(nonempty_indices)
    positions = all_words.positions()[nonempty_indices]
    hashes = words.hashes().view(np.int64)
    matches = []
    for offset, stop, items in zip(
        words.offsets[:-1], words.offsets[1:], candidates, strict=True
    ):
        matches.append([])
        for candidate in items:
            arrays = (
                candidate[name].values.to_numpy()
                for name in ("words", "points", "origins")
            )
            score, start, end = _best_match(
                hashes[offset:stop], *arrays, candidate["needs"].as_py()
            )
            matches[-1].append(
                (score, positions[offset + start], positions[offset + end - 1] + 1)
            )
    fields = [(name, pa.int64()) for name in ("score", "start", "end")]
    return pa.array(matches, pa.list_(pa.struct(fields)))


def smith_waterman(
    item: np.ndarray, passage: np.ndarray, match_scores: np.ndarray | int = MATCH
) -> tuple[int, int, int]:
    """Return the best local alignment's score and its end positions in the item and the passage.

    Ties go to the earliest end. ``match_scores`` is the reward for matching each word of the item.
    """
    gap_costs = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, (word, match_score) in enumerate(np.broadcast(item, match_scores), 1):
        diagonal = row[:-1] + np.where(passage == word, match_score, -MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] - GAP), 0)
        # A cumulative maximum handles all horizontal gaps in one vectorized step.
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        end = int(row.argmax())
        if row[end] > best[0]:
            best = (int(row[end]), item_end, end)
    return best


def score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Return an upper bound on the local alignment score that is much cheaper than aligning.

    The bound is the passage's maximum subarray score, ignoring the item's word order and counts.
    """
    sorted_words = np.sort(item)
    in_item = (
        sorted_words.take(sorted_words.searchsorted(passage), mode="clip") == passage
    )
    prefix_sums = lengths_to_offsets(np.where(in_item, MATCH, -min(MISMATCH, GAP)))
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())


def _best_match(
    text: np.ndarray,
    item: np.ndarray,
    match_scores: np.ndarray,
    origins: np.ndarray,
    min_score: int,
) -> tuple[int, int, int]:
    best = (0, 0, 1)
    for start, stop in _candidate_ranges(np.sort(origins), len(item)):
        passage = text[start:stop]
        if score_upper_bound(item, passage) < min_score:
            continue
        passage_words = set(passage.tolist())
        if MATCH * sum(word in passage_words for word in item.tolist()) < min_score:
            continue
        score, item_end, end = smith_waterman(item, passage, match_scores)
        if score >= min_score:
            prefixes = item[:item_end], passage[:end], match_scores[:item_end]
            _, _, length = smith_waterman(*map(np.flip, prefixes))
            best = (score, start + end - length, start + end)
            min_score = score + 1
    return best


def _candidate_ranges(
    origins: np.ndarray, item_length: int
) -> Iterator[tuple[int, int]]:
    """Yield disjoint ranges covering every positive-scoring alignment that contains a seed hit."""
    padding = item_length * MATCH // GAP
    for cluster in np.split(
        origins, np.flatnonzero(np.diff(origins) > item_length + 2 * padding) + 1
    ):
        yield max(int(cluster[0]) - padding, 0), int(
            cluster[-1]
        ) + item_length + padding


def _normalized_words(texts: pa.Array) -> EncodedWords:
    words = EncodedWords.split(texts).folded()
    return words.taken(words.filled())
