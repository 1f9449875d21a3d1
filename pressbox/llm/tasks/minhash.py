"""Compute shingle sets, MinHash signatures and connected components within size-bounded tiles."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pressbox.llm.tasks.words import (
    EncodedWords,
    hash_windows,
    lists,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    segment_sums,
    mix64,
    to_struct_array,
)

# A similarity predicate: takes a tile member's index and candidate indices, returns the matches.
Test = Callable[[int, np.ndarray], np.ndarray]


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return sorted, distinct 64-bit shingle hashes per text. A short text is a single shingle."""
    words = EncodedWords.split(pc.ascii_lower(texts))
    hashes = words.hashes()
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    widths = np.minimum(words.counts, width)
    shingles = np.empty(len(starts), np.uint64)
    for shingle_width in set(widths.tolist()):
        mask = np.repeat(widths == shingle_width, counts)
        shingles[mask] = hash_windows(hashes, starts[mask], shingle_width)
    sorted_rows = (
        np.sort(shingles[start:stop])
        for start, stop in pairwise(lengths_to_offsets(counts))
    )
    return [
        np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]]) for row in sorted_rows
    ]


def packed_sets(texts: pa.Array, width: int) -> pa.Array:
    """Serialize each text's shingle set to bytes."""
    return pa.array(
        [shingle_set.tobytes() for shingle_set in hash_shingles(texts, width)],
        pa.binary(),
    )


def sketch(texts: pa.Array, width: int, coordinates: int) -> pa.StructArray:
    """Return the size, 128-bit ``digest`` and MinHash ``signature`` of each text's shingle set.

    An empty set has a null digest and an empty signature. Each coordinate uses a different
    multiplier, so equal signature values also imply the same coordinate.
    """
    shingle_sets = hash_shingles(texts, width)
    sizes = np.array([len(hashes) for hashes in shingle_sets], np.int64)
    shingles = np.concatenate(shingle_sets)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    multipliers = mix64(np.arange(1, coordinates + 1, dtype=np.uint64)) | np.uint64(1)
    min_hashes = np.column_stack(
        [np.minimum.reduceat(shingles * m, starts) for m in multipliers]
    )
    digests = [
        xxhash.xxh3_128_digest(hashes) if len(hashes) else None
        for hashes in shingle_sets
    ]
    values = mix64(min_hashes).view(np.int64).ravel()
    return to_struct_array(
        n_shingles=sizes,
        digest=pa.array(digests, pa.binary()),
        signature=lists(values, lengths_to_offsets((sizes > 0) * coordinates)),
    )


def spanning_forests(
    batches: Iterator[pa.RecordBatch], min_matches: int, similarity: Fraction | None
) -> Iterator[pa.RecordBatch]:
    """Emit an edge from each non-root ``node`` in a tile to its connected component's ``root``.

    The root is the component's first member. Two ``members`` are adjacent if their signatures
    match in at least ``min_matches`` coordinates and, when ``similarity`` is given, the Jaccard
    similarity of their full shingle sets meets that threshold.
    """
    for batch in batches:
        members = batch["members"].flatten()
        sizes = pc.list_value_length(batch["members"]).to_numpy()
        nodes = members.field("node").to_numpy()
        signatures = (
            members.field("signature").flatten().to_numpy().reshape(len(nodes), -1)
        )
        roots = np.empty(len(nodes), np.int64)
        for start, stop in pairwise(lengths_to_offsets(sizes).tolist()):
            predicates = [
                _make_signature_predicate(signatures[start:stop], min_matches)
            ]
            if similarity is not None:
                predicates.append(
                    _make_jaccard_predicate(
                        members.field("shingles")[start:stop], similarity
                    )
                )
            roots[start:stop] = start + _find_component_roots(stop - start, predicates)
        edges = {"group": np.repeat(batch["group"].to_numpy(), sizes), "node": nodes}
        yield pa.record_batch({**edges, "root": nodes[roots]}).filter(
            nodes != nodes[roots]
        )
        release_memory()


def _find_component_roots(size: int, predicates: list[Test]) -> np.ndarray:
    """Return each member's root, skipping visited members so a dense cluster takes linear time."""
    roots = np.arange(size)
    unvisited = np.arange(size)
    frontier = []
    while len(unvisited):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
            continue
        member, neighbors = frontier.pop(), unvisited
        for predicate in predicates:
            neighbors = predicate(member, neighbors) if len(neighbors) else neighbors
        if len(neighbors):
            roots[neighbors] = roots[member]
            frontier.extend(neighbors.tolist())
            unvisited = unvisited[roots[unvisited] == unvisited]
    return roots


def _make_signature_predicate(signatures: np.ndarray, min_matches: int) -> Test:
    def filter_candidates(member: int, candidates: np.ndarray) -> np.ndarray:
        return candidates[
            (signatures[candidates] == signatures[member]).sum(axis=1) >= min_matches
        ]

    return filter_candidates


def _make_jaccard_predicate(serialized_sets: pa.Array, similarity: Fraction) -> Test:
    sizes = pc.binary_length(serialized_sets).to_numpy().astype(np.int64) // 8
    shingles = np.frombuffer(b"".join(serialized_sets.to_pylist()), np.uint64)
    _, codes, doc_freqs = np.unique(shingles, return_inverse=True, return_counts=True)
    # Shingles unique to one member contribute to unions but never to intersections.
    is_shared = doc_freqs[codes] > 1
    codes, n_shared = codes[is_shared], segment_sums(
        is_shared, lengths_to_offsets(sizes)
    )
    offsets = lengths_to_offsets(n_shared)
    in_member = np.zeros(len(doc_freqs), bool)

    def apply_threshold(
        intersection: np.ndarray, member: int, candidates: np.ndarray
    ) -> np.ndarray:
        union = sizes[member] + sizes[candidates] - intersection
        return candidates[
            intersection * similarity.denominator >= union * similarity.numerator
        ]

    def filter_candidates(member: int, candidates: np.ndarray) -> np.ndarray:
        candidates = apply_threshold(
            np.minimum(n_shared[member], n_shared[candidates]), member, candidates
        )
        if not len(candidates):
            return candidates
        member_codes = codes[offsets[member] : offsets[member + 1]]
        in_member[member_codes] = True
        hits = in_member[
            codes[concat_ranges(offsets[candidates], n_shared[candidates])]
        ]
        in_member[member_codes] = False
        return apply_threshold(
            segment_sums(hits, lengths_to_offsets(n_shared[candidates])),
            member,
            candidates,
        )

    return filter_candidates
