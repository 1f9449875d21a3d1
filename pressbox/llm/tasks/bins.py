"""Bin packing for a bounded group of items: best-fit decreasing, then swap-based local search."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pyarrow as pa

# Stop the local search after this many consecutive passes that fail to empty a bin.
PATIENCE = 3

Bin = list[int]


class BinSizeIndex:
    """Index of bin ids by size. The sizes present are tracked in an integer bitset."""

    def __init__(self):
        self.bins: dict[int, dict[int, None]] = defaultdict(dict)
        self.sizes = 0

    def add(self, sizes: Iterable[int], bin_id: int) -> None:
        """Index a bin under each of the given sizes."""
        for size in sizes:
            if not self.bins[size]:
                self.sizes |= 1 << size
            self.bins[size][bin_id] = None

    def remove(self, sizes: Iterable[int], bin_id: int) -> None:
        """Remove a bin's entry for each of the given sizes."""
        for size in sizes:
            del self.bins[size][bin_id]
            if not self.bins[size]:
                self.sizes ^= 1 << size

    def holds(self, size: int) -> bool:
        """Return whether any bin is indexed under ``size``."""
        return bool(self.bins.get(size))

    def smallest_from(self, min_size: int) -> int | None:
        """Return the smallest indexed size that is at least ``min_size``, or None."""
        high_bits = self.sizes >> min_size
        return (
            min_size + (high_bits & -high_bits).bit_length() - 1 if high_bits else None
        )

    def largest_step(self, size: int, max_step: int) -> int:
        """Return the largest step up to ``max_step`` for which ``size + step`` is indexed, or 0."""
        return ((self.sizes >> (size + 1)) & ((1 << max_step) - 1)).bit_length()

    def latest(self, size: int) -> int:
        """Return the bin id most recently added under ``size``, which must be in the index."""
        return next(reversed(self.bins[size]))


def pack_group(items: pa.Table, capacity: int) -> pa.Table:
    """Pack one ``group`` by ``length``, assigning each ``item`` a ``bin`` and ``offset`` in it."""
    items = items.sort_by([("length", "descending"), ("item", "ascending")])
    bins = consolidate_bins(
        pack_best_fit(items["length"].to_pylist(), capacity), capacity
    )
    assignments = sorted(
        (-size, bin_id, end - size)
        for bin_id, contents in enumerate(bins)
        for size, end in zip(contents, np.cumsum(contents).tolist(), strict=True)
    )
    _, bin_ids, offsets = np.array(assignments, np.int64).T
    packed = items.select(["item", "group"]).append_column("bin", pa.array(bin_ids))
    return packed.append_column("offset", pa.array(offsets))


def pack_best_fit(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, in input order, to the fullest bin with enough free space."""
    bins: list[Bin] = []
    free_space_index = BinSizeIndex()
    for size in sizes:
        free_space = free_space_index.smallest_from(size)
        if free_space is None:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        else:
            bin_id = free_space_index.latest(free_space)
            free_space_index.remove([free_space], bin_id)
        bins[bin_id].append(size)
        free_space_index.add([free_space - size], bin_id)
    return bins


def consolidate_bins(bins: list[Bin], capacity: int) -> list[Bin]:
    """Reduce the number of bins by swapping items between underfull bins.

    A bin swaps up to two of its items for one or two items with a larger total from an emptier
    bin. Each swap increases the sum of squared loads, concentrating free space in a few bins.
    When no swap increases its load, a bin swaps two items for one of the same total size, which
    makes small items available to the bins processed after it.
    """
    min_bins = max(-(-sum(map(sum, bins)) // capacity), 1)
    stalled_passes = 0
    while (
        len(bins) > min_bins
        and stalled_passes < PATIENCE
        and _run_exchange_pass(bins, capacity)
    ):
        stalled_passes = stalled_passes + 1 if all(bins) else 0
        bins = [contents for contents in bins if contents]
    return bins


def _run_exchange_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill each bin, fullest first, from pending underfull bins. Return whether any item moved."""
    pending = sorted(
        (capacity - sum(contents), bin_id) for bin_id, contents in enumerate(bins)
    )
    subset_index = BinSizeIndex()
    item_index = BinSizeIndex()

    def index_bin(bin_id: int) -> None:
        subset_index.add(_subsets_by_total(bins[bin_id]), bin_id)
        item_index.add(set(bins[bin_id]), bin_id)

    def unindex_bin(bin_id: int) -> None:
        subset_index.remove(_subsets_by_total(bins[bin_id]), bin_id)
        item_index.remove(set(bins[bin_id]), bin_id)

    def try_swap(target: Bin) -> bool:
        subsets = _subsets_by_total(target) | {0: ()}
        free_space = capacity - sum(target)
        gain, _, size_out = max(
            (subset_index.largest_step(s, free_space), len(subsets[s]), s)
            for s in subsets
        )
        if not gain:
            size_out = max(
                (s for s in subsets if len(subsets[s]) == 2 and item_index.holds(s)),
                default=None,
            )
            if size_out is None:
                return False
        size_in = size_out + gain
        source_id = (item_index if item_index.holds(size_in) else subset_index).latest(
            size_in
        )
        unindex_bin(source_id)
        _move_items(
            _subsets_by_total(bins[source_id])[size_in], bins[source_id], target
        )
        _move_items(subsets[size_out], target, bins[source_id])
        if bins[source_id]:
            index_bin(source_id)
        if bins[source_id] and gain:
            heapq.heappush(pending, (capacity - sum(bins[source_id]), source_id))
        return True

    for free_space, bin_id in pending:
        if free_space:
            index_bin(bin_id)
    changed = False
    while pending:
        free_space, bin_id = heapq.heappop(pending)
        if free_space != capacity - sum(bins[bin_id]):
            continue
        if free_space:
            unindex_bin(bin_id)
        while try_swap(bins[bin_id]):
            changed = True
    return changed


def _subsets_by_total(contents: Bin) -> dict[int, tuple[int, ...]]:
    """Map each total size of one or two items in a bin to a subset with that total."""
    sizes = set(contents)
    equal_pairs = {2 * size: (size, size) for size in sizes if contents.count(size) > 1}
    distinct_pairs = {a + b: (a, b) for a, b in combinations(sorted(sizes), 2)}
    return equal_pairs | distinct_pairs | {size: (size,) for size in sizes}


def _move_items(sizes: tuple[int, ...], source: Bin, target: Bin) -> None:
    for size in sizes:
        source.remove(size)
        target.append(size)
