"""Count byte-level BPE tokens without materializing them."""

from __future__ import annotations

import re
from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from pressbox.llm.tasks.words import (
    StringCache,
    split_texts,
    lengths_to_offsets,
    segment_sums,
    to_struct_array,
)

# Every whitespace character begins with one of these bytes in UTF-8.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Latin or Cyrillic letters after an optional space form one pre-token, so skip the pre-tokenizer.
_SINGLE_PRETOKEN_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſА-я]+")
# A special token counts as one token, so any single byte works as its placeholder.
_SPECIAL_TOKEN_PLACEHOLDER = b"\0"
# Number of words batched into one linked list, small enough for it to stay in the CPU cache.
_WORDS_PER_LIST = 512
# A heap entry packs a pair's rank above this many position bits. Zero means no mergeable pair.
_POSITION_BITS = 32


class MergeTable:
    """Lookup tables for BPE ``merges``, given in the vocabulary file's encoding, lowest rank first.

    Symbol ids cover the 256 bytes, then a boundary sentinel that never merges, then the rest.
    """

    BORDER = 256

    def __init__(self, merges: Sequence[tuple[str, str]]):
        symbols = chain(_bytes_to_unicode(), [""], map("".join, merges), *merges)
        symbol_ids = {
            symbol: symbol_id for symbol_id, symbol in enumerate(dict.fromkeys(symbols))
        }
        self.products = [
            self.BORDER,
            *(symbol_ids[left + right] for left, right in merges),
        ]
        self.ranks: list[dict[int, int]] = [{} for _ in symbol_ids]
        for rank, (left, right) in enumerate(merges, 1):
            self.ranks[symbol_ids[left]][symbol_ids[right]] = rank << _POSITION_BITS
        base_ids = range(self.BORDER + 1)
        self.byte_ranks = np.array(
            [[self.ranks[a].get(b, 0) for b in base_ids] for a in base_ids]
        )

    def count_tokens(self, pretokens: Sequence[bytes]) -> np.ndarray:
        """Return each pre-token's token count: its byte length minus the merges applied."""
        lengths = np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        data = np.frombuffer(b"".join(pretokens), np.uint8).astype(np.int64)
        symbols = np.insert(data, lengths_to_offsets(lengths), self.BORDER)
        ranks = self.byte_ranks[symbols[:-1], symbols[1:]]
        pairs = np.where(ranks > 0, ranks | np.arange(len(ranks)), 0)
        boundaries = lengths_to_offsets(lengths + 1)
        return lengths - self._count_merges(
            symbols.tolist(), pairs.tolist(), boundaries.tolist()
        )

    def _count_merges(
        self, symbols: list[int], pairs: list[int], boundaries: list[int]
    ) -> np.ndarray:
        """Apply all possible merges between consecutive boundaries and return the merge counts.

        Symbols form a doubly linked list. Each pre-token's adjacent pairs are queued in a min-heap
        ordered by rank, then position. ``pairs`` holds the current entry for each position, so
        entries made stale by a neighboring merge are discarded when popped (lazy deletion).
        """
        ranks = self.ranks
        merged_ids = self.products
        position_mask = 2**_POSITION_BITS - 1
        prev_links = list(range(-1, len(symbols) + 1))
        next_links, counts = prev_links[2:], []
        for start, stop in pairwise(boundaries):
            heap = list(filter(None, pairs[start:stop]))
            n_merges = 0
            heapify(heap)
            while heap:
                entry = heappop(heap)
                left = entry & position_mask
                if pairs[left] != entry:
                    continue
                right = next_links[left]
                prev_pos = prev_links[left]
                next_pos = next_links[right]
                next_links[left], prev_links[next_pos] = next_pos, left
                merged = symbols[left] = merged_ids[entry >> _POSITION_BITS]
                pairs[prev_pos] = pairs[left] = pairs[right] = 0
                n_merges += 1
                if rank := ranks[symbols[prev_pos]].get(merged):
                    pairs[prev_pos] = entry = rank | prev_pos
                    heappush(heap, entry)
                if rank := ranks[merged].get(symbols[next_pos]):
                    pairs[left] = entry = rank | left
                    heappush(heap, entry)
            counts.append(n_merges)
        return np.array(counts, np.int64)


class TokenCounter:
    """Compute ``n_bytes`` and ``n_tokens`` for a block of texts. BPE runs once per unique word."""

    def __init__(
        self, merges: Sequence[tuple[str, str]], special_tokens: Sequence[str]
    ):
        self.table = MergeTable(merges)
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self.splitter = ByteLevel(add_prefix_space=False)
        self.opens_word = np.ones(256, bool)
        self.opens_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in special_tokens)]
        ] = False
        self.is_letter = np.array([bytes([byte]).isalpha() for byte in range(256)])
        self.closes_word = ~self.is_letter & (np.arange(256) < 128)
        self.closes_word[list(" ".join([" ", *special_tokens]).encode())] = False
        self.counts = StringCache(self._count_all)

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        chunks, offsets = split_texts(texts, self._word_edges)
        encoded = chunks.dictionary_encode()
        counts = self.counts.of(encoded.dictionary).to_numpy()[
            encoded.indices.to_numpy()
        ]
        byte_lengths = pc.binary_length(texts).cast(pa.int64())
        return to_struct_array(
            n_bytes=byte_lengths, n_tokens=segment_sums(counts, offsets)
        )

    def _word_edges(self, data: np.ndarray) -> np.ndarray:
        """Return split offsets that no token spans: spaces before words and delimiters after."""
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        delimiters = np.flatnonzero(self.closes_word[data[1:]]) + 1
        starts = spaces[self.opens_word[data[spaces + 1]]]
        return np.concatenate(
            [starts, delimiters[self.is_letter[data[delimiters - 1]]]]
        )

    def _count_all(self, chunks: list[str]) -> pa.Array:
        counts = np.empty(len(chunks), np.int64)
        for start in range(0, len(chunks), _WORDS_PER_LIST):
            pretokenized = list(
                map(self._pieces, chunks[start : start + _WORDS_PER_LIST])
            )
            token_counts = self.table.count_tokens(
                list(chain.from_iterable(pretokenized))
            )
            counts[start : start + len(pretokenized)] = segment_sums(
                token_counts, lengths_to_offsets(list(map(len, pretokenized)))
            )
        return pa.array(counts)

    def _pieces(self, chunk: str) -> list[bytes]:
        if _SINGLE_PRETOKEN_PATTERN.fullmatch(chunk) and not self.special.search(chunk):
            return [chunk.encode()]
        segments = self.special.split(chunk)
        pretokens = [_SPECIAL_TOKEN_PLACEHOLDER] * (len(segments) - 1)
        for segment in segments:
            raw, splits = segment.encode(), self.splitter.pre_tokenize_str(segment)
            offsets = accumulate((len(pretoken) for pretoken, _ in splits), initial=0)
            pretokens += [raw[start:end] for start, end in pairwise(offsets)]
        return pretokens


def _bytes_to_unicode() -> list[str]:
    """Map printable bytes to themselves and all other bytes to code points starting at U+0100."""
    alphabet = set(ByteLevel.alphabet())
    replacements = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte) in alphabet else next(replacements)
        for byte in range(256)
    ]
