"""Tokenize texts and split the token ids into chunks that fit the sequence length."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pressbox.llm.tasks.words import (
    StringCache,
    EncodedWords,
    as_list,
    lists,
    lengths_to_offsets,
    concat_ranges,
    iter_row_blocks,
)

# Uncached words are tokenized in batches of this size, joined by a rare separator character.
_WORDS_PER_CALL = 256
_SEPARATOR = "\x7f"
# Batch size for full texts. Limits memory, as encodings hold much more than the token ids.
_TEXTS_PER_CALL = 32
# Punctuation that never shares a token with the preceding letter.
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?#$%&*)"))
_FIRST_ACCENT_BYTE = 0xCC
# Lowercase Latin-1 letters. A *plain* word contains only these.
_PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"


class TokenChunker:
    """Tokenizes and chunks the texts in a partition. ``tokenizer_json`` defines the tokenizer."""

    def __init__(self, tokenizer_json: str, end_id: int, capacity: int, by_word: bool):
        self.definition = tokenizer_json
        self.end_id = end_id
        self.capacity = capacity
        self.word_ids = StringCache(self._encode_words) if by_word else None

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_row_blocks(batches):
            ids, offsets = self._encode(block["text"])
            ids = np.insert(ids, offsets[1:], self.end_id)
            token_counts = np.diff(offsets) + 1
            chunk_counts = -(-token_counts // self.capacity)
            doc_idx = np.repeat(np.arange(len(token_counts)), chunk_counts)
            chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            lengths = np.minimum(
                token_counts[doc_idx] - chunk_idx * self.capacity, self.capacity
            )
            buffers = [
                None,
                pa.py_buffer(4 * lengths_to_offsets(lengths)),
                pa.py_buffer(ids.astype("<u4")),
            ]
            packed_ids = pa.Array.from_buffers(
                pa.large_binary(), len(chunk_idx), buffers
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * self.capacity,
                    "length": lengths,
                    "ids": packed_ids.cast(pa.binary()),
                }
            )

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets."""
        if self.word_ids is None:
            encoded = self._encode_each(as_list(texts))
            return encoded.flatten().to_numpy(), encoded.offsets.to_numpy().astype(
                np.int64
            )
        special_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        words = EncodedWords.split(_normalize_word_forms(texts, special_tokens))
        encoded = self.word_ids.of(words.vocabulary)
        vocab_token_counts = pc.list_value_length(encoded).to_numpy()
        token_counts = vocab_token_counts[words.codes]
        ids = encoded.flatten().to_numpy()[
            concat_ranges(
                lengths_to_offsets(vocab_token_counts)[words.codes], token_counts
            )
        ]
        return ids, lengths_to_offsets(token_counts)[words.offsets]

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Return each word's token ids, passing plain words directly to the tokenizer model."""
        char_map = self._plain_spelling
        tokenize = self._tokenizer.model.tokenize
        if char_map is None:
            return self._encode_joined(words)
        is_plain = np.array([not word.strip(_PLAIN_LETTERS) for word in words], bool)
        normalized = (
            word.translate(char_map) for word in compress(words, is_plain.tolist())
        )
        plain_ids = ([token.id for token in tokenize(word)] for word in normalized)
        other_ids = self._encode_joined(list(compress(words, (~is_plain).tolist())))
        input_order = np.argsort(np.argsort(~is_plain, kind="stable"))
        return pa.concat_arrays([pa.array(plain_ids, other_ids.type), other_ids]).take(
            input_order
        )

    def _encode_joined(self, words: list[str]) -> pa.Array:
        """Encode words with the full pipeline. Joining them is twice as fast as a call per word."""
        batches = _batch_texts(words, _WORDS_PER_CALL)
        separator_ids, *encoded = self._encode_each(
            [_SEPARATOR, *map(f" {_SEPARATOR} ".join, batches)]
        )
        arrays = [self._encode_each([])]
        for batch, batch_ids in zip(batches, encoded, strict=True):
            ids = batch_ids.values.to_numpy()
            separator_indices = np.flatnonzero(np.isin(ids, separator_ids.as_py()))
            if len(separator_ids) == 1 and len(separator_indices) == len(batch) - 1:
                counts = np.diff(separator_indices, prepend=-1, append=len(ids)) - 1
                arrays.append(
                    lists(np.delete(ids, separator_indices), lengths_to_offsets(counts))
                )
            else:
                arrays.append(self._encode_each(batch))
        return pa.concat_arrays(arrays)

    def _encode_each(self, texts: list[str]) -> pa.Array:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        encodings = chain.from_iterable(
            map(encode, _batch_texts(texts, _TEXTS_PER_CALL))
        )
        return pa.array((encoding.ids for encoding in encodings), pa.list_(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core per task, but tokenizers defaults to a thread on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _plain_spelling(self) -> dict[int, str] | None:
        """Translation table equivalent to preprocessing a plain word, or None if not applicable."""
        tokenizer = self._tokenizer
        special_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer
        if (
            normalizer is None
            or pre_tokenizer is None
            or any(map(str.isalpha, special_tokens))
        ):
            return None

        def preprocess(word: str) -> list[str]:
            return [
                token
                for token, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(word)
                )
            ]

        char_map = {
            ord(letter): "".join(preprocess(letter)) for letter in _PLAIN_LETTERS
        }
        return (
            char_map
            if preprocess(_PLAIN_LETTERS) == ["".join(char_map.values())]
            else None
        )


def _batch_texts(texts: list[str], batch_size: int) -> list[list[str]]:
    return [
        texts[start : start + batch_size] for start in range(0, len(texts), batch_size)
    ]


def _normalize_word_forms(texts: pa.Array, special_tokens: list[str]) -> pa.Array:
    """Reduce the number of distinct words without changing tokens: ``Word,`` becomes ``word ,``.

    Only ASCII is modified, excluding capitals that may precede a combining accent. Special tokens
    require an exact match, so a block containing one (ignoring case) is returned unchanged.
    """
    raw = b"".join(as_list(texts.cast(pa.large_binary())))
    if any(token.lower().encode() in raw.lower() for token in special_tokens):
        return texts
    data = np.frombuffer(raw, np.uint8)
    lower = np.frombuffer(raw.lower(), np.uint8)
    is_letter = (lower >= ord("a")) & (lower <= ord("z"))
    split_points = np.flatnonzero(is_letter[:-1] & _IS_PUNCTUATION[data[1:]]) + 1
    data = np.insert(
        np.where(np.roll(data, -1) < _FIRST_ACCENT_BYTE, lower, data),
        split_points,
        ord(" "),
    )
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    offsets += np.searchsorted(split_points, offsets)
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(data)
    )
