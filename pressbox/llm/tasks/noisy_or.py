"""Toxicity model that aggregates per-sentence logistic scores into a noisy-OR document score."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pressbox.llm.tasks.words import (
    EncodedWords,
    as_list,
    split_texts,
    lists,
    lengths_to_offsets,
    concat_ranges,
    iter_row_blocks,
    to_struct_array,
)

# Features ("cues") are byte n-grams of normalized, space-padded words, hashed into buckets.
NGRAM_BYTE_LENGTHS = (5, 6, 7)
FEATURE_HASH_BITS = 22

STEPS, STEP_SIZE = 400, 0.1
# Prior means of the bias, leak and dilution terms.
PRIOR_TERMS = (-9.0, -5.0, 0.0)
# Precision (inverse variance) of the Gaussian priors on those terms and on the weights.
PRIOR_STRENGTH = 1.0

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ToxicityModel(NamedTuple):
    """Noisy-OR classifier. A sentence's logit is ``bias`` plus the ``weights`` of its ``cues``.

    Features that also occur in clean texts appear by chance in long documents, so each weight is
    reduced by a length penalty: its ``dilution`` times the log of the sentence count. A sentence
    with no features has zero probability of being toxic. A document is toxic if any sentence is,
    or with a background probability whose logit is ``leak``.
    """

    cues: np.ndarray
    weights: np.ndarray
    dilution: np.ndarray
    bias: float
    leak: float

    def score(self, texts: pa.Array, threshold: float) -> pa.StructArray:
        """Return each text's ``score``, ``toxic`` flag and ``offending`` sentence spans."""
        sentences, offsets = split_texts(texts, _sentence_starts)
        sentence_idx, feature_idx = _sentence_feature_pairs(sentences, self.cues)
        doc_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
        log_length = np.log(np.diff(offsets)[doc_idx[sentence_idx]])
        weights = self.weights[feature_idx] - self.dilution[feature_idx] * log_length
        logits = self.bias + np.bincount(sentence_idx, weights, len(sentences))
        hazard = _softplus(logits) * (
            np.bincount(sentence_idx, minlength=len(sentences)) > 0
        )
        score = -np.expm1(
            -np.bincount(doc_idx, hazard, len(texts)) - _softplus(self.leak)
        )

        sentence_probs = -np.expm1(-hazard)
        max_probs = np.zeros(len(texts))
        np.maximum.at(max_probs, doc_idx, sentence_probs)
        is_toxic = score >= threshold
        flagged = np.flatnonzero(
            is_toxic[doc_idx]
            & (sentence_probs >= np.minimum(max_probs, threshold)[doc_idx])
        )
        char_offsets = lengths_to_offsets(pc.utf8_length(sentences).to_numpy())
        doc_starts = char_offsets[offsets[doc_idx[flagged]]]
        start = char_offsets[flagged] - doc_starts
        end = char_offsets[flagged + 1] - doc_starts
        spans = to_struct_array(start=start, end=end, score=sentence_probs[flagged])
        offending = lists(spans, np.searchsorted(flagged, offsets))
        return to_struct_array(score=score, toxic=is_toxic, offending=offending)


def count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words containing each ``cue`` in ``clean`` and ``toxic`` texts, distinct per text."""
    counts = np.zeros((2, 2**FEATURE_HASH_BITS), np.int32)
    for block in iter_row_blocks(batches):
        words = EncodedWords.split(block["text"]).folded()
        vocab_size = max(len(words.vocabulary), 1)
        doc_idx, codes = np.divmod(
            _sorted_unique(words.owners() * vocab_size + words.codes), vocab_size
        )
        labels = block["label"].to_numpy(zero_copy_only=False)[doc_idx]
        doc_freqs = [
            np.bincount(codes[labels == label], minlength=vocab_size)
            for label in (False, True)
        ]
        for word_idx, buckets in _extract_ngram_features(words.vocabulary):
            for label_counts, label_freqs in zip(counts, doc_freqs, strict=True):
                np.add.at(label_counts, buckets, label_freqs.astype(np.int32)[word_idx])
    seen_buckets = np.flatnonzero(counts.any(axis=0))
    for chunk in np.array_split(seen_buckets, len(seen_buckets) // 2**16 + 1):
        yield pa.record_batch(
            {"cue": chunk, "clean": counts[0, chunk], "toxic": counts[1, chunk]}
        )


def bags(texts: pa.Array, cues: np.ndarray) -> pa.StructArray:
    """Build a training bag per text: ``n_sentences`` and the features of each matching sentence."""
    sentences, offsets = split_texts(texts, _sentence_starts)
    sentence_idx, feature_idx = _sentence_feature_pairs(sentences, cues)
    matched_sentences, counts = np.unique(sentence_idx, return_counts=True)
    instances = lists(feature_idx.astype(np.int32), lengths_to_offsets(counts))
    return to_struct_array(
        n_sentences=np.diff(offsets),
        instances=lists(instances, np.searchsorted(matched_sentences, offsets)),
    )


def fit(
    cues: np.ndarray, prior_weights: np.ndarray, examples: pa.Table
) -> ToxicityModel:
    """Fit a MAP estimate with non-negative weights to the documents' ``label``, using Adam.

    Toxic documents usually contain several toxic features, so a small subset could explain all
    the labels. The priors preserve the other weights unless clean documents contradict them.
    """
    labels = examples["label"].to_numpy()
    instances_by_doc = examples["instances"].combine_chunks()
    instances = instances_by_doc.flatten()
    doc_idx = pc.list_parent_indices(instances_by_doc).to_numpy()
    instance_idx = pc.list_parent_indices(instances).to_numpy()
    feature_idx = instances.flatten().to_numpy()
    # Scale each feature's length penalty by the fraction of its occurrences in clean texts.
    feature_counts = np.maximum(np.bincount(feature_idx, minlength=len(cues)), 1)
    clean_fraction = (
        np.bincount(feature_idx, ~labels[doc_idx[instance_idx]], len(cues))
        / feature_counts
    )
    log_length = np.log(examples["n_sentences"].to_numpy()[doc_idx])
    length_penalty = (
        np.bincount(instance_idx, clean_fraction[feature_idx], len(instances))
        * log_length
    )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        (bias, leak, dilution), weights = params[:3], params[3:]
        logits = (
            bias
            + np.bincount(instance_idx, weights[feature_idx], len(instances))
            - dilution * length_penalty
        )
        hazard = _softplus(leak) + np.bincount(doc_idx, _softplus(logits), len(labels))
        grad_hazard = np.where(labels, np.exp(-hazard) / np.expm1(-hazard), 1.0)
        grad_logits = grad_hazard[doc_idx] * _sigmoid(logits)
        grad_terms = [
            grad_logits.sum(),
            grad_hazard.sum() * _sigmoid(leak),
            -grad_logits @ length_penalty,
        ]
        grad_weights = np.bincount(feature_idx, grad_logits[instance_idx], len(cues))
        return np.append(grad_terms, grad_weights) + PRIOR_STRENGTH * (params - prior)

    prior = np.append(PRIOR_TERMS, prior_weights)
    params = prior.copy()
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, STEPS + 1):
        grad = compute_gradient(params)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.05 * (grad**2 - second_moment)
        params -= (
            STEP_SIZE
            * (1 - step / STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        np.maximum(params[2:], 0, out=params[2:])
    (bias, leak, dilution), weights = params[:3].tolist(), params[3:]
    return ToxicityModel(cues, weights, dilution * clean_fraction, bias, leak)


def _sentence_starts(data: np.ndarray) -> np.ndarray:
    """Return byte offsets after newlines and after whitespace following ``.``, ``!`` or ``?``."""
    whitespace = np.flatnonzero(data[1:] <= ord(" ")) + 1
    return (
        whitespace[
            (data[whitespace] == ord("\n"))
            | np.isin(data[whitespace - 1], list(b".!?"))
        ]
        + 1
    )


def _extract_ngram_features(
    vocabulary: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of word indices and feature hash buckets for each n-gram length."""
    raw = b" %b " % b" ".join(as_list(vocabulary.cast(pa.large_binary())))
    byte_windows = np.ndarray(len(raw), "<u8", raw + bytes(8), strides=1)
    lengths = pc.binary_length(vocabulary).to_numpy()
    for width in NGRAM_BYTE_LENGTHS:
        counts = np.maximum(lengths + 3 - width, 0)
        ngrams = byte_windows[
            concat_ranges(lengths_to_offsets(lengths + 1)[:-1], counts)
        ] & np.uint64(256**width - 1)
        buckets = (ngrams * _HASH_MULTIPLIER) >> np.uint64(64 - FEATURE_HASH_BITS)
        yield np.repeat(np.arange(len(counts)), counts), buckets.view(np.int64)


def _sentence_feature_pairs(
    sentences: pa.Array, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (sentence index, index into ``cues``) pairs as parallel arrays."""
    words = EncodedWords.split(sentences).folded()
    n_features = max(len(cues), 1)
    is_feature = np.zeros(2**FEATURE_HASH_BITS, bool)
    is_feature[cues] = True
    pair_keys = [
        word_idx[is_known] * n_features + np.searchsorted(cues, buckets[is_known])
        for word_idx, buckets in _extract_ngram_features(words.vocabulary)
        for is_known in [is_feature[buckets]]
    ]
    word_idx, feature_idx = np.divmod(
        _sorted_unique(np.concatenate(pair_keys)), n_features
    )
    counts = np.bincount(word_idx, minlength=len(words.vocabulary))
    matched_words = np.flatnonzero(counts[words.codes])
    codes = words.codes[matched_words]
    sentence_idx = np.repeat(words.owners()[matched_words], counts[codes])
    sentence_features = feature_idx[
        concat_ranges(lengths_to_offsets(counts)[codes], counts[codes])
    ]
    return np.divmod(
        _sorted_unique(sentence_idx * n_features + sentence_features), n_features
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) > 0]


def _softplus(logits: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, logits)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-_softplus(-logits))
