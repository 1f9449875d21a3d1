"""Test executor-side code on near-empty blocks and on slices of larger blocks."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from pressbox.llm import jobs
from pressbox.llm.tasks import alignment, minhash, noisy_or, words
from pressbox.llm.tasks.anchors import AnchorDeduplicator
from pressbox.llm.tasks.byte_pairs import TokenCounter
from pressbox.llm.tasks.compression import LanguageDetector
from pressbox.llm.tasks.pieces import TokenChunker
from tests.llm.corpus import TOXIC_WORDS, generate_sentences

TEXTS = [
    "",
    "",
    " \n",
    "!",
    "é",
    generate_sentences(1, TOXIC_WORDS[0]),
    "",
    generate_sentences(2),
    "a b",
]


def make_toxicity_model() -> noisy_or.ToxicityModel:
    [counts] = noisy_or.count_cues(
        [pa.record_batch({"text": TOXIC_WORDS[:1], "label": [True]})]
    )
    cues = counts["cue"].to_numpy()
    return noisy_or.ToxicityModel(
        cues, np.ones(len(cues)), np.zeros(len(cues)), -5.0, -5.0
    )


TEXT_SCORERS = {
    "tokens": TokenCounter([("b", "a")], []),
    "language": LanguageDetector(
        {"aa": generate_sentences(3).encode(), "bb": b""}, 0.04
    ),
    "toxicity": partial(make_toxicity_model().score, threshold=0.3),
    "bags": partial(noisy_or.bags, cues=make_toxicity_model().cues),
    "sketch": partial(minhash.sketch, width=3, coordinates=4),
    "items": partial(alignment.describe_items, seed_words=3),
}


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
@pytest.mark.parametrize("name", TEXT_SCORERS)
def test_single_text_results_match_batched_results(name, kind):
    texts = pa.array(TEXTS, kind)
    scorer = TEXT_SCORERS[name]
    single_results = [scorer(texts[i : i + 1])[0].as_py() for i in range(len(texts))]
    assert single_results == scorer(texts).to_pylist()


def test_scans_handle_single_text_blocks(monkeypatch):
    monkeypatch.setattr(words, "BLOCK_BYTES", 1)
    ids = list(range(len(TEXTS)))
    columns = dict.fromkeys(["doc_id", "variant", "slot"], ids)
    table = pa.table({**columns, "text": TEXTS, "positions": [[12, 500]] * len(TEXTS)})
    tokenizer_definition = Path(
        jobs.get_tokenizer_path(jobs.PACKING_TOKENIZER)
    ).read_text("utf-8")
    deduplicator = AnchorDeduplicator(20)
    empty = np.zeros(0, np.int64)

    def count_rows(scan) -> int:
        return sum(batch.num_rows for batch in scan(iter(table.to_batches(1))))

    assert (
        count_rows(deduplicator.anchors) > 0
        and count_rows(deduplicator.windows) == 2 * 13
    )
    assert count_rows(TokenChunker(tokenizer_definition, 1, 4096, by_word=True)) == len(
        TEXTS
    )
    assert (
        count_rows(
            partial(alignment.screened_seeds, seed_words=3, cells=empty, bits=empty)
        )
        == 0
    )
    null_starts = pa.nulls(1, pa.list_(pa.int32()))
    assert (
        deduplicator.cut(pa.array([""]), null_starts, pa.array([True]))[0][
            "text"
        ].as_py()
        == ""
    )
