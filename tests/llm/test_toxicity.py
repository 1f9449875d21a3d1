"""Test toxicity scoring on held-out documents. Synthetic rows use made-up toxic words."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pytest

from pressbox.llm import jobs
from pressbox.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import (
    TOXIC_WORDS,
    assert_colliding_columns_preserved,
    write_input_tables,
    create_documents_df,
    make_edge_case_documents,
    generate_sentences,
    add_colliding_columns,
)
from tests.support.frames import create_df, read_records


@pytest.fixture(scope="module")
def model(spark):
    toxic_word_per_doc = [
        TOXIC_WORDS[n % 3] if n % 5 == 0 else None for n in range(200)
    ]
    rows = [
        (n, generate_sentences(n, toxic_word))
        for n, toxic_word in enumerate(toxic_word_per_doc)
    ]
    labels = [
        (n, int(toxic_word is not None))
        for n, toxic_word in enumerate(toxic_word_per_doc)
    ]
    labels += [
        (0, 0),
        (1, None),
        (None, 1),
        (900, 1),
        (901, 0),
        (906, 0),
        (907, 0),
        (5000, 1),
    ]
    docs_df = add_colliding_columns(
        create_documents_df(spark, [*rows, *make_edge_case_documents()]),
        "label",
        "toxic",
    )
    return train_toxicity(docs_df, create_df(spark, "doc_id long, toxic int", labels))


def test_classifies_held_out_documents(spark, small_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_records(small_dir, "labels")}
    rows = jobs.toxicity(spark, small_dir).collect()
    assert all(
        0 < row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    pairs = [(labels.get(row.doc_id), row.predicted) for row in rows if row.held_out]
    true_positives = pairs.count((1, 1))
    assert (
        true_positives
        >= 0.85 * (true_positives + pairs.count((1, 0)) + pairs.count((0, 1)))
        > 0
    )


def test_reports_toxic_sentence_spans(spark, model):
    sentence = f"Né 😀 {TOXIC_WORDS[1].upper()}, ba! "
    texts = [
        generate_sentences("a"),
        f"{generate_sentences('b')}\n{sentence}{generate_sentences('c')}",
        generate_sentences("d", sentences=5000),
    ]
    texts.append(f"{texts[2]} {TOXIC_WORDS[2]}")
    docs_df = add_colliding_columns(
        create_documents_df(spark, [*enumerate(texts), *make_edge_case_documents()]),
        "score",
    )
    rows = score_toxicity(docs_df, model).collect()
    assert sorted(row.doc_id for row in rows if row.toxic) == [1, 3]
    flagged_sentences = {
        row.text[span.start : span.end] for row in rows for span in row.offending
    }
    assert flagged_sentences == {sentence, TOXIC_WORDS[2]}
    assert len(rows) == len(texts) + len(make_edge_case_documents())
    assert all(0 < row.score < 0.1 for row in rows if not row.text)
    assert_colliding_columns_preserved(rows)


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    scaled_model = model._replace(weights=model.weights / 12)
    sentences = [f"{toxic_word} ba. " for toxic_word in TOXIC_WORDS]
    rows = list(enumerate(["", "".join(sentences), *sentences]))
    scored_rows = (
        score_toxicity(create_documents_df(spark, rows), scaled_model)
        .orderBy("doc_id")
        .collect()
    )
    p_clean_empty, p_clean_doc, *p_clean_sentences = (
        1 - row.score for row in scored_rows
    )
    assert p_clean_doc / p_clean_empty == pytest.approx(
        np.prod(np.array(p_clean_sentences) / p_clean_empty)
    )
    assert p_clean_doc < min(p_clean_sentences)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = {n: crc32(b"%d" % n) % 4 == 2 for n in range(120)}
    rows = [
        (n, generate_sentences(n, TOXIC_WORDS[0] if is_held_out else None))
        for n, is_held_out in held_out.items()
    ]
    labels = [(n, 1, int(is_held_out)) for n, is_held_out in held_out.items()]
    scored_df = jobs.toxicity(spark, write_input_tables(tmp_path, rows, labels))
    assert scored_df.where("predicted = 1").isEmpty()
