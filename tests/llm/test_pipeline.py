"""End-to-end tests for the five-stage pipeline and for every job on empty input."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from pressbox.llm import jobs
from pressbox.workspace import stored
from tests.llm.corpus import (
    TOXIC_WORDS,
    assert_packed_without_gaps,
    assert_colliding_columns_preserved,
    write_input_tables,
    replace_words,
    make_edge_case_documents,
    generate_words,
    generate_sentences,
    text,
    add_colliding_columns,
)
from tests.support.frames import assert_rows_equal

JOBS = [
    *(jobs.substring_dedup, jobs.secret_scan, jobs.language_id, jobs.shuffled_shards),
    *(jobs.packed_sequences, jobs.benchmark_leaks, jobs.token_counts, jobs.toxicity),
    *(jobs.near_duplicates, jobs.quality_rules, corpus_pipeline.run),
]


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    benchmark_item = generate_words("item", 30)
    original = generate_words("original", 200)
    toxic = [(n, generate_sentences(n, TOXIC_WORDS[0])) for n in range(0, 100, 4)]
    clean = [(n, generate_sentences(n)) for n in range(100) if n % 4] + [
        (200, text(original))
    ]
    duplicates = [(201, text(replace_words(original, [100]))), (202, text(original))]
    leaks = [
        (300, text(generate_words(300, 40), replace_words(benchmark_item, [9, 20])))
    ]
    # Dummy credential, not a real secret.
    secret = (400, "é token = 'not-a-real-secret' ba")
    redacted = (400, "é token = '[REDACTED]' ba")
    rows = [*toxic, *clean, *duplicates, *leaks, secret, *make_edge_case_documents()]
    labels = [(n, 1, int(n % 4 == 0)) for n in range(100)]
    data_dir = write_input_tables(tmp_path, rows, labels, [(1, text(benchmark_item))])

    retained = [*clean, *set(make_edge_case_documents())]
    expected_by_stage = [
        rows[len(toxic) :],
        [*retained, *leaks, secret],
        [*retained, secret],
        [*retained, redacted],
    ]
    docs_df = add_colliding_columns(
        jobs.read(spark, data_dir, "documents"), "score", "toxic", "findings"
    )
    input_dtypes = docs_df.dtypes
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (name, stage), expected_docs in zip(
        filter_stages, expected_by_stage, strict=True
    ):
        docs_df = stored(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_dtypes
        expected_rows = [
            (doc_id, doc_text, doc_text and len(doc_text) or 0)
            for doc_id, doc_text in expected_docs
        ]
        assert_rows_equal(docs_df.select("doc_id", "text", "n_chars"), expected_rows)
    assert_colliding_columns_preserved(docs_df.collect())

    packed = pack_stage(spark, docs_df, data_dir).toArrow()
    assert_packed_without_gaps(packed, jobs.SEQUENCE_LENGTH)
    assert packed["piece"].to_pylist().count(0) == len(retained) + 1
    [ids] = [row["ids"] for row in packed.to_pylist() if row["doc_id"] == 400]
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path(jobs.PACKING_TOKENIZER))
    assert np.frombuffer(ids, "<u4").tolist() == [
        *tokenizer.encode(redacted[1]).ids,
        jobs.EOS_TOKEN_ID,
    ]


def test_jobs_return_empty_results_for_empty_input(spark, tmp_path):
    data_dir = write_input_tables(tmp_path, [])
    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(lambda job: job(spark, data_dir).collect(), JOBS)) == [
            []
        ] * len(JOBS)
