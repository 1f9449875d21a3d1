"""Test benchmark leak detection against brute-force alignment of all item-document pairs."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pressbox.llm import jobs
from pressbox.llm.decontamination import drop_leaks, find_leaks
from pressbox.llm.tasks.alignment import score_upper_bound, smith_waterman
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    create_documents_df,
    replace_words,
    make_edge_case_documents,
    generate_words,
    text,
    add_colliding_columns,
    split_words,
)
from tests.support.frames import assert_rows_equal, create_df, read_records

BENCHMARK_ITEMS = [generate_words(("item", item_id), 30) for item_id in range(4)]


def create_benchmark_df(spark, *extra_rows: tuple):
    rows = [
        *enumerate(map(text, BENCHMARK_ITEMS)),
        (0, text(BENCHMARK_ITEMS[0])),
        (8, None),
        (9, "one"),
        *extra_rows,
    ]
    return create_df(spark, "item_id long, text string", rows)


def compute_best_score(item, passage) -> int:
    best, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            diagonal = prev_row[j] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal, prev_row[j + 1] - 1, row[-1] - 1))
        best, prev_row = max(best, *row), row
    return best


@given(st.lists(st.integers(0, 3)), st.lists(st.integers(0, 3)))
@settings(deadline=None, database=None)
def test_smith_waterman_matches_reference_implementation(item, passage):
    assert smith_waterman(np.array(item), np.array(passage))[0] == compute_best_score(
        item, passage
    )


@given(st.lists(st.integers(0, 5), min_size=1), st.lists(st.integers(0, 9)))
@settings(deadline=None, database=None)
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    assert score_upper_bound(np.array(item), np.array(passage)) >= compute_best_score(
        item, passage
    )


def test_finds_edited_copies_with_best_scores(spark, many_tasks):
    first, second, third, fourth = BENCHMARK_ITEMS
    passages = [
        first,
        replace_words(first, range(3, 30, 4)),
        second[:10] + generate_words("aside", 4) + second[10:20] + second[23:],
        third[15:] + third[:15],
        fourth[:13],
        fourth[:8],
        first + second,
        generate_words("clean", 30),
    ]
    texts = [
        generate_words(n, 10 * n) + passage + generate_words(-n, 20)
        for n, passage in enumerate(passages)
    ]
    scores = [
        (n, k, compute_best_score(item, doc))
        for n, doc in enumerate(texts)
        for k, item in enumerate(BENCHMARK_ITEMS)
    ]
    rows = [*enumerate(map(text, texts)), *make_edge_case_documents()]
    leaks = find_leaks(
        create_documents_df(spark, rows), create_benchmark_df(spark)
    ).drop("start", "end")
    assert_rows_equal(
        leaks, [(*match, match[2] / 60) for match in scores if match[2] >= 26]
    )


def test_ignores_case_and_punctuation_and_reports_spans(spark):
    obfuscated = " | ".join(BENCHMARK_ITEMS[1]).upper() + "!!"
    rows = [
        (1, f"{text(generate_words(1, 20_000))} - {obfuscated} end"),
        (None, obfuscated),
        (2, obfuscated),
        (2, obfuscated),
    ]
    leaks = find_leaks(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, (None, text(BENCHMARK_ITEMS[1]))),
    )
    spans = [(1, 20_001, 20_060), (None, 0, 59), (2, 0, 59)]
    expected = [
        (doc_id, item_id, 60, start, end, 1.0)
        for doc_id, start, end in spans
        for item_id in (1, None)
    ]
    assert_rows_equal(leaks, expected)


def test_drops_all_documents_containing_widely_leaked_item(spark):
    leaked = [
        (n, text(generate_words(n, 5), replace_words(BENCHMARK_ITEMS[0], [n % 30])))
        for n in range(150)
    ]
    docs = add_colliding_columns(
        create_documents_df(spark, [*leaked, *make_edge_case_documents()]),
        "seed",
        "item_id",
    )
    clean_df = drop_leaks(docs, create_benchmark_df(spark))
    assert clean_df.columns == docs.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), make_edge_case_documents())
    assert_colliding_columns_preserved(clean_df.collect())


@pytest.mark.parametrize("copies", [1, 21, 1000])
def test_finds_edited_and_partial_leaks_regardless_of_copy_count(spark, copies):
    # Synthetic leaks: one item with every fourth word changed, and a 13-word excerpt of another.
    passages = [
        replace_words(BENCHMARK_ITEMS[0], range(3, 30, 4)),
        generate_words("long item", 60)[20:33],
    ]
    rows = [
        (n, text([f"page{n}"], passage)) for n in range(copies) for passage in passages
    ]
    items = create_benchmark_df(spark, (10, text(generate_words("long item", 60))))
    leaks = find_leaks(create_documents_df(spark, rows), items).drop("similarity")
    matches = [
        (0, compute_best_score(BENCHMARK_ITEMS[0], passages[0]), 1, 31),
        (10, 26, 1, 14),
    ]
    assert_rows_equal(leaks, [(n, *match) for n in range(copies) for match in matches])


def test_ignores_boilerplate_instruction_shared_by_many_items(spark):
    instruction = generate_words("instruction", 20)
    items = [
        (100 + n, text(instruction, generate_words(("question", n), 20)))
        for n in range(40)
    ]
    boilerplate_docs = [
        (n, text(generate_words(n, 30), instruction, generate_words(-n, 30)))
        for n in range(1, 60)
    ]
    leaked = [
        (100, items[0][1]),
        (101, text(replace_words(split_words(items[1][1]), range(2, 40, 5)))),
    ]
    leaked.append((102, text(generate_words(("question", 2), 20))))
    leaks = find_leaks(
        create_documents_df(spark, [*boilerplate_docs, *leaked]),
        create_benchmark_df(spark, *items),
    )
    assert_rows_equal(
        leaks.select("doc_id", "item_id"), [(100, 100), (101, 101), (102, 102)]
    )


@pytest.mark.parametrize("copies", [1, 21])
def test_finds_question_variants_regardless_of_copy_count(spark, copies):
    # A synthetic question whose benchmark variants and leaked copies differ by two words.
    question = generate_words("question", 24)
    variants = {100 + n: replace_words(question, [5, 17], n) for n in range(25)}
    texts = [
        [f"page{n}", *replace_words(question, [5, 17], "other")] for n in range(copies)
    ]
    texts.append(variants[100])
    items = create_benchmark_df(
        spark, *((k, text(item)) for k, item in variants.items())
    )
    leaks = find_leaks(
        create_documents_df(spark, [*enumerate(map(text, texts))]), items
    )
    scores = [
        (n, k, compute_best_score(item, doc))
        for n, doc in enumerate(texts)
        for k, item in variants.items()
    ]
    assert_rows_equal(leaks.select("doc_id", "item_id", "score"), scores)


def test_job_finds_all_verbatim_leaks_with_few_extra_matches(spark, small_dir):
    items = {
        row["item_id"]: text(split_words(row["text"]))
        for row in read_records(small_dir, "benchmark")
    }
    texts = {
        row["doc_id"]: text(split_words(row["text"]))
        for row in read_records(small_dir, "documents")
    }
    verbatim = {
        (doc_id, item_id)
        for doc_id, body in texts.items()
        for item_id, item in items.items()
        if item in body
    }
    actual = {
        (row.doc_id, row.item_id)
        for row in jobs.benchmark_leaks(spark, small_dir).collect()
    }
    assert verbatim and verbatim <= actual and len(actual) <= 1.2 * len(verbatim)
