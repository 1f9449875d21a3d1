"""Test substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import pytest

from pressbox.llm import jobs
from pressbox.llm.sql import get_job_sql
from pressbox.llm.substring_dedup import remove_repeated_passages
from pressbox.llm.tasks.anchors import DIFFERENCE_COVERS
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
from tests.support.frames import assert_rows_equal, run_query


def compute_expected_dedup(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, doc_text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed_positions = split_words(doc_text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        deduped_text = text(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[doc_id, doc_text] = (
            doc_id,
            len(words),
            len(removed_positions),
            deduped_text,
        )
    return [results[row] for row in rows]


def make_boundary_corpus(window: int) -> list[tuple]:
    """Build documents with duplicate passages of ``window`` and ``window - 1`` words.

    The duplicates cover every pair of offsets within a difference cover period.
    """
    texts = []
    for first_offset in range(14):
        at_threshold = generate_words(("enough", first_offset), window)
        below_threshold = generate_words(("short", first_offset), window - 1)
        for offset in [first_offset, *range(14)]:
            texts.append(
                text(
                    generate_words(len(texts), offset),
                    at_threshold,
                    [f"#{len(texts)}"],
                    below_threshold,
                )
            )
    base = generate_words("base", 200)
    texts += [
        text(base),
        text(replace_words(base, [50, 60, 150])),
        text(replace_words(base, [50, 60])),
    ]
    texts += [
        text(base),
        "\n".join(base),
        text(base).upper(),
        "ha " * 100,
        text(base[:7] * 9),
    ]
    return [
        *enumerate(texts),
        (None, text(base)),
        (-5, texts[3]),
        *make_edge_case_documents(),
    ]


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


@pytest.mark.parametrize("window", [5, 50])
def test_dedup_matches_brute_force(spark, window):
    result_df = remove_repeated_passages(
        create_documents_df(spark, make_boundary_corpus(window)), window
    )
    assert_rows_equal(
        result_df.drop("removed"),
        compute_expected_dedup(make_boundary_corpus(window), window),
    )


def test_removes_duplicate_passages_across_partitions(spark, many_tasks):
    result_df = remove_repeated_passages(
        create_documents_df(spark, make_boundary_corpus(20))
    )
    assert_rows_equal(
        result_df.drop("removed"), compute_expected_dedup(make_boundary_corpus(20), 20)
    )


def test_reports_removed_ranges_and_preserves_other_columns(spark):
    shared = generate_words("shared", 25)
    rows = [(1, text(shared)), (2, text(["a"], shared, ["b"], shared[:20]))]
    docs_df = add_colliding_columns(
        create_documents_df(spark, rows), "n_words", "slot", "others", "starts"
    )
    first, second = remove_repeated_passages(docs_df).orderBy("doc_id").collect()
    assert (first.removed, first.n_words) == ([], 25)
    assert (second.removed, second.text, second.slot) == (
        [(1, 26), (27, 47)],
        "a b",
        "slot",
    )
    assert_colliding_columns_preserved([first, second])


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_query(small_dir, get_job_sql("substring_dedup"))
    assert_rows_equal(jobs.substring_dedup(spark, small_dir), expected)
