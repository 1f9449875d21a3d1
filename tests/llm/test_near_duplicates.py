"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import string
from fractions import Fraction
from itertools import combinations

import pytest

from pressbox.errors import RequestError
from pressbox.llm import jobs
from pressbox.llm.near_duplicates import NearDuplicateDetector
from pressbox.llm.sql import get_job_sql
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
from tests.support.frames import assert_rows_equal, get_physical_plan, run_query

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def compute_expected_clusters(
    rows: list[tuple], width: int, similarity: Fraction
) -> list[tuple]:
    def get_shingles(body: str | None) -> set[tuple]:
        words = split_words((body or "").translate(ASCII_LOWERCASE_TABLE))
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [get_shingles(body) for _, body in rows]
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= similarity * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            for i in merged:
                clusters[i] = merged
    min_ids = [
        min({rows[i][0] for i in members} - {None}, default=None)
        for members in clusters
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def test_clusters_threshold_pairs_transitive_chains_and_edge_cases(spark):
    base = generate_words("base", 102)
    texts = [
        text(base),
        text(base[:87]),
        text(base[16:]),
        text(base).upper(),
        "É a",
        "é a",
        "é A",
    ]
    chain = generate_words("chain", 400)
    texts += [text(chain[start : start + 150]) for start in range(0, 250, 10)]
    rows = [
        *zip(random.Random(1).sample(range(500), len(texts)), texts),
        *make_edge_case_documents(),
    ]
    rows += [(None, text(base)), (499, "one")]
    result = NearDuplicateDetector(shingle_words=3, similarity=0.85).classes(
        create_documents_df(spark, rows)
    )
    assert_rows_equal(result, compute_expected_clusters(rows, 3, Fraction(85, 100)))


def test_clusters_skewed_data_correctly_with_small_tiles(spark, many_tasks):
    rng = random.Random(2)
    base = generate_words("hot", 150)
    variants = [
        replace_words(base, rng.sample(range(150), rng.randint(1, 6)))
        for _ in range(260)
    ]
    variants += [
        replace_words(parent, [rng.randrange(150)], "x") for parent in variants[:60]
    ]
    texts = [*map(text, variants), *[text(generate_words("copy", 50))] * 100]
    texts += [
        text(generate_words("line", 13), generate_words(seed, 3)) for seed in range(200)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    expected = compute_expected_clusters(rows, 5, Fraction(4, 5))
    assert_rows_equal(
        NearDuplicateDetector(tile_sets=32).classes(create_documents_df(spark, rows)),
        expected,
    )


def test_drop_keeps_one_unmodified_row_per_cluster(spark, no_broadcasts):
    base = generate_words("base", 100)
    rows = [
        (7, text(base)),
        (3, text(replace_words(base, [0]))),
        (None, text(base)),
        *make_edge_case_documents(),
    ]
    docs = add_colliding_columns(create_documents_df(spark, rows), "keeper", "digest")
    deduplicated_df = NearDuplicateDetector().drop(docs)
    assert deduplicated_df.columns == docs.columns
    assert get_physical_plan(deduplicated_df).count("Arguments: hashpartitioning") == 2
    actual = deduplicated_df.collect()
    assert len(actual) == len(set(rows[1:2] + rows[3:]))
    assert {(row.doc_id, row.text) for row in actual} == set(rows[1:2] + rows[3:])
    assert_colliding_columns_preserved(actual)


def test_min_matches_is_derived_from_false_negative_rate():
    assert NearDuplicateDetector(similarity=1.0).min_matches == 64
    assert (
        NearDuplicateDetector(
            similarity=0.5, coordinates=4, miss_chance=0.4
        ).min_matches
        == 2
    )
    with pytest.raises(RequestError, match="more coordinates"):
        NearDuplicateDetector(similarity=0.1)


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_query(small_dir, get_job_sql("near_duplicates"))
    assert_rows_equal(jobs.near_duplicates(spark, small_dir), expected)
